"""Nearest-neighbour search by inner product with adaptive dimension sampling (Gao and Long, 2023).

Vectors are augmented with one coordinate that maps them onto a sphere, where maximum inner product
is equivalent to minimum distance. They are then randomly rotated, so any block of dimensions is an
unbiased sample of a distance, and assigned to inverted lists around k-means centroids. Within each
probed list, distances are accumulated block by block. A candidate is pruned once its partial
distance rejects the hypothesis that it beats the query's current k-th result. The remaining
candidates are scored exactly.

Lists are concatenated and split into shards of bounded size, so a skewed list spans several
shards. Each task scans one shard for one bounded block of the queries that probe it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.functions.columns import named
from doorstep.llm.corpus import read_table, materialise
from doorstep.llm.words import ranges, find_run_starts
from doorstep.operators.frames import top_n_per_key

DEFAULT_K = 20
SAMPLE_ROWS = 20_000
TARGET_RECALL = 0.97
SIGNIFICANCE = 0.001
BLOCK_DIMENSIONS = 32
VALUES_PER_TASK = 2**20

_CALIBRATION_QUERIES = 400
_KMEANS_ROUNDS = 8
_TILE_ROWS = 256

# Partial distances are summed in single precision; this margin avoids pruning on rounding error.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantiser:
    """Maps vectors onto the rotated sphere and to the inverted lists they belong to or probe."""

    radius: float
    rotation: np.ndarray
    centres: np.ndarray | None = None
    probes: int = 0

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return one row per vector, truncated or zero-padded to the longest indexed vector."""
        lengths = pc.list_value_length(vectors).to_numpy()
        dimensions = len(self.rotation) - 1
        padded = np.zeros((len(vectors), lengths.max(initial=dimensions)))
        padded[np.arange(padded.shape[1]) < lengths[:, np.newaxis]] = pc.list_flatten(
            vectors
        )
        return padded[:, :dimensions]

    def points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, extra_coordinate]) @ self.rotation

    def directions(self, queries: np.ndarray) -> np.ndarray:
        return queries / _norms(queries)[:, np.newaxis] @ self.rotation[:-1]

    def lists_of(self, points: np.ndarray) -> np.ndarray:
        half_sq_norms = (self.centres**2).sum(axis=1) / 2
        tiles = np.array_split(points, len(points) // 4_096 + 1)
        return np.concatenate(
            [(t @ self.centres.T - half_sq_norms).argmax(axis=1) for t in tiles]
        )

    def probe_order(self, directions: np.ndarray) -> np.ndarray:
        return np.argsort(-directions @ self.centres.T, axis=1)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted-file index whose ``rows`` hold each vector's rotated point, list and shard."""

    quantiser: Broadcast
    rows: DataFrame
    list_sizes: np.ndarray
    task_rows: int

    def search(
        self,
        queries: DataFrame,
        k: int = DEFAULT_K,
        vec_id: str = "vec_id",
        vector: str = "embedding",
        exact: bool = False,
    ) -> DataFrame:
        """Return ``rank``, ``vec_id`` and exact ``score`` of the top ``k`` hits per ``query_id``.

        Ties are broken by the smaller id, and a query never matches its own id. Queries are
        filtered and deduplicated like the indexed rows; distinct queries with the same id share a
        ranking. A query probes additional lists until they hold ``k`` rows besides its own. With
        ``exact``, it probes every list and prunes only candidates that cannot reach the top ``k``.
        """
        spark = queries.sparkSession
        quantiser_bc = self.quantiser
        sizes = self.list_sizes
        first_shard = (np.cumsum(sizes) - sizes) // self.task_rows
        last_shard = (np.cumsum(sizes) - 1) // self.task_rows

        @F.arrow_udf("lists array<int>, shards array<long>")
        def route_queries(vectors: pa.Array) -> pa.Array:
            quantiser, routes = quantiser_bc.value, []
            for order in quantiser.probe_order(
                quantiser.directions(quantiser.matrix(vectors))
            ):
                min_probes = np.searchsorted(np.cumsum(sizes[order]), k + 1) + 1
                lists = order if exact else order[: max(quantiser.probes, min_probes)]
                shards = ranges(
                    first_shard[lists], last_shard[lists] - first_shard[lists] + 1
                )
                routes.append(
                    {"lists": lists.astype(np.int32), "shards": np.unique(shards)}
                )
            return pa.array(routes)

        valid_queries = materialise(
            _filter_valid_vectors(queries, vec_id, vector), "queries"
        )
        cores_per_shard = spark.sparkContext.defaultParallelism / (
            last_shard.max(initial=0) + 1
        )
        n_blocks = math.ceil(
            max(valid_queries.count() / self.task_rows, cores_per_shard)
        )
        routed_queries = valid_queries.withColumn(
            "route", route_queries("vector")
        ).select(
            F.explode("route.shards").alias("shard"),
            F.pmod(F.xxhash64("id", "vector"), F.lit(n_blocks))
            .cast("int")
            .alias("block"),
            "id",
            "vector",
            "route.lists",
        )
        candidates = self.rows.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )

        def scan_group(query_table: pa.Table, shard_table: pa.Table) -> pa.Table:
            return _scan_shard(
                quantiser_bc.value,
                query_table,
                shard_table,
                k,
                0 if exact else SIGNIFICANCE,
            )

        matches = (
            routed_queries.groupBy("shard", "block")
            .cogroup(candidates.groupBy("shard", "block"))
            .applyInArrow(scan_group, "query_id long, vec_id long, score double")
        )
        top_k = top_n_per_key(
            matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int = DEFAULT_K, **columns: str) -> float:
        """Return recall@k of ``search`` against exact search, or 1 if there are no neighbours."""
        search = partial(self.search, queries, k, **columns)
        retrieved = (
            search().select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
        )
        ground_truth = search(exact=True).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        n_hits, n_expected = ground_truth.agg(F.count("hit"), F.count("*")).first()
        return n_hits / n_expected if n_expected else 1.0


def build_index(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    target_recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    task_values: int = VALUES_PER_TASK,
) -> VectorIndex:
    """Index all valid rows, fitting the centroids and probe count on at most ``sample_rows``.

    Rows are dropped if the id is null, or the vector is null, zero or has a null or non-finite
    component. Rows are deduplicated; distinct vectors with the same id are separate candidates.
    Short vectors are zero-padded. An empty table produces an index that returns no matches.
    """
    valid_df = materialise(_filter_valid_vectors(vectors, vec_id, vector), "vectors")
    sq_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    stats = valid_df.agg(F.count("*"), F.max(F.size("vector")), F.max(F.sqrt(sq_norm)))
    n_rows, dimensions, radius = stats.first()
    gaussian = np.random.default_rng(0).normal(size=((dimensions or 1) + 1,) * 2)
    quantiser = Quantiser(radius or 1.0, np.linalg.qr(gaussian).Q)
    sample = (
        valid_df.orderBy(F.xxhash64("id", "vector"))
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    n_lists = max(1, min(math.isqrt(n_rows), len(sample) // 16))
    quantiser = _fit_quantiser(
        quantiser, quantiser.matrix(sample), n_lists, target_recall
    )
    quantiser_bc = vectors.sparkSession.sparkContext.broadcast(quantiser)

    @F.arrow_udf("list int, point array<float>")
    def assign_lists(column: pa.Array) -> pa.Array:
        points = quantiser_bc.value.points(quantiser_bc.value.matrix(column))
        fields = [
            quantiser_bc.value.lists_of(points).astype(np.int32),
            list(points.astype(np.float32)),
        ]
        return pa.StructArray.from_arrays(
            [pa.array(field) for field in fields], ["list", "point"]
        )

    assigned_df = valid_df.withColumn("place", assign_lists("vector")).select(
        "id", "vector", "place.*"
    )
    assigned_df = materialise(assigned_df, "vector-index")
    sizes = np.zeros(n_lists, np.int64)
    for list_id, size in assigned_df.groupBy("list").count().collect():
        sizes[list_id] = size
    starts = np.cumsum(sizes) - sizes
    task_rows = max(1, task_values // (dimensions or 1))
    start, size = (F.get(F.lit(values), "list") for values in (starts, sizes))
    shard = F.floor((start + F.pmod(F.xxhash64("id", "vector"), size)) / task_rows)
    return VectorIndex(
        quantiser_bc, assigned_df.withColumn("shard", shard), sizes, task_rows
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(
        named(vec_id).cast("long").alias("id"),
        named(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_non_zero = F.exists("vector", lambda x: x != 0)
    return df.filter(F.col("id").isNotNull() & is_finite & is_non_zero).distinct()


def _fit_quantiser(
    quantiser: Quantiser, sample: np.ndarray, n_lists: int, recall: float
) -> Quantiser:
    """Fit k-means centroids and calibrate the probe count to reach ``recall`` on the sample."""
    if n_lists == 1:
        return replace(
            quantiser, centres=np.zeros((1, len(quantiser.rotation))), probes=1
        )
    points = quantiser.points(sample)
    quantiser = replace(quantiser, centres=points[-n_lists:].copy())
    for _ in range(_KMEANS_ROUNDS):
        list_ids = quantiser.lists_of(points)
        counts = np.bincount(list_ids, minlength=n_lists)[:, np.newaxis]
        sums = np.column_stack(
            [np.bincount(list_ids, axis, n_lists) for axis in points.T]
        )
        np.divide(sums, counts, out=quantiser.centres, where=counts > 0)

    list_ids, queries, probe_counts = (
        quantiser.lists_of(points),
        sample[:_CALIBRATION_QUERIES],
        [],
    )
    for query_idx, order in enumerate(
        quantiser.probe_order(quantiser.directions(queries))
    ):
        nearest = np.argpartition(sample @ -queries[query_idx], DEFAULT_K)[
            : DEFAULT_K + 1
        ]
        probe_counts.extend(
            np.argsort(order)[list_ids[nearest[nearest != query_idx]]] + 1
        )
    return replace(quantiser, probes=math.ceil(np.quantile(probe_counts, recall)))


def compute_pruning_thresholds(
    block_ends: np.ndarray, significance: float
) -> np.ndarray:
    """Return, per block, an upper bound on the fraction of a squared distance accumulated so far.

    Each bound is exceeded with probability ``significance``. After a random rotation, the
    fraction in ``d`` of ``D`` dimensions follows Beta(d/2, (D - d)/2).
    """
    grid = (np.arange(2_000) + 0.5) / 2_000
    thresholds = np.ones(len(block_ends))
    for block, d in enumerate(block_ends[:-1] if significance else []):
        log_pdf = (d / 2 - 1) * np.log(grid) + (
            (block_ends[-1] - d) / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.cumsum(np.exp(log_pdf - log_pdf.max()))
        thresholds[block] = grid[np.searchsorted(cdf, (1 - significance) * cdf[-1])]
    return thresholds


class DimensionScan:
    """Uses partial distances to find pairs of unit vectors that may be within a distance limit."""

    def __init__(self, dimensions: int, significance: float):
        n_blocks = math.ceil(dimensions / BLOCK_DIMENSIONS)
        self._borders = np.arange(1, n_blocks + 1) * dimensions // n_blocks
        self._shares = compute_pruning_thresholds(self._borders, significance)

    def column_blocks(self, points: np.ndarray) -> list[np.ndarray]:
        blocks = np.split(points, self._borders[:-1], axis=1)
        return [np.ascontiguousarray(block, np.float32) for block in blocks]

    def survivors(
        self,
        queries: list[np.ndarray],
        candidates: list[np.ndarray],
        limits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs not pruned by the squared-distance limits."""
        left, right = queries[0], candidates[0]
        sq_dists = (
            (left**2).sum(axis=1)[:, np.newaxis]
            + (right**2).sum(axis=1)
            - 2 * left @ right.T
        )
        in_range = (
            sq_dists <= self._shares[0] * limits[:, np.newaxis] + _ROUNDING_TOLERANCE
        )
        (query_idx, row_idx), sq_dists = np.nonzero(in_range), sq_dists[in_range]
        for left, right, threshold in zip(
            queries[1:], candidates[1:], self._shares[1:]
        ):
            diffs = left.take(query_idx, axis=0) - right.take(row_idx, axis=0)
            sq_dists += np.einsum("ij,ij->i", diffs, diffs)
            in_range = np.flatnonzero(
                sq_dists <= (threshold * limits + _ROUNDING_TOLERANCE)[query_idx]
            )
            query_idx = query_idx[in_range]
            row_idx = row_idx[in_range]
            sq_dists = sq_dists[in_range]
        return query_idx, row_idx


def _scan_shard(
    quantiser: Quantiser,
    query_table: pa.Table,
    shard_table: pa.Table,
    k: int,
    significance: float,
) -> pa.Table:
    """Return each query's top ``k`` matches in this shard, from the lists that it probes."""
    scan = DimensionScan(len(quantiser.rotation), significance)
    query_ids = query_table["id"].to_numpy()
    queries = quantiser.matrix(query_table["vector"])
    query_blocks = scan.column_blocks(quantiser.directions(queries))
    probes = query_table["lists"].combine_chunks()
    probe_queries = probes.value_parent_indices().to_numpy()
    probes = probes.flatten().to_numpy()

    shard_table = shard_table.sort_by([("list", "ascending"), ("id", "ascending")])
    ids = shard_table["id"].to_numpy()
    list_ids = shard_table["list"].to_numpy()
    vectors = quantiser.matrix(shard_table["vector"])
    points = shard_table["point"].combine_chunks().flatten().to_numpy()
    candidate_blocks = scan.column_blocks(points.reshape(-1, len(quantiser.rotation)))

    top_k = _TopK(len(queries), k)
    max_scores = quantiser.radius * _norms(queries)
    list_starts = find_run_starts(list_ids)
    for start, end in zip(list_starts, [*list_starts[1:], len(list_ids)]):
        list_queries = probe_queries[probes == list_ids[start]]
        for query_tile, row_tile in product(
            _split_into_tiles(list_queries), _split_into_tiles(np.arange(start, end))
        ):
            limits = 2 - 2 * top_k.scores[query_tile, -1] / max_scores[query_tile]
            query_idx, row_idx = scan.survivors(
                [block[query_tile] for block in query_blocks],
                [block[row_tile] for block in candidate_blocks],
                limits,
            )
            not_self = query_ids[query_tile[query_idx]] != ids[row_tile[row_idx]]
            query_idx = query_tile[query_idx[not_self]]
            row_idx = row_tile[row_idx[not_self]]
            top_k.enter(
                query_idx,
                ids[row_idx],
                (queries[query_idx] * vectors[row_idx]).sum(axis=1),
            )
    query_idx, rank = np.nonzero(top_k.scores > -np.inf)
    columns = [
        query_ids[query_idx],
        top_k.ids[query_idx, rank],
        top_k.scores[query_idx, rank],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


class _TopK:
    """Tracks the top ``k`` scores and their ids for each query, in descending score order."""

    def __init__(self, n_queries: int, k: int):
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def enter(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        affected = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.append(np.repeat(affected, k), query_idx)
        ids = np.append(self.ids[affected], ids)
        scores = np.append(self.scores[affected], scores)
        order = np.lexsort((ids, -scores, query_idx))
        top = order[find_run_starts(query_idx[order])[:, np.newaxis] + np.arange(k)]
        self.ids[affected], self.scores[affected] = ids[top], scores[top]


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _TILE_ROWS] for start in range(0, len(rows), _TILE_ROWS)
    ]


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(rows, axis=1), np.finfo(np.float64).tiny)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter(F.col("vec_id") % 20 == 0))
