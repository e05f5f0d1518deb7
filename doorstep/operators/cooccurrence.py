"""Exact top-N co-occurrence: for each member, the partners that share the most baskets with it.

Generating all pairs in a basket is quadratic, and one basket may hold a third of all rows. Almost
none of those pairs can reach the top N, so they are pruned. A member's path is its list of large
baskets, largest first. If more than N members with smaller IDs have the same path prefix, they all
outrank it wherever only those baskets are shared. Those baskets therefore skip it as a candidate
partner and are counted only for pairs generated by another basket, which keeps the result exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.frames import lookup_join, top_n_per_key
from doorstep.session import checkpoint_df

# Performance tuning only; these settings do not affect the result.
LARGE_BASKET_THRESHOLD = 64
PATH_LENGTH = 16
MEMBERS_PER_LANE = 1_024


def find_top_cooccurrences(
    memberships: DataFrame, places: int, large_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Return each member's top ``places`` partners, given distinct ``(basket, member)`` rows.

    The result has ``member``, ``partner``, ``shared`` and ``rank``. Ties in the number of shared
    baskets are broken by ascending partner.
    """
    pair_counts = count_candidate_pairs(memberships, places, large_basket)
    return top_n_per_key(
        pair_counts, ["member"], [F.desc("shared"), "partner"], places, "rank"
    )


def count_candidate_pairs(
    memberships: DataFrame, places: int, large_basket: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Count ``shared`` baskets for a superset of each member's top ``places`` pairs."""
    basket_sizes = memberships.groupBy("basket").agg(F.count("*").alias("size"))
    sized = checkpoint_df(lookup_join(memberships, basket_sizes, ["basket"], "inner"))
    large = sized.filter(F.col("size") > large_basket)
    pruned = checkpoint_df(
        _find_prunable_memberships(large, places).toDF("basket", "partner")
    )
    candidates = sized.withColumnRenamed("member", "partner").join(
        pruned, pruned.columns, "anti"
    )

    pairs = (
        _generate_pairs(sized, candidates)
        .groupBy("member", "partner")
        .agg(F.count("*").alias("shared"))
    )
    uncounted = lookup_join(
        lookup_join(pairs, pruned, ["partner"], "inner"),
        large,
        ["member", "basket"],
        "left_semi",
    )
    return (
        pairs.unionByName(
            uncounted.select("member", "partner", F.lit(1).alias("shared"))
        )
        .groupBy("member", "partner")
        .agg(F.sum("shared").alias("shared"))
    )


def _find_prunable_memberships(memberships: DataFrame, places: int) -> DataFrame:
    """Return the large-basket memberships that can be skipped as candidate partners.

    Each path prefix retains ``places + 1`` members because a member cannot be its own partner.
    """
    ranked = top_n_per_key(
        memberships, ["member"], [F.desc("size"), "basket"], PATH_LENGTH, "step"
    )
    window = Window.partitionBy("member").orderBy("step")
    paths = ranked.select(
        "basket", "member", F.collect_list("basket").over(window).alias("path")
    )
    top_members = top_n_per_key(paths, ["path"], ["member"], places + 1, "place")
    return ranked.select("basket", "member").join(
        top_members, ["basket", "member"], "anti"
    )


def _generate_pairs(memberships: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each member with the candidate partners in its baskets, salting large baskets."""
    num_salts = F.ceil(F.col("size") / MEMBERS_PER_LANE)
    salt = F.pmod(F.xxhash64("member"), num_salts)
    all_salts = F.sequence(F.lit(0), num_salts - 1)
    members = memberships.select("basket", "member", salt.alias("lane"))
    partners = candidates.select(
        "basket", "partner", F.explode(all_salts).alias("lane")
    )
    return members.join(partners, ["basket", "lane"]).filter(
        F.col("member") != F.col("partner")
    )
