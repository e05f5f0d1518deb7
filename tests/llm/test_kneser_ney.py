"""Test the Kneser-Ney language model against a pure-Python reference implementation."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from doorstep.llm import hash_arrays
from doorstep.llm.hash_arrays import ShardedHashTable, get_shard_ids
from doorstep.llm.kneser_ney import language_model_scores, train_kneser_ney
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    add_extra_columns,
)

SCORE_COLUMNS = ["doc_id", "n_tokens", "n_known", "base_score", "score"]


class ReferenceKneserNey:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        self.seen = Counter(ngram[-1] for ngram in self.counts[order].elements())
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(ngram[1:] for ngram in self.counts[n + 1])
        self.discounts = {
            n: self.estimate(Counter(c.values())) for n, c in self.counts.items()
        }
        self.total = defaultdict(int)
        self.freed = defaultdict(float)
        for n, counts in self.counts.items():
            for ngram, count in counts.items():
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[n][min(count, 3)]

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[k] for k in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            ["start"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["end"]
        )
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.seen) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if context not in self.total:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (discounted_count + self.freed[context] * lower_order_prob) / self.total[
            context
        ]

    def scores(self, rows: list[tuple]) -> list[tuple]:
        smoothed_total = self.seen.total() + len(self.seen) + 1
        result = []
        for doc_id, text in rows:
            ngrams = self.ngrams(text)
            token_counts = [self.seen[ngram[-1]] for ngram in ngrams]
            base_score = math.fsum(
                math.log10((count + 1) / smoothed_total) for count in token_counts
            )
            score = math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams)
            result.append(
                (doc_id, len(ngrams), sum(map(bool, token_counts)), base_score, score)
            )
        return result


def test_reference_probabilities_sum_to_one():
    model = ReferenceKneserNey([generate_text(seed, 40, 12) for seed in range(20)], 3)
    for context in [
        ("start", "start"),
        (b"w1", b"w2"),
        (b"new", b"w3"),
        (b"w3", b"new"),
    ]:
        vocabulary = [*model.seen, b"unknown"]
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_scores_match_reference_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents", "doc_id", "text")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    model = ReferenceKneserNey(
        [text for doc_id, text in rows if not is_held_out[doc_id]], 3
    )
    result_df = language_model_scores(spark, sample_dir)
    assert_same_rows(result_df.select(SCORE_COLUMNS), model.scores(rows))
    expected = [(*assignment, model.seen.total()) for assignment in is_held_out.items()]
    assert_same_rows(result_df.select("doc_id", "held_out", "train_tokens"), expected)


@pytest.mark.parametrize("order, fan_out", [(1, 256), (2, 2), (4, 3)])
def test_scores_match_reference_with_multi_hop_shard_routing(
    awkward_session, order, fan_out
):
    rows = [(seed, generate_text(seed, seed, 15)) for seed in range(70)]
    train_df = documents(awkward_session, rows[:60])
    model = train_kneser_ney(train_df, order, shard_text_bytes=900, fan_out=fan_out)
    assert model.vocabulary.table.shards == 7
    expected = ReferenceKneserNey([text for _, text in rows[:60]], order).scores(rows)
    assert_same_rows(
        model.score(documents(awkward_session, rows)).select(SCORE_COLUMNS), expected
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*make_edge_case_rows(), (1, "THE the É é")]
    docs_df = add_extra_columns(
        documents(spark, rows), "address", "parcel", "score", "N_TOKENS"
    )
    result_df = train_kneser_ney(docs_df).score(docs_df)
    assert_same_rows(
        result_df.select(SCORE_COLUMNS),
        ReferenceKneserNey([text for _, text in rows], 3).scores(rows),
    )
    assert_extra_columns_preserved(result_df, "address", "parcel")


def test_handles_empty_input(spark):
    model = train_kneser_ney(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    scored_df = model.score(documents(spark, [(1, "a b")]))
    assert_same_rows(
        scored_df.select(*SCORE_COLUMNS, "perplexity"), [(1, 3, 0, 0.0, 0.0, 1.0)]
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_lookup_finds_stored_keys_but_not_adjacent_keys(
    spark, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda _: mounted)
    table = ShardedHashTable(tmp_path.as_uri(), shards=7, width=1, exact=True)
    random_values = np.random.default_rng(0).integers(2**62, size=3_000).tolist()
    counts = {2 * value: value for value in [*random_values, *range(1, 99), 2**63 - 1]}
    keys = np.array(sorted(counts), np.uint64)
    for shard in range(7):
        shard_keys = keys[get_shard_ids(keys, 7) == shard]
        table.write(shard, shard_keys, [shard_keys // 2])
    table.publish(spark)
    query_keys = np.concatenate([keys[::-1], keys + 1, keys[:9], keys // 4 * 7])
    assert table.look_up(query_keys).tolist() == [
        [counts.get(key, 0) for key in query_keys.tolist()]
    ]
