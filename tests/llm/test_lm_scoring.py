import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from homeworth.llm import queries
from homeworth.llm.block_lookup import LookupSizes
from homeworth.llm.lm_scoring import score_documents
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.samples import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words_of,
)


class ReferenceContextTree:
    """Standard bit-by-bit context-tree weighting; each node stores the log ratio of Pe to its children's probability."""

    def __init__(self, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_ratio = defaultdict(float)

    def read(self, text, learn):
        data = (
            b"\n" * self.depth + " ".join(words_of(ascii_lower(text))).encode() + b"\n"
        )
        steps = (
            (data[end - self.depth : end], f"{data[end]:08b}")
            for end in range(self.depth, len(data))
        )
        return sum(
            self.step(context, bits[:n], int(bits[n]), learn)
            for context, bits in steps
            for n in range(8)
        )

    def step(self, context, bit_prefix, bit, learn):
        weighted_prob = None
        for node in ((context[start:], bit_prefix) for start in range(self.depth + 1)):
            kt_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            child_prob = weighted_prob or kt_prob
            weight = (1 + math.tanh(self.log_ratio[node] / 2)) / 2
            weighted_prob = weight * kt_prob + (1 - weight) * child_prob
            self.log_ratio[node] += learn * math.log(kt_prob / child_prob)
            self.counts[node][bit] += learn
        return math.log10(weighted_prob)


@pytest.mark.parametrize(
    ("depth", "sizes"),
    [(2, LookupSizes()), (4, LookupSizes(block_bytes=500, shard_rows=900))],
)
def test_scores_match_sequential_reference(spark, depth, sizes):
    rng = random.Random(0)
    texts = [
        generate_text(rng, rng.randint(0, 25), rng.choice(["ka", "lo"]))
        for _ in range(40)
    ]
    texts += [
        None,
        "\x00\x00 KA\t\n😀",
        generate_text(rng, 5, "zh"),
        *["to be or not to be"] * 12,
    ]
    tree = ReferenceContextTree(depth)
    for doc_id, text in enumerate(texts):
        tree.read(text, learn=doc_id % 3 != 0)
    scores_df = score_documents(
        make_documents_df(spark, enumerate(texts)),
        F.col("doc_id") % 3 == 0,
        depth,
        sizes,
    )
    expected = [
        (doc_id, tree.read(text, learn=False)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(scores_df.select("doc_id", "score").collect(), expected)


def test_unigram_model_matches_reference_on_edge_cases(spark):
    tokenized_docs = [
        (doc_id, doc_id in (4, 7, 8), [*words_of(ascii_lower(text)), None])
        for doc_id, text, *_ in make_edge_case_rows()
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()

    def compute_expected_metrics(tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        return len(tokens), sum(token in counts for token in tokens), total, base_score

    actual = score_documents(
        make_documents_df(spark, make_edge_case_rows()), F.col("doc_id").isin(4, 7, 8)
    ).collect()
    assert_same_rows(
        [row[:6] for row in actual],
        [
            (doc_id, held_out, *compute_expected_metrics(tokens))
            for doc_id, held_out, tokens in tokenized_docs
        ],
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_documents(make_documents_df(spark, [(1, "ka ki")]), F.lit(True)).first()
    assert (row.n_known, row.train_tokens, row.base_score, row.bits_per_byte) == (
        0,
        0,
        0,
        pytest.approx(8),
    )


def test_compresses_held_out_text_and_reuses_exchange(spark, data_dir):
    scores_df = queries.language_model_scores(spark, data_dir)
    code_lengths = sorted(
        row.bits_per_byte for row in scores_df.collect() if row.held_out
    )
    assert code_lengths[len(code_lengths) // 2] < 3
    assert "ReusedExchange" in get_physical_plan(
        scores_df
    ) and "Broadcast" not in get_physical_plan(scores_df)
