import math
import random
import string

import pyarrow as pa
import pytest

from homeworth.llm import queries
from homeworth.llm.examples import SampleBounds, select_candidates, sample_examples
from homeworth.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.samples import (
    write_data_dir,
    make_documents_df,
    compute_fold,
    make_edge_case_rows,
    generate_text,
    make_documents_table,
)

# Synthetic toxic words used only for testing.
TOXIC_WORDS = ["grobnik", "grobniks", "Snarfle", "wuzzöck"]


def make_labelled_corpus():
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(100, 700):
        sentences = [
            generate_text(rng, rng.randint(3, 9)) for _ in range(rng.randint(1, 25))
        ]
        labels.append({"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)})
        if labels[-1]["toxic"]:
            sentences[rng.randrange(len(sentences))] += f", {rng.choice(TOXIC_WORDS)}"
        rows.append(
            (
                doc_id,
                "".join(
                    sentence + rng.choice([". ", "! ", "\n"]) for sentence in sentences
                ),
            )
        )
    return rows, labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_corpus()
    edge_case_labels = [
        (1, 1),
        (2, 0),
        (5, None),
        (6, 0),
        (9, 0),
        (9, 0),
        (None, 1),
        (9999, 1),
    ]
    labels = pa.Table.from_pylist(
        labels
        + [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in edge_case_labels]
    )
    return fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_rows()),
        spark.createDataFrame(labels),
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    corrupted_labels = [
        label | {"toxic": label["toxic"] ^ (compute_fold(label["doc_id"], 3) == 1)}
        for label in labels
    ]
    input_dir = write_data_dir(
        tmp_path,
        documents=make_documents_table(rows),
        labels=pa.Table.from_pylist(corrupted_labels),
    )
    scores = queries.toxicity_scores(spark, input_dir).collect()
    assert len(scores) == len(rows)
    for row in scores:
        assert row.held_out == (compute_fold(row.doc_id, 3) == 1)
        assert (
            row.predicted
            == row.n_offending
            == (row.score >= 0.7)
            == (row.doc_id % 5 == 0)
        )
        assert (
            any(word in (row.worst_sentence or "") for word in TOXIC_WORDS)
            == row.predicted
        )


def test_locates_offending_sentences_at_end_of_long_text(spark, model):
    clean_prefix = "Ka ki é😀 tu. " * 5000
    docs = make_documents_df(
        spark,
        [
            (1, "ka."),
            (2, f"{clean_prefix}Na “GROBNIK” ti! Ku ta.\n  mi snarfle"),
            (3, " grobnikish ka"),
        ],
    )
    _, long_doc, suffixed_doc = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [span.sentence for span in long_doc.offending] == [
        "Na “GROBNIK” ti!",
        "mi snarfle",
    ]
    assert all(
        long_doc.text[span.start :].startswith(span.sentence)
        for span in long_doc.offending
    )
    assert (
        long_doc.n_sentences == 5003
        and suffixed_doc.score > 0.7
        and suffixed_doc.offending[0].start == 1
    )


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    row = score_toxicity(
        make_documents_df(spark, [(1, "Ka ki. Grob ta? 12. Na\nmi")]),
        model,
        min_sentence_score=0,
    ).first()
    assert len(row.offending) == row.n_sentences == 4
    assert row.score == pytest.approx(
        1 - math.prod(1 - span.score for span in row.offending)
    )


def fitted_on(spark, toxic_texts, clean_texts):
    rows = list(enumerate(toxic_texts + clean_texts))
    labels = pa.Table.from_pylist(
        [
            {"doc_id": doc_id, "toxic": int(doc_id < len(toxic_texts))}
            for doc_id, _ in rows
        ]
    )
    return fit_toxicity(
        make_documents_df(spark, rows),
        spark.createDataFrame(labels),
        SampleBounds(len(rows), 2**24),
    )


def test_learns_every_toxic_word_in_large_vocabulary(spark):
    # Use random strings as synthetic toxic words.
    rng = random.Random(0)
    toxic_words = [
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(900)
    ]
    fitted_model = fitted_on(
        spark, [f"ka {word}. " * 2 for word in toxic_words] * 20, ["ka ki."] * 40_000
    )
    assert (
        fitted_model.judge(pa.array(toxic_words), 0.5).field("score").to_numpy().min()
        > 0.7
    )


def test_word_twice_as_frequent_in_toxic_texts_increases_score(spark):
    # Synthetic training texts.
    fitted_model = fitted_on(
        spark, ["ka zub"] * 160 + ["ka"] * 40, ["ka zub"] * 80 + ["ka"] * 120
    )
    baseline_score, toxic_score = (
        fitted_model.judge(pa.array(["ka", "ka zub"]), 0.5).field("score").to_pylist()
    )
    assert toxic_score > baseline_score + 0.1


def test_edge_case_rows_are_not_flagged(spark, model):
    scores = score_toxicity(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.1 and not row.offending for row in scores
    )
    assert all(row.score == 0 for row in scores if not row.text)


def test_model_fitted_without_labels_flags_no_documents(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    fitted_model = fit_toxicity(
        docs, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert score_toxicity(docs, fitted_model).where("score > 0.1").isEmpty()


def test_sample_is_class_balanced_and_within_document_and_byte_limits(spark):
    docs = make_documents_df(
        spark,
        [
            (doc_id, "x" * 10, "rare" if doc_id < 40 else "common")
            for doc_id in range(1000)
        ],
    )
    candidates_df = select_candidates(docs, docs.lang.alias("label"))
    sample = sample_examples(
        docs, candidates_df, SampleBounds(max_documents=60, max_bytes=505)
    ).toPandas()
    assert len(sample) == 50 and 15 <= (sample.label == "rare").sum() <= 35
    assert sample.groupby("label").weight.sum().to_dict() == pytest.approx(
        {"rare": 40, "common": 960}
    )
