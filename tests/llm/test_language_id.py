import random

import numpy as np
import pytest

from homeworth.llm import queries
from homeworth.llm.language_id import (
    LanguageIdModel,
    drop_unidentified,
    fit_language_id_model,
    identify_languages,
    make_codewords,
)
from tests.llm.samples import (
    SYLLABLES,
    write_data_dir,
    make_documents_df,
    compute_fold,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    make_documents_table,
)


@pytest.fixture(scope="module")
def code(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, generate_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20, 100)
    ]
    return fit_language_id_model(make_documents_df(spark, rows + make_edge_case_rows()))


@pytest.mark.parametrize("n_languages", [4, 5, 12, 60])
def test_corrects_any_single_classifier_error(n_languages):
    codewords = make_codewords(n_languages, np.random.default_rng(0))
    model = LanguageIdModel((), codewords, np.zeros(0), np.ones(codewords.shape))
    for flip_mask in 1 - 2 * np.eye(codewords.shape[1]):
        assert model.distances(codewords * flip_mask).argmin(axis=1).tolist() == list(
            range(n_languages)
        )


def test_downweights_unreliable_classifiers():
    codewords = np.array([[1, 1, 1], [-1, -1, -1]])
    margins = np.array([[1.0, -1, -1]])
    uniform, weighted = (
        LanguageIdModel((), codewords, np.zeros(0), np.array([w, w]))
        for w in ([1, 1, 1], [8, 1, 1])
    )
    assert (
        uniform.distances(margins).argmin(),
        weighted.distances(margins).argmin(),
    ) == (1, 0)


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    rows = read_stored_rows(data_dir)
    masked_rows = [
        (doc_id, text, "hidden" if compute_fold(doc_id, 5) == 0 else lang)
        for doc_id, text, lang, _ in rows
    ]
    predictions = queries.document_languages(
        spark, write_data_dir(tmp_path, documents=make_documents_table(masked_rows))
    ).collect()
    labels = {doc_id: lang for doc_id, _, lang, _ in rows}
    assert all(
        row.held_out == (compute_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        len(predictions) == len(rows)
        and np.mean(
            [r.lang_pred == labels[r.doc_id] for r in predictions if r.held_out]
        )
        >= 0.97
    )


def test_flags_only_balanced_language_mixtures_as_ambiguous(spark, code):
    rng = random.Random(1)
    ka_words = generate_text(rng, 400, "ka").split()
    lo_words = generate_text(rng, 400, "lo").split()
    docs = make_documents_df(
        spark, [(n, " ".join(ka_words[:n] + lo_words[n:])) for n in range(401)]
    )
    flagged = identify_languages(docs, code).filter("ambiguous").collect()
    assert flagged and all(
        120 < row.doc_id < 280 and {row.lang_pred, row.runner_up} == {"ka", "lo"}
        for row in flagged
    )
    assert drop_unidentified(docs, code).count() == 401 - len(flagged)


def test_handles_edge_case_rows(spark, code):
    predictions = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), code
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.rejected) == (row.lang, False)
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_learns_language_from_single_long_text_without_spaces(spark):
    rng = random.Random(0)
    unsegmented_text = "".join(rng.choices("山川田中本日月火", k=300_000))
    model = fit_language_id_model(
        make_documents_df(
            spark, [(1, unsegmented_text, "ja"), (2, generate_text(rng, 200), "ka")]
        )
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "日本山中"), (2, "kaki tuna")]), model
    )
    assert dict(predictions_df.select("doc_id", "lang_pred").collect()) == {
        1: "ja",
        2: "ka",
    }


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0, False)), ("ka", ("ka", 1, False))]
)
def test_handles_fewer_than_two_languages(spark, lang, expected):
    docs = make_documents_df(spark, [(1, "ka ki", lang)])
    row = identify_languages(docs, fit_language_id_model(docs)).first()
    assert (row.lang_pred, row.score, row.rejected) == expected
