import json
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from homeworth.llm import jobs, queries, saving
from homeworth.llm.cli import main
from homeworth.llm.corpus import resolve_tokenizer_path
from homeworth.llm.language_id import identify_languages
from tests.llm.samples import (
    write_data_dir,
    make_edge_case_rows,
    generate_text,
    make_documents_table,
)

TOKENIZER_ARGS = [
    "--tokenizer",
    resolve_tokenizer_path(queries.PACKING_TOKENIZER),
    "--word-by-word",
]
VOCABULARY_ARGS = ["--vocabulary", resolve_tokenizer_path(queries.COUNTING_VOCABULARY)]


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_job(job, table_path, output_dir, *options):
        main(
            [
                job,
                "--table",
                str(table_path),
                "--out",
                str(tmp_path / output_dir),
                *map(str, options),
            ]
        )
        report = json.loads(capsys.readouterr().out)
        assert report == json.loads((tmp_path / output_dir / "report.json").read_text())
        return report

    return run_job


def write_documents(directory, rows):
    return f"{write_data_dir(directory, documents=make_documents_table(rows))}/documents.parquet"


def read_sorted_rows(path):
    return sorted(pq.read_table(path).to_pylist(), key=repr)


def test_chained_jobs_read_upstream_output(run, tmp_path):
    exact = run(
        "exact-dedup", write_documents(tmp_path, make_edge_case_rows()), "exact"
    )
    near = run("near-dedup", tmp_path / "exact/documents.parquet", "near")
    assert (exact, near) == (
        {"rows_read": 15, "rows_written": 9},
        {"rows_read": 9, "rows_written": 8},
    )
    counted = run(
        "token-counts", tmp_path / "near/documents.parquet", "counted", *VOCABULARY_ARGS
    )
    assert counted["tokens"] > counted["words"] > 30_000
    scored = run(
        "lm-scores",
        tmp_path / "counted/documents.parquet",
        "scored",
        "--held-out",
        "lang = 'zh'",
    )
    assert scored["rows_written"] == 8 and scored["mean_bits_per_byte"] > 0

    packed = run(
        "pack",
        tmp_path / "counted/documents.parquet",
        "packed",
        *TOKENIZER_ARGS,
        "--end-id",
        49_407,
    )
    sequences = pq.read_table(tmp_path / "packed/sequences.parquet")["ids"].to_pylist()
    token_ids = np.frombuffer(b"".join(sequences), "<u4")
    assert (len(token_ids), np.sum(token_ids == 49_407)) == (
        packed["tokens"],
        8,
    ) and packed["fill"] > 0.9


def test_mix_output_interleaves_sources_by_weight(run, tmp_path):
    rows = [
        (doc_id, "a" * 8192, "ka", source)
        for doc_id, source in enumerate(["web", "books", "spam"] * 30)
    ]
    run(
        "mix",
        write_documents(tmp_path, rows),
        "mixed",
        "--weights",
        '{"web": 3, "books": 1}',
    )
    sources = pq.read_table(tmp_path / "mixed/documents.parquet")["source"].to_numpy()
    assert len(sources) == 40 and set(sources) == {"web", "books"}
    assert np.abs(np.cumsum(sources == "web") - 0.75 * np.arange(1, 41)).max() < 1


@pytest.mark.parametrize(
    ("job", "table", "fitted_on", "result"),
    [
        ("line-dedup", "documents", {}, "documents"),
        ("languages", "documents", {}, "documents"),
        ("toxicity", "documents", {"--labels": "labels"}, "documents"),
        ("neighbours", "embeddings", {"--vectors": "embeddings"}, "neighbours"),
    ],
)
def test_saved_model_reproduces_output(
    run, data_dir, tmp_path, job, table, fitted_on, result
):
    table = f"{data_dir}/{table}.parquet"
    report = run(
        job,
        table,
        "fitted",
        *(f"{option}={data_dir}/{name}.parquet" for option, name in fitted_on.items()),
    )
    assert (
        run(job, table, "loaded", "--model", tmp_path / "fitted/model") == report
        and report["rows_written"] > 0
    )
    assert read_sorted_rows(tmp_path / f"loaded/{result}.parquet") == read_sorted_rows(
        tmp_path / f"fitted/{result}.parquet"
    )


def test_saved_language_id_model_classifies_stream(run, spark, tmp_path):
    rng = random.Random(0)
    table_path = write_documents(
        tmp_path,
        [
            (doc_id, generate_text(rng, 40, lang), lang)
            for doc_id, lang in enumerate(["ka", "lo"] * 20)
        ],
    )
    run("languages", table_path, "fitted")
    model = saving.load_language_id_model(spark, str(tmp_path / "fitted/model"))
    stream = spark.readStream.schema("text string, lang string").parquet(
        f"{tmp_path}/*.parquet"
    )
    writer = identify_languages(stream, model).writeStream.option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    assert (
        writer.trigger(availableNow=True)
        .start(str(tmp_path / "labelled"))
        .awaitTermination(120)
    )
    assert (
        spark.read.parquet(str(tmp_path / "labelled"))
        .filter("lang_pred = lang")
        .count()
        == 40
    )


@pytest.mark.parametrize(
    "job",
    [
        ["line-dedup"],
        ["languages"],
        ["token-counts", *VOCABULARY_ARGS],
        ["pack", *TOKENIZER_ARGS],
    ],
)
def test_empty_input_produces_empty_output(run, tmp_path, job):
    assert (
        run(job[0], write_documents(tmp_path, []), "empty", *job[1:])["rows_written"]
        == 0
    )


def test_rejects_existing_output_and_wrong_or_missing_model(run, spark, tmp_path):
    table_path = write_documents(tmp_path, [(1, "ka")])
    run("line-dedup", table_path, "lines")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("line-dedup", table_path, "lines")
    for model_dir in ("lines/model", "absent"):
        with pytest.raises(ValueError, match="no finished language code"):
            saving.load_language_id_model(spark, str(tmp_path / model_dir))
    with pytest.raises(ValueError, match="either labels or a model"):
        jobs.toxicity(spark.read.parquet(table_path), str(tmp_path / "toxicity"))
