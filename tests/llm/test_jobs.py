"""Tests for the corpus jobs and pipeline on sample data, injected cases and empty input. Injected data is synthetic."""

import random
import re
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from salescast.cli import build_parser, discover_jobs
from salescast.llm import jobs, jobs_sql
from salescast.llm.corpus import store
from tests.comparison import assert_same_table, to_sorted_rows
from tests.faults import simulate_executor_loss
from tests.llm.corpora import EDGE_CASE_ROWS, make_edge_case_corpus, generate_words
from tests.llm.test_packing import count_sequences
from tests.llm.test_personal_data import plain_spans

JOBS = discover_jobs([jobs])
STATEMENTS = {
    "exact_copies": jobs_sql.EXACT_DUPLICATES_SQL,
    "texts_without_boilerplate": jobs_sql.REMOVE_BOILERPLATE_SQL,
    "near_copy_components": jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
}


def run_all_jobs(spark, data_dir):
    """Run all jobs concurrently, since a single small job leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                JOBS,
                pool.map(
                    lambda job: job(spark, str(data_dir)).toArrow(), JOBS.values()
                ),
            )
        )


def checksum(ids):
    return crc32(b"".join(token_id.to_bytes(4, "little") for token_id in ids))


@pytest.fixture(scope="module")
def results(spark, sample_shop):
    return {
        name: table.sort_by("doc_id")
        for name, table in run_all_jobs(spark, sample_shop).items()
    }


@pytest.fixture(scope="module")
def documents(sample_shop):
    return pq.read_table(f"{sample_shop}/documents.parquet").sort_by("doc_id")


@pytest.fixture(scope="module")
def texts(documents):
    return documents["text"].to_pylist()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, documents, name):
    with duckdb.connect() as connection:
        assert_same_table(
            results[name],
            pa.table(connection.register("documents", documents).sql(STATEMENTS[name])),
        )


def test_toxicity_reports_holdout_split_and_predictions(results):
    for row in results["toxicity_scores"].to_pylist():
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.5)


def test_toxicity_generalizes_to_holdout_without_label_leakage(
    spark, busy_shop, tmp_path
):
    labels = pq.read_table(f"{busy_shop}/labels.parquet").to_pandas()
    is_held_out = labels.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % 5 == 0)
    labels.assign(toxic=labels.toxic ^ is_held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{busy_shop}/documents.parquet")
    scored = (
        jobs.toxicity_scores(spark, str(tmp_path)).toPandas().merge(labels[is_held_out])
    )
    assert scored.predicted[scored.toxic == 1].mean() >= 0.6
    assert scored.predicted[scored.toxic == 0].mean() <= 0.02


def test_detects_license_lines(results, texts):
    detected = results["license_findings"]["licenses"].to_pylist()
    for keyword, license_id in {
        "apache": "Apache-2.0",
        "gnu": "GPL-3.0",
        "by-nc": "CC-BY-NC-4.0",
        "released": "MIT",
    }.items():
        assert [license_id in licenses for licenses in detected] == [
            keyword in text.lower() for text in texts
        ]


def test_token_export(results, texts, plain_ids):
    ids = [[*plain_ids(text), 2] for text in texts]
    exported = results["token_export"].to_pydict()
    assert exported["ids_crc32"] == list(map(checksum, ids))
    assert exported["start"] == [0, *accumulate(map(len, ids[:-1]))]


def test_personal_data_spans(results, texts):
    for row, text in zip(
        results["personal_data_spans"].to_pylist(), texts, strict=True
    ):
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in plain_spans(text)
        )
        assert row["base_sha256"] == sha256(
            expected_spans.encode()
        ).hexdigest() and row["spans"].startswith(expected_spans)
        assert all(
            row[f"n_{kind}"] == expected_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )


def test_best_segmentations(results, texts):
    assert results["best_segmentations"]["round_trip"].to_pylist() == [True] * 4 * len(
        texts
    )


def test_packed_pieces(results, texts, plain_ids):
    pieces = results["packed_pieces"].to_pandas().sort_values(["doc_id", "piece"])
    documents = [[*plain_ids(text), 0] for text in texts]
    expected = [
        (start, checksum(ids[start : start + 2048]))
        for ids in documents
        for start in range(0, len(ids), 2048)
    ]
    assert list(zip(pieces.start, pieces.ids_crc32)) == expected
    assert (
        count_sequences(pieces.itertuples(), 2048) <= 1.05 * pieces.length.sum() / 2048
    )


def test_empty_input_returns_no_rows_with_same_schema(
    spark, sample_shop, results, tmp_path
):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{sample_shop}/{name}").slice(0, 0), tmp_path / name
        )
    for name, table in run_all_jobs(spark, tmp_path).items():
        assert_same_table(table, results[name].slice(0, 0))
    assert_same_table(
        corpus_pipeline.run(spark, str(tmp_path)).drop("ids"),
        results["packed_pieces"].slice(0, 0),
    )


def test_pipeline_applies_every_stage_despite_executor_loss(
    spark, tmp_path, plain_ids, monkeypatch
):
    rng = random.Random(11)
    texts = {
        doc_id: " ".join(generate_words(rng, 80) + ["grobnak"] * 3 * (doc_id % 4 == 0))
        for doc_id in range(100, 300)
    }
    texts |= {
        301: texts[101],
        302: texts[102] + " indeed",
        303: "Write to kim@example.org today.",
    }
    docs = make_edge_case_corpus(spark, [*texts.items(), *EDGE_CASE_ROWS])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = {
        "doc_id": range(100, 260),
        "toxic": [int(doc_id % 4 == 0) for doc_id in range(100, 260)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    stages = []

    def store_after_executor_loss(df):
        simulate_executor_loss(spark)
        stages.append(store(df))
        return stages[-1]

    monkeypatch.setattr(corpus_pipeline, "store", store_after_executor_loss)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(stage.dtypes == docs.dtypes for stage in stages[:-1])
    remaining_ids = [
        {row.doc_id for row in stage.select("doc_id").collect()} & texts.keys()
        for stage in stages
    ]
    non_toxic_ids = {doc_id for doc_id in texts if doc_id % 4}
    assert remaining_ids == [
        non_toxic_ids,
        non_toxic_ids - {101},
        *[non_toxic_ids - {101, 302}] * 3,
    ]
    redacted = to_sorted_rows(stages[3], "doc_id", "text")
    assert (303, "Write to <EMAIL> today.") in redacted
    assert sum(piece.length for piece in pieces) == sum(
        len(plain_ids(text)) + 1 for _, text in redacted
    )


def test_readme_lists_every_job_and_example_runs(spark, sample_shop, tmp_path):
    readme = Path(corpus_pipeline.__file__).with_name("README.md").read_text()
    assert [
        name
        for name in JOBS
        if f"`{name}`" not in readme or name not in build_parser([jobs]).format_help()
    ] == []
    (example,) = (
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if "salescast.llm" in code
    )
    namespace = {"spark": spark, "data_dir": sample_shop, "index_dir": tmp_path}
    exec(example, namespace)
    assert namespace["sequences"].selectExpr("max(length(ids))").first()[0] == 2048 * 4
