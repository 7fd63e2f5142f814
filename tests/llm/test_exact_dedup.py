"""Tests for exact deduplication within a corpus and against previously indexed batches."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from salescast.llm.corpus import text_digest
from salescast.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparison import to_sorted_rows
from tests.faults import stopped_at
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
TEXTS = ["a", "A", "a ", "a", None, "", "é", "é", "a"]
EXPECTED_KEEP_IDS = [8, 1, 2, 8, 5, 5, 6, 7, 8]
EXPECTED = [
    (doc_id, keep_id, EXPECTED_KEEP_IDS.count(keep_id), doc_id == keep_id)
    for doc_id, keep_id in enumerate(EXPECTED_KEEP_IDS)
]


def test_keeps_largest_id_among_duplicates(spark):
    actual = to_sorted_rows(
        find_exact_duplicates(make_corpus(spark, TEXTS), DigestIndex(spark))
    )
    assert actual == [
        (*row, sha256((text or "").encode()).digest())
        for row, text in zip(EXPECTED, TEXTS)
    ]


def test_rerun_after_failure_between_loads_gives_same_result(spark):
    docs = make_corpus(spark, TEXTS)
    index = DigestIndex(spark, buckets=2)
    with stopped_at("salescast.llm.exact_dedup.DigestIndex.append", call=2):
        find_exact_duplicates(docs, index, loads=3)
    assert (
        to_sorted_rows(find_exact_duplicates(docs, index, loads=3), *RESULT_COLUMNS)
        == EXPECTED
    )
    assert index.entries().count() == len(set(EXPECTED_KEEP_IDS))


def test_reopened_index_rejects_known_texts_and_is_not_shuffled(
    spark, tmp_path, capsys
):
    original_index = DigestIndex(spark, tmp_path / "it's here", buckets=3)
    find_exact_duplicates(
        make_corpus(spark, [f"text {i}" for i in range(50)]), original_index, "monday"
    )
    spark.sql(f"DROP TABLE {original_index.table}")

    index = DigestIndex(spark, original_index.path, buckets=7)
    new_docs = make_corpus(spark, ["text 3", "new", "new"], [90, 91, 92])
    actual = to_sorted_rows(
        find_exact_duplicates(new_docs, index, "tuesday"), *RESULT_COLUMNS
    )
    assert actual == [(90, 3, 1, False), (91, 92, 2, False), (92, 92, 2, True)]
    assert index.buckets == 3
    digests_per_file = [
        pq.ParquetFile(path).read()["digest"].to_pylist()
        for path in tmp_path.rglob("part-*.parquet")
    ]
    assert (len(digests_per_file), sum(map(len, digests_per_file))) == (3 + 1, 51)
    assert all(digests == sorted(digests) for digests in digests_per_file)

    index.unseen(
        new_docs.select("doc_id", text_digest(new_docs).alias("digest"))
    ).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert "Exchange" not in plan[plan.rindex("+- Sort") :]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    deduplicated = drop_exact_duplicates(
        make_edge_case_corpus(spark), DigestIndex(spark)
    )
    expected = set(EDGE_CASE_ROWS) - {(1, None), (None, "the same row twice")}
    assert to_sorted_rows(deduplicated) == sort_rows(
        (*row, None, *CLASHING_COLUMNS) for row in expected
    )


def test_rejects_invalid_batch_name(spark):
    with pytest.raises(ValueError, match="name"):
        DigestIndex(spark).append(make_corpus(spark, []), "a/b")
