"""Tests for removing boilerplate lines shared across many sites."""

from pyspark.sql.functions import hll_sketch_estimate

from salescast.llm.boilerplate import (
    merge_sketches,
    remove_boilerplate,
    explode_site_lines,
    build_site_sketches,
    find_boilerplate_lines,
)
from salescast.operators.joins import broadcast_if_small
from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
)


def make_pages_with_shared_lines(spark, n_sites, first=0):
    """Return the exploded lines of one page per site, where ``line k`` appears on the first k sites."""
    texts = [
        "\n".join(f"line {k}" for k in range(site + 1, n_sites + 1))
        for site in range(n_sites)
    ]
    return explode_site_lines(
        make_corpus(
            spark, texts, source=[f"site {first + site}" for site in range(n_sites)]
        )
    )


def test_threshold_counts_distinct_sites_not_occurrences(spark, capsys):
    texts = [
        "Cookies!\nown\n\nhouse style",
        " Cookies!\r\n\nCookies!",
        "Cookies!",
        "house style\nCookies!\npair",
    ]
    texts += ["house style\npair"] * 5
    docs = make_corpus(
        spark, texts, source=["a", "b", "c", None, "a", "a", "a", "a", "b"]
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert to_sorted_rows(cleaned)[:5] == [
        (0, "own\n\nhouse style", 4, 1),
        (1, "", 3, 2),
        (2, "", 1, 1),
        (3, "house style\npair", 3, 1),
        (4, "house style\npair", 2, 0),
    ]
    cleaned.explain()
    assert "Python" not in capsys.readouterr().out


def test_exact_counts_correct_sketch_error_near_threshold(spark, as_if_large):
    boilerplate = find_boilerplate_lines(
        make_pages_with_shared_lines(spark, 300), min_sites=60, sketch_bits=6
    ).collect()
    assert len(boilerplate) == 300 - 59
    assert sorted(row.n_sites for row in boilerplate if row.exact)[:10] == list(
        range(60, 70)
    )
    assert sum(not row.exact for row in boilerplate) > 100


def test_site_count_uses_skew_join_for_hot_key(
    spark, as_if_large, configure, monkeypatch, capsys
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.files.minPartitionNum": "4",
        }
    )

    def explain_and_broadcast(df):
        df.collect()
        df.explain()
        return broadcast_if_small(df)

    monkeypatch.setattr(
        "salescast.llm.boilerplate.broadcast_if_small", explain_and_broadcast
    )
    texts = ["Cookies!\n" * 500 + f"page {page}" for page in range(200)]
    docs = make_corpus(
        spark, texts, source=[f"site {page % 5}" for page in range(200)]
    ).repartition(4)
    assert to_sorted_rows(remove_boilerplate(docs), "doc_id", "text") == [
        (page, f"page {page}") for page in range(200)
    ]
    (count_plan,) = (
        plan
        for plan in capsys.readouterr().out.split("== Physical Plan ==")
        if "count(distinct" in plan
    )
    assert "Join(skew=true) [line_hash#" in count_plan


def test_merges_sketches_from_two_crawls(spark):
    merged = merge_sketches(
        build_site_sketches(make_pages_with_shared_lines(spark, 4)),
        build_site_sketches(make_pages_with_shared_lines(spark, 4, first=2)),
    )
    assert to_sorted_rows(merged.select(hll_sketch_estimate("sketch"))) == [
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_preserves_edge_case_rows(spark):
    cleaned = remove_boilerplate(make_edge_case_corpus(spark), min_sites=2)
    assert to_sorted_rows(cleaned, "doc_id", "text", "n_removed") == sort_rows(
        (doc_id, text or "", 0) for doc_id, text in EDGE_CASE_ROWS
    )
