"""Remove lines shared by many sites, such as cookie notices and footers, using only built-in Spark functions.

The threshold counts distinct sites rather than documents, so a line repeated within one site is kept. Each line's
sites are tracked in a HyperLogLog sketch, which has bounded size and can be merged both map-side before the
shuffle and across crawls. Lines whose estimate is too close to the threshold are counted exactly.

Lines are compared after trimming spaces, tabs and carriage returns. Blank lines are always kept. A document with a
null site is cleaned like any other but does not contribute to site counts. Null text is returned as an empty string,
and duplicate rows get identical results.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    zeroifnull,
)

from salescast.llm.corpus import store, text_digest, text_or_empty
from salescast.operators.joins import broadcast_if_small, union_all
from salescast.session import JOIN_CONFIG, default_settings

SKETCH_BITS = 12
# An estimate is trusted when it is this many standard errors away from the threshold.
SKETCH_MARGIN_STD_ERRORS = 6


def explode_site_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line with its text digest (``key``), ``site``, ``number`` and ``line_hash``."""
    keyed_docs = docs.select(
        text_digest(docs), docs[site_col].cast("string"), _split_lines(docs)
    ).toDF("key", "site", "lines")
    lines = keyed_docs.select(
        "key", "site", posexplode("lines").alias("number", "line")
    )
    trimmed = btrim("line", lit(" \t\r"))
    return lines.filter(trimmed != "").select(
        "key", "site", "number", unhex(md5(trimmed)).alias("line_hash")
    )


def build_site_sketches(lines: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sites for each ``line_hash``."""
    return lines.groupBy("line_hash").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch")
    )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches from several crawls; a site that appears in more than one counts once."""
    return (
        union_all(sketches)
        .groupBy("line_hash")
        .agg(hll_union_agg("sketch").alias("sketch"))
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` on at least ``min_sites`` sites, with ``n_sites`` and whether it is ``exact``."""
    if min_sites < 2:
        raise ValueError("A line is shared only if it is on at least two sites.")
    margin = SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites
    n_sites = col("n_sites")
    estimates = build_site_sketches(lines, sketch_bits).select(
        "line_hash", hll_sketch_estimate("sketch").alias("n_sites")
    )
    candidates = store(estimates.filter(n_sites >= math.floor(min_sites - margin)))
    is_above_margin = n_sites > math.ceil(min_sites + margin)
    borderline_lines = lines.join(
        broadcast_if_small(candidates.filter(~is_above_margin).select("line_hash")),
        "line_hash",
        "left_semi",
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        count_distinct("site").alias("n_sites")
    )
    confirmed_lines = exact_counts.filter(n_sites >= min_sites).withColumn(
        "exact", lit(True)
    )
    return confirmed_lines.unionByName(
        candidates.filter(is_above_margin).withColumn("exact", lit(False))
    )


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = 5,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites; return ``doc_id, text, n_lines, n_removed`` per document.

    Counting uses only hashes and line numbers. Texts are shuffled at most once, to join the line numbers to remove.
    """
    lines = store(explode_site_lines(docs, site_col))
    # The exact counts would otherwise reuse the join's partitioning, which stops Spark from splitting skewed keys.
    with default_settings(docs.sparkSession, JOIN_CONFIG):
        boilerplate_hashes = broadcast_if_small(
            find_boilerplate_lines(lines, min_sites, sketch_bits).select("line_hash")
        )
    removals = (
        lines.join(boilerplate_hashes, "line_hash", "left_semi")
        .groupBy("key")
        .agg(collect_set("number").alias("removed"))
    )
    texts = docs.select(
        docs["doc_id"],
        text_digest(docs).alias("key"),
        text_or_empty(docs).alias("text"),
    )
    joined_df = texts.join(broadcast_if_small(removals), "key", "left")
    docs_with_lines = joined_df.withColumn("lines", _split_lines(joined_df))
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return docs_with_lines.select(
        "doc_id",
        when(isnull("removed"), col("text")).otherwise(cleaned_text).alias("text"),
        when(col("text") == "", 0)
        .otherwise(size("lines"))
        .cast("long")
        .alias("n_lines"),
        zeroifnull(array_size("removed")).cast("long").alias("n_removed"),
    )


def _split_lines(docs: DataFrame) -> Column:
    return split(text_or_empty(docs), "\n")
