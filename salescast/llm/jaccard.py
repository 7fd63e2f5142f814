"""Cluster near-duplicates using an exact Jaccard self-join on word shingles with adaptive prefix filtering.

Shingles are ordered by ascending frequency. Two similar sets must share a token in their prefixes, so candidates come
from an equi-join on prefix tokens. Each document extends its prefix as far as the estimated cost of its candidates
justifies, and a pair is verified only if it shares correspondingly more prefix tokens. See Wang, Li and Feng, "Can we
beat the prefix filtering?" (2012), and for the positional filter Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008).

A cluster of thousands of near-duplicates has millions of links (matching pairs), nearly all redundant, so the join
runs in two passes. The first compares each set only with the most central set for each of its tokens, which merges
most of a cluster. The second runs the full join between the resulting equivalence classes and skips pairs within a
class. No link between classes is missed.

Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than the shingle size is a single shingle.
A null text or one without words has an empty shingle set, which matches nothing.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from salescast.llm.arrays import lengths_to_offsets, concat_ranges, row_numbers, unpack
from salescast.llm.components import connected_components
from salescast.llm.corpus import filter_kept_rows
from salescast.llm.shingles import BLOCK_BYTES, SimilarityConfig, rank_shingles
from salescast.operators.joins import broadcast_if_small, allow_skew_split
from salescast.runtime import checkpoint
from salescast.session import JOIN_CONFIG, default_settings

# Verification is partitioned into tiles. These are the (min, max) target shingle counts for each side of a tile.
TILE_SHINGLES = (1 << 14, 1 << 20)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size, kept`` and the text ``digest`` for each document.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks one row with that id. Null ids
    are ignored, so ``component_id`` is null only if every id in the component is null.

    ``count_links`` adds ``n_links``, the exact number of other documents that each one matches. This compares all
    pairs of distinct sets within a component: memory stays bounded, but run time is quadratic in their number.
    """
    with default_settings(docs.sparkSession, JOIN_CONFIG):
        ranked = rank_shingles(docs, similarity, block_bytes)
        sets = ranked.filter(isnotnull("set_digest"))
        distinct_sets = sets.groupBy("set_digest", "size").agg(
            F.min("node").alias("node")
        )
        classes = checkpoint(
            distinct_sets.withColumns({"class": col("node"), "alone": lit(True)})
        )
        for select_indexed in (_select_central_cells, lambda cells: cells):
            pairs = _find_candidate_pairs(sets, classes, similarity, select_indexed)
            links = _verify_pairs(
                _filter_by_prefix_overlap(pairs, sets, similarity),
                sets,
                classes,
                similarity,
            )
            classes = checkpoint(_merge_classes(classes, connected_components(links)))

    counted = (
        _with_link_counts(sets, classes, similarity)
        if count_links
        else classes.withColumn("n_links", lit(0))
    )
    members = sets.join(counted.select("set_digest", "class", "n_links"), "set_digest")
    first_member = F.min(struct(isnull("doc_id"), "doc_id", "node"))
    groups = members.groupBy("class").agg(
        first_member.alias("first"), count("*").alias("component_size")
    )
    is_first = col("node") == col("first.node")
    clustered = members.join(allow_skew_split(groups, "class"), "class").select(
        "doc_id",
        "size",
        col("first.doc_id"),
        "component_size",
        is_first,
        "digest",
        "n_links",
    )
    empty_docs = ranked.filter(isnull("set_digest")).select(
        "doc_id", "size", "doc_id", lit(1), lit(True), "digest"
    )
    columns = (
        "doc_id",
        "n_shingles",
        "component_id",
        "component_size",
        "kept",
        "digest",
    )
    result = clustered.toDF(*columns, "n_links").union(
        empty_docs.toDF(*columns).withColumn("n_links", lit(0))
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id from each cluster of near-duplicates in ``docs``."""
    return filter_kept_rows(docs, find_near_duplicates(docs, similarity))


def _find_candidate_pairs(
    sets: DataFrame,
    classes: DataFrame,
    similarity: SimilarityConfig,
    select_indexed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``(probe, target)`` class pairs that share a prefix token and pass the positional filter.

    Postings are aggregated into one cell per token and class, holding the minimum set ``size`` and the maximum
    number of shingles remaining from that token onward (``left``).
    """
    ratio = similarity.ratio
    size = col("size")
    remaining = col("left")
    min_length = (
        expr(f"size * {ratio.denominator - ratio.numerator} div {ratio.denominator}")
        + 1
        - col("n_unique")
    )
    prefixes = sets.select(
        "node", "n_unique", F.slice("prefix", 1, min_length.cast("int")).alias("tokens")
    )
    postings = prefixes.join(classes, "node").select(
        "*", posexplode("tokens").alias("place", "token")
    )
    cells = postings.groupBy("token", "class", "alone").agg(
        F.min(size).alias("size"),
        F.max(size - col("n_unique") - col("place")).alias("left"),
    )
    cells = checkpoint(allow_skew_split(cells, "token"))
    # The smaller set of a matching pair also passes the filter against a set of its own size, so index only such cells.
    indexed = select_indexed(cells.filter(similarity.reached(remaining, size, size)))
    joined = cells.join(
        indexed.select(
            "token", struct("class", "alone", "size", "left").alias("other")
        ),
        "token",
    )
    can_match = similarity.reached(
        least(remaining, "other.left"), size, col("other.size")
    )
    pairs = joined.filter((col("class") != col("other.class")) & can_match).select(
        greatest("class", "other.class").alias("probe"),
        least("class", "other.class").alias("target"),
        (col("alone") & col("other.alone")).alias("alone"),
    )
    return pairs.distinct()


def _select_central_cells(cells: DataFrame) -> DataFrame:
    """For each token, select the cell with the smallest fraction of rarer shingles preceding that token."""
    ranking = struct(col("left") / col("size"), "class", "alone", "size", "left")
    best = cells.groupBy("token").agg(F.max(ranking).alias("best"))
    return allow_skew_split(
        best.select("token", "best.class", "best.alone", "best.size", "best.left"),
        "token",
    )


def _filter_by_prefix_overlap(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose extended prefixes share enough tokens. Merged classes have no single prefix and always pass.

    After the prefix that ends first, any further overlap is bounded by that document's suffix length. Each token
    added to a prefix therefore raises the required number of matches by one.
    """
    suffix_length = col("size") - col("n_unique") - F.size("prefix")
    prefix_info = struct("size", "prefix", suffix_length.alias("beyond"))
    for side, alias in (("probe", "one"), ("target", "other")):
        pairs = pairs.join(
            sets.select(col("node").alias(side), prefix_info.alias(alias)), side
        )
    max_overlap = F.size(array_intersect("one.prefix", "other.prefix")) + greatest(
        "one.beyond", "other.beyond"
    )
    can_match = similarity.reached(max_overlap, col("one.size"), col("other.size"))
    return pairs.filter(~col("alone") | can_match).select("probe", "target")


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the class ``pairs`` in which at least one pair of members reaches the similarity threshold.

    The higher-degree class of each pair becomes the target. Its members are compared with all of its probe sets in
    tiles of bounded size, so that a set is shuffled once per tile rather than once per pair.
    """
    class_targets = _orient_pairs_by_degree(checkpoint(pairs)).select(
        explode(array("probe", "target")).alias("class"), "target"
    )
    assignments = checkpoint(
        class_targets.distinct().join(classes.select("class", "node", "size"), "class")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_matching_probes(tile, similarity)

    tiled_sets = sets.select("node", "size", "shared").join(
        broadcast_if_small(_assign_tiles(assignments)), "node"
    )
    return tiled_sets.groupBy("target", "row", "column").applyInArrow(
        verify_tile, "class long, target long"
    )


def _with_link_counts(
    sets: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``n_links`` to each distinct set in the final ``classes``.

    Each set probes its own class, with target sets weighted by their document counts. Tiles return partial sums
    rather than pairs.
    """
    doc_counts = allow_skew_split(
        sets.groupBy("set_digest").agg(count("*").alias("copies")), "set_digest"
    )
    weighted = checkpoint(classes.join(doc_counts, "set_digest"))
    merged = weighted.filter(~col("alone"))
    targets = merged.select("node", "size", "class", col("class").alias("target"))
    tiles = _assign_tiles(targets.union(targets.withColumn("class", lit(-1))))

    def count_in_tile(tile: pa.Table) -> pa.Table:
        return _count_links(tile, similarity)

    tiled_sets = (
        sets.select("node", "size", "shared")
        .join(merged.select("node", "copies"), "node")
        .join(tiles, "node")
    )
    partial_sums = tiled_sets.groupBy("target", "row", "column").applyInArrow(
        count_in_tile, "node long, similar long"
    )
    totals = partial_sums.groupBy("node").agg(F.sum("similar").alias("similar"))
    n_links = zeroifnull("similar") + col("copies") - 1
    return checkpoint(
        weighted.join(totals, "node", "left").withColumn("n_links", n_links)
    )


def _assign_tiles(assignments: DataFrame) -> DataFrame:
    """Replicate each target set across one row of the target class's tile grid, and each probe across one column."""
    is_target = col("class") == col("target")
    size = col("size")
    target_size = F.sum(when(is_target, size))
    probe_size = F.sum(when(~is_target, size))
    shape = [
        _num_splits(target_size, probe_size).alias("n_rows"),
        _num_splits(probe_size, target_size).alias("n_columns"),
    ]
    tiled = assignments.join(
        allow_skew_split(assignments.groupBy("target").agg(*shape), "target"), "target"
    )
    for axis, length, is_hashed in (
        ("row", col("n_rows"), is_target),
        ("column", col("n_columns"), ~is_target),
    ):
        hashed_index = array(pmod(xxhash64("node"), length))
        all_indices = sequence(lit(0), length - 1)
        tiled = tiled.withColumn(
            axis, explode(when(is_hashed, hashed_index).otherwise(all_indices))
        )
    return tiled.select("node", "class", "target", "row", "column")


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    endpoints = pairs.select(explode(array("probe", "target")).alias("class"))
    degrees = allow_skew_split(
        endpoints.groupBy("class").agg(count("*").alias("load")), "class"
    )
    for side in ("probe", "target"):
        sort_key = struct("load", "class").alias(f"{side}_load")
        pairs = pairs.join(degrees.select(col("class").alias(side), sort_key), side)
    sort_cols = ("probe_load", "target_load")
    return pairs.select(
        least(*sort_cols)["class"].alias("probe"),
        greatest(*sort_cols)["class"].alias("target"),
    )


def _num_splits(n_shingles: Column, n_opposite: Column) -> Column:
    """Return the split count for one side. Splits as large as the opposite side keep that side's replication cheap."""
    return ceil(
        n_shingles
        / least(greatest(n_opposite, lit(TILE_SHINGLES[0])), lit(TILE_SHINGLES[1]))
    )


def _find_matching_probes(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the probes in a tile that match at least one of its target sets."""
    targets, probes = _split_tile_sides(tile)
    has_match = np.array(
        [mask.any() for mask in _iter_match_masks(targets, probes, similarity)], bool
    )
    return probes.select(["class", "target"]).filter(has_match)


def _count_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """For each probe in a tile, sum the document counts of its matching target sets, excluding self-matches."""
    targets, probes = _split_tile_sides(tile)
    target_nodes = targets["node"].to_numpy()
    doc_counts = targets["copies"].to_numpy()
    probe_masks = zip(
        probes["node"].to_pylist(), _iter_match_masks(targets, probes, similarity)
    )
    match_counts = np.array(
        [doc_counts[mask & (target_nodes != node)].sum() for node, mask in probe_masks],
        np.int64,
    )
    return pa.table({"node": probes["node"], "similar": match_counts})


def _split_tile_sides(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_target = pc.equal(tile["class"], tile["target"])
    return tile.filter(is_target), tile.filter(pc.invert(is_target))


def _iter_match_masks(
    targets: pa.Table, probes: pa.Table, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Yield a boolean mask of the matching targets for each probe, based on exact overlap counts.

    Targets are near-duplicates of each other, so for a token that most of them contain, the inverted index stores
    the few targets that lack it instead.
    """
    if not (len(targets) and len(probes)):
        yield from np.zeros((len(probes), len(targets)), bool)
        return
    (flat, offsets), target_sizes = (
        unpack(targets["shared"], "u8"),
        targets["size"].to_numpy(),
    )
    tokens, codes, counts = np.unique(flat, return_inverse=True, return_counts=True)
    is_common = counts * 2 > len(targets)
    target_rows = row_numbers(offsets)
    is_missing = np.ones((is_common.sum(), len(targets)), bool)
    is_missing[
        (is_common.cumsum() - 1)[codes[is_common[codes]]], target_rows[is_common[codes]]
    ] = False
    missing_tokens, missing_rows = np.nonzero(is_missing)
    posting_codes = np.concatenate(
        [codes[~is_common[codes]], np.flatnonzero(is_common)[missing_tokens]]
    )
    order = np.argsort(posting_codes)
    postings = np.concatenate([target_rows[~is_common[codes]], missing_rows])[order]
    signs = 1 - 2 * is_common[posting_codes[order]]
    posting_offsets = lengths_to_offsets(
        np.bincount(posting_codes, minlength=len(tokens))
    )

    flat, offsets = unpack(probes["shared"], "u8")
    for row, size in enumerate(probes["size"].to_pylist()):
        probe_tokens = flat[offsets[row] : offsets[row + 1]]
        matched_codes = np.searchsorted(tokens, probe_tokens).clip(max=len(tokens) - 1)
        matched_codes = matched_codes[tokens[matched_codes] == probe_tokens]
        positions = concat_ranges(
            posting_offsets[matched_codes], posting_offsets[matched_codes + 1]
        )
        overlaps = is_common[matched_codes].sum() + np.bincount(
            postings[positions], signs[positions], len(targets)
        )
        yield similarity.reached(overlaps, size, target_sizes)


def _merge_classes(classes: DataFrame, components: DataFrame) -> DataFrame:
    """Relabel each linked class with the root of its connected component."""
    roots = components.select(
        explode(array("node", "root")).alias("class"), "root"
    ).distinct()
    updates = {
        "class": coalesce("root", "class"),
        "alone": col("alone") & isnull("root"),
    }
    return classes.join(roots, "class", "left").withColumns(updates).drop("root")
