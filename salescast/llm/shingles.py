"""Build each document's word shingle set, ordered by ascending frequency, with an adaptive-length prefix.

Corpus-wide frequencies are computed without exploding to one row per shingle. Documents are hash-partitioned into
blocks, and the hash space is split into the same number of ranges. Each block sends each range one request with its
distinct shingles in that range and their counts, and receives the totals in the same order. A shingle that occurs in
every document therefore costs one entry per block.

Shingles are compared by 64-bit hash. Counting uses truncated hashes and log-scale quantization, so a rare shingle's
frequency may be overestimated. This adds a little work but never misses a match: prefix filtering is correct under
any ordering, as long as all documents use the same one.
"""

from dataclasses import dataclass, field
from fractions import Fraction
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from salescast.llm.arrays import (
    chunks,
    lengths_to_offsets,
    pack,
    concat_ranges,
    release_memory,
    row_numbers,
    run_start_mask,
    unpack,
)
from salescast.llm.corpus import store, select_texts
from salescast.llm.words import HASH_MULTIPLIERS, Words, mix64

WHITESPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 6 * 1024 * 1024
BYTES_PER_ROW = 64
LEVELS_PER_DOUBLING = 8
MAX_EXTRA_TOKENS = 15
# Approximate cost of verifying a candidate, in prefix tokens per shingle of the document.
VERIFICATION_COST = 2

RANKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "size": pa.int64(),
        "set_digest": pa.binary(),
        "n_unique": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``words``-word shingles match if their Jaccard similarity is at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8
    ratio: Fraction = field(init=False, repr=False)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "ratio", Fraction(self.threshold).limit_denominator(10_000)
        )
        if self.words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def reached(self, overlap, size, other_size):
        """Return whether two sets meet the threshold, using integer arithmetic. Accepts arrays or Spark columns."""
        return (
            overlap * (self.ratio.numerator + self.ratio.denominator)
            >= (size + other_size) * self.ratio.numerator
        )


def rank_shingles(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Rank each document's shingles by corpus frequency.

    Every row has ``node`` (a row ID), ``doc_id``, the text ``digest`` and the shingle set ``size``.

    A shingle unique to one document cannot be in any intersection. A document with too many of those cannot match,
    and has nulls in the remaining columns: ``set_digest``, ``n_unique`` (the number of such shingles), ``shared``
    (the sorted hashes of its other shingles) and ``prefix`` (the rarest shared shingles).
    """
    texts = select_texts(docs)
    (n_bytes,) = texts.agg(
        F.sum(octet_length("text").cast("long") + BYTES_PER_ROW)
    ).first()
    n_blocks = max(
        ceil((n_bytes or 0) / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
    blocks = texts.withColumn("block", block_id).repartition("block")

    def build_requests(block: pa.Table) -> pa.Table:
        block_requests = _build_frequency_requests(block, similarity.words, n_blocks)
        release_memory()
        return block_requests

    def rank_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        ranked_sets = _rank_block(block, block_responses, similarity)
        release_memory()
        return ranked_sets

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "range long, block long, keys binary, levels binary"
    )
    responses = requests.groupBy("range").applyInArrow(
        _build_frequency_responses, "range long, block long, levels binary"
    )
    ranked = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(rank_block, from_arrow_schema(RANKED_SCHEMA))
    )
    return store(ranked.withColumn("node", monotonically_increasing_id()))


def shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a ragged array.

    A text with at least one word but fewer than ``words_per_shingle`` yields a single shingle.
    """
    words = Words.of(pc.ascii_lower(texts), WHITESPACE)
    padding = words_per_shingle - 1
    n_words = np.diff(words.offsets)
    starts = words.offsets + np.arange(len(words.offsets)) * padding
    padded = np.zeros(starts[-1] + padding, np.uint64)
    padded[np.arange(words.offsets[-1]) + row_numbers(words.offsets) * padding] = (
        words.hashes()
    )
    rolling_hashes = padded[: starts[-1]].copy()
    for shift in range(1, words_per_shingle):
        rolling_hashes *= np.uint64(HASH_MULTIPLIERS[1])
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(n_words - padding, n_words > 0)
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], starts[:-1] + counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_mask = run_start_mask(hashes)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return hashes[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]


def choose_prefix_length(
    other_doc_counts: np.ndarray, min_length: int, size: int
) -> int:
    """Return the prefix length with the lowest estimated filtering and verification cost.

    ``other_doc_counts`` holds the number of other documents containing each shared shingle. A prefix of ``min_length``
    must share one token with any matching set, and generates as many candidates as the sum of its tokens' counts.
    Each extra token requires one more match. This raises the filtering cost per candidate but can leave fewer to
    verify: at most the total number of matches divided by the number required.
    """
    matches = np.cumsum(other_doc_counts[: min_length + MAX_EXTRA_TOKENS])[
        min_length - 1 :
    ]
    extra_tokens = np.arange(len(matches))
    n_to_verify = np.minimum(matches[0], matches / (extra_tokens + 1))
    return min_length + int(
        np.argmin(
            matches[0] * (min_length + extra_tokens)
            + n_to_verify * size * VERIFICATION_COST
        )
    )


def _block_shingle_sets(
    block: pa.Table, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    batches = [
        shingle_sets(texts[chunk], words_per_shingle)
        for texts in block["text"].chunks
        for chunk in chunks(texts)
    ]
    return np.concatenate([hashes for hashes, _ in batches]), lengths_to_offsets(
        np.concatenate([np.diff(offsets) for _, offsets in batches])
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize counts to one byte each on a log scale. Level 0 means a count of exactly one."""
    return np.minimum(
        np.log2(counts, dtype=np.float32) * LEVELS_PER_DOUBLING + 0.5, 255
    ).astype(np.uint8)


def _dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Convert levels back to counts, rounded to whole numbers so that sums do not depend on summation order."""
    return np.exp2(np.arange(256) / LEVELS_PER_DOUBLING).round()[levels]


def _build_frequency_requests(
    block: pa.Table, words_per_shingle: int, n_ranges: int
) -> pa.Table:
    hashes, counts = np.unique(
        _block_shingle_sets(block, words_per_shingle)[0], return_counts=True
    )
    range_ids = ((hashes >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).view(
        np.int64
    )
    range_starts = np.flatnonzero(run_start_mask(range_ids))
    offsets = np.append(range_starts, len(hashes))
    return pa.table(
        {
            "range": range_ids[range_starts],
            "block": np.full(len(range_starts), block["block"][0].as_py()),
            "keys": pack(hashes.astype("<u4"), offsets),
            "levels": pack(_quantize_counts(counts), offsets),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    levels, offsets = unpack(questions["levels"])
    entries = np.sort(
        unpack(questions["keys"], "<u4")[0].astype(np.int64) << 32
        | np.arange(len(levels))
    )
    positions = entries & 0xFFFFFFFF
    shingle_ids = np.cumsum(run_start_mask(entries >> 32)) - 1
    totals = np.empty_like(levels)
    totals[positions] = _quantize_counts(
        np.bincount(shingle_ids, _dequantize_counts(levels[positions]))
    )[shingle_ids]
    return questions.select(["range", "block"]).append_column(
        "levels", pack(totals, offsets)
    )


def _rank_block(
    block: pa.Table, responses: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    hashes, offsets = _block_shingle_sets(block, similarity.words)
    levels = unpack(responses.sort_by("range")["levels"])[0][
        np.unique(hashes, return_inverse=True)[1]
    ]
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(levels > 0)[offsets])
    min_overlap = -(-sizes * similarity.ratio.numerator // similarity.ratio.denominator)
    columns = {name: [None] * len(block) for name in RANKED_SCHEMA.names}
    for row in np.flatnonzero((sizes > 0) & (n_shared >= min_overlap)):
        doc_slice = slice(offsets[row], offsets[row + 1])
        shared = hashes[doc_slice][levels[doc_slice] > 0]
        shared_levels = levels[doc_slice][levels[doc_slice] > 0]
        order = np.argsort(shared_levels, kind="stable")
        prefix_length = choose_prefix_length(
            _dequantize_counts(shared_levels[order]) - 1,
            n_shared[row] - min_overlap[row] + 1,
            sizes[row],
        )
        columns["set_digest"][row] = xxhash.xxh3_128_digest(hashes[doc_slice])
        columns["n_unique"][row] = sizes[row] - n_shared[row]
        columns["prefix"][row] = shared[order[:prefix_length]].view(np.int64)
        columns["shared"][row] = shared.tobytes()
    digests = [sha256(text.as_buffer()).digest() for text in block["text"]]
    return pa.table(
        columns | {"doc_id": block["doc_id"], "digest": digests, "size": sizes},
        RANKED_SCHEMA,
    )
