"""Incremental multiset hashing of a text's paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo powers of two (Bellare
and Micciancio, "A new paradigm for collision-free hashing", 1997). Fingerprints therefore depend on paragraph counts
but not on order, and an update hashes only the changed paragraphs. The vector has two parts:

- Uniform lanes modulo ``2 ** 32`` determine equality. They resist accidental collisions, but not adversarial ones.
- Sign lanes (plus or minus one) modulo ``2 ** 16`` form the random projection used by ``estimate_cosine_similarity``.

A paragraph is a non-empty line. Null and empty texts have no paragraphs and get the all-zero fingerprint; a null
fingerprint is treated as all zeros. All public functions take and return columns and require no shuffle.
"""

from collections import Counter
from collections.abc import Sequence
from hashlib import shake_128
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from salescast.functions.columns import ColumnOrName
from salescast.llm.arrays import (
    chunks,
    lengths_to_offsets,
    pack,
    row_numbers,
    run_start_mask,
    unpack,
)

UNIFORM_LANES = 32
SIGN_LANES = 192
FINGERPRINT_DTYPE = np.dtype(
    [("uniform", "<u4", UNIFORM_LANES), ("signs", "<i2", SIGN_LANES)]
)
PARAGRAPH_BATCH_SIZE = 8192


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the 512-byte fingerprint of ``text``."""

    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_binary(_sum_vectors(_split_paragraphs(texts[chunk])))
                for chunk in chunks(texts)
            ]
        )

    return arrow_udf(compute, "binary")(text)


def update_fingerprint(
    current: ColumnOrName, removed: ColumnOrName, inserted: ColumnOrName
) -> Column:
    """Update a fingerprint by subtracting the paragraphs of the ``removed`` text and adding those of ``inserted``.

    Paragraphs in both cancel out without being hashed, so callers can also pass the full old and new texts.
    """

    def compute(
        fingerprints: pa.Array, old_texts: pa.Array, new_texts: pa.Array
    ) -> pa.Array:
        sums = _from_binary(fingerprints)
        for chunk in chunks(old_texts):
            old, new = (
                list(map(Counter, _split_paragraphs(texts[chunk])))
                for texts in (old_texts, new_texts)
            )
            sums[chunk] -= _sum_vectors(
                [list((before - after).elements()) for before, after in zip(old, new)]
            )
            sums[chunk] += _sum_vectors(
                [list((after - before).elements()) for before, after in zip(old, new)]
            )
        return _to_binary(sums)

    return arrow_udf(compute, "binary")(current, removed, inserted)


def combine_fingerprints(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Add two fingerprints to get the fingerprint of both texts' paragraphs combined."""

    def compute(left: pa.Array, right: pa.Array) -> pa.Array:
        return _to_binary(_from_binary(left) + _from_binary(right))

    return arrow_udf(compute, "binary")(first, second)


def estimate_cosine_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Estimate the cosine similarity (0 to 1) of two texts' paragraph counts, with a standard error of at most 0.08.

    Equal fingerprints score exactly 1, and an empty text scores 0 against any non-empty text.
    """

    def compute(left: pa.Array, right: pa.Array) -> pa.Array:
        sums = _from_binary(left), _from_binary(right)
        a, b = (
            vectors[:, UNIFORM_LANES:].astype(np.int16).astype(float)
            for vectors in sums
        )
        cosine = (a * b).sum(1) / np.maximum(
            np.sqrt((a * a).sum(1) * (b * b).sum(1)), 1
        )
        return pa.array(np.where((sums[0] == sums[1]).all(1), 1.0, cosine.clip(0, 1)))

    return arrow_udf(compute, "double")(first, second)


def _split_paragraphs(texts: pa.Array) -> list[list[bytes]]:
    return [
        list(filter(None, (text or b"").splitlines()))
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _sum_vectors(documents: Sequence[Sequence[bytes]]) -> np.ndarray:
    paragraphs = list(chain.from_iterable(documents))
    doc_idx = row_numbers(lengths_to_offsets(list(map(len, documents))))
    sums = np.zeros((len(documents), UNIFORM_LANES + SIGN_LANES), np.uint32)
    for start in range(0, len(paragraphs), PARAGRAPH_BATCH_SIZE):
        batch = slice(start, start + PARAGRAPH_BATCH_SIZE)
        offsets = np.flatnonzero(run_start_mask(doc_idx[batch]))
        sums[doc_idx[batch][offsets]] += np.add.reduceat(
            _hash_paragraphs(paragraphs[batch]), offsets, dtype=np.uint32
        )
    return sums


def _hash_paragraphs(paragraphs: Sequence[bytes]) -> np.ndarray:
    dtype = np.dtype(
        [("uniform", "<u4", UNIFORM_LANES), ("bits", "u1", SIGN_LANES // 8)]
    )
    hashed = np.frombuffer(
        b"".join(
            [shake_128(paragraph).digest(dtype.itemsize) for paragraph in paragraphs]
        ),
        dtype,
    )
    return np.hstack(
        [
            hashed["uniform"],
            np.unpackbits(hashed["bits"], axis=1).astype(np.uint32) * 2 - 1,
        ]
    )


def _to_binary(sums: np.ndarray) -> pa.Array:
    records = np.empty(len(sums), FINGERPRINT_DTYPE)
    records["uniform"], records["signs"] = (
        sums[:, :UNIFORM_LANES],
        sums[:, UNIFORM_LANES:],
    )
    return pack(
        records.view(np.uint8), np.arange(len(sums) + 1) * FINGERPRINT_DTYPE.itemsize
    )


def _from_binary(encoded: pa.Array) -> np.ndarray:
    records = unpack(
        encoded.cast(pa.binary()).fill_null(bytes(FINGERPRINT_DTYPE.itemsize))
    )[0].view(FINGERPRINT_DTYPE)
    return np.hstack([records["uniform"], records["signs"].astype(np.uint32)])
