"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally, plus two that need quoting.
CLASHING_COLUMNS = (
    "digest row identity key lines score spans kept node size block item length ids removed one batch a.b c`d"
).split()


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    """Sample digit-free words uniformly from a synthetic vocabulary."""
    digits_to_letters = str.maketrans("0123456789", "aeioutnsrl")
    return [
        "w" + str(rng.randrange(vocab_size)).translate(digits_to_letters)
        for _ in range(n_words)
    ]


def make_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
    /,
    **further: Sequence,
) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids from 0 by default."""
    id_column = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **further}.items()
    }
    return spark.createDataFrame(pa.table(id_column | string_columns))


LONG_TEXT = " ".join(generate_words(random.Random(1), 60_000))

# Nulls, empty and very long texts, duplicate rows, an id with two texts, and the minimum and maximum int64 ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "the same row twice"),
    (4, "the same row twice"),
    (5, "one id"),
    (5, "two texts, Été \U0001f600\r\n"),
    (None, "no id at all"),
    (None, "the same row twice"),
    (-(2**63), LONG_TEXT),
    (2**63 - 1, "x" * 5000),
]


def make_edge_case_corpus(
    spark: SparkSession, rows: Sequence[tuple] = tuple(EDGE_CASE_ROWS)
) -> DataFrame:
    """Build a corpus from ``rows`` with a null ``source`` and each of ``CLASHING_COLUMNS`` set to its own name."""
    extra_columns = {name: [name] * len(rows) for name in CLASHING_COLUMNS}
    return make_corpus(
        spark,
        [row[1] for row in rows],
        [row[0] for row in rows],
        source=[None] * len(rows),
        **extra_columns,
    )


def ids_of(packed: bytes) -> list[int]:
    """Unpack little-endian uint32 token ids into a list."""
    return np.frombuffer(packed, "<u4").tolist()


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, in the same sort order as ``to_sorted_rows``."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
