"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. Null text is treated as empty, rows with null or duplicate ids are processed
normally, extra columns pass through unchanged, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from salescast.llm import exact_dedup, jaccard, jobs, packing, personal_data, toxicity
from salescast.llm.corpus import read_documents, store
from salescast.llm.shingles import SimilarityConfig
from salescast.llm.tokens import tokenize, vocabulary_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. No-op if there are no labels."""
    return toxicity.drop_toxic(
        docs, jobs.fit_on_training_labels(read_documents(spark, sf_dir), sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id per group."""
    return exact_dedup.drop_exact_duplicates(docs, exact_dedup.DigestIndex(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (five-word shingles, Jaccard threshold 0.8)."""
    return jaccard.drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with placeholder tags, keeping all rows."""
    return personal_data.redact_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per piece, with its position and token ids.

    Use ``packing.assemble_sequences`` to aggregate the result into one row per sequence.
    """
    pieces = packing.split_into_pieces(
        tokenize(docs, vocabulary_path(jobs.WORD_TOKENIZER), end_id=0),
        jobs.SEQUENCE_TOKENS,
    )
    packed = packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), jobs.SEQUENCE_TOKENS
    )
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
