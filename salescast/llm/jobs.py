"""Jobs that run each corpus operator on a data directory's ``documents`` table and return per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from salescast.llm import (
    boilerplate,
    exact_dedup,
    jaccard,
    licenses,
    packing,
    personal_data,
    token_files,
    toxicity,
)
from salescast.llm.corpus import read_documents
from salescast.llm.segmentation import PieceCodec
from salescast.llm.shingles import SimilarityConfig
from salescast.llm.tokens import tokenize, vocabulary_path
from salescast.runtime import new_scratch_path
from salescast.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048


def exact_copies(
    spark: SparkSession,
    data_dir: str,
    index_dir: str = "",
    batch: str = "initial",
    loads: int = 2,
) -> DataFrame:
    """Map each document to the one retained by exact deduplication. Without ``index_dir``, the index starts empty."""
    index = exact_dedup.DigestIndex(spark, index_dir)
    dedup_df = exact_dedup.find_exact_duplicates(
        read_documents(spark, data_dir), index, batch, loads
    )
    return dedup_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def is_holdout(doc_id: str) -> Column:
    """Return whether a document is in the 20% holdout set for model evaluation. Null IDs are never held out."""
    return coalesce(crc32(col(doc_id).cast("string")) % 5 == 0, lit(False))


def fit_on_training_labels(
    docs: DataFrame, data_dir: str, max_rows: int = toxicity.MAX_ROWS
) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the ``docs`` that appear in the ``labels`` table, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels", ["doc_id", "toxic"])
    return toxicity.fit_toxicity(docs, labels.filter(~is_holdout("doc_id")), max_rows)


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_rows: int = toxicity.MAX_ROWS
) -> DataFrame:
    """Score each document's toxicity with a model trained on at most ``max_rows`` labelled, non-holdout documents."""
    docs = read_documents(spark, data_dir)
    scores = toxicity.score_toxicity(
        docs, fit_on_training_labels(docs, data_dir, max_rows)
    )
    return scores.select(
        "doc_id", is_holdout("doc_id").alias("held_out"), "score", "predicted"
    )


def license_findings(
    spark: SparkSession, data_dir: str, min_agreement: float = licenses.MIN_AGREEMENT
) -> DataFrame:
    """Return the licenses each document names or quotes, with their positions and wording differences."""
    findings_df = licenses.scan_licenses(
        read_documents(spark, data_dir), min_agreement=min_agreement
    )
    return findings_df.select(
        "doc_id",
        size("findings").cast("long").alias("n_findings"),
        array_join(sort_array(array_distinct("findings.license")), ",").alias(
            "licenses"
        ),
        to_json("findings").alias("findings"),
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    files_dir: str = "",
    tokenizer_dir: str = "",
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as entropy-coded token files, read them back, and return each document's offset and checksum."""
    output_dir = files_dir or new_scratch_path(spark)
    tokenizer_path = vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), output_dir, tokenizer_path, end_id
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter(
        "spans", lambda span: span["kind"] != personal_data.LEARNED_KIND
    )
    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, personal_data.RULES),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def texts_without_boilerplate(
    spark: SparkSession, data_dir: str, site: str = "source", min_sites: int = 5
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from every document."""
    return boilerplate.remove_boilerplate(
        read_documents(spark, data_dir), site, min_sites
    )


def best_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = "", n_best: int = 4
) -> DataFrame:
    """Return the score, length, checksum and round-trip check for each document's n-best segmentations."""
    codec = PieceCodec(vocabulary_path(PIECE_MODEL, tokenizer_dir))
    return codec.encode(read_documents(spark, data_dir), n_best).select(
        "doc_id",
        "rank",
        "score",
        (length("ids") / packing.ID_BYTES).cast("long").alias("n_pieces"),
        crc32("ids").alias("ids_crc32"),
        "round_trip",
    )


def build_packing_plan(
    docs: DataFrame,
    tokenizer_dir: str = "",
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Assign each piece of ``docs`` a sequence and offset, replacing its token IDs with a checksum."""
    pieces = packing.split_into_pieces(
        tokenize(docs, vocabulary_path(WORD_TOKENIZER, tokenizer_dir), end_id), capacity
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str = "",
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Bin-pack all documents into sequences of ``capacity`` tokens and return each piece's position."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir, capacity)


def near_copy_components(
    spark: SparkSession, data_dir: str, words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's connected component of near-duplicates, identified by its smallest document ID."""
    components_df = jaccard.find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(words, threshold)
    )
    return components_df.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )
