"""Score texts for toxicity with a factorization machine over hashed terms.

Terms are lower-cased words and their prefixes, which lets the model generalize to other forms of a word. Spark counts
terms in a bounded sample of labelled texts and performs feature selection. The model is then fitted to a float16
matrix of at most ``max_rows`` by ``max_terms``, and scores every text without truncation.

Text is the only model input. A null or empty text has no terms and gets the model's baseline score. Null labels are
ignored, and an id with conflicting labels counts as toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode_outer,
    greatest,
    lit,
    log,
    median,
    try_divide,
    xxhash64,
    zeroifnull,
)

from salescast.llm.arrays import (
    CHUNK_BYTES,
    pack,
    release_memory,
    row_numbers,
    run_start_mask,
    iter_row_chunks,
    unpack,
)
from salescast.llm.corpus import stored_meanwhile, select_texts, text_or_empty
from salescast.llm.factorization import FactorizationMachine, TrainingConfig
from salescast.llm.shingles import shingle_sets
from salescast.llm.words import Words
from salescast.runtime import checkpoint

MAX_ROWS = 20_000
MAX_TERMS = 1024
STEM_BYTES = (4, 5, 6, 7)
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"

# Number of low bits in a term hash reserved for the row index within a chunk.
ROW_BITS = 10
# Reference length for term frequency saturation. Counts saturate more slowly in longer texts.
TYPICAL_WORDS = 300
# Fraction of terms selected by frequency. They may be uninformative alone but still matter in pairwise interactions.
COMMON_SHARE = 1 / 8
# Number of bigrams in the sketch used to detect near-duplicates, which share one text's weight in feature selection.
SKETCH_PAIRS = 9
FULL_WEIGHT = 1 << 20
# The highest log-likelihood ratio expected by chance among roughly ten thousand unrelated terms.
EVIDENCE_THRESHOLD = 10
# Number of tasks computing a local top-k of terms. Bounds the final merge regardless of the shuffle partition count.
SELECTION_TASKS = 8


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the selected ``terms`` and the factorization ``machine`` trained on them."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""

        def score_batch(texts: pa.Array) -> pa.Array:
            matrices = (
                vectorize_texts(texts[chunk], self.terms).astype(np.float64)
                for chunk in _iter_chunks(texts)
            )
            scores = pa.array(
                np.concatenate(
                    [self.machine.probabilities(features) for features in matrices]
                )
            )
            release_memory()
            return scores

        return arrow_udf(score_batch, "double")(coalesce(text, lit("")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_ROWS,
    max_terms: int = MAX_TERMS,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on ``labels(doc_id, toxic)``, sampling at most ``max_rows`` labelled ids by hash."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    labelled_docs = select_texts(docs).join(broadcast(sampled_labels), "doc_id")
    with stored_meanwhile(
        labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    ) as sample:
        terms, scales = _select_terms(sample, max_terms)
        machine = training.fit(*_build_training_matrix(sample, terms, scales))
    weights = machine.weights * scales
    factors = machine.factors * scales[:, None]
    is_active = (weights != 0) | factors.any(1)
    return ToxicityModel(
        terms[is_active],
        FactorizationMachine(machine.bias, weights[is_active], factors[is_active]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0) for each document."""
    scored = docs.select(
        docs["doc_id"], model.score(text_or_empty(docs)).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.score(text_or_empty(docs)) < threshold)


def vectorize_texts(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    """Return a document-term matrix of saturated term frequencies between 0 and 1."""
    hashes, rows, n_words = _hash_terms(texts)
    # Nearly all terms are out of vocabulary, so prefilter with a small lookup table before the binary search.
    prefilter = np.zeros(1 << 16, bool)
    prefilter[terms >> 48] = True
    candidates = np.flatnonzero(prefilter[hashes >> 48])
    columns = np.searchsorted(terms, hashes[candidates]).clip(max=len(terms) - 1)
    flat_indices = (rows[candidates] * len(terms) + columns)[
        terms[columns] == hashes[candidates]
    ]
    counts = np.bincount(flat_indices, minlength=len(texts) * len(terms)).reshape(
        len(texts), len(terms)
    )
    return counts / (counts + 1 + n_words[:, None] / TYPICAL_WORDS)


def _iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices bounded by byte size and by row count, so that row indices fit in ``ROW_BITS``."""
    offsets = unpack(texts)[1]
    return iter_row_chunks(
        offsets + np.arange(len(offsets)) * (CHUNK_BYTES >> ROW_BITS), CHUNK_BYTES
    )


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and row index of every term, and each row's word count."""
    words = Words.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
        ),
        SEPARATORS,
    )
    word_rows = row_numbers(words.offsets)
    hashes, rows = [words.hashes()], [word_rows]
    for prefix_length in STEM_BYTES:
        word_indices = np.flatnonzero(words.lengths > prefix_length)
        hashes.append(words.beginnings(word_indices, prefix_length))
        rows.append(word_rows[word_indices])
    return (
        np.concatenate(hashes).view(np.int64) & -(1 << ROW_BITS),
        np.concatenate(rows),
        np.diff(words.offsets),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document count (``texts``), total ``weight`` and ``toxic`` weight, per chunk."""
    for batch in batches:
        for chunk in _iter_chunks(batch["text"]):
            hashes, rows, _ = _hash_terms(batch["text"][chunk])
            pairs = np.sort(hashes | rows)
            pairs = pairs[run_start_mask(pairs)]
            terms, rows = pairs & -(1 << ROW_BITS), pairs & ((1 << ROW_BITS) - 1)
            term_starts = np.flatnonzero(run_start_mask(terms))
            weights, toxic = (
                batch[name][chunk].to_numpy()[rows] for name in ("weight", "toxic")
            )
            sums = [
                np.add.reduceat(values, term_starts)
                for values in (np.ones_like(weights), weights, weights * toxic)
            ]
            yield pa.record_batch(
                [terms[term_starts], *sums], ["term", "texts", "weight", "toxic"]
            )
        release_memory()


def _add_sample_weights(sample: DataFrame) -> DataFrame:
    """Compute each text's ``weight``, inversely proportional to its estimated number of near-duplicates.

    Otherwise every word of a heavily duplicated text would appear to predict its label and displace informative terms.
    """

    def build_sketches(texts: pa.Array) -> pa.Array:
        sets = (shingle_sets(texts[chunk], 2) for chunk in _iter_chunks(texts))
        bottom_k = [
            row[:SKETCH_PAIRS].astype(np.int64)
            for hashes, offsets in sets
            for row in np.split(hashes, offsets[1:-1])
        ]
        return pa.array(bottom_k, pa.list_(pa.int64()))

    sketches = checkpoint(
        sample.select(
            "doc_id",
            "toxic",
            arrow_udf(build_sketches, "array<long>")("text").alias("pairs"),
        )
    )
    bigrams = sketches.withColumn("pair", explode_outer("pairs"))
    bigram_counts = bigrams.withColumn(
        "holders", F.count("*").over(Window.partitionBy("pair", "toxic"))
    )
    weight = ceil(FULL_WEIGHT / median("holders"))
    return checkpoint(
        bigram_counts.groupBy("doc_id", "toxic").agg(weight.alias("weight"))
    )


def _select_terms(sample: DataFrame, max_terms: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the most informative terms and those most frequent in toxic texts, with their scale factors."""
    weights = _add_sample_weights(sample)
    weight = col("weight")
    toxic = col("toxic")
    totals = weights.agg(F.sum(weight), F.sum(weight * toxic)).first()
    weighted = sample.join(broadcast(weights), ["doc_id", "toxic"])
    partial_counts = weighted.mapInArrow(
        _count_terms, "term long, texts long, weight long, toxic long"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("texts", "weight", "toxic"))
    )
    score_columns = _score_term(
        weight / FULL_WEIGHT,
        toxic / FULL_WEIGHT,
        *((total or 1) / FULL_WEIGHT for total in totals),
    )
    scored_terms = checkpoint(
        counts.filter(col("texts") > 1).withColumns(score_columns)
    ).coalesce(SELECTION_TASKS)
    n_common = int(max_terms * COMMON_SHARE)
    informative_terms = scored_terms.orderBy(desc("evidence"), "term").limit(
        max_terms - n_common
    )
    selected = informative_terms.union(
        scored_terms.orderBy(toxic.desc(), "term").limit(n_common)
    ).toArrow()
    terms, indices = np.unique(selected["term"].to_numpy(), return_index=True)
    return terms, selected["emphasis"].to_numpy()[indices]


def _score_term(
    doc_freq: Column, toxic_freq: Column, n_texts: float, n_toxic: float
) -> dict[str, Column]:
    """Return a term's log-likelihood ratio (``evidence``) and scale factor (``emphasis``) from its document counts.

    The scale grows with the log ratio of the term's smoothed rates in the two classes, shrunk when evidence is weak.
    Scaling features by it makes well-supported terms easier to learn (Wang and Manning, "Baselines and bigrams", 2012).
    """
    split_log_likelihood = _log_likelihood(toxic_freq, doc_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    llr = split_log_likelihood - _log_likelihood(lit(n_toxic), lit(n_texts))
    clean_rate = try_divide(doc_freq - toxic_freq, lit(n_texts - n_toxic))
    log_ratio = greatest(
        log((toxic_freq / n_toxic + 2 / n_texts) / (clean_rate + 2 / n_texts)), lit(0)
    )
    return {
        "evidence": llr,
        "emphasis": 1 + 2 * log_ratio * llr**2 / (llr**2 + EVIDENCE_THRESHOLD**2),
    }


def _build_training_matrix(
    sample: DataFrame, terms: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's scaled feature matrix and labels, ordered by ``doc_id``."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch["text"]):
                features = (
                    vectorize_texts(batch["text"][chunk], terms) * scales
                ).astype(np.float16)
                packed = pack(
                    features.ravel(), np.arange(len(features) + 1) * len(terms)
                )
                yield batch[chunk].select(["doc_id", "toxic"]).append_column(
                    "values", packed
                )
            release_memory()

    rows = (
        sample.mapInArrow(featurize, "doc_id long, toxic int, values binary")
        .toArrow()
        .sort_by("doc_id")
    )
    return (
        unpack(rows["values"], "<f2")[0].reshape(len(rows), len(terms)),
        rows["toxic"].to_numpy(),
    )


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``trials`` at the observed success rate."""
    return sum(
        zeroifnull(count * log(try_divide(count, trials)))
        for count in (successes, trials - successes)
    )
