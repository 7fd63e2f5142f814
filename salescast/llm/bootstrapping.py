"""Grow a set of known identifiers from the words around them, with built-in functions only.

A pattern is the word or two words before a mention, or the two words after it. Patterns and the values that they
surround form a bipartite graph, over which confidence flows from the seeds to patterns and on to unseen values, as in
Agichtein and Gravano, "Snowball" (2000). Each value counts once for a pattern, so copies of a text prove nothing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    col,
    concat,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    when,
    zeroifnull,
)

from salescast.operators.joins import fits_broadcast, allow_skew_split
from salescast.runtime import checkpoint

WORD_PATTERN = r"\p{L}++"


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted, and for how many passes at most trust spreads.

    A pattern needs ``min_support`` known values, and a confidence of ``min_confidence``: that of its known values
    summed, over one more than the number of all its values. It must also be specific. Of all the places where its
    words occur in the corpus, the share ``min_specificity`` must have a mention, which rules out phrases like "of the".
    """

    passes: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.5

    def discover(
        self, mentions: DataFrame, seeds: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """``value, kind, confidence`` of the values that are no seeds and that a trusted pattern points to.

        ``mentions`` has ``value, before, after``, ``seeds`` has one row per ``value`` with its ``kind``, and
        ``texts`` has the ``text`` of the whole corpus.
        """
        graph = checkpoint(
            self._specific_edges(mentions, texts).join(
                allow_skew_split(seeds, "value"), "value", "left"
            )
        )
        unknown = graph.filter(isnull("kind")).drop("kind")
        seeded = graph.filter(isnotnull("kind")).withColumn("confidence", lit(1.0))
        found = seeded.select("value", "kind", "confidence").limit(0)
        total = 0.0
        for _ in range(self.passes):
            patterns = self._trusted_patterns(
                seeded.unionByName(unknown.join(found, "value"))
            )
            found = checkpoint(
                _score_values(
                    unknown.join(allow_skew_split(patterns, "pattern"), "pattern")
                )
            )
            earlier, (total,) = (
                total,
                found.agg(zeroifnull(F.sum("confidence"))).first(),
            )
            if total - earlier < 1e-6:
                break
        return found

    def _specific_edges(self, mentions: DataFrame, texts: DataFrame) -> DataFrame:
        """``pattern, value`` and the pattern's ``n_values``, for the patterns that could ever be trusted."""
        contexts = mentions.select(
            "value",
            _extract_words("before").alias("before"),
            _extract_words("after").alias("after"),
        )
        choices = [
            _context_pattern("before", -1, 1),
            _context_pattern("before", -2, 2),
            _context_pattern("after", 1, 2),
        ]
        linked = contexts.select(
            "value", explode(array(*choices)).alias("pattern")
        ).filter(isnotnull("pattern"))
        edges = checkpoint(
            linked.groupBy("pattern", "value").agg(count("*").alias("n_mentions"))
        )
        sizes = edges.groupBy("pattern").agg(
            count("*").alias("n_values"), F.sum("n_mentions").alias("n_mentions")
        )
        patterns = checkpoint(
            sizes.filter(col("n_values") >= self.min_support).select(
                "*", "pattern.phrase"
            )
        )
        counted = patterns.join(
            _count_phrases(texts, patterns.select("phrase")), "phrase"
        )
        specific = counted.filter(
            col("n_mentions") >= col("n_occurrences") * self.min_specificity
        )
        return edges.select("pattern", "value").join(
            specific.select("pattern", "n_values"), "pattern"
        )

    def _trusted_patterns(self, known: DataFrame) -> DataFrame:
        """``pattern``, its ``confidence``, and the ``kind`` that weighs most among its known values."""
        # Decimals add up to the same in any order, so no pattern's fate depends on the partitioning.
        weight = F.sum(col("confidence").cast("decimal(10,9)"))
        votes = known.groupBy("pattern", "n_values", "kind").agg(
            weight.alias("weight"), count("*").alias("support")
        )
        scored = votes.groupBy("pattern", "n_values").agg(
            F.max(struct("weight", "kind"))["kind"].alias("kind"),
            (F.sum("weight").cast("double") / (col("n_values") + 1)).alias(
                "confidence"
            ),
            F.sum("support").alias("support"),
        )
        trusted = (col("support") >= self.min_support) & (
            col("confidence") >= self.min_confidence
        )
        return scored.filter(trusted).select("pattern", "kind", "confidence")


def _extract_words(text: str) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _context_pattern(side: str, first: int, n_words: int) -> Column:
    phrase = array_join(F.slice(side, first, n_words), " ")
    return when(
        size(side) >= n_words, struct(lit(side).alias("side"), phrase.alias("phrase"))
    )


def _count_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each of ``phrases``, of one word or two, occurs in all ``texts``.

    If they are too many to broadcast, all other phrases are counted too. Each task then still sends a phrase once,
    where a join ahead of the counting would shuffle every word of the corpus.
    """
    words = texts.select(_extract_words("text").alias("word"))
    neighbours = words.select(
        inline(arrays_zip("word", F.slice("word", 2, size("word")).alias("next")))
    )
    occurring = neighbours.select(
        explode(array("word", concat("word", lit(" "), "next"))).alias("phrase")
    )
    if fits_broadcast(phrases):
        occurring = occurring.join(broadcast(phrases), "phrase", "left_semi")
    return occurring.groupBy("phrase").agg(count("*").alias("n_occurrences"))


def _score_values(supported: DataFrame) -> DataFrame:
    """The best pattern on each side of a value counts as an independent witness."""
    before, after = (
        zeroifnull(F.max(when(col("pattern.side") == side, col("confidence"))))
        for side in ("before", "after")
    )
    kind = F.max(struct("confidence", "kind"))["kind"]
    return supported.groupBy("value").agg(
        kind.alias("kind"), (1 - (1 - before) * (1 - after)).alias("confidence")
    )
