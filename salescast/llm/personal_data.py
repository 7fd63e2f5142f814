"""Find and redact personal data, with built-in functions only.

Fixed rules find email addresses, IP addresses, card numbers and phone numbers. These are the seeds from which
``bootstrapping`` learns the phrases that introduce personal data in this corpus, and so finds identifiers that no rule
knows, such as a local phone number or ``name(at)host.org``. Once known, an identifier is found wherever it stands.

A null or empty text has no spans. Spans depend only on the text and the corpus, so rows with null or repeated ids are
treated like any other. Spans of different kinds may overlap.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    first,
    forall,
    format_string,
    greatest,
    inline,
    length,
    lit,
    regexp_replace,
    repeat,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from salescast.functions.columns import alias_columns
from salescast.llm.bootstrapping import BootstrapConfig
from salescast.llm.corpus import apply_text_edits, store, text_digest, select_texts
from salescast.llm.spans import find_matches, let, replace_spans
from salescast.operators.joins import allow_skew_split
from salescast.session import JOIN_CONFIG, default_settings


@dataclass(frozen=True)
class DetectionRule:
    """Matches of ``pattern`` count if ``valid`` holds for them."""

    pattern: str
    valid: Callable[[Column], Column] = lambda value: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


IPV4_OCTET_PATTERN = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"

# The look-behinds and possessive quantifiers change no match. They keep long runs from costing quadratic time or stack.
RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": DetectionRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda value: forall(
            split(value, r"\."), lambda part: part.rlike(IPV4_OCTET_PATTERN)
        ),
    ),
    "card": DetectionRule(
        r"[0-9](?:[ -]?[0-9]){15,}+",
        lambda value: (length(_extract_digits(value)) <= 19)
        & call_function("luhn_check", _extract_digits(value)),
    ),
    "phone": DetectionRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}

# The kind of the spans that no rule found.
LEARNED_KIND = "context"

# What could be an identifier: digits in groups, or a word with a digit, an underscore or a disguised at sign.
OBFUSCATED_SEPARATOR_PATTERN = r" ?[(\[](?i:at|dot)[)\]] ?"
CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}_.%+@-])(?:[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){5,30}+(?![\p{L}_@])"
    rf"|(?=[\p{{L}}.%+-]*+(?:[0-9@_]|{OBFUSCATED_SEPARATOR_PATTERN}))"
    rf"[\p{{L}}\p{{N}}_@]++(?:(?:[.%+:-]++|{OBFUSCATED_SEPARATOR_PATTERN})[\p{{L}}\p{{N}}_@]++)*+)"
)
MIN_CANDIDATE_LENGTH = 5

# Every match and every candidate holds one of these characters, so a text without any needs no further search.
PREFILTER_PATTERN = r"[0-9@_(\[]"


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Per document ``doc_id``, its text's ``digest``, and ``spans`` with ``start, end, kind, resembles, confidence``.

    The rules' spans come first, by kind and start, and then those of the kind ``context``, whose ``resembles`` names
    the kind of seed that led to them. ``seeds(value, kind)`` may add known identifiers, such as customer numbers.
    """
    scanned, learned = _scan_and_learn(docs, seeds, bootstrap)
    return _combine_spans(scanned, learned)


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """All rows of ``docs``, with each span replaced by a tag such as ``<EMAIL>``; overlapping ones share a tag.

    Other texts, null ones too, stay as they are. A column ``n_chars`` follows the text.
    """
    found = find_personal_data(docs, seeds, bootstrap).filter(size("spans") > 0)
    edits = found.groupBy("digest").agg(first("spans").alias("spans"))

    def tag(span: Column, covered: Column) -> Column:
        return when(
            span["start"] >= covered, format_string("<%s>", upper(span["kind"]))
        ).otherwise("")

    return apply_text_edits(
        docs, edits, lambda text: replace_spans(text, col("spans"), tag)
    )


def find_rule_matches(text: Column) -> Column:
    """What the fixed rules find in ``text``: the fields of ``find_matches``, and ``kind``."""

    def of_kind(kind: str, rule: DetectionRule) -> Column:
        valid = F.filter(
            find_matches(text, rule.pattern), lambda match: rule.valid(match["value"])
        )
        return transform(valid, lambda match: match.withField("kind", lit(kind)))

    return concat(*[of_kind(kind, rule) for kind, rule in RULES.items()])


def _find_candidates(text: Column, known: Column) -> Column:
    """What else could be an identifier. The known spans are blanked out first, which leaves positions as they are."""

    def blank(span: Column, covered: Column) -> Column:
        return repeat(lit("\n"), span["end"] - greatest(span["start"], covered))

    matches = let(
        replace_spans(text, known, blank),
        lambda blanked: find_matches(blanked, CANDIDATE_PATTERN),
    )
    return F.filter(
        matches, lambda match: match["end"] - match["start"] >= MIN_CANDIDATE_LENGTH
    )


def _scan_and_learn(
    docs: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Every document's matches and candidates, and the identifiers among the candidates' values."""
    texts, text = select_texts(docs), col("text")
    searched = texts.withColumns(
        {
            "digest": text_digest(texts),
            "text": when(text.rlike(PREFILTER_PATTERN), text).otherwise(""),
        }
    )
    matched = searched.withColumn("matches", find_rule_matches(text))
    scanned = store(
        matched.withColumn("candidates", _find_candidates(text, col("matches"))).drop(
            "text"
        )
    )
    matches = scanned.select(inline("matches"))
    candidates = scanned.select(inline("candidates"))
    given = (
        matches.select("value", "kind").limit(0)
        if seeds is None
        else seeds.select("value", "kind").dropna()
    )

    def one_kind_each(values: DataFrame) -> DataFrame:
        return values.groupBy("value").agg(F.min("kind").alias("kind"))

    with default_settings(docs.sparkSession, JOIN_CONFIG):
        all_seeds = one_kind_each(matches.select("value", "kind").union(given))
        discovered = bootstrap.discover(
            matches.drop("kind").union(candidates), all_seeds, texts
        )
    return scanned, discovered.unionByName(
        one_kind_each(given).withColumn("confidence", lit(1.0))
    )


def _combine_spans(scanned: DataFrame, learned: DataFrame) -> DataFrame:
    def span(
        start: Column, end: Column, kind: Column, resembles: Column, confidence: Column
    ) -> Column:
        fields = {
            "start": start,
            "end": end,
            "kind": kind,
            "resembles": resembles,
            "confidence": confidence,
        }
        return struct(*alias_columns(fields))

    mentions = scanned.select("digest", inline("candidates")).join(learned, "value")
    found = span(
        col("start"), col("end"), lit(LEARNED_KIND), col("kind"), col("confidence")
    )
    added = mentions.groupBy("digest").agg(
        sort_array(collect_set(found)).alias("added")
    )
    fixed = transform(
        "matches",
        lambda hit: span(hit["start"], hit["end"], hit["kind"], hit["kind"], lit(1.0)),
    )
    return scanned.join(allow_skew_split(added, "digest"), "digest", "left").select(
        "doc_id", "digest", concat(fixed, coalesce("added", array())).alias("spans")
    )
