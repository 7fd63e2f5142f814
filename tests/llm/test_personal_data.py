"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest

from salescast.llm.bootstrapping import BootstrapConfig
from salescast.llm.personal_data import (
    LEARNED_KIND,
    find_personal_data,
    redact_personal_data,
)
from tests import shops
from tests.comparison import to_sorted_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_edge_case_corpus,
)

CARD = "4111 1111 1111 1111"


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def plain_spans(text):
    """Reference implementation of the four detection rules, using Python regular expressions."""
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def extract_learned_values(texts, results):
    return {
        texts[row.doc_id][s.start : s.end]: s.resembles
        for row in results
        for s in row.spans
        if s.kind == LEARNED_KIND
    }


def test_rules_match_reference_implementation(spark):
    rng = random.Random(8)
    parts = [*"a@.+-( )%_\n\U0001f600٣", "0", "25", "256", "007", "1.2", "b.c", "5550"]
    parts += ["x@y.z", "1.2.3.4", "+49 30", CARD]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "10.0.0.1 " * 5000,
    ]
    texts += [LONG_TEXT + " x@y.z", None]
    results = find_personal_data(make_corpus(spark, texts)).orderBy("doc_id").collect()
    rule_spans = [
        [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind != LEARNED_KIND
        ]
        for row in results
    ]
    assert rule_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in rule_spans for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.mark.parametrize("passes", [1, 4])
def test_bootstrapping_learns_unseen_identifiers_from_seed_patterns(spark, passes):
    local_numbers = [f"(020) 7946 095{number}" for number in range(4)]
    texts = [
        f"Ring me on +44 20 7946 01{number:02d} after six." for number in range(20)
    ]
    texts += [f"Ring me on {number} after six." for number in local_numbers]
    texts += [f"Fax: {number}" for number in [*local_numbers, "0113 496 0000"]]
    texts += [f"Write to user{number}@example.org" for number in range(9)] + [
        "Write to kim (at) example (dot) org"
    ]
    # Common phrases, and phrases supported only by duplicate texts, must not be learned as patterns.
    texts += (
        [f"One of the 10.0.0.{number}" for number in range(9)]
        + ["One of the best."] * 30
        + ["One of the 123456"]
    )
    texts += ["Order number 10.9.9.9"] * 30 + ["Order number 7654321"]
    results = find_personal_data(
        make_corpus(spark, texts), bootstrap=BootstrapConfig(passes=passes)
    ).collect()
    expected = dict.fromkeys(local_numbers, "phone") | {
        "kim (at) example (dot) org": "email"
    }
    assert extract_learned_values(texts, results) == expected | (
        {"0113 496 0000": "phone"} if passes > 1 else {}
    )


def test_custom_seeds_detect_similar_identifiers(spark):
    texts = [f"Patient id: PX-{number}00{number}" for number in range(5)] + [
        "It was PX-4004 again, in room 12345."
    ]
    seeds = shops.make_df(
        spark, value=["PX-0000", "PX-1001", "PX-2002", "PX-3003"], kind=["patient"] * 4
    )
    results = find_personal_data(make_corpus(spark, texts), seeds).collect()
    assert [len(row.spans) for row in results] == [1] * 6
    assert extract_learned_values(texts, results)["PX-4004"] == "patient"


def test_excludes_common_phrases_when_patterns_exceed_broadcast_limit(
    spark, as_if_large
):
    texts = [
        f"{phrase} 10.0.0.{number}"
        for phrase in ("Logged from", "One of the")
        for number in range(9)
    ]
    texts += ["One of the best."] * 30 + ["One of the 123456", "Logged from host_77"]
    assert extract_learned_values(
        texts, find_personal_data(make_corpus(spark, texts)).collect()
    ) == {"host_77": "ip"}


def test_redaction_changes_only_detected_spans(spark):
    redactions = {
        f"\U0001f600 a@10.0.0.1 or +1 555 010 9999,{CARD}": "\U0001f600 <EMAIL> or <PHONE>,<CARD>",
        LONG_TEXT + " 10.0.0.1.": LONG_TEXT + " <IP>.",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *((None, text) for text in redactions),
        *((7, text) for text in redactions),
    ]
    docs = make_edge_case_corpus(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    redacted_rows = [(doc_id, redactions.get(text, text)) for doc_id, text in rows]
    expected = [
        (*row, None, *CLASHING_COLUMNS, None if row[1] is None else len(row[1]))
        for row in redacted_rows
    ]
    assert to_sorted_rows(redact_personal_data(docs)) == sort_rows(expected)
