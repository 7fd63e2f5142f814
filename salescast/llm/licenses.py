"""Detect license texts and notices using conditional compression.

Candidate blocks are the regions around legal keywords. Each is compressed with every template as a zstandard raw
dictionary: the more of a template a block contains, the more bytes are saved. Templates with positive savings are
aligned with the block word by word, and the best alignment with only minor, harmless differences is reported.

Case, punctuation and line breaks are ignored. Null or empty texts have no findings, and each row is scanned
independently, regardless of its id. Ties are broken by template order.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from salescast.llm.corpus import select_texts
from salescast.llm.license_templates import TEMPLATES, LicenseTemplate

LEGAL_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights|permission|warrant|redistribut|liab|damages|public\W+domain"
WORD_PATTERN = r"[^\W_]+"
# Words whose insertion or removal negates a notice or changes it to a different license.
DISTINGUISHING_WORDS = frozenset(
    "not no never nor non lesser affero nc nd sa noncommercial noderivatives sharealike prohibited forbidden".split()
)
COMPRESSION_LEVEL = 9
MIN_AGREEMENT = 0.8

FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "bytes_saved": pa.int64(),
        "agreement": pa.float64(),
        "differences": pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        ),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_agreement: float = MIN_AGREEMENT,
    keyword_pattern: str = LEGAL_KEYWORD_PATTERN,
) -> DataFrame:
    """Return each document's ``doc_id`` and license ``findings``, ordered by position in the text.

    A finding contains the ``license``, its ``start`` and ``end`` in code points, the ``bytes_saved`` by its template,
    the fraction of matching words (``agreement``), and the ``differences`` as ``expected`` and ``found`` words. Every
    template must contain a match for ``keyword_pattern``.
    """
    if not templates or not all(
        re.search(keyword_pattern, template.text) for template in templates
    ):
        raise ValueError(
            "There must be templates, and each must hold one of the legal words."
        )
    schema = pa.schema({"doc_id": pa.int64(), "findings": pa.list_(FINDING_TYPE)})

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, min_agreement, keyword_pattern)
        for batch in batches:
            keyword_mask = pc.match_substring_regex(
                batch["text"], keyword_pattern
            ).to_pylist()
            findings = [
                scanner.scan(text.as_py()) if has_keyword else []
                for text, has_keyword in zip(batch["text"], keyword_mask)
            ]
            yield pa.record_batch([batch["doc_id"], findings], schema=schema)

    return select_texts(docs).mapInArrow(scan_batches, from_arrow_schema(schema))


class Alignment(NamedTuple):
    """A template match over the word range ``[first, last)``. ``merit`` is matched minus unmatched words."""

    merit: int
    first: int
    last: int
    details: dict


class LicenseScanner:
    """Matches text against license templates, using each template as a compression dictionary."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        min_agreement: float = MIN_AGREEMENT,
        keyword_pattern: str = LEGAL_KEYWORD_PATTERN,
    ):
        self.templates = templates
        self.min_agreement = min_agreement
        self.legal_words = re.compile(keyword_pattern)
        self.wordings = [_extract_words(template.text) for template in templates]
        contents = [" ".join(words).encode() for words in self.wordings]
        self.plain = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
        dictionaries = [
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            for content in contents
        ]
        self.primed = [
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, dictionary)
            for dictionary in dictionaries
        ]
        self.most_saved = [
            max(1, self._savings(content)[index])
            for index, content in enumerate(contents)
        ]
        # Pad regions well beyond the longest gap between legal keywords in any template.
        self.reach = 2 * max(
            len(gap)
            for template in templates
            for gap in self.legal_words.split(template.text)
        )
        self.stride = 2 * max(map(len, self.wordings))

    def scan(self, text: str) -> list[dict]:
        """Return all license findings in ``text``."""
        findings = []
        for start, end in self._regions(text):
            matches = list(re.compile(WORD_PATTERN).finditer(text, start, end))
            for alignment in self._search_region(
                [match[0].lower() for match in matches]
            ):
                span = {
                    "start": matches[alignment.first].start(),
                    "end": matches[alignment.last - 1].end(),
                }
                findings.append(alignment.details | span)
        return findings

    def rank(self, words: Sequence[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) for every template with positive savings, best first.

        Savings are weighted by their fraction of the template's maximum savings, so a complete short notice ranks
        above a long license that matches only a few phrases.
        """
        savings = [
            (index, saved)
            for index, saved in enumerate(self._savings(" ".join(words).encode()))
            if saved > 0
        ]
        return sorted(
            savings,
            key=lambda entry: -entry[1] * min(1, entry[1] / self.most_saved[entry[0]]),
        )

    def _savings(self, block: bytes) -> list[int]:
        baseline_size = len(self.plain.compress(block))
        return [
            baseline_size - len(compressor.compress(block))
            for compressor in self.primed
        ]

    def _regions(self, text: str) -> list[list[int]]:
        regions = []
        for match in self.legal_words.finditer(text):
            if not regions or match.start() - self.reach > regions[-1][1]:
                regions.append([max(0, match.start() - self.reach), 0])
            regions[-1][1] = match.end() + self.reach
        return regions

    def _search_region(self, words: list[str]) -> Iterator[Alignment]:
        """Search a sliding window of two strides, deferring matches that start in the second to avoid truncation."""
        start = 0
        while start < len(words):
            end = start + 2 * self.stride
            cutoff = len(words) if end >= len(words) else start + self.stride
            matches = [
                match
                for match in self._search_block(words, start, min(end, len(words)))
                if match.first < cutoff
            ]
            yield from matches
            start = max([cutoff, *(match.last for match in matches)])

    def _search_block(self, words: list[str], start: int, end: int) -> list[Alignment]:
        """Find the best confirmed template match, then repeat the search on either side of it."""
        matches, pending_ranges = [], [(start, end)]
        while pending_ranges:
            start, end = pending_ranges.pop()
            if not self.legal_words.search(" ".join(words[start:end])):
                continue
            word_set = set(words[start:end])
            ranked = self.rank(words[start:end])
            candidates = [
                entry
                for entry in ranked
                if word_set.issuperset(
                    _extract_words(self.templates[entry[0]].essential)
                )
            ]
            confirmed = filter(
                None,
                (
                    self._confirm(*candidate, words, start, end)
                    for candidate in candidates
                ),
            )
            if best := max(confirmed, key=lambda match: match.merit, default=None):
                matches.append(best)
                pending_ranges += [(start, best.first), (best.last, end)]
        return sorted(matches, key=lambda match: match.first)

    def _confirm(
        self,
        template_index: int,
        bytes_saved: int,
        words: list[str],
        start: int,
        end: int,
    ) -> Alignment | None:
        template = self.templates[template_index]
        template_words = self.wordings[template_index]
        block = words[start:end]
        runs = _find_densest_matches(
            SequenceMatcher(
                None, template_words, block, autojunk=False
            ).get_matching_blocks()[:-1]
        )
        if not runs:
            return None
        first = runs[0].b
        last = runs[-1].b + runs[-1].size
        n_matched = sum(run.size for run in runs)
        bounds = [Match(0, first, 0), *runs, Match(len(template_words), last, 0)]
        gaps = [
            (template_words[x.a + x.size : y.a], block[x.b + x.size : y.b])
            for x, y in zip(bounds, bounds[1:])
        ]
        changed_words = {word for expected, found in gaps for word in expected + found}
        matched_words = {
            word for run in runs for word in template_words[run.a : run.a + run.size]
        }
        agreement = 2 * n_matched / (len(template_words) + last - first)
        meaning_changed = changed_words & DISTINGUISHING_WORDS or block[
            first - 1 : first
        ] in (["not"], ["never"])
        if (
            agreement < self.min_agreement
            or meaning_changed
            or not matched_words.issuperset(_extract_words(template.essential))
        ):
            return None
        differences = [
            {"expected": " ".join(old), "found": " ".join(new)}
            for old, new in gaps
            if old or new
        ]
        details = dict(
            license=template.license,
            bytes_saved=bytes_saved,
            agreement=agreement,
            differences=differences,
        )
        return Alignment(
            3 * n_matched - len(template_words) - (last - first),
            start + first,
            start + last,
            details,
        )


def _extract_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _find_densest_matches(runs: list[Match]) -> list[Match]:
    """Return the consecutive runs that maximize matched minus inserted words, dropping isolated matches."""
    best_runs, best_score, start, score = [], 0, 0, 0
    for index, run in enumerate(runs):
        if index:
            previous = runs[index - 1]
            score -= max(0, (run.b - previous.b) - (run.a - previous.a))
        if score < 0:
            start, score = index, 0
        score += run.size
        if score >= best_score:
            best_runs = runs[start : index + 1]
            best_score = score
    return best_runs
