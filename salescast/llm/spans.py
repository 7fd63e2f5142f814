"""Find and replace text spans within a row, using only built-in Spark functions.

Positions are 0-based code point offsets, and ends are exclusive. The text is never rescanned for each span, so long
texts with many spans stay cheap to process.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    element_at,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

CONTEXT_CHARS = 80


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def cumulative_fold(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the prefix scan of ``numbers`` with ``combine``, including the initial value 0.

    Appending copies the array, so results are accumulated in blocks of about sqrt(n) elements.
    """

    def scan(values: Column) -> Column:
        block_size = sqrt(size(values)).cast("int") + 1

        def append_block(results: Column, start: Column) -> Column:
            block_results = aggregate(
                F.slice(values, start, block_size),
                F.slice(results, -1, 1),
                lambda acc, value: concat(
                    acc, array(combine(element_at(acc, -1), value))
                ),
            )
            return concat(results, F.slice(block_results, 2, block_size))

        return aggregate(
            sequence(lit(1), size(values) + 1, block_size), array(lit(0)), append_block
        )

    return let(numbers, scan)


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, with ``start, end, value`` and the context ``before`` and ``after``.

    The text is split on the matches, and positions are derived from the lengths of the parts.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_structs(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: struct(
                    (ends[i + 1] - F.length(value)).alias("start"),
                    ends[i + 1].alias("end"),
                    value.alias("value"),
                    right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                    left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
                ),
            )

        return let(
            cumulative_fold(lengths, lambda acc, length: acc + length), build_structs
        )

    def split_and_locate(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: locate_matches(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), split_and_locate)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace every span in ``text``. Spans are structs whose first fields are ``start`` and ``end``, and may overlap.

    ``replacement(span, max_end)`` returns the replacement text, where ``max_end`` is the largest end of earlier spans.
    """

    def splice(sorted_spans: Column, max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, start + 1, greatest(end - start, lit(0))), ""
            )

        parts = transform(
            sorted_spans,
            lambda span, i: concat(
                slice_text(max_ends[i], span["start"]), replacement(span, max_ends[i])
            ),
        )
        return concat(
            array_join(parts, ""), slice_text(element_at(max_ends, -1), size(chars))
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        running_max = cumulative_fold(sorted_spans["end"], greatest)
        spliced = let(
            running_max,
            lambda max_ends: let(
                split(text, ""), lambda chars: splice(sorted_spans, max_ends, chars)
            ),
        )
        return when(size(sorted_spans) > 0, spliced).otherwise(text)

    return let(sort_array(spans), apply_replacements)
