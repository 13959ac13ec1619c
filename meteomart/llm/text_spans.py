"""Locate regex matches and replace text spans using only built-in Spark functions.

All operations are row-local and run in near-linear time, even for texts with many matches.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_max,
    concat,
    floor,
    get,
    greatest,
    left,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from meteomart.llm.columns import let

CONTEXT_CHARACTERS = 40
_SCAN_BLOCK = 64


def _exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan of an integer array, with an initial value of 0.

    Spark copies an array on every append, so only one carry per block is accumulated, and each prefix is
    recomputed from the start of its block.
    """

    def reduce_block(
        array: Column, block: Column, count: Column | int, initial: Column
    ) -> Column:
        return aggregate(
            F.slice(array, block * _SCAN_BLOCK + 1, count), initial, combine
        )

    def block_index(position: Column) -> Column:
        return floor(position / _SCAN_BLOCK).cast("int")

    def scan(array: Column) -> Column:
        block_carries = aggregate(
            sequence(lit(0), block_index(size(array))),
            F.array(lit(0)).cast("array<int>"),
            lambda acc, block: array_append(
                acc, reduce_block(array, block, _SCAN_BLOCK, get(acc, block))
            ),
        )
        return let(
            block_carries,
            lambda carries: transform(
                array,
                lambda _, i: reduce_block(
                    array, block_index(i), i % _SCAN_BLOCK, get(carries, block_index(i))
                ),
            ),
        )

    return let(values, scan)


def split_at_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping ``matches`` and the ``gaps`` around them, or null if nothing matches."""
    gaps = split(text, pattern).alias("gaps")
    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda matches: when(size(matches) > 0, struct(matches.alias("matches"), gaps)),
    )


def locate_matches(matches: Column, gaps: Column) -> Column:
    """Return each match's ``value``, its ``start`` and exclusive ``end`` in code points, and its surrounding context.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARACTERS`` characters and stop at the adjacent match.
    """

    def build_span(gap_start: Column, i: Column) -> Column:
        value, gap = get(matches, i), get(gaps, i)
        return struct(
            value.alias("value"),
            (gap_start + F.length(gap)).alias("start"),
            (gap_start + F.length(gap) + F.length(value)).alias("end"),
            right(gap, lit(CONTEXT_CHARACTERS)).alias("before"),
            left(get(gaps, i + 1), lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    lengths = transform(
        matches, lambda value, i: F.length(get(gaps, i)) + F.length(value)
    )
    return transform(
        _exclusive_scan(lengths, lambda acc, length: acc + length), build_span
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span, a struct with ``start`` and ``end``, in the text.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        sorted_spans = inputs["ordered"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column, prev_end: Column) -> Column:
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        segments = zip_with(
            sorted_spans,
            _exclusive_scan(sorted_spans["end"], lambda acc, end: greatest(acc, end)),
            build_segment,
        )
        return concat(
            array_join(segments, ""),
            slice_text(array_max(sorted_spans["end"]), size(characters)),
        )

    keyed_spans = transform(
        spans, lambda span: struct(span["start"], -span["end"], span.alias("span"))
    )
    inputs = struct(
        split(text, "").alias("characters"),
        sort_array(keyed_spans)["span"].alias("ordered"),
    )
    return when(size(spans) > 0, let(inputs, rebuild_text)).otherwise(text)
