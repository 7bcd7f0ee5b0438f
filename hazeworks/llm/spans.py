"""Column expressions for spans: structs with a `start` and an exclusive `end` in code points.

All expressions use only built-in functions and run in near-linear time in the text length and the
number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of a non-negative integer array by recursive doubling."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        max_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_level), array, scan_step)

    return let(values.cast("array<int>"), scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans."""

    def build_merged(starts: Column, max_ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        run_ends = F.filter(
            max_ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(
            run_starts, run_ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
        )

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            F.array(sorted_spans["start"], max_ends),
            lambda pair: build_merged(pair[0], pair[1]),
        )

    bounds = transform(
        spans, lambda s: struct(s["start"].alias("start"), s["end"].alias("end"))
    )
    return let(sort_array(bounds), merge_sorted)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in `text` with `replacement`.

    Spans must be sorted and disjoint. If `spans` is null, the text is returned unchanged.
    """

    def splice(utf32_text: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
        def decode_slice(start: Column, end: Column) -> Column:
            encoded = substring(utf32_text, start * 4 + 1, (end - start) * 4)
            return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        gap_starts = array_prepend(spans["end"], 0)
        gap_ends = array_append(spans["start"], length(text))
        return array_join(zip_with(gap_starts, gap_ends, decode_slice), replacement)

    return when(size(spans) > 0, let(encode(text, "UTF-32"), splice)).otherwise(text)
