"""Array column expressions designed to run in near-linear time on long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and reuse the result throughout `body`.

    Spark's subexpression elimination does not apply to lambdas, so `value` would otherwise be
    recomputed for each element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def sorted_distinct(values: Column) -> Column:
    """Sort and deduplicate an array, dropping nulls.

    Avoids `array_distinct`, which takes quadratic time on structs.
    """

    def deduplicate(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values, lambda x, i: ~x.eqNullSafe(get(sorted_values, i - 1))
        )

    return let(sort_array(values), deduplicate)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    def scan(array: Column) -> Column:
        last_step = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, scan_step)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans.

    Each input struct needs `start` as its first field, and an `end` field.
    """

    def merge(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            sorted_spans["start"],
            lambda starts: let(max_ends, lambda ends: merge(starts, ends)),
        )

    return let(sort_array(spans), merge_sorted)


def total_span_length(disjoint_spans: Column) -> Column:
    return total(transform(disjoint_spans, lambda x: x["end"] - x["start"]))
