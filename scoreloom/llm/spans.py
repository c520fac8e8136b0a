"""Column expressions for arrays of spans. A span is a zero-based, half-open interval `[start, stop)`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scoreloom.functions.columns import bind_once

EMPTY_SPANS_SQL = "CAST(array() AS array<struct<start: long, stop: long>>)"

_CHUNK_SIZE = 256


def span(start: Column, stop: Column) -> Column:
    return F.struct(start.cast("long").alias("start"), stop.cast("long").alias("stop"))


def slice_outside_spans(data: Column, spans: Column, unit: int = 1) -> Column:
    """Return the slices of a binary value outside sorted, disjoint spans. Span offsets are in units of `unit` bytes."""

    def slice_gap(index: Column) -> Column:
        start = F.coalesce(F.get(spans, index - 1)["stop"] * unit, F.lit(0))
        stop = F.coalesce(F.get(spans, index)["start"] * unit, F.length(data))
        return F.substring(data, start + 1, stop - start)

    return F.transform(F.sequence(F.lit(0), F.size(spans)), slice_gap)


def merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into disjoint spans. The input must be sorted by start."""

    def merge(max_stops: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return F.coalesce(
                F.get(spans, index + 1)["start"] > F.get(max_stops, index), F.lit(True)
            )

        starts = F.filter(spans["start"], lambda _, index: has_gap_after(index - 1))
        return F.zip_with(
            starts, F.filter(max_stops, lambda _, index: has_gap_after(index)), span
        )

    return bind_once(prefix_scan(spans["stop"], F.greatest), merge)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    Appending to an array copies it, so a plain fold would take quadratic time. Instead, each chunk is scanned
    independently and then combined with the accumulated result of the preceding chunks.
    """

    def scan(array: Column) -> Column:
        def append_total(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(array, F.array(F.lit(0).cast("long")), append_total)

    def scan_chunks(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(array), F.lit(_CHUNK_SIZE))
        return F.transform(
            starts, lambda start: scan(F.slice(array, start + 1, _CHUNK_SIZE))
        )

    def merge_chunks(chunks: Column) -> Column:
        def apply_carry(chunk: Column, carry: Column) -> Column:
            return F.transform(
                F.slice(chunk, 2, _CHUNK_SIZE), lambda total: combine(carry, total)
            )

        carries = scan(F.transform(chunks, lambda chunk: F.element_at(chunk, -1)))
        return F.flatten(
            F.zip_with(chunks, F.slice(carries, 1, F.size(chunks)), apply_carry)
        )

    return bind_once(bind_once(values, scan_chunks), merge_chunks)
