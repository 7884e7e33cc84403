"""Spark SQL array expressions that run in near-linear time, even on very long per-document arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it on each use in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return an array equivalent to Python's `range(0, count, step)`."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, over an array of non-negative integers.

    Appending to an array copies it, so small blocks are scanned independently and then merged.
    """

    def scan(values: Column) -> Column:
        return aggregate(
            values,
            array(lit(0)),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def apply_carries(blocks: Column) -> Column:
        carries = F.slice(
            scan(transform(blocks, lambda block: element_at(block, -1))),
            1,
            size(blocks),
        )
        return zip_with(
            blocks,
            carries,
            lambda block, carry: transform(
                F.slice(block, 2, _SCAN_BLOCK_SIZE), lambda x: combine(carry, x)
            ),
        )

    def scan_blocks(values: Column) -> Column:
        return transform(
            index_range(size(values), _SCAN_BLOCK_SIZE),
            lambda i: scan(F.slice(values, i + 1, _SCAN_BLOCK_SIZE)),
        )

    return flatten(let(let(numbers, scan_blocks), apply_carries))


def merge_spans(spans: Column, touching: bool) -> Column:
    """Merge overlapping `[start, end)` structs, and adjacent ones if `touching`. Input must be sorted by `start`.

    Each merged span takes any additional fields from the first span in its group.
    """

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        def merge_groups(group_starts: Column) -> Column:
            def merge_group(first_idx: Column, group_idx: Column) -> Column:
                return sorted_spans[first_idx].withField(
                    "end",
                    max_ends[
                        coalesce(get(group_starts, group_idx + 1), size(sorted_spans))
                        - 1
                    ],
                )

            return transform(group_starts, merge_group)

        def is_group_start(i: Column) -> Column:
            return (i == 0) | (
                sorted_spans[i]["start"] >= get(max_ends, i - 1) + int(touching)
            )

        return let(
            F.filter(index_range(size(sorted_spans)), is_group_start), merge_groups
        )

    return let(
        spans,
        lambda arr: let(
            prefix_scan(arr["end"], greatest), lambda max_ends: merge(arr, max_ends)
        ),
    )
