"""Locate and replace regex matches in text using only built-in Spark functions.

Offsets are zero-based code point positions, and end offsets are exclusive. Spark has no prefix sum
over arrays, and the cost of a substring grows with its offset, so both are computed in blocks of
about sqrt(n) for n matches. This avoids quadratic run time on texts with many matches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    ceil,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from gavelpost.llm.frames import let

CONTEXT_LENGTH = 40


def matches(text: Column, pattern: str) -> Column:
    """Return a struct of leftmost non-overlapping matches (``found``) and surrounding ``gaps``."""

    def with_gaps(matched_values: Column) -> Column:
        gaps = when(size(matched_values) > 0, split(text, pattern))
        return struct(matched_values.alias("found"), gaps.alias("gaps"))

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def build_match_spans(matched_values: Column, gaps: Column) -> Column:
    """Build a struct of ``value``, ``start``, ``end``, ``before`` and ``after`` for each match.

    Requires at least one match. ``before`` and ``after`` hold up to ``CONTEXT_LENGTH`` characters
    of context, truncated at the adjacent match.
    """
    segment_lengths = transform(
        matched_values, lambda value, i: length(gaps[i]) + length(value)
    )

    def build_span(end: Column, i: Column) -> Column:
        return struct(
            matched_values[i].alias("value"),
            (end - length(matched_values[i])).alias("start"),
            end.alias("end"),
            right(gaps[i], lit(CONTEXT_LENGTH)).alias("before"),
            left(gaps[i + 1], lit(CONTEXT_LENGTH)).alias("after"),
        )

    return transform(_prefix_sums(segment_lengths), build_span)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``mark``. Spans are structs of ``start``, ``end`` and ``mark``.

    Overlapping spans are merged and replaced by the mark of the span that starts first.
    """

    def merge_overlaps(sorted_arrays: Column) -> Column:
        """Merge overlapping spans, given starts and ends that are sorted independently.

        The text between each end and the next start is preserved.
        """

        def with_resume_offset(span: Column, i: Column) -> Column:
            previous_end = coalesce(get(sorted_arrays["ends"], i - 1), lit(0))
            return span.withField("resume", previous_end)

        return F.filter(
            transform(sorted_arrays["spans"], with_resume_offset),
            lambda s: s["resume"] <= s["start"],
        )

    def rewrite_block(block: Column) -> Column:
        block_start = block[0]["resume"]
        block_text = substring(
            text, block_start + 1, element_at(block, -1)["start"] - block_start
        )

        def build_segment(block_text: Column, span: Column) -> Column:
            prefix = substring(
                block_text,
                span["resume"] - block_start + 1,
                span["start"] - span["resume"],
            )
            return concat(prefix, span["mark"])

        return let(
            block_text,
            lambda bound_text: transform(
                block, lambda span: build_segment(bound_text, span)
            ),
        )

    def apply_replacements(spans: Column) -> Column:
        sorted_arrays = sort_array(spans).alias("spans"), sort_array(
            spans["end"]
        ).alias("ends")
        segments = flatten(
            transform(
                _split_into_blocks(let(struct(*sorted_arrays), merge_overlaps)),
                rewrite_block,
            )
        )
        suffix = substr(text, array_max(spans["end"]) + 1)
        return when(
            size(spans) > 0, concat(array_join(segments, ""), suffix)
        ).otherwise(text)

    return let(spans, apply_replacements)


def _split_into_blocks(items: Column) -> Column:
    def slice_blocks(items: Column) -> Column:
        block_size = ceil(sqrt(size(items))).cast("int")
        starts = sequence(lit(1), size(items), block_size)
        return transform(starts, lambda start: F.slice(items, start, block_size))

    return let(items, slice_blocks)


def _prefix_sums(values: Column) -> Column:
    def running_totals(numbers: Column, initial: Column) -> Column:
        """Return ``initial`` followed by the running total after each number."""
        return aggregate(
            numbers,
            array(initial).cast("array<int>"),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(running_totals(block_sums, lit(0)), 1, size(blocks))
        scanned = zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(
                running_totals(block, offset), 2, size(block)
            ),
        )
        return flatten(scanned)

    return let(_split_into_blocks(values), scan_blocks)
