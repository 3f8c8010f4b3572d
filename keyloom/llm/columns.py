"""Native Spark column expressions for text and span arrays."""

import codecs
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    decode,
    encode,
    expr,
    get,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)


def text_of(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def utf8_bytes(column: Column | str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return coalesce(column, lit("")).cast("binary")


def document_join_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a null-safe join key that distinguishes different texts with the same id."""
    # Match the key's type after it is written to storage. A stricter type would add a cast and a shuffle to the join.
    stored_type = f"struct<id: {docs.schema[id_column].dataType.simpleString()}, text_hash: bigint>"
    return struct(id_column, xxhash64(utf8_bytes(text_column))).cast(stored_type)


def unused_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"{purpose}_{uuid.uuid4().hex[:12]}"


def constant_array(numbers: Iterable[int] | Iterable[float]) -> Column:
    """Build a numeric array literal in one JVM call; ``lit`` would need several per element."""
    return expr(
        f"array({', '.join(str(number) + ('L' if isinstance(number, int) else 'D') for number in numbers)})"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element inside a higher-order function."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def get_strides(values: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(values))) - 1)
        return transform(
            exponents, lambda exponent: F.pow(lit(2), exponent).cast("int")
        )

    return let(
        numbers, lambda values: aggregate(get_strides(values), values, add_shifted)
    )


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches.

    ``pattern`` must never produce an empty match.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return zip_with(
            matches,
            when(size(matches) > 0, ends).otherwise(array()),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of ``start`` and ``end`` structs."""

    def merge_sorted_bounds(bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def replace_byte_ranges(
    content: Column, ranges: Column, replacement: bytes = b"", unit: int = 1
) -> Column:
    """Replace each of the sorted ``ranges`` in binary ``content``. Offsets are in units of ``unit`` bytes."""

    def splice(bound: Column) -> Column:
        data = bound["content"]
        starts = concat(
            array(lit(0)), transform(bound["runs"], lambda span: span["end"] * unit)
        )
        ends = concat(
            transform(bound["runs"], lambda span: span["start"] * unit),
            array(length(data)),
        )
        parts = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        # Casts between binary and string preserve every byte, so this is safe for arbitrary content.
        return call_function("array_join", parts, lit(replacement).cast("string")).cast(
            "binary"
        )

    return let(struct(content.alias("content"), ranges.alias("runs")), splice)


def redact(text: Column | str, spans: Column, marker: str = "[REDACTED]") -> Column:
    """Merge ``spans`` and replace each with ``marker``. Text without spans, including null, is returned unchanged."""
    # UTF-32 uses four bytes per code point, so an offset can be located without scanning the text.
    utf32_bytes = replace_byte_ranges(
        encode(text_of(text), "UTF-32"),
        merge_spans(spans),
        marker.encode("utf-32-be"),
        unit=4,
    )
    redacted = decode(concat(lit(codecs.BOM_UTF32_BE), utf32_bytes), "UTF-32")
    return coalesce(when(size(spans) > 0, redacted), text)
