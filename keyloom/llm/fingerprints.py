"""Spark expressions that fingerprint a text as a multiset of paragraphs.

Each paragraph is hashed to a vector of ``lanes`` integers, and the fingerprint is the hex-encoded sum of these vectors
modulo 2^32. It is therefore independent of paragraph order and can be updated incrementally without the full text:
``add(subtract_fingerprint(fingerprint, compute_fingerprint(removed)), compute_fingerprint(inserted))``.

The integers are odd, so a paragraph cannot cancel out until it occurs 2^32 times. They are also symmetric around 0, so
the sum is a random projection of the paragraph counts, which ``estimate_cosine_similarity`` uses to compare texts.
The risk of accidental collisions is negligible, but the fingerprints are not cryptographically secure.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from keyloom.llm.columns import let

LANES = 64
_MODULUS = 1 << 32
_HEX_DIGITS = 8
_ADDEND_BITS = 12


def _to_hex(lanes: Column) -> Column:
    digits = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, lit(_MODULUS))), _HEX_DIGITS, "0")
    )
    return lower(array_join(digits, ""))


def _to_lanes(fingerprint: Column) -> Column:
    """Decode a hex fingerprint into signed 32-bit lane values."""
    digits = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(
        digits,
        lambda lane: shiftright(shiftleft(conv(lane, 16, 10).cast("bigint"), 32), 32),
    )


def compute_fingerprint(
    text: Column | str, lanes: int = LANES, separator: str = "\n"
) -> Column:
    """Compute the fingerprint of a text, splitting it into paragraphs on the regex ``separator``.

    Paragraphs are compared exactly, and duplicates count. Empty paragraphs are ignored, so null or empty text has an
    all-zero fingerprint.
    """

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return transform(
            sums,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - _ADDEND_BITS).bitwiseOR(1),
        )

    paragraphs = array_remove(split(coalesce(text, lit("")), separator), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    return _to_hex(
        aggregate(digests, array_repeat(lit(0).cast("bigint"), lanes), add_paragraph)
    )


def _combine(
    left: Column, right: Column, operation: Callable[[Column, Column], Column]
) -> Column:
    return _to_hex(zip_with(_to_lanes(left), _to_lanes(right), operation))


def add(fingerprint: Column, inserted: Column) -> Column:
    """Return the fingerprint after adding the paragraphs represented by ``inserted``."""
    return _combine(fingerprint, inserted, lambda left, right: left + right)


def subtract_fingerprint(fingerprint: Column, removed: Column) -> Column:
    """Return the fingerprint after removing the paragraphs represented by ``removed``."""
    return _combine(fingerprint, removed, lambda left, right: left - right)


def estimate_cosine_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, with an error of about ``1 / sqrt(lanes)``.

    The result is clamped to [0, 1]. It is 1 for equal fingerprints and 0 if exactly one text is empty.
    """

    def dot(first: Column, second: Column) -> Column:
        products = zip_with(first, second, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    def cosine(pair: Column) -> Column:
        return try_divide(
            dot(pair[0], pair[1]), sqrt(dot(pair[0], pair[0]) * dot(pair[1], pair[1]))
        )

    estimate = let(array(_to_lanes(left), _to_lanes(right)), cosine)
    return when(left == right, 1.0).otherwise(
        least(greatest(estimate, lit(0.0)), lit(1.0))
    )


def fingerprint_documents(
    docs: DataFrame,
    *,
    versions: Mapping[str, str] | None = None,
    lanes: int = LANES,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``fingerprint`` column and compare it with ``versions``, a mapping of version names to text columns.

    Each version adds ``<name>_fingerprint`` and its estimated cosine similarity, ``near_<name>``. No shuffle is needed.
    """
    versions = versions or {}
    version_fingerprints = {
        f"{name}_fingerprint": compute_fingerprint(column, lanes)
        for name, column in versions.items()
    }
    return docs.withColumns(
        {"fingerprint": compute_fingerprint(text_column, lanes), **version_fingerprints}
    ).withColumns(
        {
            f"near_{name}": estimate_cosine_similarity(
                col("fingerprint"), col(f"{name}_fingerprint")
            )
            for name in versions
        }
    )
