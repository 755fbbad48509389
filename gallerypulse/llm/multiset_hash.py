"""Fingerprint a text as the multiset of its paragraphs, using only built-in Spark functions.

Each paragraph is hashed to a wide vector, and the fingerprint is their lane-wise sum modulo 2**32
(Bellare and Micciancio, 1997). It ignores order but counts duplicates, and paragraphs can be added
or removed incrementally without rereading the rest of the text.

The first 32 lanes come from SHA-512 and determine equality. The other 64 are counters to which
each paragraph adds +1 or -1. They are used to estimate how many paragraphs two texts share.

A paragraph is a line with surrounding whitespace trimmed; blank lines are ignored. A null or blank
text has an all-zero fingerprint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    conv,
    getbit,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

_DIGEST_LANES = 32
_TALLY_LANES = 64
LANES = _DIGEST_LANES + _TALLY_LANES
_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of a text column as an array of `LANES` integers, without a shuffle."""
    return docs.withColumn(output_col, fingerprint(col(text_col)))


def fingerprint(text: Column) -> Column:
    """Return the sum of the hash vectors of a text's paragraphs."""
    lines = transform(
        split(coalesce(text, lit("")), "\n"), lambda line: _strip_whitespace(line)
    )
    hashes = transform(
        F.filter(lines, lambda line: line != ""), lambda line: _hash_paragraph(line)
    )
    return aggregate(
        hashes, array_repeat(lit(0).cast("long"), LANES), _accumulate_hashes
    )


def add_paragraphs(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after adding the paragraphs of a text."""
    return zip_with(
        base_fingerprint,
        fingerprint(paragraphs),
        lambda value, delta: _wrap_to_modulus(value + delta),
    )


def remove_paragraphs(base_fingerprint: Column, paragraphs: Column) -> Column:
    """Return the fingerprint after removing a text's paragraphs, which it must already include."""
    return zip_with(
        base_fingerprint,
        fingerprint(paragraphs),
        lambda value, delta: _wrap_to_modulus(value - delta),
    )


def total(fingerprints: Column) -> Column:
    """Aggregate the fingerprints of a group, such as a shard or a corpus, into one fingerprint."""
    lane_sums = (
        F.sum(fingerprints[lane].cast("decimal(28, 0)")) for lane in range(LANES)
    )
    return array(
        *(coalesce(lane_sum % _MODULUS, lit(0)).cast("long") for lane_sum in lane_sums)
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Dice coefficient (0 to 1) of two texts' paragraphs from their fingerprints.

    Equal fingerprints return 1. Otherwise the standard error is at most about 1/8.
    """
    left_vec = _signed_tallies(left)
    right_vec = _signed_tallies(right)
    dice = try_divide(
        2 * _dot_product(left_vec, right_vec),
        _dot_product(left_vec, left_vec) + _dot_product(right_vec, right_vec),
    )
    return when(left == right, 1.0).otherwise(greatest(dice, lit(0.0)))


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string."""
    digits = transform(lanes, lambda lane: lpad(F.hex(lane), _LANE_DIGITS, "0"))
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by `to_hex`."""
    return transform(
        sequence(lit(0), lit(LANES - 1)), lambda lane: _parse_lane(hex_string, lane)
    )


def _strip_whitespace(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _hash_paragraph(paragraph: Column) -> Column:
    digests = (sha2(concat(lit(salt), paragraph), 512) for salt in "01")
    return struct(concat(*digests).alias("digest"), xxhash64(paragraph).alias("tally"))


def _accumulate_hashes(sums: Column, hashes: Column) -> Column:
    def get_increment(lane: Column) -> Column:
        sign = 1 - 2 * getbit(hashes.tally, lane - _DIGEST_LANES)
        return when(lane < _DIGEST_LANES, _parse_lane(hashes.digest, lane)).otherwise(
            sign
        )

    return transform(
        sums, lambda value, lane: _wrap_to_modulus(value + get_increment(lane))
    )


def _parse_lane(hex_string: Column, lane: Column) -> Column:
    return conv(
        substring(hex_string, lane * _LANE_DIGITS + 1, _LANE_DIGITS), 16, 10
    ).cast("long")


def _wrap_to_modulus(value: Column) -> Column:
    return value.bitwiseAND(_MODULUS - 1)


def _signed_tallies(lanes: Column) -> Column:
    return transform(
        F.slice(lanes, _DIGEST_LANES + 1, _TALLY_LANES),
        lambda lane: when(lane < _MODULUS // 2, lane)
        .otherwise(lane - _MODULUS)
        .cast("double"),
    )


def _dot_product(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)
