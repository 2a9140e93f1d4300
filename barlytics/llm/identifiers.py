"""Detect e-mail addresses, IP addresses, card numbers and phone numbers, with their offsets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    count,
    forall,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rlike,
    split,
    struct,
    transform,
    translate,
    when,
)

# Each pattern matches a whole run of characters or fails, and never restarts inside a run. This
# keeps matching linear in time and constant in stack depth, even on a megabyte of digits or letters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_identifiers(texts: DataFrame) -> DataFrame:
    """Find valid identifiers in ``texts`` (``key``, ``text``), in the :func:`find_matches` schema.

    Matches are leftmost and do not overlap within a kind. IP addresses must have octets up to 255,
    card numbers 16 to 19 digits that pass the Luhn check, and phone numbers 8 to 15 digits. A match
    that fails validation is dropped, and its substrings are not retried.
    """
    patterns = {kind: lit(pattern) for kind, pattern in PATTERNS.items()}
    matches = find_matches(texts.filter(col("text").rlike("[0-9@]")), patterns)
    kind = col("kind")
    digits = regexp_replace("value", "[^0-9]", "")
    is_valid = (
        when(
            kind == "ip",
            forall(split("value", r"\."), lambda octet: octet.try_cast("int") <= 255),
        )
        .when(kind == "card", _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )
    return matches.filter(is_valid)


def find_matches(texts: DataFrame, patterns: Mapping[str, Column]) -> DataFrame:
    """Return one row per regex match, with ``key``, ``kind``, ``value``, ``start`` and ``end``.

    Offsets are in code points, with ``end`` exclusive. They are computed as running sums of the
    match and gap lengths. Matches from duplicate rows are returned once, and ``repeats`` holds the
    number of copies of the row.
    """
    matches_per_kind = [_matches(kind, pattern) for kind, pattern in patterns.items()]
    match_arrays = texts.select("key", concat(*matches_per_kind).alias("matches"))
    matches = match_arrays.select("key", inline_outer("matches")).filter(
        col("value").isNotNull()
    )
    matches = matches.groupBy(*matches.columns).agg(count("*").alias("repeats"))
    window = Window.partitionBy("key", "kind").orderBy("number")
    end = F.sum(col("skipped") + length("value")).over(window).cast("int")
    with_offsets = matches.withColumn("end", end).withColumn(
        "start", col("end") - length("value")
    )
    return with_offsets.drop("number", "skipped")


def _matches(kind: str, pattern: Column) -> Column:
    def build_matches(segments: Column) -> Column:
        return transform(
            segments["values"], lambda value, i: build_match(value, i, segments["gaps"])
        )

    def build_match(value: Column, index: Column, gaps: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            index.alias("number"),
            length(gaps[index]).alias("skipped"),
            value.alias("value"),
        )

    values = regexp_extract_all("text", pattern, 0)
    gaps = split("text", pattern)
    segments = array(struct(values.alias("values"), gaps.alias("gaps")))
    return when(
        rlike("text", pattern), transform(segments, build_matches)[0]
    ).otherwise(array())


def _passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = transform(split(reverse(digits), ""), luhn_value)
    return aggregate(values, lit(0), lambda acc, x: acc + x) % 10 == 0
