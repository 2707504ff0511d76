"""Detect email addresses, IP addresses, card numbers and phone numbers using only Spark SQL."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_OCTET = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


class IdentifierPattern(NamedTuple):
    """A regex, a cheap prefilter (`hint`) that every match passes, and a full-match validator."""

    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(text, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    digits = F.reverse(F.regexp_extract_all(match, F.lit("[0-9]"), 0))
    checksum = F.aggregate(
        F.transform(digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.length(extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


# Possessive quantifiers and anchoring to the start of a run or the end of the previous match keep
# matching linear and avoid stack overflows on very long runs. They do not change the results.
IDENTIFIER_PATTERNS = {
    "email": IdentifierPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: F.lit(True),
    ),
    "ip": IdentifierPattern(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        lambda match: match.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}\z"),
    ),
    "card": IdentifierPattern(
        r"[0-9](?:[ -]?[0-9])++", "[0-9][0-9 -]{11}", _is_card_number
    ),
    "phone": IdentifierPattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: F.length(extract_digits(match)).between(9, 15),
    ),
}


def may_contain_identifier(text: Column) -> Column:
    """Check whether the text may contain an identifier, with no false negatives."""
    return text.rlike("[0-9@]") & text.rlike(
        "|".join(spec.hint for spec in IDENTIFIER_PATTERNS.values())
    )


def find_identifier_spans(docs: DataFrame) -> DataFrame:
    """Return doc_id, kind, match, start and end for each valid match. Document ids must be unique.

    Matches of the same kind are leftmost and non-overlapping. Invalid matches are dropped without
    searching their substrings. Matches of different kinds may overlap.
    """
    text, match = F.col("text"), F.col("match")
    matches_by_kind = [
        F.struct(
            F.lit(name).alias("kind"),
            F.when(text.rlike(hint), find_matches(pattern)).alias("found"),
        )
        for name, (pattern, hint, _) in IDENTIFIER_PATTERNS.items()
    ]
    checks = (
        F.when(F.col("kind") == name, spec.is_valid(match))
        for name, spec in IDENTIFIER_PATTERNS.items()
    )
    return explode_match_spans(
        docs.select("doc_id", F.inline(F.array(*matches_by_kind)))
    ).filter(F.coalesce(*checks))


def find_matches(pattern: str) -> Column:
    """Return each regex `match` in the `text` column with the length of the preceding `gap`."""
    return F.arrays_zip(
        F.regexp_extract_all("text", F.lit(pattern), 0).alias("match"),
        F.transform(F.split("text", pattern), lambda gap: F.length(gap)).alias("gap"),
    )


def explode_match_spans(matches_df: DataFrame) -> DataFrame:
    """Explode the `find_matches` output in `found` into one row per match, with start and end.

    Offsets are zero-based, measured in code points, and end-exclusive. The remaining columns must
    uniquely identify each input row.
    """
    keys = [name for name in matches_df.columns if name != "found"]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        matches_df.select(*keys, F.posexplode_outer("found"))
        .select(*keys, "pos", "col.match", "col.gap")
        .filter(F.coalesce(F.length("match"), F.lit(0)) > 0)
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(running_window))
        .select(
            *keys, "match", (F.col("end") - F.length("match")).alias("start"), "end"
        )
    )
