"""Trimming, cleaning and fingerprinting of text values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Whitespace characters: tab, LF, VT, FF, CR, the Unicode separators and the byte order mark.
WHITESPACE = (
    "\t\n\v\f\r \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)


def trim(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in trim removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_not_blank(text: Column | str) -> Column:
    """Return true if `text` contains a non-whitespace character; null for null input."""
    return trim(text) != ""


def clean(text: Column | str) -> Column:
    """Clean up export artifacts: remove byte order marks, trim, then strip surrounding quotes.

    Null becomes an empty string. Whitespace inside the quotes is preserved.
    """
    without_bom = F.replace(F.concat_ws("", text), F.lit(BOM))
    return F.btrim(trim(without_bom), F.lit('"'))


def null_if_empty(text: Column | str) -> Column:
    """Convert an empty string to null."""
    return F.nullif(text, F.lit(""))


def first_non_empty(*columns: Column | str, default: str) -> Column:
    """Return the first non-null, non-empty value in `columns`, falling back to `default`."""
    return F.coalesce(*map(null_if_empty, columns), F.lit(default))


def fingerprint(*columns: Column | str) -> Column:
    """Return a collision-resistant 16-byte hash of `columns` to use as a grouping or join key."""
    serialized = F.to_json(
        F.struct(*columns), {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    return F.unhex(F.substring(F.sha2(serialized, 256), 1, 32))
