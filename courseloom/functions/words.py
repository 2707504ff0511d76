"""Tokenization and text normalization for search and similarity."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points and counts for the Unicode Hangul composition algorithm, which builds a syllable
# from a leading consonant, a vowel and an optional trailing consonant.
_FIRST_SYLLABLE = 0xAC00
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_BEFORE_FIRST_FINAL = 0x11A7
_VOWELS, _FINALS = 21, 28
_HANGUL_LEADING_CONSONANT = r"[\x{1100}-\x{1112}]"
_HANGUL_VOWEL = r"[\x{1161}-\x{1175}]"
_HANGUL_TRAILING_CONSONANT = r"[\x{11A8}-\x{11C2}]"
_HANGUL_SYLLABLE = r"[\x{AC00}-\x{D7A3}]"

_END_OF_DECOMPOSABLE_CHARACTERS = 0x30000


def ascii_tokens(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more ASCII letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\w{2,}"), 0)


def tokenize_unicode(text: Column | str) -> Column:
    """Extract tokens made of Unicode letters, numbers and underscores."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}_]+"), 0)


def fold(text: Column) -> Column:
    """Lowercase `text` and strip accents, whether precomposed or written as combining marks."""
    lowered = F.lower(text)
    unaccented = F.regexp_replace(
        F.translate(lowered, *_build_accent_mapping()), r"\p{M}+", ""
    )
    return (
        F.when(F.octet_length(text) == F.length(text), lowered)
        .when(
            text.rlike(f"{_HANGUL_VOWEL}|{_HANGUL_TRAILING_CONSONANT}"),
            _compose_hangul(unaccented),
        )
        .otherwise(unaccented)
    )


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Build the `translate` arguments that map decomposable characters to their base characters.

    Only characters whose NFD form is one base character plus any combining marks are included.
    """
    char_to_base = {}
    for char in map(chr, range(_END_OF_DECOMPOSABLE_CHARACTERS)):
        if not unicodedata.is_normalized("NFD", char):
            decomposed = unicodedata.normalize("NFD", char)
            base_chars = [
                part
                for part in decomposed
                if not unicodedata.category(part).startswith("M")
            ]
            if len(base_chars) == 1:
                char_to_base[char] = base_chars[0]
    return "".join(char_to_base), "".join(char_to_base.values())


def _compose_hangul(text: Column) -> Column:
    """Compose Hangul jamo into syllables. Only Hangul composes without combining marks."""
    pieces = F.regexp_extract_all(
        text,
        F.lit(
            f"(?s){_HANGUL_LEADING_CONSONANT}{_HANGUL_VOWEL}{_HANGUL_TRAILING_CONSONANT}?|{_HANGUL_SYLLABLE}{_HANGUL_TRAILING_CONSONANT}|."
        ),
        0,
    )
    return F.array_join(F.transform(pieces, _compose_syllable), "")


def _compose_syllable(piece: Column) -> Column:
    first, second, last = (
        F.ascii(F.substring(piece, position, 1)) for position in (1, 2, -1)
    )
    jamo_offset = ((first - _FIRST_LEAD) * _VOWELS + second - _FIRST_VOWEL) * _FINALS
    syllable_offset = F.when(first < _FIRST_SYLLABLE, jamo_offset).otherwise(
        first - _FIRST_SYLLABLE
    )
    code_point = (
        syllable_offset
        + _FIRST_SYLLABLE
        + F.greatest(last - _BEFORE_FIRST_FINAL, F.lit(0))
    )
    is_composable = (F.length(piece) > 1) & (syllable_offset % _FINALS == 0)
    return F.when(
        is_composable, F.decode(F.unhex(F.hex(code_point)), "UTF-16BE")
    ).otherwise(piece)
