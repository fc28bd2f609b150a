"""String normalization and comparison, and field escaping for tab-separated files."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartferry.functions.columns import ColumnOrName, as_column

NULL_MARKER = r"\N"

# Characters that must be escaped in a field, mapped to their escape sequences.
_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def match_key(text: ColumnOrName) -> Column:
    """Normalize text to match the shop databases' collation, which ignores case and trailing spaces."""
    return F.lower(F.rtrim(text))


def collation_equals(text: ColumnOrName, literal: str) -> Column:
    """Check whether ``text`` equals ``literal`` under the shop databases' collation. Null input returns false."""
    return match_key(text).eqNullSafe(literal.rstrip(" ").lower())


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def without_accents(text: ColumnOrName) -> Column:
    """Replace accented Latin letters with their base letters, handling both precomposed and combining accents.

    Only marks that Unicode can decompose are removed. Letters with a stroke, such as ø, ł and đ, are unchanged.
    """
    unaccented = F.regexp_replace(
        F.translate(text, *_build_accent_mapping()), r"(?<=\p{IsLatin})\p{Mn}+", ""
    )
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, as_column(text)).otherwise(unaccented)


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return all decomposable Latin letters and their base letters as parallel strings for ``F.translate``."""
    letters = (chr(code_point) for code_point in range(0xC0, 0x1F00))
    latin = (
        letter for letter in letters if unicodedata.name(letter, "").startswith("LATIN")
    )
    base_letters = {letter: unicodedata.normalize("NFD", letter)[0] for letter in latin}
    accented = [letter for letter, base in base_letters.items() if base != letter]
    return "".join(accented), "".join(base_letters[letter] for letter in accented)


def escape_field(text: ColumnOrName) -> Column:
    """Escape backslashes, tabs, line feeds and carriage returns so that a field stays on one line."""
    for character, escape_sequence in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return text


def unescape_field(text: ColumnOrName) -> Column:
    """Unescape tabs, line feeds and backslashes from left to right. Other backslashes are preserved.

    Splitting on double backslashes first prevents an escaped backslash from combining with the next letter.
    """

    def unescape_segment(segment: Column) -> Column:
        for character in "\t\n":
            segment = F.replace(segment, F.lit(_ESCAPES[character]), F.lit(character))
        return segment

    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_segment), "\\")
