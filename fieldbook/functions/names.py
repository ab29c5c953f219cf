"""Join keys derived from player names.

Feeds spell the same player differently: 'Last, First' in pitch tracking,
'First Last' in value tables, 'Last, F.' in throw and lead tracking. These
expressions turn one spelling into another so the feeds can be joined.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accented() -> dict[str, str]:
    """Every letter that Unicode composes of a plain letter and accents, with the plain letter."""
    plain = {}
    for char in map(chr, range(0x80, 0x10000)):
        first, *marks = unicodedata.normalize("NFD", char)
        if marks and all(unicodedata.combining(m) for m in marks):
            plain[char] = first
    return plain


PLAIN_LETTERS = _accented()


def _parts(name: Column) -> tuple[Column, Column, Column]:
    comma = F.instr(name, ",")
    before = F.when(comma > 0, F.substring_index(name, ",", 1))
    after = F.when(comma > 0, F.substr(name, comma + 1))
    return comma, before, after


def display_name(name: Column | str) -> Column:
    """'Last, First' -> 'First Last': trimmed text after the first comma, a space,
    trimmed text before it. Null when there is no comma. Case and accents kept."""
    name = F.col(name) if isinstance(name, str) else name
    comma, before, after = _parts(name)
    return F.when(comma > 0, F.concat(F.trim(after), F.lit(" "), F.trim(before)))


def abbreviated_name(name: Column | str) -> Column:
    """'Last, First' -> 'Last, F.': text before the first comma, ', ', first
    character of the trimmed rest and a period. Null when there is no comma."""
    name = F.col(name) if isinstance(name, str) else name
    comma, before, after = _parts(name)
    return F.when(
        comma > 0,
        F.concat(before, F.lit(", "), F.substring(F.trim(after), 1, 1), F.lit(".")),
    )


def spelling_key(name: Column | str) -> Column:
    """The same text for spellings that differ only in case, accents or white space."""
    name = F.col(name) if isinstance(name, str) else name
    plain = F.translate(name, "".join(PLAIN_LETTERS), "".join(PLAIN_LETTERS.values()))
    return F.upper(F.regexp_replace(plain, r"[\p{M}\p{Z}\s]+", ""))
