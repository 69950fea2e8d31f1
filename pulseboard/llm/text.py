"""Column expressions for splitting whole texts into words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII white space: space and the control characters from tab to carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Runs of ASCII characters that are neither digits nor lower-case letters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; NULL counts as empty.

    In a text of ASCII characters only, which has as many bytes as characters,
    Spark's much faster ``lower`` does the same.
    """
    text = F.coalesce(text, F.lit(""))
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between matches of ``separators``."""
    return F.array_remove(F.split(text, separators), "")


def count_words(text: Column) -> Column:
    """Number of words between white space, as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WHITE_SPACE.replace("[", "[^", 1))), F.lit(0)).cast("long")
