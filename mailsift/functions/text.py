"""String expressions.  All run inside the JVM except ``html_unescape``."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whitespace as Python's str.split() sees it: Java's Unicode \s plus the four
# information separators U+001C..U+001F.
WHITESPACE_RUN = r"(?U)[\s\x{1c}-\x{1f}]+"

# A token: two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Provider thread ids: 16 or more hex digits.
HEX_ID_PATTERN = r"^[0-9a-fA-F]{16,}$"


def strip_whitespace(col: Column) -> Column:
    """Leading and trailing whitespace removed (Unicode-aware, like Python's str.strip)."""
    return F.regexp_replace(col, r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$", "")


def collapse_whitespace(col: Column) -> Column:
    """Every whitespace run becomes one space; leading and trailing space removed."""
    return F.trim(F.regexp_replace(col, WHITESPACE_RUN, " "))


def strip_tags_greedy(col: Column) -> Column:
    """Archive cleaning: each '<' + one or more non-'>' chars + '>' becomes a space."""
    return F.regexp_replace(col, r"<[^>]+>", " ")


def strip_tags_lazy(col: Column) -> Column:
    """Thread cleaning: '<' + non-'<' chars up to the first '>' becomes a space."""
    return F.regexp_replace(col, r"<[^<]+?>", " ")


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Named and numeric HTML entities to characters (Python's html.unescape)."""
    return s.map(lambda v: None if v is None else html.unescape(v), na_action="ignore")


def archive_text(col: Column) -> Column:
    """Markup stripped the archive way: tags to spaces, whitespace collapsed, entities kept."""
    return collapse_whitespace(strip_tags_greedy(col))


def thread_text(col: Column) -> Column:
    """Markup stripped the thread way: tags to spaces, entities unescaped, whitespace collapsed."""
    return collapse_whitespace(html_unescape(strip_tags_lazy(col)))


def utf8_length(col: Column) -> Column:
    """Length in UTF-8 bytes, as a byte-counting store measures text."""
    return F.octet_length(col).cast("bigint")


def is_hex_id(col: Column) -> Column:
    return F.coalesce(col.rlike(HEX_ID_PATTERN), F.lit(False))


def is_blank(col: Column) -> Column:
    """NULL or only whitespace."""
    return col.isNull() | (F.regexp_replace(col, WHITESPACE_RUN, "") == "")


def decode_base64url_text(col: Column) -> Column:
    """base64url (padding optional) decoded and read as UTF-8, invalid bytes dropped."""
    raw = F.try_to_binary(F.translate(col, "-_", "+/"), F.lit("base64"))
    return bytes_to_text(raw)


def bytes_to_text(col: Column) -> Column:
    """Binary read as UTF-8 with invalid sequences dropped.

    Replacement characters that the text itself holds stay; a code point that no text may hold stands in for them.
    """
    held = F.replace(col.cast("string"), F.lit("\ufffd"), F.lit("\ufdd0"))
    return F.translate(F.regexp_replace(F.make_valid_utf8(held), "\ufffd", ""), "\ufdd0", "\ufffd")
