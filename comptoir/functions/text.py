"""Text expressions: words, comma lists and wildcard patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_word(text: Column, delimiter: str = " ") -> Column:
    """Text before the first ``delimiter``; the whole text when there is none.

    An empty text, or one that starts with the delimiter, gives ``''``; null
    stays null. Extracted directly rather than by exploding every word.
    """
    return F.substring_index(text, delimiter, 1)


def split_keep_empty(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty pieces (``'a,,b'`` -> 3 pieces)."""
    return F.split(text, _regex_literal(delimiter), -1)


def clean_list_items(text: Column, delimiter: str = ",") -> Column:
    """Distinct, trimmed, non-empty items of a delimited list (null -> empty)."""
    items = F.transform(split_keep_empty(text, delimiter), lambda item: F.trim(item))
    kept = F.filter(items, lambda item: item != F.lit(""))
    return F.coalesce(F.array_distinct(kept), F.array().cast("array<string>"))


def like_without_escape(text: Column, pattern: str) -> Column:
    """SQL ``LIKE`` where ``%`` and ``_`` are the only special characters.

    Spark's LIKE treats a backslash as an escape; doubling it makes a
    backslash in the pattern match itself.
    """
    return text.like(pattern.replace("\\", "\\\\"))


def _regex_literal(text: str) -> str:
    special = set(".^$|?*+()[]{}\\")
    return "".join("\\" + ch if ch in special else ch for ch in text)
