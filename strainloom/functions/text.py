"""Clean and compare manually entered text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions import ColumnOrName, as_column

ASCII_WHITESPACE = " \t\n\r\f\x0b"
SEPARATOR_PATTERN = r"[\t\n\r]"
SUPERSCRIPT_TAGS = {"<sup>": "<", "</sup>": ">"}

# Characters that are unsafe in HTML text and attributes. The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def _alternation_pattern(values: Iterable[str], case_sensitive: bool = True) -> str:
    """Build a regex that matches any of the literal values, or never matches if there are none."""
    flags = "" if case_sensitive else "iu"
    return f"(?{flags}:{'|'.join(map(re.escape, values)) or '(?!)'})"


def _replace_each(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return as_column(text)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip all leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def strip_quotes(text: ColumnOrName) -> Column:
    """Strip leading and trailing double quotes, even if unbalanced."""
    return F.btrim(text, F.lit('"'))


def normalize_superscripts(text: ColumnOrName) -> Column:
    """Write HTML superscripts in the registry's notation: `Abc<sup>tm1</sup>` becomes `Abc<tm1>`."""
    for tag, bracket in SUPERSCRIPT_TAGS.items():
        text = F.regexp_replace(text, f"(?i){tag}", bracket)
    return text


def normalize_braces(text: ColumnOrName) -> Column:
    """Convert superscripts in braces to registry notation: `Abc{tm1}` becomes `Abc<tm1>`."""
    return _replace_each(text, {"{": "<", "}": ">"})


def _placeholder_pattern(placeholders: Iterable[str]) -> str:
    return _alternation_pattern(placeholders).replace(r"\ ", r"\s") + r"(?=\n?\z)"


def blank_placeholders(
    text: ColumnOrName, placeholders: Iterable[str] = rules.PLACEHOLDERS
) -> Column:
    """Replace a value that consists only of a placeholder with an empty string.

    A space in a placeholder matches any single whitespace character. One trailing line feed is
    allowed and preserved.
    """
    return F.regexp_replace(text, rf"\A{_placeholder_pattern(placeholders)}", "")


def fill_nulls(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def _is_simple_text(text: ColumnOrName) -> Column:
    """Check whether a value is clean except for lowercase superscript tags whose replacement cannot form new tags."""
    trim_pattern = r'[\s"]'
    plain_or_tag = r"(?:[^{}<]++|</?sup>(?!(?i:/sup>)))*+"
    pattern = rf"\A(?!{trim_pattern}|{_placeholder_pattern(rules.PLACEHOLDERS)}){plain_or_tag}(?<!{trim_pattern})\z"
    return F.rlike(text, F.lit(pattern))


@cache
def clean_text(text: str) -> Column:
    """Apply each cleaning step once to the named column, in the order that the registry feed depends on.

    Most values qualify for a fast path, where literal replacement gives the same result in a third of the time.
    """
    stripped = strip_quotes(trim_whitespace(text))
    cleaned = fill_nulls(
        blank_placeholders(normalize_braces(normalize_superscripts(stripped)))
    )
    return F.when(
        _is_simple_text(text), _replace_each(text, SUPERSCRIPT_TAGS)
    ).otherwise(cleaned)


def is_one_of(
    text: ColumnOrName, values: Iterable[str], case_sensitive: bool = False
) -> Column:
    """Check whether the untrimmed text equals any of the values; null for null input.

    Case-sensitive matching supports predicate pushdown.
    """
    if (values := list(values)) and case_sensitive:
        return as_column(text).isin(values)
    return F.rlike(text, F.lit(rf"\A{_alternation_pattern(values, case_sensitive)}\z"))


def contains_any(
    text: ColumnOrName, phrases: Iterable[str], case_sensitive: bool = False
) -> Column:
    """Check whether the text contains any of the phrases; null for null input."""
    return F.rlike(text, F.lit(_alternation_pattern(phrases, case_sensitive)))


def is_prefixed_number(text: ColumnOrName, prefix: str) -> Column:
    """Check whether the entire text is the prefix followed by ASCII digits."""
    return as_column(text).rlike(rf"\A{re.escape(prefix)}[0-9]+\z")


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove all leading occurrences of the prefix."""
    return F.regexp_replace(text, rf"\A(?:{re.escape(prefix)})++", "")


def _is_ascii(text: ColumnOrName) -> Column:
    return F.length(text) == F.octet_length(text)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(_is_ascii(text), F.lower(text)).otherwise(translated)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(_is_ascii(text), F.upper(text)).otherwise(translated)


def has_separator(text: ColumnOrName) -> Column:
    """Check whether the text contains a tab or line break, which would corrupt a tab-separated record."""
    return as_column(text).rlike(SEPARATOR_PATTERN)


def flatten_separators(text: ColumnOrName) -> Column:
    """Replace each tab or line break with one space."""
    return F.regexp_replace(text, SEPARATOR_PATTERN, " ")


def escape_html(text: ColumnOrName) -> Column:
    """Escape text for use inside an HTML element or a double-quoted attribute."""
    return _replace_each(text, HTML_ENTITIES)


def byte_length(text: ColumnOrName) -> Column:
    """Return the UTF-8 byte length as a long."""
    return F.octet_length(text).cast("long")


def count_occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("int")


def truncate_to_bytes(text: ColumnOrName, max_bytes: int) -> Column:
    """Truncate text to at most `max_bytes` of UTF-8 without splitting a character."""
    text = as_column(text)
    num_chars = F.length(F.substring(text.cast("binary"), 1, max_bytes).cast("string"))
    has_partial_char = F.octet_length(F.left(text, num_chars)) > max_bytes
    truncated = F.left(text, num_chars - has_partial_char.cast("int"))
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(truncated)
