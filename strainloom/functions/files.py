"""Parse and build file names for protocols and dated exports."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions import ColumnOrName

EXPORT_NAME_PATTERN = (
    re.escape(rules.EXPORT_PREFIX)
    + r"(?!0000)([0-9]{4}_[0-9]{2}_[0-9]{2})"
    + re.escape(rules.EXPORT_SUFFIX)
)


def base_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash, or the whole path if there is none."""
    return F.substring_index(path, "/", -1)


def folder_name(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is none."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def extract_file_key(name: ColumnOrName, pattern: str = rules.PROTOCOL_NAME) -> Column:
    """Extract the strain key from a protocol file name; null if it does not match or the key overflows a long."""
    return F.nullif(F.regexp_extract(name, pattern, 1), F.lit("")).try_cast("long")


def export_name(day: date) -> str:
    """Return the export file name for a date."""
    return rules.EXPORT_PREFIX + day.isoformat().replace("-", "_") + rules.EXPORT_SUFFIX


def export_name_column(day: ColumnOrName) -> Column:
    """Build the export file name from a date column."""
    return F.concat(
        F.lit(rules.EXPORT_PREFIX),
        F.date_format(day, "yyyy_MM_dd"),
        F.lit(rules.EXPORT_SUFFIX),
    )


def export_date(path: ColumnOrName, in_pieces: bool = False) -> Column:
    """Parse the date from a path's base name; null unless it is an export name with a valid date.

    With `in_pieces`, also match part files directly inside a directory with an export name.
    """
    suffix_pattern = r"(?:/[^/]+)?\z" if in_pieces else r"\z"
    date_str = F.nullif(
        F.regexp_extract(path, rf"(?:\A|/){EXPORT_NAME_PATTERN}{suffix_pattern}", 1),
        F.lit(""),
    )
    return F.replace(date_str, F.lit("_"), F.lit("-")).try_cast("date")
