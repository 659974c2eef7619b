"""Format and parse registry feed lines: twelve tab-separated fields, without quoting or escaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainloom.functions import ColumnOrName
from strainloom.functions.text import fill_nulls, count_occurrences
from strainloom.rules import FEED_COLUMNS

TABS_PER_RECORD = len(FEED_COLUMNS) - 1


def format_feed_line(columns: Sequence[ColumnOrName] = FEED_COLUMNS) -> Column:
    """Format columns as a tab-separated record. Nulls become empty fields so that later fields do not shift."""
    return F.concat_ws("\t", *map(fill_nulls, columns))


def tab_count(line: ColumnOrName) -> Column:
    """Count the tabs in a line."""
    return count_occurrences(line, "\t")


def is_record(line: ColumnOrName) -> Column:
    """Check whether a line has exactly the expected number of fields."""
    return tab_count(line) == TABS_PER_RECORD


def first_field(line: ColumnOrName) -> Column:
    """Return the text before the first tab, which is the strain id in a valid record."""
    return F.substring_index(line, "\t", 1)


def record_fields(line: ColumnOrName) -> list[Column]:
    """Split a record into named columns, preserving the raw values."""
    fields = F.split(line, "\t")
    return [F.get(fields, index).alias(name) for index, name in enumerate(FEED_COLUMNS)]
