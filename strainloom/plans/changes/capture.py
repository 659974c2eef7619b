"""Change data capture (CDC) from full extracts of `strains`, for a catalog that has no change log of its own.

The log has one directory per extract and the same columns as `strain_changes`, so it can replace that table in
incremental jobs or serve as the input directory for streaming jobs. Extracts are first compared by 128-bit row
hashes; only strains whose hashes differ are compared by value.
"""

from __future__ import annotations

import re
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.times import utc_midnight
from strainloom.operators.deltas import find_changed_keys
from strainloom.operators.joins import bloom_filter_join
from strainloom.operators.ordered import add_row_numbers
from strainloom.plans.changes.log import is_deletion
from strainloom.sources.schemas import SCHEMAS, STRAIN_VALUES, check_schema
from strainloom.sources.storage import Storage
from strainloom.sources.tables import SnapshotTable
from strainloom.sources.workspace import materialize, scratch_scope

COMPARED_COLUMNS = ("id_str", *STRAIN_VALUES)
# A change ID packs the date ordinal into the high bits and the row number within that date into the low bits.
NUMBER_BITS = 40


class CaptureError(ValueError):
    """Raised when capturing an extract would make the log inconsistent."""


def _read_compared_columns(spark: SparkSession, extract: DataFrame | str) -> DataFrame:
    df = extract if isinstance(extract, DataFrame) else spark.read.parquet(extract)
    check_schema("strains", df.schema, COMPARED_COLUMNS)
    return df.select(*COMPARED_COLUMNS)


def compare_extracts(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return `change_kind`, `id_str` and the new values for each inserted, deleted or updated strain.

    Only the curated columns are read, and they are compared byte for byte. Extracts bucketed by `id_str` are
    compared without a shuffle.
    """
    values = F.struct(*STRAIN_VALUES)
    old = earlier.select("id_str", values.alias("old"))
    new = later.select("id_str", values.alias("new"))
    change_kind = F.when(F.isnull("old"), "I").when(F.isnull("new"), "D").otherwise("U")
    changed = old.join(new, "id_str", "full").filter("old IS DISTINCT FROM new")
    return changed.select(change_kind.alias("change_kind"), "id_str", "new.*")


class ChangeLog:
    """Change log stored under `root`. Each date's changes are written atomically and are immutable."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._days = SnapshotTable(
            spark, root, SCHEMAS["strain_changes"], date_column="extract_date"
        )

    def dates(self) -> list[date]:
        """Return the captured extract dates in ascending order, including dates with no changes."""
        return self._days.dates()

    def read(self, extract_date: date | None = None) -> DataFrame:
        """Read all changes, or those for a single date, including the `extract_date` column."""
        return (
            self._days.read().filter(F.col("extract_date") == extract_date)
            if extract_date
            else self._days.read()
        )

    def capture(
        self,
        earlier: DataFrame | str,
        later: DataFrame | str,
        extract_date: date,
        max_deleted_share: float = 1.0,
    ) -> None:
        """Append the changes between two extracts (DataFrames or paths), timestamped at midnight UTC on `extract_date`.

        Change IDs are derived from the date and the strain order, so they are stable across retries. Recapturing a
        date is a no-op if the changes match. Different changes are rejected because consumers may have processed the
        saved ones, and so is a new date before the latest one. Capture a corrected extract as the next extract.
        """
        earlier, later, captured_dates = (
            _read_compared_columns(self._spark, earlier),
            _read_compared_columns(self._spark, later),
            self.dates(),
        )
        if (
            captured_dates
            and extract_date < captured_dates[-1]
            and extract_date not in captured_dates
        ):
            raise CaptureError(
                f"the log has reached {captured_dates[-1]} and cannot take an extract of {extract_date}"
            )
        with scratch_scope(self._spark):
            changed_keys = materialize(find_changed_keys(earlier, later, "id_str"))
            changes = materialize(
                compare_extracts(
                    *(
                        bloom_filter_join(df, changed_keys, "id_str")
                        for df in (earlier, later)
                    )
                )
            )
            if extract_date in captured_dates:
                saved = self.read(extract_date).select(changes.columns)
                if (
                    not changes.exceptAll(saved)
                    .union(saved.exceptAll(changes))
                    .isEmpty()
                ):
                    raise CaptureError(
                        f"other changes have already been captured for {extract_date}"
                    )
                return
            _check_deletion_threshold(changes, earlier, max_deleted_share)
            numbered = add_row_numbers(changes, ["id_str"], "number")
            timestamp = F.lit(utc_midnight(extract_date))
            change_id = F.col("number") + (extract_date.toordinal() << NUMBER_BITS)
            entries = numbered.withColumns(
                {
                    "change_id": change_id,
                    "changed_at": timestamp,
                    "received_at": timestamp,
                }
            )
            self._days.write_snapshot(
                entries.select(SCHEMAS["strain_changes"].fieldNames()), extract_date
            )


def _check_deletion_threshold(
    changes: DataFrame, earlier: DataFrame, max_deleted_share: float
) -> None:
    row_count, strain_count, deleted_count = changes.agg(
        F.count("*"), F.count_distinct("id_str"), F.count_if(is_deletion())
    ).first()
    if row_count > strain_count:
        raise CaptureError("an extract has a null or repeated id_str")
    if (
        deleted_count
        and max_deleted_share < 1
        and deleted_count > max_deleted_share * earlier.count()
    ):
        raise CaptureError(
            f"{deleted_count} strains would be deleted; the later extract may have broken off"
        )


def capture_strain_changes(
    spark: SparkSession,
    earlier: DataFrame | str,
    later: DataFrame | str,
    extract_date: date,
    log: str,
    max_deleted_share: float = 1.0,
) -> DataFrame:
    """Append the changes between two consecutive strain extracts to a log and return the saved changes.

    An extract missing more than `max_deleted_share` of the earlier strains is rejected as incomplete.
    """
    change_log = ChangeLog(spark, log)
    change_log.capture(earlier, later, extract_date, max_deleted_share)
    return change_log.read(extract_date)


def capture_new_extracts(
    spark: SparkSession, extracts: str, log: str, max_deleted_share: float = 1.0
) -> DataFrame:
    """Capture new extracts, named YYYY-MM-DD, from a directory and return the full log.

    Extracts older than the last captured one are not read and can be deleted.
    """
    names = (
        name
        for name in Storage(spark).children(extracts)
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    )
    change_log = ChangeLog(spark, log)
    dates = list(map(date.fromisoformat, names))
    for last_date in change_log.dates()[-1:]:
        if last_date not in dates:
            raise CaptureError(
                f"the extract of {last_date}, which the log has reached, is not in {extracts}"
            )
        dates = dates[dates.index(last_date) :]
    for previous_date, extract_date in pairwise(dates):
        change_log.capture(
            f"{extracts}/{previous_date}",
            f"{extracts}/{extract_date}",
            extract_date,
            max_deleted_share,
        )
    return change_log.read()
