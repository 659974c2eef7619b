"""Change history for all eight tables, derived from full extracts, for restoring the catalog to any captured date.

The journal has one directory per extract, containing the patch from the previous extract and fingerprints of the
states before and after it. The fingerprints identify which date a catalog corresponds to, so only the latest extract
needs to be retained and a skipped extract cannot leave an undetected gap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.operators.deltas import to_delta
from strainloom.plans.changes.capture import CaptureError
from strainloom.plans.changes.patch import (
    CHANGES_FOLDER,
    Patch,
    compute_fingerprints,
    load_patch,
    select_tracked_columns,
)
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.schemas import CATALOG_TABLES
from strainloom.sources.storage import Storage
from strainloom.sources.tables import VersionStore
from strainloom.sources.workspace import scratch_scope

STATES_FILE = "states.json"


def _fingerprint_catalog(catalog: Catalog) -> dict[str, list[int]]:
    catalog.require(*CATALOG_TABLES)
    return compute_fingerprints(
        {
            table: to_delta(select_tracked_columns(catalog, table))
            for table in CATALOG_TABLES
        }
    )


class Journal:
    """Catalog change history under `root`. Each date is committed atomically across all tables and is immutable."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._root = root

    def dates(self) -> list[date]:
        """Return the captured extract dates in ascending order, including dates with no changes."""
        names = self._storage.children(self._root)
        return [
            date.fromisoformat(name)
            for name in names
            if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
        ]

    def path(self, extract_date: date) -> str:
        """Return the directory for an extract date."""
        return f"{self._root}/{extract_date}"

    def _states(self, extract_date: date) -> dict[str, dict]:
        return self._storage.read_record(f"{self.path(extract_date)}/{STATES_FILE}")

    def capture(
        self,
        earlier: Catalog,
        later: Catalog,
        extract_date: date,
        max_lost_share: float = 1.0,
    ) -> None:
        """Append the changes between the last captured extract and the extract for `extract_date`.

        Recapturing a date is a no-op if the extracts match those already captured. Raises `CaptureError` if they do
        not, if a new date precedes the latest one, or if a table has shrunk by more than `max_lost_share`.
        """
        captured_dates = self.dates()
        before = _fingerprint_catalog(earlier)
        if extract_date in captured_dates:
            if self._states(extract_date) != {
                "before": before,
                "after": _fingerprint_catalog(later),
            }:
                raise CaptureError(
                    f"other changes have already been captured for {extract_date}"
                )
            return
        if captured_dates and extract_date < captured_dates[-1]:
            raise CaptureError(
                f"the journal has reached {captured_dates[-1]} and cannot take an extract of {extract_date}"
            )
        if captured_dates and before != self._states(captured_dates[-1])["after"]:
            raise CaptureError(
                f"the earlier extract is not that of {captured_dates[-1]}, which the journal has reached"
            )
        with scratch_scope(self._spark), self._storage.own_folder(
            self._root, "_staging"
        ) as staging:
            patch, after = Patch.between(earlier, later), {}
            for table, (count_delta, checksum_delta) in compute_fingerprints(
                patch.tables
            ).items():
                row_count, checksum = before[table]
                if -count_delta > max_lost_share * row_count:
                    raise CaptureError(
                        f"{table} has lost {-count_delta} of {row_count} rows; the extract may have broken off"
                    )
                after[table] = [row_count + count_delta, checksum + checksum_delta]
            patch.save(f"{staging}/output/{CHANGES_FOLDER}")
            self._storage.write_record(
                f"{staging}/output/{STATES_FILE}", {"before": before, "after": after}
            )
            if self.dates() != captured_dates:
                raise CaptureError(
                    "another run has captured an extract in the meantime"
                )
            self._storage.move(f"{staging}/output", self.path(extract_date))

    def _known_states(self, as_of: date = date.max) -> Iterator[tuple[date, dict]]:
        """Yield (date, fingerprints) pairs up to `as_of`, newest first. The baseline extract is dated `date.min`."""
        if not (captured_dates := self.dates()):
            raise FileNotFoundError(f"no extract has been captured under {self._root}")
        yield from (
            (day, self._states(day)["after"])
            for day in reversed(captured_dates)
            if day <= as_of
        )
        yield date.min, self._states(captured_dates[0])["before"]

    def state_on(self, as_of: date) -> dict[str, list[int]]:
        """Return the fingerprints of the latest extract on or before `as_of`, falling back to the baseline extract."""
        return next(self._known_states(as_of))[1]

    def patch_to(self, catalog: Catalog, as_of: date) -> Patch:
        """Return the patch that rolls any captured catalog state forward or back to `state_on(as_of)`.

        Only the patches between the two dates are read.
        """
        captured_dates = self.dates()
        state = _fingerprint_catalog(catalog)
        catalog_date = next(
            (day for day, saved_state in self._known_states() if saved_state == state),
            None,
        )
        if catalog_date is None:
            raise CaptureError(
                "the catalogue is in no state that the journal knows; capture it first"
            )
        start_date, end_date = sorted((catalog_date, as_of))
        patch_paths = (
            f"{self.path(day)}/{CHANGES_FOLDER}"
            for day in captured_dates
            if start_date < day <= end_date
        )
        patch = Patch.load(self._spark, *patch_paths)
        return patch.reversed() if as_of < catalog_date else patch


def capture_catalog_changes(
    spark: SparkSession,
    source: Source,
    earlier: Catalog | str,
    extract_date: date,
    journal: str,
    max_lost_share: float = 1.0,
) -> DataFrame:
    """Append the changes in all eight tables since an earlier extract to a journal and return the changed rows."""
    change_journal = Journal(spark, journal)
    change_journal.capture(
        open_catalog(spark, earlier),
        open_catalog(spark, source),
        extract_date,
        max_lost_share,
    )
    changed = load_patch(spark, change_journal.path(extract_date)).changed_rows()
    return changed.select(F.lit(extract_date).alias("extract_date"), "*")


def restore_catalog_to_date(
    spark: SparkSession, source: Source, journal: str, as_of: date, target: str
) -> DataFrame:
    """Restore all eight tables to their `as_of` state as a new version under `target` and return the changed rows.

    The source can be any captured extract. The version is committed only if the written data matches that date's
    fingerprints. Links and protocol names keep their source values and are null for strains missing from the source.
    """
    catalog = open_catalog(spark, source)
    change_journal = Journal(spark, journal)
    with scratch_scope(spark), VersionStore(spark, target).adding() as staged_version:
        patch = change_journal.patch_to(catalog, as_of)
        restored = patch.applied_to(catalog)
        staged_version.write(
            **{table: restored.whole(table) for table in CATALOG_TABLES}
        )
        if _fingerprint_catalog(
            open_catalog(spark, staged_version.folder)
        ) != change_journal.state_on(as_of):
            raise CaptureError(
                f"the journal is damaged: it does not lead to the extract of {as_of}"
            )
        patch.save(f"{staged_version.folder}/{CHANGES_FOLDER}")
    return load_patch(spark, staged_version.path).changed_rows()


def undo_conflicts(spark: SparkSession, source: Source, version: str) -> DataFrame:
    """Return the conflicting rows that block reverting a saved version or journal entry. Nothing is written."""
    return load_patch(spark, version).reversed().conflicts(open_catalog(spark, source))


def undo_changes(
    spark: SparkSession, source: Source, version: str, target: str
) -> DataFrame:
    """Revert the saved version or journal entry in the `version` directory, preserving all later edits.

    Commits the affected tables atomically as a new version under `target` and returns the changed rows. If any of
    those rows has since been edited, nothing is saved; use `undo_conflicts` to list the conflicts.
    """
    path = (
        load_patch(spark, version)
        .reversed()
        .commit(open_catalog(spark, source), target)
    )
    return load_patch(spark, path).changed_rows()
