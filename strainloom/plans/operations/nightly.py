"""The nightly run: rebuild the links, reconcile the protocol files, publish the feed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.operators.frames import union_all
from strainloom.plans.feed.publication import FeedStore
from strainloom.plans.feed.records import build_feed_records
from strainloom.plans.protocols.reconcile import match_files
from strainloom.plans.xrefs.links import (
    LINK_ATTRIBUTE_SEPARATORS,
    LinkOptions,
    rebuild_links,
)
from strainloom.session import shuffle_partitions
from strainloom.sources.catalog import Catalog, Source, open_catalog, scan_table
from strainloom.sources.folders import require_folder, scan_file_manifest
from strainloom.sources.schemas import CATALOG_TABLES, DERIVED_VALUES
from strainloom.sources.storage import Storage
from strainloom.sources.tables import BucketSpec, VersionedTable

logger = logging.getLogger(__name__)


class NightlyRun:
    """A resumable daily run that writes `strains/`, `feed/` and `runs/DATE/STAGE.json` under an output root.

    Each stage reads the strains table saved by the previous stage. A completed stage writes a checkpoint with
    its output path, so a restarted run skips the stage and resumes from that output.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        root: str,
        run_date: date,
        links: LinkOptions = LinkOptions(),
        protocol_folder: str | None = None,
        single_file: bool = False,
        import_archive: bool = False,
        inventory: str | None = None,
    ):
        self._spark = spark
        self._run_date = run_date
        self._links = links
        self._protocol_folder = protocol_folder
        self._single_file = single_file
        self._import_archive = import_archive
        self._source = open_catalog(spark, source)
        self._inventory = inventory
        optional_tables = {
            "protocol_files": not protocol_folder,
            "feed_archive": import_archive,
        }
        self._source.require(
            *CATALOG_TABLES,
            *(table for table, is_required in optional_tables.items() if is_required),
        )
        if protocol_folder:
            require_folder(spark, protocol_folder, inventory)
        self._storage = Storage(spark)
        self._records = f"{root}/runs/{run_date.isoformat()}"
        self._strains = VersionedTable(spark, f"{root}/strains")
        self._feeds = FeedStore(spark, f"{root}/feed")
        self._stages: dict[str, Callable[[Catalog], dict]] = {
            "links": self._rebuild_links,
            "protocols": self._match_protocols,
            "publication": self._publish,
        }

    def run(self, until: str = "publication") -> DataFrame:
        """Run the pending stages up to and including `until`, and return the resulting strains table."""
        stage_names = list(self._stages)
        catalog = self._source
        for stage_name in stage_names[: stage_names.index(until) + 1]:
            checkpoint_path = f"{self._records}/{stage_name}.json"
            if self._storage.exists(checkpoint_path):
                logger.info(
                    "stage %s is already finished for %s", stage_name, self._run_date
                )
            else:
                logger.info("running stage %s for %s", stage_name, self._run_date)
                self._storage.write_record(
                    checkpoint_path, self._stages[stage_name](catalog)
                )
            if strains_path := self._storage.read_record(checkpoint_path).get(
                "strains"
            ):
                catalog = catalog.replacing(
                    strains=scan_table(self._spark, strains_path, "strains")
                )
        return catalog["strains"]

    def totals(self, strains: DataFrame) -> DataFrame:
        """Return the output counts of a completed run as (`measure`, `total`) rows."""
        feed = self._spark.read.text(
            self._feeds.file_path(self._run_date), lineSep="\n"
        )
        snapshots = self._feeds.report(self._run_date)
        counts = [
            strains.agg(
                F.count("*").alias("strains"),
                *(F.count(name).alias(name) for name in DERIVED_VALUES),
            ),
            feed.agg(F.count("*").alias("feed_lines")),
            snapshots.agg(
                F.count("*").alias("snapshots"),
                F.count_if("is_expired").alias("expired_snapshots"),
            ),
        ]
        return union_all(
            df.unpivot([], df.columns, "measure", "total") for df in counts
        )

    def _rebuild_links(self, catalog: Catalog) -> dict:
        """Rebuild the links and save a bucketed version, so the next stage's join does not shuffle the link text."""
        bucket_spec = BucketSpec(["id_str"], shuffle_partitions(self._spark))
        linked_strains = rebuild_links(
            catalog, list(LINK_ATTRIBUTE_SEPARATORS), self._links, bucket_spec.arrange
        )
        return {
            "strains": self._strains.save(linked_strains, bucket_spec),
            "buckets": bucket_spec.count,
        }

    def linked_strains(self) -> DataFrame:
        """Read the bucketed strains table saved by the completed `links` stage."""
        checkpoint = self._storage.read_record(f"{self._records}/links.json")
        return BucketSpec(["id_str"], checkpoint["buckets"]).read(
            self._spark, checkpoint["strains"]
        )

    def _match_protocols(self, catalog: Catalog) -> dict:
        folder = self._protocol_folder
        listing = (
            scan_file_manifest(self._spark, folder, self._inventory)
            if folder
            else catalog["protocol_files"]
        )
        strains, is_bucketed = self.linked_strains(), True
        return {
            "strains": self._strains.save(
                match_files(strains, listing, rules.PROTOCOL_NAME, is_bucketed)
            )
        }

    def _publish(self, catalog: Catalog) -> dict:
        if self._import_archive:
            self._feeds.import_archive(catalog["feed_archive"], before=self._run_date)
        self._feeds.publish(
            build_feed_records(catalog), self._run_date, self._single_file
        )
        return {"feed": self._feeds.file_path(self._run_date)}


def nightly_catalog_run(
    spark: SparkSession,
    source: Source,
    root: str,
    run_date: date,
    links: LinkOptions = LinkOptions(),
    protocol_folder: str | None = None,
    single_file: bool = False,
    import_archive: bool = False,
    inventory: str | None = None,
) -> DataFrame:
    """Run or resume the nightly pipeline for `run_date` and return its output counts.

    Protocols are listed from `protocol_folder` if given (using the storage `inventory`, if any), and otherwise from
    the `protocol_files` table. With `import_archive`, earlier exports in `feed_archive` are backfilled as snapshots.
    """
    nightly = NightlyRun(
        spark,
        source,
        root,
        run_date,
        links,
        protocol_folder,
        single_file,
        import_archive,
        inventory,
    )
    return nightly.totals(nightly.run())
