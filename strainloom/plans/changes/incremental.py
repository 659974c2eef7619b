"""Incremental refresh of the feed and owner links.

Each store writes its result table last, so that table's latest batch acts as the commit marker.
A batch interrupted before that write is replayed from its original starting state.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom.functions.links import list_items
from strainloom.functions.nulls import classify_change, null_as_false
from strainloom.functions.text import byte_length
from strainloom.functions.times import utc_day
from strainloom.operators.frames import union_all
from strainloom.operators.joins import join_skewed, bloom_filter_join
from strainloom.plans.changes.log import LatestStrainVersions
from strainloom.plans.feed.records import FEED_TABLES, PreparedFeed
from strainloom.plans.selections import join_owners
from strainloom.plans.xrefs.groups import filter_owned_strains, build_shared_lists
from strainloom.plans.xrefs.links import LayoutTransform, LinkOptions, attach_links
from strainloom.rules import FEED_COLUMNS
from strainloom.session import run_in_parallel
from strainloom.sources.batches import BatchHistory, KeyedTable
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.pruning import KeyFilter
from strainloom.sources.workspace import materialize, scratch_path, scratch_scope


class _IncrementalStore(ABC):
    """Base class for results maintained from the change log. Tracks applied changes regardless of arrival time."""

    def __init__(self, catalog: Catalog, root: str, result: KeyedTable):
        self._catalog, self._result = catalog, result
        self._applied = BatchHistory(
            catalog.spark, f"{root}/applied", "change_id long", "change_id"
        )
        self._strains = LatestStrainVersions(catalog.spark, f"{root}/strains")
        self._strains.seed(catalog["strains"])

    def pending(self, log: DataFrame) -> DataFrame:
        """Materialize and return the changes that are not part of any committed batch."""
        return materialize(
            log.join(
                self._applied.read(before=self._result.next_batch()),
                "change_id",
                "left_anti",
            )
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply the next batch. Duplicate changes and changes older than the stored version are ignored."""
        batch_id = self._result.next_batch()
        spark = self._catalog.spark
        steps = (
            lambda: self._strains.apply(batch_id, changes),
            lambda: self._applied.append(
                batch_id, changes.select("change_id").distinct()
            ),
        )
        with scratch_scope(spark):
            changed, _ = run_in_parallel(spark, *steps)
            self._refresh(batch_id, changed)

    @abstractmethod
    def _refresh(self, batch_id: int, changed: DataFrame) -> None:
        """Update the result table from the strain versions applied in this batch."""


class IncrementalFeed(_IncrementalStore):
    """Persisted feed in which each batch replaces only the records of changed strains."""

    def __init__(self, catalog: Catalog, root: str):
        strains, *_ = catalog.require(*FEED_TABLES)
        self.records = KeyedTable(catalog.spark, f"{root}/records", ["id_str"])
        super().__init__(catalog, root, self.records)
        self._prepared = PreparedFeed(catalog, f"{root}/prepared")
        if not self.records.is_seeded():
            self.records.seed(self._prepared.records(strains))

    def _refresh(self, batch_id: int, changed: DataFrame) -> None:
        self.records.upsert(batch_id, self._prepared.records(changed), removed=changed)

    def difference(self) -> DataFrame:
        """Return records whose count differs from the initial feed, with the net change in `copies_delta`."""
        changed_keys, current = self.records.changed()
        initial = join_skewed(
            bloom_filter_join(self.records.initial, changed_keys, "id_str"),
            changed_keys,
            "id_str",
            "left_semi",
        )
        signed = union_all(
            [
                current.withColumn("sign", F.lit(1)),
                initial.withColumn("sign", F.lit(-1)),
            ]
        )
        return (
            signed.groupBy(*FEED_COLUMNS)
            .agg(F.sum("sign").alias("copies_delta"))
            .filter("copies_delta <> 0")
        )


def iter_monthly_batches(changes: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per UTC month of `received_at`, using timestamp ranges to allow predicate pushdown."""
    received_micros = F.unix_micros("received_at")
    months = changes.groupBy(F.trunc(utc_day("received_at"), "month")).agg(
        F.min(received_micros), F.max(received_micros)
    )
    for _, *bounds in sorted(months.collect()):
        yield changes.filter(
            F.col("received_at").between(
                *(F.timestamp_micros(F.lit(micros)) for micros in bounds)
            )
        )


def incremental_feed_refresh(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Apply pending changes to a persisted feed in monthly batches and return the net delta to send."""
    catalog = open_catalog(spark, source)
    log, *_ = catalog.require("strain_changes", *FEED_TABLES)
    feed = IncrementalFeed(catalog, store or scratch_path(spark, "incremental-feed"))
    for changes in iter_monthly_batches(feed.pending(log)):
        feed.apply(changes)
    return feed.difference()


def _diff_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Materialize the symmetric difference of two sets of rows, with `sign` 1 for added and -1 for removed rows."""
    signed = union_all(
        [new.withColumn("sign", F.lit(1)), old.withColumn("sign", F.lit(-1))]
    )
    return materialize(
        signed.groupBy(*new.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )


def _write_row_changes(
    table: KeyedTable, batch_id: int, new: DataFrame, old: DataFrame
) -> DataFrame:
    """Replace `old` rows with `new` rows by writing only the delta from `_diff_rows`, and return that delta."""
    delta = _diff_rows(new, old)
    table.upsert(
        batch_id,
        delta.filter("sign > 0").drop("sign"),
        removed=delta.filter("sign < 0"),
    )
    return delta


def _holders(strains: DataFrame) -> DataFrame:
    return strains.select("public_id", "id_str").dropna()


def _listings(lists: DataFrame) -> DataFrame:
    return lists.select(
        F.explode(F.array_distinct(list_items("id_list"))).alias("public_id"),
        "group_id",
    )


class IncrementalOwnerLinks(_IncrementalStore):
    """Persisted owner links in which each batch reads and rewrites only the affected rows.

    Intermediate tables are stored sorted by key: `members` (strains per owner), `lists` (ID list per owner),
    `listings` (lists containing each public ID) and `holders` (strains with each public ID).
    """

    def __init__(
        self, catalog: Catalog, root: str, options: LinkOptions = LinkOptions()
    ):
        if options.corrected:
            raise ValueError(
                "only the established links can be refreshed incrementally"
            )
        strains, people = catalog.require("strains", "people")
        spark, self._options = catalog.spark, options
        self.links = KeyedTable(spark, f"{root}/links", ["id_str"])
        super().__init__(catalog, root, self.links)
        self._members = KeyedTable(spark, f"{root}/members", ["group_id", "id_str"])
        self._lists = KeyedTable(spark, f"{root}/lists", ["group_id"])
        self._listings = KeyedTable(
            spark, f"{root}/listings", ["public_id", "group_id"]
        )
        self._holders = KeyedTable(spark, f"{root}/holders", ["public_id", "id_str"])
        if not self.links.is_seeded():
            self._holders.seed(_holders(strains))
            self._members.seed(self._members_among(strains, people))
            self._lists.seed(self._lists_of(self._members.initial))
            self._listings.seed(_listings(self._lists.initial))
            ids = strains.select("id_str", "public_id")
            initial_links = self._linked(
                ids, self._lists.initial, lambda df: df.sort("id_str")
            ).drop("public_id")
            self.links.seed(
                initial_links.withColumn("previous_sha256", F.expr("string(NULL)")),
                is_sorted=True,
            )

    def _members_among(self, strains: DataFrame, people: DataFrame) -> DataFrame:
        owned_strains = filter_owned_strains(
            strains, self._catalog.policy, self._options.excluded_owners
        )
        return join_owners(owned_strains, people).withColumnRenamed(
            "per_id_per", "group_id"
        )

    def _lists_of(self, members: DataFrame) -> DataFrame:
        """Build the ranked ID lists. A list truncated after its first ID has a `cut_id`; later IDs cannot affect it."""
        cutoff_expr = "IF(fitting_count > 0, get(head, fitting_count), NULL) AS cut_id"
        lists = build_shared_lists(members, self._options.max_bytes)
        return lists.selectExpr(
            "group_id", "get(head, 0) AS first_id", "id_list", cutoff_expr
        )

    def _linked(
        self,
        strains: DataFrame,
        lists: DataFrame,
        layout: LayoutTransform | None = None,
    ) -> DataFrame:
        """Render the links and add a SHA-256 digest so later batches can compare them without reading the text."""
        linked = attach_links(strains, {"owner_xref": lists}, self._options, layout)
        # Spark cannot push a filter below the generator, so filtering on the digest does not render the text twice.
        return linked.withColumn(
            "sha256", F.explode_outer(F.array(F.sha2("owner_xref", 256)))
        )

    def _refresh_lists(
        self, batch_id: int, new: DataFrame, old: DataFrame
    ) -> DataFrame:
        """Rebuild lists whose membership changed, ignoring changes past the cutoff, and return the list delta."""
        owner_ids = union_all([new, old]).selectExpr("per_id_per AS id_per")
        people = KeyFilter(owner_ids, "id_per").pick(self._catalog["people"])
        member_delta = _write_row_changes(
            self._members,
            batch_id,
            self._members_among(new, people),
            self._members_among(old, people),
        )
        affected_lists = materialize(
            self._lists.read(KeyFilter(member_delta, "group_id"), before=batch_id)
        )
        member_delta = join_skewed(
            member_delta,
            affected_lists.select("group_id", "cut_id"),
            "group_id",
            "left",
        )
        stale_filter = KeyFilter(
            materialize(
                member_delta.filter(
                    ~null_as_false(F.col("public_id") > F.col("cut_id"))
                )
            ),
            "group_id",
        )
        list_delta = _write_row_changes(
            self._lists,
            batch_id,
            self._lists_of(self._members.read(stale_filter)),
            stale_filter.pick(affected_lists),
        )
        _write_row_changes(
            self._listings,
            batch_id,
            _listings(list_delta.filter("sign > 0")),
            _listings(list_delta.filter("sign < 0")),
        )
        return list_delta

    def _refresh(self, batch_id: int, changed: DataFrame) -> None:
        new = changed.filter("NOT is_deleted")
        old = changed.select("id_str", "before.*")
        steps = (
            lambda: self._refresh_lists(batch_id, new, old),
            lambda: _write_row_changes(
                self._holders, batch_id, _holders(new), _holders(old)
            ),
        )
        list_delta, _ = run_in_parallel(self._catalog.spark, *steps)
        listed_strains = self._holders.read(
            KeyFilter(_listings(list_delta), "public_id")
        )
        affected = materialize(
            listed_strains.unionByName(new.select("public_id", "id_str")).distinct()
        )

        listings = materialize(self._listings.read(KeyFilter(affected, "public_id")))
        lists = materialize(self._lists.read(KeyFilter(listings, "group_id")))
        stored_links = self.links.read(KeyFilter(affected, "id_str"))
        stored_links = stored_links.selectExpr(
            "id_str", "sha256 AS previous_sha256", "true AS is_stored"
        )
        new_links = self._linked(affected.join(stored_links, "id_str", "left"), lists)
        updates = new_links.filter(
            "is_stored IS NULL OR sha256 IS DISTINCT FROM previous_sha256"
        )
        self.links.upsert(batch_id, updates, removed=changed.filter("is_deleted"))


def incremental_owner_xrefs(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    links: LinkOptions = LinkOptions(),
) -> DataFrame:
    """Apply pending changes to the persisted owner links and return the updates made by this run."""
    catalog = open_catalog(spark, source)
    log, *_ = catalog.require("strain_changes", "strains", "people")
    owner_links = IncrementalOwnerLinks(
        catalog, store or scratch_path(spark, "incremental-links"), links
    )
    batch_id = owner_links.links.next_batch()
    changes = owner_links.pending(log)
    if not changes.isEmpty():
        owner_links.apply(changes)
    _, updates = owner_links.links.changed(since=batch_id)
    return updates.filter("sha256 IS DISTINCT FROM previous_sha256").select(
        "id_str",
        classify_change("previous_sha256", "sha256").alias("effect"),
        byte_length("owner_xref").alias("new_bytes"),
        F.col("sha256").alias("new_sha256"),
    )
