"""Rebuild the two HTML link columns of `strains`.

Rendered HTML is many times larger than the underlying ids. To keep shuffles small, ids are ranked without their
lists, and each strain is joined to its longer list last. That list is rendered once, in the final stage, and each
member's links are sliced from the rendered text as the table is written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strainloom import rules
from strainloom.functions.links import (
    LABEL_END,
    LinkTemplate,
    concat_peer_links,
    remove_link_at,
    array_remove_at,
    list_items,
    encode_link_ids,
    render_list,
    render_encoded_links,
)
from strainloom.functions.text import count_occurrences
from strainloom.operators.frames import top_n_per_group, union_all
from strainloom.operators.joins import join_skewed, never_broadcast
from strainloom.operators.lists import collect_list_prefixes, split_members
from strainloom.operators.skew import HotKeys, fits_broadcast, join_salted
from strainloom.plans.xrefs.groups import (
    XREF_TABLES,
    get_allele_members,
    get_owner_members,
    build_shared_lists,
)
from strainloom.sources.catalog import Catalog, Source, open_catalog
from strainloom.sources.schemas import SCHEMAS
from strainloom.sources.tables import write_updated_table
from strainloom.sources.workspace import materialize, materialize_all, scratch_path

# Whitespace before an anchor's target attribute in each link column, as downstream consumers expect it.
LINK_ATTRIBUTE_SEPARATORS = {"owner_xref": " ", "mutation_xref": "  "}
# Approximate expansion factor of a rendered list, which Spark's size estimates do not account for.
LINK_BYTES_PER_ID_BYTE = 10
# Target number of strains with the same public id stored contiguously in a table of corrected links.
STRAINS_PER_RUN = 4

LayoutTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LinkOptions:
    """Options for a link rebuild.

    The established (default) format takes a strain's peers from a single group, keeps duplicates and may end in
    a truncated id. `corrected` links union all of a strain's groups, deduplicate peers, drop truncated ids and
    HTML-escape the rest. Each group's id list is truncated to `max_bytes`; None disables the limit.
    """

    address: str = rules.LINK_ADDRESS
    max_bytes: int | None = rules.LIST_LIMIT_BYTES
    excluded_owners: Sequence[int] = rules.EXCLUDED_OWNERS
    corrected: bool = False

    def template(self, column: str) -> LinkTemplate:
        """Return the template used to render the given link column."""
        return LinkTemplate(
            self.address, LINK_ATTRIBUTE_SEPARATORS[column], escaped=self.corrected
        )


def build_ranked_lists(members: DataFrame, max_bytes: int | None) -> DataFrame:
    """Build each shared group's `id_list`, with its smallest id as the ranking key `first_id`."""
    return build_shared_lists(members, max_bytes).select(
        "group_id", F.get("head", 0).alias("first_id"), "id_list"
    )


def resolve_list_positions(lists: DataFrame) -> DataFrame:
    """Return each id's last position in its highest-ranked list from `build_ranked_lists`, as a `place` struct."""
    order_by = [F.desc(name) for name in ("first_id", "group_id", "member_pos")]
    items = split_members(
        lists.withColumn("list_bytes", F.octet_length("id_list"))
    ).drop("id_list")
    positions = top_n_per_group(items, ["member_id"], order_by, 1)
    return positions.selectExpr(
        "member_id AS public_id", "struct(list_bytes, group_id, member_pos) AS place"
    )


def with_lists(
    df: DataFrame, position_col: str, lists: DataFrame, salt_col: str
) -> DataFrame:
    """Add the matching list's columns to the `position_col` struct, salting null join keys with `salt_col`."""
    join_key = F.coalesce(
        F.col(position_col)["group_id"],
        F.xxhash64(salt_col).cast(lists.schema["group_id"].dataType),
    )
    joined = df.join(
        lists.toDF(*(f"_{name}" for name in lists.columns)),
        join_key == F.col("_group_id"),
        "left",
    )
    enriched = reduce(
        lambda acc, name: acc.withField(name, F.col(f"_{name}")),
        lists.columns,
        F.col(position_col),
    )
    return joined.withColumn(position_col, enriched).drop(
        *(f"_{name}" for name in lists.columns)
    )


def get_peers_at(position: Column) -> Column:
    """Return the ids in the `position` struct's list, excluding the element at that position."""
    return array_remove_at(list_items(position["id_list"]), position["member_pos"])


def collect_distinct_peers(members: DataFrame, max_bytes: int | None) -> DataFrame:
    """For each id, collect the other untruncated ids from all of its lists into a sorted `peers` array.

    Peers are aggregated individually into a set, so the buffer for an id in many lists never outgrows its output.
    """
    distinct_members = (
        members.filter("public_id <> ''").select("group_id", "public_id").distinct()
    )
    prefixes = collect_list_prefixes(
        distinct_members, ["group_id"], "public_id", max_bytes
    ).filter("fitting_count > 1")
    exploded = prefixes.selectExpr("slice(head, 1, fitting_count) AS ids").withColumn(
        "public_id", F.explode("ids")
    )
    pairs = exploded.select("public_id", F.explode("ids").alias("peer")).filter(
        "peer <> public_id"
    )
    return pairs.groupBy("public_id").agg(
        F.sort_array(F.collect_set("peer")).alias("peers")
    )


def _combine_lookups(lookups: dict[str, DataFrame]) -> DataFrame:
    """Full outer join the lookups into one row per public id, naming each value column `_<link column>`."""
    renamed = (
        never_broadcast(lookup.toDF("public_id", f"_{column}"))
        for column, lookup in lookups.items()
    )
    return reduce(
        lambda left, right: never_broadcast(left.join(right, "public_id", "full")),
        renamed,
    )


def _with_lookups(
    strains: DataFrame, lookups: dict[str, DataFrame], hot_ids: HotKeys
) -> DataFrame:
    """Replace each link column with its lookup's value for the strain's public id."""
    combined = _combine_lookups(lookups)
    joined = join_salted(strains, combined, "public_id", hot_ids, "id_str", "left")
    return joined.withColumns({column: F.col(f"_{column}") for column in lookups}).drop(
        *combined.columns[1:]
    )


def _with_salted_lookups(
    strains: DataFrame, lookups: dict[str, DataFrame], hot_ids: HotKeys
) -> DataFrame:
    """Like `_with_lookups`, but salt strains that share an id into small buckets across and within partitions.

    An id shared by many strains, such as a placeholder, appears in many lists, so each of those strains gets a very
    long value. Stored contiguously, those values would not fit in a Parquet page or a reader batch.
    """
    counts = strains.groupBy("public_id").agg(
        F.ceil(F.count("*") / STRAINS_PER_RUN).alias("_runs")
    )
    with_counts = join_salted(
        strains,
        materialize(counts.filter("_runs > 1")),
        "public_id",
        hot_ids,
        "id_str",
        "left",
    )
    salt = F.when(F.isnull("public_id"), F.col("id_str")).otherwise(
        F.pmod(F.xxhash64("id_str"), F.col("_runs"))
    )
    salted = with_counts.withColumn(
        "_run", F.xxhash64("public_id", F.coalesce(salt, F.lit(0)))
    )
    buckets = counts.withColumn("_run", F.expr("explode(sequence(0L, _runs - 1))"))
    # A join streams one copy of the peers at a time, whereas exploding them would hold all copies in memory.
    replicas = buckets.selectExpr(
        "public_id", "xxhash64(public_id, _run) AS _run"
    ).join(_combine_lookups(lookups), "public_id")
    joined = join_skewed(
        salted, never_broadcast(replicas), ["_run", "public_id"], "left"
    )
    return joined.withColumns({column: F.col(f"_{column}") for column in lookups}).drop(
        "_runs", *replicas.columns[1:]
    )


def _replica_key(salt: Column, group_id: Column, column: str) -> Column:
    """Build the join key of a list replica, unique across all link columns."""
    return F.concat_ws("/", group_id, salt, F.lit(column))


def _replicate_lists(
    lists: DataFrame, column: str, num_salts: Column | None
) -> DataFrame:
    """Key `build_ranked_lists` output by `_replica_key`, replicating each hot id's resolved list once per salt."""
    replicas = lists.withColumn("copy", F.lit(0))
    if num_salts is not None:
        counts = (
            resolve_list_positions(lists)
            .filter(num_salts > 1)
            .groupBy("place.group_id")
            .agg(F.max(num_salts).alias("ways"))
        )
        with_counts = lists.join(F.broadcast(counts), "group_id", "left")
        replicas = with_counts.withColumn(
            "copy", F.expr("explode(sequence(0, coalesce(ways, 1) - 1))")
        )
    return replicas.select(
        _replica_key(F.col("copy"), F.col("group_id"), column).alias("group_id"),
        "id_list",
    )


def _attach_established_links(
    strains: DataFrame,
    groups: dict[str, DataFrame],
    options: LinkOptions,
    layout: LayoutTransform | None,
    hot_ids: HotKeys,
) -> DataFrame:
    """Join each strain to its lists, shortest first. Lists stay as raw ids until after their last shuffle."""

    def when_column(
        column: str, replica_key: Column, render: Callable[[LinkTemplate], Column]
    ) -> Column:
        return F.when(replica_key.endswith(column), render(options.template(column)))

    def make_renderer(
        position: Column, is_rendered: bool
    ) -> Callable[[LinkTemplate], Column]:
        if is_rendered:
            return lambda _: remove_link_at(
                position["rendered"], position["id_list"], position["member_pos"]
            )
        return partial(concat_peer_links, get_peers_at(position))

    num_salts = hot_ids.ways(strains.schema["public_id"]) if hot_ids else None
    lists = union_all(
        _replicate_lists(ranked, column, num_salts) for column, ranked in groups.items()
    )
    html = F.coalesce(
        *(
            when_column(column, F.col("group_id"), partial(render_list, "id_list"))
            for column in groups
        )
    )
    can_broadcast = not hot_ids and fits_broadcast(lists, LINK_BYTES_PER_ID_BYTE)
    rendered = (
        lists if can_broadcast else never_broadcast(lists.repartition("group_id"))
    ).withColumn("rendered", html)

    df = _with_lookups(
        strains,
        {column: resolve_list_positions(ranked) for column, ranked in groups.items()},
        hot_ids,
    )
    salt = F.pmod(F.xxhash64("id_str"), num_salts) if hot_ids else F.lit(0)
    positions = [
        F.col(name).withField(
            "group_id", _replica_key(salt, F.col(name)["group_id"], name)
        )
        for name in groups
    ]
    render_flags = {
        f"_place_{rank}": rank == len(groups) - 1 and not layout
        for rank in range(len(groups))
    }
    df = df.withColumns(
        {
            name: F.sort_array(F.array(*positions))[rank]
            for rank, name in enumerate(render_flags)
        }
    )
    for name, is_rendered in render_flags.items():
        df = with_lists(df, name, rendered if is_rendered else lists, "id_str")

    renderers = [
        (F.col(name)["group_id"], make_renderer(F.col(name), is_rendered))
        for name, is_rendered in render_flags.items()
    ]
    link_exprs = {
        column: F.coalesce(*(when_column(column, *entry) for entry in renderers))
        for column in groups
    }
    return (layout(df) if layout else df).withColumns(link_exprs).drop(*render_flags)


def attach_links(
    strains: DataFrame,
    groups: dict[str, DataFrame],
    options: LinkOptions,
    layout: LayoutTransform | None = None,
    hot_ids: HotKeys = HotKeys({}),
) -> DataFrame:
    """Overwrite each link column using materialized `build_ranked_lists` output or `collect_distinct_peers` output.

    Links are keyed by public id: all strains with that id get them, and unmatched strains get null. `layout` can
    sort or partition the rows before rendering inflates them, at the cost of rendering each strain's links separately.
    """
    if not options.corrected:
        return _attach_established_links(strains, groups, options, layout, hot_ids)
    encoded_peers = {
        column: peers.withColumn("peers", encode_link_ids("peers"))
        for column, peers in groups.items()
    }
    df = _with_salted_lookups(strains, encoded_peers, hot_ids)
    link_exprs = {
        column: render_encoded_links(column, options.template(column))
        for column in groups
    }
    return (layout(df) if layout else df).withColumns(link_exprs)


def rebuild_links(
    catalog: Catalog,
    columns: Sequence[str],
    options: LinkOptions,
    layout: LayoutTransform | None = None,
    onto: DataFrame | None = None,
) -> DataFrame:
    """Return the full `strains` table with the given link columns rebuilt, ignoring their stored values.

    To write other changes in the same pass, supply the updated strains as `onto`.
    """
    members = [
        (
            get_owner_members(catalog, options.excluded_owners)
            if column == "owner_xref"
            else get_allele_members(catalog)
        )
        for column in columns
    ]
    if options.corrected:
        groups = [collect_distinct_peers(df, options.max_bytes) for df in members]
    else:
        groups = materialize_all(
            *(build_ranked_lists(df, options.max_bytes) for df in members)
        )
    strains = catalog.whole("strains") if onto is None else onto
    hot_ids = catalog.hot_keys("strains", "public_id")
    return attach_links(strains, dict(zip(columns, groups)), options, layout, hot_ids)


def rebuild_with_stored_digests(catalog: Catalog, options: LinkOptions) -> DataFrame:
    """Return `id_str`, both rebuilt link columns, and the SHA-256 of each stored value as `stored_<column>`."""
    strains, *_ = catalog.require(*XREF_TABLES)
    digests = {
        f"stored_{column}": F.sha2(column, 256) for column in LINK_ATTRIBUTE_SEPARATORS
    }
    rebuilt = rebuild_links(
        catalog.replacing(strains=strains.withColumns(digests)),
        list(LINK_ATTRIBUTE_SEPARATORS),
        options,
    )
    return rebuilt.select("id_str", *LINK_ATTRIBUTE_SEPARATORS, *digests)


def _rebuild_and_save(
    catalog: Catalog, target: str | None, columns: Sequence[str], options: LinkOptions
) -> DataFrame:
    rebuilt = rebuild_links(catalog, columns, options)
    return write_updated_table(
        rebuilt, target or scratch_path(catalog.spark, "strains")
    )


def _with_peer_count(df: DataFrame, column: str) -> DataFrame:
    """Count the saved links by their closing tags, which is safe because corrected ids are HTML-escaped."""
    peer_count = F.coalesce(count_occurrences(column, LABEL_END), F.lit(0)).cast("long")
    return df.select("id_str", peer_count.alias("peer_count"), column)


def owner_xrefs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    links: LinkOptions = LinkOptions(),
) -> DataFrame:
    """Rebuild the links between strains that share an owner, and write a new table version."""
    saved = _rebuild_and_save(
        open_catalog(spark, source), target, ["owner_xref"], links
    )
    return saved.select("id_str", "public_id", "owner_xref")


def mutation_xrefs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    links: LinkOptions = LinkOptions(),
) -> DataFrame:
    """Rebuild the links between strains that share an allele, and write a new table version."""
    saved = _rebuild_and_save(
        open_catalog(spark, source), target, ["mutation_xref"], links
    )
    return saved.select("id_str", "public_id", "mutation_xref")


def owner_xrefs_corrected(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    links: LinkOptions = LinkOptions(),
) -> DataFrame:
    """Rebuild and save owner links without self-links, duplicates, truncated ids or unescaped markup."""
    saved = _rebuild_and_save(
        open_catalog(spark, source),
        target,
        ["owner_xref"],
        replace(links, corrected=True),
    )
    return _with_peer_count(saved, "owner_xref")


def mutation_xrefs_corrected(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    links: LinkOptions = LinkOptions(),
) -> DataFrame:
    """Rebuild and save allele links as the union over all of a strain's alleles, not just the highest-ranked one."""
    saved = _rebuild_and_save(
        open_catalog(spark, source),
        target,
        ["mutation_xref"],
        replace(links, corrected=True),
    )
    return _with_peer_count(saved, "mutation_xref")


def rebuild_strain_xrefs(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    links: LinkOptions = LinkOptions(),
) -> DataFrame:
    """Rebuild and save both link columns in one table version. The result has SHA-256 digests in place of the HTML."""
    catalog = open_catalog(spark, source)
    catalog.require(*XREF_TABLES)
    saved = _rebuild_and_save(
        catalog, target, list(LINK_ATTRIBUTE_SEPARATORS), links
    ).select(SCHEMAS["strains"].fieldNames())
    return saved.withColumns(
        {
            f"{column}_sha256": F.sha2(column, 256)
            for column in LINK_ATTRIBUTE_SEPARATORS
        }
    ).drop(*LINK_ATTRIBUTE_SEPARATORS)
