"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from strainloom.functions.visibility import DEFAULT_POLICY, Policy
from strainloom.plans.archive import history as export_history
from strainloom.plans.archive import restore, retention, retirement, snapshots
from strainloom.plans.changes import (
    backfill,
    capture,
    impact,
    incremental,
    journal,
    merge,
)
from strainloom.plans.changes import history as status_history
from strainloom.plans.curation import (
    alleles,
    consolidation,
    deposits,
    duplicates,
    prediction,
)
from strainloom.plans.feed import (
    availability,
    coverage,
    documents,
    export,
    publication,
    records,
    validation,
)
from strainloom.plans.network import genotypes, graph
from strainloom.plans.operations import database, nightly, release, site
from strainloom.plans.protocols import reconcile
from strainloom.plans.quality import codes, integrity, text
from strainloom.plans.reports import estimates, summaries
from strainloom.plans.xrefs import audit, groups, links
from strainloom.session import build_session
from strainloom.sources.catalog import Catalog, open_catalog, scan_table
from strainloom.sources.database import Database
from strainloom.sources.tables import write_table
from strainloom.sources.workspace import scratch_scope
from strainloom.streaming.archive import ArchiveIngest
from strainloom.streaming.job import StreamJob
from strainloom.streaming.protocols import GenotypeFiles, ProtocolFollowUp
from strainloom.streaming.publication import FeedRecords, PublicationEvents
from strainloom.streaming.strains import DailyActivity, OwnerGroupSizes, StrainUpserts

BATCH_JOBS = (
    nightly.nightly_catalog_run,
    site.site_catalog_run,
    release.public_catalog_release,
    database.database_extract,
    database.database_write_back,
    database.database_rebuild_links,
    database.column_totals,
    records.strain_feed,
    export.strain_feed_corrected,
    export.export_feed,
    publication.publish_feed,
    availability.availability_state,
    validation.feed_validation,
    coverage.feed_exclusion_reasons,
    coverage.registry_withdrawals,
    documents.strain_documents,
    links.rebuild_strain_xrefs,
    links.owner_xrefs,
    links.mutation_xrefs,
    links.owner_xrefs_corrected,
    links.mutation_xrefs_corrected,
    groups.peer_group_lists,
    groups.peer_member_positions,
    groups.peer_pairs,
    audit.stored_xref_audit,
    audit.xref_rebuild_dry_run,
    reconcile.genotype_files,
    reconcile.scan_protocol_folder,
    reconcile.genotype_file_audit,
    reconcile.genotype_file_dry_run,
    retention.expired_exports,
    retention.export_calendar_gaps,
    retention.misdated_exports,
    retirement.retire_expired_snapshots,
    retirement.published_lines,
    restore.restore_catalog_from_exports,
    snapshots.load_feed_archive,
    snapshots.latest_snapshot,
    snapshots.repair_broken_records,
    export_history.snapshot_diff,
    export_history.strain_listing_history,
    export_history.export_volume_check,
    export_history.approx_archive_reach,
    text.clean_catalog_text,
    text.catalog_column_profile,
    codes.mutation_type_crosswalk,
    codes.unknown_code_report,
    integrity.catalog_integrity_audit,
    integrity.identifier_conflicts,
    integrity.suggest_allele_links,
    summaries.feed_cube,
    summaries.gene_resource_summary,
    summaries.top_genes_per_chromosome,
    summaries.owner_portfolio,
    estimates.approx_chromosome_reach,
    estimates.approx_group_size_quantiles,
    estimates.approx_hot_groups,
    capture.capture_strain_changes,
    capture.capture_new_extracts,
    journal.capture_catalog_changes,
    journal.restore_catalog_to_date,
    journal.undo_conflicts,
    journal.undo_changes,
    impact.feed_changes_since,
    merge.merge_strain_changes,
    merge.update_status_by_public_id,
    status_history.strain_status_history,
    status_history.status_transition_times,
    incremental.incremental_feed_refresh,
    incremental.incremental_owner_xrefs,
    backfill.backfill_feed_snapshots,
    genotypes.same_genotype_strains,
    genotypes.allele_peer_counts,
    genotypes.related_strains_top,
    genotypes.frequent_allele_sets,
    graph.strain_families,
    graph.hops_to_live_stock,
    graph.strain_link_rank,
    graph.strain_communities,
    alleles.allele_merge_dry_run,
    alleles.merge_duplicate_alleles,
    alleles.allele_merge_log,
    consolidation.consolidate_catalog,
    duplicates.duplicate_strain_clusters,
    duplicates.similar_strain_names,
    deposits.resolve_duplicate_deposits,
    prediction.predict_mutation_type,
    prediction.predict_strain_type,
)

STREAM_JOBS = (
    StrainUpserts,
    OwnerGroupSizes,
    DailyActivity,
    FeedRecords,
    PublicationEvents,
    GenotypeFiles,
    ProtocolFollowUp,
    ArchiveIngest,
)


def _instant(value: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(value)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _limit(value: str) -> int | None:
    """Parse an integer limit, where "none" means unlimited."""
    return None if value == "none" else int(value)


def _policy(path: str) -> Policy:
    """Load a policy from a JSON file, using defaults for omitted fields."""
    return Policy(**json.loads(Path(path).read_text()))


# argparse settings by parameter type annotation. Unlisted types are parsed as strings.
ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "int | None": {"type": _limit, "metavar": "N|none"},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": _instant, "metavar": "ISO_TIME"},
    "Sequence[int]": {"type": int, "nargs": "*"},
    "Sequence[date]": {
        "type": date.fromisoformat,
        "nargs": "+",
        "metavar": "YYYY-MM-DD",
    },
    "Source": {"help": "a folder of NAME.parquet tables, or a JDBC URL"},
    "Database": {"help": "a JDBC URL"},
}


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param in inspect.signature(func).parameters.values():
        if param.annotation == "LinkOptions":
            _add_options(parser, links.LinkOptions)
        elif param.annotation not in ("SparkSession", "Policy", "Policy | None"):
            required_or_default = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            type_kwargs = ARGPARSE_KWARGS_BY_TYPE.get(param.annotation, {})
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                **type_kwargs,
                **required_or_default,
            )


def _add_command(subparsers, name: str, job: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    command = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    command.set_defaults(job=job)
    _add_options(command, job)
    command.add_argument(
        "--policy",
        type=_policy,
        default=DEFAULT_POLICY,
        metavar="FILE",
        help="JSON with other access and status codes",
    )
    command.add_argument(
        "--overlay",
        action="append",
        default=[],
        metavar="FOLDER",
        help="prefer a version's tables",
    )
    command.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="read a table elsewhere",
    )
    command.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="JSON with the user, password and so on",
    )
    command.add_argument(
        "--result",
        metavar="PATH",
        help="save the returned rows as Parquet instead of showing a few",
    )
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="strainloom",
        description="Curate and publish a catalogue of mouse strains.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in BATCH_JOBS:
        _add_command(subparsers, job.__name__.replace("_", "-"), job)
    for job in STREAM_JOBS:
        command = _add_command(
            subparsers, "stream" + re.sub("[A-Z]", r"-\g<0>", job.__name__).lower(), job
        )
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, with a batch every '5 minutes', say",
        )
    return parser


def _create_database(
    spark: SparkSession, url: str, args: argparse.Namespace
) -> Database:
    return Database(
        spark,
        url,
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {},
    )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    if args.source.startswith("jdbc:"):
        catalog = _create_database(spark, args.source, args).catalog()
    else:
        catalog = open_catalog(spark, args.source)
    catalog = reduce(Catalog.overlaid, args.overlay, catalog)
    table_overrides = (entry.split("=", 1) for entry in args.table)
    return catalog.replacing(
        **{table: scan_table(spark, path, table) for table, path in table_overrides}
    )


def _call_with_options(func: Callable, spark: SparkSession, args: argparse.Namespace):
    """Call a job or config class with the parsed options that `_add_options` registered for it."""
    factories = {
        "SparkSession": lambda: spark,
        "Source": lambda: _catalog(spark, args).under(args.policy),
        "Database": lambda: _create_database(spark, args.database, args),
        "LinkOptions": lambda: _call_with_options(links.LinkOptions, spark, args),
    }
    kwargs = {
        name: (
            factories[param.annotation]()
            if param.annotation in factories
            else getattr(args, name)
        )
        for name, param in inspect.signature(func).parameters.items()
    }
    return func(**kwargs)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_or_df = _call_with_options(args.job, spark, args)
    if not isinstance(job_or_df, StreamJob):
        return job_or_df
    if args.every:
        job_or_df.start(processingTime=args.every)
        spark.streams.awaitAnyTermination()
    else:
        job_or_df.catch_up()
    return job_or_df.result()


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and remove its scratch data afterwards."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = _run_command(spark, args)
        if args.result:
            write_table(result_df, args.result)
        else:
            result_df.show(truncate=60)
