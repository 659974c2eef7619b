"""Reports on how the feed changed between archived exports.

Each window here runs over one row per export, so its size is bounded by the number of days, not by export size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strainloom.functions.lines import first_field, is_record
from strainloom.plans.archive.snapshots import parse_records
from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.tables import SnapshotTable
from strainloom.sources.workspace import scratch_path

BASELINE_EXPORTS = 5
RECENT_DAYS = 30

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
SKETCH_PRECISION = 14


def _with_calendar(df: DataFrame, archive: DataFrame) -> DataFrame:
    """Add `export_no` and the previous and next export dates from a broadcast calendar with one row per export."""
    date_window = Window.orderBy("snapshot_date")
    calendar_columns = {
        "export_no": F.row_number().over(date_window),
        "previous_date": F.lag("snapshot_date").over(date_window),
        "next_date": F.lead("snapshot_date").over(date_window),
    }
    calendar = archive.select("snapshot_date").distinct().withColumns(calendar_columns)
    return df.join(F.broadcast(calendar), "snapshot_date")


def snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the strains whose records were added, removed or changed between consecutive exports.

    Each record is emitted as the later side of its own export's diff and the earlier side of the next, so all
    diffs are computed in one aggregation. Its SHA-256 digest is shuffled instead of its full text.
    """
    archive = open_catalog(spark, source)["feed_archive"]
    records = archive.filter(is_record("line_text")).select(
        "snapshot_date",
        first_field("line_text").alias("strain_id"),
        F.unhex(F.sha2("line_text", 256)).alias("digest"),
    )
    diff_sides = F.array(
        F.expr("struct(snapshot_date, previous_date, 1 AS later, 0 AS earlier)"),
        F.expr(
            "struct(next_date AS snapshot_date, snapshot_date AS previous_date, 0 AS later, 1 AS earlier)"
        ),
    )
    diff_keys = ["snapshot_date", "previous_date", "strain_id"]
    record_counts = (
        _with_calendar(records, archive)
        .select("strain_id", "digest", F.inline(diff_sides))
        .filter("snapshot_date IS NOT NULL AND previous_date IS NOT NULL")
        .groupBy(*diff_keys, "digest")
        .agg(F.sum("later").alias("later"), F.sum("earlier").alias("earlier"))
    )
    change_type = (
        F.when(F.sum("earlier") == 0, "added")
        .when(F.sum("later") == 0, "removed")
        .otherwise("changed")
    )
    strain_diffs = record_counts.groupBy(*diff_keys).agg(
        change_type.alias("effect"),
        F.expr("sum(greatest(later - earlier, 0))").alias("records_added"),
        F.expr("sum(greatest(earlier - later, 0))").alias("records_removed"),
    )
    return strain_diffs.filter("records_added > 0 OR records_removed > 0")


def strain_listing_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the runs of consecutive exports in which a strain was listed with the same name and state."""
    archive = open_catalog(spark, source)["feed_archive"]
    listing_keys = ["strain_id", "designation", "state"]
    records = parse_records(archive.filter(first_field("line_text") != "")).select(
        "snapshot_date", *listing_keys
    )
    listings = _with_calendar(records.distinct(), archive)
    run_id = F.col("export_no") - F.row_number().over(
        Window.partitionBy(*listing_keys).orderBy("export_no")
    )
    runs = (
        listings.withColumn("run", run_id)
        .groupBy(*listing_keys, "run")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("export_count"),
            F.max_by("next_date", "snapshot_date").alias("ended_on"),
        )
    )
    return runs.drop("run")


def export_volume_check(spark: SparkSession, source: Source) -> DataFrame:
    """Flag exports whose line count is over 20% below the recent median, or with over 5% malformed lines."""
    exports = (
        open_catalog(spark, source)["feed_archive"]
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(~is_record("line_text")).alias("malformed_count"),
        )
    )
    baseline_window = Window.orderBy("snapshot_date").rowsBetween(-BASELINE_EXPORTS, -1)
    with_recent_counts = exports.withColumn(
        "recent", F.sort_array(F.collect_list("line_count").over(baseline_window))
    )
    median = F.expr(
        "(get(recent, int((size(recent) - 1) div 2)) + get(recent, int(size(recent) div 2))) / 2"
    )
    status = (
        F.when(F.expr("5 * line_count < 4 * baseline"), "shrunk")
        .when(F.expr("20 * malformed_count > line_count"), "malformed")
        .otherwise("ok")
    )
    with_baseline = with_recent_counts.withColumn("baseline", median).drop("recent")
    return with_baseline.withColumns(
        {"volume_ratio": F.try_divide("line_count", "baseline"), "verdict": status}
    )


def approx_archive_reach(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Estimate distinct strain counts per export, over a rolling 30-day window, and cumulatively.

    One HyperLogLog sketch per export is written to `target`, and the estimates use only those sketches. Sketches
    of expired exports are retained and still contribute to the counts.
    """
    strain_id = F.when(
        is_record("line_text"), F.nullif(first_field("line_text"), F.lit(""))
    )
    sketches = (
        open_catalog(spark, source)["feed_archive"]
        .select("snapshot_date", strain_id.alias("strain_id"))
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg("strain_id", SKETCH_PRECISION).alias("sketch"),
        )
    )
    summaries = SnapshotTable(
        spark, target or scratch_path(spark, "export-summaries"), sketches.schema
    )
    summaries.write(sketches)
    date_window = Window.orderBy(F.unix_date("snapshot_date"))
    sketch_columns = {
        "approx_strains": F.col("sketch"),
        "approx_strains_30_days": F.hll_union_agg("sketch").over(
            date_window.rangeBetween(1 - RECENT_DAYS, 0)
        ),
        "approx_strains_ever": F.hll_union_agg("sketch").over(date_window),
    }
    estimates = [
        F.hll_sketch_estimate(sketch).alias(name)
        for name, sketch in sketch_columns.items()
    ]
    return summaries.read().select("snapshot_date", "line_count", *estimates)
