"""Read and write ordered text as a single file or as a directory of numbered part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strainloom.operators.frames import create_literal_df
from strainloom.session import copy_session, is_local
from strainloom.sources.concatenation import concatenate
from strainloom.sources.storage import Storage

LINE_SCHEMA = "line_no bigint, line_text string"
MAX_BROADCAST_SPLITS = 1_000_000
SPLIT_COUNT_SETTING = "spark.sql.files.minPartitionNum"
# Extensions of files that Spark decompresses. Their size on disk does not reflect the length of their lines.
COMPRESSED_FILE_PATTERN = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


def sort_lines(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Return `line_text` ordered by `sort_cols`. Rows with equal sort keys must have the same text."""
    # The partition ID tiebreaker lets the range partitioner split a long run of identical rows.
    df = df.select(*sort_cols, "line_text", F.spark_partition_id().alias("origin"))
    return df.orderBy(*sort_cols, "origin").select("line_text")


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the result of `sort_lines` as UTF-8 with LF line endings, replacing previous output on success.

    Tasks write numbered part files in parallel, which are then concatenated if `single_file` is set.
    """
    with Storage(lines.sparkSession).staged(path) as staging_path:
        parts_dir = f"{staging_path}-pieces" if single_file else staging_path
        lines.write.text(parts_dir, compression="none", lineSep="\n")
        if single_file:
            concatenate(lines.sparkSession, parts_dir, staging_path)


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the physical lines at `path` as `line_text`, along with each line's input `split`.

    LF is the only line terminator. Splits sort in read order.
    """
    # The leading zero handles files with no part number, where a failed cast would cost an exception per line.
    digits_expr = (
        "concat('0', regexp_extract(_metadata.file_name, '^part-([0-9]+)', 1))"
    )
    part_expr = f"coalesce(try_cast({digits_expr} AS bigint), 0) AS number"
    split_expr = f"struct({part_expr}, _metadata.file_path, _metadata.file_size, _metadata.file_block_start) AS split"
    return reader.text(path, lineSep="\n").selectExpr(split_expr, "value AS line_text")


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add a `read_order` column that increases by one per line within each split."""
    return lines.withColumn("read_order", F.monotonically_increasing_id())


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Return one row per split, with the offset (`shift`) that converts `read_order` to a global line number."""
    split_stats = lines.groupBy("split").agg(
        F.count("*").alias("lines"),
        F.min("read_order").alias("first"),
        F.sum(F.octet_length("line_text") + 1).alias("bytes"),
    )
    preceding_line_count = F.sum("lines").over(Window.orderBy("split")) - F.col("lines")
    return split_stats.withColumn("shift", preceding_line_count + 1 - F.col("first"))


def _join_splits(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Join lines to their splits, broadcasting the splits if their upper bound (partitions plus files) is small."""
    max_splits = lines.rdd.getNumPartitions() + len(lines.inputFiles())
    return lines.join(
        F.broadcast(splits) if max_splits <= MAX_BROADCAST_SPLITS else splits, "split"
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Split checkpointed, ordered `line_text` into physical lines, with the `line_no` each would have in a file."""
    physical_line = F.explode(F.split("line_text", "\n")).alias("line_text")
    lines = with_read_order(text_df.select(physical_line)).withColumn(
        "split", F.spark_partition_id()
    )
    return _join_splits(lines, _compute_split_offsets(lines)).selectExpr(
        "read_order + shift AS line_no", "line_text"
    )


def restore_exact_lines(lines: DataFrame) -> DataFrame:
    """Return `split`, `line_no` and `line_text`, restoring any stripped byte order mark (BOM).

    `lines` must be a deterministic `scan_lines` of whole files, passed through `with_read_order`.

    Spark strips a leading U+FEFF from a file as a BOM. It is restored when the lines total fewer bytes than the
    file size, which avoids rereading the file.
    """
    missing_bytes = F.sum("bytes").over(Window.partitionBy("split.file_path")) < F.col(
        "split.file_size"
    )
    had_bom = (
        missing_bytes
        & (F.col("split.file_block_start") == 0)
        & ~F.col("split.file_path").rlike(COMPRESSED_FILE_PATTERN)
    )
    joined_df = _join_splits(
        lines, _compute_split_offsets(lines).withColumn("lost_mark", had_bom)
    )
    bom = F.when(F.expr("lost_mark AND read_order = first"), "\ufeff").otherwise("")
    return joined_df.select(
        "split",
        F.expr("read_order + shift").alias("line_no"),
        F.concat(bom, "line_text").alias("line_text"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the physical lines at `path` byte for byte, as 1-based `line_no` and `line_text`. No text is shuffled.

    The input is scanned twice, and both scans must produce the same splits. On a cluster, the default split count
    depends on the cores currently available, so the files are read in a session copy that pins the count.
    """

    def read_with_session(session: SparkSession) -> DataFrame:
        return restore_exact_lines(
            with_read_order(scan_lines(session.read, path))
        ).drop("split")

    Storage(spark).recover(path)
    if is_local(spark) or spark.conf.get(SPLIT_COUNT_SETTING, None):
        return read_with_session(spark)
    session = copy_session(spark)
    session.conf.set(SPLIT_COUNT_SETTING, spark.sparkContext.defaultParallelism)
    # A union belongs to the session of its left input, while the scan keeps the config it was created with.
    return create_literal_df(spark, [], LINE_SCHEMA).union(read_with_session(session))
