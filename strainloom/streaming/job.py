"""Base classes for streaming jobs that watch an input directory, maintain tables and restart from checkpoints."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from strainloom.sources.catalog import Source, open_catalog
from strainloom.sources.schemas import SCHEMAS
from strainloom.sources.workspace import materialize, scratch_scope

# By default Spark ignores files over a week older than the newest one, which would skip restored backups.
ANY_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A job that reads new files under `inbox/TABLE` and writes its tables and checkpoints under `store`.

    `source` supplies the static tables. A job created with the same `store` resumes from the last checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        inbox: str,
        store: str,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.catalog = open_catalog(spark, source)
        self.inbox = inbox
        self.store = store
        self.files_per_batch = files_per_batch
        self.open_tables()

    @abstractmethod
    def open_tables(self) -> None:
        """Open the stored tables, seeding any that are not yet initialised."""

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's configured stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def reader(self) -> DataStreamReader:
        """Return a stream reader that lists input files recursively."""
        return self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFileAge=ANY_FILE_AGE,
            maxFilesPerTrigger=self.files_per_batch,
        )

    def arrivals(self, table: str) -> DataFrame:
        """Read a table's incoming Parquet files as a stream, using its declared schema."""
        return self.reader().schema(SCHEMAS[table]).parquet(f"{self.inbox}/{table}")

    def start(self, **trigger_kwargs: str | bool) -> list[StreamingQuery]:
        """Start the queries, forwarding any keyword arguments to `DataStreamWriter.trigger`."""
        queries = []
        for name, writer in self.writers().items():
            writer = writer.option(
                "checkpointLocation", f"{self.store}/progress/{name}"
            )
            queries.append(
                (writer.trigger(**trigger_kwargs) if trigger_kwargs else writer).start()
            )
        return queries

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to its tables. After a failure, Spark replays the last batch."""

    output_mode = "append"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""

    @abstractmethod
    def apply(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    def land(self, df: DataFrame) -> DataFrame:
        """Materialize a micro-batch for reuse in the job's own session, where joins use adaptive query execution."""
        return materialize(df, self.spark)

    def writers(self) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_id, batch_df)

        return {
            "batches": self.stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        }
