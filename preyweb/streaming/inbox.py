"""Base class for jobs that stream from an inbox folder, and helpers to replay a table into one."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from preyweb.scratch import resolve_output_folder, create_scratch_folder
from preyweb.session import changed_settings
from preyweb.sources.files import StorePath
from preyweb.sources.schemas import INPUT_SCHEMAS

# Caps the micro-batch size, which also limits the rows one key can send to a state store task.
MAX_BYTES_PER_BATCH = 8 * 2**30


class InboxJob(ABC):
    """Streams files from `inbox` into a table, storing the table and its state in `out_dir`."""

    file_format = "parquet"

    def __init__(self, spark: SparkSession, inbox: str, out_dir: str | None = None):
        self.spark = spark
        self.inbox = inbox
        self.folder = resolve_output_folder(spark, out_dir)

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the stream writers, keyed by a name that is unique within the job."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def start(
        self, state_partitions: int | None = None, **trigger_kwargs
    ) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, passing `trigger_kwargs` to Spark's `trigger`.

        The number of state partitions is fixed permanently on the first start. It defaults to the
        session's number of shuffle partitions, which may be far too high for small batches.
        """
        writers = {
            name: writer.trigger(**trigger_kwargs)
            for name, writer in self.writers().items()
        }
        settings = (
            {"spark.sql.shuffle.partitions": state_partitions}
            if state_partitions
            else {}
        )
        with changed_settings(self.spark, settings):
            return [
                writer.start(checkpointLocation=f"{self.folder}/checkpoints/{name}")
                for name, writer in writers.items()
            ]

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        queries = self.start(state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def arriving(self) -> DataStreamReader:
        return self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=MAX_BYTES_PER_BATCH
        )

    def arriving_records(self) -> DataFrame:
        return (
            self.arriving()
            .schema(INPUT_SCHEMAS["interaction_export"])
            .parquet(self.inbox)
        )


def replay(
    job_class: type[InboxJob], df: DataFrame, n_deliveries: int = 3, **job_kwargs
) -> DataFrame:
    """Replay a static DataFrame through a job in scratch folders and return the final result.

    The job is stopped after each delivery and restarted from its checkpoints for the next.
    """
    inbox = create_scratch_folder(df.sparkSession, "inbox")
    inbox.make_folder()
    job = job_class(df.sparkSession, str(inbox), out_dir=None, **job_kwargs)
    for index, delivery in enumerate(
        split_into_deliveries(df, n_deliveries, job.file_format)
    ):
        delivery.move_to(inbox / f"delivery-{index}")
        job.catch_up(state_partitions=df.sparkSession.sparkContext.defaultParallelism)
    return job.table()


def split_into_deliveries(
    df: DataFrame, n_deliveries: int, file_format: str = "parquet"
) -> list[StorePath]:
    """Randomly split rows into scratch folders to simulate late data and cross-batch duplicates."""
    folder = create_scratch_folder(df.sparkSession, "deliveries")
    assigned = df.withColumn("delivery", floor(rand(seed=0) * n_deliveries))
    assigned.write.partitionBy("delivery").save(str(folder), file_format)
    return [folder / name for name in folder.glob("delivery=*")]
