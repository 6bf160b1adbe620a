"""A checkpointed file stream source, and a helper to replay archived tables through it."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tourlake.schemas import Table
from tourlake.session import apply_defaults
from tourlake.sources.files import Folder
from tourlake.sources.landing import JSON_LINE_OPTIONS

# A large enough sample to split a replay into batches of roughly equal size.
_SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Arrivals:
    """A table's landing folder and the checkpoint location of the single stream that reads it.

    The files are ``parquet``, or ``json`` lines in the landing zone format.
    """

    landing: str
    progress: str
    file_format: str = "parquet"
    max_files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = (
            apply_defaults(spark)
            .readStream.schema(table.schema)
            .option("recursiveFileLookup", True)
        )
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.load(self.landing, self.file_format, **JSON_LINE_OPTIONS)

    def drain(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> list[StreamingQueryProgress]:
        """Call ``process_batch`` with each available micro-batch and its zero-based batch id, then stop.

        An interrupted batch is retried on the next call, so ``process_batch`` must be idempotent. For an
        aggregation, it receives only the rows that the batch updated.
        """
        query = (
            stream.writeStream.option("checkpointLocation", self.progress)
            .outputMode("update")
            .foreachBatch(process_batch)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
            return query.recentProgress
        finally:
            query.stop()


def replay(
    df: DataFrame, order_by: Sequence[str], folder: str, num_batches: int = 3
) -> Iterator[Arrivals]:
    """Replay an archived table into a landing folder in consecutive batches, yielding the source after each.

    ``order_by`` names the table's timestamp and id columns. Every row is delivered unchanged and exactly once.
    """
    timestamp_column, id_column = order_by
    position_expr = f"array(unix_micros({timestamp_column}), {id_column})"
    sample = df.selectExpr(
        f"{position_expr} AS position", f"xxhash64({id_column}) AS draw"
    ).orderBy("draw")
    positions = sorted({tuple(row.position) for row in sample.take(_SAMPLE_ROWS)})
    boundaries = [
        positions[len(positions) * i // num_batches]
        for i in range(1, num_batches)
        if positions
    ]
    batch_expr = " + ".join(
        [
            "0",
            *(
                f"int({position_expr} >= array({micros}L, {row_id}L))"
                for micros, row_id in boundaries
            ),
        ]
    )

    root = Folder(df.sparkSession, folder)
    df.selectExpr("*", f"{batch_expr} AS delivery").write.parquet(
        f"{root.path}/held", partitionBy="delivery"
    )
    source = Arrivals(root.make("landing"), f"{root.path}/progress")
    for batch_no in range(num_batches):
        if root.has(f"held/delivery={batch_no}"):
            root.move(f"held/delivery={batch_no}", f"landing/{batch_no}")
        yield source
