"""A streaming source over a Parquet landing directory, and helpers for processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.sources import files
from farelake.sources.schemas import Schema, to_ddl
from farelake.sources.tables import Table


class TableNotEmptyError(ValueError):
    """The sink table of a new stream already contains data."""


@dataclass(frozen=True)
class Inbox:
    """A source that reads each file once, tracked by name. Files must appear atomically and be immutable."""

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = None

    def read(self, schema: Schema) -> DataFrame:
        """Return a streaming DataFrame. The schema may include partition columns from ``name=value`` directories."""
        options = (
            {"maxFilesPerTrigger": self.max_files_per_batch}
            if self.max_files_per_batch
            else {}
        )
        # With the default maxFileAge, Spark would skip files copied in with a modification time over a week old.
        return (
            self.spark.readStream.schema(to_ddl(schema))
            .options(maxFileAge="36500d", **options)
            .parquet(self.path)
        )


def init_sink_tables(checkpoint_path: str, *tables: Table) -> None:
    """Create a stream's sink tables. The stream must be their only writer.

    A stream with no checkpoint requires empty tables, because it has no record of existing rows and would mask or
    overwrite them.
    """
    for table in tables:
        if (
            not files.exists(table.spark, f"{checkpoint_path}/offsets")
            and table.has_files()
        ):
            raise TableNotEmptyError(
                f"{table.path} holds rows that did not come from the stream at {checkpoint_path}."
            )
        table.create()


def process_available_batches(
    stream: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` with each available micro-batch and its ID, blocking until all are processed.

    After an interruption, the last batch is replayed with the same ID and rows, so the callback must be idempotent.
    """
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    writer.trigger(availableNow=True).start().awaitTermination()
