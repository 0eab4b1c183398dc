"""Streaming sinks that write to stored tables with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.sources.stored_tables import KeyedTable
from feedlens.workspace import scratch_path

# Writes a micro-batch under its batch ID and returns the result rows that changed.
BatchHandler = Callable[[DataFrame, int], DataFrame]


def make_sum_reducer(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a table reducer that groups by ``keys`` and outputs them, then the other columns' sums."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in df.drop(*keys).columns]
        return df.groupBy(*keys).agg(*sum_exprs)

    return sum_by_key


class UpsertTable:
    """A stored table with upsert semantics: each key keeps the row from its latest batch.

    Any session can read the table while the stream is running. The writer passes ``template_df``
    to supply the schema, so the table is readable even before the first batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        template_df: DataFrame | None = None,
    ):
        self._keys = list(keys)
        schema = None if template_df is None else self._stamped(template_df, 0).schema
        self._table = KeyedTable(spark, path, schema, self._newest)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop("batch_id")

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch and return it as read from storage to avoid recomputation."""
        return self._table.apply_batch(self._stamped(df, batch_id), batch_id).drop(
            "batch_id"
        )

    def groups_touched_by(self, changes: DataFrame, group_col: str) -> DataFrame:
        """Return all current rows whose value in the key column ``group_col`` appears in ``changes``.

        A min/max range filter lets the scan skip the files of old time windows.
        """
        bounds = changes.agg(
            F.min(group_col).alias("low"), F.max(group_col).alias("high")
        )
        low, high = bounds.toArrow().to_pylist()[0].values()
        in_range_df = self.read().filter(F.col(group_col).between(low, high))
        return in_range_df.join(
            changes.select(group_col).distinct(), group_col, "left_semi"
        )

    @staticmethod
    def _stamped(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = df.drop(*self._keys).columns
        latest_exprs = [F.max_by(name, "batch_id").alias(name) for name in value_cols]
        return df.groupBy(*self._keys).agg(*latest_exprs).select(*df.columns)


@dataclass(frozen=True)
class Destination:
    """Output and checkpoint locations of a streaming query. Reusing both resumes the query.

    With a trigger ``interval`` such as "5 seconds", the query runs until stopped. Otherwise it
    processes the available data and terminates. Each batch prints up to ``preview_rows`` changed rows.
    """

    output: str
    checkpoint: str
    interval: str | None = None
    preview_rows: int = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Destination":
        """Create a destination in the shared scratch directory for one run over the available data."""
        base_dir = scratch_path(spark, "stream")
        return cls(f"{base_dir}/output", f"{base_dir}/checkpoint")

    def table(
        self, name: str, template_df: DataFrame, keys: Sequence[str]
    ) -> UpsertTable:
        """Return the table ``name`` in the output directory, with the schema of ``template_df``."""
        return UpsertTable(
            template_df.sparkSession, f"{self.output}/{name}", keys, template_df
        )

    def start(self, stream: DataFrame, batch_handler: BatchHandler) -> StreamingQuery:
        """Start the query, passing each batch's new and updated rows and its ID to ``batch_handler``."""

        def process_and_preview(batch_df: DataFrame, batch_id: int) -> None:
            changes = batch_handler(batch_df, batch_id)
            if self.preview_rows:
                changes.show(self.preview_rows, truncate=False)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").foreachBatch(
            process_and_preview
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class StreamingResult:
    """A started streaming query. ``current()`` reads its result as of the last completed batch."""

    query: StreamingQuery
    current: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate and return its result."""
        self.query.awaitTermination()
        return self.current()


def start_upsert(
    aggregates: DataFrame, keys: Sequence[str], destination: Destination
) -> StreamingResult:
    """Upsert the changed rows of a streaming aggregation into the ``result`` table."""
    table = destination.table("result", aggregates, keys)
    return StreamingResult(destination.start(aggregates, table.upsert), table.read)


def start_upsert_with_summary(
    aggregates: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    summary_keys: Sequence[str],
    destination: Destination,
) -> StreamingResult:
    """Upsert an aggregation into the ``detail`` table and its summary into the ``result`` table.

    A stream cannot rank or re-aggregate without a watermark that drops late rows, so ``summarize``
    runs as a batch job over the changed groups after each micro-batch. Both ``keys`` and
    ``summary_keys`` must start with the grouping column.
    """
    detail = destination.table("detail", aggregates, keys)
    summary = destination.table("result", summarize(detail.read()), summary_keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        changes = detail.upsert(batch_df, batch_id)
        return summary.upsert(
            summarize(detail.groups_touched_by(changes, keys[0])), batch_id
        )

    return StreamingResult(destination.start(aggregates, process_batch), summary.read)
