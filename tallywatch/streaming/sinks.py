"""Helpers to start streaming queries and await their termination.

Every job takes ``every``: the trigger interval of a long-running job, or ``None`` to process the
data available now and stop.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallywatch.functions.times import to_interval_string
from tallywatch.session import cached, interim_scope, setting

Queries = StreamingQuery | Sequence[StreamingQuery]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Its ``commit`` ID is unique to the batch and stable across replays."""

    rows: DataFrame
    number: int
    commit: str
    figures: Mapping[str, object] = field(default_factory=dict)


def start_parquet_sink(
    stream: DataFrame, path: str, checkpoint: str, every: timedelta | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet directory, with exactly-once semantics for Spark readers."""
    return _build_writer(stream, checkpoint, every).format("parquet").start(path)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    every: timedelta | None = None,
    output_mode: str = "append",
    figures: Sequence[Column] = (),
) -> StreamingQuery:
    """Call ``handler`` on each non-empty micro-batch, cached so that it is computed only once.

    ``figures`` are aggregate metrics for the handler, computed in the same pass as the row count.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch_df):
            # Counting also makes stateful operators commit state if the handler skips a replay.
            metrics = (
                batch_df.agg(F.count("*").alias("_rows"), *figures)
                .collect()[0]
                .asDict()
            )
            if not metrics.pop("_rows"):
                return
            # Stateful queries disable adaptive query execution, which the handler's joins need.
            with setting(spark, "spark.sql.adaptive.enabled", "true"), interim_scope(
                spark
            ):
                handler(
                    MicroBatch(batch_df, batch_id, f"{query_id}-{batch_id}", metrics)
                )

    return (
        _build_writer(stream, checkpoint, every)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def await_all(queries: Queries) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


def _build_writer(
    stream: DataFrame, checkpoint: str, every: timedelta | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=to_interval_string(every))
