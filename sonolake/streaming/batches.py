"""Helpers for processing a stream in idempotent micro-batches and replaying a recorded table as a stream."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sonolake.scratch import ScratchDir
from sonolake.session import configure


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int, ScratchDir], None],
    checkpoint: str,
    every: str | None = None,
    preprocess: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, batch_id, scratch)`` on each micro-batch, after the optional ``preprocess``.

    Spark retries the same batch after a failure, so ``process_batch`` must be idempotent. The batch is
    materialized first, so it can be read multiple times. If ``every`` is a trigger interval such as
    ``"1 minute"``, the query keeps running; otherwise it stops after processing all available data.
    """
    spark = configure(stream_df.sparkSession)

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDir(spark) as scratch:
            process_batch(
                scratch.keep(preprocess(batch_df) if preprocess else batch_df),
                batch_id,
                scratch,
            )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def replay(
    source_df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    scratch: ScratchDir,
    n_batches: int = 3,
) -> None:
    """Replay a table through a streaming job in similarly sized batches, ordered by the ``arrival_col`` timestamp.

    The query is restarted for each batch and processes all available data, so it resumes from its checkpoint as
    a scheduled job would.
    """
    input_dir = scratch.new_path("inbox")
    arrival_micros = F.unix_micros(arrival_col)
    probabilities = [i / n_batches for i in range(1, n_batches)]
    boundaries = sorted(
        set(
            source_df.select(arrival_micros.alias("micros")).approxQuantile(
                "micros", probabilities, 0.01
            )
        )
    )
    for lower, upper in pairwise([None, *boundaries, None]):
        batch_df = (
            source_df
            if lower is None
            else source_df.filter(
                F.col(arrival_col) > F.timestamp_micros(F.lit(int(lower)))
            )
        )
        if upper is not None:
            batch_df = batch_df.filter(
                F.col(arrival_col) <= F.timestamp_micros(F.lit(int(upper)))
            )
        batch_df.write.mode("append").parquet(input_dir)
        start_query(
            source_df.sparkSession.readStream.schema(source_df.schema).parquet(
                input_dir
            )
        ).awaitTermination()
