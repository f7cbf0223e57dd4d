"""Streaming ingestion of raw lines into the bronze tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reviewmill.plans.bronze import Bronze
from reviewmill.streaming.runtime import start


def start_bronze_stream(
    lines: DataFrame, bronze: Bronze, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch of lines and republishes the tables.

    The table's merge keeps the latest version of each line, so no watermark or streaming state is
    needed: late data is never dropped and never overwrites newer data, and replays are idempotent.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        bronze.load_lines(batch_df)
        bronze.publish()

    return start(
        lines.writeStream.foreachBatch(process_batch),
        f"{bronze.path}/_progress",
        trigger_interval,
    )
