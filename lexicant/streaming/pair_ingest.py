"""Continuous ingestion of pair deliveries into the current pair table.

Deliveries arrive as Parquet files in a landing folder.  Each micro-batch is
written to its own partition of the current table, in which the latest arrival per
``pair_row`` wins.  The stream's checkpoint records which files each batch
holds; a batch replayed after a failure rewrites its partition from the
same files, so a restart neither loses nor repeats a delivery.  Late
deliveries are merged like any other: nothing is dropped by a watermark,
because "latest arrival wins" needs no event-time window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexicant.operators.upsert import DELIVERY_SCHEMA, current_table, merge_delivery

__all__ = ["DELIVERY_SCHEMA", "current_table", "start_pair_ingest"]


def start_pair_ingest(spark: SparkSession, landing: str, target: str, checkpoint: str,
                      max_files_per_trigger: int = 4, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the ingestion stream from ``landing`` into ``target``.

    With ``available_now`` the stream processes what has landed, in
    batches of at most ``max_files_per_trigger`` files, and stops; started
    again with the same checkpoint it continues with newly landed files.
    """
    stream = (spark.readStream.schema(DELIVERY_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_delivery(target, batch, batch_id)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
