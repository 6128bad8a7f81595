"""Parquet file streams, and backfills that replay stored tables through them.

Every streaming job here returns an unstarted ``DataStreamWriter``. The caller chooses the
trigger: a processing time for a service, or :func:`run_available_now` for a scheduled run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import epoch, seconds_between
from tillhouse.runtime import create_workspace
from tillhouse.sources.storage import Storage
from tillhouse.sources.tables import PARQUET_CODEC

BATCH_BYTES = 64 << 30


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory or its subdirectories.

    A backlog is processed in micro-batches of about ``batch_bytes``, oldest files first.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(input_dir)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process everything that has arrived since the last run, then stop.

    Batch ids come from the checkpoint, and the job's tables record which ones they have
    committed. To reprocess from scratch, reset both the checkpoint and its tables.
    """
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    df: DataFrame,
    job: Callable[..., DataStreamWriter],
    *job_args: object,
    num_batches: int = 3,
) -> None:
    """Backfill ``job(stream, *job_args)`` with stored rows, in order of ``received_at``.

    Rows are split into equal-width time buckets. The stream stops after each bucket and resumes
    from its checkpoint for the next, as it would under a scheduler.
    """
    spark = df.sparkSession
    workspace = create_workspace(spark, "replay")
    storage = Storage(spark, workspace)
    staging_dir = f"{workspace}/waiting"
    input_dir = f"{workspace}/inbox"

    arrival_seconds = seconds_between(epoch(), F.col("received_at"))
    lower_bound, upper_bound = df.agg(
        F.min(arrival_seconds), F.max(arrival_seconds) + 1
    ).first()
    time_bucket = F.width_bucket(
        arrival_seconds, F.lit(lower_bound), F.lit(upper_bound), num_batches
    )
    if lower_bound is None:
        df.write.parquet(f"{staging_dir}/span=1")
    else:
        bucketed_df = df.withColumn("span", time_bucket)
        bucketed_df.write.parquet(
            staging_dir, partitionBy="span", compression=PARQUET_CODEC
        )

    storage.make_folder(input_dir)
    # Files within a bucket are not ordered by arrival time, so each bucket must be one micro-batch.
    writer = job(read_feed(spark, input_dir, df.schema, batch_bytes=None), *job_args)
    for bucket_id in range(1, num_batches + 1):
        if storage.exists(f"{staging_dir}/span={bucket_id}"):
            storage.move(f"{staging_dir}/span={bucket_id}", f"{input_dir}/{bucket_id}")
            run_available_now(writer, f"{workspace}/checkpoint")
