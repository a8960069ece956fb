"""Streaming query runner that publishes each micro-batch as exactly one release."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from nextpick.runtime import (
    materialize,
    empty_dataframe,
    scratch_scope,
    session_settings,
)
from nextpick.settings import StreamSettings
from nextpick.sources.store import Release, Store

# Late events are never dropped, so no watermark bounds the state and it must be able to spill.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_stream(
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[DataFrame, Release], object],
    stream_settings: StreamSettings,
) -> None:
    """Call ``apply_batch`` with each micro-batch's new or updated rows and the target release.

    Batch n is published as release n + 1, reserving release 0 for job setup. Writes are idempotent:
    a batch replayed after a restart is skipped if its release is already published.
    """
    spark = store.spark

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # A replayed batch must still be computed to commit its state. Reading it back in the
            # job's own session restores adaptive query execution, which streaming disables.
            materialized_df = materialize(batch_df, spark)
            latest = store.latest()
            if latest is None or latest.number <= batch_id:
                with store.publish(batch_id + 1) as release:
                    apply_batch(materialized_df, release)

    trigger = (
        {"availableNow": True}
        if stream_settings.interval is None
        else {"processingTime": stream_settings.interval}
    )
    query = _start(
        spark,
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(publish_batch),
        stream_settings,
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    latest = store.latest()
    if latest is None or latest.number == 0:
        # No input files yet. Publish empty tables so readers don't fail on missing ones.
        with store.publish(0) as release:
            apply_batch(empty_dataframe(spark, stream.schema), release)


def _start(
    spark: SparkSession, writer: DataStreamWriter, stream_settings: StreamSettings
) -> StreamingQuery:
    """Start the query with temporary state store settings, which it copies at startup."""
    partitions_key = "spark.sql.shuffle.partitions"
    defaults = STATE_DEFAULTS | {partitions_key: str(stream_settings.table_parts)}
    spark_conf = {
        name: spark.conf.get(name, default) for name, default in defaults.items()
    }
    spark_conf[partitions_key] = (
        stream_settings.state_partitions or spark_conf[partitions_key]
    )
    with session_settings(spark, spark_conf):
        return writer.start()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. The timestamp is fixed per batch and stable across replays.
    """
    flagged_df = (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"))
    )
    return flagged_df.filter("is_first").drop("is_first")
