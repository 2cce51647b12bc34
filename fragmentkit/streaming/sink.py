"""Exactly-once `foreachBatch` sink for writing streams to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fragmentkit.errors import IntegrityError
from fragmentkit.plans.scratch import cached, scratch_scope
from fragmentkit.plans.sizing import default_parallelism
from fragmentkit.session import is_local, overridden
from fragmentkit.sources.locations import Location
from fragmentkit.sources.warehouse import Warehouse

# Use RocksDB so that state can exceed memory. Changelog checkpointing writes only each micro-batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Lower bound on state partitions, because a cluster that is still starting reports only some of its cores.
MIN_CLUSTER_PARTITIONS = 200

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes each micro-batch to the warehouse through `process_batch`.

    A batch's changes are committed atomically with its batch ID. Spark replays the last batch on restart, and
    the ID shows whether it was already committed. The checkpoint is stored inside the warehouse, because the
    two are only valid together.

    Without `interval`, the query processes the available data and stops. With a trigger interval such as "1 minute",
    it keeps running. The state store uses `spark.sql.shuffle.partitions` partitions if set, and otherwise one per
    core, with at least `MIN_CLUSTER_PARTITIONS` on a cluster. The partition count cannot change after the first
    start, so allow for growth.
    """
    spark = warehouse.spark
    job = f"stream:{name}"
    checkpoint = f"{warehouse.path}/_streams/{name}"
    committed_id = warehouse.progress(job)
    if committed_id is not None and not Location(spark, checkpoint).has(
        f"offsets/{committed_id}"
    ):
        raise IntegrityError(
            f"{checkpoint} lacks batch {committed_id}, which is published; going on would double rows"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == warehouse.progress(job):
            # The batch is already committed, but must still be consumed to rebuild the query's state.
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df), scratch_scope(spark), warehouse.transaction():
            process_batch(batch_df)
            warehouse.record_progress(job, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    num_partitions = (
        default_parallelism(spark)
        if is_local(spark)
        else max(default_parallelism(spark), MIN_CLUSTER_PARTITIONS)
    )
    with overridden(
        spark,
        {
            **STATE_SETTINGS,
            _SHUFFLE_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or str(num_partitions),
        },
    ):
        return writer.start(checkpointLocation=checkpoint)
