"""Read tables as streams, and apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shedflow import schemas
from shedflow.sources.files import Folder
from shedflow.sources.scratch import scratch_scope, materialize_to_parquet
from shedflow.sources.store import Store


def read_feed(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder of Parquet files, or a single Parquet file, with the declared schema of ``table``."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source skips files more than a week older than the newest file.
    reader = reader.option("maxFileAge", "36500d")
    source = Folder(spark, path)
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only it.
    return reader.parquet(
        f"{source.uri[:-1]}[{source.uri[-1]}]" if source.is_file() else source.uri
    )


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    publish_batch: Callable[[Store, DataFrame], Store],
    interval: str | None = None,
    then: Callable[[Store], object] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of ``stream_df`` to ``publish_batch``, which must publish exactly one version.

    That version records the batch id, so a batch that Spark replays after a restart is skipped.
    The ``then`` callback runs after every batch, including replays. The query triggers every
    ``interval``, such as ``"1 minute"``; without an interval it processes all available data and stops.
    """
    stream_key = f"streams/{name}"
    if store.latest().progress(stream_key) is not None and not Folder(
        store.spark, store.location
    ).has(stream_key):
        raise RuntimeError(
            f"{store.location} has batches of this stream, but {stream_key} no longer says which files"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = store.latest()
        last_batch_id = snapshot.progress(stream_key)
        if last_batch_id is None or batch_id > last_batch_id:
            with scratch_scope(store.spark):
                snapshot = publish_batch(
                    snapshot.with_progress(stream_key, batch_id),
                    materialize_to_parquet(batch_df, store.spark),
                )
        if then:
            then(snapshot)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.location}/{stream_key}"
    )
    return writer.trigger(**trigger).start()
