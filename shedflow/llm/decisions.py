"""Join decisions computed on compact keys back to the full-width source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import materialize_to_parquet

# About 100 MB as a hash table, for rows of a few ids and hashes.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize and count fixed-width rows, and add a broadcast hint if they fit. Larger inputs are shuffled.

    If each shuffle partition is small enough for a hash table, hint a shuffle hash join to avoid sorting the wide side.
    """
    materialized = materialize_to_parquet(keys)
    n_rows = materialized.count()
    n_partitions = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n_rows <= MAX_BROADCAST_ROWS:
        return F.broadcast(materialized)
    return (
        materialized.hint("shuffle_hash")
        if n_rows <= MAX_BROADCAST_ROWS * n_partitions
        else materialized
    )


def resample_rows(rows: DataFrame, key: Column, target_counts: DataFrame) -> DataFrame:
    """Drop or replicate rows according to ``target_counts (key, found, wanted)``, preserving all columns.

    A key with ``found`` input rows produces ``wanted`` output rows. Rows with unlisted keys pass through unchanged.
    """
    changes = broadcast_if_small(
        target_counts.where("found != wanted").select("key", "found", "wanted")
    )
    keyed = rows.select(F.struct("*").alias("row"), key.alias("key"))
    with_counts = lookup_join(keyed, changes, "key", "left").selectExpr(
        "row", "coalesce(wanted DIV found, 1) AS times"
    )
    # Rows that share a key are interchangeable, so fill the remainder with copies of an arbitrary one.
    remainder_keys = changes.where("wanted % found > 0")
    if not remainder_keys.isEmpty():
        remainder_rows = lookup_join(keyed, remainder_keys, "key").dropDuplicates(
            ["key"]
        )
        with_counts = with_counts.union(
            remainder_rows.selectExpr("row", "wanted % found AS times")
        )
    return (
        with_counts.where("times > 0")
        .selectExpr("row", "explode(sequence(1, times))")
        .select("row.*")
    )
