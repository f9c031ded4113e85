"""Bucketed layout for read-heavy stores: posts and items are co-bucketed with their meta rows by owner id.

This lets Spark look up meta values and join them to their post or item without shuffling payloads. Each bucket is
read by a single task, so only the first row per owner and lookup key is bucketed. That limits skew to a few rows per
owner, however many meta rows it has. All other rows are stored alongside the buckets, range-partitioned as usual.
"""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shedflow import schemas
from shedflow.functions.sql import literal, is_in
from shedflow.sources.layout import SORT_KEYS, get_max_rows_per_file, write_part
from shedflow.vocabulary import CALCULATOR_KEY, FORM_KEY, PANEL_KEY

LOOKUP_KEYS = {
    "postmeta": (
        "_customer_user",
        "_billing_first_name",
        "_billing_last_name",
        "_billing_email",
        "_order_total",
    ),
    "order_itemmeta": (
        PANEL_KEY,
        CALCULATOR_KEY,
        FORM_KEY,
        "_product_id",
        "_qty",
        "_line_total",
    ),
}


def write_buckets(name: str, rows: DataFrame, folder: str, count: int) -> list[str]:
    """Write one of a shop's four tables into ``count`` buckets and return the paths of its parts."""
    bucket_column = SORT_KEYS[name][0]
    path = f"{folder}/buckets-{count}"
    bucketed_rows = rows
    is_lookup_key = f"{is_in('meta_key', LOOKUP_KEYS.get(name, ()))} IS TRUE"
    if name in LOOKUP_KEYS:
        first_row_aggs = expr("min(meta_id) AS meta_id"), expr(
            "min_by(meta_value, meta_id) AS meta_value"
        )
        bucketed_rows = (
            rows.where(is_lookup_key)
            .groupBy(bucket_column, "meta_key")
            .agg(*first_row_aggs)
            .select(*rows.columns)
        )
    writer = (
        bucketed_rows.repartition(count, bucket_column)
        .write.bucketBy(count, bucket_column)
        .sortBy(bucket_column)
    )
    writer.saveAsTable(
        _catalog_table_name(path),
        "parquet",
        path=path,
        maxRecordsPerFile=get_max_rows_per_file(rows.sparkSession),
    )
    if name not in LOOKUP_KEYS:
        return [path]
    duplicate_key_rows = rows.where(is_lookup_key).join(
        rows.sparkSession.table(_catalog_table_name(path)), "meta_id", "left_anti"
    )
    unbucketed_rows = (
        rows.where(f"NOT ({is_lookup_key})")
        .union(duplicate_key_rows)
        .repartitionByRange(*SORT_KEYS[name])
    )
    return [path, write_part(name, unbucketed_rows, f"{folder}/others").path]


def read_buckets(
    spark: SparkSession, name: str, part_paths: list[str]
) -> DataFrame | None:
    """Return a table's bucketed rows, or None if its parts do not match the layout from ``write_buckets``.

    Spark only reads bucketing metadata from its catalog, so the directory is registered as an external table.
    """
    path_match = re.fullmatch(r"(.*)/buckets-(\d+)", part_paths[0])
    if not path_match or set(part_paths[1:]) - {f"{path_match[1]}/others"}:
        return None
    bucket_column = SORT_KEYS[name][0]
    table = _catalog_table_name(part_paths[0])
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} ({schemas.to_ddl(schemas.TABLE_SCHEMAS[name])}) USING parquet
            CLUSTERED BY ({bucket_column}) SORTED BY ({bucket_column}) INTO {path_match[2]} BUCKETS LOCATION {literal(part_paths[0])}"""
    )
    return spark.table(table)


def _catalog_table_name(path: str) -> str:
    return f"shedflow_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
