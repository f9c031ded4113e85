"""Queries on SQL dumps."""

from pyspark.sql import DataFrame, SparkSession

from shedflow.jobs.dumps import (
    read_delivery_log,
    export_dump,
    load_dumps,
    migrate_deliveries,
)
from shedflow.operators import deliveries
from shedflow.plans.trial import open_scratch_store
from shedflow.sources.dumps import dump_files, parse_dump_rows
from shedflow.sources.scratch import scratch_path
from shedflow.sources.shop import read_table
from shedflow.sources.store import Store
from shedflow.sources.uploads import read_upload_folder


def dump_file_routing(spark: SparkSession, path: str) -> DataFrame:
    """Return each dump file's table role or file name error, and its position in the load order."""
    return deliveries.assign_load_order(dump_files(read_table(spark, path, "uploads")))


def dump_load(spark: SparkSession, path: str) -> DataFrame:
    """Load all dump files into staging tables and return the first row loaded for each key."""
    store = open_scratch_store(spark, path)
    return deliveries.union_staging_tables(
        load_dumps(store, store.table("uploads")).table
    )


def dump_delivery_check(spark: SparkSession, path: str) -> DataFrame:
    """Validate each delivery for migration and report the reason for any rejection."""
    files = dump_files(read_table(spark, path, "uploads"))
    return deliveries.validate_deliveries(
        files, deliveries.bad_statements(parse_dump_rows(files))
    )


def dump_migration(spark: SparkSession, path: str) -> DataFrame:
    """Migrate all deliveries in order and return the size of the store after each."""
    store = open_scratch_store(spark, path)
    return read_delivery_log(migrate_deliveries(store, store.table("uploads"))).drop(
        "reason"
    )


def dump_export(spark: SparkSession, path: str) -> DataFrame:
    """Export the orders as a delivery of dump files, then read the files back and return the deduplicated rows."""
    output_dir = scratch_path(spark, "delivery")
    export_dump(Store.open(spark, path), output_dir)
    files = dump_files(read_upload_folder(spark, output_dir, "dump", delivery_no=1))
    return deliveries.deduplicate_rows(parse_dump_rows(files)).select(
        "file_role", "row_id", "cells", "copies"
    )
