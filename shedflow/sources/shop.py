"""Access to the four related tables that make up a live or staged shop."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from shedflow import schemas
from shedflow.sources.store import Store
from shedflow.vocabulary import Conventions

SHOP_TABLES = ("posts", "postmeta", "order_items", "order_itemmeta")


class Shop:
    """Posts, order items and their key-value metadata. ``reader`` loads each table by name on first access."""

    def __init__(
        self,
        reader: Callable[[str], DataFrame],
        conventions: Conventions = Conventions(),
        bucket_reader: Callable[..., DataFrame | None] = lambda *_: None,
    ):
        self._read = cache(reader)
        self._read_buckets = bucket_reader
        self.conventions = conventions

    @classmethod
    def of(
        cls, conventions: Conventions = Conventions(), **tables: DataFrame
    ) -> "Shop":
        """Create a shop from DataFrames keyed by the names in ``SHOP_TABLES``."""
        return cls(tables.__getitem__, conventions)

    def by_owner(self, name: str, *meta_keys: str) -> DataFrame:
        """Return a table's owner rows, or the meta rows needed to look up ``meta_keys``, using buckets if available."""
        bucketed_df = self._read_buckets(name, *meta_keys)
        return self._read(name) if bucketed_df is None else bucketed_df

    def tables(self) -> dict[str, DataFrame]:
        """Return all four tables, keyed by the names in ``SHOP_TABLES``."""
        return {name: self._read(name) for name in SHOP_TABLES}

    @property
    def posts(self) -> DataFrame:
        return self._read("posts")

    @property
    def postmeta(self) -> DataFrame:
        return self._read("postmeta")

    @property
    def items(self) -> DataFrame:
        return self._read("order_items")

    @property
    def itemmeta(self) -> DataFrame:
        return self._read("order_itemmeta")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table from the latest version of a store."""
    return Store.open(spark, location).table(name)


def read_shop(spark: SparkSession, location: str) -> Shop:
    """Read the live shop tables from the latest version of a store."""
    return live_shop(Store.open(spark, location))


def live_shop(store: Store, conventions: Conventions = Conventions()) -> Shop:
    """Return a shop backed by the store's four live tables."""
    return Shop(store.table, conventions, store.by_owner)


def staged_shop(store: Store) -> Shop:
    """Return the staged extract of another shop. Both of its meta tables are stored in ``staged_meta``."""

    def read_meta(entity: str, owner_column: str) -> DataFrame:
        meta_df = store.table("staged_meta").where(f"entity = '{entity}'")
        return meta_df.selectExpr(
            "meta_id", f"owner_id AS {owner_column}", "meta_key", "meta_value"
        )

    readers = {
        "posts": lambda: store.table("staged_posts"),
        "postmeta": lambda: read_meta("post", "post_id"),
        "order_items": lambda: store.table("staged_items"),
        "order_itemmeta": lambda: read_meta("item", "order_item_id"),
    }
    return Shop(lambda name: readers[name]())


def id_map(store: Store) -> DataFrame:
    """Return the id mappings from previous syncs, or an empty DataFrame if the store has never been synced."""
    if store.has("id_map"):
        return store.table("id_map")
    return store.spark.range(0).selectExpr(
        [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in schemas.ID_MAP.items()
        ]
    )
