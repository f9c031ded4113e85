"""Versioned Parquet table storage with atomic commits.

An unversioned store is a folder of ``<table>.parquet``. Publishing never modifies existing files: it writes
the changed data to a new subfolder, then writes a single manifest, ``versions/<n>.json``, listing the parts
of every table. Readers use the latest manifest, so a job that fails midway has no visible effect.
See ``layout`` for the physical layout of rows within the parts.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from functools import partial, reduce
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shedflow import schemas
from shedflow.sources import buckets, layout
from shedflow.sources.files import Folder
from shedflow.sources.scratch import materialize_to_parquet

# The data to write to a table, or a callable that computes it concurrently with the other table writes.
type Deferred[T] = T | Callable[[], T]
type Tables = Mapping[str, Deferred[DataFrame]]


@dataclass(frozen=True)
class RowChanges:
    """Row-level changes: delete rows that satisfy ``within`` and match a key in ``removed``, and insert ``added``.

    The scan for deleted rows uses the ``within`` predicate to prune row groups. ``added`` receives the table's
    maximum id and runs concurrently with that scan, since assigning new ids triggers its own Spark jobs. ``near``
    holds the key ranges of the first column of ``removed``, used to filter out other ids before any shuffle.
    """

    removed: DataFrame
    added: Callable[[int], DataFrame]
    within: str = "true"
    near: layout.KeyRanges | None = None

    def among(self, df: DataFrame, join_type: str) -> DataFrame:
        """Return the rows to delete (``left_semi``) or to retain (``left_anti``)."""
        if join_type == "left_semi" and self.near and self.near.fit_bitmap():
            first_key, *other_keys = self.removed.columns
            df = self.near.matching(
                df.where(self.within), self.removed.select(first_key)
            )
            if not other_keys:
                return df
        join_condition = " AND ".join(
            f"{key} = _removed_{key}" for key in self.removed.columns
        )
        delete_keys = self.removed.toDF(
            *(f"_removed_{key}" for key in self.removed.columns)
        )
        return df.join(
            delete_keys, expr(f"{join_condition} AND ({self.within})"), join_type
        )


@dataclass(frozen=True)
class Manifest:
    """Metadata for one store version. Unlisted tables are read from the unversioned folder ``origin``."""

    origin: str
    source: str
    version: int = 0
    branched_at: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    marks: dict[str, layout.Marks | None] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    note: dict = field(default_factory=dict)


class Store:
    """An immutable snapshot of a set of tables at one version."""

    def __init__(self, spark: SparkSession, location: str, manifest: Manifest):
        self.spark = spark
        self.location = location
        self.manifest = manifest
        self._marks = dict(manifest.marks)

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, output: str | None = None
    ) -> "Store":
        """Open the latest version at ``location``.

        If ``output`` is given, new versions are published there and ``location`` is read-only. If
        ``output`` already has a version, the store continues from it, so an interrupted job can resume.
        """
        source = Folder(spark, location)
        target = Folder(spark, output) if output else source
        manifest = _read_latest_manifest(target)
        if manifest and source.uri not in (target.uri, manifest.source):
            raise ValueError(
                f"{target.uri} continues {manifest.source}, not {source.uri}"
            )
        if not manifest and output and (base := _read_latest_manifest(source)):
            manifest = dataclasses.replace(
                base, source=source.uri, branched_at=base.version
            )
        return cls(spark, target.uri, manifest or Manifest(source.uri, source.uri))

    def latest(self) -> "Store":
        """Return a snapshot of this store at its latest published version."""
        return Store(
            self.spark,
            self.location,
            _read_latest_manifest(Folder(self.spark, self.location)) or self.manifest,
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists in the manifest or in the unversioned folder."""
        return name in self.manifest.parts or Folder(
            self.spark, self.manifest.origin
        ).has(f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """Read a table with its published schema, falling back to its declared schema."""
        return self._read(name, self._parts(name))

    def by_owner(self, name: str, *meta_keys: str) -> DataFrame | None:
        """Read a table's ``buckets``, or return None if it has none or they do not cover all the given meta keys."""
        covers_keys = set(meta_keys) <= set(buckets.LOOKUP_KEYS.get(name, ()))
        return (
            buckets.read_buckets(self.spark, name, self._parts(name))
            if covers_keys
            else None
        )

    def marks(self, *names: str) -> dict[str, layout.Marks]:
        """Return the tables' high-water marks. Only tables without recorded marks are scanned, in a single job."""
        self._marks |= layout.compute_high_water_marks(
            {name: self.table(name) for name in names if not self._marks.get(name)}
        )
        return {name: self._marks[name] for name in names}

    def highest_id(self, name: str) -> int:
        """Return the table's id high-water mark, at least 0. All higher ids are unused."""
        return (
            max(self.marks(name)[name]["id"] or 0, 0)
            if "id" in layout.HIGH_WATER_MARK_EXPRS.get(name, ())
            else 0
        )

    def fingerprint(self, *names: str) -> int:
        """Hash the tables' file metadata to detect changes without opening any files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load([part for name in names for part in self._parts(name)])
        return listing.selectExpr(
            "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
        ).first()[0]

    def growth(self, name: str, earlier: "Store") -> DataFrame:
        """Return the rows of files added (``sign`` 1) and files removed (``sign`` -1) since ``earlier``."""
        current = _get_input_files(self.table(name))
        previous = _get_input_files(earlier.table(name)) if earlier.has(name) else set()
        added = self._read(name, sorted(current - previous))
        removed = self._read(name, sorted(previous - current))
        return added.selectExpr("*", "1 AS sign").union(removed.selectExpr("*", "-1"))

    def progress(self, name: str) -> int | None:
        """Return a progress counter committed atomically with the tables, such as the last delivery applied."""
        return self.manifest.progress.get(name)

    def with_progress(self, name: str, value: int) -> "Store":
        """Return a copy of this store with a progress counter staged for the next commit."""
        return self._changed(progress=self.manifest.progress | {name: value})

    def write(
        self,
        replace: Tables | None = None,
        *,
        append: Tables | None = None,
        change: Mapping[str, Deferred[RowChanges]] | None = None,
        partition_by: Sequence[str] = (),
    ) -> "Store":
        """Stage table writes for the next version. Until committed, they are visible only to the returned store.

        ``append`` writes only the new rows. ``change`` rewrites only the files that contain deleted rows.
        """
        folder = self._new_folder()

        def write_table(name: str, data: Deferred[DataFrame | RowChanges]) -> dict:
            data = data() if callable(data) else data
            path = f"{folder}/{name}.parquet"
            if isinstance(data, RowChanges):
                return self._write_changes(name, data, path)
            part = layout.write_part(name, data, path, partition_by)
            if name in (append or {}) and self.has(name):
                return _entry(data, part, self._parts(name), self._marks.get(name))
            return _entry(data, part, kept=[], marks={})

        tables = {**(replace or {}), **(append or {}), **(change or {})}
        entries = dict(
            zip(
                tables,
                run_concurrently(
                    self.spark,
                    *(partial(write_table, *table) for table in tables.items()),
                ),
            )
        )
        return self._changed(
            **{
                attr: getattr(self.manifest, attr)
                | {name: entry[attr] for name, entry in entries.items()}
                for attr in ("parts", "schemas", "marks")
            }
        )

    def write_buckets(self, names: Sequence[str], num_buckets: int) -> "Store":
        """Rewrite a shop's tables into ``buckets``, which stay valid until the table's next insert or delete."""
        folder = self._new_folder()
        tables = [
            (name, self.table(name), f"{folder}/{name}.parquet", num_buckets)
            for name in names
        ]
        parts = run_concurrently(
            self.spark, *(partial(buckets.write_buckets, *table) for table in tables)
        )
        marks = self.manifest.marks | self.marks(*names)
        return self._changed(
            parts=self.manifest.parts | dict(zip(names, parts)), marks=marks
        )

    def commit(self, **note) -> "Store":
        """Commit the staged writes as the next version. Fail if a concurrent writer already created that version."""
        committed = self._changed(version=self.manifest.version + 1, note=note)
        text = json.dumps(
            dataclasses.asdict(committed.manifest),
            default=lambda timestamp: timestamp.isoformat(),
        )
        Folder(self.spark, self.location).create_text(
            f"versions/{committed.manifest.version:08d}.json", text
        )
        return committed

    def publish(self, replace: Tables | None = None, **write_options) -> "Store":
        """``write`` and ``commit`` in one step."""
        return self.write(replace, **write_options).commit()

    def notes(self, note_schema: str) -> DataFrame:
        """Read all commit notes with the given DDL schema, including those inherited from the source store."""
        last_versions = {
            self.manifest.source: self.manifest.branched_at,
            self.location: self.manifest.version,
        }
        return reduce(
            DataFrame.union,
            (self._notes(*history, note_schema) for history in last_versions.items()),
        )

    def _notes(self, location: str, last_version: int, note_schema: str) -> DataFrame:
        manifest_paths = (
            [f"{location}/versions"]
            if Folder(self.spark, location).has("versions")
            else []
        )
        versions = self.spark.read.schema(
            f"version int, note struct<{note_schema}>"
        ).json(manifest_paths)
        return versions.where(f"version <= {last_version}").select("note.*")

    def _new_folder(self) -> str:
        return (
            f"{self.location}/v{self.manifest.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        )

    def _changed(self, **changes) -> "Store":
        return Store(
            self.spark, self.location, dataclasses.replace(self.manifest, **changes)
        )

    def _parts(self, name: str) -> list[str]:
        return self.manifest.parts.get(name) or [
            f"{self.manifest.origin}/{name}.parquet"
        ]

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        schema_json = self.manifest.schemas.get(name)
        if not schema_json and name not in schemas.TABLE_SCHEMAS:
            raise LookupError(f"no table {name} has been published at {self.location}")
        schema = (
            StructType.fromJson(schema_json)
            if schema_json
            else schemas.to_ddl(schemas.TABLE_SCHEMAS[name])
        )
        return self.spark.read.schema(schema).parquet(*paths)

    def _write_changes(self, name: str, changes: RowChanges, path: str) -> dict:
        """Rewrite the files that contain deleted rows (copy-on-write), and write the inserted rows concurrently."""
        table = self.table(name)
        files = _get_input_files(table)

        def rewrite_affected_files() -> dict[str, layout.Marks]:
            blocks = layout.aggregate_by_block(
                name,
                changes.among(
                    layout.with_row_positions(table.where(changes.within)), "left_semi"
                ),
            )
            blocks = materialize_to_parquet(blocks) if len(files) > 1 else blocks
            delete_stats = {
                _uri_to_path(row["_file"]): row.asDict()
                for row in layout.aggregate_by_file(name, blocks).collect()
            }
            if delete_stats:
                affected = self._read(name, sorted(delete_stats))
                if len(files) > 1 and layout.can_broadcast_deletion_vectors(
                    sum(stats["blocks"] for stats in delete_stats.values())
                ):
                    retained = layout.apply_deletion_vectors(affected, blocks)
                elif len(delete_stats) > 1 and name in layout.UNIQUE_SORT_KEY_TABLES:
                    deleted = changes.among(affected.where(changes.within), "left_semi")
                    retained = layout.exclude_deleted_rows(
                        name,
                        affected,
                        deleted,
                        sum(stats["rows"] for stats in delete_stats.values()),
                    )
                else:
                    retained = changes.among(affected, "left_anti")
                retained.write.option(
                    "maxRecordsPerFile", layout.get_max_rows_per_file(self.spark)
                ).parquet(f"{path}/kept")
            return delete_stats

        def write_inserted_rows() -> layout.Part:
            cast_exprs = (
                f"CAST({column} AS {dtype})" for column, dtype in table.dtypes
            )
            return layout.write_part(
                name,
                changes.added(self.highest_id(name)).selectExpr(*cast_exprs),
                f"{path}/added",
            )

        delete_stats, new_part = run_concurrently(
            self.spark, rewrite_affected_files, write_inserted_rows
        )
        retained_paths = (
            [*sorted(files - delete_stats.keys()), f"{path}/kept"]
            if delete_stats
            else self._parts(name)
        )
        return _entry(
            table,
            new_part,
            retained_paths,
            self._marks.get(name),
            list(delete_stats.values()),
        )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that one action's stragglers do not leave executors idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _entry(
    df: DataFrame,
    part: layout.Part,
    kept: list[str],
    marks: layout.Marks | None,
    delete_stats: Sequence[layout.Marks] = (),
) -> dict:
    """Build the manifest entry for a table with a new part. An empty part is listed only if there are no others."""
    return {
        "parts": kept if kept and part.is_empty else [*kept, part.path],
        "schemas": df.schema.jsonValue(),
        "marks": layout.update_high_water_marks(marks, delete_stats, part.marks),
    }


def _get_input_files(df: DataFrame) -> set[str]:
    return set(map(_uri_to_path, df.inputFiles()))


def _uri_to_path(uri: str) -> str:
    return unquote(uri.replace(":///", ":/", 1))


def _read_latest_manifest(folder: Folder) -> Manifest | None:
    file_name = folder.last_match("versions/*.json")
    return (
        Manifest(**json.loads(folder.read_text(f"versions/{file_name}")))
        if file_name
        else None
    )
