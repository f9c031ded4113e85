"""Tests for migrating and exporting folders of SQL dump files."""

import pytest

from shedflow.jobs import dumps
from shedflow.sources.dumps import ROLE_TABLES, dump_files, parse_dump_rows
from shedflow.sources.store import Store
from shedflow.sources.uploads import read_upload_folder
from tests.building import day, insert_statement, item, post, make_upload
from tests.comparing import assert_same_rows


def write_delivery(folder, order_id: int, **overrides: str) -> None:
    """Write a delivery with one order and its item. The meta files are empty unless overridden."""
    defaults = {
        "posts": insert_statement("posts", [post(order_id, at=day(order_id))]),
        "items": insert_statement("order_items", [item(order_id, order_id)]),
    }
    folder.mkdir(parents=True)
    for role in ROLE_TABLES:
        (folder / f"old shop+100%_wc_orders_{role}.sql").write_text(
            (defaults | overrides).get(role, "")
        )


def test_interrupted_migration_resumes_after_last_committed_delivery(
    spark, store_of, tmp_path, monkeypatch
):
    store = store_of(posts=[post(1)])
    write_delivery(tmp_path / "dumps" / "delivery-9", 20)
    # This statement is intentionally truncated.
    write_delivery(
        tmp_path / "dumps" / "delivery-10",
        21,
        postmeta="DROP TABLE `x`;\nINSERT INTO `x` VALUES (1, 2, 'cut",
    )
    write_delivery(tmp_path / "dumps" / "delivery-11", 22)
    arguments = (spark, str(tmp_path / "dumps"), store.manifest.origin, store.location)

    original_commit = Store.commit

    def failing_commit(self, **metadata):
        if metadata.get("delivery_no") == 11:
            raise InterruptedError
        return original_commit(self, **metadata)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "commit", failing_commit)
        dumps.migrate_dump_folder(*arguments)
    assert_same_rows(store.latest().table("posts").select("id"), [(1,), (2,)])

    migrated_store = dumps.migrate_dump_folder(*arguments)
    assert_same_rows(
        dumps.read_delivery_log(migrated_store).select(
            "delivery_no", "reason", "posts_added", "item_rows", "mark"
        ),
        [
            (9, None, 1, 1, day(20)),
            (10, "bad_statement", 0, 1, day(20)),
            (11, None, 1, 2, day(22)),
        ],
    )
    assert_same_rows(
        migrated_store.table("id_map"),
        [(20, 2, "post"), (22, 3, "post"), (20, 1, "item"), (22, 2, "item")],
    )
    assert_same_rows(
        migrated_store.table("bad_statements").select(
            "delivery_no", "file_name", "statement_no"
        ),
        [(10, "old shop+100%_wc_orders_postmeta.sql", 2)],
    )


def test_migration_logs_all_deliveries_and_skipped_rows(spark, store_of, tmp_path):
    store = store_of(posts=[post(1, at=day(99))])
    arguments = (spark, str(tmp_path / "dumps"), store.manifest.origin, store.location)
    write_delivery(tmp_path / "dumps" / "2", 20)
    write_delivery(tmp_path / "dumps" / "3", 30)
    dumps.migrate_dump_folder(*arguments)
    write_delivery(tmp_path / "dumps" / "1", 10)
    dumps.migrate_dump_folder(*arguments)

    dry_run_store = dumps.migrate_dump_folder(
        spark, str(tmp_path / "dumps"), store.location, str(tmp_path / "rehearsal")
    )
    assert_same_rows(
        dumps.read_delivery_log(dry_run_store).select("delivery_no", "reason"),
        [(1, "late"), (2, None), (3, None)],
    )
    assert_same_rows(
        dry_run_store.table("sync_skipped").select("delivery_no", "old_id"),
        [(2, 20), (3, 30)] * 2,
    )


def test_files_outside_delivery_folder_raise_error(spark, store_of, tmp_path):
    store = store_of()
    write_delivery(tmp_path / "dumps", 20)
    with pytest.raises(ValueError, match="no numbered folder"):
        dumps.migrate_dump_folder(
            spark, str(tmp_path / "dumps"), store.manifest.origin, store.location
        )


def test_long_statements_and_values_are_not_truncated(store_of):
    name = "it's \\ \n" * 100_000
    statement = insert_statement(
        "order_items", [item(0, 1, name=name), *(item(i, 1) for i in range(1, 50_000))]
    )
    store = store_of(
        uploads=[
            make_upload(
                1, "dump", statement, delivery_no=1, file_name="wc_orders_items.sql"
            )
        ]
    )
    parsed_df = parse_dump_rows(dump_files(store.table("uploads")))
    assert tuple(
        parsed_df.selectExpr("count(cells)", "min_by(cells[1], row_no)").first()
    ) == (50_000, name)


def test_export_produces_valid_delivery_split_by_size_limit(spark, store_of, tmp_path):
    items = [item(i, 1, name="it's;\r\n\\é\0" * i) for i in (*range(40), 500)]
    store = store_of(posts=[post(1)], order_items=items)
    folder = tmp_path / "out" / "delivery"
    dumps.export_dump(store, str(folder), "old_", max_file_bytes=1000)
    assert sum(path.stat().st_size > 1000 for path in folder.glob("*.sql")) == 1
    assert "`old_postmeta`" in (folder / "wc_orders_postmeta_00000001.sql").read_text()

    loaded_store = dumps.load_dumps(
        store, read_upload_folder(spark, str(folder), "dump", delivery_no=1)
    )
    assert loaded_store.table("deliveries").first().accepted
    assert_same_rows(
        loaded_store.table("order_items").drop("upload_id", "copies", "delivery_no"),
        store.table("order_items"),
    )
    assert list(folder.parent.iterdir()) == [folder]


def test_export_fills_files_across_arrow_batches_and_is_read_in_place(
    spark, store_of, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    items = [item(i, 1, name="é" * (200 if i == 199 else 5)) for i in range(100, 200)]
    store = store_of(posts=[post(1)], order_items=items)
    folder = tmp_path / "delivery"
    dumps.export_dump(store, str(folder), max_file_bytes=1000)
    sizes = [
        path.stat().st_size for path in sorted(folder.glob("wc_orders_items_*.sql"))
    ]
    assert max(sizes) <= 1000 and min(sizes[1:-2]) > 960

    chunks_df = read_upload_folder(
        spark, str(folder), "dump", delivery_no=1, chunk_bytes=500
    )
    file_contents = {path.name: path.read_text() for path in folder.glob("*.sql")}
    assert file_contents.keys() <= {
        uri.rpartition("/")[2] for uri in chunks_df.inputFiles()
    }
    assert_same_rows(chunks_df.select("file_name", "text"), list(file_contents.items()))
    ids_df = (
        parse_dump_rows(dump_files(chunks_df))
        .where("file_role = 'items'")
        .selectExpr("int(cells[0])")
    )
    assert_same_rows(ids_df, [(i,) for i in range(100, 200)])


def test_chunked_and_unchunked_reads_return_same_text(spark, tmp_path):
    # Synthetic input with a byte-order mark, an invalid UTF-8 byte and no trailing newline.
    (tmp_path / "wc_orders_items.SQL").write_bytes(
        b"\xef\xbb\xbfSET a = '\xff';\r\nSET b = 1"
    )
    for chunk_bytes, expected_count in ((1, 2), (1000, 1)):
        chunks = (
            read_upload_folder(spark, str(tmp_path), "dump", chunk_bytes=chunk_bytes)
            .orderBy("part_no")
            .collect()
        )
        assert (len(chunks), "".join(chunk.text for chunk in chunks)) == (
            expected_count,
            "SET a = '\ufffd';\r\nSET b = 1\n",
        )
