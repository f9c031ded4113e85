"""Publishing is atomic, and scratch data is stored in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from shedflow.jobs.documents import publish_labels
from shedflow.jobs.models import predict_carriers
from shedflow.jobs.payloads import publish_decoded_payloads, publish_normalized
from shedflow.sources.scratch import scratch_path, scratch_scope, materialize_to_parquet
from shedflow.sources.store import RowChanges, Store
from shedflow.streaming.compaction import compact
from tests.building import item, post
from tests.comparing import assert_same_rows


def test_publish_overwrites_only_specified_tables(spark, store_of, tmp_path):
    store = store_of(posts=[post(1), post(2)], order_items=[item(1, 1)])
    original_paths = sorted((tmp_path / "live").rglob("*"))
    store.publish({"posts": store.table("posts").where("id = 2")})

    published = Store.open(spark, store.location)
    assert_same_rows(published.table("posts").select("id"), [(2,)])
    assert_same_rows(published.table("order_items"), store.table("order_items"))
    assert sorted((tmp_path / "live").rglob("*")) == original_paths

    branch = Store.open(spark, store.location, str(tmp_path / "branch")).commit()
    assert_same_rows(branch.table("posts").select("id"), [(2,)])


def test_failed_write_publishes_nothing(spark, store_of):
    store = store_of(posts=[post(1)])
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('made-up failure') AS int) AS id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        store.publish(
            {"posts": store.table("posts").where("false"), "other": failing_df}
        )
    assert store.latest().manifest.version == 0
    assert store.latest().table("posts").count() == 1


def test_conflicting_commit_fails(store_of):
    store = store_of()
    store.commit(writer="first")
    with pytest.raises(FileExistsError):
        store.commit(writer="second")
    assert_same_rows(store.latest().notes("writer string"), [("first",)])


def test_resuming_output_requires_same_source(spark, store_of, tmp_path):
    published = store_of().with_progress("batch", 4).commit()
    assert (
        Store.open(spark, str(tmp_path / "live"), published.location).progress("batch")
        == 4
    )
    with pytest.raises(ValueError, match="continues"):
        Store.open(spark, str(tmp_path / "elsewhere"), published.location)


def test_latest_returns_highest_version(store_of):
    initial_store = store = store_of()
    for _ in range(12):
        store = store.commit()
    assert initial_store.latest().manifest.version == 12


def test_append_writes_only_new_rows_and_compaction_runs_separately(spark, store_of):
    store = store_of()
    for batch in range(40):
        store = store.publish(
            append={"seen": spark.range(batch, batch + 1, numPartitions=1)}
        )
    assert_same_rows(
        spark.read.parquet(f"{store.location}/v*/seen.parquet"), spark.range(40)
    )

    compacted = compact(store, "seen")
    assert len(compacted.manifest.parts["seen"]) == 1
    assert_same_rows(compacted.table("seen"), spark.range(40))
    with pytest.raises(ValueError, match="outbox"):
        compact(store, "outbox")


def test_row_changes_rewrite_only_files_with_deleted_rows(spark, tmp_path):
    store = Store.open(spark, str(tmp_path / "a shop+100%")).publish(
        {"seen": spark.range(0, 40, numPartitions=4)}
    )
    updated = store.publish(
        change={"seen": RowChanges(spark.range(3, 5), lambda _: spark.range(50, 53))}
    )
    assert (
        len(
            set(updated.table("seen").inputFiles())
            & set(store.table("seen").inputFiles())
        )
        == 3
    )
    assert_same_rows(
        updated.table("seen"), [(n,) for n in (0, 1, 2, *range(5, 40), 50, 51, 52)]
    )
    assert updated.growth("seen", store).groupBy().sum("sign").first()[0] == 1


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="1", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "example")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize_to_parquet(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(
            urlparse(materialize_to_parquet(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "job",
    [publish_labels, publish_decoded_payloads, publish_normalized, predict_carriers],
)
def test_publishing_job_cleans_up_scratch_tables(spark, store_of, job):
    with scratch_scope(spark):
        job(store_of())
        assert not list(
            Path(urlparse(scratch_path(spark, "example")).path).parent.iterdir()
        )


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "example")
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
