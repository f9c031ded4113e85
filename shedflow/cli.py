"""Command-line interface: ``python -m shedflow <command> --store <location> ...``."""

import argparse
import datetime
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from shedflow.jobs import catch_up as catching_up
from shedflow.jobs import (
    documents,
    dumps,
    edits,
    models,
    payloads,
    results,
    storefront,
    sync,
)
from shedflow.jobs.lab_outputs import publish_lab_outputs
from shedflow.jobs.legacy_panels import migrate_to_panels
from shedflow.operators.export import ExportFilter
from shedflow.plans.registry import named_queries
from shedflow.session import build_session
from shedflow.sources.database import Database
from shedflow.sources.dump_output import MAX_FILE_BYTES
from shedflow.sources.scratch import scratch_scope
from shedflow.sources.shop import SHOP_TABLES, live_shop, staged_shop
from shedflow.sources.store import Store
from shedflow.streaming import compaction
from shedflow.streaming.dumps import close_deliveries, start_dump_sync
from shedflow.streaming.edits import start_payload_edits
from shedflow.streaming.feeds import read_feed
from shedflow.streaming.results import start_lab_results, start_result_import
from shedflow.streaming.storefront import start_cart_demand, start_notifications
from shedflow.vocabulary import SECOND_IDENTIFIER_LABEL, Conventions

type Command = Callable[[Store, Namespace], None]

# Maps each stream name to its start function and source tables.
STREAMS = {
    "dump-sync": (start_dump_sync, ["uploads"]),
    "result-import": (start_result_import, ["uploads"]),
    "lab-results": (start_lab_results, ["uploads", "admin_requests"]),
    "payload-edits": (start_payload_edits, ["admin_requests"]),
    "notifications": (start_notifications, ["admin_requests"]),
    "cart-demand": (start_cart_demand, ["cart_lines"]),
}

OPTIONS = {
    "query": {
        "choices": list(named_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "stream": {"choices": list(STREAMS)},
    "tables": {"nargs": "+", "metavar": "TABLE"},
    "--conventions": {
        "type": Path,
        "help": f"a JSON file with any of: {', '.join(Conventions._fields)}",
    },
    "--buckets": {
        "type": int,
        "required": True,
        "help": "how many; one task reads each",
    },
    "--old-keys": {
        "action": "store_true",
        "help": "the worksheets were printed before migrate-panels",
    },
    "--identifier-labels": {"nargs": "+", "help": "the labels that open a specimen"},
    "--sex-test-product": {
        "type": int,
        "help": "the product that implies the sex test",
    },
    "--second-label": {
        "default": SECOND_IDENTIFIER_LABEL,
        "help": "the identifier label that documents overlook",
    },
    "--table-prefix": {"default": "", "help": "what the dump's table names start with"},
    "--max-file-bytes": {
        "type": int,
        "default": MAX_FILE_BYTES,
        "help": "the size limit of a dump file",
    },
    "--output": {
        "help": "publish here and leave --store as it is; a second run continues from here"
    },
    "--to": {"required": True, "help": "the folder to write to"},
    "--save-to": {
        "help": "write all rows to this new Parquet folder instead of showing the first"
    },
    "--files": {"required": True, "help": "the folder of uploaded files"},
    "--staging": {
        "required": True,
        "help": "the location of staged_posts, staged_items and staged_meta",
    },
    "--database": {
        "required": True,
        "type": Path,
        "help": "a JSON file with url, options and table_names",
    },
    "--bootstrap": {
        "action": "store_true",
        "help": "take all orders if the destination has none",
    },
    "--keep-results": {
        "action": "store_true",
        "help": "a sync spares the results that were imported or entered here",
    },
    "--delivery": {
        "type": int,
        "help": "the delivery number of all files, if they are not in numbered folders",
    },
    "--through": {"type": int, "help": "the last delivery to close (default: all)"},
    "--orders": {
        "type": int,
        "nargs": "+",
        "metavar": "ID",
        "help": "only these orders",
    },
    "--start": {"type": datetime.date.fromisoformat, "help": "the first order day"},
    "--end": {
        "type": datetime.date.fromisoformat,
        "help": "the last order day; counts only beside --start",
    },
    "--status": {"help": "only this status, such as wc-completed"},
    "--customer": {"type": int, "help": "only this customer"},
    "--product": {
        "type": int,
        "required": True,
        "help": "the product that the files are for",
    },
    "--cutoff": {
        "type": datetime.date.fromisoformat,
        "default": models.DEFAULT_CUTOFF,
        "help": "the first unseen day",
    },
    "--feeds": {
        "required": True,
        "help": "the folder in whose <table>.parquet subfolders new files arrive",
    },
    "--interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}

CONVENTION_OPTIONS = ("--conventions", "--identifier-labels", "--sex-test-product")
SYNC_OPTIONS = ("--bootstrap", "--keep-results")

_PREVIEW_ROWS = 20

_commands: list[tuple[Command, tuple[str, ...]]] = []


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``OPTIONS``, using its name and its docstring as help text."""

    def register(handler: Command) -> Command:
        _commands.append((handler, options))
        return handler

    return register


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single command, then clean up its scratch tables."""
    parser = argparse.ArgumentParser(prog="shedflow")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _commands:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=handler, output=None)
        subparser.add_argument(
            "--store", required=True, help="the location of the shop's tables"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    given = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        given.run(Store.open(spark, given.store, given.output), given)


@command("query", "--save-to")
def query(store: Store, given: Namespace) -> None:
    """Run a named query without modifying the store."""
    result_df = named_queries()[given.query](store.spark, store.location)
    if given.save_to:
        result_df.write.parquet(given.save_to)
    else:
        result_df.show(truncate=40)


@command("--staging", *SYNC_OPTIONS, "--output")
def sync_orders(store: Store, given: Namespace) -> None:
    """Merge a staged extract into the store."""
    published = sync.sync_orders(
        store.spark,
        given.staging,
        given.store,
        given.output,
        **_get_sync_options(given),
    )
    skipped_df = published.table("sync_skipped").where(
        f"version = {published.manifest.version}"
    )
    _report(published, skipped_df.groupBy("entity", "reason").count())


@command("--staging", "--output")
def repair_ids(store: Store, given: Namespace) -> None:
    """After a sync, remap the IDs embedded in the extract's refund lines and calculators to live item and order IDs."""
    published = sync.repair_embedded_ids(
        store.spark, given.staging, given.store, given.output
    )
    _report(
        published,
        published.table("embedded_references").groupBy("meta_key", "outcome").count(),
    )


@command("--staging", "--to")
def reconcile(store: Store, given: Namespace) -> None:
    """Reconcile each order in a staged extract against the store."""
    report = sync.reconcile(store.spark, given.staging, given.store, given.to)
    _report(report, report.table("verdict_counts"))


@command("--database", "--bootstrap")
def sync_database(store: Store, given: Namespace) -> None:
    """Merge the staged extract at --store into a SQL database."""
    database = Database(store.spark, **json.loads(given.database.read_text()))
    sync.sync_database(database, staged_shop(store), bootstrap=given.bootstrap).show()


@command("--files", "--delivery", *SYNC_OPTIONS, "--output")
def migrate_dumps(store: Store, given: Namespace) -> None:
    """Migrate SQL dump files, one numbered subfolder per delivery."""
    published = dumps.migrate_dump_folder(
        store.spark,
        given.files,
        given.store,
        given.output,
        delivery_no=given.delivery,
        **_get_sync_options(given),
    )
    _report(published)
    _preview(
        dumps.read_delivery_log(published).orderBy("delivery_no", ascending=False),
        f"{published.location}/versions",
    )


@command("--to", "--table-prefix", "--max-file-bytes")
def export_dump(store: Store, given: Namespace) -> None:
    """Export orders as SQL dump files for migration to another shop."""
    dumps.export_dump(store, given.to, given.table_prefix, given.max_file_bytes)
    print(f"Wrote {given.to}")


@command("--to", "--start", "--end", "--status", "--customer", *CONVENTION_OPTIONS)
def export(store: Store, given: Namespace) -> None:
    """Export the filtered orders as a wide-format CSV."""
    export_filter = ExportFilter(given.start, given.end, given.status, given.customer)
    path = documents.write_wide_export(
        live_shop(store, _load_conventions(given)), given.to, export_filter
    ).path
    print(f"Wrote {path}" if path else "No order matches; nothing was written.")


@command("--to", "--orders", *CONVENTION_OPTIONS)
def worksheet(store: Store, given: Namespace) -> None:
    """Write the lab worksheet as CSV."""
    worksheet_df = documents.write_worksheet(
        live_shop(store, _load_conventions(given)), given.to, given.orders
    )
    print(f"Wrote {worksheet_df.count()} rows to {given.to}")


@command("--files", "--old-keys", "--output")
def import_results(store: Store, given: Namespace) -> None:
    """Import results from completed worksheets."""
    locations = given.files, given.store, given.output
    published = results.import_result_folder(
        store.spark, *locations, old_keys=given.old_keys
    )
    sum_exprs = (
        f"sum({outcome}) AS {outcome}" for outcome in ("applied", "rejected", "ignored")
    )
    summary_df = published.table("result_import_summary")
    _report(
        published,
        summary_df.selectExpr("count_if(NOT accepted) AS refused_files", *sum_exprs),
    )


@command("--output")
def enter_results(store: Store, given: Namespace) -> None:
    """Apply the logged requests that set or clear a result."""
    _report(results.enter_results(store, store.table("admin_requests")))


@command("--output")
def take_in_results(store: Store, given: Namespace) -> None:
    """Ingest uploaded result files and manual entries together, including those already processed."""
    _report_results(
        results.ingest_results(
            store, store.table("uploads"), store.table("admin_requests")
        )
    )


@command("--output")
def restore_results(store: Store, given: Namespace) -> None:
    """Restore recorded results that were removed by a sync."""
    _report_results(results.restore_results(store))


@command("--orders", "--output", *CONVENTION_OPTIONS)
def labels(store: Store, given: Namespace) -> None:
    """Publish the sample-bag labels."""
    _report(documents.publish_labels(store, given.orders, _load_conventions(given)))


@command("--orders", "--output", *CONVENTION_OPTIONS)
def reports(store: Store, given: Namespace) -> None:
    """Publish per-order result reports."""
    _report(documents.publish_reports(store, given.orders, _load_conventions(given)))


@command("--orders", "--customer", "--output", *CONVENTION_OPTIONS)
def status_pages(store: Store, given: Namespace) -> None:
    """Publish staff and customer status pages, including specimen details."""
    _report(
        documents.publish_status_pages(
            store, given.orders, _load_conventions(given), given.customer
        )
    )


@command("--second-label", "--output", *CONVENTION_OPTIONS)
def find_misfiled(store: Store, given: Namespace) -> None:
    """Publish the tests that are unassigned or assigned to the wrong animal."""
    published = documents.publish_misfiled_tests(
        store, _load_conventions(given), given.second_label
    )
    _report(published, published.table("misfiled_tests").groupBy("problem").count())


@command("--orders", "--customer", "--output", *CONVENTION_OPTIONS)
def customer_view(store: Store, given: Namespace) -> None:
    """Publish the customer-facing order view."""
    _report(
        documents.publish_customer_view(
            store, given.orders, _load_conventions(given), given.customer
        )
    )


@command("--output")
def decode_payloads(store: Store, given: Namespace) -> None:
    """Decode panel and calculator payloads and publish them as typed tables."""
    published = payloads.publish_decoded_payloads(store)
    _report(published, published.table("payload_rejects").groupBy("reason").count())


@command("--output", *CONVENTION_OPTIONS)
def normalize(store: Store, given: Namespace) -> None:
    """Publish normalized specimens and tests from all three item formats."""
    _report(payloads.publish_normalized(store, _load_conventions(given)))


@command("--output", *CONVENTION_OPTIONS)
def upgrade_forms(store: Store, given: Namespace) -> None:
    """Backfill calculator payloads for legacy form items."""
    _report(payloads.upgrade_forms(store, _load_conventions(given)))


@command("--output", *CONVENTION_OPTIONS)
def migrate_panels(store: Store, given: Namespace) -> None:
    """Migrate calculator and form items, including their results, to the panel format."""
    _report(migrate_to_panels(store, _load_conventions(given)))


@command("--output")
def apply_edits(store: Store, given: Namespace) -> None:
    """Apply pending edits from the request log."""
    published = edits.apply_edits(store, store.table("admin_requests"))
    _report(published, published.table("edit_log").groupBy("outcome").count())


@command("--output", *CONVENTION_OPTIONS)
def catch_up(store: Store, given: Namespace) -> None:
    """Upgrade forms and apply new edits, result files and manual entries in a single store version."""
    _report(
        catching_up.catch_up(
            store,
            store.table("uploads"),
            store.table("admin_requests"),
            _load_conventions(given),
        )
    )


@command("--output")
def save_catalog(store: Store, given: Namespace) -> None:
    """Apply product settings from the request log."""
    _report(storefront.save_catalog(store, store.table("admin_requests")))


@command("--output")
def check_out(store: Store, given: Namespace) -> None:
    """Write checked-out cart lines to their order items."""
    _report(storefront.check_out(store, store.table("cart_lines")))


@command("--files", "--product", "--output")
def import_intake(store: Store, given: Namespace) -> None:
    """Match customers' animal intake CSV files and generate quotes."""
    published = storefront.import_intake_folder(
        store.spark, given.files, given.product, given.store, given.output
    )
    _report(published)
    _preview(
        published.table("unmatched_intake_files"),
        *published.manifest.parts["unmatched_intake_files"],
    )


@command("--output")
def import_options(store: Store, given: Namespace) -> None:
    """Import and publish test options from uploaded legacy calculator settings."""
    published = storefront.import_legacy_options(store, store.table("uploads"))
    _report(published)
    _preview(
        published.table("unused_option_files"),
        *published.manifest.parts["unused_option_files"],
    )


@command("--output")
def fill_outbox(store: Store, given: Namespace) -> None:
    """Enqueue logged notification requests in the outbox."""
    _report(storefront.enqueue_notifications(store, store.table("admin_requests")))


@command("--cutoff", "--output", *CONVENTION_OPTIONS)
def predict_carriers(store: Store, given: Namespace) -> None:
    """Train, save and evaluate the carrier model."""
    published = models.predict_carriers(store, given.cutoff, _load_conventions(given))
    _report(published, published.table("carrier_evaluation"))


@command("--cutoff", "--output", *CONVENTION_OPTIONS)
def recommend_tests(store: Store, given: Namespace) -> None:
    """Publish and evaluate test recommendations."""
    published = models.recommend_tests(store, given.cutoff, _load_conventions(given))
    _report(published, published.table("recommendation_evaluation"))


@command("--to", "--cutoff", *CONVENTION_OPTIONS)
def all_outputs(store: Store, given: Namespace) -> None:
    """Publish the lab documents, exports and models together, using the same conventions."""
    _report(
        publish_lab_outputs(
            store.spark, given.store, given.to, _load_conventions(given), given.cutoff
        )
    )


@command("stream", "--feeds", "--interval", *SYNC_OPTIONS, "--output")
def stream(store: Store, given: Namespace) -> None:
    """Run a streaming job. By default, stop once all available data has been processed."""
    (start, tables), sync_options = STREAMS[given.stream], _get_sync_options(given)
    if sync_options and start is not start_dump_sync:
        raise SystemExit(f"{' and '.join(SYNC_OPTIONS)} apply only to dump-sync")
    feeds = (
        read_feed(store.spark, f"{given.feeds}/{table}.parquet", table)
        for table in tables
    )
    start(store, *feeds, interval=given.interval, **sync_options).awaitTermination()
    _report(store.latest())


@command("--through", *SYNC_OPTIONS, "--output")
def close_dumps(store: Store, given: Namespace) -> None:
    """Migrate streamed deliveries that arrived without an end marker."""
    _report(close_deliveries(store, given.through, **_get_sync_options(given)))


@command("tables", "--output")
def compact(store: Store, given: Namespace) -> None:
    """Compact the given tables, clustering large tables by ID."""
    _report(compaction.compact(store, *given.tables))


@command("--buckets", "--output")
def bucket(store: Store, given: Namespace) -> None:
    """Co-bucket posts, items and their metadata so that documents and reports avoid shuffling payloads."""
    _report(store.write_buckets(SHOP_TABLES, given.buckets).commit())


def _load_conventions(given: Namespace) -> Conventions:
    """Load conventions. CLI options override the JSON file, which overrides the defaults."""
    overrides = json.loads(given.conventions.read_text()) if given.conventions else {}
    overrides |= {
        name: value
        for name, value in vars(given).items()
        if name in Conventions._fields and value is not None
    }
    return Conventions(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
    )


def _get_sync_options(given: Namespace) -> dict[str, bool]:
    """Return the enabled ``SYNC_OPTIONS`` flags as keyword arguments."""
    return {
        name: True for name in ("bootstrap", "keep_results") if getattr(given, name)
    }


def _preview(df: DataFrame, *locations: str) -> None:
    print(f"{df.count()} rows are in {', '.join(locations)}")
    df.show(_PREVIEW_ROWS, truncate=False)


def _report_results(published: Store) -> None:
    has_outcomes = published.has(results.RESULT_OUTCOMES)
    _report(
        published,
        (
            published.table(results.RESULT_OUTCOMES).groupBy("outcome").count()
            if has_outcomes
            else None
        ),
    )


def _report(published: Store, summary_df: DataFrame | None = None) -> None:
    print(f"{published.location} is at version {published.manifest.version}")
    if summary_df is not None:
        summary_df.show(truncate=False)
