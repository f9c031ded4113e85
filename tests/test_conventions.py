"""Test that the configured conventions apply to every document, export and model."""

import csv
import datetime
import io
import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

from shedflow import schemas
from shedflow.jobs.lab_outputs import OUTPUTS, publish_lab_outputs
from shedflow.plans.documents import shop_conventions_run
from shedflow.vocabulary import Conventions
from tests.building import serialize, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tests.model import documents, payloads
from tests.model.values import (
    DEFAULT_STATUSES,
    SECOND_IDENTIFIER_LABEL,
    SEX_TEST,
    Tables,
)

DEFAULT_CONVENTIONS = Conventions()
CUSTOM_CONVENTIONS = Conventions(
    ("Animal",),
    sex_test_product=7593,
    exported_products=(7020, 7403, 7962),
    default_statuses=("done", "busy", "waiting"),
    **{
        name: f"Our {label}"
        for name, label in DEFAULT_CONVENTIONS._asdict().items()
        if name.endswith("_label")
    },
)


def write_shop_with_custom_conventions(tables: Tables, folder: Path) -> str:
    """Write a copy of the shop that uses the labels, product IDs and statuses in ``CUSTOM_CONVENTIONS``."""
    settings = (
        zip(old, new) if isinstance(old, tuple) else [(old, new)]
        for old, new in zip(DEFAULT_CONVENTIONS, CUSTOM_CONVENTIONS)
    )
    replacements = {str(old): str(new) for pairs in settings for old, new in pairs}

    def apply_replacements(text: str | None) -> str | None:
        for old, new in replacements.items():
            text = text and (
                text.replace(old, new)
                if old.isdigit()
                else text.replace(serialize(old), serialize(new))
            )
        return text

    rows = {
        name: [dict(vars(row)) for row in getattr(tables, name)]
        for name in schemas.TABLE_SCHEMAS
    }
    for row in rows["posts"]:
        row.update(post_status=replacements.get(row["post_status"], row["post_status"]))
    for row in rows["order_itemmeta"]:
        row.update(
            meta_key=replacements.get(row["meta_key"], row["meta_key"]),
            meta_value=apply_replacements(row["meta_value"]),
        )
    return write_tables(folder, **rows)


def test_custom_conventions_produce_equivalent_outputs(spark, odd_tables, tmp_path):
    cutoff = datetime.date(2025, 3, 1)
    default_store = publish_lab_outputs(
        spark, odd_tables.folder, str(tmp_path / "usual"), cutoff=cutoff
    )
    custom_store = publish_lab_outputs(
        spark,
        write_shop_with_custom_conventions(odd_tables, tmp_path / "shop"),
        str(tmp_path / "own"),
        CUSTOM_CONVENTIONS,
        cutoff,
    )
    for table, _ in OUTPUTS.values():
        expected, actual = (
            collect_rows(store.table(table).drop("order_status", "product_id"))
            for store in (default_store, custom_store)
        )
        if table == "export_columns":
            actual = [(name.removeprefix("Our "), *stats) for name, *stats in actual]
        assert expected
        assert_same_rows(actual, expected)

    assert custom_store.manifest.version == 1
    assert json.loads(custom_store.table("conventions").first().json)[
        "default_statuses"
    ] == list(CUSTOM_CONVENTIONS.default_statuses)
    csv_paths = Path(urlparse(custom_store.manifest.note["worksheet"]).path).glob(
        "*.csv"
    )
    written_rows = [
        row
        for path in csv_paths
        for row in csv.DictReader(io.StringIO(path.read_bytes().decode(), newline=""))
    ]
    assert len(written_rows) == custom_store.table("lab_worksheet").count()


def test_all_jobs_delimit_specimens_by_second_identifier_label_only(
    spark, sample_shop, monkeypatch
):
    for module in (documents, payloads):
        monkeypatch.setattr(module, "IDENTIFIER", SECOND_IDENTIFIER_LABEL)
    tables = Tables(sample_shop)
    cutoff = datetime.datetime(2025, 3, 1)
    dated_tests = [
        test for test in payloads.normalized_tests(tables) if test.created_at
    ]
    subjects_by_job = {
        "lab_worksheet": (row[1] for row in documents.lab_worksheet(tables)),
        "specimen_labels": (row[1] for row in documents.specimen_labels(tables)),
        "order_report": (row[2] for row in documents.order_report(tables)),
        "wide_export": (row[1] for row in documents.wide_export(tables)),
        "export_columns": {
            name: count for name, _, count in documents.export_columns(tables)
        },
        "normalized_tests": (
            test.item_id for test in payloads.normalized_tests(tables)
        ),
        "carrier_prediction": (
            test.item_id
            for test in dated_tests
            if test.created_at >= cutoff and test.name != SEX_TEST
        ),
    }
    actual = collect_rows(shop_conventions_run(spark, sample_shop))
    expected = [
        (job, str(subject), count)
        for job, subjects in subjects_by_job.items()
        for subject, count in Counter(subjects).items()
    ]
    assert_same_rows([row for row in actual if row[0] in subjects_by_job], expected)
    customer_ids = {
        str(test.customer_id)
        for test in dated_tests
        if test.created_at < cutoff and test.status in DEFAULT_STATUSES
    }
    assert {
        subject for job, subject, _ in actual if job == "test_recommendations"
    } == customer_ids - {"0"}
