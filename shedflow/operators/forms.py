"""Upgrade forms, the oldest item format, to calculators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shedflow.functions import serialized
from shedflow.functions.arrays import group_in_order, coalesce_array, split_before
from shedflow.functions.decoding import decode_calculator
from shedflow.functions.sql import Sql, literal, project_once, is_in
from shedflow.functions.text import extract_all, total
from shedflow.operators.joins import lookup_join
from shedflow.operators.meta import get_visible_item_meta
from shedflow.operators.orders import filter_line_items
from shedflow.operators.payloads import (
    PAYLOAD_KEYS,
    PRODUCT_ID,
    decode_payloads,
    get_item_lookups,
)
from shedflow.sources.scratch import materialize_to_parquet
from shedflow.sources.shop import Shop
from shedflow.vocabulary import CALCULATOR_KEY, FORM_KEY, UNEXPORTED_ROLES, Conventions

_LACKS_CALCULATOR = "calculator.product_id IS NULL AND calculator.fields IS NULL"
_PRICE_TAG = r"\(\$(\d{1,9}\.\d\d)\)"


def upgrade_forms(shop: Shop) -> DataFrame:
    """The calculator of each form line item that has none yet. Its total sums the price tags of all its rows."""
    texts = get_item_lookups(
        shop,
        form_text=FORM_KEY,
        calculator_text=CALCULATOR_KEY,
        product_text="_product_id",
    )
    pending = materialize_to_parquet(
        texts.where("form_text != ''")
        .join(filter_line_items(shop.items), "item_id")
        .withColumn("calculator", decode_calculator("calculator_text"))
        .where(_LACKS_CALCULATOR)
        .selectExpr("item_id", "order_id", f"{PRODUCT_ID} AS product_id", "item_name")
    )
    tags = f"flatten(transform(form_rows, r -> {extract_all('r.value', _PRICE_TAG)}))"
    columns = [
        "fields.label AS labels",
        "fields.value AS field_values",
        f"{total(coalesce_array(tags))} AS ccb_total",
    ]
    return (
        pending.join(
            _aggregate_form_rows(shop.itemmeta, pending.select("item_id")),
            "item_id",
            "left",
        )
        .selectExpr("*", project_once(fields=_fields(shop.conventions)))
        .selectExpr(*pending.columns, *columns)
    )


def build_calculator_meta(upgraded: DataFrame) -> DataFrame:
    """The rows of ``upgrade_forms`` as serialized meta values."""
    fields = serialized.serialize_array(
        "arrays_zip(labels, field_values)",
        lambda field: serialized.record(
            label=serialized.text(f"{field}.labels"),
            value=serialized.text(f"{field}.field_values"),
        ),
    )
    calculator = serialized.record(
        product_id=serialized.serialize_int("product_id"),
        item_name=serialized.text("item_name"),
        order_id=serialized.serialize_int("order_id"),
        calc_data=fields,
        ccb_total=serialized.price("ccb_total"),
    )
    return upgraded.selectExpr(
        "item_id AS order_item_id",
        f"{literal(CALCULATOR_KEY)} AS meta_key",
        f"{calculator} AS meta_value",
    )


def decode_with_forms(lines: DataFrame, shop: Shop) -> DataFrame:
    """Like ``line_payloads``, but a form has the calculator that an upgrade would give it, as far as tests go.

    ``source_format`` is the format as stored, and ``product_id`` is the line's.
    """
    texts = get_item_lookups(
        shop, **PAYLOAD_KEYS, form_text=FORM_KEY, product_text="_product_id"
    )
    forms = decode_payloads(texts.where("form_text != ''")).where(
        f"payload_format = 'form' AND {_LACKS_CALCULATOR}"
    )
    # Both uses of the lookups keep all their columns, so that they can share one scan and one shuffle.
    upgradable = forms.selectExpr("item_id", "product_text AS form_product")
    labels = [
        label
        for label, role in shop.conventions.roles().items()
        if role not in UNEXPORTED_ROLES
    ]
    of_specimen = is_in("meta_key", (*labels, shop.conventions.form_secondary_label))
    rows = _aggregate_form_rows(shop.itemmeta.where(of_specimen), upgradable)
    stored = texts.where("panel_text != '' OR calculator_text != '' OR form_text != ''")
    return decode_payloads(
        stored.join(rows, "item_id", "left").join(lines, "item_id")
    ).selectExpr(
        *lines.columns,
        f"{PRODUCT_ID} AS product_id",
        "payload_format AS source_format",
        "IF(form_rows IS NULL, payload_format, 'calculator') AS payload_format",
        "panel",
        f"""struct(IF(form_product = product_text, product_text, calculator.product_id) AS product_id,
                   IF(form_rows IS NULL, calculator.fields, {_fields(shop.conventions)}) AS fields) AS calculator""",
    )


def _aggregate_form_rows(itemmeta: DataFrame, forms: DataFrame) -> DataFrame:
    """Each form's visible rows in order. Gathering them is safe, since they are to become one stored value."""
    return (
        lookup_join(get_visible_item_meta(itemmeta), forms, "item_id")
        .groupBy(*forms.columns)
        .agg(
            expr(
                "sort_array(collect_list(struct(meta_id, meta_key AS label, meta_value AS value))) AS form_rows"
            )
        )
    )


def _fields(conventions: Conventions) -> Sql:
    """A heading, then the rows grouped under their identifier, which is compared untrimmed here."""
    heading = f"struct(CAST(NULL AS bigint) AS meta_id, {literal(conventions.heading_label)} AS label, '' AS value)"
    blocks = split_before(
        f"concat(array({heading}), {coalesce_array('form_rows')})",
        lambda row: f"({row}.meta_id IS NULL OR {is_in(f'{row}.label', conventions.identifier_labels)})",
    )
    grouped = (
        f"flatten(flatten({group_in_order(blocks, lambda block: f'{block}[0].value')}))"
    )
    in_form = literal(conventions.form_secondary_label)
    in_calculator = literal(conventions.secondary_tests_label)
    label = f"IF(r.label = {in_form}, {in_calculator}, r.label)"
    kept = f"filter({grouped}, r -> r.label != {literal(conventions.form_more_label)})"
    return f"transform({kept}, r -> struct({label} AS label, r.value))"
