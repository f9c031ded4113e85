"""Tests for scalar expressions and decoders, using handwritten cases and fuzzing against the reference model."""

import random
from decimal import Decimal

import pyarrow as pa
import pytest

from shedflow.functions import arrays, csv_text, serialized, text
from shedflow.functions.decoding import decode_calculator, decode_entries, decode_panel
from shedflow.functions.patching import patch_payload
from shedflow.functions.sql import literal
from tests.building import serialize
from tests.comparing import collect_rows
from tests.model import values
from tests.odd_shop import NUMERIC_TEXTS, EDGE_CASE_TEXTS


def texts(spark, samples):
    return spark.createDataFrame(pa.table({"text": pa.array(samples, pa.string())}))


def evaluate(spark, expression: str, samples) -> list:
    return [
        value for (value,) in collect_rows(texts(spark, samples).selectExpr(expression))
    ]


def decode_samples(spark, decoder, samples) -> list:
    return [
        value
        for (value,) in collect_rows(texts(spark, samples).select(decoder("text")))
    ]


def generate_random_texts(alphabet, count: int = 2000, longest: int = 9) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, longest))) for _ in range(count)
    ]


def test_sql_literals_round_trip(spark):
    assert (
        list(
            spark.range(1)
            .selectExpr([literal(sample) for sample in EDGE_CASE_TEXTS])
            .first()
        )
        == EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(
    ("function", "model", "alphabet"),
    [
        (text.cleaned, values.clean, "<>%4aZé \t\r\n\0\v\f"),
        (text.bare, values.bare, "(()) \n\f12a"),
        (text.whole_number, values.whole, "0019-+ \n."),
        (text.amount, values.amount, "00459..- \0"),
    ],
)
def test_text_functions_match_reference_model(spark, function, model, alphabet):
    samples = [
        *EDGE_CASE_TEXTS,
        *filter(None, NUMERIC_TEXTS),
        "0." + "9" * 60,
        *generate_random_texts(alphabet),
    ]
    assert evaluate(spark, function("text"), samples) == list(map(model, samples))


def test_amounts_round_half_away_from_zero(spark):
    assert evaluate(spark, text.amount("text"), ["2.345", "-2.345", None]) == [
        Decimal("2.35"),
        Decimal("-2.35"),
        None,
    ]


def test_csv_parsing_matches_reference_model(spark):
    samples = generate_random_texts('"",,a \\\r\n\n', longest=14)
    cells_expr = f"transform({csv_text.split_raw_cells('record')}, raw -> {csv_text.unquote_cell('raw')})"
    expected = [
        [record for record in values.parse_csv_records(sample) if record]
        for sample in samples
    ]
    assert (
        evaluate(
            spark,
            f"transform({csv_text.split_records('text')}, record -> {cells_expr})",
            samples,
        )
        == expected
    )


def test_large_quoted_cell_does_not_overflow_stack(spark):
    assert evaluate(
        spark,
        f"size({csv_text.split_records('text')})",
        ['"' + 'a""\n' * 300_000 + '"\nb'],
    ) == [2]


def test_array_splitting_and_grouping(spark):
    words_expr = "split(text, ' ')"
    blocks_expr = arrays.split_before(
        words_expr, lambda word: f"startswith({word}, 'b')"
    )
    groups_expr = arrays.group_in_order(words_expr, lambda word: f"left({word}, 1)")
    assert evaluate(spark, blocks_expr, ["z1 b1 a1 b2", "a1", None]) == [
        [["b1", "a1"], ["b2"]],
        [],
        None,
    ]
    repeated_key_groups, unique_key_groups = evaluate(
        spark, groups_expr, ["z1 b1 z2 a1 b2", "z1 a1"]
    )
    assert repeated_key_groups == [
        ["z1", "z2"],
        ["b1", "b2"],
        ["a1"],
    ] and unique_key_groups == [["z1"], ["a1"]]


def test_decoder_matches_reference_model_on_corrupted_values(spark):
    # The values are synthetic, and most are then intentionally corrupted.
    rng = random.Random(0)

    def generate_value(depth: int):
        if depth == 0 or (depth < 3 and rng.random() < 0.3):
            return tuple(
                (rng.choice([0, -1, *EDGE_CASE_TEXTS]), generate_value(depth + 1))
                for _ in range(rng.randint(0, 3))
            )
        return rng.choice([None, True, 5, 1e30, serialize(["a;b"]), *EDGE_CASE_TEXTS])

    def corrupt_payload(payload: str) -> str:
        offset = rng.randint(0, len(payload))
        return (
            payload[:offset]
            + rng.choice(["", *'";:{}01Nia'])
            + payload[offset + rng.randint(0, 2) :]
        )

    samples = [
        None,
        "",
        "N;",
        "a:0:{}N",
        "}",
        *(corrupt_payload(serialize(generate_value(0))) for _ in range(20_000)),
    ]
    expected = [
        (
            None
            if pairs is None
            else [{"key": key, "value": values.as_text(entry)} for key, entry in pairs]
        )
        for pairs in map(values.unserialize, samples)
    ]
    assert sum(entries is not None for entries in expected) > 1000
    assert decode_samples(spark, decode_entries, samples) == expected


def test_decoder_handles_deep_nesting_and_invalid_lengths(spark):
    nested_payload = "a:1:{i:0;" * 20_000 + "N;" + "}" * 20_000
    samples = [
        nested_payload,
        "a:" + "9" * 5000 + ":{}",
        'a:1:{i:0;s:99999999999999999999:"x";}',
    ]
    assert decode_samples(spark, decode_panel, samples) == [
        [{"id": "", "genetics": "", "tests": [], "price": ""}],
        None,
        None,
    ]


def test_decode_calculator_distinguishes_missing_from_empty(spark):
    samples = [
        serialize({"product_id": False, "calc_data": "none"}),
        serialize({"product_id": None}),
    ]
    calculators = decode_samples(spark, decode_calculator, samples)
    assert [(c["product_id"], c["fields"]) for c in calculators] == [
        ("", []),
        (None, None),
    ]


def test_serialization_uses_byte_lengths(spark):
    names_expr = serialized.serialize_array("array(text)", serialized.text)
    record_expr = serialized.record(name=names_expr, price=serialized.price("40.50"))
    assert evaluate(spark, record_expr, EDGE_CASE_TEXTS) == [
        serialize({"name": [name], "price": 40.5}) for name in EDGE_CASE_TEXTS
    ]


def test_patching_preserves_unmodified_fields(spark):
    original = {
        4: {"id": 7, "note": [True, None, "x;y"], "tests": {3: "Ash"}, "price": 30.5}
    }
    writes_expr = """CAST(array(struct(0, 'genetics', 0, 'het'), struct(0, 'tests', 1, 'Crème'))
                     AS array<struct<pos: int, field: string, at: int, text: string>>)"""
    df = texts(spark, [serialize(original)]).selectExpr(
        "text", f"array({writes_expr}, array()) AS writes"
    )
    expected = {4: original[4] | {"tests": {3: "Ash", 4: "Crème"}, "genetics": "het"}}
    assert collect_rows(df.select(patch_payload("text", "writes"))) == [
        ([serialize(expected), serialize(original)],)
    ]


def test_batch_patching_matches_reserializing_each_payload(spark):
    rng = random.Random(0)
    field_names = ["id", "genetics", "tests", "value", "calc_data"]

    def generate_value(depth: int):
        if depth == 0 or (depth < 4 and rng.random() < 0.7):
            return tuple(
                (rng.choice([*field_names, 7, -3, "12"]), generate_value(depth + 1))
                for _ in range(rng.randint(0, 3))
            )
        return rng.choice([None, True, 5, 2.5, *EDGE_CASE_TEXTS])

    def resolve_index(pairs: tuple, segment) -> int:
        return (
            segment
            if isinstance(segment, int)
            else max((i for i, (k, _) in enumerate(pairs) if k == segment), default=9)
        )

    def get_entries(node, *path) -> tuple:
        pairs = node if isinstance(node, tuple) else ()
        return (
            get_entries(
                dict(enumerate(pairs)).get(resolve_index(pairs, path[0]), (0, 0))[1],
                *path[1:],
            )
            if path
            else pairs
        )

    def set_at_path(node, path: tuple, new_value: str):
        if not path:
            return new_value
        pairs = get_entries(node)
        index = resolve_index(pairs, path[0])
        next_key = max((key + 1 for key, _ in pairs if isinstance(key, int)), default=0)
        key, old_value = (
            pairs[index]
            if index < len(pairs)
            else (next_key if isinstance(path[0], int) else path[0], None)
        )
        return (
            *pairs[:index],
            (key, set_at_path(old_value, path[1:], new_value)),
            *pairs[index + 1 :],
        )

    def generate_version(root: tuple) -> tuple[list[tuple], str]:
        targets = [
            (pos, "value", 0) for pos in range(len(get_entries(root, "calc_data")) + 2)
        ]
        if rng.random() < 0.8:
            targets = [
                (pos, name, 0)
                for pos in range(len(root))
                for name in rng.sample(field_names[:2], rng.randint(0, 2))
            ]
            for pos in range(len(root)):
                size = len(get_entries(root, pos, "tests"))
                targets += [
                    (pos, "tests", index)
                    for index in range(rng.randint(0, size), size + rng.randint(0, 2))
                ]
        writes = [(*target, rng.choice(EDGE_CASE_TEXTS)) for target in sorted(targets)]
        for pos, field, index, new_value in writes:
            path = {
                "value": ("calc_data", pos, field),
                "tests": (pos, field, index),
            }.get(field, (pos, field))
            root = set_at_path(root, path, new_value)
        return writes, serialize(root)

    cases = [
        (root, [generate_version(root) for _ in range(rng.randint(0, 2))])
        for root in (generate_value(0) for _ in range(3000))
    ]
    rows = [
        (serialize(root), [writes for writes, _ in versions])
        for root, versions in cases
    ]
    schema = "text string, writes array<array<struct<pos: int, field: string, at: int, text: string>>>"
    patched_df = spark.createDataFrame(rows, schema).select(
        patch_payload("text", "writes")
    )
    assert collect_rows(patched_df) == [
        ([expected for _, expected in versions],) for _, versions in cases
    ]
