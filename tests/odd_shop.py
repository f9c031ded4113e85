"""Generate a small random shop dataset in which nearly every row is an edge case.

All names, addresses and corrupted strings are synthetic test data.
"""

import json
import random
from pathlib import Path

from shedflow import schemas
from tests.building import (
    day,
    insert_statement,
    item,
    meta,
    post,
    make_request,
    serialize,
    make_upload,
    write_tables,
)
from tests.model.values import (
    GENETICS_LABEL,
    IDENTIFIER,
    TEST_LIST_LABELS,
    MAIN_TEST_LABEL,
    FINAL_RESULTS,
    PENDING_RESULTS,
)

TESTS = [
    "Ash",
    "Fog",
    "Moon (A)",
    "Crème",
    "Line 2",
    "İnk",
    "ΟΔΟΣ",
    *(f"Trait {letter}" for letter in "abcdef"),
]
EDGE_CASE_TEXTS = [
    *("", "0", " ", " A ", "a", "\0x\v", "\f", " ", "x\r", "two\nlines", "a\r\nb"),
    *("🐍", "NULL", "#x", "\\", "it's"),
    *(
        'q";i:0;',
        '"',
        '"x" y',
        "a,b",
        "};",
        "<b>Ash</b>",
        "%41%zz",
        "%<i>41",
        "%%4141",
        "a:1:{",
        "()",
        " )",
        "(x ($1",
    ),
    *(
        "ASH",
        "Asch",
        "crème",
        "Fg",
        "Fog [$3]",
        "Moon A",
        "<a ($1.00)>b",
        "0 ($2.50)",
        "${x}",
        "οδος",
    ),
]
NUMERIC_TEXTS = [
    *("0", "2", " 3\n", "-1", "007", "1.005", "-0.004"),
    *("1.", "1e3", "٣", "9" * 19, "1234567890", "12.5x", "", None),
]
RARE_LABELS = [
    "SNAKES/TESTS",
    "Add More Snakes/Tests.",
    "Customer",
    "mutation 2",
    "",
    "Snake #1 ID",
]
RESULTS = [
    *FINAL_RESULTS,
    *FINAL_RESULTS,
    *PENDING_RESULTS,
    "Select",
    "negative",
    " ",
    "",
    None,
]
STATUSES = ["wc-completed", "wc-processing", "wc-on-hold"] * 3 + [
    "wc-refunded",
    "trash",
    "",
]
PRODUCTS = [1020, 1020, 4403, 5962, 5593, *range(6000, 6012)]
TABLE_BY_ROLE = {
    "posts": "posts",
    "postmeta": "postmeta",
    "items": "order_items",
    "itemmeta": "order_itemmeta",
}

DUMP_STATEMENTS = {
    "items": [
        "insert  into`t`values(1,'a','b',2),( -002 ,'\\0\\b\\n\\r\\t\\Z\\z\\\\n\\\\\\'''','x;y',3)",
        "-- note;\n--\nINSERT INTO `t` VALUES (4,'\n-- kept','''',9223372036854775807)",
        "INSERT INTO `t` VALUES (5,'a','b',9223372036854775808)",
        "INSERT INTO `t` VALUES (6,'a','b',1),(7,'a',NULL,1)",
        "INSERT INTO `t` VALUES ('8','a','b',1)",
        "INSERT INTO `t` VALUES (9,1,'b',1)",
        "INSERT INTO `t` VALUES (10,'a','b')",
        "INSERT INTO `t` VALUES (11,'a','b',1.5)",
        "INSERT INTO `t` VALUES (12,'a','b',1),",
        "INSERT IGNORE INTO `t` VALUES (13,'a','b',1)",
        "INSERT INTO `t` (`order_id`,`order_id`,`order_item_name`,`order_item_type`) VALUES (14,1,'a','b')",
        "INSERT INTO `t` VALUES (15,'cut;\nshort','b',1)",
        "REPLACE INTO `t` VALUES (16,'a','b',1)",
    ],
    "postmeta": [
        "INSERT INTO `t` VALUES (1,2,null,'NULL'),(1,3,'copy',NULL)",
        "INSERT INTO `t` VALUES (NULL,2,'a','b')",
    ],
}


class _ShopDataGenerator(random.Random):
    def pick(self, *options):
        return self.choice(options)

    def some(self, factory, max_count: int, min_count: int = 0) -> list:
        return [factory() for _ in range(self.randint(min_count, max_count))]

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.15 else default

    def text(self) -> str:
        return self.choice(EDGE_CASE_TEXTS)

    def test(self) -> str:
        return self.mostly(self.choice(TESTS[: self.pick(3, 3, 13)]), *EDGE_CASE_TEXTS)

    def animal(self) -> str:
        return self.mostly(self.pick("A", "a", "B", " A", "C"), *EDGE_CASE_TEXTS)

    def time(self, start_day: int = 0, end_day: int = 120):
        return day(
            self.randint(start_day, end_day)
            + self.pick(0, 0.5000001, 0.5000001, 0.99999999)
        )

    def junk(self, default):
        return self.mostly(default, None, True, 7, 2.5, "", [], ["nested"])

    def damaged(self, text: str) -> str | None:
        corrupted = (
            text[:-1],
            text + " ",
            text + text,
            text.replace("s:", "s:1", 1),
            text.replace("a:", "a:1", 1),
        )
        return self.mostly(
            text,
            *corrupted,
            None,
            "",
            "a:0:{}",
            "i:5;",
            "a:1:{d:1;i:1;}",
            "a:1:{a:0:{}i:1;}",
            "a:0:{}}",
        )

    def record(self, **values) -> tuple:
        pairs = [
            (name, self.junk(value))
            for name, value in values.items()
            if self.random() > 0.04
        ]
        return tuple(
            self.mostly(
                pairs,
                [("extra", [1.5, None]), *pairs],
                [(next(iter(values)), "hidden"), *pairs],
            )
        )

    def panel(self) -> str | None:
        def make_specimen():
            tests = tuple(
                (self.randint(0, 30), self.junk(test))
                for test in self.some(self.test, self.pick(3, 3, 12))
            )
            price = self.pick(30, 44.5, "58.00", *NUMERIC_TEXTS[3:7])
            return self.junk(
                self.record(
                    id=self.animal(), genetics=self.genetics(), tests=tests, price=price
                )
            )

        return self.damaged(serialize(self.some(make_specimen, 4)))

    def genetics(self) -> str:
        return self.mostly(
            f"{self.pick('het', '50% het', '')} {self.test()}", *EDGE_CASE_TEXTS
        )

    def field(self) -> tuple[str, str]:
        label = self.pick(
            *[IDENTIFIER, MAIN_TEST_LABEL, *TEST_LIST_LABELS] * 3,
            GENETICS_LABEL,
            GENETICS_LABEL,
            "Add Secondary Test",
            "Comment",
            "Total",
        )
        label = self.mostly(label, *RARE_LABELS)
        if label in (IDENTIFIER, GENETICS_LABEL):
            return label, self.animal() if label == IDENTIFIER else self.genetics()
        tests = self.some(
            lambda: self.test() + self.pick("", "", " ($12.00)", " [$5]", " ($1.50) )"),
            3,
        )
        joined = self.pick(",", ", ").join(tests)
        return label, self.pick(
            f"({joined}) 24",
            f"({joined}) 24",
            f"({joined})7",
            f"({joined})\f1\n",
            joined,
        )

    def fields(self) -> list[tuple[str, str]]:
        return self.mostly([(IDENTIFIER, self.animal())], []) + self.some(
            self.field, 12
        )

    def calculator(self) -> str | None:
        data = [
            self.mostly({"label": key, "value": value}, self.record(label=key))
            for key, value in self.fields()
        ]
        payload = self.record(
            product_id=self.pick(1020, 5593, " 5593"),
            calc_data=data,
            ccb_total=self.pick(0, 1, 3.5),
        )
        return self.damaged(serialize(payload))

    def item_rows(self, item_id: int) -> list[tuple]:
        def make_result():
            position = self.mostly(
                f"{self.randint(1, 2)}_{self.randint(0, 2)}",
                "01_0",
                "1_",
                "0_0",
                "1_0\n",
            )
            return (
                f"_{self.pick('sub', 'sub', 'main')}_test_result_{position}",
                self.choice(RESULTS),
            )

        rows = [
            (
                "_product_id",
                self.mostly(str(self.choice(PRODUCTS[:7])), *NUMERIC_TEXTS),
            ),
            (None, "x"),
        ]
        rows += [
            (key, self.choice(NUMERIC_TEXTS))
            for key in ("_qty", "_line_total", "_line_subtotal", "_qty")
        ]
        rows += self.some(make_result, 12)
        for kind in self.choices("ppccf", k=self.pick(1, 1, 2, 3)):
            if kind == "f":
                rows += [
                    ("_gravity_forms_history", self.mostly("x", "", None)),
                    *self.fields(),
                ]
            else:
                rows.append(
                    ("snakes_panel", self.panel())
                    if kind == "p"
                    else ("ccb_calculator", self.calculator())
                )
        return [
            (item_id, *row)
            for row in rows + self.mostly([], [("_snakes_panel_backup", "old")])
        ]

    def order_rows(self, post_id: int) -> list[tuple]:
        values = {
            "_customer_user": self.pick(
                "7", "7", "0", str(self.randint(1, 60)), self.choice(NUMERIC_TEXTS)
            ),
            "_billing_first_name": self.text(),
            "_billing_last_name": self.text(),
            "_billing_email": self.mostly(
                f"{self.pick('k', ' K')}{self.randint(1, 150)}@x.example", "k", ""
            ),
            "_billing_phone": self.mostly(
                f"555{self.pick('-', ' ', '')}{self.randint(1000, 1150)}",
                "123456",
                None,
            ),
            "_order_total": self.choice(NUMERIC_TEXTS),
            "_refund_amount": self.choice(NUMERIC_TEXTS),
        }
        rows = [
            (post_id, key, value)
            for key, value in values.items()
            if self.random() > 0.1
        ]
        return rows + self.mostly(
            [],
            [(post_id, self.choice(list(values)), None)],
            [(post_id, None, None)] * 2,
        )

    def product_rows(self, product_id: int) -> list[tuple]:
        tests = (
            TESTS
            if product_id < 6000
            else self.some(lambda: self.junk(self.test()), self.pick(1, 6), 1)
        )
        tiers = self.some(
            lambda: (
                self.pick(0, 1, 1, 2, 3, "2", "x"),
                self.pick(30, 44.5, "10.005", "-3", "x"),
            ),
            6,
            3,
        )
        serialized_arrays = {
            "_snake_tests": serialize(tests),
            "_snake_recessive_tests": serialize(self.some(self.test, 3)),
            "_snake_pricing": serialize(tuple(tiers)),
        }
        values = {
            key: text if product_id < 6006 else self.damaged(text)
            for key, text in serialized_arrays.items()
        }
        values["_snake_full_panel_threshold"] = (
            "4" if product_id < 6000 else self.pick("3", "2", "1", "-1", "0", "x")
        )
        values["_price"] = self.choice(NUMERIC_TEXTS)
        return [(product_id, *row) for row in values.items()]

    def post_rows(self, post_id: int) -> list[tuple]:
        return (
            self.product_rows(post_id)
            if post_id in PRODUCTS
            else self.order_rows(post_id)
        )

    def meta_of(self, owner_ids, row_factory, entity: str | None = None) -> list[dict]:
        rows = meta(
            *(row for owner_id in owner_ids for row in row_factory(owner_id)),
            entity=entity,
        )
        return self.sample(rows, len(rows))

    def posts(self, ids: list[int], last_day: int) -> list[dict]:
        def make_random_post(post_id: int) -> dict:
            post_type = self.pick(*["shop_order"] * 5, "shop_order_refund", "page")
            return post(
                post_id,
                post_type,
                self.mostly(self.time(0, last_day), None),
                post_status=self.choice(STATUSES),
                post_parent=(
                    self.mostly(self.choice(ids), 0)
                    if post_type == "shop_order_refund"
                    else 0
                ),
                post_excerpt=self.mostly("", *EDGE_CASE_TEXTS),
                guid=str(self.random()),
            )

        return [make_random_post(post_id) for post_id in ids]

    def items(self, ids: list[int], order_ids: list[int]) -> list[dict]:
        parent_ids = [
            self.mostly(self.choice(order_ids), order_ids[0], 999) for _ in ids
        ]
        return [
            item(i, parent_id, self.mostly("line_item", "fee"), self.text())
            for i, parent_id in zip(ids, parent_ids)
        ]

    def extract(self, last_day: int, size: int) -> dict[str, list[dict]]:
        post_ids = self.sample(range(-2, 140), size)
        item_ids = self.sample(range(-2, 460), 3 * size)
        return {
            "posts": self.posts(post_ids, last_day),
            "postmeta": self.meta_of([*post_ids[2:], 998], self.order_rows, "post"),
            "order_items": self.items(item_ids, [*post_ids, *range(1, 9)]),
            "order_itemmeta": self.meta_of(
                [*item_ids[9:], 998], self.item_rows, "item"
            ),
        }

    def deliveries(self) -> list[tuple]:
        files = [
            (None, "wc_orders_posts.sql", "INSERT"),
            (2, "wc_orders_posts.sql ", ""),
            (2, "notes.sql", None),
        ]
        for delivery_no in (1, 6):
            extract = self.extract(200 + 40 * delivery_no, 15)
            for role, table in TABLE_BY_ROLE.items():
                rows, columns = extract[table], list(schemas.TABLE_SCHEMAS[table])
                overlap = [
                    row | {"meta_value": "overlap", "guid": "overlap"}
                    for row in rows[:3]
                ]
                reordered_insert = insert_statement(
                    table, overlap, self.sample(columns, len(columns))
                )
                files.append(
                    (
                        delivery_no,
                        f"a_wc_orders_{role}.sql",
                        "\ufeff" + insert_statement(table, rows)[:-2],
                    )
                )
                name = f"{self.pick('B', 'b')}_WC_ORDERS_{role}.SQL"
                files.append(
                    (delivery_no, name, reordered_insert.replace(";\n", "; \r\n"))
                )
        timestamps = (
            "2025-02-30 00:00:00",
            "2025-01-01 24:00:00",
            "2025-1-1 00:00:00",
            "0999-12-31 23:59:59",
        )
        post_inserts = [
            insert_statement("posts", [post(i, at=timestamp)])
            for i, timestamp in enumerate(timestamps)
        ]
        post_inserts.append(insert_statement("posts", [post(9, menu_order=2**31)]))
        edge_case_dumps = {
            role: ";\n".join(statements) for role, statements in DUMP_STATEMENTS.items()
        } | {"posts": "".join(post_inserts)}
        files += [
            (3, f"wc_orders_{role}.sql", edge_case_dumps.get(role))
            for role in TABLE_BY_ROLE
        ]
        files += [(7, f"wc_orders_{role}.sql", None) for role in TABLE_BY_ROLE]
        return [*files, (4, "wc_orders_posts_wc_orders_items.sql", "")]

    def csv(self, header: list[str], cell_factory, max_rows: int) -> str | None:
        def format_cell(text: str) -> str:
            quoted = '"' + text.replace('"', '""') + '"'
            return self.mostly(
                self.pick(text, quoted),
                quoted[:-1],
                quoted + "x",
                " " + quoted,
                f" {text} ",
            )

        columns = self.sample(header, len(header))
        columns = self.mostly(columns, columns[1:], columns + columns[:2])
        rows = [
            columns,
            *self.some(
                lambda: [cell_factory(column) for column in columns][
                    : self.mostly(9, 0, 1)
                ],
                max_rows,
            ),
        ]
        text = "".join(
            ",".join(map(format_cell, row)) + self.pick("\n", "\r\n") for row in rows
        )
        return self.mostly(
            self.pick(text, text.rstrip("\r\n"), "\ufeff" + text, text + "\n"),
            None,
            "",
            "\n " + text,
        )

    def result_cell(self, column: str) -> str:
        position = f"{self.pick('S', 'S', 'M')}_{self.randint(1, 2)}_{self.pick('0', '1', '01')}"
        key = f"{self.pick(5, self.randint(0, 60))}-{position}"
        if column == "Unique ID":
            return self.mostly(
                key,
                "7",
                "-",
                "5-X_1_0",
                "a-S_1_0",
                "5-S_1_0_0",
                "5-S_1_" + "1" * 10,
                "00-S_1_0",
            )
        return self.choice(RESULTS[:-1]) if column == "Result" else self.text()

    def options(self) -> str | None:
        def make_option():
            return self.junk({"optionText": self.junk(self.test())})

        def make_group():
            return self.junk(
                {
                    "options": self.mostly(
                        self.some(make_option, 4), "[1]", {"0": 1}, None
                    )
                }
            )

        groups = self.some(make_group, 6, 4)
        text = json.dumps(
            {"calculators": [{"ccb_fields": ["intro", {"groupElements": groups}]}]}
        )
        invalid = (
            text[:-1],
            text + "]",
            f"{text},{text}",
            text.replace('"', "'"),
            None,
        )
        return self.pick(text, text, f"﻿ {text}\n", *invalid)

    def uploads(self) -> list[dict]:
        ids = iter(self.sample(range(1, 999), 400))

        def make_intake_cell(column: str) -> str:
            tests = self.some(lambda: self.pick(str, str.upper)(self.test()), 6)
            return ",".join(tests) if column == "Test" else self.text()

        rows = [
            make_upload(next(ids), "dump", text, delivery_no=no, file_name=name)
            for no, name, text in self.deliveries()
        ]
        for _ in range(40):
            results_csv = self.csv(
                ["Unique ID", "Result", "Test"], self.result_cell, 25
            )
            intake_csv = self.csv(
                ["Snake ID", "Known Genetics", "Test"], make_intake_cell, 6
            )
            rows.append(
                make_upload(next(ids), "results", results_csv, self.time(100, 104))
            )
            rows.append(
                make_upload(
                    next(ids),
                    "intake",
                    intake_csv,
                    product_id=self.mostly(self.choice(PRODUCTS), None, 1),
                )
            )
            rows.append(make_upload(next(ids), "options", self.options()))
        return rows

    def requests(self) -> list[dict]:
        def pick_position(max_position: int) -> int | None:
            return self.mostly(self.randint(0, max_position), None, -1, 40)

        def pick_target_id() -> int | None:
            return self.mostly(
                self.pick(5, self.randint(1, 40), self.randint(1, 40)),
                None,
                0,
                -1,
                9999,
            )

        def maybe_omit(text: str) -> str | None:
            return self.pick(text, text, None, None, "")

        def make_tier() -> str:
            return "=".join(self.choices(NUMERIC_TEXTS[:8], k=self.randint(1, 3)))

        factories = {
            "set_result": lambda: {
                "item_id": pick_target_id(),
                "kind": self.mostly("S", "M", "s", None),
                "specimen_no": pick_position(1),
                "test_idx": pick_position(1),
                "new_value": self.mostly(
                    self.pick("Negative", *RESULTS), *EDGE_CASE_TEXTS
                ),
            },
            "edit": lambda: {
                "item_id": pick_target_id(),
                "pos": pick_position(2),
                "sub_pos": pick_position(5),
                "field_name": self.mostly(
                    self.pick("tests", "subtest"), "id", "genetics", "value", None
                ),
                "new_value": self.mostly(
                    self.test(), None, "", "x, y", "() 3", "(a,,b)  12", "(a) 1\n"
                ),
            },
            "save_product": lambda: {
                "post_id": self.mostly(self.choice(PRODUCTS), None, 5),
                "tests_text": maybe_omit("\r\n".join(self.some(self.test, 4))),
                "recessives_text": maybe_omit("\n".join(self.some(self.text, 3))),
                "pricing_text": maybe_omit(",".join(self.some(make_tier, 7))),
                "threshold_text": maybe_omit(self.choice(NUMERIC_TEXTS)),
            },
            "export": lambda: {
                "start_date": self.pick(None, self.time(0, 70).date()),
                "end_date": self.pick(None, self.time().date()),
                "order_status": self.pick(None, "", self.choice(STATUSES)),
                "customer_id": self.pick(None, None, 0, 7, 2, -1),
            },
            "notify_results": lambda: {"post_id": pick_target_id()},
            "notify_completed": lambda: {
                "post_id": pick_target_id(),
                "opt_in": self.pick("yes", "Yes", None),
            },
        }
        kinds = self.choices(list(factories), [30, 60, 3, 8, 4, 4], k=1200)
        rows = [
            make_request(i, kind, self.time(100, 104), **factories[kind]())
            for i, kind in enumerate(kinds)
        ]
        return rows + self.sample(rows, 150)

    def cart_line(self, line_id: int) -> dict:
        def make_specimen() -> dict | None:
            tests = self.mostly(
                self.some(self.test, 5, 1), None, [], TESTS, ["Ash", None]
            )
            mode = self.pick("manual", "manual", "all", "recessive", "none", None)
            values = {
                "specimen_id": self.mostly(self.animal(), None),
                "genetics": self.text(),
                "pick_mode": mode,
            }
            return None if self.random() < 0.03 else values | {"tests": tests}

        lines = [
            self.mostly("SNAKES/TESTS", "\nx SNAKES/TESTS", "x\nSNAKES/TESTS"),
            *map(" ".join, self.fields()),
        ]
        lines.append(self.pick("a, b 00", "Total 0", "5"))
        return {
            "cart_line_id": line_id,
            "added_at": self.time(0, 3),
            "cart_key": self.pick("k", "K", "", str(self.randint(1, 60))),
            "product_id": self.mostly(self.choice(PRODUCTS), 1020, 1),
            "quantity": self.mostly(self.randint(1, 3), 0, -1),
            "order_item_id": self.pick(None, 5, 9999, self.randint(1, 300)),
            "specimens": self.mostly(self.some(make_specimen, 3), None),
            "display_text": self.mostly(self.pick("\n", "\r\n").join(lines), None),
        }

    def user(self, user_id: int) -> dict:
        def make_meta_entry() -> dict | None:
            key = self.pick("first_name", "first_name", "last_name", None)
            value = self.mostly(self.test(), None)
            return self.mostly(
                {
                    "meta_id": self.pick(1, 2, None),
                    "meta_key": key,
                    "meta_value": value,
                },
                None,
            )

        role = self.mostly("customer", "Customer", None)
        entries = self.mostly(self.some(make_meta_entry, 5), None)
        return {
            "user_id": user_id,
            "email": f"{user_id}@x.example",
            "user_role": role,
            "meta": entries,
        }


def _generate_results_around_notifications(
    post_ids: list[int], item_ids: list[int]
) -> list[dict]:
    """Generate a notification request per order, plus results entered before, at and after the notification time."""
    notifications = [
        make_request(2000 + i, "notify_results", day(105), post_id=post_id)
        for i, post_id in enumerate(post_ids)
    ]
    result_keys = [
        {"item_id": item_id, "kind": "S", "specimen_no": 1, "test_idx": 0}
        for item_id in item_ids[:151]
    ] * 2
    return notifications + [
        make_request(
            3000 + i,
            "set_result",
            day(104 + i % 3),
            new_value=["Negative", ""][i % 2],
            **result_key,
        )
        for i, result_key in enumerate(result_keys)
    ]


def _generate_embedded_id_rows(staged: dict[str, list[dict]]) -> list[dict]:
    """Generate a calculator order reference and a refunded item reference per staged item, most of them correct."""
    generator = _ShopDataGenerator(0)
    parent_by_post = {row["id"]: row["post_parent"] for row in staged["posts"]}
    item_by_order = {
        row["order_id"]: row["order_item_id"] for row in staged["order_items"]
    }
    rows = []
    for item_id, _, _, order_id in map(dict.values, staged["order_items"]):
        payload = generator.record(
            order_id=generator.pick(order_id, order_id, f" {order_id}", 3),
            note=generator.text(),
        )
        rows.append((item_id, "ccb_calculator", generator.damaged(serialize(payload))))
        rows.append(
            (
                item_id,
                "_refunded_item_id",
                generator.mostly(
                    str(item_by_order.get(parent_by_post.get(order_id), 3)),
                    *NUMERIC_TEXTS,
                ),
            )
        )
    return [
        row | {"meta_id": row["meta_id"] + 10**6} for row in meta(*rows, entity="item")
    ]


def write_edge_case_shop(folder: Path, seed: int) -> str:
    generator = _ShopDataGenerator(seed)
    post_ids = generator.sample(range(-2, 110), 95)
    item_ids = generator.sample(range(-2, 400), 360)
    staged = generator.extract(200, 60)
    mappings = [
        {
            "old_id": old,
            "new_id": generator.pick(old, old, generator.randint(1, id_limit + 20), 3),
            "entity": entity,
        }
        for entity, id_limit in (("post", 140), ("item", 460))
        for old in generator.sample(range(id_limit), id_limit // 3)
    ]
    return write_tables(
        folder,
        posts=generator.posts(post_ids, 120)
        + [post(i, "product", post_content=generator.text()) for i in PRODUCTS[1:]],
        postmeta=generator.meta_of([*range(112), *PRODUCTS[1:]], generator.post_rows),
        order_items=generator.items(item_ids, post_ids),
        order_itemmeta=generator.meta_of(range(-2, 395), generator.item_rows),
        staged_posts=staged["posts"],
        staged_items=staged["order_items"],
        staged_meta=staged["postmeta"]
        + staged["order_itemmeta"]
        + _generate_embedded_id_rows(staged),
        id_map=mappings,
        uploads=generator.uploads(),
        admin_requests=generator.requests()
        + _generate_results_around_notifications(post_ids, item_ids),
        cart_lines=[
            generator.cart_line(line_id)
            for line_id in generator.sample(range(999), 300)
        ],
        shop_users=[
            generator.user(user_id) for user_id in generator.sample(range(999), 120)
        ],
    )
