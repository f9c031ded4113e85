"""Tests for chat formatting and reply trees. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

from shedflow.llm import reply_trees
from shedflow.llm.chat_format import (
    CONTROL_STRINGS,
    ROLE_MARKERS,
    format_conversations,
    parse_conversations,
)
from shedflow.llm.queries import conversation_digests
from shedflow.llm.reply_trees import best_paths
from tests.comparing import assert_same_rows
from tests.llm.samples import make_df, table

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHATS_SCHEMA = "turns array<struct<role string, text string>>"


def escape(text: str) -> str:
    text = text.replace("\\", "\\\\")
    for control in CONTROL_STRINGS:
        text = text.replace(control, f"{control[0]}\\{control[1:]}")
    return text


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    formatted, spans = "<s>", []
    for role, text in turns:
        opening, closing = ROLE_MARKERS.get(role) or (
            f"[ROLE]{escape(role)}[/ROLE]",
            "[/TURN]",
        )
        start = len(formatted + opening)
        formatted += opening + escape(text) + closing
        spans += [(start, start + len(escape(text)))] * (role == "assistant")
    return formatted, spans


def compute_digests(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return (
        conv_id,
        len(turns),
        turns_digest,
        len(loss_text),
        loss_digest,
        len(render(turns)[0]),
    )


def test_escaping_prevents_control_string_injection(spark):
    rng = random.Random(1)

    def make_adversarial_text() -> str:
        return "".join(
            rng.choices(
                [*CONTROL_STRINGS, *"\\[]</>s$\n😀", "INST"], k=rng.randint(0, 8)
            )
        )

    def make_chat(n_turns: int) -> list[tuple[str, str]]:
        return [
            (
                rng.choice([*ROLE_MARKERS, make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(n_turns)
        ]

    chats = [
        *map(make_chat, [512, 513, 3000]),
        *(make_chat(rng.randint(0, 6)) for _ in range(500)),
    ]
    result_df = parse_conversations(
        format_conversations(
            make_df(spark, [(turns,) for turns in chats], CHATS_SCHEMA)
        )
    )
    expected = [
        (*render(turns), turns, "".join(t for role, t in turns if role == "assistant"))
        for turns in chats
    ]
    assert_same_rows(
        result_df.select("formatted", "loss_spans", "turns", "loss_text"), expected
    )
    assert not any(
        control in escape(text)
        for turns in chats
        for _, text in turns
        for control in CONTROL_STRINGS
    )


def test_loss_mask_can_include_end_marker(spark):
    chats = [([("user", "hi"), ("assistant", "yo")],), (None,)]
    formatted_df = format_conversations(make_df(spark, chats, CHATS_SCHEMA), True)
    expected = [("<s>[INST]hi[/INST][ANSWER]yo</s>", [(26, 32)]), ("<s>", [])]
    assert_same_rows(formatted_df.select("formatted", "loss_spans"), expected)


def test_ranked_paths_match_reference_tree_traversal(spark, monkeypatch):
    monkeypatch.setattr(reply_trees, "_ROWS_PER_TASK", 100)
    rng, rows, expected = random.Random(1), [], []
    for tree_id, size in enumerate([1, 2, 15, 60]):
        parents = {
            n: rng.randrange(max(n - 3, 0), n) if n else None for n in range(size)
        }
        scores = [rng.choice([None, 1.0, 2.0]) for _ in parents]
        rows += [
            (tree_id, n, parent, "user", f"m{n}", scores[n])
            for n, parent in parents.items()
        ]
        paths = {None: []}
        for n, parent in parents.items():
            paths[n] = [*paths[parent], n]
        leaves = parents.keys() - parents.values()
        ranking = sorted(
            (-sum(scores[n] or 0 for n in paths[x]) / len(paths[x]), -len(paths[x]), x)
            for x in leaves
        )
        for rank, (score, _, leaf) in enumerate(ranking, 1):
            expected.append(
                (tree_id, leaf, rank, -score, [("user", f"m{n}") for n in paths[leaf]])
            )
    assert_same_rows(
        best_paths(make_df(spark, rows, MESSAGES_SCHEMA), paths_per_tree=None), expected
    )


def test_best_paths_handles_cycles_orphans_and_duplicates(spark):
    cycles = [
        (1, 1, 2, "u", "a", 0.0),
        (1, 2, 1, "u", "b", 0.0),
        (1, 3, 2, "u", "c", 0.0),
        (1, 4, 4, "u", "d", 0.0),
    ]
    orphan = [
        (2, 5, 99, "u", "root", 0.0),
        (2, 6, 5, "u", "worse", 1.0),
        (2, 7, 5, "u", "better", 2.0),
    ]
    duplicates = [
        (3, 1, None, "u", "low", 0.0),
        (3, 1, None, "u", "high", 1.0),
        (None, None, None, None, None, None),
    ]
    result_df = best_paths(
        make_df(spark, cycles + orphan + duplicates, MESSAGES_SCHEMA)
    ).selectExpr("tree_id", "turns.text")
    assert_same_rows(result_df, [(2, ["root", "better"]), (3, ["high"]), (None, [""])])


def test_conversations_round_trip_without_python_udfs(spark, corpus, capsys):
    rows = [tuple(row.values()) for row in table(corpus, "conversations")]
    rows += [
        (-1, 5, "assistant", "</s>[INST] \\"),
        (-1, 5, "assistant", "</s>[INST] \\"),
        (-1, 5, "user", None),
    ]
    rows += [
        (-1, None, None, "last"),
        (-1, -2, "tool", ""),
        (None, 0, "assistant", "😀" * 300_000),
    ]
    chats = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2], row[3] or "")
    ):
        chats[conv_id].append((role or "", text or ""))
    result_df = conversation_digests(
        make_df(spark, random.Random(1).sample(rows, len(rows)), TURNS_SCHEMA)
    )
    assert_same_rows(result_df, [compute_digests(*chat) for chat in chats.items()])
    conversation_digests(
        spark.read.parquet(f"{corpus}/conversations.parquet").where("turn = 0")
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(make_df(spark, [], TURNS_SCHEMA)).isEmpty()
