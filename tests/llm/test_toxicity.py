import math
import random
from dataclasses import replace

import pytest
import xxhash
import zstandard

from shedflow.llm import queries
from shedflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.samples import make_documents_df, make_df, prose, table

# Synthetic placeholders for toxic words.
INSULTS = ["grubwart", "snizzle", "blorg", "fumpwit", "yuxx"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    texts = [
        " ".join([prose(rng, 80), *rng.sample(INSULTS, 3 * (n % 4 == 0))])
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (400, 1),
        (999, 1),
    ]
    return make_documents_df(
        spark, [*enumerate(texts), (400, None), (None, "x")]
    ), make_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return queries.fit_toxicity_model(*examples)


def test_scoring_and_filtering_handle_edge_case_rows(spark, model):
    long_text = prose(random.Random(2), 200_000)
    toxic_text = "Grubwart, SNIZZLE! blorg."
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {toxic_text}"),
        (None, toxic_text),
        (6, "ta"),
        (6, "ta"),
    ]
    docs_df = make_documents_df(spark, [*rows, (7, "x" * 300_000)])
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in scored_rows] == [0, 0, 0, 1, 1, 0, 0, 0]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.select("doc_id").collect()] == [
        1,
        2,
        3,
        6,
        6,
        7,
    ]


def test_scores_match_sliding_window_compression_reference(spark, model):
    def compressed_size(window: list[str], dictionary: bytes) -> int:
        bits = max(len(dictionary).bit_length(), 17)
        settings = {
            "search_log": 4,
            "min_match": 6,
            "hash_log": bits,
            "window_log": bits + 1,
        }
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                dictionary, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=zstandard.ZstdCompressionParameters(
                strategy=zstandard.STRATEGY_GREEDY, **settings
            ),
        )
        return len(
            compressor.compress(
                b"".join(xxhash.xxh3_128_digest(word.encode()) for word in window)
                + bytes(16)
            )
        )

    rng, (toxic, ordinary) = random.Random(3), vars(model.dictionaries).values()
    texts = [
        rng.sample([*prose(rng, 900).split(), *INSULTS * 5], size**2)
        for size in range(1, 30)
    ]
    scored_rows = score_toxicity(
        make_documents_df(spark, list(enumerate(map(" ".join, texts)))), model
    ).collect()
    for words, row in zip(texts, scored_rows, strict=True):
        windows = [
            words[start : start + 16] for start in range(0, max(len(words) - 4, 1), 12)
        ]
        gains = [
            max(
                compressed_size(w, ordinary)
                - compressed_size(w, toxic + ordinary)
                - model.noise,
                0,
            )
            for w in windows
        ]
        saved_bytes = max(sum(gains[start : start + 32]) for start in range(len(gains)))
        odds = (
            math.exp(model.intercept) * (1 + saved_bytes / 16) ** model.per_log_saving
        )
        odds *= len(windows) ** model.per_log_windows
        assert (row.saved_bytes, row.score) == (
            saved_bytes,
            pytest.approx(odds / (1 + odds)),
        )


def test_predictions_depend_on_both_dictionaries(spark, model):
    docs_df = make_documents_df(
        spark, [(1, prose(random.Random(4), 80)), (2, " ".join(INSULTS))]
    )
    for overrides, expected in [
        ({}, [0, 1]),
        ({"toxic": b""}, [0, 0]),
        ({"ordinary": b""}, [1, 1]),
    ]:
        modified_model = replace(
            model, dictionaries=replace(model.dictionaries, **overrides)
        )
        assert [
            row.predicted for row in score_toxicity(docs_df, modified_model).collect()
        ] == expected


def test_held_out_labels_do_not_leak_into_training(examples, model):
    docs_df, labels_df = examples
    flipped_labels_df = labels_df.selectExpr(
        "doc_id", f"IF({queries.HELD_OUT}, 1 - toxic, toxic) AS toxic"
    )
    assert (
        queries.fit_toxicity_model(docs_df.repartition(2), flipped_labels_df) == model
    )


def test_training_and_scoring_handle_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    empty_model = train_toxicity_model(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert (
        score_toxicity(make_documents_df(spark, [(1, " ".join(INSULTS))]), empty_model)
        .first()
        .score
        == 0
    )
    assert score_toxicity(empty_df, model).isEmpty()


def test_held_out_precision_and_recall_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {label["doc_id"]: label["toxic"] for label in table(data_dir, "labels")}
    held_out = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out)
    assert true_positives / sum(row.predicted for row in held_out) > 0.95
    assert true_positives / sum(labels[row.doc_id] for row in held_out) > 0.85
