import math
import random
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shedflow.llm import queries
from shedflow.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
    sample_training_texts,
)
from tests.llm.samples import make_documents_df, prose, table

SYLLABLES = {"aa": "ta ne ri mo lu", "bb": "sch ö kru ßen ach"}
TRAINING_ROWS = [
    (n, prose(random.Random(n), 60, SYLLABLES[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 5)
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(
            spark, [*TRAINING_ROWS, (20, None, "aa"), (21, "", "cc"), (22, "zzz", None)]
        )
    )


def reference_ppm_bits(training_texts: list[str], text: str, order: int = 3) -> float:
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + sample.encode() for sample in training_texts):
        for i in range(order, len(padded)):
            for length in range(order + 1):
                context_counts[padded[i - length : i]][padded[i]] += 1
    bits, padded = 0.0, b"\xff" * order + text.encode()
    for i in range(order, len(padded)):
        excluded = set()
        for counts in filter(
            None,
            (context_counts[padded[i - length : i]] for length in range(order, -1, -1)),
        ):
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits -= math.log2((counts[padded[i]] or len(counts)) / total)
            if padded[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm(model):
    texts = ["tane rimo", "", "schö kruach ta", "never seen: 日本語", "t"]
    training_sets = [
        [text for _, text, label in TRAINING_ROWS if label == lang]
        for lang in model.trees
    ]
    expected = [
        [reference_ppm_bits(training_texts, text) for training_texts in training_sets]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts, pa.binary())) == pytest.approx(
        np.array(expected)
    )


def test_large_model_retains_all_ngrams(spark):
    noise = "".join(random.Random(1).choices(string.printable, k=520_000))
    large_model = train_language_model(make_documents_df(spark, [(1, noise, "xx")]))
    assert len(large_model.trees["xx"].levels[-1].grams) > 500_000
    text = noise[::2500] + noise[-3000:]
    assert large_model.code_lengths(pa.array([text], pa.binary()))[
        0, 0
    ] == pytest.approx(reference_ppm_bits([noise], text))


def test_sampling_applies_per_language_quota_without_truncating_texts(spark):
    skewed_rows = [(n, "0123456789", "hot") for n in range(5000)]
    docs_df = make_documents_df(
        spark, [*skewed_rows, (1, "x" * 900, "long"), (2, "y", "rare")]
    )
    sizes = dict(
        sample_training_texts(docs_df, 1500)
        .groupBy("lang")
        .agg(F.sum(F.length("text")))
        .collect()
    )
    assert sizes == {"hot": pytest.approx(520, abs=20), "long": 900, "rare": 1}


def test_probabilities_sum_to_one_for_each_context(model):
    for tree in model.trees.values():
        for context in (b" ta", b"sch", b"xyz"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark, model):
    long_text = "schö ach " * 100 + "tane rimo lu " * 300_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3"),
        (None, "tane"),
        (5, "schö"),
        (5, "schö"),
        (6, long_text),
        (7, "日本語です"),
    ]
    docs_df = make_documents_df(spark, rows)
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions][:7] == [
        "und",
        "und",
        "und",
        "aa",
        "bb",
        "bb",
        "aa",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.select("doc_id").collect()] == [
        None,
        5,
        5,
        6,
    ]


def test_breaks_language_ties_alphabetically(spark):
    docs_df = make_documents_df(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    assert identify_languages(docs_df, train_language_model(docs_df)).first()[1:3] == (
        "aa",
        0.5,
    )


def test_handles_empty_input_and_empty_model(spark, model):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "word"), (2, None)])
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert filter_by_language(docs_df, empty_model).count() == 1


def test_predictions_are_accurate_on_held_out_documents(spark, corpus):
    expected_langs = {doc["doc_id"]: doc["lang"] for doc in table(corpus, "documents")}
    predictions = queries.language_predictions(spark, corpus).collect()
    assert len(predictions) == len(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
