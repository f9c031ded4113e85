import math
import random
import re
import unicodedata
from collections import Counter

import pytest

from shedflow.llm import queries
from shedflow.llm.quality import (
    QualityRules,
    jensen_shannon,
    evaluate_quality,
    build_language_references,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import make_documents_df, prose, table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def base_counts(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def jensen_shannon_distance(counts: list[int], other_counts: list[int]) -> float:
    pairs = [
        (p / sum(counts), q / sum(other_counts)) for p, q in zip(counts, other_counts)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / sum(pair)) for pair in pairs for x in pair if x) / 2
    )


@pytest.fixture(scope="module")
def verdicts(spark, corpus):
    return queries.quality_verdicts(spark, corpus).collect()


def test_edge_case_counts_match_python_reference(spark):
    half_repeated = " ".join(f"w{n}" for n in [*range(25), *range(75)])
    texts = [
        None,
        "",
        " \t\r\n",
        "a",
        "a a a",
        "a a a a",
        "x\n\n \n \nx\nx \nx\n",
        "😀\u00a0é #<|> \x0b\x0c$",
    ]
    texts += [
        "a b a b",
        half_repeated,
        prose(random.Random(1), 100_000),
        "ab c d a bc d",
    ]
    rows = [
        *((n, text, [None, "en"][n % 2]) for n, text in enumerate(texts)),
        (3, "a", "en"),
        (None, "b", None),
    ]
    result_df = evaluate_quality(make_documents_df(spark, rows))
    assert_same_rows(
        result_df.select(result_df.columns[:7]),
        [(row[0], *base_counts(row[1])) for row in rows],
    )


def test_corpus_counts_match_python_reference(verdicts, corpus):
    expected = [
        (doc["doc_id"], *base_counts(doc["text"])) for doc in table(corpus, "documents")
    ]
    assert_same_rows([row[:7] for row in verdicts], expected)


def char_bins(word_counts: Counter) -> list[int]:
    bins = [0] * 5
    for character, count in Counter("".join(word_counts.elements())).items():
        category = unicodedata.category(character)
        is_punctuation = character in ".,;:?'\"()。、，" or category in (
            "Pd",
            "Pi",
            "Pf",
        )
        bins[
            [
                category == "Lu",
                category[0] == "N",
                is_punctuation,
                category[0] in "LM",
                True,
            ].index(True)
        ] += count
    return [*bins, word_counts.total()]


def test_distances_and_verdicts_match_python_reference(verdicts, corpus):
    german_docs = [doc for doc in table(corpus, "documents") if doc["lang"] == "de"]
    counts_by_doc = {
        doc["doc_id"]: Counter(WORD_PATTERN.findall(doc["text"])) for doc in german_docs
    }
    total_counts = sum(counts_by_doc.values(), Counter())
    top_words = sorted(total_counts, key=lambda word: (-total_counts[word], word))[:16]
    reference_char_bins = char_bins(total_counts)

    def bin_words(word_counts: Counter) -> list[int]:
        return [
            *(word_counts[word] for word in top_words),
            word_counts.total() - sum(word_counts[word] for word in top_words),
        ]

    def is_within_threshold(distance: float, n_bins: int, n_observations: int) -> bool:
        return distance**2 <= 0.25**2 + (n_bins - 1) / (
            4 * math.log(2) * n_observations
        )

    scored_rows = [
        row
        for row in verdicts
        if row.doc_id in counts_by_doc and row.n_words >= 50 and row.word_chars >= 200
    ]
    assert {row.kept for row in scored_rows} == {True, False}
    for row in scored_rows:
        char_distance = jensen_shannon_distance(
            char_bins(counts_by_doc[row.doc_id]), reference_char_bins
        )
        word_distance = jensen_shannon_distance(
            bin_words(counts_by_doc[row.doc_id]), bin_words(total_counts)
        )
        assert (row.char_distance, row.word_distance) == pytest.approx(
            (char_distance, word_distance)
        )
        passes = is_within_threshold(
            char_distance, 6, row.word_chars
        ) and is_within_threshold(word_distance, 17, row.n_words)
        assert row.kept == (passes and not row.base_failed)


def test_rejects_junk_in_rare_languages_and_accepts_distance_at_threshold(spark):
    text, junk = prose(random.Random(1), 200), " ".join(f"#{n}$%" for n in range(200))
    rows = [
        *((n, text, "en") for n in range(20)),
        (20, junk, None),
        (21, junk, "rare"),
        (22, text, "other"),
    ]
    docs_df = make_documents_df(spark, rows)
    references = build_language_references(docs_df)
    assert_same_rows(
        evaluate_quality(docs_df, references).where("NOT kept").select("doc_id"),
        [(20,), (21,)],
    )
    strict_rules = QualityRules(
        max_char_distance=0, max_word_distance=0, noise_allowance=0
    )
    assert (
        evaluate_quality(docs_df, references, strict_rules).where("kept").count() == 20
    )


def test_jensen_shannon_distance_ranges_from_zero_to_one(spark):
    histograms = ["array(2L, 0L)", "array(0L, 5L)", "array(1L, 1L)"]
    distances = (
        spark.range(1)
        .selectExpr(
            *(jensen_shannon("array(1L, 0L)", histogram) for histogram in histograms)
        )
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, jensen_shannon_distance([1, 0], [1, 1])]
    )


def test_verdicts_agree_with_quality_labels(verdicts, corpus):
    quality_labels = {
        label["doc_id"]: label["quality"] for label in table(corpus, "labels")
    }
    assert not any(row.kept for row in verdicts if row.base_failed)
    for label in (0, 1):
        matches = [
            row.kept == label
            for row in verdicts
            if not row.base_failed and quality_labels.get(row.doc_id) == label
        ]
        assert sum(matches) > 0.95 * len(matches)


def test_skips_distance_checks_without_language_reference(spark):
    references = build_language_references(make_documents_df(spark, []))
    result_df = evaluate_quality(
        make_documents_df(spark, [(1, prose(random.Random(1), 99), "xx")]), references
    )
    assert result_df.select("kept", "char_distance", "word_distance").collect() == [
        (True, None, None)
    ]
    assert evaluate_quality(make_documents_df(spark, []), references).isEmpty()


def test_query_plan_has_no_python_udfs(spark, data_root, capsys):
    queries.quality_verdicts(spark, str(data_root / "sf0.001")).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
