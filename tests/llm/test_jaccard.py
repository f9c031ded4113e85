import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shedflow.llm import queries
from shedflow.llm.jaccard import JaccardJoin
from shedflow.llm.signature_tree import find_similar_sets
from tests.comparing import assert_same_rows
from tests.llm.samples import make_documents_df, prose, table


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return frozenset(
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> tuple[list[tuple], list[tuple]]:
    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in rows}
    canonical_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingles_by_id.items(), reverse=True)
        if shingle_set
    }
    pairs = [
        (*sorted((canonical_ids[a], canonical_ids[b])), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    component_ids = {
        doc_id: canonical_ids.get(shingle_set, doc_id)
        for doc_id, shingle_set in shingles_by_id.items()
    }
    for a, b, _ in pairs:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if component_id == high else component_id
            for doc_id, component_id in component_ids.items()
        }
    return [
        (
            doc_id,
            len(shingle_set),
            component_ids[doc_id],
            canonical_ids.get(shingle_set, doc_id),
        )
        for doc_id, shingle_set in shingles_by_id.items()
    ], pairs


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate near-duplicate groups by editing earlier texts in each group. Some groups share a long passage."""
    rng = random.Random(seed)
    passage, texts = prose(rng, 60), []
    for size in (2, 3, 5, 40, 1, 1, 1, 25):
        group = [(prose(rng, rng.randint(8, 90)) + f" {passage}" * (size % 2)).split()]
        while len(group) < size:
            words = list(rng.choice(group))
            words[rng.randrange(len(words))] = prose(rng, 1)
            group.append(words)
        texts += map(" ".join, group)
    return list(enumerate(rng.sample(texts, len(texts))))


@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=70),
    st.sampled_from([Fraction(1, 3), Fraction(4, 5), Fraction(1)]),
)
@settings(deadline=None, database=None)
def test_find_similar_sets_matches_brute_force(sets, threshold):
    left = np.arange(len(sets))
    right = np.arange(len(sets) // 2, len(sets))
    result = find_similar_sets(
        [np.array(sorted(elements)) for elements in sets], left, right, threshold
    )
    overlaps = [(i, j, len(sets[i] & sets[j])) for i in left for j in right if i != j]
    assert sorted(zip(*result)) == [
        (i, j, n) for i, j, n in overlaps if n >= threshold * len(sets[i] | sets[j])
    ]


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_join_with_small_tiles_matches_brute_force(spark, width, percent):
    rows = make_near_duplicates(width)
    join = JaccardJoin(
        make_documents_df(spark, rows), width, percent / 100, tile_shingles=400
    )
    components, pairs = brute_force(rows, width, percent)
    assert_same_rows(join.components(), components)
    assert_same_rows(join.pairs(), pairs)


def test_shared_passage_does_not_cause_candidate_explosion(spark, monkeypatch):
    passage = " ".join(f"w{n}" for n in range(250))
    rng = random.Random(1)
    unique_word_counts = [rng.randint(25, 60) for _ in range(4000)]
    rows = [
        (n, " ".join([passage, *(f"{n}-{k}" for k in range(size))]))
        for n, size in enumerate(unique_word_counts)
    ]
    original_compare = JaccardJoin._compare
    candidate_counts = []

    def count_and_compare(join, candidates_df, spanning):
        candidate_counts.append(candidates_df.count())
        return original_compare(join, candidates_df, spanning)

    monkeypatch.setattr(JaccardJoin, "_compare", count_and_compare)
    result_df = (
        JaccardJoin(make_documents_df(spark, rows), tile_shingles=30_000)
        .components()
        .select("doc_id", "component_id")
    )
    # Any two texts share 246 shingles, so they match if they have at most 61 unique words combined.
    matched_ids = {n for n, size in enumerate(unique_word_counts) if size + 25 <= 61}
    assert_same_rows(
        result_df, [(n, min(matched_ids) if n in matched_ids else n) for n, _ in rows]
    )
    assert sum(candidate_counts) < 1.1 * len(matched_ids)


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(1), 100_000)
    eight_words = "a b c d e f g h"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two  Words"),
        (5, "two\twords"),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, eight_words),
        (8, eight_words),
        (9, f"{eight_words} i"),
        (None, eight_words),
        (10, long_text),
        (11, f"{long_text} more"),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (4, "another text under a used id"), (None, "no id")]
    )
    join = JaccardJoin(docs_df)
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 7),
        (8, 8),
        (8, 8),
        (9, 8),
        (None, 8),
        (10, 10),
    ]
    assert_same_rows(
        join.components().select("doc_id", "component_id"),
        [*expected, (11, 10), (4, 4), (None, None)],
    )
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(n,) for n in (1, 2, 3, 4, 4, 6, 7, 8, 10, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_documents_df(spark, [])).components().isEmpty()


def test_corpus_components_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    components, _ = brute_force(
        [(doc["doc_id"], doc["text"]) for doc in table(data_dir, "documents")]
    )
    assert_same_rows(queries.near_duplicate_components(spark, data_dir), components)
