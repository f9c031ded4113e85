"""Tests for URL filtering. All hostnames are synthetic."""

import itertools
import math
import random
from collections import Counter

import pytest

from shedflow.llm import queries
from shedflow.llm.segmentation import (
    UNKNOWN_LETTER_COST,
    viterbi_segment,
    count_unigrams,
    segment_names,
)
from shedflow.llm.url_filter import (
    drop_blocked,
    classify_urls,
    label_by_keywords,
    split_urls,
    train_url_model,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import make_documents_df, make_df, table

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
BENIGN_WORDS = (
    "essex news garden recipes history library river school travel museum".split()
)
SPAM_WORDS = "bonus lucky spins vegas".split()


def split_url(url: str | None) -> tuple[str, str]:
    host_and_path = (url or "").partition("://")[2].partition("?")[0].partition("#")[0]
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


def find_longest_matching_rule(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    longest = max(
        matches,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (longest[0] + longest[1], longest[2]) if longest else (None, None)


@pytest.fixture(scope="module")
def unigrams(spark):
    texts = [
        " ".join(BENIGN_WORDS + SPAM_WORDS).title(),
        "best online, example com",
        None,
        "",
        "x" * 100_000,
    ]
    return count_unigrams(
        make_documents_df(spark, list(enumerate(texts * 5))), ["casino", "sex"]
    )


@pytest.fixture(scope="module")
def examples(spark, unigrams):
    rng = random.Random(1)

    def make_url(words: list[str], *keywords: str) -> str:
        return f"https://{''.join([*rng.sample(words, 2), *keywords])}.example/{'-'.join(rng.sample(words, 2))}"

    urls = [
        make_url(SPAM_WORDS, "casino") if n % 10 == 0 else make_url(BENIGN_WORDS)
        for n in range(300)
    ]
    return label_by_keywords(
        split_urls(make_df(spark, list(enumerate(urls)), PAGES), unigrams)
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_url_model(examples)


def test_viterbi_segment_matches_brute_force_minimum_cost():
    rng = random.Random(1)
    for _ in range(300):
        name = "".join(rng.choices("abc", k=rng.randint(1, 9)))
        vocab_costs = {
            "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 30) * 1000
            for _ in range(9)
        }
        spans = list(itertools.combinations(range(len(name) + 1), 2))
        words = {name[start:stop] for start, stop in spans}
        costs = {
            word: min(
                vocab_costs.get(word, math.inf), 9000 + UNKNOWN_LETTER_COST * len(word)
            )
            for word in words
        }
        splits = (
            split
            for n in range(len(name))
            for split in itertools.combinations(range(1, len(name)), n)
        )
        min_cost = min(
            sum(costs[name[a:b]] for a, b in itertools.pairwise([0, *split, len(name)]))
            for split in splits
        )
        actual = viterbi_segment(
            name,
            [
                (a, b, vocab_costs[name[a:b]])
                for a, b in spans
                if name[a:b] in vocab_costs
            ],
            9000,
        )
        assert "".join(actual) == name and sum(map(costs.get, actual)) == min_cost


def test_segment_names_splits_known_words_and_preserves_unknown_substrings(
    spark, unigrams
):
    expected = [
        ["best", "online", "casino"],
        ["essex", "news"],
        ["q𝐳é", "casino"],
        ["zzz"],
        ["river", "news"] * 3000,
    ]
    names_df = make_df(
        spark,
        [*(("".join(words),) for words in expected * 2), ("",), (None,)],
        "name string",
    )
    assert_same_rows(
        segment_names(names_df, unigrams),
        [("".join(words), words) for words in expected],
    )


def test_scores_match_naive_bayes_reference(spark, examples, model):
    def get_tokens(row) -> list[tuple]:
        return [
            (column, word)
            for column in ("host_words", "path_words")
            for word in row[column]
        ]

    rows = examples.collect()
    counts = [
        Counter(
            token for row in rows if row.blocked == label for token in get_tokens(row)
        )
        for label in (False, True)
    ]
    vocabulary = counts[0] + counts[1]

    def joint_score(row, label: bool) -> float:
        alpha = counts[label].total() / vocabulary.total()
        likelihoods = (
            (counts[label][t] + alpha)
            / (counts[label].total() + alpha * len(vocabulary))
            for t in get_tokens(row)
        )
        return sum(example.blocked == label for example in rows) * math.prod(
            likelihoods
        )

    for row in classify_urls(examples, make_df(spark, [], RULES), model).collect():
        assert row.score == pytest.approx(
            joint_score(row, True) / (joint_score(row, True) + joint_score(row, False)),
            rel=1e-4,
        )
        assert row.verdict == ("block" if row.page_id % 10 == 0 else "allow")


def test_unseen_hosts_are_classified_by_learned_tokens_not_keywords(
    spark, unigrams, model
):
    verdicts = {
        "http://luckyvegasspins.example/": "block",
        "http://qq.example/lucky%62onus": "block",
        "http://essexmuseum.example/": "allow",
        "http://casinohistorymuseum.example/library/travel": "allow",
        "http://unheard.of/": "allow",
    }
    urls_df = split_urls(make_df(spark, list(enumerate(verdicts)), PAGES), unigrams)
    classified_df = classify_urls(urls_df, make_df(spark, [], RULES), model)
    assert_same_rows(
        classified_df.select("page_id", "verdict"), enumerate(verdicts.values())
    )


@pytest.mark.usefixtures("many_tasks")
def test_edge_case_urls_use_longest_matching_rule(spark, unigrams, model):
    rules = [
        (rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES
    ]
    rules += [
        ("a.org", "/x", "allow"),
        ("org", "/xyz", "block"),
        ("b.org", "", "allow"),
        ("b.org", "", "block"),
    ]
    hosts = [
        "com",
        "xcom",
        "WWW.Example.COM",
        "m.www.example.com",
        "badexample.com",
        "É.net",
        "u@a.com:80",
        "a.org",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/1?a=/b#c",
        "/EN/",
        "?/en/",
        "#x/",
        "/es/%zz",
        "/xyz",
        "/a://b.net/fr/\n",
    ]
    urls = [f"x://{host}{path}" for host in [*hosts, "b.org", ""] for path in paths]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        f"http://{'a.' * 20_000}net/fr/{'b/' * 20_000}",
    ]
    pages = [*enumerate(urls), (0, urls[1]), (0, urls[1]), (None, urls[1])]
    rules_df = make_df(
        spark,
        [
            *rules,
            *rules,
            (None, "/", "block"),
            ("xcom", "/", None),
            ("B.ORG", None, "allow"),
        ],
        RULES,
    )

    def build_expected_row(page_id: int | None, url: str | None) -> tuple:
        rule, verdict = find_longest_matching_rule(*split_url(url), rules)
        return page_id, *split_url(url), rule, verdict or "allow"

    classified_df = classify_urls(
        split_urls(make_df(spark, pages, PAGES), unigrams), rules_df, model
    )
    assert_same_rows(
        classified_df.select(classified_df.columns[:5]),
        itertools.starmap(build_expected_row, pages),
    )


def test_drop_blocked_filters_by_url_and_preserves_columns(spark, unigrams, model):
    allowed = [
        "http://river.example/news",
        "http://river.example/news",
        "http://casino.example/help/1",
        None,
        "",
    ]
    blocked = [
        "http://LuckyCasino.example/bonus?from=1",
        "http://river.example/private/1#top",
    ]
    pages_df = make_df(
        spark,
        [(n % 2 or None, url, n) for n, url in enumerate(allowed + blocked)],
        f"{PAGES}, n int",
    )
    rules_df = make_df(
        spark,
        [
            ("river.example", "/private/", "block"),
            ("casino.example", "/help/", "allow"),
        ],
        RULES,
    )
    classified_df = classify_urls(split_urls(pages_df, unigrams), rules_df, model)
    filtered_df = drop_blocked(pages_df, classified_df)
    assert filtered_df.columns == pages_df.columns
    assert_same_rows(filtered_df, pages_df.where(f"n < {len(allowed)}"))
    assert_same_rows(drop_blocked(pages_df, classified_df.limit(0)), pages_df)


@pytest.mark.parametrize("urls", [[], ["http://river.example/", None]])
def test_model_allows_all_urls_without_blocked_examples(spark, tmp_path, urls):
    pages_df = make_df(
        spark, [(n, url, None) for n, url in enumerate(urls)], f"{PAGES}, html string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    classified_df = queries.url_verdicts(spark, str(tmp_path))
    assert_same_rows(
        classified_df.select("verdict", "score"), [("allow", 0.0)] * len(urls)
    )


def test_url_verdicts_applies_rules_then_blocks_only_spam_hosts(spark, corpus):
    rules = [
        (rule["host"], rule["path"], rule["verdict"]) for rule in queries.URL_RULES
    ]

    def build_expected_row(page: dict) -> tuple:
        host, path = split_url(page["url"])
        rule, verdict = find_longest_matching_rule(host, path, rules)
        # Only spam hosts contain a hyphen in the sample data. Hyphens are not tokens, so this does not leak the label.
        return (
            page["page_id"],
            host,
            path,
            rule,
            verdict or ("block" if "-" in host else "allow"),
        )

    classified_df = queries.url_verdicts(spark, corpus)
    assert_same_rows(
        classified_df.select(classified_df.columns[:5]),
        map(build_expected_row, table(corpus, "pages")),
    )
