"""URL-based page filtering: explicit rules first, with naive Bayes over the URL's words as the fallback.

Hostnames concatenate their words, so each name in a host or path is first split by ``segmentation``. That finds
``casino`` in ``bestcasinobonus`` without finding ``sex`` in ``essex``. A multinomial model then treats host
words and path words as separate tokens. Rules, vocabulary and weights are all DataFrames looked up by
equi-join, so each can scale with the crawl.
"""

import math
from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.functions.sql import Sql, is_in
from shedflow.functions.text import extract
from shedflow.llm.decisions import broadcast_if_small
from shedflow.llm.segmentation import Unigrams, extract_letter_runs, segment_names
from shedflow.operators.joins import lookup_join
from shedflow.operators.measures import measure
from shedflow.sources.scratch import materialize_to_parquet

# Hostname keywords of sites that are usually excluded from a corpus, grouped by category.
BLOCKED_KEYWORDS = frozenset(
    [
        *"adult camgirl erotic escort escorts hentai milf nude nudes porn porno sex xxx".split(),
        *"bet bets betting blackjack bookmaker casino casinos gambling jackpot lottery poker roulette slots".split(),
        *"cialis pill pills steroids viagra".split(),
        *"ads adserver adverts affiliate banners clickbait popunder tracker".split(),
        *"backlinks counterfeit keygen malware payday phishing spam warez".split(),
    ]
)

_URL_PARTS = ("host", "path")
_HOST_AND_PATH = "://([^/?#]*+)([^?#]*+)"
# Log odds are stored as integer multiples of this unit, so their sums do not depend on row order.
_UNIT = 1e-6


class UrlModel(NamedTuple):
    """Naive Bayes model: the ``prior`` log odds of blocking, and the ``weights (token, weight)`` added per token."""

    prior: float
    weights: DataFrame


def split_urls(pages: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Parse the full URL of each ``(page_id, url)`` row into ``(url_no, page_id, host, path, host_words, path_words)``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows
    up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Words are extracted after
    percent-decoding. Null and duplicate ids pass through, ``url_no`` is a unique row id, and empty input yields an
    empty result.
    """
    part_exprs = (
        f"{expr} AS {part}"
        for part, expr in zip(_URL_PARTS, _extract_host_and_path("url"))
    )
    urls = materialize_to_parquet(
        pages.selectExpr(
            "monotonically_increasing_id() AS url_no", "page_id", *part_exprs
        )
    )
    names = urls.selectExpr(
        "url_no", "stack(2, 'host', host, 'path', path) AS (part, text)"
    ).selectExpr(
        "url_no",
        "part",
        f"posexplode({extract_letter_runs('coalesce(try_url_decode(text), text)')}) AS (place, name)",
    )
    agg_template = "flatten(sort_array(collect_list(IF(part = '{0}', struct(place, words), NULL))).words) AS {0}_words"
    words = (
        lookup_join(
            names, materialize_to_parquet(segment_names(names, unigrams)), "name"
        )
        .groupBy("url_no")
        .agg(*(F.expr(agg_template.format(part)) for part in _URL_PARTS))
    )
    word_exprs = (
        f"coalesce({part}_words, array()) AS {part}_words" for part in _URL_PARTS
    )
    return materialize_to_parquet(
        urls.join(words, "url_no", "left").selectExpr(*urls.columns, *word_exprs)
    )


def label_by_keywords(
    urls: DataFrame, keywords: Collection[str] = BLOCKED_KEYWORDS
) -> DataFrame:
    """Add a ``blocked`` column to the output of ``split_urls``, true if any host word is a keyword.

    These weak labels bootstrap a model when no labeled sites exist. It learns which other words occur in such URLs.
    """
    return urls.withColumn(
        "blocked",
        F.expr(f"exists(host_words, word -> {is_in('word', sorted(keywords))})"),
    )


def train_url_model(examples: DataFrame, smoothing: float = 1.0) -> UrlModel:
    """Fit multinomial naive Bayes to all rows of ``split_urls`` whose ``blocked`` is not null.

    ``smoothing`` is split between the classes in proportion to their token counts. An even split would bias every
    rare word toward the minority class. If either class has no tokens, the model allows everything.
    """
    examples = examples.where("blocked IS NOT NULL")
    count_exprs = {"blocked": "count_if(blocked)", "allowed": "count_if(NOT blocked)"}
    aggregations = (F.expr(expr).alias(label) for label, expr in count_exprs.items())
    counts = materialize_to_parquet(
        _explode_url_tokens(examples, "blocked").groupBy("token").agg(*aggregations)
    )
    url_totals = measure(examples, **count_exprs)
    token_totals = measure(counts, **{label: f"sum({label})" for label in count_exprs})
    if not all(token_totals):
        return UrlModel(-math.inf, counts.selectExpr("token", "0L AS weight"))
    blocked, allowed = (
        F.col(label) * (sum(token_totals) / token_totals[label]) + smoothing
        for label in count_exprs
    )
    weight = F.round(F.ln(blocked / allowed) / _UNIT).cast("bigint")
    return UrlModel(
        math.log(url_totals.blocked / url_totals.allowed),
        counts.select("token", weight.alias("weight")),
    )


def classify_urls(urls: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, score, host_words, path_words)`` for each row of ``split_urls``.

    A row of ``rules (host, path, verdict)`` matches URLs on its host or any subdomain whose path starts with the
    rule's path. The longest match determines ``rule`` and ``verdict``; ties go to the longer host, then to ``block``
    over ``allow``. A null path matches every path, and rules without a host or a valid verdict are ignored.

    ``score`` is the model's probability that the URL should be blocked. If no rule matches, a score above 0.5
    blocks the URL. Unseen tokens are ignored, and a URL without words is classified by the prior.
    """
    weighted_tokens = lookup_join(
        _explode_url_tokens(urls, "url_no"), model.weights, "token"
    )
    url_weights = weighted_tokens.groupBy("url_no").agg(F.sum("weight").alias("weight"))
    log_odds = model.prior + _UNIT * F.coalesce("weight", F.lit(0))
    verdict = F.coalesce(
        "verdict", F.when(log_odds > 0, "block").otherwise("allow")
    ).alias("verdict")
    weighted_urls = urls.select(
        "url_no", "page_id", *_URL_PARTS, "host_words", "path_words"
    ).join(url_weights, "url_no", "left")
    return weighted_urls.join(
        _match_longest_rules(urls, rules), "url_no", "left"
    ).select(
        "page_id",
        *_URL_PARTS,
        "rule",
        verdict,
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        "host_words",
        "path_words",
    )


def drop_blocked(pages: DataFrame, classified_urls: DataFrame) -> DataFrame:
    """Drop the pages whose ``url`` is blocked in the output of ``classify_urls``, preserving all columns.

    The join key is the host and path, so null and duplicate ids are safe, and unclassified URLs are kept.
    The pages are shuffled only if there are too many blocked URLs to broadcast.
    """
    blocked_keys = (
        classified_urls.where("verdict = 'block'")
        .selectExpr(_url_key(*_URL_PARTS))
        .distinct()
    )
    keyed_pages = pages.selectExpr(
        "struct(*) AS row", _url_key(*_extract_host_and_path("url"))
    )
    return lookup_join(
        keyed_pages, broadcast_if_small(blocked_keys), "key", "left_anti"
    ).select("row.*")


def _extract_host_and_path(url: Sql) -> tuple[Sql, Sql]:
    host, path = (
        extract(f"coalesce({url}, '')", _HOST_AND_PATH, group) for group in (1, 2)
    )
    return _ascii_lower(host), path


def _url_key(host: Sql, path: Sql) -> Sql:
    return f"unhex(sha2({host} || {path}, 256)) AS key"


def _ascii_lower(host: Sql) -> Sql:
    return f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _explode_url_tokens(urls: DataFrame, passthrough_col: str) -> DataFrame:
    token_exprs = (
        f"transform({part}_words, word -> '{part}:' || word)" for part in _URL_PARTS
    )
    return urls.selectExpr(
        passthrough_col, f"explode(concat({', '.join(token_exprs)})) AS token"
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule for each URL.

    Each URL generates one prefix per distinct rule path length in a domain, so it joins only to matching rules.
    """
    rules = rules.where("host != '' AND verdict IN ('allow', 'block')").selectExpr(
        f"{_ascii_lower('host')} AS domain", "coalesce(path, '') AS prefix", "verdict"
    )
    max_depth = measure(
        rules, labels=r"coalesce(max(size(split(domain, r'\.'))), 1)"
    ).labels
    prefix_lengths = rules.groupBy("domain").agg(
        F.expr("collect_set(length(prefix)) AS lengths")
    )
    domains_expr = rf"transform(sequence(1, least(size(split(host, r'\.')), {max_depth})), n -> substring_index(host, '.', -n))"
    prefixes_expr = (
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    candidates = lookup_join(
        urls.selectExpr("url_no", "path", f"explode({domains_expr}) AS domain"),
        prefix_lengths,
        "domain",
    )
    longest_expr = "max(struct(length(domain || prefix), length(domain), verdict, domain || prefix AS rule)) AS longest"
    return (
        candidates.selectExpr("url_no", "domain", f"explode({prefixes_expr}) AS prefix")
        .transform(lookup_join, rules.distinct(), ["domain", "prefix"])
        .groupBy("url_no")
        .agg(F.expr(longest_expr))
        .select("url_no", "longest.rule", "longest.verdict")
    )
