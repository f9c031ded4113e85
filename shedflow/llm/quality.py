"""Quality filtering by distribution divergence, using only Spark built-in functions.

Prose in a given language has a stable distribution of character classes and common words. Keyword lists, symbol
runs, all-caps text and repetitive generated text do not. Each document's two histograms are compared with those of
its language by Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shedflow.functions.sql import Sql, let, literal, project_once
from shedflow.llm.texts import WHITESPACE, split_words
from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import materialize_to_parquet

# Uppercase letters, digits, sentence punctuation and symbols. Two more bins count other letters and word breaks.
_PUNCTUATION = r".,;:?'\"()\p{Pd}\p{Pi}\p{Pf}。、，"
_RARE_CLASSES = (
    r"\p{Lu}",
    r"\p{N}",
    f"[{_PUNCTUATION}]",
    rf"[^\p{{L}}\p{{M}}\p{{N}}{_PUNCTUATION}]",
)
_MARKUP_SYMBOL = "[#*$%&|<>]"

_LANGUAGE_KEY = "coalesce(concat('+', lang), '-') AS lang_key"
_ALL_LANGUAGES: Sql = "'*'"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Sampling noise puts a histogram with few observations far from any reference. Histograms are therefore only
    checked from a minimum length, and the squared threshold is raised by ``noise_allowance`` times the expected noise.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_histogram_chars: int = 200
    min_histogram_words: int = 50
    noise_allowance: float = 2.0


def build_language_references(
    docs: DataFrame,
    n_common_words: int = 16,
    min_texts: int = 10,
    min_words: int = 1000,
) -> DataFrame:
    """Build reference histograms of character classes and most frequent words per ``lang``, from every ``text``.

    An extra reference pools the character classes of all languages. Each reference requires ``min_texts`` rows and
    ``min_words`` words, so that a text is not compared against itself. Ties between words are broken by code point
    order. Null is treated as a separate language.
    """
    vocabulary = materialize_to_parquet(
        docs.selectExpr(_LANGUAGE_KEY, f"explode({split_words('text')}) AS word")
        .groupBy("lang_key", "word")
        .count()
    )
    sums = (
        F.array(
            *(F.expr(f"sum(bins[{index}])") for index in range(len(_RARE_CLASSES) + 2))
        ).alias("bins"),
        F.sum("reference_size").alias("reference_size"),
    )
    per_language = materialize_to_parquet(
        vocabulary.withColumn("rare", F.expr(_rare_chars("word")))
        .selectExpr(
            "lang_key",
            "count",
            project_once(bins=_char_counts("rare", "length(word)", "1")),
        )
        .selectExpr(
            "lang_key",
            "count AS reference_size",
            project_once(bins="transform(bins, n -> n * count)"),
        )
        .groupBy("lang_key")
        .agg(*sums)
        .join(docs.selectExpr(_LANGUAGE_KEY).groupBy("lang_key").count(), "lang_key")
    )
    pooled = per_language.select(F.expr(_ALL_LANGUAGES), *sums, F.sum("count"))
    totals = per_language.union(pooled).where(
        f"count >= {min_texts} AND reference_size >= {min_words}"
    )
    common_words = (
        vocabulary.withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY lang_key ORDER BY count DESC, word)"
            ),
        )
        .where(f"place <= {n_common_words}")
        .groupBy("lang_key")
        .agg(F.expr("sort_array(collect_list(struct(place, word, count))) AS common"))
    )
    return materialize_to_parquet(
        totals.join(common_words, "lang_key", "left").selectExpr(
            "lang_key",
            "bins AS reference_chars",
            "common.word AS common_words",
            f"{_append_remainder_bin('common.count', 'reference_size')} AS reference_words",
        )
    )


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute counts, distances and a ``kept`` flag from the full text of each ``(doc_id, text, lang)`` row.

    ``word_chars`` counts code points in words, ``n_symbols`` counts ``#*$%&|<>`` characters, ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in trigrams that occur more
    than once. ``base_failed`` flags texts that are too short or too repetitive, which are always rejected.

    ``references`` defaults to ``build_language_references(docs)``. A language without a reference falls back to the
    pooled character classes. If the text is too short or there is no reference, the distance is null and its check
    passes. The word check is skipped for a null language, since the text could be in any language. Null text is
    treated as empty, thresholds are inclusive, null and duplicate ids are preserved, and empty input returns no rows.
    """
    references = build_language_references(docs) if references is None else references
    pooled = (
        references.where(f"lang_key = {_ALL_LANGUAGES}")
        .select("reference_chars")
        .scalar()
    )
    texts = docs.selectExpr(
        "doc_id", "lang", _LANGUAGE_KEY, "coalesce(text, '') AS text"
    )
    non_blank_lines = (
        f"filter(split(text, '\\n'), line -> line RLIKE {literal(f'[^{WHITESPACE}]')})"
    )
    tokenized = (
        lookup_join(texts, references, "lang_key", "left")
        .withColumn("reference_chars", F.coalesce("reference_chars", pooled))
        .withColumns(
            {
                "parts": F.split("text", f"[{WHITESPACE}]"),
                "rare": F.expr(_rare_chars("text")),
            }
        )
        .selectExpr(
            "*",
            "array_remove(parts, '') AS words",
            "length(text) - size(parts) + 1L AS word_chars",
        )
        .withColumn("runs", F.expr(_sorted_trigram_hashes("words")))
    )
    with_counts = tokenized.selectExpr(
        "* EXCEPT (text, parts, words, rare, runs)",
        project_once(
            n_words="bigint(size(words))",
            n_symbols=_count_occurrences(_MARKUP_SYMBOL, "rare"),
            n_dup_lines=let(
                non_blank_lines,
                lambda lines: f"bigint(size({lines}) - size(array_distinct({lines})))",
            ),
            n_repeat_words=_repeated_words("words", "runs"),
            char_counts=_char_counts("rare", "word_chars", "size(words)"),
            word_counts=_common_word_counts("words", "common_words"),
        ),
    )
    with_distances = with_counts.selectExpr(
        "*",
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        project_once(
            char_distance=f"IF(word_chars >= {max(rules.min_histogram_chars, 1)}, "
            f"{jensen_shannon('char_counts', 'reference_chars')}, NULL)",
            word_distance=f"IF(n_words >= {max(rules.min_histogram_words, 1)} AND lang IS NOT NULL, "
            f"{jensen_shannon('word_counts', 'reference_words')}, NULL)",
        ),
    )

    def is_within_threshold(
        distance: Sql, threshold: float, counts: Sql, sample_size: Sql
    ) -> Sql:
        expected_noise = (
            f"(size({counts}) - 1) / (8 * ln(2) * greatest({sample_size}, 1))"
        )
        return f"coalesce({distance} <= sqrt({threshold**2}D + {rules.noise_allowance}D * {expected_noise}), true)"

    chars_pass = is_within_threshold(
        "char_distance", rules.max_char_distance, "char_counts", "word_chars"
    )
    words_pass = is_within_threshold(
        "word_distance", rules.max_word_distance, "word_counts", "n_words"
    )
    return with_distances.selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        f"NOT base_failed AND {chars_pass} AND {words_pass} AS kept",
        *("char_distance", "word_distance"),
    )


def jensen_shannon(counts: Sql, other_counts: Sql) -> Sql:
    """Return the base-2 Jensen-Shannon distance between two histograms with the same bins and positive totals."""

    def normalize(histogram: Sql) -> Sql:
        return let(
            _array_sum(histogram),
            lambda total: f"transform({histogram}, n -> n / {total})",
        )

    term = "IF(p > 0, p * log2(2 * p / (p + q)), 0) + IF(q > 0, q * log2(2 * q / (p + q)), 0)"
    terms = (
        f"zip_with({normalize(counts)}, {normalize(other_counts)}, (p, q) -> {term})"
    )
    return f"sqrt(abs(aggregate({terms}, 0D, (total, term) -> total + term)) / 2)"


def _rare_chars(text: Sql) -> Sql:
    """Remove ASCII lowercase letters and whitespace, so the character class regexes scan far less text."""
    return f"regexp_replace({text}, {literal(f'[{string.ascii_lowercase}{string.whitespace}]+')}, '')"


def _char_counts(rare_chars: Sql, word_chars: Sql, n_words: Sql) -> Sql:
    bins = ", ".join(
        _count_occurrences(char_class, rare_chars) for char_class in _RARE_CLASSES
    )
    return _append_remainder_bin(
        f"array({bins}, {n_words})", f"{word_chars} + {n_words}"
    )


def _count_occurrences(char_class: str, text: Sql) -> Sql:
    return f"bigint(length({text}) - length(regexp_replace({text}, {literal(char_class + '+')}, '')))"


def _array_sum(counts: Sql) -> Sql:
    return f"aggregate({counts}, 0L, (total, n) -> total + n)"


def _append_remainder_bin(counts: Sql, total: Sql) -> Sql:
    """Append a histogram bin holding ``total`` minus the sum of the existing bins."""
    return let(
        counts, lambda bins: f"concat({bins}, array({total} - {_array_sum(bins)}))"
    )


def _common_word_counts(words: Sql, common_words: Sql) -> Sql:
    def count_by_position(positions: Sql) -> Sql:
        return f"transform({common_words}, (word, at) -> bigint(size({positions}) - size(array_remove({positions}, at + 1L))))"

    positions = f"array_remove(transform({words}, word -> array_position({common_words}, word)), 0L)"
    return _append_remainder_bin(let(positions, count_by_position), f"size({words})")


def _sorted_trigram_hashes(words: Sql) -> Sql:
    """Sort word trigrams as bigints (hash in the high 32 bits, position in the low), far faster than as strings."""
    encoded_trigram = f"shiftleft(bigint(hash(word, get({words}, at + 1), get({words}, at + 2))), 32) | at"
    return f"sort_array(transform({words}, (word, at) -> {encoded_trigram}))"


def _repeated_words(words: Sql, trigram_hashes: Sql) -> Sql:
    """Count words in repeated trigrams. The few that share a hash are re-sorted by text to rule out collisions."""

    def find_duplicates(sorted_trigrams: Sql, key_template: str) -> Sql:
        key, prev_key, next_key = map(
            key_template.format,
            ("run", f"get({sorted_trigrams}, n - 1)", f"get({sorted_trigrams}, n + 1)"),
        )
        return f"filter({sorted_trigrams}, (run, n) -> {key} = {prev_key} OR {key} = {next_key})"

    starts = f"transform({find_duplicates(trigram_hashes, 'shiftright({}, 32)')}, run -> int(run & {2**32 - 1}))"
    candidates = f"sort_array(transform({starts}, at -> struct(slice({words}, at + 1, 3) AS words, at AS at)))"
    repeated = let(
        candidates, lambda sorted_trigrams: find_duplicates(sorted_trigrams, "{}.words")
    )
    return f"bigint(size(array_distinct(flatten(transform({repeated}, run -> array(run.at, run.at + 1, run.at + 2))))))"
