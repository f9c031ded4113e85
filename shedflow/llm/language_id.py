"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed,
and each longer context costs an escape (method C with exclusions; Moffat, "Implementing the PPM Data
Compression Scheme", 1990). The statistics are frozen after training, so a byte's code length depends only
on the few preceding bytes. The predicted language is the one that encodes the text in the fewest bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shedflow.llm.texts import iter_slices, encode_utf8
from shedflow.operators.joins import lookup_join
from shedflow.sources.scratch import materialize_to_parquet

UNDETERMINED = "und"

# Each n-gram (a byte and its context) is packed into one 64-bit integer.
MAX_ORDER = 6

# This byte never occurs in UTF-8, so it can pad the context before the start of a text.
_PADDING = 0xFF
_PADDING_PREFIX = bytes([_PADDING]) * 8


class _ContextLevel(NamedTuple):
    """The contexts of one length and the bytes observed after them, stored as sorted arrays."""

    grams: np.ndarray
    gram_counts: np.ndarray
    contexts: np.ndarray
    context_counts: np.ndarray
    escape_counts: np.ndarray
    # Total count, in the next shorter context, of the bytes excluded by an escape from this context.
    excluded_counts: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from the counts of its highest-order n-grams."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            keys, key_idx = np.unique(
                _last_bytes(ngrams, length + 1), return_inverse=True
            )
            key_counts = np.bincount(key_idx, counts)
            contexts, ctx_idx, escapes = np.unique(
                keys >> 8, return_inverse=True, return_counts=True
            )
            excluded = escapes
            if length:
                prev_level = self.levels[-1]
                suffix_idx = np.searchsorted(
                    prev_level.grams, _last_bytes(keys, length)
                )
                excluded = np.bincount(ctx_idx, prev_level.gram_counts[suffix_idx])
            self.levels.append(
                _ContextLevel(
                    keys,
                    key_counts,
                    contexts,
                    np.bincount(ctx_idx, key_counts),
                    escapes,
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded = np.zeros(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            ctx_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_byte = _search_sorted(level.grams, suffixes)
            total_counts = (
                level.context_counts[ctx_idx] + level.escape_counts[ctx_idx] - excluded
            )
            symbol_counts = np.where(
                has_byte, level.gram_counts[ngram_idx], level.escape_counts[ctx_idx]
            )
            bits[pending] += np.log2(
                np.where(has_context, total_counts / symbol_counts, 1)
            )
            pending = pending[~has_byte]
            excluded = (level.excluded_counts[ctx_idx] * has_context)[~has_byte]
        bits[pending] += np.log2(256 - excluded)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, ordered by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code lengths in bits of binary texts, with one row per text and one column per language."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        is_text = _last_bytes(distinct_ngrams, 1) != _PADDING
        costs = (
            tree.code_lengths(distinct_ngrams) * is_text for tree in self.trees.values()
        )
        return np.column_stack(
            [np.add.reduceat(cost[indices], offsets) for cost in costs]
        )

    def predict(self, text: Column) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``bits_per_byte``; see ``identify_languages``."""

        @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
        def classify(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._most_likely(chunk) for chunk in iter_slices(texts)]
            )

        unknown = F.expr(
            f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score, double(NULL) AS bits_per_byte)"
        )
        return (
            F.when(text.rlike(r"\p{L}"), classify(encode_utf8(text))).otherwise(unknown)
            if self.trees
            else unknown
        )

    def _most_likely(self, texts: pa.Array) -> pa.Array:
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        return pa.StructArray.from_arrays(
            [
                pa.array(list(self.trees)).take(bits.argmin(axis=1)),
                pa.array(1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)),
                pa.array(min_bits / np.maximum(pc.binary_length(texts).to_numpy(), 1)),
            ],
            ["lang_pred", "score", "bits_per_byte"],
        )


def train_language_model(
    docs: DataFrame, order: int = 3, max_bytes: int = 32 << 20
) -> LanguageModel:
    """Train a model by counting all contexts of up to ``order`` bytes in a sample of ``(doc_id, text, lang)`` rows.

    The sample comes from ``sample_training_texts``. Null and empty texts are ignored, and rows are not deduplicated.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    counts = (
        sample_training_texts(docs, max_bytes)
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram bigint, n bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    trees = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.equal(counts["lang"], lang))
        trees[lang] = ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def sample_training_texts(docs: DataFrame, max_bytes: int) -> DataFrame:
    """Return a deterministic ``(lang, text)`` sample of the labeled rows, stratified by language.

    Sampling bounds the size of the model, which is shipped to every task. ``max_bytes`` is split evenly across
    languages, and whole texts are added until each quota is met. Rows are hashed into buckets (``level``), each
    about 1% of the size of all preceding buckets combined, so only the per-bucket totals need to be sorted.
    """
    bucket_expr = (
        "int(64 * log2(1 + shiftrightunsigned(xxhash64(doc_id, text), 2))) AS level"
    )
    bucketed = docs.where("lang IS NOT NULL AND text != ''").selectExpr(
        "lang", "binary(text) AS text", bucket_expr
    )
    totals = materialize_to_parquet(
        bucketed.groupBy("lang", "level").agg(F.expr("sum(length(text)) AS bytes"))
    )
    quota = max_bytes / max(totals.select("lang").distinct().count(), 1)
    cumulative = totals.selectExpr(
        "*", "sum(bytes) OVER (PARTITION BY lang ORDER BY level) - bytes AS before"
    )
    cutoffs = materialize_to_parquet(
        cumulative.where(f"before < {quota}")
        .groupBy("lang")
        .agg(F.max("level").alias("last"))
    )
    return (
        lookup_join(bucketed, cutoffs, "lang")
        .where("level <= last")
        .select("lang", "text")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, bits_per_byte)`` for each ``(doc_id, text)`` row, scoring the full text.

    ``score`` is the language's posterior probability under a uniform prior, and ties are broken by language name.
    A text that is null or contains no letters is labeled ``und`` with score 0, as is every text if the model has
    no languages. Null and duplicate ids are preserved, and empty input yields empty output.
    """
    return docs.select("doc_id", model.predict(F.col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose ``text`` is in one of the model's languages, preserving all columns.

    Texts are dropped if they contain no letters, score below ``min_score``, or exceed ``max_bits_per_byte`` in
    every language (e.g. unknown scripts). If the model has no languages, only texts without letters are dropped.
    """
    if not model.trees:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = model.predict(F.col("text"))
    return docs.where(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in iter_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                ngrams, _ = _extract_ngrams(texts, order)
                counts = pa.array(
                    ngrams[_last_bytes(ngrams, 1) != _PADDING]
                ).value_counts()
                yield pa.record_batch(
                    [pa.repeat(lang, len(counts)), *counts.flatten()],
                    names=["lang", "gram", "n"],
                )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, including the padding between texts, and each text's start offset."""
    padded = _PADDING_PREFIX + _PADDING_PREFIX.join(texts.to_pylist())
    windows = np.ndarray(len(padded) - 7, dtype=">i8", buffer=padded, strides=(1,))
    sizes = pc.binary_length(texts).to_numpy() + len(_PADDING_PREFIX)
    return _last_bytes(windows, order + 1), np.cumsum(sizes) - sizes


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries
