"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on the text of toxic documents and one on ordinary documents. Overlapping windows
of a document are then compressed twice: with the ordinary dictionary, and with the toxic one prepended to it. The
difference in size is the *savings*, which come from words and phrases that are common only in toxic text. A document
is scored by the passage with the highest savings, so its length neither dilutes toxic content nor accumulates noise.
A logistic regression, calibrated on held-out documents, maps those savings to a score.

Two design choices keep a few toxic words from being lost in compression noise. The toxic dictionary is never used
alone, since the two dictionaries would then differ in thousands of harmless words. Also, every word is replaced by a
fixed-length hash, so short and long words carry equal weight and partial words never match.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shedflow.llm.texts import encode_utf8
from shedflow.sources.scratch import materialize_to_parquet

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)

# Windows of 16 words overlap by 4, so every phrase of up to five words is fully contained in a window.
_CODE_BYTES = 16
_WINDOW_BYTES = 16 * _CODE_BYTES
_OVERLAP_BYTES = 4 * _CODE_BYTES
_PASSAGE_WINDOWS = 32
# The compressor does not search for matches in the last bytes of its input.
_PADDING = bytes(_CODE_BYTES)

# The toxic dictionary is sized as a fraction of its training text. The ordinary one must cover the harmless words in
# the toxic one, so it is sized as a fraction of a full sample even when less text is available.
_TOXIC_SHARE, _ORDINARY_SHARE = 0.03, 0.1
# The minimum sample count and dictionary size that the trainer accepts.
_FEWEST_WINDOWS, _SMALLEST_DICTIONARY = 5, 512
# Candidate noise levels for calibration, in bytes saved per window.
_NOISE_LEVELS = range(_CODE_BYTES - 3)
# Fits whose log-likelihoods are within this tolerance are statistically indistinguishable.
_LOSS_TOLERANCE = 2.0


@dataclass(frozen=True)
class Dictionaries:
    """The toxic and ordinary Zstandard dictionaries."""

    toxic: bytes = b""
    ordinary: bytes = b""

    def savings(self, text: Column, noise_levels: Sequence[int]) -> Column:
        """Return an array of the text's window count, then the maximum passage savings above each noise level."""

        @F.arrow_udf("array<bigint>")
        def compress_windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compress_ordinary = _build_compressor(self.ordinary).compress
            compress_combined = _build_compressor(self.toxic + self.ordinary).compress

            def compute_savings(doc: pa.Scalar) -> list[int]:
                padded = (
                    window + _PADDING
                    for window in _iter_windows(
                        _hash_words(doc.as_py()), _OVERLAP_BYTES
                    )
                )
                saved_bytes = [
                    len(compress_ordinary(window)) - len(compress_combined(window))
                    for window in padded
                ]
                rolling_sums = np.maximum(
                    np.subtract.outer(saved_bytes, noise_levels), 0
                ).cumsum(axis=0, dtype=np.int64)
                rolling_sums[_PASSAGE_WINDOWS:] = (
                    rolling_sums[_PASSAGE_WINDOWS:] - rolling_sums[:-_PASSAGE_WINDOWS]
                )
                return [len(saved_bytes), *rolling_sums.max(axis=0, initial=0).tolist()]

            for texts in batches:
                yield pa.array(map(compute_savings, texts), pa.list_(pa.int64()))

        return compress_windows(encode_utf8(text))


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries, the per-window ``noise`` level, and the calibrated logistic regression coefficients."""

    dictionaries: Dictionaries = Dictionaries()
    noise: int = 0
    intercept: float = -math.inf
    per_log_saving: float = 0.0
    per_log_windows: float = 0.0

    def measure(self, text: Column) -> Column:
        """Return a struct of the text's ``score`` and ``saved_bytes``."""
        stats = self.dictionaries.savings(text, [self.noise])
        log_odds = self.intercept + self.per_log_saving * F.log1p(
            stats[1] / _CODE_BYTES
        )
        score = 1 / (1 + F.exp(-log_odds - self.per_log_windows * F.ln(stats[0])))
        return F.struct(
            F.coalesce(score, F.lit(0.0)).alias("score"), stats[1].alias("saved_bytes")
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_words: int = 1_200_000,
) -> ToxicityModel:
    """Train a model on documents ``(doc_id, text)`` with labels ``(doc_id, toxic)``.

    Uses a deterministic sample of at most ``max_examples`` labels and holds out a quarter for calibration. From the
    rest, the ordinary dictionary is trained on whole documents totaling up to ``max_words`` words, and the toxic one
    on a quarter as many. Calibration picks the highest of the noise levels that fit equally well.

    Null labels and ids are ignored, conflicting labels resolve to toxic, and training windows are deduplicated. If
    either class has too few training windows or no calibration examples, the model classifies nothing as toxic.
    """
    sample = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) > 0 AS is_toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize_to_parquet(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .selectExpr(
            "text",
            "is_toxic",
            "pmod(hash(doc_id), 4) = 0 AS calibrates",
            "xxhash64(doc_id, text) AS draw",
        )
    )
    toxic_windows = _collect_training_windows(
        examples.where("is_toxic AND NOT calibrates"), max_words // 4
    )
    ordinary_windows = _collect_training_windows(
        examples.where("NOT is_toxic AND NOT calibrates"), max_words
    )
    if min(len(toxic_windows), len(ordinary_windows)) < _FEWEST_WINDOWS:
        return ToxicityModel()
    dictionary_sizes = (
        _TOXIC_SHARE * sum(map(len, toxic_windows)),
        _ORDINARY_SHARE * max_words * _CODE_BYTES,
    )
    dictionaries = Dictionaries(
        *map(_train_dictionary, (toxic_windows, ordinary_windows), dictionary_sizes)
    )
    savings = dictionaries.savings(F.col("text"), _NOISE_LEVELS)
    holdout = materialize_to_parquet(
        examples.where("calibrates").select(
            "draw", "is_toxic", savings.alias("savings")
        )
    )
    return _calibrate(
        dictionaries,
        holdout.where("savings[0] > 0").orderBy("draw").limit(max_examples).toArrow(),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the full text of each ``(doc_id, text)`` row, returning ``(doc_id, score, predicted, saved_bytes)``.

    ``score`` is the calibrated probability of being toxic, and 0.5 or above is predicted toxic. Null texts and texts
    without words score 0. Null and duplicate ids pass through, and empty input yields an empty result.
    """
    scored = docs.select("doc_id", model.measure(F.col("text")).alias("found"))
    return scored.selectExpr(
        "doc_id",
        "found.score",
        "int(found.score >= 0.5) AS predicted",
        "found.saved_bytes",
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return docs.where(model.measure(F.col("text"))["score"] < 0.5)


def _hash_words(text: bytes) -> bytes:
    words = (
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    return b"".join(map(xxhash.xxh3_128_digest, words))


def _iter_windows(word_hashes: bytes, overlap: int) -> Iterator[bytes]:
    starts = range(
        0, max(len(word_hashes) - overlap, bool(word_hashes)), _WINDOW_BYTES - overlap
    )
    return (word_hashes[start : start + _WINDOW_BYTES] for start in starts)


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # The hash tables must be large enough to index every position, or the start of the dictionary is evicted.
    hash_log = max(len(dictionary).bit_length(), 17)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        search_log=4,
        min_match=6,
        hash_log=hash_log,
        window_log=hash_log + 1,
    )
    dict_data = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dict_data, compression_params=params)


def _collect_training_windows(examples: DataFrame, max_words: int) -> list[bytes]:
    """Return distinct training windows, collecting only the word hashes of documents that fit in ``max_words``."""

    @F.arrow_udf("binary")
    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array((_hash_words(text.as_py()) for text in texts), texts.type)

    word_counts = examples.select(
        "draw", F.regexp_count("text", F.lit(r"[^\s\p{Punct}]+")).alias("words")
    )
    running_total_expr = (
        f"sum(IF(words <= {max_words}, words, 0)) OVER (ORDER BY draw) AS so_far"
    )
    selected = word_counts.selectExpr("*", running_total_expr).where(
        f"greatest(words, so_far) <= {max_words}"
    )
    texts = (
        examples.join(selected, "draw", "left_semi")
        .select(hash_texts(encode_utf8("text")))
        .toArrow()[0]
    )
    # Order by hash: the trainer scans its input range by range, and stops once several in a row add nothing new.
    return sorted(
        {window for text in texts for window in _iter_windows(text.as_py(), 0)},
        key=xxhash.xxh3_128_digest,
    )


def _train_dictionary(windows: list[bytes], room: float) -> bytes:
    size = max(int(room), _SMALLEST_DICTIONARY)
    return zstandard.train_dictionary(
        size, windows, k=_CODE_BYTES, d=8, f=23, split_point=1.0, level=1
    ).as_bytes()


def _calibrate(dictionaries: Dictionaries, examples: pa.Table) -> ToxicityModel:
    """Fit the noise level and logistic regression coefficients to the examples by maximum likelihood."""
    is_toxic = examples["is_toxic"].to_numpy()
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()
    window_counts, *savings = np.array(examples["savings"].to_pylist()).T
    mean_log_windows = np.log(window_counts).mean()
    fits = []
    for noise, saved_bytes in zip(_NOISE_LEVELS, savings):
        features = np.column_stack(
            [
                np.ones(len(saved_bytes)),
                np.log1p(saved_bytes / _CODE_BYTES),
                np.log(window_counts) - mean_log_windows,
            ]
        )
        loss, weights = _fit_logistic_regression(features, is_toxic)
        # Length may offset savings but must never make a text toxic by itself, so drop it if its weight is positive.
        if weights[2] > 0:
            loss, weights = _fit_logistic_regression(features * [1, 1, 0], is_toxic)
        fits.append(
            (loss, noise, weights[0] - weights[2] * mean_log_windows, *weights[1:])
        )
    _, noise, *coefficients = [
        fit for fit in fits if fit[0] <= min(fits)[0] + _LOSS_TOLERANCE
    ][-1]
    return ToxicityModel(dictionaries, noise, *map(float, coefficients))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.05
) -> tuple[float, np.ndarray]:
    """Fit by Newton's method and return ``(loss, weights)``. The ridge penalty keeps weights finite on separable data."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * probabilities * (
            1 - probabilities
        ) @ features + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + ridge * weights
        )
    log_loss = np.logaddexp(0, np.where(labels, -1, 1) * (features @ weights)).sum()
    return log_loss + ridge / 2 * weights @ weights, weights
