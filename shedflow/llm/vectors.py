"""Quantization of embeddings to integer vectors, and helpers for exact arithmetic at any magnitude."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_INT64 = np.iinfo(np.int64)
# Wide enough for the inner product of any two vectors of 64-bit integers.
_SORT_KEY_BYTES = 20
_SORT_KEY_OFFSET = 1 << 8 * _SORT_KEY_BYTES - 1


def quantize(
    embeddings: DataFrame, scale: int = 256, *passthrough_cols: str
) -> DataFrame:
    """Return ``(vec_id, vector, *passthrough_cols)``, mapping each ``x`` in ``embedding`` to ``floor(scale * x)``.

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    finite = embeddings.where(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return finite.selectExpr(
        "vec_id",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
        *passthrough_cols,
    )


def drop_null_vectors(vectors: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop rows with a null id, vector or component.

    Returns ``(vec_id, vector, *passthrough_cols)``, with the id and components cast to 64-bit integers.
    """
    non_null = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return non_null.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(vector AS array<bigint>) AS vector",
        *passthrough_cols,
    )


def max_vector_length(*columns: pa.Array | pa.ChunkedArray) -> int:
    """Return the length of the longest vector in any of the columns, with a minimum of 1."""
    return max(
        pc.max(pc.list_value_length(vectors)).as_py() or 1 for vectors in columns
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def max_abs_value(*matrices: np.ndarray) -> int:
    """Return the largest absolute value in any of the matrices."""
    return max(
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in matrices
    )


def select_exact_dtype(max_magnitude: int) -> type:
    """Return ``np.int64`` if it holds results up to ``max_magnitude``, otherwise ``object`` for Python integers."""
    return np.int64 if max_magnitude < _INT64.max else object


def clip_to_int64(values: np.ndarray) -> np.ndarray:
    """Clip values to the ``bigint`` range. Compare them before clipping, or use ``encode_sort_keys``."""
    return np.clip(values, _INT64.min, _INT64.max).astype(np.int64)


def encode_sort_keys(values: np.ndarray) -> pa.Array:
    """Encode integers, including those beyond 64 bits, as binary keys that Spark sorts in numeric order."""
    return pa.array(
        [
            (int(value) + _SORT_KEY_OFFSET).to_bytes(_SORT_KEY_BYTES)
            for value in values.tolist()
        ],
        pa.binary(),
    )


def decode_sort_keys(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode keys produced by ``encode_sort_keys`` into Python integers."""
    return np.array(
        [int.from_bytes(key) - _SORT_KEY_OFFSET for key in keys.to_pylist()],
        dtype=object,
    )
