"""Text helpers shared by the operators, for both Spark expressions and Python workers."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shedflow.functions.sql import Sql, literal

WHITESPACE = r"\x20\x09-\x0D"

# Vectorized operations need tens of bytes of working memory per byte of text.
_SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless a limit is already configured.

    Each batch is copied several times off-heap, and the workers retain that memory once allocated. At Spark's
    default batch size this adds up to a few hundred megabytes per core.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def split_words(text: Sql) -> Sql:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return (
        f"array_remove(split(coalesce({text}, ''), {literal(f'[{WHITESPACE}]')}), '')"
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a few megabytes from a batch of non-null texts, without splitting any text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(
        np.diff(end_offsets // _SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, stop in pairwise([*slice_starts, len(texts)]):
        yield texts[start:stop]
