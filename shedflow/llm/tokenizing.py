"""Tokenization of documents into pieces of token ids that fit in a training sequence."""

import os
import string
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shedflow.llm.texts import iter_slices, encode_utf8

TOKEN_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLICES_PER_BATCH = 48
_WORDS_PER_BATCH = 4096

# Lookup tables indexed by byte value: ASCII letters, and leading bytes of characters that cannot be whitespace.
_IS_LETTER = bytes(byte in string.ascii_letters.encode() for byte in range(256))
_IS_GRAPHIC = bytes(
    0x20 < byte < 0x7F or 0xC2 < byte < 0xE1 or 0xE3 < byte for byte in range(256)
)


def tokenize(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` documents into ``(doc_id, piece, start, length, ids)`` rows.

    Each text is encoded in full and followed by ``end_id``; a null or empty text yields only that id. Only
    documents over ``max_length`` tokens are split, and every piece but the first is then full. ``start`` is the
    piece's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit integers. Every row is
    a separate document, even with a null or duplicate id. Empty input yields an empty result.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. It is read on the driver and sent to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenize_partition = partial(
        _tokenize_batches, definition=definition, max_length=max_length, end_id=end_id
    )
    texts = docs.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_PIECE_SCHEMA))


class Encoder:
    """Tokenizer wrapper that produces identical ids but encodes each distinct word only once per group of texts.

    A text is encoded unsplit if it contains an added token or the tokenizer is not a plain byte-level one.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(self._tokenizer)
        self._added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in the batches. Texts are given as bytes."""
        split_slices = (
            self._words(texts) for batch in batches for texts in iter_slices(batch)
        )
        for group in batched(split_slices, _SLICES_PER_BATCH):
            yield from self._encode_together(*zip(*group))

    def _encode_together(
        self, slices: Sequence[pa.Array], text_offsets: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        vocabulary = pa.concat_arrays(
            [words.dictionary for words in slices]
        ).dictionary_encode()
        ids_by_word = self._ids_of(vocabulary.dictionary)
        dict_offset = 0
        for words, offsets in zip(slices, text_offsets):
            ids = ids_by_word.take(
                vocabulary.indices.slice(dict_offset, len(words.dictionary))
            ).take(words.indices)
            dict_offset += len(words.dictionary)
            yield from np.split(
                ids.values.to_numpy(), ids.offsets.to_numpy()[offsets[1:-1]]
            )

    def _words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at guaranteed token boundaries, returning the words and each text's offsets into them."""
        raw_texts = texts.to_pylist()
        joined = b"".join(raw_texts)
        data = np.frombuffer(joined, dtype=np.uint8)
        text_offsets = np.cumsum([0, *map(len, raw_texts)])
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        if self._by_word:
            is_letter, is_graphic = (
                np.frombuffer(joined.translate(table), bool)
                for table in (_IS_LETTER, _IS_GRAPHIC)
            )
            is_boundary[:-2] = (data[:-1] == ord(" ")) & is_graphic[1:]
            is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_boundary[2:-1] |= (
                is_graphic[:-2] & (data[1:-1] == ord("\n")) & is_graphic[2:]
            )
        for text, (start, stop) in zip(raw_texts, pairwise(text_offsets)):
            if any(token in text for token in self._added):
                is_boundary[start:stop] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        id_lists = [pa.array([], pa.large_list(pa.uint32()))]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            texts = [
                word.decode(errors="replace")
                for word in words.slice(start, _WORDS_PER_BATCH).to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists.append(
                pa.array([encoding.ids for encoding in encodings], id_lists[0].type)
            )
        return pa.concat_arrays(id_lists)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits text only by the standard byte-level regex, which ``_words`` relies on."""
    pre_tokenizer = tokenizer.pre_tokenizer
    is_standard = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return is_standard and tokenizer.normalizer is None


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Each task has one core, so the library's thread pool would only compete with other tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    pending_doc_ids = deque()

    def iter_texts() -> Iterator[pa.Array]:
        for batch in batches:
            pending_doc_ids.extend(batch["doc_id"].to_pylist())
            yield batch["text"]

    def iter_pieces() -> Iterator[tuple]:
        for token_ids in Encoder(definition).encode(iter_texts()):
            doc_id = pending_doc_ids.popleft()
            ids = np.append(token_ids, end_id).astype(TOKEN_TYPE)
            stops = range(len(ids) % max_length or max_length, len(ids) + 1, max_length)
            for piece, (start, stop) in enumerate(pairwise([0, *stops])):
                yield doc_id, piece, start, stop - start, ids[start:stop].tobytes()

    for pieces in batched(iter_pieces(), 256):
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECE_SCHEMA)
    # The worker is reused across tasks and would otherwise retain the vocabulary and tokenizer memory.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
