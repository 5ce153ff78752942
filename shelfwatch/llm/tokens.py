"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfwatch.llm.batches import array_from_bytes, flatten_bytes, iter_batch_slices
from shelfwatch.llm.corpus import text_or_empty, texts
from shelfwatch.runtime import limit_arrow_batch_size

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 5 * 2**20
_BYTES_PER_CALL = 2**14
_CACHE_BYTES = 48 * 2**20


def tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32).

    `end_id` is appended to each document's token ids. Documents longer than `max_length` tokens are split: the
    first piece holds the remainder and the rest are full length. Null or empty text yields only `end_id`. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored. The vocabulary is
    broadcast to the executors, so `tokenizer_file` only needs to exist on the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return (
        limit_arrow_batch_size(texts(docs))
        .select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .mapInArrow(
            partial(_tokenize_batches, vocabulary, end_id, max_length),
            "doc_id long, piece int, start long, length long, ids binary",
        )
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word without changing the output.

    Byte-level BPE never merges across word boundaries, so texts can safely be split into chunks there. Other
    tokenizers bypass the cache and encode each text in full.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.cuts_words = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii() and not set(token.content) & set(" \n.,")
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        vocab_tokens = map(
            self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())
        )
        self.token_bytes = np.array([len(token or "") for token in vocab_tokens])
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_binary())

    def encode(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all strings and the offsets that delimit each string."""
        if not self.cuts_words:
            ids_per_text = [self._ids([text]) for text in strings.to_pylist()]
            return np.concatenate(ids_per_text), np.cumsum([0, *map(len, ids_per_text)])
        data, text_offsets = flatten_bytes(strings)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[2:-1] = _mark_word_ends(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, id_offsets = flatten_bytes(
            self._look_up(array_from_bytes(data, chunk_offsets, pa.large_string()))
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        if self.known.nbytes + self.known_ids.nbytes > _CACHE_BYTES:
            self.known, self.known_ids = self.known[:0], self.known_ids[:0]
        dict_array = pa.concat_arrays([self.known, chunks]).dictionary_encode()
        n_cached = len(self.known)
        cache_misses = dict_array.dictionary[n_cached:]
        new_ids = [
            self._ids_by_chunk(cache_misses[batch_slice])
            for batch_slice in iter_batch_slices(cache_misses, _BYTES_PER_CALL)
        ]
        self.known, self.known_ids = dict_array.dictionary, pa.concat_arrays(
            [self.known_ids, *new_ids]
        )
        return self.known_ids.take(dict_array.indices[n_cached:])

    def _ids_by_chunk(self, chunks: pa.Array) -> pa.Array:
        """Tokenize all chunks in one call, then split the ids by chunk using the tokens' byte lengths."""
        ids = self._ids(chunks.to_numpy(zero_copy_only=False).tolist())
        offsets = np.searchsorted(
            np.cumsum(self.token_bytes[ids]), flatten_bytes(chunks)[1], "right"
        )
        return array_from_bytes(ids, offsets * ID_TYPE.itemsize, pa.large_binary())

    def _ids(self, chunks: list[str]) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Flag word boundaries in `data[2:]`: a space or newline after a visible character, or a period or comma after a-z."""
    lead_byte = data[:-2]
    previous = data[1:-1]
    current = data[2:]
    after_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (lead_byte > 0xC2) & (lead_byte < 0xE0)
    )
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punctuation = (current == ord(".")) | (current == ord(","))
    return (after_visible & is_space) | (after_letter & is_punctuation)


def _tokenize_batches(
    vocabulary: Broadcast,
    end_id: int,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = _CachingEncoder(vocabulary.value)
    for docs in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in iter_batch_slices(batch["text"], _BATCH_BYTES)
    ):
        ids, offsets = encoder.encode(docs["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        )
        piece_ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
        )
        piece_lengths = np.minimum(piece_ends, max_length)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_ends - piece_lengths,
                "length": piece_lengths,
                "ids": array_from_bytes(
                    ids,
                    np.append(0, np.cumsum(piece_lengths)) * ID_TYPE.itemsize,
                    pa.binary(),
                ),
            }
        )
    # Python workers are reused across tasks, so release this memory rather than hold it during other stages.
    del encoder
    pa.default_memory_pool().release_unused()
