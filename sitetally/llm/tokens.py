"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sitetally.llm.arrays import (
    to_binary_column,
    lengths_to_bounds,
    flatten_binary_column,
    bounds_to_segment_ids,
    split_batch_by_bytes,
)
from sitetally.llm.corpus import Batches, map_batches

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_VOCABULARY_BYTES = 2**25
_ENCODED_BYTES = 2**17
_MAX_CACHE_ENTRIES = 10**6
_TEXT_BATCH_SIZE = 512
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[[:punct:]]*$"
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PROBE_TEXT = (
    " Two  ÉCOLES,\tit's\n\n12 Straßen?! (naïve) 東京 ΟΔΟΣ e\u0301 x_y a\u00a0b end. "
)


class _EncodingCache:
    """Encodes each distinct string once and caches the first million for later batches."""

    def __init__(self, encode: Callable[[pa.Array], pa.Array]) -> None:
        self._encode = encode
        self._known = pa.array([""])
        self._ids = pa.array([b""])

    def ids_of(self, values: pa.Array) -> pa.Array:
        num_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, values]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[num_cached:])]
        )
        self._known, self._ids = (
            dict_encoded.dictionary[:_MAX_CACHE_ENTRIES],
            ids[:_MAX_CACHE_ENTRIES],
        )
        return ids.take(dict_encoded.indices[num_cached:])


class _Encoder:
    """Encodes texts as token IDs packed into binary values.

    If a probe shows that the tokenizer works word by word and is case-insensitive, each distinct
    word is encoded only once, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._stems, self._rests = _EncodingCache(self._plain), _EncodingCache(
            self._whole
        )
        to_byte_level = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._spellings = {
            ord(letter): to_byte_level(letter)[0][0] for letter in _PLAIN_LETTERS
        }
        probe = pa.array([_PROBE_TEXT])
        self._by_word = next(self._word_by_word(probe)).equals(self._whole(probe))

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Yield the token IDs of all texts in batches, preserving input order."""
        return (
            self._word_by_word(texts) if self._by_word else iter([self._whole(texts)])
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        ids = []
        for sub_batch in split_batch_by_bytes(
            pa.record_batch([texts], ["text"]), "text", _ENCODED_BYTES
        ):
            batch_texts = sub_batch["text"].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch_texts, add_special_tokens=False
            )
            ids += [
                np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()
                for encoding in encodings
            ]
        return pa.array(ids, pa.binary())

    def _plain(self, words: pa.Array) -> pa.Array:
        """Encode lowercase alphabetic words directly with the tokenizer's model.

        These words need no normalisation or pre-tokenization.
        """
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        bounds = array("q", [0])
        for word in words.to_numpy(zero_copy_only=False):
            tokens = tokenize(
                word if word.isascii() else word.translate(self._spellings)
            )
            ids.fromlist([token.id for token in tokens])
            bounds.append(len(ids))
        return to_binary_column(np.array(ids, _TOKEN_ID_DTYPE), np.array(bounds))

    def _word_by_word(self, texts: pa.Array) -> Iterator[pa.Array]:
        words = pc.ascii_split_whitespace(texts)
        bounds = words.offsets.to_numpy().copy()
        words = words.flatten().dictionary_encode()
        distinct_words = words.dictionary
        is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain,
            pc.utf8_lower(pc.ascii_rtrim(distinct_words, string.punctuation)),
            "",
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(distinct_words, _PLAIN_LETTERS), distinct_words
        )
        encoded_parts = self._stems.ids_of(stems), self._rests.ids_of(remainders)
        ids = pc.binary_join_element_wise(*encoded_parts, pa.scalar(b""))
        for start in range(0, len(texts), _TEXT_BATCH_SIZE):
            batch_bounds = bounds[start : start + _TEXT_BATCH_SIZE + 1]
            data, word_bounds = flatten_binary_column(
                ids.take(words.indices[batch_bounds[0] : batch_bounds[-1]])
            )
            yield to_binary_column(data, word_bounds[batch_bounds - batch_bounds[0]])


def _encode_batches(shared: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        # Workers reuse broadcast values across tasks, so storing the encoder there keeps its cache.
        if "encoder" not in shared.value:
            shared.value["encoder"] = _Encoder(shared.value["definition"])
        for sub_batch in split_batch_by_bytes(batch, "text", _VOCABULARY_BYTES):
            row_offset = 0
            for ids in shared.value["encoder"].encode(
                sub_batch["text"].cast(pa.string())
            ):
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"].slice(row_offset, len(ids)),
                        "ids": ids,
                    }
                )
                row_offset += len(ids)


def _split_into_pieces(
    max_length: int, end_id: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    data, byte_bounds = flatten_binary_column(batch["ids"])
    ids = np.insert(
        data.view(_TOKEN_ID_DTYPE), byte_bounds[1:] // _TOKEN_ID_DTYPE.itemsize, end_id
    )
    token_counts = np.diff(byte_bounds) // _TOKEN_ID_DTYPE.itemsize + 1
    piece_bounds = lengths_to_bounds(-(-token_counts // max_length))
    rows = bounds_to_segment_ids(piece_bounds)
    piece_indices = np.arange(len(rows)) - piece_bounds[rows]
    lengths = np.minimum(token_counts[rows] - piece_indices * max_length, max_length)
    yield {
        "doc_id": batch["doc_id"].take(rows),
        "piece": piece_indices,
        "start": piece_indices * max_length,
        "length": lengths,
        "ids": to_binary_column(ids, lengths_to_bounds(lengths)),
    }


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result if it exceeds `max_length`.

    Returns one row per piece: `doc_id`, `piece` (zero-based index), `start` (token offset in the
    document), `length`, and the `ids` as little-endian unsigned 32-bit integers.

    Null or empty text yields only `end_id`, and texts are never truncated. Invalid UTF-8 bytes
    become replacement characters. Each row is encoded independently, even if its ID is null or
    duplicated. Other columns are ignored, and empty input produces empty output.

    Args:
        tokenizer_file: Path to a `tokenizers` JSON file on the driver. Defaults to
            `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text("utf-8")}
    )
    text = F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    split_tokens = partial(_split_into_pieces, max_length, end_id)
    return map_batches(
        texts, split_tokens, _PIECE_SCHEMA, partial(_encode_batches, shared)
    )
