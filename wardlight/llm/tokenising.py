"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

The library takes microseconds per word. When a tokenizer is known to encode words independently,
each worker encodes every distinct word once and caches the result, which is several times faster.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardlight.functions.arrow import register_modules_by_value
from wardlight.llm.arrays import offsets, split_batches, to_binary_array
from wardlight.llm.documents import select_keyed_texts

register_modules_by_value(__name__)

# Word-level BPE preprocessing: lowercase, drop whitespace, and split letters from other characters.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
WORD_END = "</w>"
# Trailing punctuation is split from Latin letters, so "Word," can reuse the cache entries for "word" and ",".
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PUNCTUATION = ".,;:!?"
# A worker clears its word cache once it exceeds this size.
_MAX_CACHE_BYTES = 2**26
_WORDS_PER_LINE = 64
_TEXT_BATCH_BYTES = 2**23


def supports_wordwise_encoding(definition: str) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    config = json.loads(definition)
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers", [None])[0]
        == WORD_SPLIT
        and all(
            step["type"] == "ByteLevel"
            for step in config["pre_tokenizer"]["pretokenizers"][1:]
        )
        and config["model"].get("end_of_word_suffix") == WORD_END
        and not config["model"].get("dropout")
        and all("<" in token and token.split() == [token] for token in added_tokens)
    )


def token_id_dtype(definition: str, end_id: int) -> np.dtype:
    """Return the dtype used by ``tokenise``: uint16 if every token id fits, otherwise uint32."""
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    return np.dtype("<u2" if max_id < 2**16 else "<u4")


def tokenise(documents: DataFrame, definition: str, end_id: int) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``n_tokens`` and ``ids`` (all token ids plus ``end_id``, as ``token_id_dtype``).

    ``definition`` is the content of a tokenizer file. No special tokens are added, and any configured
    truncation or padding is disabled. An empty or null text yields only ``end_id``.
    """
    dtype = token_id_dtype(definition, end_id)
    encoder_class = (
        WordwiseEncoder if supports_wordwise_encoding(definition) else Encoder
    )
    # Workers reuse broadcast values across tasks, so this dict also serves as a per-worker encoder cache.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = encoder_class(
                broadcast_state.value["definition"], dtype
            )
        for batch in split_batches(batches, "text", _TEXT_BATCH_BYTES):
            encoded = broadcast_state.value["encoder"].encode(
                batch["text"].cast(pa.string())
            )
            n_tokens = pc.list_value_length(encoded).to_numpy().astype(np.int64) + 1
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(n_tokens - 1), end_id
            )
            columns = [
                batch["doc_id"],
                batch["row_key"],
                n_tokens,
                to_binary_array(ids, offsets(n_tokens)),
            ]
            yield pa.record_batch(columns, ["doc_id", "row_key", "n_tokens", "ids"])

    return select_keyed_texts(documents).mapInArrow(
        encode_partition, "doc_id bigint, row_key string, n_tokens bigint, ids binary"
    )


class Encoder:
    """Whole-text encoder that works with any tokenizer."""

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        # Spark allocates one core per task, so tokenizer threads would only contend with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.dtype = dtype
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Uses small batches, as ``Encoding`` objects are much larger than the ids."""
        lengths, chunks = [], [np.zeros(0, self.dtype)]
        for batch in split_batches([pa.record_batch({"text": texts})], "text", 2**15):
            encodings = self.tokenizer.encode_batch_fast(
                batch["text"].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths.extend(map(len, id_lists))
            chunks.append(np.fromiter(chain.from_iterable(id_lists), self.dtype))
        return pa.ListArray.from_arrays(offsets(lengths), np.concatenate(chunks))


class WordwiseEncoder(Encoder):
    """Encoder that caches token ids per word. The tokenizer must satisfy ``supports_wordwise_encoding``."""

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        super().__init__(definition, dtype)
        self._word_ends = [
            token_id
            for token, token_id in self.tokenizer.get_vocab().items()
            if token.endswith(WORD_END)
        ]
        self._known: list[tuple[pa.Array, pa.ListArray]] = []

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary

        is_simple_word = pc.match_substring_regex(
            distinct_words, f"^{_LETTERS}[{_PUNCTUATION}]?$"
        )
        trimmed = pc.ascii_rtrim(distinct_words, _PUNCTUATION)
        base_words = pc.if_else(is_simple_word, pc.ascii_lower(trimmed), distinct_words)
        has_suffix = pc.and_(is_simple_word, pc.not_equal(trimmed, distinct_words))
        suffixes = pc.if_else(
            has_suffix, pc.utf8_slice_codeunits(distinct_words, -1), ""
        )
        interleave_order = np.arange(2 * len(distinct_words)).reshape(2, -1).T.ravel()
        part_ids = self._recall(
            pa.concat_arrays([base_words, suffixes])
            .dictionary_encode()
            .take(interleave_order)
        )

        word_ids = _concat_lists(part_ids, np.full(len(distinct_words), 2))
        return _concat_lists(
            word_ids.take(dict_encoded.indices), pc.list_value_length(words).to_numpy()
        )

    def _recall(self, words: pa.DictionaryArray) -> pa.ListArray:
        if (
            sum(cached_words.nbytes + ids.nbytes for cached_words, ids in self._known)
            > _MAX_CACHE_BYTES
        ):
            self._known.clear()
        keys = words.dictionary
        is_miss = np.ones(len(words.dictionary), bool)
        index_chunks, id_chunks = [], []
        for cached_words, ids in self._known:
            hits = pc.index_in(cached_words, keys)
            index_chunks.append(hits.drop_null().to_numpy())
            id_chunks.append(ids.filter(hits.is_valid()))
            is_miss[index_chunks[-1]] = False

        miss_indices = np.flatnonzero(is_miss)
        is_alpha = pc.match_substring_regex(
            keys.take(miss_indices), f"^{_LETTERS}$"
        ).to_numpy(zero_copy_only=False)
        strategies = (
            (miss_indices[is_alpha], self._encode_letters),
            (miss_indices[~is_alpha], super().encode),
        )
        for indices, encode in strategies:
            index_chunks.append(indices)
            id_chunks.append(encode(keys.take(indices)))
            self._known.append((keys.take(indices), id_chunks[-1]))
        self._known = [tuple(map(pa.concat_arrays, zip(*self._known)))]
        return pa.concat_arrays(id_chunks).take(
            np.argsort(np.concatenate(index_chunks))[words.indices]
        )

    def _encode_letters(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words, joined into lines for speed. Each word has exactly one end-of-word token."""
        lines = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_LINE), len(words)], words
        )
        ids = super().encode(pc.binary_join(lines, " ")).values
        ends = np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
        return (
            pa.ListArray.from_arrays(np.r_[0, ends], ids)
            if len(ends) == len(words)
            else super().encode(words)
        )


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(offsets(group_sizes)), lists.values
    )
