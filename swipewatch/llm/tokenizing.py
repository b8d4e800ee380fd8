"""Batch text tokenization using a tokenizer file from the `tokenizers` library."""

import json
import os
import string
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from swipewatch.llm.batches import flatten_bytes, expand_ranges

MAX_REMEMBERED_BYTES = 1 << 24
WORDS_PER_CALL = 64
BLANKS, STOPS = " \n", ".,"


def _byte_class(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_BLANK = _byte_class(BLANKS.encode())
IS_STOP = _byte_class(STOPS.encode())
IS_LETTER = _byte_class(string.ascii_letters.encode())
# In UTF-8, every Unicode whitespace character starts with one of these bytes.
SPACE_STARTS = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _never_merges_across_words(definition: dict) -> bool:
    """Return whether this is a plain byte-level BPE that pre-tokenizes with its fixed regex."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(BLANKS + STOPS)
            for token in definition.get("added_tokens", [])
        )
    )


class TextEncoder:
    """Encodes texts exactly as the tokenizer does, without special tokens, padding or truncation.

    A byte-level BPE always starts a new token at the last space or newline before a word, and at a
    period or comma after a letter. Texts are split at these boundaries, and only words missing from
    this worker's cache are tokenized, which is many times faster. Other tokenizer types receive
    whole texts.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_word = _never_merges_across_words(config)
        # Added tokens are extracted first, so whitespace before one stays unsplit, as it does at
        # the end of a text.
        added_token_starts = bytes(
            token["content"].encode()[0] for token in config.get("added_tokens", [])
        )
        self._begins_word = ~_byte_class(SPACE_STARTS + added_token_starts)
        self._forget()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by token id.

        Byte-level tokens have one character per byte; added tokens are plain text.
        """
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(token.content.encode())
        return sizes

    def _tokenize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        encode = self._tokenizer.encode_batch_fast
        texts = (raw[start:end].decode() for start, end in pairwise(offsets.tolist()))
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), "<u4"), np.cumsum(
            [0, *map(len, ids)]
        )

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the last space or newline before each word within the same text."""
        is_start = np.zeros(len(data) + 1, bool)
        whitespace_idx = np.flatnonzero(IS_BLANK[data[:-1]])
        is_start[whitespace_idx] = self._begins_word[data[whitespace_idx + 1]]
        is_start[offsets - 1] = False
        return is_start

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._id_bounds = np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        """Tokenize new words and cache their token ids.

        Words with leading whitespace are encoded as one string, then separated by byte length.
        """
        data, offsets = flatten_bytes(words)
        is_chunk_start = ~self._word_starts(data, offsets)[offsets]
        is_chunk_start[::WORDS_PER_CALL] = True
        ids, _ = self._tokenize(data, offsets[is_chunk_start])
        ends = np.searchsorted(self._token_bytes[ids].cumsum(), offsets[1:], "right")
        self._id_bounds = np.append(self._id_bounds, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of n valid UTF-8 texts and their n + 1 offsets."""
        data, offsets = flatten_bytes(texts)
        if not self._by_word:
            return self._tokenize(data, offsets)
        if self._words.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        is_boundary = self._word_starts(data, offsets)
        punct_idx = 1 + np.flatnonzero(IS_STOP[data[1:]])
        is_boundary[punct_idx] = IS_LETTER[data[punct_idx - 1]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)

        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._learn(encoded.dictionary[num_cached:])
        self._words, codes = encoded.dictionary, encoded.indices.to_numpy()[num_cached:]
        starts = self._id_bounds[codes]
        lengths = self._id_bounds[codes + 1] - starts
        token_offsets = np.append(0, lengths.cumsum())
        return (
            self._ids[expand_ranges(starts, lengths)],
            token_offsets[np.searchsorted(word_offsets, offsets)],
        )
