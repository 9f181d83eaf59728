"""Encode full texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import chain, product
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from pipeworks.llm.batches import (
    WorkerCache,
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from pipeworks.llm.words import decoded, split_words

# Each encoding takes about 1 KB, so cap the batch size to limit memory use.
_TEXTS_PER_CALL = 512
_PLAIN_WORD = "^[a-z]+$"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class TokenEncoder:
    """Encodes texts as little-endian ``dtype`` token ids, appending ``end_id`` to each and no other special tokens.

    The tokenizer file is read on the driver and broadcast. If the tokenizer uses an end-of-word suffix and drops
    whitespace, a word's token ids are independent of context, so each distinct word is encoded once and cached.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text("utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        self.dtype = np.dtype(
            "<u2" if max(tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"
        )
        self._end = np.array([end_id], self.dtype).tobytes()
        has_end_of_word_suffix = bool(
            json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        )
        self._by_word = (
            has_end_of_word_suffix
            and not tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids
        )
        self._keeps_plain_words = _keeps_plain_words(tokenizer)
        self._description = spark.sparkContext.broadcast(tokenizer_json)
        self._known_words = WorkerCache(spark)

    def token_ids(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            vocabulary, codes, text_offsets = split_words(texts)
            encoded = self._known_words.lookup(vocabulary, self._encode_words)
        else:
            encoded = _encode(self._tokenizer, texts, self.dtype)
            codes = np.arange(len(texts))
            text_offsets = np.arange(len(texts) + 1)
        encoded_with_eos = pa.concat_arrays([encoded, pa.array([self._end])])
        data, byte_offsets = get_bytes_and_offsets(
            encoded_with_eos.take(np.insert(codes, text_offsets[1:], len(encoded)))
        )
        return to_binary_array(
            data, byte_offsets[text_offsets + np.arange(len(text_offsets))]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A Spark task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_tokenizer(self._description.value)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words. Where safe, a-z words skip normalisation and pre-tokenization, which cost more than merges."""
        is_plain = pc.match_substring_regex(
            words.cast(pa.large_binary()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        is_plain = is_plain & self._keeps_plain_words
        tokenizer_masks = (
            (Tokenizer(self._tokenizer.model), is_plain),
            (self._tokenizer, ~is_plain),
        )
        ids = pa.concat_arrays(
            [
                _encode(tokenizer, words.filter(mask), self.dtype)
                for tokenizer, mask in tokenizer_masks
            ]
        )
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )


def _encode(tokenizer: Tokenizer, texts: pa.Array, dtype: np.dtype) -> pa.Array:
    chunks = [pa.array([], pa.binary())]
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = decoded(texts[start : start + _TEXTS_PER_CALL])
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        chunks.append(
            to_binary_array(
                np.fromiter(chain(*ids), dtype), lengths_to_offsets(list(map(len, ids)))
            )
        )
    return pa.concat_arrays(chunks)


def _keeps_plain_words(tokenizer: Tokenizer) -> bool:
    """Check that preprocessing preserves a word containing every a-z bigram, and that no added token is alphabetic."""
    probe = "".join(chain(*product(ascii_lowercase, repeat=2)))
    normalised = (
        tokenizer.normalizer.normalize_str(probe) if tokenizer.normalizer else probe
    )
    pre_tokens = (
        tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        if tokenizer.pre_tokenizer
        else [(normalised, None)]
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return [piece for piece, _ in pre_tokens] == [probe] and not any(
        token.content.isalpha() for token in added_tokens
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
