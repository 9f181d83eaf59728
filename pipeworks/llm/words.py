"""Split a batch of texts into dictionary-encoded words, so Python code processes each distinct word only once."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. ``codes[bounds[i]:bounds[i + 1]]`` holds the ``vocabulary`` indices for text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. The vocabulary may contain the empty string, but no code references it."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty string.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def decoded(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def hash_words(words: Iterable[str]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, map(str.encode, words)), np.uint64)
