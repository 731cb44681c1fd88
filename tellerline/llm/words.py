"""Word splitting on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tellerline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


class WordBatch:
    """The words in a batch of texts, indexed consecutively across the batch. Null texts have no words.

    `starts` and `ends` are each word's byte positions in `data`. `offsets` holds the per-text word offsets, and
    `byte_offsets` the per-text byte offsets.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = unpack_binary(texts)
        self._in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words, and each word's index into those hashes."""
        encoded = self._values().dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        return hashes, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        hashes, indices = self.vocabulary()
        return hashes[indices]

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Return the words of each (start index, length) span, joined by single spaces."""
        return pc.binary_join(
            to_list_array(
                self._values().take(concat_ranges(start_indices, lengths)),
                lengths_to_offsets(lengths),
            ),
            b" ",
        )

    def _values(self) -> pa.BinaryArray:
        return pack_binary(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        )
