"""Text preprocessing for neural networks: tokenization, character n-grams and sliding windows."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillmark.llm.buffers import (
    to_binary_array,
    get_data_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)

_NGRAM_BYTES = (4, 8)


class TokenizedTexts(NamedTuple):
    """Texts encoded as ``indices`` into ``distinct`` words. Text ``i`` starts at ``offsets[i]``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


class Windows(NamedTuple):
    """The text index, start word offset and word count of each sliding window."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Windows":
        """Return the selected subset of windows."""
        return Windows(
            self.text[selection], self.start[selection], self.size[selection]
        )

    def indices(self, tokens: TokenizedTexts, width: int) -> np.ndarray:
        """Return a ``(step, window)`` matrix of word indices, padding short texts with -1."""
        step = np.arange(width)[:, None]
        return np.where(
            step < self.size, tokens.indices.take(self.start + step, mode="clip"), -1
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase and tokenize texts into runs of ASCII letters, digits and non-ASCII characters."""
    data, byte_offsets = get_data_and_offsets(pc.utf8_lower(texts))
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    in_word = is_letter | (data >= ord("0")) & (data <= ord("9"))
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[byte_offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_offsets = np.flatnonzero(np.append(is_word_start[in_word], True))
    words = to_binary_array(data[in_word], word_offsets).dictionary_encode()
    text_offsets = np.searchsorted(np.flatnonzero(is_word_start), byte_offsets)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), text_offsets)


def extract_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4- and 8-byte UTF-8 n-grams as a flat integer array, and the count per word.

    Each word is prefixed with a space, and n-grams are truncated at the end of the word.
    """
    data, offsets = get_data_and_offsets(words)
    sizes = np.diff(offsets) + 1
    padded = np.concatenate(
        [np.insert(data, offsets[:-1], ord(" ")), np.zeros(8, np.uint8)]
    )
    byte_windows = np.ndarray(len(padded) - 8, "<u8", padded, strides=1)
    remaining = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(byte_windows))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    ngrams = np.stack(
        [byte_windows & masks[np.minimum(remaining, size)] for size in _NGRAM_BYTES],
        axis=1,
    )
    return ngrams.ravel(), len(_NGRAM_BYTES) * sizes


def build_sliding_windows(
    offsets: np.ndarray, width: int, stride: int
) -> tuple[Windows, np.ndarray]:
    """Return sliding windows covering every word, and the offsets of each text's windows.

    A text's last window is shifted back to end on its last word. Texts without words have no
    windows.
    """
    sizes = np.diff(offsets)
    max_starts = np.maximum(sizes - width, 0)
    counts = (sizes > 0) * (1 - -max_starts // stride)
    text_ids = np.repeat(np.arange(len(sizes)), counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, max_starts[text_ids]
    )
    return Windows(
        text_ids, offsets[text_ids] + starts, np.minimum(sizes, width)[text_ids]
    ), lengths_to_offsets(counts)


def lookup_vocabulary_indices(
    vocabulary: pa.Array, values: pa.Array | np.ndarray
) -> np.ndarray:
    """Return each value's 1-based vocabulary index, or 0 if it is out of vocabulary."""
    return pc.index_in(pa.array(values), vocabulary).fill_null(-1).to_numpy() + 1
