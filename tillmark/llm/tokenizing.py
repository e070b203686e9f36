"""Tokenize text with a ``tokenizers`` file, caching the token IDs of each distinct word."""

import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillmark.llm.buffers import (
    to_binary_array,
    iter_chunk_bounds,
    get_data_and_offsets,
    lengths_to_offsets,
)

ID_TYPE = np.dtype("<u4")

_REMEMBERED_IDS = 4_000_000
_WORDS_PER_RUN = 128
# The tokenizer's memory usage is over 100x its input size, plus some overhead per text.
_BYTES_PER_CALL, _BYTES_PER_TEXT = 128 << 10, 256
# For oversized words: target chunk length in characters, and positions to search for a safe split.
_PART_LENGTH, _SEAM_PLACES = 8192, 256
# A space, then visible ASCII and Latin-1 letters. Lowercasing and Unicode composition preserve
# their byte length.
_PLAIN_WORD_PATTERN = "^ [!-~À-ÿ]+$"
# The symbol that represents a space in byte-level vocabularies.
_SPACE_SYMBOL = "Ġ"
_PROBE_TEXT = (
    "It's 12 345.6,  he said.\n\n A\tb \n c  d é ́x ... ΟΔΟΣ (of the) end, \r\n"
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder, name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Cached ``Tokenizer.encode(text, add_special_tokens=False)`` that appends an end token ID.

    Texts are split at word boundaries, and previously seen words are served from a bounded cache.
    If a probe text shows that tokens can span those boundaries, texts are encoded whole instead.
    Long spans with no word boundary, common in non-Latin scripts, are encoded in chunks, split at
    positions that no token in a byte-level vocabulary can cross.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._token_sizes = _count_non_space_bytes(self._tokenizer)
        [expected] = self._encode_each([_PROBE_TEXT])
        self._by_word = True
        self._forget()
        self._by_word = (
            self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist() == expected
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each."""
        data, bounds = get_data_and_offsets(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[bounds] = True
        split_points = np.flatnonzero(is_boundary)
        words = to_binary_array(data, split_points).dictionary_encode()
        entries = self._entries(words.dictionary)[words.indices.to_numpy()]
        ids, offsets = get_data_and_offsets(
            to_binary_array(self._ids, self._offsets).take(entries)
        )
        ends = offsets[np.searchsorted(split_points, bounds)] // ID_TYPE.itemsize
        return np.insert(ids.view(ID_TYPE), ends[1:], self._end_id), np.diff(ends) + 1

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._ids) + len(self._words) > _REMEMBERED_IDS:
            self._forget()
        matches = pc.index_in(self._words, words)
        entries = np.full(len(words), -1)
        entries[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        cache_misses = np.flatnonzero(entries < 0)
        texts = words.take(cache_misses).cast(pa.large_string())
        is_plain = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(False)
        is_plain = is_plain & self._by_word & (self._token_sizes is not None)
        for mask, encode in (
            (is_plain, self._encode_joined),
            (~is_plain, self._encode_apart),
        ):
            entries[cache_misses[mask]] = len(self._words) + np.arange(mask.sum())
            self._remember(texts.filter(mask), encode)
        return entries

    def _remember(self, words: pa.Array, encode: Callable[[pa.Array], tuple]) -> None:
        if len(words):
            ids, lengths = encode(words)
            self._words = pa.concat_arrays([self._words, words.cast(pa.large_binary())])
            self._offsets = np.concatenate(
                [self._offsets, len(self._ids) + np.cumsum(lengths)]
            )
            self._ids = np.concatenate([self._ids, ids])

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words concatenated to halve the cost, then split the IDs by byte length."""
        data, offsets = get_data_and_offsets(words)
        chunks = to_binary_array(
            data, np.append(offsets[:-1:_WORDS_PER_RUN], offsets[-1])
        )
        ids, _ = self._encode_apart(chunks.cast(pa.large_string()))
        token_ends = lengths_to_offsets(self._token_sizes[ids])
        word_ends = offsets - np.arange(len(offsets))
        split_points = np.searchsorted(token_ends, word_ends)
        if token_ends[-1] != word_ends[-1] or not np.array_equal(
            token_ends[split_points], word_ends
        ):
            return self._encode_apart(words)
        return ids, np.diff(split_points)

    def _encode_apart(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = words.to_numpy(False).tolist()
        sizes = pc.binary_length(words).to_numpy()
        chunks, lengths = [], []
        for start, stop in iter_chunk_bounds(sizes + _BYTES_PER_TEXT, _BYTES_PER_CALL):
            if sizes[start] > _BYTES_PER_CALL:
                chunks.append(np.concatenate(list(self._encode_in_parts(texts[start]))))
                lengths.append(len(chunks[-1]))
                start += 1
            ids_per_text = self._encode_each(texts[start:stop])
            chunks.append(np.fromiter(chain.from_iterable(ids_per_text), ID_TYPE))
            lengths += map(len, ids_per_text)
        return np.concatenate(chunks), np.array(lengths)

    def _encode_in_parts(self, text: str) -> Iterator[np.ndarray]:
        """Encode in chunks, with one lookahead character to avoid spurious end-of-word tokens."""
        start = 0
        if self._by_word and self._token_sizes is not None:
            for target in range(_PART_LENGTH, len(text) - _SEAM_PLACES, _PART_LENGTH):
                candidates = range(target, target + _SEAM_PLACES)
                if split := next(
                    (i for i in candidates if self._is_seam(text[i - 2 : i + 2])), 0
                ):
                    ids, lookahead_ids = self._encode_each(
                        [text[start : split + 1], text[split]]
                    )
                    yield np.array(ids[: len(ids) - len(lookahead_ids)], ID_TYPE)
                    start = split
        yield np.array(self._encode_each([text[start:]])[0], ID_TYPE)

    def _is_seam(self, context: str) -> bool:
        """Return whether splitting a four-character context in the middle preserves tokenization.

        Whitespace matching uses lookahead, Unicode marks combine, and ASCII punctuation or symbols
        may start a contraction or special token. Any other split is safe as long as no token
        contains the byte pair that spans it.
        """
        categories = [unicodedata.category(character)[0] for character in context]
        if (
            context[1].isspace()
            or "M" in categories
            or context[2].isascii()
            and categories[2] in "PS"
        ):
            return False
        normalize = getattr(self._tokenizer.normalizer, "normalize_str", str)
        before = normalize(context[:2])
        after = normalize(context[2])
        if not before or not after or not normalize(context).startswith(before + after):
            return False
        return (
            _to_byte_symbols(before)[-1],
            _to_byte_symbols(after)[0],
        ) not in self._joined_symbols

    @cached_property
    def _joined_symbols(self) -> set[tuple[str, str]]:
        return {
            pair for token in self._tokenizer.get_vocab() for pair in pairwise(token)
        }

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _to_byte_symbols(text: str) -> str:
    """Convert text to its byte-level vocabulary representation, with one symbol per byte."""
    pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return pre_tokenizer.pre_tokenize_str(text)[0][0]


def _count_non_space_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the non-space byte count per token ID, or None if the vocabulary is not byte-level."""
    if "ByteLevel" not in repr(tokenizer.pre_tokenizer):
        return None
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    stripped = (
        token.removesuffix(suffix).replace(_SPACE_SYMBOL, "") for token in vocabulary
    )
    sizes[list(vocabulary.values())] = list(map(len, stripped))
    return sizes


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 split points that keep words and whitespace runs intact.

    Boundaries fall before a space adjacent to a visible ASCII character, before a newline that
    follows such a character, and between a lowercase letter and a period or comma.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_space, next_bytes = data == 0x20, data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space[1:] | (next_bytes == 0x0A))
    is_boundary[1:-1] |= is_letter[:-1] & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    return is_boundary
