"""Sliding-window toxicity classifier over words and character n-grams, and its training loop.

Labels are document-level, and a document's score is the maximum over its windows. Each training
step therefore scores all windows in a mini-batch and trains on the top window of each document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillmark.llm.buffers import lengths_to_offsets, concat_ranges
from tillmark.llm.gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from tillmark.llm.word_inputs import (
    Windows,
    TokenizedTexts,
    extract_char_ngrams,
    build_sliding_windows,
    lookup_vocabulary_indices,
    split_words,
)

_WINDOWS_PER_PASS = 384
_MAX_COUNT_PER_TEXT = 3
_FRAGMENTS_PER_STEP = 4


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters.

    Terms found in fewer than ``min_texts`` texts are out of vocabulary. ``word_dropout`` is the
    fraction of steps that mask word embeddings, forcing the model to rely on character n-grams.
    ``unexplained_share`` models label noise: the loss allows for that fraction of toxic labels
    having no support in the text, so the network does not overfit to harmless words.
    """

    window_words: int = 128
    stride: int = 96
    embedding_size: int = 8
    hidden_size: int = 16
    min_texts: int = 3
    steps: int = 160
    texts_per_step: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    word_dropout: float = 0.1
    unexplained_share: float = 0.05
    seed: int = 0


class _Spellings(NamedTuple):
    """Vocabulary indices for a set of distinct words and their character n-grams."""

    word_rows: np.ndarray
    gram_rows: np.ndarray
    gram_offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "_Spellings":
        starts = self.gram_offsets[indices]
        sizes = self.gram_offsets[indices + 1] - starts
        gram_rows = self.gram_rows[concat_ranges(starts, sizes)]
        return _Spellings(self.word_rows[indices], gram_rows, lengths_to_offsets(sizes))


@dataclass
class ToxicityModel:
    """Vocabularies, network weights and ``(feature, row)`` embeddings (row 0 for unknown terms)."""

    settings: NetworkSettings
    words: pa.Array
    grams: pa.Array
    word_table: np.ndarray
    gram_table: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if it has no words."""
        words = split_words(texts)
        windows, _ = build_sliding_windows(
            words.offsets, self.settings.window_words, self.settings.stride
        )
        logits = self.window_logits(
            self.embed(self.spell(words.distinct)), words, windows
        )
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, windows.text, logits)
        return sigmoid(max_logits)

    def spell(self, words: pa.Array) -> _Spellings:
        """Look up the vocabulary indices of words and their character n-grams."""
        grams, counts = extract_char_ngrams(words)
        return _Spellings(
            lookup_vocabulary_indices(self.words, words),
            lookup_vocabulary_indices(self.grams, grams),
            lengths_to_offsets(counts),
        )

    def embed(self, vocab_indices: _Spellings) -> np.ndarray:
        """Concatenate word and n-gram embeddings per word, with a final zero row for padding."""
        size = self.settings.embedding_size
        starts = vocab_indices.gram_offsets[:-1]
        vectors = np.zeros((len(starts) + 1, 2 * size), np.float32)
        vectors[:-1, :size] = self.word_table[:, vocab_indices.word_rows].T
        for feature, values in enumerate(self.gram_table, size):
            sums = np.add.reduceat(values.take(vocab_indices.gram_rows), starts)
            vectors[:-1, feature] = np.tanh(sums)
        return vectors

    def window_logits(
        self, vectors: np.ndarray, words: TokenizedTexts, windows: Windows
    ) -> np.ndarray:
        """Compute the logit for each window."""
        logits = np.zeros(len(windows.text))
        for start in range(0, len(logits), _WINDOWS_PER_PASS):
            batch = slice(start, start + _WINDOWS_PER_PASS)
            indices = windows.take(batch).indices(words, self.settings.window_words)
            logits[batch] = ForwardPass(
                self.weights, vectors.take(indices, axis=0).mT, indices >= 0
            ).logits
        return logits


def train_model(
    texts: pa.Array, is_toxic: np.ndarray, toxic_rate: float, settings: NetworkSettings
) -> ToxicityModel:
    """Train a model on texts sampled from a population with class prior ``toxic_rate``.

    Batches are class-balanced, and the output bias is then corrected for the prior. If either class
    has no texts with words, the model predicts the prior for any text with a word.
    """
    rng = np.random.default_rng(settings.seed)
    words = split_words(texts)
    train_indices = _deduplicate_texts(words, is_toxic)
    model = _initialize_model(words, train_indices, is_toxic, settings, rng)
    class_indices = [
        train_indices[is_toxic[train_indices] == label] for label in (False, True)
    ]
    if all(map(len, class_indices)):
        trainer = _Trainer(model, words, rng)
        for step in range(settings.steps):
            batch_indices = np.concatenate(
                [rng.choice(c, settings.texts_per_step // 2) for c in class_indices]
            )
            trainer.step(
                batch_indices, is_toxic[batch_indices], 1 - step / settings.steps
            )
    else:
        model.weights["output"][:] = 0
    model.weights["output_bias"] += np.log(toxic_rate / (1 - toxic_rate))
    return model


class _Trainer:
    def __init__(
        self, model: ToxicityModel, words: TokenizedTexts, rng: np.random.Generator
    ):
        self._model = model
        self._words = words
        self._random = rng
        self._settings = model.settings
        self._spellings = model.spell(words.distinct)
        self._optimizer = Adam(model.weights)

    def step(
        self, text_indices: np.ndarray, is_toxic: np.ndarray, lr_scale: float
    ) -> None:
        """Take one gradient step on the logistic loss of each text's highest-scoring window."""
        model, settings = self._model, self._settings
        words, vocab_indices = self._batch(text_indices)
        vectors = model.embed(vocab_indices)
        windows, offsets = build_sliding_windows(
            words.offsets, settings.window_words, settings.stride
        )
        by_score = np.lexsort(
            (-model.window_logits(vectors, words, windows), windows.text)
        )
        indices = windows.take(by_score[offsets[:-1]]).indices(
            words, settings.window_words
        )

        fragments, in_fragment = self._fragments(
            indices[:, ~is_toxic][:, :_FRAGMENTS_PER_STEP]
        )
        is_word = np.hstack([indices >= 0, in_fragment])
        indices = np.hstack([indices, fragments])
        is_toxic = np.pad(is_toxic, (0, fragments.shape[1]))
        forward = ForwardPass(
            model.weights, vectors[indices].mT, is_word, for_training=True
        )
        probs = sigmoid(forward.logits)
        noise = settings.unexplained_share
        sample_weights = np.where(
            is_toxic, (1 - noise) * probs / (noise + (1 - noise) * probs), 1
        )
        gradients, d_inputs = forward.gradients(
            sample_weights * (probs - is_toxic) / len(text_indices)
        )
        self._optimizer.step(gradients, lr_scale * settings.learning_rate)
        word_indices = indices[indices >= 0]
        updates = -lr_scale * settings.embedding_rate * d_inputs.mT[indices >= 0]
        self._move_embeddings(
            vocab_indices.take(word_indices), vectors[word_indices], updates
        )

    def _batch(self, text_indices: np.ndarray) -> tuple[TokenizedTexts, _Spellings]:
        sizes = np.diff(self._words.offsets)[text_indices]
        all_indices = self._words.indices[
            concat_ranges(self._words.offsets[text_indices], sizes)
        ]
        unique_indices, indices = np.unique(all_indices, return_inverse=True)
        vocab_indices = self._spellings.take(unique_indices)
        if self._random.random() < self._settings.word_dropout:
            vocab_indices.word_rows[:] = 0
        return (
            TokenizedTexts(
                self._words.distinct.take(unique_indices),
                indices,
                lengths_to_offsets(sizes),
            ),
            vocab_indices,
        )

    def _fragments(self, clean_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build negative examples by truncating clean windows and masking all words in half.

        This teaches the model that neither short length nor unknown words indicate toxicity.
        """
        width, count = clean_windows.shape
        lengths = width ** self._random.random(count) - 1
        is_word = (np.arange(width)[:, None] < lengths) & (clean_windows >= 0)
        return (
            np.where(is_word & (np.arange(count) % 2 == 0), clean_windows, -1),
            is_word,
        )

    def _move_embeddings(
        self, vocab_indices: _Spellings, vectors: np.ndarray, updates: np.ndarray
    ) -> None:
        model = self._model
        size = self._settings.embedding_size
        gram_updates = updates[:, size:] * (1 - vectors[:, size:] ** 2)
        for feature in range(size):
            np.add.at(
                model.word_table[feature], vocab_indices.word_rows, updates[:, feature]
            )
            per_gram = np.repeat(
                gram_updates[:, feature], np.diff(vocab_indices.gram_offsets)
            )
            np.add.at(model.gram_table[feature], vocab_indices.gram_rows, per_gram)
        model.word_table[:, 0] = model.gram_table[:, 0] = 0


def _deduplicate_texts(words: TokenizedTexts, is_toxic: np.ndarray) -> np.ndarray:
    """Return indices of texts with words, deduplicated by label and MinHash of 5-word shingles."""
    first_index_by_key: dict[tuple, int] = {}
    for text_index, indices in enumerate(np.split(words.indices, words.offsets[1:])):
        if len(indices):
            powers = 1_000_003 ** np.arange(5, dtype=np.uint64)
            shingle_hashes = np.convolve(indices.astype(np.uint64), powers)
            min_hash = (
                shingle_hashes * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1 << 63)
            ).min()
            first_index_by_key.setdefault((min_hash, is_toxic[text_index]), text_index)
    return np.array(list(first_index_by_key.values()), np.int64)


def _initialize_model(
    words: TokenizedTexts,
    train_indices: np.ndarray,
    is_toxic: np.ndarray,
    settings: NetworkSettings,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Create a model with near-zero embeddings, except for one toxicity association feature.

    One hidden unit per direction is initialized to read that feature and drive attention, so that
    training selects the right windows from the first steps.
    """
    grams, counts = extract_char_ngrams(words.distinct)
    grams = pa.array(grams).dictionary_encode()
    starts = lengths_to_offsets(counts)
    gram_indices = grams.indices.to_numpy()
    word_freqs = _TermFrequencies(words.distinct)
    gram_freqs = _TermFrequencies(grams.dictionary)
    for i in train_indices:
        indices = words.indices[words.offsets[i] : words.offsets[i + 1]]
        word_freqs.add(indices, is_toxic[i])
        gram_freqs.add(
            gram_indices[concat_ranges(starts[indices], counts[indices])], is_toxic[i]
        )
    word_vocab, word_table = word_freqs.embeddings(settings, rng)
    gram_vocab, gram_table = gram_freqs.embeddings(settings, rng)
    # Scale down so that it takes several predictive n-grams to match one predictive word.
    gram_table /= 5
    weights = init_weights(2 * settings.embedding_size, settings.hidden_size, rng)
    hidden_size = settings.hidden_size
    weights["input"][:, -hidden_size, :: settings.embedding_size] = 1
    weights["attention"][::hidden_size] = weights["output"][::hidden_size] = 4
    return ToxicityModel(
        settings, word_vocab, gram_vocab, word_table, gram_table, weights
    )


class _TermFrequencies:
    """Document frequency and per-class (clean, toxic) occurrence counts for each term."""

    def __init__(self, terms: pa.Array):
        self._inputs = terms
        self._texts = np.zeros(len(terms), np.int32)
        self._uses = np.zeros((2, len(terms)), np.int32)

    def add(self, indices: np.ndarray, is_toxic: bool) -> None:
        unique_indices, counts = np.unique(indices, return_counts=True)
        self._texts[unique_indices] += 1
        self._uses[int(is_toxic), unique_indices] += np.minimum(
            counts, _MAX_COUNT_PER_TEXT
        )

    def embeddings(
        self, settings: NetworkSettings, rng: np.random.Generator
    ) -> tuple[pa.Array, np.ndarray]:
        in_vocab = self._texts >= settings.min_texts
        table = rng.normal(0, 0.001, (settings.embedding_size, in_vocab.sum() + 1))
        table[0, 1:] += self._evidence(*self._uses[:, in_vocab])
        table[:, 0] = 0
        return self._inputs.filter(in_vocab), table.astype(np.float32)

    def _evidence(self, n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
        """Score terms from 0 to 1 by excess toxic rate, weighted by statistical significance."""
        base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_clean.sum() + 2)
        rate = (n_toxic + 0.01) / (n_toxic + n_clean + 0.02)
        log_likelihood_ratio = n_toxic * np.log(rate / base_rate) + n_clean * np.log(
            (1 - rate) / (1 - base_rate)
        )
        excess = np.maximum(rate - base_rate, 0) / (1 - base_rate)
        return excess**2 * sigmoid(log_likelihood_ratio - np.log(len(n_toxic) + 1))
