"""A NumPy linear softmax classifier over the mean embedding of a text's hashed subwords (Joulin et al., 2017).

There is one class per language plus a final "unknown" class, which is trained on random subwords.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playtally.llm.arrays import (
    byte_lengths,
    texts_to_buffers,
    lengths_to_offsets,
    ranges,
    segment_sums,
    split_by_size,
    split_words,
    buffers_to_texts,
    add_affixes,
)

BUCKET_BITS = 17
_MAX_SUBWORD_LENGTH = 4
# Subwords that start at the same position overlap, so together they carry little more information than one.
_SUBWORDS_PER_POSITION = _MAX_SUBWORD_LENGTH - 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTES_AT_ONCE = 2**20
_NON_LETTERS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)

# Subwords per example. Short examples make the model robust to short texts.
_TRAINING_LENGTHS = (16, 32, 64, 128)
_CALIBRATION_LENGTHS = (4, 8, 16, 32, 128)
_TRAINING_BATCH_SIZE = 32
_CALIBRATION_BATCH_SIZE = 1000
_PRIOR_WEIGHT = 0.5


class Subwords(NamedTuple):
    """Hashed character 2- to 4-grams of each ``<word>`` in a batch of texts. Each distinct word is hashed once."""

    words: np.ndarray
    words_per_text: np.ndarray
    buckets: np.ndarray
    buckets_per_word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Subwords:
        data, offsets = texts_to_buffers(texts)
        words, words_per_text = split_words(
            buffers_to_texts(_NON_LETTERS_TO_SPACE[data], offsets)
        )
        encoded = words.dictionary_encode()
        delimited_words, _ = texts_to_buffers(add_affixes(encoded.dictionary, "<", ">"))
        code_points = np.frombuffer(
            delimited_words.tobytes()
            .decode(errors="replace")
            .lower()
            .encode("utf-32-le"),
            "<u4",
        )
        lengths = np.diff(np.flatnonzero(code_points == ord(">")), prepend=-1)
        has_letter = (
            segment_sums(np.strings.isalpha(code_points.view("<U1")), lengths) > 0
        )
        remaining_chars = np.repeat(lengths * has_letter, lengths) - ranges(0, lengths)

        ngram_sizes = np.arange(2, _MAX_SUBWORD_LENGTH + 1)
        hashes = np.empty((len(code_points), len(ngram_sizes)), np.uint32)
        running_hash = code_points * _HASH_MULTIPLIER
        for column in range(len(ngram_sizes)):
            running_hash = hashes[:, column] = (
                running_hash ^ (running_hash >> 15) ^ np.roll(code_points, -1 - column)
            ) * _HASH_MULTIPLIER
        buckets = hashes[remaining_chars[:, None] >= ngram_sizes] >> (32 - BUCKET_BITS)
        buckets_per_word = has_letter * sum(
            np.maximum(lengths - size + 1, 0) for size in ngram_sizes
        )
        return cls(
            encoded.indices.to_numpy(),
            words_per_text,
            buckets.astype(np.intp),
            buckets_per_word,
        )

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        return segment_sums(word_values[self.words], self.words_per_text)

    def histogram(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets across all texts and their occurrence counts."""
        occurrences = np.repeat(
            np.bincount(self.words, minlength=len(self.buckets_per_word)),
            self.buckets_per_word,
        )
        buckets, inverse = np.unique(self.buckets, return_inverse=True)
        return buckets.astype(np.int32), np.bincount(inverse, occurrences).astype(
            np.int32
        )


class Examples(NamedTuple):
    """Labelled, non-empty subword histograms.

    ``buckets`` concatenates all histograms, and ``running`` holds the cumulative subword count at each bucket.
    ``starts`` and ``lengths`` give each example's offset and size in subwords.
    """

    labels: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    buckets: np.ndarray
    running: np.ndarray

    @classmethod
    def of(
        cls, labels: np.ndarray, buckets: pa.ListArray, counts: pa.ListArray
    ) -> Examples:
        cumulative_counts = lengths_to_offsets(counts.flatten().to_numpy())
        offsets = cumulative_counts[
            lengths_to_offsets(counts.value_lengths().to_numpy())
        ]
        return cls(
            labels,
            offsets[:-1],
            np.diff(offsets),
            buckets.flatten().to_numpy(),
            cumulative_counts[1:],
        )

    def subset(self, selection: np.ndarray) -> Examples:
        return self._replace(
            labels=self.labels[selection],
            starts=self.starts[selection],
            lengths=self.lengths[selection],
        )

    def draw(
        self, batch_size: int, length: int, n_languages: int, rng: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Sample subwords uniformly from random examples, returning buckets, labels and effective text lengths.

        The last eighth of the batch is random noise, labelled as the unknown class.
        """
        rows = rng.integers(len(self.labels), size=batch_size)
        positions = self.starts[rows, None] + rng.integers(
            self.lengths[rows, None], size=(batch_size, length)
        )
        buckets = self.buckets[np.searchsorted(self.running, positions, "right")]
        labels = self.labels[rows]
        noise = slice(batch_size - batch_size // 8, batch_size)
        buckets[noise], labels[noise] = (
            rng.integers(2**BUCKET_BITS, size=buckets[noise].shape),
            n_languages,
        )
        return (
            buckets,
            labels,
            np.minimum(self.lengths[rows], length * _SUBWORDS_PER_POSITION),
        )


class Trial(NamedTuple):
    logits: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SubwordModel:
    """A subword classifier with length-dependent temperature scaling.

    Logits for ``n`` subwords are scaled by ``sharpness * n / (n + doubt)``, as a mean of few subwords is less reliable.
    """

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0

    @classmethod
    def train(
        cls,
        examples: Examples,
        n_languages: int,
        embedding_dim: int,
        steps: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> SubwordModel:
        """Train with stochastic gradient descent on cross-entropy loss, decaying the learning rate linearly to zero."""
        embeddings = np.zeros((2**BUCKET_BITS, embedding_dim), np.float32)
        weights = (
            rng.normal(size=(embedding_dim, n_languages + 1)).astype(np.float32)
            / embedding_dim**0.5
        )
        biases = np.zeros(n_languages + 1, np.float32)
        for step in range(steps):
            length = _TRAINING_LENGTHS[step % len(_TRAINING_LENGTHS)]
            buckets, labels, _ = examples.draw(
                _TRAINING_BATCH_SIZE, length, n_languages, rng
            )
            means = embeddings[buckets].mean(axis=1)
            errors = _softmax(means @ weights + biases)
            errors[np.arange(_TRAINING_BATCH_SIZE), labels] -= 1
            errors *= learning_rate * (1 - step / steps)
            flat_idx = buckets[:, :, None] * embedding_dim + np.arange(embedding_dim)
            updates = np.repeat(errors @ weights.T / length, length, axis=0)
            np.subtract.at(embeddings.reshape(-1), flat_idx.ravel(), updates.ravel())
            weights -= means.T @ errors / _TRAINING_BATCH_SIZE
            biases -= errors.mean(axis=0)
        # With fewer classes than dimensions, only the projection onto the weights' column space needs to be kept.
        basis, reduced_weights = np.linalg.qr(weights)
        return cls(np.asfortranarray(embeddings @ basis), reduced_weights, biases)

    def trials(self, held_out: Examples, rng: np.random.Generator) -> list[Trial]:
        """Evaluate the model on samples of several lengths from held-out examples."""
        samples = (
            held_out.draw(_CALIBRATION_BATCH_SIZE, n, len(self.biases) - 1, rng)
            for n in _CALIBRATION_LENGTHS
        )
        return [
            Trial(self._logits(self.embeddings[buckets].mean(axis=1)), *rest)
            for buckets, *rest in samples
        ]

    def calibrated(self, trials: Sequence[Trial], n_texts: int) -> SubwordModel:
        """Return a copy with the logit scaling that minimizes regularized log loss on ``trials``, by grid search.

        ``n_texts`` is the number of texts the trials were sampled from. The smaller it is, the more strongly the
        prior favours leaving the logits unscaled.
        """

        def compute_loss(model: SubwordModel) -> float:
            predictions = (
                (model._probabilities(logits, counts), labels)
                for logits, labels, counts in trials
            )
            log_losses = [
                -np.log(probs[np.arange(len(probs)), labels] + 1e-12).mean()
                for probs, labels in predictions
            ]
            prior = _PRIOR_WEIGHT * np.sum(np.log([model.sharpness, model.doubt]) ** 2)
            return prior + sum(
                n_texts * log_loss / len(trials) for log_loss in log_losses
            )

        grid = product(np.geomspace(0.25, 4, 9), np.geomspace(1, 128, 8))
        return min(
            (
                replace(self, sharpness=scale, doubt=pseudocount)
                for scale, pseudocount in grid
            ),
            key=compute_loss,
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return class probabilities for each full text, and a mask of the texts that contain a letter."""
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        counts = np.zeros(len(texts))
        for rows in split_by_size(byte_lengths(texts), _BYTES_AT_ONCE):
            subwords = Subwords.of(texts[rows])
            counts[rows] = subwords.per_text(subwords.buckets_per_word)
            for dimension, values in enumerate(self.embeddings.T):
                word_sums = segment_sums(
                    values[subwords.buckets], subwords.buckets_per_word
                )
                sums[rows, dimension] = subwords.per_text(word_sums.astype(np.float64))
        return (
            self._probabilities(
                self._logits(sums / np.maximum(counts, 1)[:, None]), counts
            ),
            counts > 0,
        )

    def _logits(self, means: np.ndarray) -> np.ndarray:
        return means @ self.weights + self.biases

    def _probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        scale = self.sharpness * counts / (counts + self.doubt)
        return _softmax(logits * scale[:, None])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
