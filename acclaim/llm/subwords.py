"""A linear classifier over averaged embeddings of words, word bigrams and character n-grams (Joulin et al., 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from acclaim.llm.batches import lengths_to_offsets, ranges, sums
from acclaim.llm.hashing import hash_ngrams, mix64, hash_strings
from acclaim.llm.words import Words

# A document's indices into the embedding table, and the weight of each in its average embedding.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Training:
    """Model and training hyperparameters. Training uses at most `sample_rows` labelled documents."""

    buckets: int = 1 << 18
    dimensions: int = 8
    gram_lengths: tuple[int, ...] = (3, 4)
    epochs: int = 5
    learning_rate: float = 0.2
    sample_rows: int = 4000
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """A binary classifier with one embedding per hash bucket and a softmax output layer over the labels 0 and 1."""

    training: Training
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, examples: list[Features], labels: list[int], training: Training
    ) -> "SubwordModel":
        """Train with SGD on the cross-entropy loss, one document per step, decaying the learning rate linearly to 0."""
        rng = np.random.default_rng(training.seed)
        dimensions = training.dimensions
        embeddings = np.zeros((training.buckets, dimensions), np.float32)
        output = rng.normal(size=(dimensions, 2)) / np.sqrt(dimensions)
        bias = np.zeros(2)
        example_order = [
            idx
            for _ in range(training.epochs)
            for idx in rng.permutation(len(examples))
        ]
        for step, idx in enumerate(example_order):
            buckets, weights = examples[idx]
            vectors = embeddings.take(buckets, axis=0)
            hidden = weights @ vectors
            error = _softmax(hidden @ output + bias)
            error[labels[idx]] -= 1
            error *= training.learning_rate * (1 - step / len(example_order))
            # Normalize so the update to a document's average embedding does not depend on its number of features.
            update_weights = weights / max(weights @ weights, np.finfo(np.float32).tiny)
            embeddings[buckets] = vectors - np.outer(
                update_weights, (output @ error).astype(np.float32)
            )
            output -= np.outer(hidden, error) / (1 + hidden @ hidden)
            bias -= error
        return cls(training, embeddings, output, bias)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts with no words are scored from the biases alone."""
        words = Words.split(texts)
        subword_buckets, offsets = _hash_subwords(words.vocabulary, self.training)
        bigram_buckets = _hash_bigrams(words, self.training)
        feature_counts = np.maximum(
            sums(np.diff(offsets).take(words.ids) + 1, words.bounds), 1
        )
        mean_logits = []
        # Averaging and the output layer are both linear, so each distinct word is projected once.
        for logits in self.output.T @ self.embeddings.T:
            word_logits = sums(logits.take(subword_buckets), offsets).take(
                words.ids
            ) + logits.take(bigram_buckets)
            mean_logits.append(sums(word_logits, words.bounds) / feature_counts)
        return _softmax(np.transpose(mean_logits) + self.bias)[:, 1]


def extract_document_features(texts: pa.Array, training: Training) -> list[Features]:
    """Return the hashed features of each text, without truncation."""
    words = Words.split(texts)
    subword_buckets, offsets = _hash_subwords(words.vocabulary, training)
    features = []
    for word_ids, bigram_buckets in np.split(
        np.array([words.ids, _hash_bigrams(words, training)]),
        words.bounds[1:-1],
        axis=1,
    ):
        buckets = np.append(
            subword_buckets[
                ranges(offsets[word_ids], offsets[word_ids + 1] - offsets[word_ids])
            ],
            bigram_buckets,
        )
        unique_buckets, counts = np.unique(buckets, return_counts=True)
        features.append(
            (
                unique_buckets.astype(np.int32),
                (counts / max(counts.sum(), 1)).astype(np.float32),
            )
        )
    return features


def _hash_subwords(
    vocabulary: pa.Array, training: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its space-padded character n-grams, along with per-word offsets."""
    padded_words = pc.binary_join_element_wise(
        " ", vocabulary.cast(pa.string()), " ", ""
    )
    lengths = pc.utf8_length(padded_words).to_numpy()
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(padded_words)], padded_words), ""
    )[0].as_py()
    char_hashes = mix64(np.frombuffer(concatenated.encode("utf-32-le"), "<u4"))
    ngram_counts = [
        np.maximum(lengths - length + 1, 0) for length in training.gram_lengths
    ]
    offsets = lengths_to_offsets(1 + sum(ngram_counts))
    hashes = np.empty(offsets[-1], np.uint64)
    write_offsets = offsets[:-1] + 1
    hashes[offsets[:-1]] = hash_strings(vocabulary)
    for length, count in zip(training.gram_lengths, ngram_counts):
        hashes[ranges(write_offsets, count)] = hash_ngrams(char_hashes, length)[
            ranges(lengths_to_offsets(lengths)[:-1], count)
        ]
        write_offsets = write_offsets + count
    return _to_buckets(hashes, training), offsets


def _hash_bigrams(words: Words, training: Training) -> np.ndarray:
    """Return the hash bucket of each word paired with the previous word.

    All bigrams of two identical words share one bucket, so the model can learn word repetition as a feature.
    """
    hashes = hash_strings(words.vocabulary).take(words.ids)
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.bounds[:-1][words.lengths > 0]] = 0
    return _to_buckets(mix64(hashes - prev_hashes), training)


def _to_buckets(hashes: np.ndarray, training: Training) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(training.buckets) >> 32).view(np.int64)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
