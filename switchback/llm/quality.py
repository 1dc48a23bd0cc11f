"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Words and their character n-grams are hashed to rows of an embedding table. A document's embeddings are averaged
and passed to a softmax layer. The embeddings and the layer are trained jointly by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from switchback.llm import arrays
from switchback.llm.columns import iter_chunk_slices, map_texts, with_struct_fields
from switchback.llm.examples import LabelledExamples, sample_examples
from switchback.llm.words import VERBATIM, Words

THRESHOLD = 0.7
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 12 << 20

_BUCKET_BITS = 18
_NGRAM_BYTES = (2, 3, 4)
_MAX_REPEAT_DISTANCE = 4


@dataclass(frozen=True)
class SubwordModel:
    """Classifier weights. `vectors` has one row per hash bucket, and `output` has one column per label (0 and 1)."""

    vectors: np.ndarray
    output: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _score_texts(texts, self.margins())

    def margins(self) -> np.ndarray:
        """Return each bucket's logit margin for label 1. The layer is linear, so it can be applied before averaging."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SubwordModel:
    """Train on a sample of the documents labelled 0 or 1, within the row and byte limits. See `sample_examples`."""
    limits = {"max_rows": max_examples, "max_bytes": max_example_bytes}
    return train(
        sample_examples(docs, labels, label, **limits, doc_id=doc_id, text=text)
    )


def score_quality(
    docs: DataFrame,
    model: SubwordModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if `score` >= `threshold`) to each document.

    Null texts and texts without words score 0.5, as do all texts if the model had no training examples.
    """
    margins = model.margins()

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = _score_texts(texts, margins)
        return scores, (scores >= threshold).astype(np.int32)

    return with_struct_fields(
        docs, map_texts(predict, "score DOUBLE, predicted INT", text)
    )


def train(
    examples: LabelledExamples,
    *,
    n_dimensions: int = 8,
    n_steps: int = 30_000,
    learning_rate: float = 1.0,
    seed: int = 0,
) -> SubwordModel:
    """Minimize cross-entropy with per-example SGD over shuffled epochs, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    vectors = (
        rng.random((1 << _BUCKET_BITS, n_dimensions), np.float32) * 2 - 1
    ) / n_dimensions
    output = np.zeros((n_dimensions, 2), np.float32)
    bags = [
        bag
        for chunk in iter_chunk_slices(examples.texts)
        for bag in _iter_feature_bags(examples.texts[chunk])
    ]
    if not bags:
        return SubwordModel(vectors, output)
    example_order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(n_steps // len(bags) + 1)]
    )
    for example_idx, lr in zip(
        example_order,
        np.linspace(learning_rate, 0, len(example_order), dtype=np.float32),
    ):
        buckets, weights = bags[example_idx]
        embeddings = vectors.take(buckets, axis=0)
        doc_embedding = weights @ embeddings
        error = _softmax(doc_embedding @ output)
        error[examples.labels[example_idx]] -= 1
        if abs(error[0]) > 1e-3:
            vectors[buckets] = embeddings - np.outer(weights, output @ (lr * error))
            output -= np.outer(doc_embedding, lr * error)
    return SubwordModel(vectors, output)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of all texts as one ragged array per feature type.

    The feature types are words, UTF-8 byte n-grams of the space-padded words, and repeats. A repeat is a word that
    also occurred shortly before; without this feature, averaged embeddings could not capture repetitive text.
    """

    def hash_to_buckets(values: np.ndarray) -> np.ndarray:
        return (values * arrays.GOLDEN >> np.uint64(64 - _BUCKET_BITS)).view(np.int64)

    words = Words(texts, VERBATIM)
    hashes = words.hashes()
    text_idx = arrays.owners(words.bounds)
    yield hash_to_buckets(hashes), words.bounds
    for distance in range(1, _MAX_REPEAT_DISTANCE + 1):
        repeats = np.flatnonzero(
            (hashes[:-distance] == hashes[distance:])
            & (text_idx[:-distance] == text_idx[distance:])
        )
        yield hash_to_buckets(
            arrays.hash_integers(np.full(len(repeats), distance))
        ), np.searchsorted(repeats, words.bounds)
    data = np.where(words.in_word, words.data, np.uint8(ord(" ")))
    ngrams = data[:-1].astype(np.uint64)
    in_one_word = words.in_word[:-1] | words.in_word[1:]
    for n in range(2, max(_NGRAM_BYTES) + 1):
        ngrams = ngrams << np.uint64(8) | data[n - 1 :]
        if n in _NGRAM_BYTES:
            sizes = np.add.reduceat(in_one_word, words.offsets[:-1] - 1, dtype=np.int64)
            yield hash_to_buckets(ngrams[in_one_word]), arrays.sizes_to_bounds(sizes)
        ngrams = ngrams[:-1]
        in_one_word = (in_one_word & words.in_word[n - 1 :])[:-1]


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    feature_groups = list(_extract_features(texts))
    for i in range(len(texts)):
        features = np.concatenate(
            [buckets[bounds[i] : bounds[i + 1]] for buckets, bounds in feature_groups]
        )
        buckets, counts = np.unique(features.astype(np.int32), return_counts=True)
        yield buckets, (counts / max(len(features), 1)).astype(np.float32)


def _score_texts(texts: pa.Array, margins: np.ndarray) -> np.ndarray:
    margin_sums = np.zeros(len(texts))
    n_features = np.zeros(len(texts))
    for buckets, bounds in _extract_features(texts):
        margin_sums += arrays.row_sums(margins.take(buckets), bounds, np.float64)
        n_features += np.diff(bounds)
    return _softmax(
        np.stack([np.zeros(len(texts)), margin_sums / np.maximum(n_features, 1)])
    )[1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
