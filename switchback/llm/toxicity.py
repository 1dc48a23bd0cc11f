"""Toxicity classification with multiple-instance learning: train on document labels and score sentences.

A logistic model estimates the probability that each sentence is toxic, and a document is toxic if any of its
sentences is (noisy-or). This identifies the toxic sentences without sentence-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from switchback.llm import arrays
from switchback.llm.columns import iter_chunk_slices, map_texts, with_struct_fields
from switchback.llm.examples import LabelledExamples, sample_examples
from switchback.llm.words import ALPHANUMERIC, Words

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 32 << 20

_SENTENCE_TERMINATORS = b".!?\n"
# Log-odds of a sentence with no vocabulary words. Low enough that length alone does not make a text toxic.
_BIAS = -14.0
# Feature selection: a word's minimum odds ratio for toxic texts, and minimum log-likelihood ratio against chance.
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 3, 8
# Prune words whose standalone toxicity probability is below this, so they do not accumulate over a long text.
_MIN_WORD_PROBABILITY = 0.1
_STEPS, _STEP_SIZE = 300, 0.3
# Training only: the noisy-or leak (hazard of a toxic label that no sentence explains), the per-step sentence
# dropout rate for toxic texts, and each word's pseudocount of occurrences in non-toxic texts.
_LEAK = 0.01
_DROPOUT = 0.5
_HARMLESS_SIGHTINGS = 0.3
_RESULT_SCHEMA = "score DOUBLE, predicted INT, offending ARRAY<STRUCT<sentence_no: INT, score: DOUBLE, text: STRING>>"


class Sentences:
    """Sentence boundaries for a batch of texts.

    Sentence j contains words `word_bounds[j]:word_bounds[j + 1]`; text i contains sentences `bounds[i]:bounds[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, ALPHANUMERIC)
        terminator_offsets = np.flatnonzero(
            np.logical_or.reduce(
                [self.words.data == byte for byte in _SENTENCE_TERMINATORS]
            )
        )
        next_word_idx = np.searchsorted(self.words.starts, terminator_offsets)
        self.word_bounds = next_word_idx[arrays.run_bounds(next_word_idx)[:-1]]
        self.bounds = np.searchsorted(self.word_bounds, self.words.bounds)

    def occurrences(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into `word_hashes` for each occurrence of those words."""
        vocab_idx = (
            pc.index_in(self.words.hashes(), pa.array(word_hashes))
            .fill_null(-1)
            .to_numpy()
        )
        match_idx = np.flatnonzero(vocab_idx >= 0)
        return (
            np.searchsorted(self.word_bounds, match_idx, "right") - 1,
            vocab_idx[match_idx],
        )

    def quote(self, text_idx: int, sentence_idx: int) -> str:
        """Return the original text of a sentence, from its first word to its last."""
        first, stop = self.word_bounds[sentence_idx : sentence_idx + 2]
        start, end = (
            np.array([self.words.starts[first], self.words.ends[stop - 1]])
            - self.words.offsets[text_idx]
        )
        return self.words.texts[text_idx][start:end].decode(errors="replace")


@dataclass(frozen=True)
class SentenceModel:
    """Bag-of-words logistic model: each word occurrence adds its weight to a sentence's log-odds of being toxic."""

    word_hashes: np.ndarray
    weights: np.ndarray

    def judge(self, texts: pa.Array, threshold: float) -> tuple:
        """Compute the output columns of `score_toxicity` for a batch of texts."""
        sentences = Sentences(texts)
        sentence_idx, vocab_idx = sentences.occurrences(self.word_hashes)
        hazards = _hazard(
            np.bincount(
                sentence_idx, self.weights[vocab_idx], minlength=sentences.bounds[-1]
            )
        )
        sentence_scores = _hazard_to_probability(hazards)
        doc_scores = _hazard_to_probability(arrays.row_sums(hazards, sentences.bounds))
        toxic_idx = np.flatnonzero(sentence_scores >= 0.5)
        text_idx = np.searchsorted(sentences.bounds, toxic_idx, "right") - 1
        sentence_numbers = pa.array(toxic_idx - sentences.bounds[text_idx], pa.int32())
        sentence_texts = pa.array(
            map(sentences.quote, text_idx, toxic_idx), pa.string()
        )
        toxic_sentences = pa.StructArray.from_arrays(
            [sentence_numbers, sentence_scores[toxic_idx], sentence_texts],
            ["sentence_no", "score", "text"],
        )
        toxic_by_doc = arrays.to_list_array(
            toxic_sentences, arrays.group_bounds(text_idx, len(texts))
        )
        return doc_scores, (doc_scores >= threshold).astype(np.int32), toxic_by_doc


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SentenceModel:
    """Train on a sample of the documents labelled 0 or 1, capped by rows and bytes. See `sample_examples`."""
    limits = {"max_rows": max_examples, "max_bytes": max_example_bytes}
    return train(
        sample_examples(docs, labels, label, **limits, doc_id=doc_id, text=text)
    )


def score_toxicity(
    docs: DataFrame,
    model: SentenceModel,
    *,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add `score`, `predicted` (1 if `score >= threshold`) and the `offending` sentences to each document.

    The score is the probability that at least one sentence is toxic. Sentences end at `.`, `!`, `?` or a newline.
    Those scoring at least 0.5 are listed with their index (0-based), score and text. A null text or one without
    words scores 0. A model trained without toxic examples scores everything near 0.
    """
    return with_struct_fields(
        docs,
        map_texts(lambda texts: model.judge(texts, threshold), _RESULT_SCHEMA, text),
    )


def train(examples: LabelledExamples, seed: int = 0) -> SentenceModel:
    """Maximise the noisy-or likelihood of the labels with Adam.

    Sentence dropout makes each toxic word predictive on its own, even if it always co-occurs with others. Weights
    are non-negative, so non-toxic words cannot cancel out a toxic one.
    """
    word_hashes = _select_candidate_words(examples)
    occurrences = [np.empty((3, 0), np.int64)]
    for chunk in iter_chunk_slices(examples.texts):
        sentences = Sentences(examples.texts[chunk])
        sentence_idx, vocab_idx = sentences.occurrences(word_hashes)
        occurrences.append(
            np.stack(
                [
                    chunk.start + arrays.owners(sentences.bounds)[sentence_idx],
                    sentence_idx,
                    vocab_idx,
                ]
            )
        )
    text_idx, sentence_idx, vocab_idx = np.hstack(occurrences)
    # Only sentences with a candidate word are instances. The leak term accounts for the others.
    bounds = arrays.run_bounds(text_idx, sentence_idx)
    instance_idx = arrays.owners(bounds)
    bag_idx = text_idx[bounds[:-1]]
    is_toxic = examples.labels[bag_idx] == 1
    rng = np.random.default_rng(seed)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        keep_mask = rng.random(len(bag_idx)) >= _DROPOUT * is_toxic
        hazards = keep_mask * _hazard(arrays.row_sums(weights[vocab_idx], bounds))
        bag_hazards = (_LEAK + np.bincount(bag_idx, hazards)[bag_idx]).clip(max=50)
        logit_grad = np.where(
            is_toxic, -1 / np.expm1(bag_hazards), 1
        ) * _hazard_to_probability(hazards)
        data_grad = np.bincount(
            vocab_idx, logit_grad[instance_idx], minlength=len(weights)
        )
        return data_grad + _HARMLESS_SIGHTINGS * _hazard_to_probability(
            _hazard(weights)
        )

    weights = np.full(len(word_hashes), -_BIAS)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step_size in np.linspace(_STEP_SIZE, 0, _STEPS):
        grad = compute_gradient(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        weights = (
            weights - step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
        ).clip(0)
    is_toxic_word = _hazard_to_probability(_hazard(weights)) >= _MIN_WORD_PROBABILITY
    return SentenceModel(word_hashes[is_toxic_word], weights[is_toxic_word])


def _hazard(summed_weights: np.ndarray) -> np.ndarray:
    """Return the negative log-probability that a sentence is non-toxic. Hazards are additive under noisy-or."""
    return np.logaddexp(0, _BIAS + summed_weights)


def _hazard_to_probability(hazards: np.ndarray) -> np.ndarray:
    return 1 - np.exp(-hazards)


def _select_candidate_words(examples: LabelledExamples) -> np.ndarray:
    """Return the hashes of words that are significantly more frequent in toxic examples than in non-toxic ones."""
    doc_frequencies = []
    for label in (0, 1):
        texts = examples.texts.filter(examples.labels == label)
        hash_chunks = [
            _distinct_words_per_text(Words(texts[chunk], ALPHANUMERIC))
            for chunk in iter_chunk_slices(texts)
        ]
        doc_frequencies.append(
            pc.value_counts(pa.chunked_array(hash_chunks, pa.uint64())).flatten()
        )
    (nontoxic_words, nontoxic_counts), (toxic_words, toxic_counts) = doc_frequencies
    n_nontoxic = (
        nontoxic_counts.take(pc.index_in(toxic_words, nontoxic_words))
        .fill_null(0)
        .to_numpy()
    )
    n_toxic = toxic_counts.to_numpy()
    base_rate = (n_toxic.sum() + 1) / (
        n_toxic.sum() + nontoxic_counts.to_numpy().sum() + 2
    )
    toxic_rate = n_toxic / (n_toxic + n_nontoxic + 1e-9)
    log_likelihood_ratio = n_toxic * np.log(
        toxic_rate / base_rate
    ) + n_nontoxic * np.log((1 - toxic_rate) / (1 - base_rate))
    odds_ratio = toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate
    return np.sort(
        toxic_words.to_numpy()[
            (log_likelihood_ratio >= _MIN_EVIDENCE) & (odds_ratio >= _MIN_ODDS_RATIO)
        ]
    )


def _distinct_words_per_text(words: Words) -> np.ndarray:
    hashes = words.hashes()
    return hashes[
        np.unique(
            arrays.hash_pairs(hashes, arrays.owners(words.bounds)), return_index=True
        )[1]
    ]
