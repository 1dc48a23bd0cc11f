"""Score documents by cross-entropy difference (Moore and Lewis, 2010) between a target set and the whole corpus.

Two n-gram models with the same vocabulary, order and smoothing are fitted, one on the target documents and one on
all documents. Like the vocabulary, the n-gram counts are not truncated and stay distributed across the cluster:

1. Documents are partitioned into blocks. Each block sends its distinct n-grams and local counts to their shards.
2. Each shard sums the counts and returns the totals to every block, in request order.
3. Each block scores its tokens.

An n-gram is shuffled once per block that contains it, so even the most frequent n-grams do not skew the shards.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.sql import alias_columns
from switchback.llm import arrays, varints
from switchback.llm.vocabulary import START, encode_texts, group_round_robin
from switchback.scratch import materialize

ORDER = 2
PRIOR_COUNT = 1000.0
BLOCK_TOKENS = 1 << 19

# Keys below this value encode their n-gram exactly. N-grams too long to fit are hashed to keys at or above it.
_FIRST_HASH = 1 << 62
_UNIFORM_SHARE = 0.01
_MODELS = ("target", "background")
_MESSAGE_SCHEMA = "block INT, shard INT, target BINARY, background BINARY"
_SCORES_SCHEMA = "is_target BOOLEAN, n_tokens BIGINT, target_loss DOUBLE, background_loss DOUBLE, score DOUBLE"


class _ModelParams(NamedTuple):
    """Parameters of the target and background models, excluding their n-gram counts."""

    order: int
    n_known: int
    n_ids: int
    prior_count: float
    n_shards: int
    n_tokens: dict[str, int]


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    order: int = ORDER,
    min_word_share: float = 0.0,
    prior_count: float = PRIOR_COUNT,
    block_tokens: int = BLOCK_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `is_target`, `n_tokens`, `target_loss`, `background_loss` and `score` for each row of `docs`.

    The target set is the rows whose id is in the `doc_id` column of `target_ids`. Losses are in bits per token, and
    the score is the target loss minus the background loss, so lower means more similar to the target.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. The vocabulary contains every
    word that occurs at least twice, regardless of corpus size; the rest map to a single unknown token. For a coarser
    model, `min_word_share` also sets a minimum relative frequency. Unigrams reserve 1% for a uniform distribution,
    and each higher order is smoothed towards the next lower one with a weight of `prior_count` observations.
    Scoring is leave-one-out: a row's own counts are excluded, so being in the target set gives it no advantage.

    A null or empty text has only the end token. Duplicate rows are each counted. A null id is never in the target
    set. If the target set is empty, the target model is uniform.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}")
    texts = encode_texts(docs, min_word_share, block_tokens, doc_id, text)
    n_blocks = max(math.ceil(texts.total_length / block_tokens), 1)

    # Materialize the nondeterministic block assignment so that retried tasks see the same blocks.
    block_expr = f"INT(pmod(xxhash64(monotonically_increasing_id()), {n_blocks}))"
    encoded = materialize(
        texts.rows.select(
            "doc_id", "tokens", *alias_columns(n_tokens="n_words + 1", block=block_expr)
        ),
        "tokens",
    )
    # Flag each target row with a separate marker row without tokens, so the join does not shuffle token data.
    markers = encoded.drop("tokens").join(
        target_ids.select(F.col(doc_id).alias("doc_id")), "doc_id", "left_semi"
    )
    markers = materialize(markers, "target-rows")
    n_tokens = {
        model: df.agg(F.sum("n_tokens")).first()[0] or 0
        for model, df in zip(_MODELS, (markers, encoded))
    }
    params = _ModelParams(
        order,
        texts.n_known,
        texts.n_ids,
        prior_count,
        math.ceil(n_blocks * order / 4),
        n_tokens,
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _count_block_ngrams(_with_is_target(block), params)

    def score(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(_with_is_target(block), responses, params)

    blocks = group_round_robin(
        encoded.unionByName(markers, allowMissingColumns=True), "block"
    )
    requests = blocks.applyInArrow(build_requests, f"{_MESSAGE_SCHEMA}, ngrams BINARY")
    responses = group_round_robin(requests, "shard").applyInArrow(
        _aggregate_shard_counts, _MESSAGE_SCHEMA
    )
    schema = (
        f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    return blocks.cogroup(group_round_robin(responses, "block")).applyInArrow(
        score, schema
    )


def _with_is_target(block: pa.Table) -> pa.Table:
    rows = block.filter(block["tokens"].is_valid())
    markers = block.filter(block["tokens"].is_null())
    return rows.append_column("is_target", pc.is_in(rows["doc_id"], markers["doc_id"]))


class _BlockNgrams:
    """The n-grams of a block. `index[k]` maps each token to the position in `distinct` of the (k + 1)-gram ending there.

    N-grams at the beginning of a text are padded with start tokens.
    """

    def __init__(self, block: pa.Table, params: _ModelParams):
        tokens, self.bounds = varints.unpack(block["tokens"])
        self.row = arrays.owners(self.bounds)
        self.in_model = {
            "target": block["is_target"].to_numpy()[self.row],
            "background": np.ones(len(tokens), bool),
        }
        keys = np.zeros(len(tokens), np.int64)
        distinct = []
        self.index = []
        for length in range(1, params.order + 1):
            prefix_keys = np.where(tokens == START, keys, np.roll(keys, 1))
            if params.n_ids**length <= _FIRST_HASH:
                keys = prefix_keys * params.n_ids + tokens
            else:
                keys = (
                    _FIRST_HASH
                    + arrays.hash_pairs(arrays.hash_integers(prefix_keys), tokens).view(
                        np.int64
                    )
                    % _FIRST_HASH
                )
            unique_keys, index = np.unique(keys, return_inverse=True)
            self.index.append(index + sum(map(len, distinct)))
            distinct.append(unique_keys)
        self.distinct = np.concatenate(distinct)
        self.shard = (
            arrays.hash_integers(self.distinct) % np.uint64(params.n_shards)
        ).astype(np.int32)
        key_order = np.argsort(self.distinct, kind="stable")
        shard_order = np.argsort(
            self.shard[key_order].astype(np.min_scalar_type(params.n_shards)),
            kind="stable",
        )
        self.asking_order = key_order[shard_order]

    def counts(self, model: str) -> np.ndarray:
        """Count each distinct n-gram over the rows of this block that belong to the model's training data."""
        return sum(
            np.bincount(index[self.in_model[model]], minlength=len(self.distinct))
            for index in self.index
        )

    def counts_in_own_row(self, index: np.ndarray) -> np.ndarray:
        """Count the occurrences of each token's n-gram within that token's row."""
        _, inverse, counts = np.unique(
            self.row * len(self.distinct) + index,
            return_inverse=True,
            return_counts=True,
        )
        return counts[inverse]


def _count_block_ngrams(block: pa.Table, params: _ModelParams) -> pa.Table:
    ngrams = _BlockNgrams(block, params)
    shard = ngrams.shard[ngrams.asking_order]
    bounds = arrays.run_bounds(shard)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(bounds) - 1),
            "shard": shard[bounds[:-1]],
        }
        | {
            model: varints.pack(ngrams.counts(model)[ngrams.asking_order], bounds)
            for model in _MODELS
        }
        | {
            "ngrams": varints.pack(
                ngrams.distinct[ngrams.asking_order], bounds, ascending=True
            )
        }
    )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    ngrams, bounds = varints.unpack(questions["ngrams"], ascending=True)
    index = pa.array(ngrams).dictionary_encode().indices.to_numpy()
    responses = questions.select(["block", "shard"])
    for model in _MODELS:
        totals = np.zeros(index.max() + 1, np.int64)
        np.add.at(totals, index, varints.unpack(questions[model])[0])
        responses = responses.append_column(model, varints.pack(totals[index], bounds))
    return responses


def _score_block(
    block: pa.Table, responses: pa.Table, params: _ModelParams
) -> pa.Table:
    ngrams = _BlockNgrams(block, params)
    responses = responses.sort_by("shard")
    n_tokens = block["n_tokens"].to_numpy()
    own_counts = [ngrams.counts_in_own_row(index) for index in ngrams.index]
    losses = []
    for model in _MODELS:
        totals, in_model = (
            np.empty(len(ngrams.distinct), np.int64),
            ngrams.in_model[model],
        )
        totals[ngrams.asking_order] = varints.unpack(responses[model])[0]
        counts = [
            totals[index] - in_model * own_count
            for index, own_count in zip(ngrams.index, own_counts)
        ]
        n_other_tokens = params.n_tokens[model] - in_model * n_tokens[ngrams.row]
        uniform_weight = _UNIFORM_SHARE * n_other_tokens + 1
        # Add 2 to the vocabulary size for the unknown and end tokens.
        probs = (counts[0] + uniform_weight / (params.n_known + 2)) / (
            n_other_tokens + uniform_weight
        )
        for lower_order, higher_order in zip(counts, counts[1:]):
            probs = (higher_order + params.prior_count * probs) / (
                np.roll(lower_order, 1) + params.prior_count
            )
        probs[ngrams.bounds[:-1]] = 1
        losses.append(arrays.row_sums(-np.log2(probs), ngrams.bounds) / n_tokens)
    columns = {name: block[name] for name in ("doc_id", "is_target", "n_tokens")}
    return pa.table(
        columns
        | {
            "target_loss": losses[0],
            "background_loss": losses[1],
            "score": losses[0] - losses[1],
        }
    )
