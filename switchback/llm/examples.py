"""Sample labelled texts into a dataset small enough to train a classifier in a single process."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.sql import alias_columns
from switchback.llm import arrays
from switchback.llm.columns import iter_chunk_slices, encode_utf8
from switchback.llm.minhash import LshBanding, ShingleSets
from switchback.scratch import materialize

_ROW_OVERHEAD_BYTES = 64
_SHINGLE_WORDS = 5
_NEAR_COPIES = LshBanding(n_bands=8, n_rows=4)


class LabelledExamples(NamedTuple):
    """Texts as bytes, with their binary (0 or 1) labels."""

    texts: pa.Array
    labels: np.ndarray


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    *,
    max_rows: int,
    max_bytes: int,
    doc_id: str,
    text: str,
) -> LabelledExamples:
    """Sample up to `max_rows` untruncated documents and `max_bytes` in total, with half of each budget per label.

    Documents are sampled by id hash, so the result does not depend on partitioning. Labels other than 0 and 1,
    null ids and labels without a matching document are ignored. A document with both labels is treated as 1.
    Exact and near duplicates are removed within each label.
    """
    texts = docs.select(*alias_columns(id=F.col(doc_id), text=encode_utf8(text)))
    doc_labels = labels.select(
        *alias_columns(id=F.col(doc_id), label=F.col(label).cast("int"))
    ).filter("label IN (0, 1)")
    doc_labels = (
        doc_labels.groupBy("id")
        .agg(*alias_columns(label="max(label)"))
        .join(texts.select("id").distinct(), "id")
    )
    doc_labels = materialize(
        doc_labels.selectExpr("*", "xxhash64(id) AS lot"), "labels"
    )
    negative, positive = (
        doc_labels.filter(f"label = {value}").orderBy("lot").limit(max_rows // 2)
        for value in (0, 1)
    )

    # Everything broadcast or collected below has at most `max_rows` rows.
    doc_sizes = (
        texts.join(F.broadcast(negative.union(positive)), "id")
        .groupBy("id", "label", "lot")
        .agg(*alias_columns(size=f"sum(octet_length(text) + {_ROW_OVERHEAD_BYTES})"))
        .filter(f"size <= {max_bytes // 2}")
        .toArrow()
        .sort_by("lot")
    )
    sizes = doc_sizes["size"].to_numpy()
    is_positive = doc_sizes["label"].to_numpy() == 1
    cumulative_bytes = np.where(
        is_positive, np.cumsum(sizes * is_positive), np.cumsum(sizes * ~is_positive)
    )
    selected = docs.sparkSession.createDataFrame(
        doc_sizes.select(["id", "label"]).filter(cumulative_bytes <= max_bytes // 2)
    )
    sample = (
        texts.join(F.broadcast(selected), "id")
        .selectExpr("text", "label", "xxhash64(text, label) AS lot")
        .toArrow()
    )
    sample = sample.sort_by("lot")
    return deduplicate_examples(
        LabelledExamples(sample["text"].combine_chunks(), sample["label"].to_numpy())
    )


def deduplicate_examples(examples: LabelledExamples) -> LabelledExamples:
    """Drop examples that share a MinHash band and label with an earlier one. Duplicates add no training signal."""
    bands = np.zeros((len(examples.labels), _NEAR_COPIES.n_bands), np.uint64)
    for chunk in iter_chunk_slices(examples.texts):
        bands[chunk] = ShingleSets.of(examples.texts[chunk], _SHINGLE_WORDS).bands(
            _NEAR_COPIES
        )
    first_idx = np.unique(
        arrays.hash_pairs(bands, examples.labels[:, None]), return_index=True
    )[1]
    is_new = (
        np.bincount(first_idx // _NEAR_COPIES.n_bands, minlength=len(bands))
        == _NEAR_COPIES.n_bands
    )
    return LabelledExamples(examples.texts.filter(is_new), examples.labels[is_new])
