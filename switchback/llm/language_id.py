"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are interleaved, with
one bit per language in every slot, so a single lookup returns a bitmask of all languages that contain an n-gram.
A text is assigned the language that matches the most of its n-grams, after correcting for false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchback.functions.sql import double, alias_columns
from switchback.llm import arrays
from switchback.llm.columns import (
    CHUNK_BYTES,
    flat_map_texts,
    map_texts,
    unique_column_name,
    with_struct_fields,
)
from switchback.scratch import materialize

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 3000
NGRAMS_PER_LANGUAGE = 100_000
MAX_LANGUAGES = 256
MIN_SCORE = 0.3

_ORDERS = (2, 4)
_N_HASHES = 3
_SLOTS_PER_NGRAM = 8
# Texts can quote other languages, so a language keeps an n-gram only if its frequency there is at least this
# fraction of its highest frequency in any language.
_MIN_RELATIVE_RATE = 0.25
_SPACE = ord(" ")


class LanguageBloomFilters:
    """Bit-sliced Bloom filters, stored as eight languages per plane.

    Bit l of a slot is set if language l has an n-gram that hashes to that slot.
    """

    def __init__(
        self, ngrams: dict[str, np.ndarray], slots_per_ngram: float = _SLOTS_PER_NGRAM
    ):
        self.languages = sorted(ngrams)
        self.n_bits = int(
            slots_per_ngram * max(map(len, ngrams.values()), default=0) + 1
        ).bit_length()
        self.planes = np.zeros(((len(ngrams) + 7) // 8, 1 << self.n_bits), np.uint8)
        self.false_positive_rates = np.zeros(len(ngrams))
        for lang_idx, language in enumerate(self.languages):
            plane = self.planes[lang_idx // 8]
            bit = np.uint8(1 << lang_idx % 8)
            for slots in self._slots(ngrams[language]):
                plane[slots] |= bit
            self.false_positive_rates[lang_idx] = (
                np.count_nonzero(plane & bit) / (len(plane) + 1)
            ) ** _N_HASHES

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's n-gram match rate per language, corrected for false positives, and its n-gram count."""
        popcounts = np.zeros((len(texts), len(self.planes), 8))
        n_ngrams = np.zeros(len(texts), np.int64)
        bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
        for text_idx, hashes in _iter_ngram_hashes(texts):
            slots = self._slots(hashes)
            n_ngrams += np.diff(arrays.group_bounds(text_idx, len(texts)))
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
                mask_counts = np.bincount(
                    text_idx << 8 | masks, minlength=256 * len(texts)
                ).reshape(-1, 256)
                popcounts[:, plane_idx] += mask_counts @ bits
        popcounts = popcounts.reshape(len(texts), -1)[:, : len(self.languages)]
        rates = self.false_positive_rates
        return (popcounts / np.maximum(n_ngrams, 1)[:, None] - rates) / (
            1 - rates
        ), n_ngrams

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        match_rates, n_ngrams = self.shares(texts)
        best_idx = np.where(
            n_ngrams > 0, match_rates.argmax(axis=1), len(self.languages)
        )
        return pa.array([*self.languages, UNDETERMINED]).take(
            best_idx
        ), match_rates.max(axis=1).clip(0, 1)

    def _slots(self, hashes: np.ndarray) -> list[np.ndarray]:
        """Compute slots by double hashing (Kirsch and Mitzenmacher, 2006), using the low 32 bits as the stride."""
        shift = np.uint64(64 - self.n_bits)
        stride = hashes << np.uint64(32)
        return [
            ((hashes + np.uint64(i) * stride) >> shift).view(np.int64)
            for i in range(_N_HASHES)
        ]


def fit_language_filters(
    docs: DataFrame,
    *,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    ngrams_per_language: int = NGRAMS_PER_LANGUAGE,
    lang: str = "lang",
    text: str = "text",
) -> LanguageBloomFilters:
    """Fit one Bloom filter per language on the rows with a non-null `lang`. Duplicate texts count once.

    About `texts_per_language` whole texts per language are sampled by hash. Spark counts their n-grams, and each
    filter keeps the `ngrams_per_language` most frequent of those that are typical of its language. Fitting fails
    above `MAX_LANGUAGES` languages, so the total filter size is bounded (32 MB by default).
    """
    labelled = docs.select(
        *alias_columns(lang=F.col(lang).cast("string"), text=F.col(text))
    ).dropna()
    text_counts = materialize(
        labelled.groupBy("lang").agg(
            *alias_columns(n_texts="approx_count_distinct(text)")
        ),
        "languages",
    )
    if text_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"The column {lang} names more than {MAX_LANGUAGES} languages")
    sample_predicate = (
        f"pmod(xxhash64(text), greatest(n_texts, 1)) < {texts_per_language}"
    )
    sample = (
        labelled.join(text_counts, "lang")
        .filter(sample_predicate)
        .select("lang", "text")
        .distinct()
    )
    counts = flat_map_texts(
        sample,
        _count_ngrams,
        "lang STRING, ngram BIGINT, n BIGINT",
        "text",
        F.col("lang"),
    )
    counts = materialize(
        counts.groupBy("lang", "ngram").agg(*alias_columns(n="sum(n)")),
        "language-ngrams",
    )
    top_ngrams = (
        counts.join(counts.groupBy("lang").agg(*alias_columns(total="sum(n)")), "lang")
        .selectExpr(
            "*", "n / total / max(n / total) OVER (PARTITION BY ngram) AS relative_rate"
        )
        .filter(f"relative_rate >= {double(_MIN_RELATIVE_RATE)}")
        .selectExpr(
            "lang",
            "ngram",
            "row_number() OVER (PARTITION BY lang ORDER BY n DESC, ngram) AS place",
        )
        .filter(f"place <= {ngrams_per_language}")
    )
    ngrams_by_lang = (
        top_ngrams.groupBy("lang")
        .agg(*alias_columns(ngrams="collect_list(ngram)"))
        .toArrow()
    )
    return LanguageBloomFilters(
        {
            lang.as_py(): ngrams.values.to_numpy().view(np.uint64)
            for lang, ngrams in zip(*ngrams_by_lang)
        }
    )


def identify_languages(
    docs: DataFrame, filters: LanguageBloomFilters, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the text's n-grams found in the predicted language.

    Null texts and texts without letters get `und` with score 0, as do all texts if no language was fitted.
    Ties are broken in favour of the language that sorts first.
    """
    return with_struct_fields(
        docs, map_texts(filters.predict, "lang_pred STRING, score DOUBLE", text)
    )


def filter_known_languages(
    docs: DataFrame,
    filters: LanguageBloomFilters,
    *,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Return the rows in one of `languages` (default: all fitted ones) that score at least `min_score`, unchanged."""
    prediction_col = unique_column_name(docs, "_language")
    scored = docs.withColumn(
        prediction_col, map_texts(filters.predict, "lang STRING, score DOUBLE", text)
    )
    is_allowed = F.col(prediction_col)["lang"].isin(
        filters.languages if languages is None else languages
    )
    return scored.filter(
        is_allowed & (F.col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for the character n-grams of all lowercased words, in bounded chunks.

    Words are padded with a space on each side to mark their boundaries. Any non-letter is a word separator.
    """
    lowercased = [text.decode(errors="replace").lower() for text in texts.to_pylist()]
    code_points = np.frombuffer(
        " ".join(["", *lowercased, " " * max(_ORDERS)]).encode("utf-32-le"), np.uint32
    )
    bounds = arrays.sizes_to_bounds([len(text) + 1 for text in lowercased])
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    is_letter = np.char.isalpha(alphabet.view("<U1"))
    letter_hashes = arrays.hash_integers(np.where(is_letter, alphabet, _SPACE))
    for start in range(0, bounds[-1], CHUNK_BYTES):
        text_idx = arrays.owners(bounds.clip(start, start + CHUNK_BYTES))
        chunk = code_points[start : start + len(text_idx) + max(_ORDERS)].astype(
            np.intp
        )
        letter_mask, hashes = is_letter[chunk], letter_hashes[chunk]
        for n in _ORDERS:
            is_letter_at = [
                letter_mask[offset : offset + len(text_idx)] for offset in range(n)
            ]
            in_one_word = np.logical_and.reduce(
                [is_letter_at[0] | is_letter_at[1], *is_letter_at[1:-1]]
            )
            yield text_idx[in_one_word], arrays.ngram_hashes(hashes, n)[
                : len(text_idx)
            ][in_one_word]


def _count_ngrams(texts: pa.Array, langs: pa.Array) -> list[pa.Array]:
    """Compute the document frequency of each n-gram per language."""
    chunks = [
        pa.table({"text": text_idx, "ngram": hashes.view(np.int64)})
        for text_idx, hashes in _iter_ngram_hashes(texts)
    ]
    doc_ngrams = (
        pa.concat_tables(chunks)
        .group_by(["text", "ngram"], use_threads=False)
        .aggregate([])
    )
    doc_ngrams = pa.table(
        {"lang": langs.take(doc_ngrams["text"]), "ngram": doc_ngrams["ngram"]}
    )
    counts = doc_ngrams.group_by(["lang", "ngram"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return [counts[name].combine_chunks() for name in ("lang", "ngram", "count_all")]
