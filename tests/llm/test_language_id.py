"""Tests for Bloom filter language identification, using synthetic languages and exact n-gram sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from switchback.llm import arrays, language_id
from switchback.llm.language_id import (
    LanguageBloomFilters,
    fit_language_filters,
    identify_languages,
    filter_known_languages,
)
from tests.building import make_df
from tests.comparing import collect_rows, values
from tests.llm.corpus import (
    to_binary_array,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

# More languages than fit in one Bloom filter plane, including one with a non-Latin script.
SYLLABLES = {
    f"l{lang_idx}": [
        "".join(random.Random(10 * lang_idx + n).choices("abcdefghijklmnoé", k=2))
        for n in range(8)
    ]
    for lang_idx in range(9)
} | {"zh": list("山水火木金土日月")}
LABELLED_SCHEMA = {"lang": "STRING", "text": "STRING"}


@pytest.fixture(scope="module")
def filters(spark) -> LanguageBloomFilters:
    """Fit filters on noisy training texts, each with a short passage in a random language."""
    rng = random.Random(1)
    rows = [
        {
            "lang": lang,
            "text": f"{generate_text(rng, 150, syllables)} {generate_text(rng, 8, rng.choice(list(SYLLABLES.values())))}",
        }
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    rows += [
        {"lang": None, "text": "qqq"},
        {"lang": "none", "text": None},
        {"lang": "none", "text": "1"},
    ]
    rows += rows[:1] * 99
    return fit_language_filters(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows), "n"),
        texts_per_language=20,
    )


def test_identifies_language_of_unseen_texts_ignoring_case(spark, filters):
    rng = random.Random(2)
    expected = list(SYLLABLES) * 5
    docs = documents(
        spark, [generate_text(rng, 12, SYLLABLES[lang]).upper() for lang in expected]
    )
    actual = collect_rows(
        identify_languages(with_conflicting_columns(docs, "score"), filters).orderBy(
            "doc_id"
        )
    )
    assert filters.languages == sorted(SYLLABLES)
    assert [row["lang_pred"] for row in actual] == expected
    assert all(0.8 < row["score"] <= 1 for row in actual)
    assert_conflicting_columns_preserved(actual)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, filters
):
    rng = random.Random(3)
    long_text = (
        generate_text(rng, 100_000, SYLLABLES["l1"])
        + " "
        + generate_text(rng, 150_000, SYLLABLES["l2"])
    )
    actual = collect_rows(
        identify_languages(
            documents(spark, [None, "", " 12 ?! 🚲", long_text]), filters
        ).orderBy("doc_id")
    )
    assert [(row["lang_pred"], row["score"]) for row in actual[:3]] == [("und", 0)] * 3
    assert actual[3]["lang_pred"] == "l2"


def test_filters_rows_by_confidence_and_language(spark, filters):
    rng = random.Random(4)
    known_texts = [generate_text(rng, 20, SYLLABLES[lang]) for lang in ("l0", "zh")]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*known_texts, known_texts[0], None, "123", "ξένη γλώσσα"],
            ids=[0, None, 0, 3, 4, 5],
        )
    )
    filtered_df = filter_known_languages(docs, filters)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "doc_id", "doc_id") == [None, 0, 0]
    assert values(
        filter_known_languages(docs, filters, languages=["zh"]), "doc_id"
    ) == [None]


def test_saturated_filter_scores_are_corrected_for_false_positives():
    text = to_binary_array(
        [generate_text(random.Random(5), 3000, list("abcdefghijklmnopqrstuvwxyz"))]
    )
    ngrams = np.concatenate(
        [hashes for _, hashes in language_id._iter_ngram_hashes(text)]
    )
    matching_hashes = np.unique(ngrams)[::3]
    unrelated_hashes = arrays.hash_integers(np.arange(60_000))
    saturated_filters = LanguageBloomFilters(
        {"big": unrelated_hashes, "small": matching_hashes}, slots_per_ngram=1
    )
    assert saturated_filters.false_positive_rates[0] > 0.5
    assert saturated_filters.shares(text)[0][0] == pytest.approx(
        [0, np.isin(ngrams, matching_hashes).mean()], abs=0.15
    )
    assert saturated_filters.predict(text)[0].to_pylist() == ["small"]


def test_ties_break_alphabetically_and_untrained_filters_return_undetermined(spark):
    identical_filters = fit_language_filters(
        make_df(
            spark,
            LABELLED_SCHEMA,
            ({"lang": lang, "text": "same words"} for lang in "ba"),
        )
    )
    untrained_filters = fit_language_filters(make_df(spark, LABELLED_SCHEMA, []))
    assert values(
        identify_languages(documents(spark, ["same"]), identical_filters), "lang_pred"
    ) == ["a"]
    assert values(
        identify_languages(documents(spark, ["same"]), untrained_filters), "lang_pred"
    ) == ["und"]
    assert identify_languages(documents(spark, []), identical_filters).isEmpty()
