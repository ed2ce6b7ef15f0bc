"""Tests for cross-parsing against naive substring search and language identification on held-out documents."""

from __future__ import annotations

import random
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import language
from millrace.llm.automaton import SuffixAutomaton, suffix_automaton_edges
from millrace.llm.language import (
    identify_languages,
    filter_by_language_confidence,
    predicted_languages,
    train_language_automata,
)
from tests.llm.corpus import SYLLABLES, documents, prose
from tests.support import get_physical_plan, collect_rows, collect_values


def reference_phrase_count(sample: bytes, text: bytes) -> int:
    phrase_count = 0
    while text:
        text = text[
            max(
                (
                    length
                    for length in range(1, len(text) + 1)
                    if text[:length] in sample
                ),
                default=1,
            ) :
        ]
        phrase_count += 1
    return phrase_count


@pytest.fixture(scope="module")
def automata(spark):
    rows = [
        (doc_id, prose(doc_id, 200, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 5)
    ]
    return train_language_automata(documents(spark, [*rows, (99, "qx", "tiny")]))


@settings(database=None, deadline=None)
@given(
    st.text("abc", min_size=1, max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1, max_size=5),
)
def test_phrase_counts_match_longest_substring_reference(sample, texts):
    edges = suffix_automaton_edges(sample.encode())
    automaton = SuffixAutomaton(len(sample), *np.array(edges, np.int32).T)
    batch = np.array(
        [list(text.encode().ljust(40, b"\0")) for text in texts], np.uint8
    ).T
    assert list(automaton.count_phrases(batch)) == [
        reference_phrase_count(sample.encode(), t.encode()) for t in texts
    ]
    assert len(edges) <= 3 * len(sample)


@settings(database=None, deadline=None)
@given(
    st.text("ab", min_size=1, max_size=60),
    st.text("abc", min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_phrase_count_is_independent_of_segment_length(sample, text, segment_length):
    automaton = SuffixAutomaton(
        len(sample), *np.array(suffix_automaton_edges(sample.encode()), np.int32).T
    )
    batch = (
        np.frombuffer(text.encode().ljust(60, b"\0"), np.uint8)
        .reshape(-1, segment_length)
        .T
    )
    phrase_counts = automaton.count_phrases(batch, range(1, batch.shape[1]))
    assert phrase_counts.sum() == reference_phrase_count(sample.encode(), text.encode())


def test_phrases_span_segments_even_when_parses_never_synchronize(spark):
    sample = f" {prose(1, 300)} {'z' * 7} ".encode()
    automata = {
        "ka": SuffixAutomaton(
            len(sample), *np.array(suffix_automaton_edges(sample), np.int32).T
        )
    }
    texts = [prose(1, 300), "z" * 1500, prose(2, 200), "ka"]
    actual = collect_rows(
        identify_languages(documents(spark, enumerate(texts)).coalesce(1), automata)
    )
    padded_texts = [f" {text} ".encode() for text in texts]
    assert [row[-1] for row in actual] == [
        len(text) / reference_phrase_count(sample, text) for text in padded_texts
    ]


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample):
    languages = sample("documents", "lang")
    predictions = collect_rows(predicted_languages(spark, sample_dir))
    is_correct = [
        predicted == languages[doc_id]
        for doc_id, held_out, predicted, *_ in predictions
        if held_out
    ]
    assert len(predictions) == len(languages) and len(is_correct) > len(predictions) / 5
    assert np.mean(is_correct) > 0.98
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_prediction_uses_full_text_and_does_not_favour_tiny_training_samples(
    spark, automata
):
    texts = [prose(1, 500) + " " + prose(2, 5000, "sch"), prose(3, 8).upper()]
    predictions = identify_languages(documents(spark, enumerate(texts)), automata)
    assert collect_rows(predictions, "doc_id", "lang_pred") == [(0, "sch"), (1, "ka")]
    assert "Exchange" not in get_physical_plan(predictions)


def test_prediction_is_independent_of_other_rows_in_batch(spark, cluster, automata):
    rows = [(doc_id, prose(doc_id, 1 + 13 * doc_id)) for doc_id in range(20)]
    coalesced = documents(spark, rows).coalesce(1)
    distributed = documents(cluster, rows[::-1])
    assert collect_rows(identify_languages(coalesced, automata)) == collect_rows(
        identify_languages(distributed, automata)
    )


def test_filter_keeps_only_high_confidence_documents(spark, automata):
    random_letters = "".join(random.Random(1).choices(ascii_lowercase + " ", k=2000))
    texts = [
        prose("clean", 10),
        None,
        "12 + 3",
        "这是一段没有学过的文字",
        random_letters,
    ]
    assert collect_values(
        filter_by_language_confidence(documents(spark, enumerate(texts)), automata),
        "doc_id",
    ) == [0]


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "yy"), (2, "same words", "xx")])
    assert (
        collect_rows(
            identify_languages(docs, train_language_automata(docs)),
            "lang_pred",
            "score",
        )
        == [("xx", 0.5)] * 2
    )


def test_predicts_language_for_every_edge_case_row(odd_docs):
    predictions = collect_rows(
        identify_languages(odd_docs, train_language_automata(odd_docs)),
        "doc_id",
        "lang_pred",
    )
    *prose_langs, gibberish_lang = (predicted for _, predicted in predictions)
    assert prose_langs == [
        "ka",
        "und",
        "und",
        "und",
        "ka",
        "ka",
        "ka",
        "ka",
        "sch",
        "ka",
    ]
    assert gibberish_lang in SYLLABLES


def test_handles_empty_training_and_prediction_inputs(spark, no_docs, automata):
    predictions = identify_languages(
        documents(spark, [(1, "kaki")]), train_language_automata(no_docs)
    )
    assert collect_rows(predictions) == [(1, "und", 0, 0)]
    assert identify_languages(no_docs, automata).isEmpty()


def test_rejects_too_many_languages(odd_docs, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1"):
        train_language_automata(odd_docs)
