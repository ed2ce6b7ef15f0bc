"""Tests for PPM code lengths and the unigram baseline against sequential reference implementations."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from millrace.llm import unigrams
from millrace.llm.ppm import language_model_scores, score_with_ppm, train_ppm
from millrace.llm.unigrams import count_tokens, score_with_unigrams
from millrace.llm.units import sum_over_units
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import collect_rows

END_SYMBOL = 255


class ReferencePpmCoder:
    """Textbook implementation of PPM method C with symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for (context, symbol), count in Counter(
            step for text in texts for step in self.steps(text)
        ).items():
            for backoff in range(order + 1):
                self.seen[context[backoff:]][symbol] += count
        self.probability = cache(self._probability)

    def steps(self, text):
        data = (
            bytes([END_SYMBOL] * self.order)
            + (text or "").encode()
            + bytes([END_SYMBOL])
        )
        return (
            (data[i - self.order : i], data[i]) for i in range(self.order, len(data))
        )

    def _probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            if counts := self.seen.get(context[backoff:]):
                denominator = sum(
                    count for sym, count in counts.items() if sym not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), None]


def baseline(texts):
    """Fit a unigram scorer on `texts` that returns (token count, known token count, training token count, score)."""
    counts = Counter(token for text in texts for token in tokenize_text(text))
    total = counts.total()

    def score(text):
        token_counts = [counts[token] for token in tokenize_text(text)]
        log_probs = (
            math.log10((count + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        return (
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            pytest.approx(sum(log_probs)),
        )

    return score


@pytest.mark.parametrize("context", [b"bra", b"xra", b"xyz", b"\xff\xff\xff"])
def test_reference_coder_probabilities_sum_to_one(context):
    coder = ReferencePpmCoder(["abracadabra", "bravo"], 3)
    assert sum(
        coder.probability(context, symbol) for symbol in range(256)
    ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "frequent_units"), [(0, 3), (2, 0), (6, 40)])
def test_scores_match_reference_coder_regardless_of_lookup_path(
    cluster, order, frequent_units
):
    train_texts = ["abracadabra", "bravo, ça va", "", *map(prose, range(5))]
    eval_texts = [
        "abracadabra",
        "cadabrava",
        "unheard-of 😀",
        prose("other"),
        prose(1, lang="sch"),
    ]
    trie = train_ppm(documents(cluster, enumerate(train_texts)), order)
    coder = ReferencePpmCoder(train_texts, order)
    scores = score_with_ppm(
        documents(cluster, enumerate(eval_texts)), trie, frequent_units
    )
    assert [
        score for _, score in collect_rows(scores, "doc_id", "score")
    ] == pytest.approx([*map(coder.score, eval_texts)])


def test_sample_scores_use_models_fit_on_training_split(spark, sample_dir, sample):
    texts = {
        doc_id: text.encode().lower().decode()
        for doc_id, text in sample("documents", "text").items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts}
    train_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    unigram_scorer = baseline(train_texts)
    coder = ReferencePpmCoder(train_texts, 4)
    expected = [
        (
            n,
            held_out[n],
            *unigram_scorer(texts[n]),
            pytest.approx(coder.score(texts[n])),
        )
        for n in sorted(texts)
    ]
    assert [
        row[:7] for row in collect_rows(language_model_scores(spark, sample_dir))
    ] == expected


def test_edge_case_rows_are_used_in_training_and_scored_independently(odd_docs):
    texts = [text for _, text, *_ in EDGE_CASE_ROWS]
    coder = ReferencePpmCoder(texts, 4)
    unigram_scorer = baseline(texts)
    ppm_scores = collect_rows(
        score_with_ppm(odd_docs, train_ppm(odd_docs), frequent_units=50),
        "doc_id",
        "score",
    )
    unigram_scores = collect_rows(
        score_with_unigrams(odd_docs, count_tokens(odd_docs), frequent_units=50)
    )
    assert len(ppm_scores) == len(unigram_scores) == len(EDGE_CASE_ROWS)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        assert (doc_id, pytest.approx(coder.score(text))) in ppm_scores
        assert (doc_id, *unigram_scorer(text)) in unigram_scores


def test_both_scores_align_with_rows_for_null_or_duplicate_ids(
    spark, odd_docs, tmp_path
):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [
        (doc_id, (text or "").encode().lower().decode())
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    train_texts = [
        text
        for doc_id, text in rows
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10
    ]
    unigram_scorer = baseline(train_texts)
    coder = ReferencePpmCoder(train_texts, 4)
    actual = [
        (row[0], *row[2:7])
        for row in collect_rows(language_model_scores(spark, str(tmp_path)))
    ]
    assert len(actual) == len(rows)
    for doc_id, text in rows:
        assert (
            doc_id,
            *unigram_scorer(text),
            pytest.approx(coder.score(text)),
        ) in actual


def test_empty_input_returns_uniform_models_and_no_scores(spark, no_docs):
    trie = train_ppm(no_docs)
    counts = count_tokens(no_docs)
    docs = documents(spark, [(1, "a bc")])
    assert collect_rows(score_with_ppm(docs, trie), "code_bits", "bits_per_byte") == [
        pytest.approx((40, 8))
    ]
    assert collect_rows(score_with_unigrams(docs, counts)) == [(1, 3, 0, 0, 0)]
    assert score_with_ppm(no_docs, trie).isEmpty()


def test_rejects_order_that_overflows_long(no_docs):
    with pytest.raises(ValueError, match="order"):
        train_ppm(no_docs, 7)


def test_very_long_token_is_in_vocabulary_but_not_broadcast(spark, monkeypatch):
    broadcast_units = []

    def spy_sum_over_units(docs, units, frequent, values_of):
        broadcast_units.extend(row.unit for row in frequent.collect())
        return sum_over_units(docs, units, frequent, values_of)

    monkeypatch.setattr(unigrams, "sum_over_units", spy_sum_over_units)
    docs = documents(spark, [(1, "語" * 10**5), (2, "語" * 10**5 + " ka")])
    assert collect_rows(
        score_with_unigrams(docs, count_tokens(docs)), "n_tokens", "n_known"
    ) == [(2, 2), (3, 3)]
    assert sorted(broadcast_units) == [" ", "ka"]
