"""Tests for benchmark leak detection across question variants. All questions and names are synthetic."""

from __future__ import annotations

import pytest

from millrace.llm.decontamination import (
    contaminated_documents,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_rows, collect_values

QUESTION = "{0} buys {2} {3} of rice and gives half of her rice to {1}. How much more rice has {0} now than {4}?"
ITEM = QUESTION.format("Ann", "Bob", "12", "kg", "Bob")
SHORT_ITEM = "Which street is the größte Straße?"

LEAKS = {
    "verbatim": ITEM,
    "upper case": ITEM.upper(),
    "lower case without punctuation": ITEM.lower().replace(".", "\n").replace("?", ""),
    "other parameters": QUESTION.format(
        "Émile", "Tom", "1,500.5", "pounds", "Tom"
    ).replace("her", "his"),
    "a number as a word": QUESTION.format("Ann", "Bob", "twenty", "kg", "Bob"),
    "names of several words": QUESTION.format(
        "Mary Ann Smith", "Tom Lee", "3", "kg", "Tom Lee"
    ),
    "a full name and then the first name": QUESTION.format(
        "Eve Ray", "Tom Lee", "3", "kg", "Tom"
    ),
    "a number of several words": QUESTION.format(
        "Eve Ray", "Tom", "two hundred twenty-five", "kg", "Tom"
    ),
    "a word put in": ITEM.replace("her rice", "her brown rice"),
    "the first sentence": ITEM.split(".")[0],
    "shorter than a window": SHORT_ITEM.upper(),
}
CLEAN = {
    "a third person": QUESTION.format("Eve", "Tom", "3", "kg", "Max"),
    "a third person with a full name": QUESTION.format(
        "Eve Ray", "Tom Lee", "twenty-five", "kg", "Max Lee"
    ),
    "one person for two": QUESTION.format("Eve", "Eve", "3", "kg", "Eve"),
    "numbers for names": QUESTION.format("1", "2", "3", "kg", "2"),
    "another question": ITEM.replace("rice", "tea"),
    "a single window": "of rice and gives half of her rice",
    "a general item": "Why not? 1 2 3 4 5 6 7 8 9",
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, ITEM),
        (1, ITEM),
        (None, SHORT_ITEM),
        (3, None),
        (4, ""),
        (5, "Why not?"),
        (6, "9 8 7 6 5 4 3 2 1"),
    ]
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.fixture(scope="module")
def leaks(spark, benchmark):
    """Embed each variant in filler text and return the `find_leaks` rows keyed by variant name."""
    names = [*LEAKS, *CLEAN]
    docs = documents(
        spark,
        (
            (n, f"{prose(n)} {(LEAKS | CLEAN)[name]} {prose(-n)}")
            for n, name in enumerate(names)
        ),
    )
    leak_rows = find_leaks(docs, benchmark).collect()
    assert len({row.doc_id for row in leak_rows}) == len(leak_rows)
    return {names[row.doc_id]: row for row in leak_rows}


@pytest.mark.parametrize("variant", [*LEAKS, *CLEAN])
def test_only_consistent_variants_are_leaks(leaks, variant):
    assert (variant in leaks) == (variant in LEAKS)


def test_leak_reports_coverage_and_substitutions(leaks):
    assert tuple(leaks["verbatim"])[1:] == (1, 23, 1.0, [])
    assert tuple(leaks["the first sentence"])[1:3] == (1, 14)
    assert leaks["shorter than a window"].item_id is None
    assert dict(leaks["other parameters"].substitutions) == {
        "name:ann": "name:émile",
        "name:bob": "name:tom",
        "number:12": "number:1,500.5",
        "unit:kg": "unit:pounds",
    }


@pytest.mark.parametrize(
    "variant", ["names of several words", "a number of several words"]
)
def test_multiword_value_fills_one_slot(leaks, variant):
    assert leaks[variant].coverage == 1


def test_variable_length_substitutions_match_every_window_and_must_be_consistent(spark):
    question = "If {0} walks {1} miles daily, how far does {0} walk in {2} days?"
    items = spark.createDataFrame(
        [(1, question.format("Ann Lee", "twenty-one", "4"))],
        "item_id long, text string",
    )
    consistent_text = question.format("Tom", "3", "one hundred")
    docs = documents(
        spark,
        [
            (7, consistent_text),
            (8, consistent_text.replace("does Tom", "does Max Ray")),
        ],
    )
    assert collect_rows(find_leaks(docs, items), "doc_id", "item_id", "coverage") == [
        (7, 1, 1.0)
    ]


def test_windows_do_not_cross_document_boundaries(spark, benchmark):
    words = SHORT_ITEM.split()
    split_docs = documents(
        spark, [(1, " ".join(words[:3])), (2, " ".join(words[3:]))]
    ).coalesce(1)
    assert find_leaks(split_docs, benchmark).isEmpty()


def test_sample_leaks_match_substring_search(spark, sample_dir, sample):
    items = sample("benchmark", "text")
    texts = sample("documents", "text")
    matches = {
        n: [
            item
            for item in sorted(items)
            if items[item].casefold() in texts[n].casefold()
        ]
        for n in texts
    }
    actual = dict(
        collect_rows(contaminated_documents(spark, sample_dir), "doc_id", "item_ids")
    )
    assert (
        actual
        == {doc_id: item_ids for doc_id, item_ids in matches.items() if item_ids}
        != {}
    )


def test_drops_only_contaminated_rows_even_with_duplicate_ids(spark, benchmark):
    contaminated_rows = [
        (None, ITEM),
        (4, ITEM),
        (4, ITEM),
        (11, f"{LONG_TEXT} {ITEM}"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, *contaminated_rows])
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_values(clean_docs, "doc_id") == [None, 1, 2, 3, 4, 4, 5, 7, 7, 9, 10]


def test_empty_tables_have_no_leaks(odd_docs, no_docs, benchmark):
    assert find_leaks(no_docs, benchmark).isEmpty()
    assert find_leaks(odd_docs, benchmark.limit(0)).isEmpty()
