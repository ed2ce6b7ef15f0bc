"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use internally.
CLASHING_NAMES = """
    key id row rows hash words first fingerprint root leader score label size place copies count unit value total
    tokens window position spans start end guess lang_pred passage source_key threshold epochs _group _slices _hot_key
""".split()

SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ta", "to", "mi", "na"],
    "sch": ["sch", "ung", "ei", "ber", "ü", "lich", "en"],
}


def prose(seed: Hashable, words: int = 60, lang: str = "ka") -> str:
    """Generate seeded random text in a synthetic language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )


LONG_TEXT = prose("long", 200_000)

# Covers nulls in every column, blank and very long texts, duplicate texts, a duplicate row and an ID collision.
EDGE_CASE_ROWS = [
    (1, None, "ka", "web"),
    (2, "", "ka", "web"),
    (3, " \t\r\n", None, None),
    (4, prose(4), "ka", "web"),
    (4, prose(4), "ka", "web"),
    (5, prose(4), None, None),
    (None, prose(6), "ka", "books"),
    (7, prose(7, lang="sch"), "sch", "books"),
    (7, prose(8), "ka", "books"),
    (9, LONG_TEXT, "ka", "web"),
    (10, "İß 😀\x00\u00a0Kaki", None, "web"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of ID, text and, optionally, language and source."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(DOCUMENT.names, row)) for row in rows], DOCUMENT)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search(r"EvalPython|InPandas|InArrow", get_physical_plan(df)))
