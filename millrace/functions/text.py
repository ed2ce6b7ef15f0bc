"""SQL string quoting and Unicode-aware tokenization of free text into clauses and words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    zip_with,
)

_WORD = r"[\p{L}\p{M}\p{N}]++(?:['’-][\p{L}\p{M}\p{N}]++)*+"
_CLAUSE_BREAK = r"[.,;:!?\r\n。、！？]++"


def sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def words(text: str | Column) -> Column:
    """Tokenize text into lowercase words, preserving their order."""
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def split_clauses(text: str | Column) -> Column:
    """Split text into clauses on punctuation marks and line breaks."""
    return split(text, _CLAUSE_BREAK)


def word_bigrams(tokens: str | Column) -> Column:
    """Return each pair of adjacent words, joined by a space."""
    bigram_count = greatest(size(tokens) - 1, lit(0))
    left_tokens = F.slice(tokens, 1, bigram_count)
    right_tokens = F.slice(tokens, 2, bigram_count)
    return zip_with(
        left_tokens, right_tokens, lambda left, right: concat(left, lit(" "), right)
    )
