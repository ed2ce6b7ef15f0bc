"""Secret scanning: a high-recall regex finds candidates, and a random forest filters out false positives.

A key and a commit hash can look identical, so the model uses words from the path and surrounding text in addition to
the candidate's length, character transitions and dictionary coverage. It is trained on labelled findings, such as
the reviewed output of an earlier scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, hexdigits

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    transform,
)

from millrace.llm.arrays import to_padded_bytes, chunk_texts
from millrace.llm.columns import find_matches, text_or_empty
from millrace.llm.frames import bounded_sample, read_corpus_table
from millrace.llm.unigrams import count_tokens
from millrace.llm.units import most_frequent
from millrace.storage.folders import materialize

# Match multi-part secrets as a single candidate, so the model cannot flag one part and miss another.
_PRIVATE_KEY = r"-----BEGIN [A-Z\x20]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[^-]++|-(?!----))*+-----END [A-Z\x20]++-----"
_JWT = r"eyJ[\w-]++(?:\.[\w-]++){2,4}+"

# A long run of key characters that contains a digit, is all uppercase or changes case repeatedly.
_KEY_LIKE = r"(?=[\w+/-]{16})(?=[A-Za-z_+/-]*+[0-9]|[A-Z]{20}|(?:[\w+/-]*?[a-z][A-Z]){3})[\w+/-]++={0,2}"

# Any assigned value of at least 8 characters, except a URL. URL passwords and parameters are still matched.
_ASSIGNED_VALUE = r"""(?=[^\s"'`,;=]{8})(?<=[:=]>?[\x20\t]{0,24}["'`]?)(?!>|(?:[\w+]{1,30}:)?//)[^\s"'`,;=]++={0,2}"""
_URL_PASSWORD = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]++(?=@)"

_CANDIDATE = rf"{_PRIVATE_KEY}|(?<![\w+/-])(?:{_URL_PASSWORD}|{_JWT}|{_KEY_LIKE}|{_ASSIGNED_VALUE})"

# A cheap prefilter that matches every text containing a candidate and skips most others.
_PREFILTER_PATTERN = "[0-9:=]|[A-Z](?:[A-Z]{19}|(?<=[a-z].)|-----)"

_CONTEXT_CHARS = 60
_WORDS_BEFORE, _WORDS_AFTER = 3, 2
_CONTEXT_VOCABULARY_SIZE = 150

_CHARACTER_CLASSES = (ascii_lowercase, ascii_uppercase, digits)
_CLASS_BY_BYTE = np.array(
    [
        [*(chr(byte) in char_class for char_class in _CHARACTER_CLASSES), True].index(
            True
        )
        for byte in range(256)
    ]
)
_IS_HEX = np.array([chr(byte) in hexdigits for byte in range(256)])


@dataclass(frozen=True)
class SecretForest:
    """A random forest and the dictionary used for its features. `model` is None unless training had both classes."""

    dictionary: Sequence[str]
    model: PipelineModel | None


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate: `doc_id`, `path`, `start`, `end`, `value` and the text `before` and `after` it."""
    matches = find_matches(col("text"), _CANDIDATE, _CONTEXT_CHARS)
    return docs.filter(col("text").rlike(_PREFILTER_PATTERN)).select(
        "doc_id", "path", inline(matches)
    )


def build_corpus_dictionary(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return up to `size` of the corpus's most frequent words of 4 to 20 letters."""
    word_counts = count_tokens(docs).filter(col("unit").rlike("^[a-z]{4,20}$"))
    return sorted(row.unit for row in most_frequent(word_counts, size).collect())


class LexicalFeatureExtractor:
    """Extracts features that distinguish dictionary-like text from random strings."""

    def __init__(self, dictionary: Sequence[str]) -> None:
        self._words = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in dictionary:
            self._words.add_word(word)
        self._words.make_automaton()
        dictionary_bytes = np.frombuffer(" ".join(dictionary).encode(), np.uint8)
        bigram_counts = np.ones((256, 256))
        np.add.at(bigram_counts, (dictionary_bytes[:-1], dictionary_bytes[1:]), 1)
        self._surprise = -np.log2(
            bigram_counts / bigram_counts.sum(axis=1, keepdims=True)
        )

    def measure(self, values: pa.Array) -> dict[str, np.ndarray]:
        """Compute the features of each value. All except length and entropy are per-byte means."""
        data, offsets = to_padded_bytes(values)
        lowercased = pc.ascii_lower(values.fill_null(""))
        lower_bytes = to_padded_bytes(lowercased)[0]
        char_classes = _CLASS_BY_BYTE[data]
        lengths = np.diff(offsets)
        row_ids = np.repeat(np.arange(len(values)), lengths)
        has_previous = np.arange(len(data)) > offsets[row_ids]

        def row_mean(per_byte: np.ndarray) -> np.ndarray:
            return np.bincount(row_ids, per_byte, len(values)) / np.maximum(lengths, 1)

        _, symbol_ids, counts = np.unique(
            row_ids * 256 + data, return_inverse=True, return_counts=True
        )
        return {
            "length": lengths.astype(float),
            "entropy": row_mean(np.log2(lengths[row_ids] / counts[symbol_ids])),
            "class_transitions": row_mean(
                has_previous & (char_classes != np.roll(char_classes, 1))
            ),
            "repeats": row_mean(has_previous & (data == np.roll(data, 1))),
            "successions": row_mean(has_previous & (data == np.roll(data, 1) + 1)),
            "transition_surprise": row_mean(
                has_previous * self._surprise[np.roll(lower_bytes, 1), lower_bytes]
            ),
            "dictionary_coverage": np.array(
                [self._coverage(value) for value in lowercased.to_pylist()]
            ),
            "hex": row_mean(_IS_HEX[data]),
            **{
                name: row_mean(char_classes == class_id)
                for class_id, name in enumerate(("lower", "upper", "digit", "symbol"))
            },
        }

    def _coverage(self, value: str) -> float:
        if not value or not len(self._words):
            return 0.0
        is_covered = np.zeros(len(value), bool)
        for end_index, length in self._words.iter(value):
            is_covered[end_index - length + 1 : end_index + 1] = True
        return is_covered.mean()


def _with_features(findings: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    @arrow_udf("array<double>")
    def extract_lexical_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = LexicalFeatureExtractor(dictionary)
        for values in batches:
            matrix = np.vstack(
                [
                    np.column_stack(list(extractor.measure(chunk).values()))
                    for chunk in chunk_texts(values)
                ]
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
            )

    def extract_terms(col_name: str) -> Column:
        camel_split = regexp_replace(
            text_or_empty(col_name), r"(?<=\p{Ll})(?=\p{Lu})", " "
        )
        words = regexp_extract_all(lower(camel_split), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{col_name}:"), word))

    nearby_terms = F.slice(reverse(extract_terms("before")), 1, _WORDS_BEFORE), F.slice(
        extract_terms("after"), 1, _WORDS_AFTER
    )
    # Add a constant term to every finding so the vocabulary is never empty.
    context_terms = concat(lit(["finding"]), extract_terms("path"), *nearby_terms)
    return findings.withColumns(
        {
            "spelling": array_to_vector(extract_lexical_features("value")),
            "terms": context_terms,
        }
    )


def train_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str],
    sample_rows: int = 20_000,
    trees: int = 40,
    max_depth: int = 12,
) -> SecretForest:
    """Train an `is_secret` classifier on at most `sample_rows` findings with `value`, `before`, `after` and `path`.

    Unlabelled findings are dropped, other nulls are treated as empty strings, and findings are deduplicated. Unless
    both classes are present, no model is fitted and every candidate is flagged as a secret.
    """
    label = col("is_secret").cast("double").alias("label")
    labelled = findings.select("value", "before", "after", "path", label).dropna(
        subset="label"
    )
    examples = materialize(
        _with_features(bounded_sample(labelled, sample_rows), dictionary)
    )
    if examples.select("label").distinct().count() < 2:
        return SecretForest(dictionary, None)
    stages = [
        CountVectorizer(
            inputCol="terms",
            outputCol="context",
            vocabSize=_CONTEXT_VOCABULARY_SIZE,
            binary=True,
        ),
        VectorSizeHint(
            inputCol="spelling",
            size=len(examples.first().spelling),
            handleInvalid="optimistic",
        ),
        VectorAssembler(inputCols=["spelling", "context"], outputCol="features"),
        RandomForestClassifier(
            numTrees=trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=0
        ),
    ]
    return SecretForest(dictionary, Pipeline(stages=stages).fit(examples))


def scan_secrets(
    docs: DataFrame, forest: SecretForest, min_score: float = 0.5
) -> DataFrame:
    """Return one row per candidate: `doc_id`, `path`, `start`, exclusive `end`, the model's `score` and `is_secret`.

    The secret value is omitted so the report can be shared. Null or empty text has no candidates, a null path adds no
    terms, and runtime is linear in text length. Rows are scanned independently with no shuffle, including duplicates
    and rows with a null id. Empty input returns an empty DataFrame.
    """
    candidates = find_candidates(docs)
    if forest.model:
        predictions = forest.model.transform(
            _with_features(candidates, forest.dictionary)
        )
        scored = predictions.withColumn("score", vector_to_array(col("probability"))[1])
    else:
        scored = candidates.withColumn("score", lit(1.0))
    return scored.select(
        "doc_id",
        "path",
        "start",
        "end",
        "score",
        (col("score") >= min_score).alias("is_secret"),
    )


def scan_corpus(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train a model on `findings` with a dictionary built from `docs`, then scan `docs` using `source` as `path`."""
    docs_with_path = docs.select("doc_id", "text", col("source").alias("path"))
    return scan_secrets(
        docs_with_path, train_secret_forest(findings, build_corpus_dictionary(docs))
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every candidate secret in the documents with a random forest trained on the `findings` table."""
    return scan_corpus(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "findings")
        )
    )
