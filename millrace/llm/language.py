"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A suffix automaton greedily splits a text into the longest phrases that occur in a language's training sample.
Larger samples naturally produce longer matches, so each phrase is weighted by the bits needed to encode an offset
into the sample. The language with the lowest weighted phrase count is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    regexp_extract_all,
    struct,
    when,
)

from millrace.llm.arrays import (
    SLICE_BYTES,
    to_padded_bytes,
    lengths_to_offsets,
    chunk_texts,
)
from millrace.llm.automaton import PADDING, SuffixAutomaton, suffix_automaton_edges
from millrace.llm.columns import assign_fold
from millrace.llm.frames import bounded_sample, read_corpus_table
from millrace.storage.folders import materialize

UNDETERMINED = "und"

# Each automaton takes about 1.3 MB at the default sample size, and all of them are sent to every task.
MAX_LANGUAGES = 250

# Texts are split into segments of this many bytes for vectorised parsing. A phrase may span any number of segments.
SEGMENT_BYTES = 256

_PASSAGE_CHARS = 200

# In addition to its sample offset, a phrase costs one byte for its length or for a symbol missing from the sample.
_PHRASE_EXTRA_BITS = 8

# Cross-parsing overstates differences in code length, so a language must save this many bits to double its odds.
_BITS_PER_DOUBLING = 8

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_LETTER_OR_SPACE_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)

_PREDICTION_SCHEMA = "lang_pred string, score double, phrase_bytes double"

Automata = Mapping[str, SuffixAutomaton]


def _normalise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse ASCII non-letter runs to one space. Return the bytes and per-text lengths."""
    data, offsets = to_padded_bytes(pc.utf8_lower(texts), b" ", b" ")
    symbols = _LETTER_OR_SPACE_TABLE[data]
    is_letter = symbols != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    return symbols[keep_mask], np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)


def _build_automaton(passages: pa.Table) -> pa.Table:
    sample, _ = _normalise(passages["passage"].combine_chunks().sort())
    sources, symbols, targets = np.array(
        suffix_automaton_edges(sample.tobytes()), np.int32
    ).T
    arrays = {
        "sources": sources,
        "symbols": symbols.astype(np.uint8),
        "targets": targets,
    }
    buffers = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"lang": passages["lang"][:1], "length": [len(sample)], **buffers})


def train_language_automata(
    docs: DataFrame, sample_rows: int = 500, sample_chars: int = 64_000
) -> Automata:
    """Train one automaton per `lang` on passages totalling up to `sample_chars` characters from `sample_rows` texts.

    Rows and passages are sampled by hash, and passages are deduplicated. Rows with no label or no letters are ignored.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    sample = bounded_sample(
        labelled.select("doc_id", "lang", "text"), sample_rows, per="lang"
    )
    passage = explode(
        regexp_extract_all("text", lit(f"(?s){_LETTER}.{{0,{_PASSAGE_CHARS - 1}}}"), 0)
    )
    passages = materialize(sample.select("lang", passage.alias("passage")).distinct())
    if passages.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    sampled_passages = bounded_sample(
        passages, max(sample_chars // _PASSAGE_CHARS, 1), per="lang"
    )
    schema = "lang string, length long, sources binary, symbols binary, targets binary"
    automaton_rows = (
        sampled_passages.groupBy("lang")
        .applyInArrow(_build_automaton, schema)
        .collect()
    )
    return {
        lang: SuffixAutomaton(
            length, *map(np.frombuffer, buffers, (np.int32, np.uint8, np.int32))
        )
        for lang, length, *buffers in sorted(automaton_rows)
    }


def _predict_languages(automata: Automata, texts: pa.Array) -> pa.StructArray:
    symbols, lengths = _normalise(texts)
    segment_offsets = lengths_to_offsets(-(-lengths // SEGMENT_BYTES))
    segment_lengths = np.full(segment_offsets[-1], SEGMENT_BYTES)
    segment_lengths[segment_offsets[1:] - 1] = (lengths - 1) % SEGMENT_BYTES + 1
    segments = np.full((len(segment_lengths), SEGMENT_BYTES), PADDING, np.uint8)
    segments[np.arange(SEGMENT_BYTES) < segment_lengths[:, None]] = symbols
    steps = np.ascontiguousarray(segments.T)
    starts = segment_offsets[:-1]
    continuations = np.delete(np.arange(len(segments)), starts)

    phrase_counts = np.stack(
        [
            np.add.reduceat(model.count_phrases(steps, continuations), starts)
            for model in automata.values()
        ]
    )
    bits = phrase_counts * (
        np.log2([[model.length] for model in automata.values()]) + _PHRASE_EXTRA_BITS
    )
    best = bits.argmin(axis=0)
    scores = 1 / np.exp2((bits.min(axis=0) - bits) / _BITS_PER_DOUBLING).sum(axis=0)
    columns = [
        pa.array(list(automata)).take(best),
        scores,
        lengths / phrase_counts[best, np.arange(len(texts))],
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "phrase_bytes"])


def _language_prediction_column(text: Column, automata: Automata) -> Column:
    undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(0.0)).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    if not automata:
        return undetermined

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(automata, chunk)
                for chunk in chunk_texts(texts, 4 * SLICE_BYTES)
            ]
        )

    return when(text.rlike(_LETTER), predict_language(text)).otherwise(undetermined)


def identify_languages(docs: DataFrame, automata: Automata) -> DataFrame:
    """Return each row's `doc_id`, `lang_pred`, normalised confidence `score` and mean phrase length `phrase_bytes`.

    Null texts and texts without letters get `und` with a score of 0, as do all texts if `automata` is empty.
    Ties go to the first language in code point order. Long texts are not truncated. Rows are scored independently
    with no shuffle, including duplicates and rows with a null id. Empty input produces an empty result.
    """
    return docs.select(
        "doc_id", _language_prediction_column(col("text"), automata).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language_confidence(
    docs: DataFrame,
    automata: Automata,
    min_score: float = 0.5,
    min_phrase_bytes: float = 2.5,
) -> DataFrame:
    """Keep the rows confidently identified as one of the trained languages, preserving all columns.

    Drops `und` predictions, texts that score similarly for several languages, and texts whose phrases are as short as
    those of random letters or of a script not seen in training.
    """
    prediction = _language_prediction_column(col("text"), automata)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["phrase_bytes"] >= min_phrase_bytes
    )
    return docs.filter((prediction["lang_pred"] != UNDETERMINED) & is_confident)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using automata trained on three quarters of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4) == 2
    predictions = identify_languages(
        docs, train_language_automata(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )
