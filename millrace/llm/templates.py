"""Text templates that replace numbers, names and units with typed placeholders, and their sliding-window hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.arrays import HASH_MULTIPLIER, hash_strings, lengths_to_offsets

# Matches a word, a number with its separators, or a unit symbol. Anything else, including punctuation, is a delimiter.
TOKEN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,/:]\p{N}++)*+|[\p{Sc}%°]"

WORD, NUMBER, UNIT, NAME = range(4)

# Slot value prefixes, indexed by token kind.
SLOT_PREFIXES = ("", "number:", "unit:", "name:")

# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, money and ratio with a regular "s" plural.
_COUNTABLE_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso degree
""".split()

# Abbreviated and irregular units.
_OTHER_UNITS = "mm cm km ft inch inches foot feet mg kg oz ml sec min hr hrs mph kph yen usd eur gbp percent".split()

_KINDS = {
    **dict.fromkeys(_NUMBER_WORDS, NUMBER),
    **dict.fromkeys(
        [*_COUNTABLE_UNITS, *(f"{unit}s" for unit in _COUNTABLE_UNITS), *_OTHER_UNITS],
        UNIT,
    ),
}

# Pronouns change with the name they refer to, so normalise each group to a single form.
_PRONOUNS = {
    "she": "he",
    "her": "his",
    "hers": "his",
    "him": "his",
    "herself": "himself",
}

# Common English sentence starters. Never treated as names, even if a small benchmark only has them capitalised.
_SENTENCE_STARTERS = """
    a after all an and answer are as at before but calculate each every find for he his how i if in is it on question
    she since so suppose that the then there they this we what when where which while who why you
""".split()
_SENTENCE_STARTER_HASHES = hash_strings(_SENTENCE_STARTERS)

FILTER_BITS = 26


@dataclass(frozen=True)
class HashFilter:
    """A fixed 8 MB bitset indexed by the high bits of a hash. Allows false positives but no false negatives."""

    words: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return whether each unsigned hash may be in the set."""
        bit_idx = hashes >> np.uint64(64 - FILTER_BITS)
        return (
            self.words[bit_idx >> np.uint64(6)] >> (bit_idx & np.uint64(63))
            & np.uint64(1)
        ).astype(bool)


@dataclass(frozen=True)
class Vocabulary:
    """The case-folded form, hash, kind (before name detection) and capitalisation flag of each distinct token."""

    folded: list[str]
    hashes: np.ndarray
    kinds: np.ndarray
    is_capitalised: np.ndarray

    @classmethod
    def of(cls, distinct_tokens: pa.Array) -> Vocabulary:
        """Build a vocabulary from distinct `TOKEN` matches."""
        casefolded = list(
            map(str.casefold, distinct_tokens.to_numpy(zero_copy_only=False))
        )
        normalised = list(map(_PRONOUNS.get, casefolded, casefolded))
        first_chars = pc.utf8_slice_codeunits(distinct_tokens, 0, 1)
        kinds = np.fromiter(
            map(_KINDS.get, normalised, repeat(WORD)), np.uint8, len(normalised)
        )
        kinds[np.asarray(pc.match_substring_regex(first_chars, r"[\p{Sc}%°]"))] = UNIT
        kinds[np.asarray(pc.utf8_is_numeric(first_chars))] = NUMBER
        return cls(
            normalised,
            hash_strings(normalised),
            kinds,
            np.asarray(pc.utf8_is_upper(first_chars)),
        )


@dataclass(frozen=True)
class Canonicaliser:
    """Converts texts to templates using all of a benchmark's words (`known`) and its lowercase words (`common`).

    A word is a name if it never appears in lower case in the benchmark, and is either capitalised in the input or
    present in the benchmark. Unlike a rule based on sentence position, this detects sentence-initial names and gives
    an uppercased or lowercased copy the same template as its original.
    """

    known: HashFilter
    common: HashFilter

    def windows(
        self,
        tokens: pa.ListArray,
        lengths: list[int],
        min_words: int,
        prefilter: HashFilter | None,
    ) -> pa.Table:
        """Return windows of the given lengths that have at least `min_words` non-placeholders and pass any `prefilter`.

        Each window has the `row` index of its token list, that row's `n_tokens`, its `position` in the row, its
        `length`, its template hash (`window`) and its placeholder values (`slots`).

        Two consecutive names may refer to one person or two, so every text is processed both ways. The `merges_runs`
        variant collapses adjacent placeholders of the same kind, such as "Mary Smith" or "twenty five", into the first.
        """
        encoded = pc.dictionary_encode(tokens.flatten())
        vocabulary = Vocabulary.of(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        is_name_candidate = (
            vocabulary.is_capitalised | self.known.holds(vocabulary.hashes)
        ) & (vocabulary.kinds == WORD)
        is_common = self.common.holds(vocabulary.hashes) | np.isin(
            vocabulary.hashes, _SENTENCE_STARTER_HASHES
        )
        kinds = np.where(is_name_candidate & ~is_common, NAME, vocabulary.kinds)
        prefixes = pa.array(SLOT_PREFIXES).take(kinds)
        folded = pa.array(vocabulary.folded, pa.string())
        slot_values = pc.binary_join_element_wise(prefixes, folded, "")
        symbols = np.where(kinds == WORD, vocabulary.hashes, kinds)

        def generate_windows(
            token_ids: np.ndarray, row_offsets: np.ndarray, merges_runs: bool
        ) -> Iterator[pa.Table]:
            template = symbols[token_ids]
            is_word = (kinds == WORD)[token_ids]
            word_cumsum = lengths_to_offsets(is_word)
            hashes = np.ones(len(token_ids) + 1, np.uint64)
            for length in range(1, max(lengths) + 1):
                hashes = (hashes[:-1] + template[length - 1 :]) * HASH_MULTIPLIER
                if length not in lengths:
                    continue
                starts = (
                    np.flatnonzero(prefilter.holds(hashes))
                    if prefilter
                    else np.arange(len(hashes))
                )
                rows = np.searchsorted(row_offsets, starts, side="right") - 1
                ends = starts + length
                is_valid = (ends <= row_offsets[rows + 1]) & (
                    word_cumsum[ends] - word_cumsum[starts] >= min_words
                )
                starts, rows = starts[is_valid], rows[is_valid]
                positions = starts[:, None] + np.arange(length)
                is_slot = ~is_word[positions]
                slots = pa.ListArray.from_arrays(
                    lengths_to_offsets(is_slot.sum(axis=1)),
                    slot_values.take(token_ids[positions[is_slot]]),
                )
                yield pa.table(
                    {
                        "row": rows,
                        "merges_runs": np.full(len(rows), merges_runs),
                        "n_tokens": np.diff(row_offsets)[rows],
                        "position": starts - row_offsets[rows],
                        "length": np.full(len(rows), length),
                        "window": hashes[starts].view(np.int64),
                        "slots": slots,
                    }
                )

        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        is_run_start = _is_run_start(kinds[codes], offsets)
        merged_windows = generate_windows(
            codes[is_run_start],
            lengths_to_offsets(is_run_start)[offsets],
            merges_runs=True,
        )
        return pa.concat_tables(
            [*generate_windows(codes, offsets, merges_runs=False), *merged_windows]
        )


def _is_run_start(kinds: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
    """Return whether each token is a word, is first in its row, or differs in kind from the previous token."""
    is_start = (kinds == WORD) | (kinds != np.roll(kinds, 1))
    is_start[row_offsets[row_offsets < len(kinds)]] = True
    return is_start
