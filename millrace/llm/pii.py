"""PII detection and redaction using only built-in Spark functions, with no shuffle.

For each PII type, a regex finds candidate spans, a validator such as a checksum confirms them, and context words
raise or lower their score. A span that fails validation is dropped, and its recognizer does not retry any substring.
Numbers adjacent to other numbers, such as a card followed by its expiry date, are handled by stricter recognizers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    get,
    greatest,
    left,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zeroifnull,
)

from millrace.llm.columns import evaluate_once, find_matches, prefix_scan, text_or_empty
from millrace.llm.frames import read_corpus_table

MIN_SCORE = 0.4

_CONTEXT_CHARS = 40
_CONTEXT_BOOST = 0.35
_CONTEXT_PENALTY = 0.2

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
_UTF32_BYTES = 4
_UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    `clue` is a cheap prefilter regex that skips most texts. Every match of `pattern` must contain a match of it.
    `supporting` and `opposing` are context words or regexes that raise or lower the `score` of a nearby valid match.
    The last word of `kind` is used as the redaction tag.
    """

    kind: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting: tuple[str, ...]
    opposing: tuple[str, ...] = (
        "order",
        "invoice",
        "serial",
        "sku",
        "isbn",
        "tracking",
    )

    def spans(self, text: Column, min_score: float) -> Column:
        """Return the valid matches that score at least `min_score`, ordered by start offset."""

        def score_match(match: Column) -> Column:
            context = concat_ws(" ", match["before"], match["after"])
            adjustment = _CONTEXT_BOOST * _contains_phrase(
                context, self.supporting
            ) - _CONTEXT_PENALTY * _contains_phrase(context, self.opposing)
            return struct(
                lit(self.kind),
                match["start"],
                match["end"],
                F.round(self.score + adjustment, 2),
            )

        valid_matches = F.filter(
            find_matches(text, self.pattern, _CONTEXT_CHARS),
            lambda match: self.is_valid(match["value"]),
        )
        accepted_spans = F.filter(
            transform(valid_matches, score_match).cast(_SPANS_TYPE),
            lambda span: span["score"] >= min_score,
        )
        return coalesce(
            when(text.rlike(self.clue), accepted_spans), array().cast(_SPANS_TYPE)
        )


def _contains_phrase(context: Column, phrases: Sequence[str]) -> Column:
    return (
        context.rlike(rf"(?iU)\b(?:{'|'.join(phrases)})\b").cast("int")
        if phrases
        else lit(0)
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check that `value` has 13 to 19 digits and passes the Luhn checksum."""

    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    return when(
        F.length(_extract_digits(value)).between(13, 19), passes_luhn
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Check that `value` has 15 to 34 characters and passes the IBAN mod-97 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    normalized = translate(value, " -", "")
    rotated = split(concat(substr(normalized, lit(5)), left(normalized, lit(4))), "")
    return F.length(normalized).between(15, 34) & (
        aggregate(rotated, lit(0), update_remainder) == 1
    )


def _is_ipv4(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_ipv6(value: Column) -> Column:
    num_groups, num_double_colons = (
        regexp_count(value, lit(pattern)) for pattern in ("[^:]+", ":(?=:)")
    )
    return when(num_double_colons == 0, num_groups == 8).otherwise(
        (num_double_colons == 1) & num_groups.between(3, 7)
    )


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_NETWORK_WORDS = ("ip", "address", "host", "server", "client", "login")
_CARD_WORDS = (
    "cards?",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_EXPIRY_DATE = "(?:0[1-9]|1[0-2])/(?:20)?[0-9]{2}"

# Digits, plus the letters and diacritics of Latin, Greek and Cyrillic, scripts that delimit words with spaces.
_ALPHANUMERIC = r"A-Za-z0-9\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u052F\u1E00-\u1EFF"

# Country codes in the IBAN registry (ISO 13616), keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Build the IBAN regex. Registered countries have a fixed length; for others it is inferred from the grouping."""

    def pattern_for_length(length: int, countries: str) -> str:
        num_groups, remainder = divmod(length - 4, 4)
        grouped = rf"(?:[\x20-][A-Z0-9]{{4}}){{{num_groups}}}" + (
            rf"[\x20-][A-Z0-9]{{{remainder}}}" if remainder else ""
        )
        return rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:[A-Z0-9]{{{length - 4}}}|{grouped})"

    registered = "|".join(
        pattern_for_length(length, countries)
        for length, countries in _IBAN_COUNTRIES.items()
    )
    fallback = r"[A-Z0-9]{11,30}|\x20[A-Z0-9]{4}(?:\x20(?![A-Z]{4})[A-Z0-9]{4}){1,6}(?:\x20[0-9]{1,3})?"
    return rf"(?=..[0-9])\b(?:(?i:{registered})|[A-Z]{{2}}[0-9]{{2}}(?:{fallback}))\b"


def _card_network_pattern(separator: str) -> str:
    """Build a regex for the major card networks' numbers, with `separator` between the printed digit groups."""
    groups_16_digit = (
        "(?:2[2-7]|35|4[0-9]|5[1-5]|6[0245])[0-9]{2}",
        "[0-9]{4}",
        "[0-9]{4}",
        "[0-9]{4}",
    )
    groups_15_digit = "3[47][0-9]{2}", "[0-9]{6}", "[0-9]{5}"
    return rf"(?<![0-9])(?<![0-9]\.)(?:{separator.join(groups_16_digit)}|{separator.join(groups_15_digit)})(?![0-9])"


def _adjacent_number_pattern(pattern: str) -> str:
    return rf"(?<=[0-9][\x20-]){pattern}|{pattern}(?=[\x20-][0-9])"


# The possessive quantifiers and lookbehinds do not change what matches. They prevent quadratic time and deep
# recursion on long character runs.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    clue="@",
    is_valid=lambda value: lit(True),
    score=0.65,
    supporting=("email", "mail", "mailto", "contact", "write", "courriel", "correo"),
    opposing=("ssh", "scp", "git"),
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    clue=r"\.[0-9]",
    is_valid=_is_ipv4,
    score=0.6,
    supporting=_NETWORK_WORDS,
    opposing=("version", "release", "build", "section", "firmware"),
)
CARD = Recognizer(
    "card", r"[0-9](?:[\x20-]?[0-9]){12,}+", "[0-9]", is_card_number, 0.6, _CARD_WORDS
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    r"\+[0-9]",
    _is_phone_number,
    0.6,
    _PHONE_WORDS,
)
IBAN = Recognizer(
    "iban",
    _iban_pattern(),
    clue="[0-9](?<=[A-Za-z].)",
    is_valid=is_iban,
    score=0.65,
    supporting=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
)
IPV6 = Recognizer(
    "ipv6",
    r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}+(?!:?\w)",
    clue=r":\p{XDigit}",
    is_valid=_is_ipv6,
    score=0.5,
    supporting=_NETWORK_WORDS,
    opposing=("mac", "fingerprint"),
)
INTERNATIONAL_EMAIL = replace(
    EMAIL,
    kind="international_email",
    pattern=rf"(?<![{_ALPHANUMERIC}._%+-])[{_ALPHANUMERIC}._%+-]++@[{_ALPHANUMERIC}-]++(?:\.[{_ALPHANUMERIC}-]++)++",
    is_valid=lambda value: octet_length(value) > F.length(value),
)
LISTED_CARD = replace(
    CARD,
    kind="listed_card",
    pattern=_adjacent_number_pattern(_card_network_pattern("")),
    clue="[0-9]{15}",
)

# These recognizers are prone to false positives, so they need a supporting context word to reach `MIN_SCORE`.
GROUPED_CARD = Recognizer(
    "grouped_card",
    "|".join(
        [
            _adjacent_number_pattern(_card_network_pattern(r"[\x20-]")),
            _card_network_pattern(r"[.\u00A0\u2009\u2013]"),
        ]
    ),
    clue="[0-9]{4}[^0-9][0-9]{4}",
    is_valid=is_card_number,
    score=0.3,
    supporting=(*_CARD_WORDS, _EXPIRY_DATE),
)
LISTED_PHONE = replace(
    PHONE,
    kind="listed_phone",
    pattern=r"\+(?=(?:[\x20().-]*+[0-9]){16})[0-9](?:[\x20().-]*+[0-9]){8,14}(?=\x20)",
    score=0.3,
)
SSN = Recognizer(
    "ssn",
    r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "-[0-9]",
    _is_issued_ssn,
    0.3,
    ("ssn", "social security"),
)
NATIONAL_PHONE = Recognizer(
    "national_phone",
    r"(?<![\w+().-])(?<![0-9)]\x20)\(?[0-9][\x20().0-9-]{7,}[0-9]",
    clue="[0-9]",
    is_valid=_is_phone_number,
    score=0.2,
    supporting=_PHONE_WORDS,
)

# Valid spans from these recognizers score at least `MIN_SCORE` regardless of context.
BASE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
_VARIANT_RECOGNIZERS = (
    NATIONAL_PHONE,
    LISTED_PHONE,
    LISTED_CARD,
    GROUPED_CARD,
    INTERNATIONAL_EMAIL,
)
RECOGNIZERS = (*BASE_RECOGNIZERS, IBAN, IPV6, SSN, *_VARIANT_RECOGNIZERS)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans in `text`, ordered by recognizer and then by start offset.

    Each span has a `kind`, `start`, exclusive `end` and `score`. Offsets are in code points.
    """
    return concat(*(recognizer.spans(text, min_score) for recognizer in recognizers))


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its tag, such as `<EMAIL>`. Overlapping spans merge under the first tag."""

    def redact(
        sorted_spans: Column, running_max_ends: Column, utf32_text: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # UTF-32 is fixed-width, so indexing is O(1). UTF-8 would need a scan from the start for every slice.
            slice_bytes = substring(
                utf32_text, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES
            )
            return decode(concat(lit(_UTF32_BOM), slice_bytes), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(running_max_ends, index - 1))
            tag = format_string("<%s>", upper(substring_index(span["kind"], "_", -1)))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(element_at(running_max_ends, -1), F.length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def redact_if_needed(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(sorted_spans["end"], greatest).alias("reach")
        utf32_text = encode(text, "UTF-32").alias("wide")
        redacted = evaluate_once(
            struct(running_max_ends, utf32_text),
            lambda inputs: redact(sorted_spans, inputs["reach"], inputs["wide"]),
        )
        return when(size(sorted_spans) > 0, redacted).otherwise(text)

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return evaluate_once(sort_array(sortable_spans), redact_if_needed)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's `doc_id` and its `spans` from `detect_pii_spans`. Spans of different kinds may overlap.

    Null or empty text has no spans, and runtime is linear in text length. Rows are scanned independently, including
    duplicates and rows with a null id. Empty input returns an empty DataFrame.
    """
    return docs.select(
        "doc_id",
        detect_pii_spans(text_or_empty(), recognizers, min_score).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact the spans `find_personal_data` detects in `text`, keeping all rows and columns. Null text stays null."""
    return docs.withColumn(
        "text",
        replace_spans(
            col("text"), detect_pii_spans(col("text"), recognizers, min_score)
        ),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the email addresses, IP addresses, cards and phone numbers in each document, and list all its spans."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
