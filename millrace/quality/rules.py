"""Define data tests and find the rows that violate them.

A rule can be used on its own, as in `unique("account_id").violations(accounts)`; it passes if the result is empty.
A `Suite` evaluates all rules of a table together.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from millrace.functions.text import sql_literal
from millrace.operators.frames import stack, empty_like
from millrace.operators.narrowing import (
    KEY_HASH,
    bloom_prefilter,
    find_duplicate_hashes,
    with_key_hash,
)
from millrace.operators.skew import find_orphan_rows

ERROR, WARN = "error", "warn"

# Maximum absolute difference at which two monetary amounts are considered equal.
TOLERANCE = Decimal("0.01")

ReadTable = Callable[[str], DataFrame]


@dataclass(frozen=True, kw_only=True)
class Rule(ABC):
    """Base class for data tests. Only failures with severity `error` block a build."""

    test_name: str
    column_name: str
    severity: str = ERROR
    counts_distinct_values: bool = False

    @abstractmethod
    def violations(
        self, df: DataFrame, read_parent: ReadTable | None = None
    ) -> DataFrame:
        """Return the rule's violations in `df`. `read_parent` loads parent tables by name for foreign key checks."""


@dataclass(frozen=True, kw_only=True)
class RowRule(Rule):
    """Fails for rows matching the SQL predicate `is_broken`, which may use window functions."""

    is_broken: str

    def violations(
        self, df: DataFrame, read_parent: ReadTable | None = None
    ) -> DataFrame:
        return (
            df.withColumn("_is_broken", expr(self.is_broken))
            .filter("_is_broken")
            .drop("_is_broken")
        )


@dataclass(frozen=True, kw_only=True)
class ForeignKeyRule(Rule):
    """Fails for rows whose non-null foreign key has no match in the column of the same name in `parent`."""

    parent: str

    def violations(
        self, df: DataFrame, read_parent: ReadTable | None = None
    ) -> DataFrame:
        return find_orphan_rows(df, read_parent(self.parent), self.column_name)


@dataclass(frozen=True, kw_only=True)
class UniqueKeyRule(Rule):
    """Reports one violation per duplicate `key`, with its `row_count`.

    For composite keys, the first pass shuffles only a hash. Key columns are then compared for duplicate hashes.
    """

    key: tuple[str, ...]

    def violations(
        self, df: DataFrame, read_parent: ReadTable | None = None
    ) -> DataFrame:
        if len(self.key) == 1:
            candidates = df.dropna(subset=self.key)
        else:
            hashed = with_key_hash(df, self.key)
            candidates = bloom_prefilter(
                hashed, find_duplicate_hashes(hashed), [KEY_HASH]
            )
        return (
            candidates.groupBy(*self.key)
            .agg(count("*").alias("row_count"))
            .filter("row_count > 1")
        )


class MonthlyUniqueKeyRule(UniqueKeyRule):
    """Checks that an (owner, month) key is unique without shuffling every row.

    Each owner's months are aggregated into a bitmask, allowing partial aggregation before the shuffle. If the bit
    count equals the row count, there are no duplicates. Full keys are compared only if the counts differ for an owner.
    """

    def fold_months(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per owner and 64-month bucket, with the `is_proved` uniqueness flag and any `aggregates`."""
        owner, month = self.key
        month_index = f"(year({month}) * 12 + month({month}))"
        is_unique = expr(
            f"count(*) <=> bit_count(bit_or(shiftleft(1L, {month_index} % 64))) AS is_proved"
        )
        return df.groupBy(owner, expr(f"{month_index} DIV 64")).agg(
            is_unique, *aggregates
        )

    def violations(
        self, df: DataFrame, read_parent: ReadTable | None = None
    ) -> DataFrame:
        is_unique = self.fold_months(df).filter("NOT is_proved").isEmpty()
        return super().violations(empty_like(df) if is_unique else df)


def not_null(column: str) -> Rule:
    """Require a non-null value in every row."""
    return RowRule(
        test_name="not_null", column_name=column, is_broken=f"{column} IS NULL"
    )


def unique(
    column: str, severity: str = ERROR, standing_for: Sequence[str] = ()
) -> Rule:
    """Require unique values; nulls pass. A surrogate key is checked via its natural key columns, `standing_for`."""
    return UniqueKeyRule(
        test_name="unique",
        column_name=column,
        severity=severity,
        key=tuple(standing_for) or (column,),
    )


def unique_combination(*columns: str) -> Rule:
    """Require a unique combination of values; nulls compare as equal."""
    return UniqueKeyRule(
        test_name="unique_combination", column_name=",".join(columns), key=columns
    )


def one_row_per_month(owner: str, month: str) -> Rule:
    """Require a unique (owner, month) key, like `unique_combination` but much cheaper when the test passes."""
    return MonthlyUniqueKeyRule(
        test_name="unique_combination",
        column_name=f"{owner},{month}",
        key=(owner, month),
    )


def accepted_values(column: str, values: Sequence[str]) -> Rule:
    """Require an exact match with one of `values`; nulls pass. Each distinct invalid value counts as one failure."""
    predicate = f"{column} NOT IN ({', '.join(map(sql_literal, values))})"
    return RowRule(
        test_name="accepted_values",
        column_name=column,
        is_broken=predicate,
        counts_distinct_values=True,
    )


def accepted_range(column: str, minimum: float, maximum: float | None = None) -> Rule:
    """Require values within the inclusive bounds; nulls pass."""
    predicate = f"{column} < {minimum}" + (
        "" if maximum is None else f" OR {column} > {maximum}"
    )
    return RowRule(test_name="accepted_range", column_name=column, is_broken=predicate)


def relationship(column: str, parent: str) -> Rule:
    """Require every value to exist in the `parent` table; nulls pass."""
    return ForeignKeyRule(test_name="relationships", column_name=column, parent=parent)


def approx_equals(test_name: str, column: str, expected: str) -> Rule:
    """Require the column to equal the SQL expression `expected` within `TOLERANCE`; nulls pass."""
    return RowRule(
        test_name=test_name,
        column_name=column,
        is_broken=f"abs({column} - ({expected})) > {TOLERANCE}",
    )


@dataclass(frozen=True)
class Suite:
    """The rules for one table or model, with the key columns that identify its rows."""

    model: str
    key: Sequence[str]
    rules: Sequence[Rule]

    def describe(self, rule: Rule) -> dict[str, str]:
        """Return the metadata that identifies a test in reports."""
        return {
            "model": self.model,
            "column_name": rule.column_name,
            "test_name": rule.test_name,
            "severity": rule.severity,
        }

    def offences(
        self, df: DataFrame, read_parent: ReadTable | None = None
    ) -> DataFrame:
        """Return all violations in one schema: test metadata, `record_key` and `record` as JSON, and `row_count`."""
        row_rules = [rule for rule in self.rules if isinstance(rule, RowRule)]
        failures = [self._in_one_scan(df, row_rules)] if row_rules else []
        for rule in self.rules:
            if rule in row_rules:
                continue
            is_key_rule = isinstance(rule, UniqueKeyRule)
            failure_cols = (
                _failure_columns(rule.key, rule.key, "row_count")
                if is_key_rule
                else _failure_columns(self.key, df.columns)
            )
            failures.append(
                rule.violations(df, read_parent).select(
                    *self._label(rule), *failure_cols
                )
            )
        return stack(failures)

    def _in_one_scan(self, df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
        flags = {f"_breaks_{index}": rule for index, rule in enumerate(rules)}
        flagged = df.selectExpr(
            "*", *(f"{rule.is_broken} AS {flag}" for flag, rule in flags.items())
        )
        labels = [
            when(col(flag), struct(*self._label(rule))) for flag, rule in flags.items()
        ]
        invalid = flagged.filter(" OR ".join(flags))
        return invalid.select(
            inline(array_compact(array(*labels))),
            *_failure_columns(self.key, df.columns),
        )

    def _label(self, rule: Rule) -> list[Column]:
        metadata = [
            expr(f"{sql_literal(value)} AS {name}")
            for name, value in self.describe(rule).items()
        ]
        return [
            *metadata,
            expr(
                f"string({rule.column_name if rule.counts_distinct_values else 'NULL'}) AS value"
            ),
        ]


class MonthlySuite(Suite):
    """A suite for a table at (owner, month) grain. The first rule must be `one_row_per_month`.

    A single scan aggregates by owner to find rules that may fail, and the table is rescanned only for those rules.
    Foreign key rules must be on the owner column, and row rules must not use window functions.
    """

    def offences(
        self, df: DataFrame, read_parent: ReadTable | None = None
    ) -> DataFrame:
        key_rule, *other_rules = self.rules
        flags = {rule: f"_doubts_{index}" for index, rule in enumerate(self.rules)}
        aggs = [
            expr(f"bool_or({rule.is_broken}) AS {flags[rule]}")
            for rule in other_rules
            if isinstance(rule, RowRule)
        ]
        owner_flags = key_rule.fold_months(df, *aggs).withColumn(
            flags[key_rule], ~col("is_proved")
        )
        for rule in other_rules:
            if isinstance(rule, ForeignKeyRule):
                parent_keys = read_parent(rule.parent).select(
                    rule.column_name, lit(False).alias(flags[rule])
                )
                owner_flags = owner_flags.join(
                    parent_keys, rule.column_name, "left"
                ).fillna(True, flags[rule])
        flag_values = owner_flags.agg(*map(bool_or, flags.values())).first()
        if rules_to_check := [
            rule for rule, may_fail in zip(flags, flag_values) if may_fail
        ]:
            return Suite(self.model, self.key, rules_to_check).offences(df, read_parent)
        return empty_like(df).select(
            *self._label(key_rule), *_failure_columns(self.key, df.columns)
        )


def _failure_columns(
    key: Sequence[str], columns: Sequence[str], row_count: str = "1L"
) -> list[Column]:
    return [
        expr(f"to_json(struct({', '.join(key)})) AS record_key"),
        expr(f"to_json(struct({', '.join(columns)})) AS record"),
        expr(f"{row_count} AS row_count"),
    ]
