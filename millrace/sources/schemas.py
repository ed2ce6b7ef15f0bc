"""Schemas and accepted business values for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_STRING = StringType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()
_AMOUNT = DecimalType(18, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the five raw tables. The first column of each is its ID.
RAW_SCHEMAS = {
    "raw_accounts": _schema(
        account_id=_ID,
        account_name=_STRING,
        industry=_STRING,
        country=_STRING,
        signup_date=_DATE,
        referral_source=_STRING,
        plan_tier=_STRING,
        seats=_INT,
        is_trial=_BOOLEAN,
        churn_flag=_BOOLEAN,
    ),
    "raw_subscriptions": _schema(
        subscription_id=_ID,
        account_id=_ID,
        start_date=_DATE,
        end_date=_DATE,
        plan_tier=_STRING,
        seats=_INT,
        mrr_amount=_AMOUNT,
        arr_amount=_AMOUNT,
        is_trial=_BOOLEAN,
        upgrade_flag=_BOOLEAN,
        downgrade_flag=_BOOLEAN,
        churn_flag=_BOOLEAN,
        billing_frequency=_STRING,
        auto_renew_flag=_BOOLEAN,
    ),
    "raw_feature_usage": _schema(
        usage_id=_ID,
        subscription_id=_ID,
        usage_date=_DATE,
        feature_name=_STRING,
        usage_count=_INT,
        usage_duration_secs=_INT,
        error_count=_INT,
        is_beta_feature=_BOOLEAN,
    ),
    "raw_support_tickets": _schema(
        ticket_id=_ID,
        account_id=_ID,
        submitted_at=_TIMESTAMP,
        closed_at=_TIMESTAMP,
        resolution_time_hours=_INT,
        priority=_STRING,
        first_response_time_minutes=_INT,
        satisfaction_score=_INT,
        escalation_flag=_BOOLEAN,
    ),
    "raw_churn_events": _schema(
        churn_event_id=_ID,
        account_id=_ID,
        churn_date=_DATE,
        reason_code=_STRING,
        refund_amount_usd=_AMOUNT,
        preceding_upgrade_flag=_BOOLEAN,
        preceding_downgrade_flag=_BOOLEAN,
        is_reactivation=_BOOLEAN,
        feedback_text=_STRING,
    ),
}

SUBSCRIPTION_COLUMNS = RAW_SCHEMAS["raw_subscriptions"].names

# The raw tables, plus the billing connector's CDC feed and the CSV extracts (one row per line of text).
INPUT_SCHEMAS = {
    **RAW_SCHEMAS,
    "subscription_updates": StructType(
        _schema(
            change_id=_ID,
            change_type=_STRING,
            changed_at=_TIMESTAMP,
            synced_at=_TIMESTAMP,
        ).fields
        + RAW_SCHEMAS["raw_subscriptions"].fields
    ),
    "extract_lines": _schema(
        line_id=_ID,
        file_id=_ID,
        file_name=_STRING,
        line_no=_INT,
        landed_at=_TIMESTAMP,
        line_text=_STRING,
    ),
}

# Composite key for usage events, since the source reuses the same usage_id for different events.
USAGE_EVENT_KEY = (
    "usage_id",
    "subscription_id",
    "usage_date",
    "feature_name",
    "usage_count",
)

# Accepted values for the categorical columns.
PLAN_TIERS = ("Basic", "Pro", "Enterprise")
BILLING_FREQUENCIES = ("monthly", "annual")
TICKET_PRIORITIES = ("low", "medium", "high", "urgent")
CHURN_REASONS = ("pricing", "support", "budget", "features", "competitor")


def extract_name(table: str) -> str:
    """Return the source CSV file name for a raw table, e.g. `accounts.csv` for `raw_accounts`."""
    return f"{table.removeprefix('raw_')}.csv"


def source_typed_columns(table: str) -> list[str]:
    """Return the ID and non-monetary measure columns, for which the models accept any source data type."""
    return [
        column.name for column in RAW_SCHEMAS[table] if column.dataType in (_ID, _INT)
    ]
