"""Explicit schemas for the raw tables. Dates are ingested as strings and are not parsed until staging."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from revtide.functions.money import AMOUNT_TYPE

_STRING = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()


def to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string, so that more column definitions can be appended."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


def _make_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


USERS = StructType(
    _make_fields(
        user_id=_STRING,
        first_name=_STRING,
        last_name=_STRING,
        email=_STRING,
        country=_STRING,
        signup_date=_STRING,
    )
)
SUBSCRIPTIONS = StructType(
    _make_fields(
        subscription_id=_STRING,
        customer_id=_STRING,
        plan_name=_STRING,
        number_of_licenses=IntegerType(),
        start_date=_STRING,
        end_date=_STRING,
    )
)
ORDERS = StructType(
    _make_fields(
        order_id=_STRING,
        subscription_id=_STRING,
        order_date=_STRING,
        gross_amount=AMOUNT_TYPE,
        checkout_metadata=_STRING,
    )
)
BILLING_ORDERS = StructType(ORDERS.fields + _make_fields(loaded_at=_TIMESTAMP_NTZ))
SUBSCRIPTION_CHANGES = StructType(
    _make_fields(change_id=LongType(), changed_at=_TIMESTAMP_NTZ, change_type=_STRING)
    + SUBSCRIPTIONS.fields
)
ORDER_FILES = StructType(
    _make_fields(file_name=_STRING, received_at=_TIMESTAMP_NTZ, csv_text=_STRING)
)

TABLES = {
    "users": USERS,
    "subscriptions": SUBSCRIPTIONS,
    "billing_orders": BILLING_ORDERS,
    "subscription_changes": SUBSCRIPTION_CHANGES,
    "order_files": ORDER_FILES,
}
