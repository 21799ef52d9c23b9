"""Column rules (lenient casts, keys, flags) as built-in Spark expressions."""

from starloom.functions.columns import (
    clamp_date_key,
    date_key,
    environment,
    event_timestamp,
    flag_is_one,
    is_staging_topic,
    lenient_bool,
    lenient_int,
    platform_key,
    price_decimal,
    purchase_status,
    registration_date_key,
    repair_latin1_text,
    spine_date_key,
    time_key,
    transaction_type,
    utc_date,
)

__all__ = [
    "clamp_date_key",
    "date_key",
    "environment",
    "event_timestamp",
    "flag_is_one",
    "is_staging_topic",
    "lenient_bool",
    "lenient_int",
    "platform_key",
    "price_decimal",
    "purchase_status",
    "registration_date_key",
    "repair_latin1_text",
    "spine_date_key",
    "time_key",
    "transaction_type",
    "utc_date",
]
