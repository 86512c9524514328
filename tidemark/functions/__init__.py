"""Scalar rules as Column expressions."""

from tidemark.functions.scalars import (
    CARD_PAYMENT_METHODS,
    SUCCESSFUL_ORDER_STATUSES,
    cents_to_units,
    float_to_decimal,
    is_card_payment,
    is_present,
    is_successful_order,
    is_value_in,
    json_text,
    lowercase,
    minutes_between,
    parse_date,
    parse_yyyymmdd,
    period_start,
    register_sql_functions,
    safe_decimal,
    sql_function,
    strict_boolean,
    strict_cast,
    to_local_time,
    unpack_json,
)

__all__ = [
    "CARD_PAYMENT_METHODS", "SUCCESSFUL_ORDER_STATUSES", "cents_to_units", "float_to_decimal",
    "is_card_payment", "is_present", "is_successful_order", "is_value_in", "json_text",
    "lowercase", "minutes_between", "parse_date", "parse_yyyymmdd", "period_start",
    "register_sql_functions", "safe_decimal", "sql_function", "strict_boolean", "strict_cast",
    "to_local_time", "unpack_json",
]
