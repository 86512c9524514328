"""Staging: one projection per raw table that renames keys and fixes types.

Each function keeps every input row and adds no joins, so it compiles into
the scan's projection and filters above it still reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import (
    cents_to_units,
    float_to_decimal,
    parse_yyyymmdd,
    safe_decimal,
    unpack_json,
)

# Address and preference keys unpacked from the customer JSON columns:
# output column -> (JSON key, type).
ADDRESS_FIELDS = {
    "street": ("street", "string"),
    "city": ("city", "string"),
    "zip_code": ("zip", "string"),
    "country_code": ("country", "string"),
}
PREFERENCE_FIELDS = {
    "language": ("language", "string"),
    "use_paperless": ("paperless", "boolean"),
    "is_marketing_enabled": ("marketing_opt_in", "boolean"),
}
# Device keys unpacked from the activation JSON column.
DEVICE_FIELDS = {
    "device_make": ("make", "string"),
    "device_model": ("model", "string"),
    "device_os": ("os", "string"),
    "device_imei": ("imei", "string"),
}


def stage_customers(raw: DataFrame, *also: str) -> DataFrame:
    """Customers: ``custID`` becomes ``customer_id``; address and preferences unpacked; columns ``also`` kept."""
    base = raw.select(
        *also,
        F.col("custID").alias("customer_id"), "full_name", "email", "phone", "status",
        F.col("created_at").cast("date").alias("created_at"), "address", "preferences",
    )
    out = unpack_json(base, "address", ADDRESS_FIELDS)
    return unpack_json(out, "preferences", PREFERENCE_FIELDS)


def stage_contracts(raw: DataFrame, *also: str) -> DataFrame:
    """Contracts: ``cust_id`` becomes ``customer_id``; the text fee a ``decimal(10,2)``; columns ``also`` kept."""
    return raw.select(
        *also,
        "contract_id",
        F.col("cust_id").alias("customer_id"),
        "product_code",
        F.col("start_date").cast("date").alias("start_date"),
        F.col("end_date").cast("date").alias("end_date"),
        safe_decimal("monthly_fee").alias("monthly_fee_eur"),
        "status",
    )


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Invoices: compact date text parsed strictly (bad text fails the job); amount as decimal."""
    return raw.select(
        F.col("InvoiceID").alias("invoice_id"),
        "customer_id",
        parse_yyyymmdd("invoice_date").alias("invoice_date"),
        parse_yyyymmdd("due_date").alias("due_date"),
        safe_decimal("amount_eur").alias("amount_eur"),
        "status",
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    """Payments as delivered (duplicates stay); the float amount as ``decimal(10,2)``."""
    return raw.select(
        "payment_id", "invoice_ref",
        F.col("paid_on").cast("date").alias("paid_on"),
        float_to_decimal("amount").alias("amount"),
        "method",
    )


def stage_activations(raw: DataFrame) -> DataFrame:
    """Activations: ``cust_id`` becomes ``customer_id``; device JSON stays text.

    The JSON is unpacked only after the latest activation per customer is
    picked, so it is parsed once per customer rather than once per row.
    """
    return raw.select(
        "activation_id",
        F.col("cust_id").alias("customer_id"),
        "msisdn",
        F.col("activated_at").cast("timestamp_ntz").alias("activated_at"),
        "device_info",
    )


def stage_incidents(raw: DataFrame) -> DataFrame:
    """Incidents: every delivery kept; ``inc_id`` and ``customer_ref`` renamed."""
    return raw.select(
        F.col("inc_id").alias("incident_id"),
        F.col("customer_ref").alias("customer_id"),
        F.col("reported_at").cast("timestamp_ntz").alias("reported_at"),
        F.col("resolved_at").cast("timestamp_ntz").alias("resolved_at"),
        "type", "region", "severity",
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Product catalog, one row per version, types kept."""
    return raw.select(
        "product_code", "product_name", "category", "monthly_fee_eur", "data_gb", "voice_min",
        F.col("valid_from").cast("date").alias("valid_from"),
        F.col("valid_to").cast("date").alias("valid_to"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Shop orders: keys renamed, cent amounts as currency units."""
    return raw.select(
        F.col("id").alias("order_id"),
        F.col("customer").alias("customer_id"),
        "ordered_at",
        cents_to_units("subtotal").alias("subtotal"),
        cents_to_units("tax_paid").alias("tax_paid"),
    )


def stage_supplies(raw: DataFrame) -> DataFrame:
    """Shop supplies: key renamed, cost from cents to currency units."""
    return raw.select(
        F.col("id").alias("supply_id"), "product_id", "name",
        cents_to_units("cost").alias("cost"), "perishable",
    )
