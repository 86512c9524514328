"""Declared schemas of the raw tables, as the source systems deliver them.

Reading with a declared schema (instead of inferring it) keeps a drifting
source from silently changing a column's type, and lets Spark skip the
footer-merging pass over thousands of files.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampNTZType()
L, I, DB, B = T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    # CRM
    "crm_customers": _schema(
        ("custID", S), ("full_name", S), ("email", S), ("phone", S), ("status", S),
        ("created_at", D), ("address", S), ("preferences", S),
    ),
    "crm_contracts": _schema(
        ("contract_id", S), ("cust_id", S), ("product_code", S), ("start_date", D),
        ("end_date", D), ("monthly_fee", S), ("status", S),
    ),
    "crm_customer_changes": _schema(
        ("custID", S), ("full_name", S), ("email", S), ("phone", S), ("status", S),
        ("created_at", D), ("address", S), ("preferences", S), ("changed_at", TS),
    ),
    "crm_contract_changes": _schema(
        ("contract_id", S), ("cust_id", S), ("product_code", S), ("start_date", D),
        ("end_date", D), ("monthly_fee", S), ("status", S), ("changed_at", TS),
    ),
    # Billing
    "billing_invoices": _schema(
        ("InvoiceID", S), ("customer_id", S), ("invoice_date", S), ("due_date", S),
        ("amount_eur", S), ("status", S),
    ),
    "billing_payments": _schema(
        ("payment_id", S), ("invoice_ref", S), ("paid_on", D), ("amount", DB), ("method", S),
    ),
    # Network operations
    "network_service_activations": _schema(
        ("activation_id", S), ("cust_id", S), ("msisdn", S), ("activated_at", TS),
        ("device_info", S),
    ),
    "network_incidents": _schema(
        ("inc_id", S), ("customer_ref", S), ("reported_at", TS), ("resolved_at", TS),
        ("type", S), ("region", S), ("severity", S),
    ),
    # Product catalog
    "catalog_products": _schema(
        ("product_code", S), ("product_name", S), ("category", S), ("monthly_fee_eur", DB),
        ("data_gb", I), ("voice_min", I), ("valid_from", D), ("valid_to", D),
    ),
    # Web shop
    "shop_orders": _schema(
        ("id", L), ("customer", L), ("ordered_at", TS), ("subtotal", L), ("tax_paid", L),
        ("order_status", S),
    ),
    "shop_order_items": _schema(("id", S), ("order_id", L), ("product_id", L)),
    "shop_products": _schema(("id", L), ("name", S), ("price", L), ("type", S)),
    "shop_supplies": _schema(
        ("id", S), ("product_id", L), ("name", S), ("cost", L), ("perishable", B),
    ),
    "shop_payments": _schema(
        ("id", L), ("order_id", L), ("payment_method", S), ("amount", L),
    ),
}

# Logical source groups: (group, table) -> stored table name.
SOURCES: dict[tuple[str, str], str] = {
    ("crm", "customers"): "crm_customers",
    ("crm", "contracts"): "crm_contracts",
    ("billing", "invoices"): "billing_invoices",
    ("billing", "payments"): "billing_payments",
    ("network", "service_activations"): "network_service_activations",
    ("network", "incidents"): "network_incidents",
    ("catalog", "products"): "catalog_products",
}
