"""Entity models: staged tables joined and deduplicated into business entities.

Each model attaches at most one row of the many side per key, so the left
row count never changes. The many side is reduced with ``row_number() == 1``
before the join; Spark runs a partial ``WindowGroupLimit`` in every map task,
so a customer holding a large share of the rows (the business account) sends
one row, not all of them, through the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import lowercase, minutes_between, unpack_json
from tidemark.operators.filters import active_contracts, limit_for_env, select_except
from tidemark.operators.joins import enrich, enrich_with_one
from tidemark.plans.staging import DEVICE_FIELDS

CUSTOMER_COLUMNS = [
    "customer_id", "full_name", "email", "phone", "status", "created_at",
    "street", "city", "zip_code", "country_code",
]
CONTRACT_COLUMNS = {
    "contract_id": "contract_id",
    "product_code": "product_code",
    "contract_start_date": "start_date",
    "monthly_fee_eur": "monthly_fee_eur",
    "contract_status": "status",
}


def customers_enriched(customers: DataFrame, contracts: DataFrame,
                       min_start_date: dt.date | str | None = None, env: str = "prod",
                       dev_limit: int = 500, per: Sequence[str] = ()) -> DataFrame:
    """One row per customer with the latest active contract by ``start_date``.

    Columns ``per`` of both inputs keep several states apart, such as dates.
    ``min_start_date`` filters contracts before the pick. In ``dev`` the
    result is capped to the ``dev_limit`` lowest customer IDs.
    """
    base = customers.select(
        *per, *CUSTOMER_COLUMNS,
        F.col("language").alias("preferred_language"),
        F.col("use_paperless").alias("paperless_billing"),
        F.col("is_marketing_enabled").alias("marketing_opt_in"),
    )
    active = active_contracts(contracts, min_start_date)
    out = enrich_with_one(base, active, ["customer_id", *per], "start_date",
                          CONTRACT_COLUMNS, latest=True, tiebreak="contract_id")
    return limit_for_env(out, env, dev_limit, ("dev",), order_by="customer_id")


def invoice_settlement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per invoice with its earliest payment; ``is_paid`` when one exists.

    Payments are never summed; invoices of unknown customers stay.
    """
    cols = {"payment_id": "payment_id", "paid_on": "paid_on", "amount_paid": "amount",
            "payment_method": "method"}
    out = enrich_with_one(invoices, payments, {"invoice_id": "invoice_ref"}, "paid_on", cols,
                          latest=False, tiebreak="payment_id")
    return out.withColumn("is_paid", F.col("payment_id").isNotNull())


def customer_activations(customers: DataFrame, activations: DataFrame) -> DataFrame:
    """One row per customer with the latest activation and its device unpacked.

    The JSON is parsed after the pick, once per customer.
    """
    cols = {"activation_id": "activation_id", "msisdn": "msisdn",
            "activated_at": "activated_at", "device_info": "device_info"}
    picked = enrich_with_one(customers.select("customer_id", "full_name"), activations,
                             "customer_id", "activated_at", cols, latest=True,
                             tiebreak="activation_id")
    out = unpack_json(picked, "device_info", DEVICE_FIELDS)
    return out.withColumn("device_os", lowercase("device_os"))


def incidents_enriched(incidents: DataFrame, customers_enriched_df: DataFrame) -> DataFrame:
    """Every incident delivery with its customer's name and statuses and resolution minutes."""
    cols = {"customer_name": "full_name", "customer_status": "status",
            "contract_status": "contract_status"}
    out = enrich(incidents, customers_enriched_df, "customer_id", cols, how="left")
    return out.withColumn("resolution_time_minutes",
                          minutes_between("reported_at", "resolved_at"))


def customer_360(customers_enriched_df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """The customer mart: every column of the enriched customer model but ``exclude``."""
    return select_except(customers_enriched_df, exclude)
