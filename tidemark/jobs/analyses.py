"""Analyses, filters, checks and marts over the staged tables, as runnable jobs.

Each job takes ``(spark, raw_dir)`` and returns a lazy DataFrame; the caller
decides whether to show, count or write it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.scalars import (
    is_card_payment,
    is_successful_order,
    is_value_in,
    parse_date,
    to_local_time,
)
from tidemark.jobs.common import REPORT_AS_OF, YEAR_END_AS_OF, staged
from tidemark.operators import aggregates, checks, filters, relations
from tidemark.operators.dedup import distinct_rows, flag_duplicates
from tidemark.operators.joins import match_rows
from tidemark.plans import entities, marts, monitoring
from tidemark.sources.readers import read_raw
from tidemark.sources.sinks import write_view

# Regions reported as columns in the monthly incident overview.
REPORTED_REGIONS = ("central", "north", "east", "south", "west", "islands")
# Regions the network team treats as core.
CORE_REGIONS = ("central", "north")
# Order statuses summed separately per shop customer.
ORDER_AMOUNT_STATUSES = ("paid", "refunded", "cancelled")
# Defaults for preferences left empty by the CRM.
PREFERENCE_DEFAULTS = {"language": "nl", "use_paperless": False, "is_marketing_enabled": False}
# Payment methods reported as columns, in lower case.
PAYMENT_METHODS = ("bank_transfer", "card", "credit_card", "direct_debit", "gift_card", "ideal")
CONTRACT_FLOOR = "2024-01-01"


# ----------------------------------------------------------------- staging

def stage_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged CRM customers with address and preferences unpacked; published as a view."""
    return write_view(staged(spark, raw_dir, "customers"), "stg__crm_customers")


def stage_contracts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged contracts with the text fee as a decimal; published as a view."""
    return write_view(staged(spark, raw_dir, "contracts"), "stg__crm_contracts")


def stage_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged invoices; invalid date text fails the job. Published as a view."""
    return write_view(staged(spark, raw_dir, "invoices"), "stg__billing_invoices")


def stage_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged payments, every delivered row kept; published as a view."""
    return write_view(staged(spark, raw_dir, "payments"), "stg__billing_payments")


def stage_activations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged service activations, device JSON kept as text."""
    return staged(spark, raw_dir, "activations")


def stage_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged incidents, every delivery kept."""
    return staged(spark, raw_dir, "incidents")


def stage_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged product catalog, one row per version."""
    return staged(spark, raw_dir, "products")


def stage_shop_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged web-shop orders with amounts in currency units."""
    return staged(spark, raw_dir, "shop_orders")


def stage_shop_supplies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged web-shop supplies with cost in currency units."""
    return staged(spark, raw_dir, "shop_supplies")


# ------------------------------------------------------------------ checks

def check_positive_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments with a zero or negative amount."""
    return checks.check_positive(staged(spark, raw_dir, "payments"), "amount")


def check_blank_emails(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers whose e-mail is present but blank."""
    customers = staged(spark, raw_dir, "customers").select("customer_id", "email")
    return checks.check_not_empty_string(customers, "email")


def check_imei_present(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row when no customer's latest activation carries an IMEI."""
    acts = entities.customer_activations(staged(spark, raw_dir, "customers"),
                                         staged(spark, raw_dir, "activations"))
    return checks.check_at_least_one(acts, "device_imei")


# One-off check: payments dated before the invoice they pay was issued.
PAYMENT_BEFORE_INVOICE_SQL = """
SELECT p.payment_id, p.invoice_ref, p.paid_on, i.invoice_date
FROM {payments} p
JOIN {invoices} i ON i.invoice_id = p.invoice_ref
WHERE p.paid_on < i.invoice_date
"""


def check_payment_before_invoice(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments dated before their invoice's date (a one-off SQL check)."""
    return checks.check_query(spark, PAYMENT_BEFORE_INVOICE_SQL,
                              payments=staged(spark, raw_dir, "payments"),
                              invoices=staged(spark, raw_dir, "invoices"))


def check_customer_status_combination(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(customer, status) pairs held by more than one contract."""
    return checks.check_unique_combination(staged(spark, raw_dir, "contracts"), ["customer_id", "status"])


# ------------------------------------------------------- filters and flags

def current_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current row per incident."""
    return marts.current_incidents(staged(spark, raw_dir, "incidents"))


def dedupe_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per payment ID; re-delivered copies removed."""
    return distinct_rows(staged(spark, raw_dir, "payments"), "payment_id")


def active_contracts_since(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active contracts starting on or after 2024-01-01."""
    return filters.active_contracts(staged(spark, raw_dir, "contracts"), CONTRACT_FLOOR)


def uncredited_invoices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Invoices without the credited ones."""
    return filters.filter_invoices(staged(spark, raw_dir, "invoices"), include_credited=False)


def flag_core_regions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each incident delivery flagged when its region is a core region."""
    inc = staged(spark, raw_dir, "incidents")
    return inc.select("incident_id", "region",
                      is_value_in("region", CORE_REGIONS, default=False).alias("is_core_region"))


def successful_shop_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each shop order with whether its status counts as successful."""
    orders = read_raw(spark, raw_dir, "shop_orders")
    return orders.select(F.col("id").alias("order_id"), "order_status",
                         is_successful_order("order_status").alias("is_successful_order"))


def card_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each shop payment with whether it was paid by credit card."""
    pays = read_raw(spark, raw_dir, "shop_payments")
    return pays.select(F.col("id").alias("payment_id"), "order_id", "payment_method",
                       is_card_payment("payment_method").alias("is_card_payment"))


def recent_incidents_dev(spark: SparkSession, raw_dir: str, env: str = "dev") -> DataFrame:
    """Incidents cut to the development window (7 days before the report date)."""
    return filters.filter_recent(staged(spark, raw_dir, "incidents"), "reported_at", env,
                                 dev_days=7, test_days=30, as_of=REPORT_AS_OF)


def recent_incidents_checked_env(spark: SparkSession, raw_dir: str,
                                 environ: dict | None = None) -> DataFrame:
    """Incidents cut to the window of the environment named by ``DEPLOY_ENV``.

    ``ci`` is allowed and gets a one-day window; the variable and the day
    counts are validated before any data is read.
    """
    env = environ if environ is not None else os.environ
    return filters.filter_recent_checked(
        lambda: staged(spark, raw_dir, "incidents"), "reported_at", "DEPLOY_ENV", dev_days=7,
        test_days=30, ci_days=1, allowed=("dev", "test", "prod", "ci"), as_of=REPORT_AS_OF,
        environ=env)


def preferences_with_defaults(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer preferences with defaults where the CRM left them empty."""
    prefs = staged(spark, raw_dir, "customers").select(
        "customer_id", "language", "use_paperless", "is_marketing_enabled")
    return filters.fill_defaults(prefs, PREFERENCE_DEFAULTS)


def dev_capped_customers(spark: SparkSession, raw_dir: str, env: str = "dev") -> DataFrame:
    """The enriched customer model as a development build: the 500 lowest customer IDs."""
    return entities.customers_enriched(staged(spark, raw_dir, "customers"),
                                       staged(spark, raw_dir, "contracts"), env=env, dev_limit=500)


def sample_invoices_hash(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeatable 10% invoice sample by MD5 bucket of the invoice ID."""
    return filters.sample_rows(staged(spark, raw_dir, "invoices"), 10, method="hash", key="invoice_id")


def sample_invoices_random(spark: SparkSession, raw_dir: str, seed: int = 42) -> DataFrame:
    """Random sample of about 10% of invoices."""
    return filters.sample_rows(staged(spark, raw_dir, "invoices"), 10, method="random", seed=seed)


# -------------------------------------------------------------------- marts

def churn_candidates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Suspended customers with an open incident."""
    c360 = entities.customers_enriched(staged(spark, raw_dir, "customers"),
                                       staged(spark, raw_dir, "contracts"))
    return marts.churn_candidates(c360, staged(spark, raw_dir, "incidents"))


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Money received per customer on their invoices."""
    return marts.customer_lifetime_value(staged(spark, raw_dir, "customers"),
                                         staged(spark, raw_dir, "invoices"),
                                         staged(spark, raw_dir, "payments"))


def recent_incident_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incidents per customer in the 90 days before the report date."""
    return marts.recent_incident_counts(staged(spark, raw_dir, "customers"),
                                        staged(spark, raw_dir, "incidents"), REPORT_AS_OF, 90)


def _settlement(spark: SparkSession, raw_dir: str) -> DataFrame:
    return entities.invoice_settlement(staged(spark, raw_dir, "invoices"),
                                       staged(spark, raw_dir, "payments"))


def payment_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers with two or more late uncredited invoices flagged at risk."""
    return marts.payment_risk(_settlement(spark, raw_dir), "2025-01-01", min_late=2)


def product_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units sold and revenue per shop product."""
    return marts.product_revenue(read_raw(spark, raw_dir, "shop_order_items"),
                                 read_raw(spark, raw_dir, "shop_products"))


def contract_tenure(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each contract with whether it is active and its running days."""
    return marts.contract_tenure(staged(spark, raw_dir, "contracts"), "2025-01-01")


def customer_360_extended(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contract, lifetime value, recent incidents, payment risk and last activation per customer."""
    customers = staged(spark, raw_dir, "customers")
    c360 = entities.customers_enriched(customers, staged(spark, raw_dir, "contracts"))
    return marts.customer_360_extended(
        c360,
        staged(spark, raw_dir, "invoices"),
        staged(spark, raw_dir, "payments"),
        staged(spark, raw_dir, "incidents"),
        payment_risk(spark, raw_dir),
        staged(spark, raw_dir, "activations"),
        REPORT_AS_OF, 90,
    )


def monthly_billing_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Invoices, paid invoices, invoiced and credited amounts per month."""
    return marts.monthly_billing_summary(_settlement(spark, raw_dir))


def incident_resolution_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incidents, still open, mean and longest resolution per region."""
    return marts.incident_resolution_by_region(staged(spark, raw_dir, "incidents"))


def invoice_dates_lenient(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Invoice dates parsed leniently: bad text becomes NULL."""
    raw = read_raw(spark, raw_dir, "billing_invoices")
    return raw.select(F.col("InvoiceID").alias("invoice_id"),
                      parse_date("invoice_date", "%Y%m%d", strict=False).alias("invoice_date"),
                      parse_date("due_date", "%Y%m%d", strict=False).alias("due_date"))


def incidents_local_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incident times shown in Europe/Oslo wall-clock time."""
    inc = staged(spark, raw_dir, "incidents")
    return inc.select("incident_id", "reported_at",
                      to_local_time("reported_at").alias("reported_at_local"),
                      to_local_time("resolved_at").alias("resolved_at_local"))


def volume_anomalies_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days with an unusual incident count."""
    return monitoring.volume_anomalies(read_raw(spark, raw_dir, "network_incidents"), "reported_at")


def freshness_anomalies_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days with an unusually long silence between incidents."""
    return monitoring.freshness_anomalies(read_raw(spark, raw_dir, "network_incidents"), "reported_at")


def column_anomalies_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days with an unusual number of missing severities."""
    return monitoring.column_anomalies(read_raw(spark, raw_dir, "network_incidents"),
                                       "reported_at", "severity", ["null_count"])


def source_freshness(spark: SparkSession, raw_dir: str, as_of: str = YEAR_END_AS_OF) -> DataFrame:
    """Age of the newest customer row graded against the 24-hour warning rule."""
    rule = monitoring.FreshnessRule("crm", "customers", "CAST(created_at AS TIMESTAMP_NTZ)",
                                    warn_after_hours=24)
    return monitoring.source_freshness([(rule, read_raw(spark, raw_dir, "crm_customers"))], as_of)


def date_spine_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every day from the first to the last incident day."""
    return relations.date_spine(read_raw(spark, raw_dir, "network_incidents"), "reported_at")


def resolution_time_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of resolution minutes per region."""
    return marts.resolution_time_percentiles(staged(spark, raw_dir, "incidents"))


def distinct_devices_per_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct devices and numbers activated per month."""
    return marts.distinct_devices_per_month(staged(spark, raw_dir, "activations"))


def customers_without_contract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers with no contract of any status."""
    customers = staged(spark, raw_dir, "customers").select("customer_id", "full_name", "status")
    return match_rows(customers, staged(spark, raw_dir, "contracts"), "customer_id", exists=False)


def orphan_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments whose invoice reference matches no invoice."""
    return match_rows(staged(spark, raw_dir, "payments"), staged(spark, raw_dir, "invoices"),
                      {"invoice_ref": "invoice_id"}, exists=False)


def contracts_with_product_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each contract with the product version valid on its start date."""
    return marts.contracts_with_product_version(staged(spark, raw_dir, "contracts"),
                                                staged(spark, raw_dir, "products"))


def contract_status_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Contracts per customer and status, one column per status."""
    return aggregates.count_by_values(staged(spark, raw_dir, "contracts"), "customer_id", "status",
                                      ["active", "suspended", "terminated"], suffix="_contracts")


def order_amounts_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shop order subtotals per customer, summed separately per listed status."""
    orders = read_raw(spark, raw_dir, "shop_orders").withColumnRenamed("customer", "customer_id")
    return aggregates.sum_by_values(orders, "customer_id", "subtotal", "order_status",
                                    ORDER_AMOUNT_STATUSES)


def monthly_incidents_by_region(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incidents per month with one count column per reported region."""
    return aggregates.count_by_period(staged(spark, raw_dir, "incidents"), "reported_at", "region",
                                      REPORTED_REGIONS, grain="month")


def order_status_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shop order subtotals per customer, one column per status found in the data."""
    orders = read_raw(spark, raw_dir, "shop_orders").withColumnRenamed("customer", "customer_id")
    return aggregates.pivot(orders, "customer_id", "order_status", "sum(subtotal)")


def active_fee_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly fee per customer summed over all active contracts."""
    return aggregates.active_fee_total(staged(spark, raw_dir, "contracts"))


def flag_duplicate_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every payment numbered within its invoice, all but the first flagged."""
    return flag_duplicates(staged(spark, raw_dir, "payments"), "invoice_ref", "paid_on", "payment_id")


def customer_event_timeline(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Activations and incidents in one event table, tagged with their origin."""
    return relations.union_relations(
        [("stage_activations", staged(spark, raw_dir, "activations")),
         ("stage_incidents", staged(spark, raw_dir, "incidents"))],
        source_col="source_model")


def compare_customer_models(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare the customer model with a variant that only picks contracts from 2024 on."""
    customers = staged(spark, raw_dir, "customers")
    contracts = staged(spark, raw_dir, "contracts")
    a = entities.customers_enriched(customers, contracts)
    b = entities.customers_enriched(customers, contracts, min_start_date=CONTRACT_FLOOR)
    return relations.compare_relations(a, b, exclude=("contract_id", "product_code", "monthly_fee_eur"))


def invoice_aging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open invoice amounts per customer by days overdue at the year end, for collections."""
    return marts.invoice_aging(_settlement(spark, raw_dir), "2025-01-01")


def monthly_recurring_fee(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recurring monthly contract fees per product category, month by month."""
    return marts.monthly_recurring_fee(staged(spark, raw_dir, "contracts"), staged(spark, raw_dir, "products"))


def invoice_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile every invoice with the money received on it, for refunds and collections."""
    return marts.invoice_reconciliation(staged(spark, raw_dir, "invoices"), staged(spark, raw_dir, "payments"))


def late_payment_share_by_method(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of payments received after the due date, per month and payment method."""
    return marts.late_payment_share_by_method(staged(spark, raw_dir, "invoices"), staged(spark, raw_dir, "payments"), PAYMENT_METHODS)


def billing_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Months of 2022 to 2024 in which a customer had a running contract but got no invoice."""
    return marts.billing_gaps(staged(spark, raw_dir, "contracts"), staged(spark, raw_dir, "invoices"), "2022-01-01", "2024-12-01")


def customer_account_statement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Charges, receipts and balance of every customer by date."""
    return marts.customer_account_statement(staged(spark, raw_dir, "invoices"), staged(spark, raw_dir, "payments"))


def customer_downtime(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours each customer was without service up to the end of 2024."""
    return marts.customer_downtime(staged(spark, raw_dir, "incidents"), YEAR_END_AS_OF)


def incidents_at_report_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Incidents with the customer's details as they stood when the incident was reported."""
    return marts.incidents_at_report_time(staged(spark, raw_dir, "incidents"), read_raw(spark, raw_dir, "crm_customer_changes"),
                                          read_raw(spark, raw_dir, "crm_contract_changes"))


def linked_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer accounts grouped by shared e-mail addresses and phone numbers."""
    return marts.linked_customers(read_raw(spark, raw_dir, "crm_customer_changes"))
