"""Marts and analyses built on the staged tables and entity models.

Per-customer figures are aggregated on their own key before they meet the
customer table, so every join here is one row per key on each side and the
map-side partial aggregates absorb hot customers before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalars import minutes_between, moment, period_start
from tidemark.operators.aggregates import pivot
from tidemark.operators.dedup import distinct_rows, latest_per_key
from tidemark.operators.groups import linked_groups
from tidemark.operators.history import validity_ranges
from tidemark.operators.joins import enrich, join_valid_version, match_rows
from tidemark.operators.timeline import as_of_join, covered_time, running_total

ASOF = dt.datetime | dt.date | str


def _ts(value: ASOF):
    return moment(value)


def _date(value: ASOF):
    return F.lit(value).cast("date")


def current_incidents(incidents: DataFrame, key: str = "incident_id",
                      order_by: str = "resolved_at") -> DataFrame:
    """One current row per incident: the latest resolution wins over an open delivery."""
    return latest_per_key(incidents, key, order_by)


def churn_candidates(customers_360: DataFrame, incidents: DataFrame) -> DataFrame:
    """Suspended accounts with at least one incident none of whose deliveries is resolved."""
    open_ids = (incidents.groupBy("incident_id")
                .agg(F.count("resolved_at").alias("__resolved"))
                .where(F.col("__resolved") == 0).select("incident_id"))
    per_customer = (incidents.where(F.col("customer_id").isNotNull())
                    .select("customer_id", "incident_id").distinct()
                    .join(open_ids, "incident_id", "left_semi")
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("open_incidents")))
    suspended = customers_360.where(F.col("status") == F.lit("suspended")).select(
        "customer_id", "full_name", "status")
    return suspended.join(per_customer, "customer_id", "inner")


def lifetime_value_by_customer(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Money received per customer that has any: distinct payments on its invoices.

    Payments are summed per invoice before the join, so the join sees one
    row per invoice; identical repeated payment rows count once.
    """
    per_invoice = (payments.distinct().where(F.col("invoice_ref").isNotNull())
                   .groupBy("invoice_ref").agg(F.sum("amount").alias("__paid")))
    return (invoices.where(F.col("customer_id").isNotNull())
            .select("invoice_id", "customer_id")
            .join(per_invoice, F.col("invoice_id") == F.col("invoice_ref"), "inner")
            .groupBy("customer_id").agg(F.sum("__paid").alias("__ltv")))


def customer_lifetime_value(customers: DataFrame, invoices: DataFrame,
                            payments: DataFrame) -> DataFrame:
    """Money received per customer: distinct payments on the customer's invoices; 0 when none."""
    per_customer = lifetime_value_by_customer(invoices, payments)
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("__ltv"), F.lit(0)).cast("decimal(20,2)").alias("lifetime_value_eur"))


def recent_incidents_by_customer(incidents: DataFrame, as_of: ASOF, days: int = 90) -> DataFrame:
    """Distinct incidents per customer reported in ``[as_of - days, as_of]``, for customers with any."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    lo = as_of - dt.timedelta(days=days)
    return (incidents.where((F.col("reported_at") >= _ts(lo)) & (F.col("reported_at") <= _ts(as_of))
                            & F.col("customer_id").isNotNull())
            .select("customer_id", "incident_id").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("__n")))


def recent_incident_counts(customers: DataFrame, incidents: DataFrame, as_of: ASOF,
                           days: int = 90) -> DataFrame:
    """Distinct incidents each customer reported in ``[as_of - days, as_of]``; 0 when none."""
    recent = recent_incidents_by_customer(incidents, as_of, days)
    return customers.select("customer_id").join(recent, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("recent_incidents"))


def payment_risk(settlement: DataFrame, as_of: ASOF, min_late: int = 2) -> DataFrame:
    """Late uncredited invoices per customer and whether there are at least ``min_late``.

    Late: due before ``as_of`` and unpaid, or paid after the due date.
    """
    not_credited = ~F.coalesce(F.col("status") == F.lit("credited"), F.lit(False))
    late = (not_credited & (F.col("due_date") < _date(as_of))
            & (~F.col("is_paid") | (F.col("paid_on") > F.col("due_date"))))
    return (settlement.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count_if(F.coalesce(late, F.lit(False))).alias("late_invoices"))
            .withColumn("is_at_risk", F.col("late_invoices") >= F.lit(min_late)))


def product_revenue(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per shop product; each item row is one unit at the list price.

    Items are counted per product before the join, so best-selling products
    are pre-combined in every task and the join sees one row per product.
    """
    units = (order_items.where(F.col("product_id").isNotNull())
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("total_items_sold")))
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                            F.col("type").alias("product_type"), "price")
    revenue = (F.col("price").cast("decimal(38,0)") * F.col("total_items_sold")
               / F.lit(100)).cast("decimal(26,2)")
    return units.join(prods, "product_id", "inner").select(
        "product_id", "product_name", "product_type", "total_items_sold",
        revenue.alias("total_revenue"))


def contract_tenure(contracts: DataFrame, as_of: ASOF) -> DataFrame:
    """Adds ``is_active`` (status exactly ``active``) and ``duration_days`` (open contracts run to ``as_of``)."""
    return contracts.select(
        "contract_id", "customer_id", "start_date", "end_date", "status",
        F.coalesce(F.col("status") == F.lit("active"), F.lit(False)).alias("is_active"),
        F.datediff(F.coalesce(F.col("end_date"), _date(as_of)), F.col("start_date"))
        .cast("int").alias("duration_days"),
    )


def customer_360_extended(customers_360: DataFrame, invoices: DataFrame, payments: DataFrame,
                          incidents: DataFrame, risk: DataFrame, activations: DataFrame,
                          as_of: ASOF, days: int = 90) -> DataFrame:
    """One row per customer: contract, lifetime value, recent incidents, risk and last activation.

    Each measure is aggregated per customer on its own and joined once to
    the customer mart; customers without a value get 0 (or false) there,
    so the customer table is scanned only once.
    """
    last_act = (activations.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.max("activated_at").alias("latest_activation_at")))
    return (customers_360.select("customer_id", "full_name", "status", "contract_status",
                                 "contract_start_date")
            .join(lifetime_value_by_customer(invoices, payments), "customer_id", "left")
            .join(recent_incidents_by_customer(incidents, as_of, days), "customer_id", "left")
            .join(risk, "customer_id", "left")
            .join(last_act, "customer_id", "left")
            .select("customer_id", "full_name", "status", "contract_status", "contract_start_date",
                    F.coalesce(F.col("__ltv"), F.lit(0)).cast("decimal(20,2)").alias("lifetime_value_eur"),
                    F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("recent_incidents"),
                    F.coalesce("late_invoices", F.lit(0)).cast("bigint").alias("late_invoices"),
                    F.coalesce("is_at_risk", F.lit(False)).alias("is_at_risk"),
                    "latest_activation_at"))


def monthly_billing_summary(settlement: DataFrame) -> DataFrame:
    """Per invoice month: invoices, paid invoices, invoiced and credited amounts."""
    credited = F.when(F.col("status") == F.lit("credited"), F.col("amount_eur")).otherwise(F.lit(0))
    return (settlement.where(F.col("invoice_date").isNotNull())
            .groupBy(period_start("invoice_date", "month", as_date=True).alias("invoice_month"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_if("is_paid").alias("paid_invoices"),
                 F.sum("amount_eur").cast("decimal(20,2)").alias("invoiced_eur"),
                 F.sum(credited).cast("decimal(20,2)").alias("credited_eur")))


def incident_resolution_by_region(incidents: DataFrame) -> DataFrame:
    """Per region of the current incident rows: count, still open, mean and longest resolution."""
    cur = current_incidents(incidents).withColumn(
        "__minutes", minutes_between("reported_at", "resolved_at"))
    return cur.groupBy("region").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("resolved_at").isNull()).alias("open_incidents"),
        F.avg("__minutes").cast("double").alias("avg_resolution_minutes"),
        F.max("__minutes").cast("bigint").alias("max_resolution_minutes"))


def resolution_time_percentiles(incidents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of resolution minutes per region.

    ``percentile_approx`` merges fixed-size quantile sketches across tasks,
    so a region holding most rows costs no more memory than a small one.
    """
    cur = current_incidents(incidents).where(F.col("resolved_at").isNotNull())
    minutes = minutes_between("reported_at", "resolved_at")
    return cur.groupBy("region").agg(
        F.count(F.lit(1)).alias("resolved"),
        F.percentile_approx(minutes, 0.5, accuracy).cast("bigint").alias("p50_minutes"),
        F.percentile_approx(minutes, 0.9, accuracy).cast("bigint").alias("p90_minutes"))


def distinct_devices_per_month(activations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per activation month: exact activations, approximate distinct IMEIs and numbers (HyperLogLog++)."""
    imei = F.get_json_object("device_info", "$.imei")
    return (activations.where(F.col("activated_at").isNotNull())
            .groupBy(period_start("activated_at", "month", as_date=True).alias("activation_month"))
            .agg(F.count(F.lit(1)).alias("activations"),
                 F.approx_count_distinct(imei, rsd).alias("distinct_imei"),
                 F.approx_count_distinct("msisdn", rsd).alias("distinct_msisdn")))


def contracts_with_product_version(contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Each contract with the product version valid on its start date (latest ``valid_from`` wins)."""
    cols = {"product_name": "product_name", "category": "category",
            "list_fee_eur": "monthly_fee_eur", "data_gb": "data_gb", "voice_min": "voice_min",
            "version_valid_from": "valid_from"}
    facts = contracts.select("contract_id", "product_code", "start_date")
    return join_valid_version(facts, products, "product_code", "start_date", cols,
                              fact_key="contract_id")


# Aging buckets of open invoices: (column, lowest days overdue, highest days overdue or None).
AGING_BUCKETS = (
    ("not_due_eur", None, 0),
    ("overdue_1_30_eur", 1, 30),
    ("overdue_31_60_eur", 31, 60),
    ("overdue_61_90_eur", 61, 90),
    ("overdue_90_plus_eur", 91, None),
)


def invoice_aging(settlement: DataFrame, as_of: ASOF) -> DataFrame:
    """Open invoice amounts per customer by days overdue at ``as_of``.

    Open means unpaid and not credited (a NULL status counts as open) with a
    due date. Each bucket column sums ``amount_eur`` of the customer's open
    invoices whose days overdue fall in it, 0 when none; NULL amounts count
    as invoices but add nothing. One conditional aggregate, partially
    combined in every task before the shuffle on ``customer_id``.
    """
    overdue = F.datediff(_date(as_of), F.col("due_date"))
    is_open = (~F.col("is_paid")) & ~F.coalesce(F.col("status") == F.lit("credited"), F.lit(False))
    open_rows = settlement.where(is_open & F.col("due_date").isNotNull() & F.col("customer_id").isNotNull())
    aggs = [F.count(F.lit(1)).alias("open_invoices"),
            F.coalesce(F.sum("amount_eur"), F.lit(0)).cast("decimal(20,2)").alias("open_amount_eur"),
            F.max(overdue).cast("int").alias("max_days_overdue")]
    for name, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (overdue >= lo)
        if hi is not None:
            cond = cond & (overdue <= hi)
        aggs.append(F.coalesce(F.sum(F.when(cond, F.col("amount_eur"))), F.lit(0))
                    .cast("decimal(20,2)").alias(name))
    return open_rows.groupBy("customer_id").agg(*aggs)


def monthly_recurring_fee(contracts: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly recurring fee per product category, in each month where it changed.

    A contract adds its ``monthly_fee_eur`` from its start month through its
    end month (open-ended without an end date); its category is that of the
    product version valid on its start date (NULL without one). Each
    contract emits two signed changes, a start and the month after its end,
    which are summed per category and month and then carried forward with a
    running sum over the months, so the work grows with the contracts, not
    with contracts times months. Contracts without a start date or fee, or
    whose end month is before their start month, count nowhere.
    """
    dated = (F.col("start_date").isNotNull() & F.col("monthly_fee_eur").isNotNull()
             & (F.col("end_date").isNull()
                | (F.trunc("end_date", "month") >= F.trunc("start_date", "month"))))
    with_cat = join_valid_version(
        contracts.where(dated)
        .select("contract_id", "product_code", "start_date", "end_date", "monthly_fee_eur"),
        products, "product_code", "start_date", {"category": "category"}, fact_key="contract_id")
    start_m = F.trunc("start_date", "month")
    stop_m = F.add_months(F.trunc("end_date", "month"), 1)
    changes = with_cat.select("category", F.explode(F.array(
        F.struct(start_m.alias("month"), F.col("monthly_fee_eur").alias("delta")),
        F.when(F.col("end_date").isNotNull(),
               F.struct(stop_m.alias("month"), (-F.col("monthly_fee_eur")).alias("delta"))),
    )).alias("c")).where(F.col("c").isNotNull()).select("category", "c.month", "c.delta")
    per_month = changes.groupBy("category", "month").agg(F.sum("delta").alias("change_eur"))
    # The running sum walks the aggregated months of one category (bounded by the calendar).
    running = Window.partitionBy("category").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "category", F.col("month").alias("fee_month"),
        F.col("change_eur").cast("decimal(20,2)").alias("change_eur"),
        F.sum("change_eur").over(running).cast("decimal(20,2)").alias("recurring_fee_eur"))


def invoice_reconciliation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every invoice with all money received on it, and what that makes of it.

    A payment delivered twice counts once. Payments are summed per invoice before the
    join. The outcome is ``credited``, ``unknown`` (no amount), ``unpaid``,
    ``underpaid``, ``overpaid`` or ``settled``, whichever comes first.
    """
    received = distinct_rows(payments.where("invoice_ref is not null")).groupBy("invoice_ref").agg(
        F.count("*").alias("payments"), F.sum("amount").alias("received_eur"))
    out = enrich(invoices.select("invoice_id", "customer_id", "amount_eur", "status"), received,
                 {"invoice_id": "invoice_ref"}, ["payments", "received_eur"])
    zero = F.lit(0).cast("decimal(20,2)")
    out = out.withColumns({"payments": F.coalesce("payments", F.lit(0).cast("bigint")),
                           "received_eur": F.coalesce(F.col("received_eur").cast("decimal(20,2)"), zero)})
    balance = (F.col("amount_eur") - F.col("received_eur")).cast("decimal(20,2)")
    return out.withColumn("balance_eur", balance).withColumn(
        "outcome", F.when(F.col("status") == "credited", "credited").when(F.col("amount_eur").isNull(), "unknown")
        .when(F.col("payments") == 0, "unpaid").when(F.col("balance_eur") > 0, "underpaid")
        .when(F.col("balance_eur") < 0, "overpaid").otherwise("settled"))


def late_payment_share_by_method(invoices: DataFrame, payments: DataFrame, methods: Sequence[str]) -> DataFrame:
    """Share of each month's payments received after the due date, one column per payment method.

    Payments delivered twice count once, and those without a date or due date do not
    count. Letter case of the method plays no part.
    """
    due = invoices.where("due_date is not null").select("invoice_id", "due_date")
    paid = enrich(distinct_rows(payments.where("paid_on is not null")), due, {"invoice_ref": "invoice_id"}, ["due_date"], how="inner")
    paid = paid.select(period_start("paid_on", "month").cast("date").alias("paid_month"), F.lower("method").alias("method"),
                       (F.col("paid_on") > F.col("due_date")).alias("late"))
    return pivot(paid, "paid_month", "method", F.count_if("late") / F.count("late"), methods)


def billing_gaps(contracts: DataFrame, invoices: DataFrame, first: ASOF, last: ASOF) -> DataFrame:
    """Unbroken runs of months from ``first`` to ``last`` with a running contract but no invoice, per customer.

    A contract runs from its start month through its end month, whatever its status.
    ``missed_fee_eur`` sums the fees of the contracts running in each month.
    """
    start = F.greatest(F.trunc("start_date", "month"), _date(first))
    stop = F.least(F.coalesce(F.trunc("end_date", "month"), _date(last)), _date(last))
    running = contracts.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull() & (start <= stop)
                              & (F.col("end_date").isNull() | (F.trunc("end_date", "month") >= F.trunc("start_date", "month"))))
    months = (running.select("customer_id", "monthly_fee_eur", F.explode(F.sequence(start, stop, F.expr("interval 1 month"))).alias("month"))
              .groupBy("customer_id", "month").agg(F.sum("monthly_fee_eur").alias("fee")))
    billed = invoices.select("customer_id", F.trunc("invoice_date", "month").alias("month"))
    # within an unbroken run, the month less the number of unbilled months before it is the same
    before = F.row_number().over(Window.partitionBy("customer_id").orderBy("month"))
    runs = match_rows(months, billed, ["customer_id", "month"], exists=False).withColumn("run", F.add_months("month", -before))
    return runs.groupBy("customer_id", "run").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").alias("months"),
        F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(20,2)").alias("missed_fee_eur")).drop("run")


def shop_orders(orders: DataFrame, items: DataFrame, products: DataFrame, supplies: DataFrame, payments: DataFrame) -> DataFrame:
    """Each web-shop order with its items, their revenue and supply cost, the money paid and the customer's order number.

    Items and payments are summed per order before the join. Simultaneous orders of a
    customer share a number.
    """
    costs = supplies.groupBy("product_id").agg(F.sum("cost").alias("supply_cost"))
    priced = enrich(enrich(items, products, {"product_id": "id"}, ["price"]), costs, "product_id", ["supply_cost"])
    sold = priced.groupBy("order_id").agg(F.count("*").alias("items"), F.sum("price").alias("items_revenue"), F.sum("supply_cost").alias("supply_cost"))
    paid = payments.groupBy("order_id").agg(F.sum("amount").alias("amount_paid"))
    out = enrich(enrich(orders, sold, "order_id", ["items", "items_revenue", "supply_cost"]), paid, "order_id", ["amount_paid"])
    placed = orders.where("customer_id is not null").select("customer_id", "ordered_at", F.lit(1).cast("bigint").alias("n"))
    at = ["customer_id", "ordered_at"]
    number = enrich(running_total(placed, *at, "n"), placed.groupBy(*at).agg(F.sum("n").alias("together")), at, ["together"])
    number = number.select(*at, (F.col("n") - F.col("together") + 1).alias("customer_order_number"))
    money = {c: (F.coalesce(c, F.lit(0)) / 100).cast("decimal(20,2)") for c in ("items_revenue", "supply_cost", "amount_paid")}
    return enrich(out.withColumns({"items": F.coalesce("items", F.lit(0).cast("bigint")), **money}), number, at, ["customer_order_number"]).select(
        *orders.columns, "items", *money, "customer_order_number")


def customer_account_statement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """What each customer was charged and paid on each date, and the balance owed after it; undated items come last.

    Payments delivered twice count once and belong to the customer of their invoice.
    """
    owner = invoices.select("invoice_id", "customer_id").distinct()
    received = enrich(distinct_rows(payments.where("amount is not null")), owner, {"invoice_ref": "invoice_id"}, ["customer_id"], how="inner")
    items = invoices.where("amount_eur is not null").select("customer_id", F.col("invoice_date").alias("entry_date"), F.col("amount_eur").alias("charged_eur"))
    items = items.unionByName(received.select("customer_id", F.col("paid_on").alias("entry_date"), F.col("amount").alias("received_eur")), allowMissingColumns=True)
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)") for c in ("charged_eur", "received_eur")}
    daily = items.where("customer_id is not null").groupBy("customer_id", "entry_date").agg(*[v.alias(c) for c, v in sums.items()])
    so_far = Window.partitionBy("customer_id").orderBy(F.asc_nulls_last("entry_date"))  # one row per date
    return daily.withColumn("balance_eur", F.sum(F.col("charged_eur") - F.col("received_eur")).over(so_far).cast("decimal(20,2)"))


def customer_downtime(incidents: DataFrame, as_of: ASOF) -> DataFrame:
    """Hours without service per customer, overlapping incidents counted once, and the longest unbroken part.

    Open incidents last until ``as_of``.
    """
    down = current_incidents(incidents).where(F.col("customer_id").isNotNull() & F.lower("type").isin("outage", "no_service"))
    times = covered_time(down.select("customer_id", "reported_at", F.coalesce("resolved_at", _ts(as_of)).alias("until")), "customer_id", "reported_at", "until")
    out = enrich(down.groupBy("customer_id").agg(F.count("*").alias("incidents")), times, "customer_id", ["covered", "longest"])
    return out.select("customer_id", "incidents", *[(F.coalesce(c, F.lit(0)) / 3.6e9).alias(name)
                                                    for name, c in (("downtime_hours", "covered"), ("longest_hours", "longest"))])


def incidents_at_report_time(incidents: DataFrame, customers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Current incidents with the customer's name and statuses as they stood when the incident was reported.

    ``customers`` and ``contracts`` are change feeds. A customer's contract status is
    ``active`` while it holds an active contract.
    """
    current = current_incidents(incidents)
    people = customers.dropDuplicates(["custID", "changed_at"]).select(
        F.col("custID").alias("customer_id"), "changed_at", F.col("full_name").alias("customer_name"), F.col("status").alias("customer_status"))
    held = validity_ranges(contracts.select("contract_id", "cust_id", "status", "changed_at"), "contract_id", "changed_at")
    steps = held.where("status = 'active' and cust_id is not null").select(
        F.col("cust_id").alias("customer_id"), F.explode(F.array(F.struct(F.col("valid_from").alias("changed_at"), F.lit(1).alias("active")),
                                                                 F.struct(F.col("valid_to").alias("changed_at"), F.lit(-1).alias("active")))).alias("s"))
    active = running_total(steps.select("customer_id", "s.*").where("changed_at is not null"), "customer_id", "changed_at", "active")
    out = as_of_join(current, people.withColumn("known", F.lit(True)), "customer_id", "reported_at", "changed_at", ["customer_name", "customer_status", "known"])
    out = as_of_join(out, active, "customer_id", "reported_at", "changed_at", ["active"])
    return out.select(*current.columns, "customer_name", "customer_status", F.when(F.col("known") & (F.col("active") > 0), "active").alias("contract_status"),
                      minutes_between("reported_at", "resolved_at").alias("resolution_time_minutes"))


def linked_customers(customers: DataFrame) -> DataFrame:
    """Customer accounts that ever shared an e-mail address or phone number, grouped, with the size of each group.

    E-mails are compared in lower case without outer white space, phones by their
    digits with a leading 31 read as 0.
    """
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    phone = F.regexp_replace(F.regexp_replace("phone", "[^0-9]", ""), "^31", "0")
    details = F.array(*[F.when(c != "", F.concat(F.lit(kind), c)) for kind, c in (("e:", email), ("p:", phone))])
    groups = linked_groups(customers.select(F.col("custID").alias("customer_id"), F.explode(details).alias("detail")), "customer_id", "detail")
    return enrich(groups, groups.groupBy("group_id").agg(F.count("*").alias("group_size")), "group_id", ["group_size"])
