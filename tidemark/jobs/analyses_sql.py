"""Reference SQL of the jobs, over the raw tables registered under their own names.

Each constant states in plain SQL what the job of the same name returns;
tests run it on small data and compare the Spark job with it. Ties that the
jobs may break either way are broken by the row's own ID here, as the jobs do.
"""

# --------------------------------------------------------------- staging

_PLAIN_DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _decimal(col: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({col}), '{_PLAIN_DECIMAL}') "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL(10,2)) END")


def _json(col: str, key: str) -> str:
    return f"CASE WHEN json_valid({col}) THEN json_extract_string({col}, '$.{key}') END"


def _json_bool(col: str, key: str) -> str:
    return f"CASE lower({_json(col, key)}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def _yyyymmdd(col: str) -> str:
    return f"CAST(strptime({col}, '%Y%m%d') AS DATE)"


STAGE_CUSTOMERS = f"""
SELECT custID AS customer_id, full_name, email, phone, status, CAST(created_at AS DATE) AS created_at,
       {_json('address', 'street')} AS street, {_json('address', 'city')} AS city,
       {_json('address', 'zip')} AS zip_code, {_json('address', 'country')} AS country_code,
       {_json('preferences', 'language')} AS language,
       {_json_bool('preferences', 'paperless')} AS use_paperless,
       {_json_bool('preferences', 'marketing_opt_in')} AS is_marketing_enabled
FROM crm_customers
"""

STAGE_CONTRACTS = f"""
SELECT contract_id, cust_id AS customer_id, product_code, start_date, end_date,
       {_decimal('monthly_fee')} AS monthly_fee_eur, status
FROM crm_contracts
"""

STAGE_INVOICES = f"""
SELECT InvoiceID AS invoice_id, customer_id, {_yyyymmdd('invoice_date')} AS invoice_date,
       {_yyyymmdd('due_date')} AS due_date, {_decimal('amount_eur')} AS amount_eur, status
FROM billing_invoices
"""

STAGE_PAYMENTS = """
SELECT payment_id, invoice_ref, paid_on, CAST(ROUND(amount, 2) AS DECIMAL(10,2)) AS amount, method
FROM billing_payments
"""

STAGE_ACTIVATIONS = """
SELECT activation_id, cust_id AS customer_id, msisdn, activated_at, device_info
FROM network_service_activations
"""

STAGE_INCIDENTS = """
SELECT inc_id AS incident_id, customer_ref AS customer_id, reported_at, resolved_at, type, region, severity
FROM network_incidents
"""

STAGE_PRODUCTS = """
SELECT product_code, product_name, category, monthly_fee_eur, data_gb, voice_min, valid_from, valid_to
FROM catalog_products
"""

STAGE_SHOP_ORDERS = """
SELECT id AS order_id, customer AS customer_id, ordered_at,
       CAST(CAST(subtotal AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS subtotal,
       CAST(CAST(tax_paid AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS tax_paid
FROM shop_orders
"""

STAGE_SHOP_SUPPLIES = """
SELECT id AS supply_id, product_id, name, CAST(CAST(cost AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS cost,
       perishable
FROM shop_supplies
"""

_STAGED = f"""
stg_customers AS ({STAGE_CUSTOMERS}),
stg_contracts AS ({STAGE_CONTRACTS}),
stg_invoices AS ({STAGE_INVOICES}),
stg_payments AS ({STAGE_PAYMENTS}),
stg_activations AS ({STAGE_ACTIVATIONS}),
stg_incidents AS ({STAGE_INCIDENTS}),
stg_products AS ({STAGE_PRODUCTS})
"""

# ---------------------------------------------------------------- models

_CUSTOMERS_ENRICHED = """
customers_enriched AS (
  SELECT c.customer_id, c.full_name, c.email, c.phone, c.status, c.created_at, c.street, c.city,
         c.zip_code, c.country_code, c.language AS preferred_language,
         c.use_paperless AS paperless_billing, c.is_marketing_enabled AS marketing_opt_in,
         k.contract_id, k.product_code, k.start_date AS contract_start_date, k.monthly_fee_eur,
         k.status AS contract_status
  FROM stg_customers c
  LEFT JOIN (
    SELECT * FROM stg_contracts WHERE status = 'active'
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY start_date DESC NULLS LAST, contract_id) = 1
  ) k ON k.customer_id = c.customer_id
)
"""

_SETTLEMENT = """
invoice_settlement AS (
  SELECT i.*, p.payment_id, p.paid_on, p.amount AS amount_paid, p.method AS payment_method,
         p.payment_id IS NOT NULL AS is_paid
  FROM stg_invoices i
  LEFT JOIN (
    SELECT * FROM stg_payments
    QUALIFY row_number() OVER (PARTITION BY invoice_ref ORDER BY paid_on NULLS LAST, payment_id) = 1
  ) p ON p.invoice_ref = i.invoice_id
)
"""

_ACTIVATIONS = """
customer_activations AS (
  SELECT c.customer_id, c.full_name, a.activation_id, a.msisdn, a.activated_at,
         CASE WHEN json_valid(a.device_info) THEN json_extract_string(a.device_info, '$.make') END AS device_make,
         CASE WHEN json_valid(a.device_info) THEN json_extract_string(a.device_info, '$.model') END AS device_model,
         lower(CASE WHEN json_valid(a.device_info) THEN json_extract_string(a.device_info, '$.os') END) AS device_os,
         CASE WHEN json_valid(a.device_info) THEN json_extract_string(a.device_info, '$.imei') END AS device_imei
  FROM stg_customers c
  LEFT JOIN (
    SELECT * FROM stg_activations
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY activated_at DESC NULLS LAST, activation_id) = 1
  ) a ON a.customer_id = c.customer_id
)
"""

_INCIDENTS_ENRICHED = """
incidents_enriched AS (
  SELECT i.*, e.full_name AS customer_name, e.status AS customer_status, e.contract_status,
         CAST(date_diff('minute', date_trunc('minute', i.reported_at),
                        date_trunc('minute', i.resolved_at)) AS BIGINT) AS resolution_time_minutes
  FROM stg_incidents i LEFT JOIN customers_enriched e ON e.customer_id = i.customer_id
)
"""

BUILD_INVOICE_SETTLEMENT = f"WITH {_STAGED}, {_SETTLEMENT} SELECT * FROM invoice_settlement"
BUILD_CUSTOMER_360 = f"WITH {_STAGED}, {_CUSTOMERS_ENRICHED} SELECT * FROM customers_enriched"
BUILD_CUSTOMER_ACTIVATIONS = f"WITH {_STAGED}, {_ACTIVATIONS} SELECT * FROM customer_activations"
BUILD_INCIDENTS_ENRICHED = (f"WITH {_STAGED}, {_CUSTOMERS_ENRICHED}, {_INCIDENTS_ENRICHED} "
                            "SELECT * FROM incidents_enriched")

# ---------------------------------------------------------------- checks

CHECK_POSITIVE_PAYMENTS = f"WITH {_STAGED} SELECT * FROM stg_payments WHERE amount <= 0"

CHECK_BLANK_EMAILS = f"""WITH {_STAGED}
SELECT customer_id, email FROM stg_customers WHERE trim(email, ' ') = ''"""

CHECK_IMEI_PRESENT = f"""WITH {_STAGED}, {_ACTIVATIONS}
SELECT 'device_imei' AS "column", CAST(0 AS BIGINT) AS non_null_values
FROM customer_activations HAVING count(device_imei) = 0"""

CHECK_PAYMENT_BEFORE_INVOICE = f"""WITH {_STAGED}
SELECT p.payment_id, p.invoice_ref, p.paid_on, i.invoice_date
FROM stg_payments p JOIN stg_invoices i ON i.invoice_id = p.invoice_ref
WHERE p.paid_on < i.invoice_date"""

CHECK_CUSTOMER_STATUS_COMBINATION = f"""WITH {_STAGED}
SELECT customer_id, status, count(*) AS n_records FROM stg_contracts
GROUP BY customer_id, status HAVING count(*) >= 2"""

CURRENT_INCIDENTS = f"""WITH {_STAGED}
SELECT * FROM stg_incidents
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY resolved_at DESC NULLS LAST) = 1"""

DEDUPE_PAYMENTS = f"""WITH {_STAGED}
SELECT DISTINCT ON (payment_id) * FROM stg_payments"""

# --------------------------------------------------------------- filters

ACTIVE_CONTRACTS_SINCE = f"""WITH {_STAGED}
SELECT * FROM stg_contracts WHERE status = 'active' AND start_date >= DATE '2024-01-01'"""

UNCREDITED_INVOICES = f"""WITH {_STAGED}
SELECT * FROM stg_invoices WHERE status IS NOT NULL AND status <> 'credited'"""

FLAG_CORE_REGIONS = f"""WITH {_STAGED}
SELECT incident_id, region, coalesce(region IN ('central', 'north'), false) AS is_core_region
FROM stg_incidents"""

SUCCESSFUL_SHOP_ORDERS = """
SELECT id AS order_id, order_status,
       coalesce(order_status IN ('paid', 'shipped', 'completed'), false) AS is_successful_order
FROM shop_orders"""

CARD_PAYMENTS = """
SELECT id AS payment_id, order_id, payment_method,
       coalesce(payment_method = 'credit_card', false) AS is_card_payment
FROM shop_payments"""

RECENT_INCIDENTS_DEV = f"""WITH {_STAGED}
SELECT * FROM stg_incidents WHERE reported_at >= TIMESTAMP '2024-12-24 00:00:00'"""

RECENT_INCIDENTS_CHECKED_ENV = f"""WITH {_STAGED}
SELECT * FROM stg_incidents WHERE reported_at >= TIMESTAMP '2024-12-30 00:00:00'"""

PREFERENCES_WITH_DEFAULTS = f"""WITH {_STAGED}
SELECT customer_id, coalesce(language, 'nl') AS language, coalesce(use_paperless, false) AS use_paperless,
       coalesce(is_marketing_enabled, false) AS is_marketing_enabled
FROM stg_customers"""

DEV_CAPPED_CUSTOMERS = f"""WITH {_STAGED}, {_CUSTOMERS_ENRICHED}
SELECT * FROM customers_enriched ORDER BY customer_id LIMIT 500"""

SAMPLE_INVOICES_HASH = f"""WITH {_STAGED}
SELECT * FROM stg_invoices
WHERE CAST('0x' || substr(md5(invoice_id), 1, 8) AS UBIGINT) % 100 < 10"""

SOURCE_FRESHNESS = """
SELECT 'crm' AS source_name, 'customers' AS table_name, max_loaded_at,
       CAST(epoch(TIMESTAMP '2025-01-01 00:00:00') - epoch(max_loaded_at) AS DOUBLE) / 3600 AS age_hours,
       CASE WHEN max_loaded_at IS NULL THEN 'warn'
            WHEN epoch(TIMESTAMP '2025-01-01 00:00:00') - epoch(max_loaded_at) > 24 * 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT max(CAST(created_at AS TIMESTAMP)) AS max_loaded_at FROM crm_customers)"""

# ----------------------------------------------------------------- marts

_MINUTES = ("CAST(date_diff('minute', date_trunc('minute', reported_at), "
            "date_trunc('minute', resolved_at)) AS BIGINT)")

_CURRENT = """
current AS (
  SELECT * FROM stg_incidents
  QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY resolved_at DESC NULLS LAST) = 1
)
"""

_LIFETIME_VALUE = """
lifetime_value AS (
  SELECT c.customer_id, CAST(coalesce(sum(p.amount), 0) AS DECIMAL(20,2)) AS lifetime_value_eur
  FROM stg_customers c
  LEFT JOIN stg_invoices i ON i.customer_id = c.customer_id
  LEFT JOIN (SELECT DISTINCT * FROM stg_payments) p ON p.invoice_ref = i.invoice_id
  GROUP BY c.customer_id
)
"""

_RECENT_COUNTS = """
recent_counts AS (
  SELECT c.customer_id, count(DISTINCT i.incident_id) AS recent_incidents
  FROM stg_customers c
  LEFT JOIN stg_incidents i ON i.customer_id = c.customer_id
       AND i.reported_at BETWEEN TIMESTAMP '2024-10-02 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'
  GROUP BY c.customer_id
)
"""

_PAYMENT_RISK = """
payment_risk AS (
  SELECT customer_id,
         count(*) FILTER (WHERE status IS DISTINCT FROM 'credited' AND due_date < DATE '2025-01-01'
                          AND (NOT is_paid OR paid_on > due_date)) AS late_invoices,
         count(*) FILTER (WHERE status IS DISTINCT FROM 'credited' AND due_date < DATE '2025-01-01'
                          AND (NOT is_paid OR paid_on > due_date)) >= 2 AS is_at_risk
  FROM invoice_settlement WHERE customer_id IS NOT NULL GROUP BY customer_id
)
"""

CHURN_CANDIDATES = f"""WITH {_STAGED}, {_CUSTOMERS_ENRICHED},
open_ids AS (SELECT incident_id FROM stg_incidents GROUP BY incident_id HAVING count(resolved_at) = 0)
SELECT e.customer_id, e.full_name, e.status, count(DISTINCT i.incident_id) AS open_incidents
FROM customers_enriched e
JOIN stg_incidents i ON i.customer_id = e.customer_id
JOIN open_ids o ON o.incident_id = i.incident_id
WHERE e.status = 'suspended'
GROUP BY e.customer_id, e.full_name, e.status"""

CUSTOMER_LIFETIME_VALUE = f"WITH {_STAGED}, {_LIFETIME_VALUE} SELECT * FROM lifetime_value"

RECENT_INCIDENT_COUNTS = f"WITH {_STAGED}, {_RECENT_COUNTS} SELECT * FROM recent_counts"

PAYMENT_RISK = f"WITH {_STAGED}, {_SETTLEMENT}, {_PAYMENT_RISK} SELECT * FROM payment_risk"

PRODUCT_REVENUE = """
SELECT p.id AS product_id, p.name AS product_name, p.type AS product_type, count(*) AS total_items_sold,
       CAST(sum(CAST(p.price AS DECIMAL(38,0)) * 0.01) AS DECIMAL(26,2)) AS total_revenue
FROM shop_order_items i JOIN shop_products p ON p.id = i.product_id
GROUP BY p.id, p.name, p.type"""

CONTRACT_TENURE = f"""WITH {_STAGED}
SELECT contract_id, customer_id, start_date, end_date, status, coalesce(status = 'active', false) AS is_active,
       CAST(date_diff('day', start_date, coalesce(end_date, DATE '2025-01-01')) AS INTEGER) AS duration_days
FROM stg_contracts"""

CUSTOMER_360_EXTENDED = f"""WITH {_STAGED}, {_CUSTOMERS_ENRICHED}, {_SETTLEMENT}, {_LIFETIME_VALUE},
{_RECENT_COUNTS}, {_PAYMENT_RISK},
last_act AS (SELECT customer_id, max(activated_at) AS latest_activation_at FROM stg_activations GROUP BY 1)
SELECT e.customer_id, e.full_name, e.status, e.contract_status, e.contract_start_date, v.lifetime_value_eur,
       r.recent_incidents, coalesce(k.late_invoices, 0) AS late_invoices, coalesce(k.is_at_risk, false) AS is_at_risk,
       a.latest_activation_at
FROM customers_enriched e
LEFT JOIN lifetime_value v USING (customer_id)
LEFT JOIN recent_counts r USING (customer_id)
LEFT JOIN payment_risk k USING (customer_id)
LEFT JOIN last_act a USING (customer_id)"""

MONTHLY_BILLING_SUMMARY = f"""WITH {_STAGED}, {_SETTLEMENT}
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month, count(*) AS invoices,
       count(*) FILTER (WHERE is_paid) AS paid_invoices, CAST(sum(amount_eur) AS DECIMAL(20,2)) AS invoiced_eur,
       CAST(sum(CASE WHEN status = 'credited' THEN amount_eur ELSE 0 END) AS DECIMAL(20,2)) AS credited_eur
FROM invoice_settlement WHERE invoice_date IS NOT NULL GROUP BY 1"""

INCIDENT_RESOLUTION_BY_REGION = f"""WITH {_STAGED}, {_CURRENT}
SELECT region, count(*) AS incidents, count(*) FILTER (WHERE resolved_at IS NULL) AS open_incidents,
       CAST(avg({_MINUTES}) AS DOUBLE) AS avg_resolution_minutes,
       CAST(max({_MINUTES}) AS BIGINT) AS max_resolution_minutes
FROM current GROUP BY region"""

INVOICE_DATES_LENIENT = """
SELECT InvoiceID AS invoice_id,
       CASE WHEN regexp_matches(invoice_date, '^[0-9]{8}$')
            THEN CAST(try_strptime(invoice_date, '%Y%m%d') AS DATE) END AS invoice_date,
       CASE WHEN regexp_matches(due_date, '^[0-9]{8}$')
            THEN CAST(try_strptime(due_date, '%Y%m%d') AS DATE) END AS due_date
FROM billing_invoices"""

INCIDENTS_LOCAL_TIME = f"""WITH {_STAGED}
SELECT incident_id, reported_at,
       timezone('Europe/Oslo', timezone('UTC', reported_at)) AS reported_at_local,
       timezone('Europe/Oslo', timezone('UTC', resolved_at)) AS resolved_at_local
FROM stg_incidents"""

DATE_SPINE_INCIDENTS = """
SELECT CAST(d AS DATE) AS date_day
FROM (SELECT min(CAST(reported_at AS DATE)) AS lo, max(CAST(reported_at AS DATE)) AS hi FROM network_incidents),
     generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)"""

CUSTOMERS_WITHOUT_CONTRACT = f"""WITH {_STAGED}
SELECT customer_id, full_name, status FROM stg_customers c
WHERE NOT EXISTS (SELECT 1 FROM stg_contracts k WHERE k.customer_id = c.customer_id)"""

ORPHAN_PAYMENTS = f"""WITH {_STAGED}
SELECT * FROM stg_payments p
WHERE NOT EXISTS (SELECT 1 FROM stg_invoices i WHERE i.invoice_id = p.invoice_ref)"""

CONTRACTS_WITH_PRODUCT_VERSION = f"""WITH {_STAGED},
matched AS (
  SELECT k.contract_id, p.product_name, p.category, p.monthly_fee_eur AS list_fee_eur, p.data_gb, p.voice_min,
         p.valid_from AS version_valid_from
  FROM stg_contracts k JOIN stg_products p ON p.product_code = k.product_code
   AND p.valid_from <= k.start_date AND (p.valid_to IS NULL OR p.valid_to >= k.start_date)
  QUALIFY row_number() OVER (PARTITION BY k.contract_id ORDER BY p.valid_from DESC) = 1
)
SELECT k.contract_id, k.product_code, k.start_date, m.product_name, m.category, m.list_fee_eur, m.data_gb,
       m.voice_min, m.version_valid_from
FROM stg_contracts k LEFT JOIN matched m USING (contract_id)"""

CONTRACT_STATUS_PIVOT = f"""WITH {_STAGED}
SELECT customer_id, count(*) FILTER (WHERE status = 'active') AS active_contracts,
       count(*) FILTER (WHERE status = 'suspended') AS suspended_contracts,
       count(*) FILTER (WHERE status = 'terminated') AS terminated_contracts
FROM stg_contracts GROUP BY customer_id"""

# ---------------------------------------------------------- pivots, sets

ORDER_AMOUNTS_BY_STATUS = """
SELECT customer AS customer_id,
       CAST(sum(CASE WHEN order_status = 'paid' THEN subtotal ELSE 0 END) AS BIGINT) AS paid_amount,
       CAST(sum(CASE WHEN order_status = 'refunded' THEN subtotal ELSE 0 END) AS BIGINT) AS refunded_amount,
       CAST(sum(CASE WHEN order_status = 'cancelled' THEN subtotal ELSE 0 END) AS BIGINT) AS cancelled_amount
FROM shop_orders GROUP BY customer"""

MONTHLY_INCIDENTS_BY_REGION = f"""WITH {_STAGED}
SELECT CAST(date_trunc('month', reported_at) AS TIMESTAMP) AS reported_month,
       count(*) FILTER (WHERE region = 'central') AS central_count,
       count(*) FILTER (WHERE region = 'north') AS north_count,
       count(*) FILTER (WHERE region = 'east') AS east_count,
       count(*) FILTER (WHERE region = 'south') AS south_count,
       count(*) FILTER (WHERE region = 'west') AS west_count,
       count(*) FILTER (WHERE region = 'islands') AS islands_count
FROM stg_incidents GROUP BY 1"""

ORDER_STATUS_PIVOT = """
SELECT customer AS customer_id,
       CAST(sum(subtotal) FILTER (WHERE order_status = 'cancelled') AS BIGINT) AS cancelled,
       CAST(sum(subtotal) FILTER (WHERE order_status = 'completed') AS BIGINT) AS completed,
       CAST(sum(subtotal) FILTER (WHERE order_status = 'paid') AS BIGINT) AS paid,
       CAST(sum(subtotal) FILTER (WHERE order_status = 'placed') AS BIGINT) AS placed,
       CAST(sum(subtotal) FILTER (WHERE order_status = 'refunded') AS BIGINT) AS refunded,
       CAST(sum(subtotal) FILTER (WHERE order_status = 'returned') AS BIGINT) AS returned,
       CAST(sum(subtotal) FILTER (WHERE order_status = 'shipped') AS BIGINT) AS shipped
FROM shop_orders GROUP BY customer"""

ACTIVE_FEE_TOTAL = f"""WITH {_STAGED}
SELECT customer_id, count(*) AS active_contracts, CAST(sum(monthly_fee_eur) AS DECIMAL(20,2)) AS active_fee_eur
FROM stg_contracts WHERE status = 'active' GROUP BY customer_id"""

FLAG_DUPLICATE_PAYMENTS = f"""WITH {_STAGED}
SELECT *, CAST(row_number() OVER w AS INTEGER) AS rn, row_number() OVER w > 1 AS is_duplicate
FROM stg_payments WINDOW w AS (PARTITION BY invoice_ref ORDER BY paid_on NULLS LAST, payment_id)"""

CUSTOMER_EVENT_TIMELINE = f"""WITH {_STAGED}
SELECT activation_id, customer_id, msisdn, activated_at, device_info, NULL::VARCHAR AS incident_id,
       NULL::TIMESTAMP AS reported_at, NULL::TIMESTAMP AS resolved_at, NULL::VARCHAR AS type,
       NULL::VARCHAR AS region, NULL::VARCHAR AS severity, 'stage_activations' AS source_model
FROM stg_activations
UNION ALL
SELECT NULL, customer_id, NULL, NULL, NULL, incident_id, reported_at, resolved_at, type, region, severity,
       'stage_incidents'
FROM stg_incidents"""

_COMPARED = ("customer_id, full_name, email, phone, status, created_at, street, city, zip_code, country_code, "
             "preferred_language, paperless_billing, marketing_opt_in, contract_start_date, contract_status")

COMPARE_CUSTOMER_MODELS = f"""WITH {_STAGED}, {_CUSTOMERS_ENRICHED},
floored AS (
  SELECT c.customer_id, c.full_name, c.email, c.phone, c.status, c.created_at, c.street, c.city,
         c.zip_code, c.country_code, c.language AS preferred_language,
         c.use_paperless AS paperless_billing, c.is_marketing_enabled AS marketing_opt_in,
         k.start_date AS contract_start_date, k.status AS contract_status
  FROM stg_customers c
  LEFT JOIN (
    SELECT * FROM stg_contracts WHERE status = 'active' AND start_date >= DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY start_date DESC NULLS LAST, contract_id) = 1
  ) k ON k.customer_id = c.customer_id
),
tagged AS (
  SELECT DISTINCT {_COMPARED}, 1 AS side FROM customers_enriched
  UNION ALL
  SELECT DISTINCT {_COMPARED}, 2 AS side FROM floored
),
flags AS (
  SELECT bool_or(side = 1) AS in_a, bool_or(side = 2) AS in_b FROM tagged GROUP BY {_COMPARED}
)
SELECT in_a, in_b, count(*) AS n_records FROM flags GROUP BY in_a, in_b"""

# ------------------------------------------------------------ monitoring


def _scored(series: str, metric: str, high_only: bool) -> str:
    flag = ("value > mean" if high_only else "value <> mean")
    z_flag = ("(value - mean) / sd > 3" if high_only else "abs((value - mean) / sd) > 3")
    return f"""
scored AS (
  SELECT bucket, value, avg(value) OVER w AS mean, stddev_samp(value) OVER w AS sd, count(value) OVER w AS n
  FROM {series} WINDOW w AS (ORDER BY bucket ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT '{metric}' AS metric, bucket, value, mean, sd AS stddev,
       CASE WHEN sd > 0 THEN round((value - mean) / sd, 6) END AS z,
       CASE WHEN n < 7 THEN false WHEN sd = 0 THEN {flag} ELSE coalesce({z_flag}, false) END AS is_anomaly
FROM scored"""


VOLUME_ANOMALIES_INCIDENTS = f"""WITH
days AS (
  SELECT CAST(d AS DATE) AS bucket
  FROM (SELECT min(CAST(reported_at AS DATE)) AS lo, max(CAST(reported_at AS DATE)) AS hi FROM network_incidents),
       generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
),
daily AS (SELECT CAST(reported_at AS DATE) AS bucket, count(*) AS n FROM network_incidents GROUP BY 1),
series AS (SELECT bucket, CAST(coalesce(n, 0) AS DOUBLE) AS value FROM days LEFT JOIN daily USING (bucket)),
{_scored('series', 'row_count', False)}"""

FRESHNESS_ANOMALIES_INCIDENTS = f"""WITH
gaps AS (
  SELECT reported_at,
         (epoch_us(reported_at) - epoch_us(lag(reported_at) OVER (ORDER BY reported_at))) / 1e6 AS gap
  FROM network_incidents
),
series AS (
  SELECT CAST(reported_at AS DATE) AS bucket, CAST(max(gap) AS DOUBLE) AS value
  FROM gaps WHERE gap IS NOT NULL GROUP BY 1
),
{_scored('series', 'max_gap_seconds', True)}"""

COLUMN_ANOMALIES_INCIDENTS = f"""WITH
series AS (
  SELECT CAST(reported_at AS DATE) AS bucket, CAST(count(*) FILTER (WHERE severity IS NULL) AS DOUBLE) AS value
  FROM network_incidents GROUP BY 1
),
{_scored('series', 'null_count', False)}"""

# ------------------------------------------------- loads and their reruns

INCREMENTAL_UPSERT_INCIDENTS = """
SELECT * FROM network_incidents
QUALIFY row_number() OVER (PARTITION BY inc_id ORDER BY resolved_at DESC NULLS LAST) = 1"""

INCREMENTAL_STREAM_INCIDENTS = f"WITH {_STAGED} SELECT * FROM stg_incidents"

STREAM_RESTART_INCIDENTS = INCREMENTAL_STREAM_INCIDENTS

STREAMING_INVOICE_SETTLEMENT = BUILD_INVOICE_SETTLEMENT

DAILY_INCIDENT_COUNTS_STREAM = """
SELECT CAST(reported_at AS DATE) AS day, region, count(*) AS incidents FROM network_incidents GROUP BY 1, 2"""

LOAD_PRODUCT_SEED = "SELECT * FROM catalog_products"

ROW_COUNT_HISTORY = """
WITH runs AS (
  SELECT CAST(d AS TIMESTAMP) AS run_at
  FROM generate_series(TIMESTAMP '2024-12-25 00:00:00', TIMESTAMP '2025-01-01 00:00:00', INTERVAL 1 DAY) AS g(d)
),
counted AS (
  SELECT run_at, (SELECT count(*) FROM network_incidents WHERE reported_at < run_at) AS row_count FROM runs
)
SELECT 'network_incidents' AS model, run_at, row_count,
       row_count - lag(row_count) OVER (ORDER BY run_at) AS change,
       run_at = TIMESTAMP '2025-01-01 00:00:00' AS is_latest
FROM counted QUALIFY run_at > TIMESTAMP '2024-12-25 00:00:00'"""

INVOICE_AGING = f"""WITH {_STAGED}, {_SETTLEMENT},
open_rows AS (
  SELECT customer_id, amount_eur, date_diff('day', due_date, DATE '2025-01-01') AS overdue
  FROM invoice_settlement
  WHERE NOT is_paid AND status IS DISTINCT FROM 'credited' AND due_date IS NOT NULL AND customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS open_invoices, CAST(coalesce(sum(amount_eur), 0) AS DECIMAL(20,2)) AS open_amount_eur,
       CAST(max(overdue) AS INTEGER) AS max_days_overdue,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE overdue <= 0), 0) AS DECIMAL(20,2)) AS not_due_eur,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE overdue BETWEEN 1 AND 30), 0) AS DECIMAL(20,2)) AS overdue_1_30_eur,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE overdue BETWEEN 31 AND 60), 0) AS DECIMAL(20,2)) AS overdue_31_60_eur,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE overdue BETWEEN 61 AND 90), 0) AS DECIMAL(20,2)) AS overdue_61_90_eur,
       CAST(coalesce(sum(amount_eur) FILTER (WHERE overdue >= 91), 0) AS DECIMAL(20,2)) AS overdue_90_plus_eur
FROM open_rows GROUP BY customer_id"""

MONTHLY_RECURRING_FEE = f"""WITH {_STAGED},
dated AS (
  SELECT k.contract_id, k.start_date, k.end_date, k.monthly_fee_eur,
         (SELECT p.category FROM stg_products p
          WHERE p.product_code = k.product_code AND p.valid_from <= k.start_date
            AND (p.valid_to IS NULL OR p.valid_to >= k.start_date)
          ORDER BY p.valid_from DESC LIMIT 1) AS category
  FROM stg_contracts k WHERE k.start_date IS NOT NULL AND k.monthly_fee_eur IS NOT NULL
   AND (k.end_date IS NULL OR date_trunc('month', k.end_date) >= date_trunc('month', k.start_date))
),
change_months AS (
  SELECT category, CAST(date_trunc('month', start_date) AS DATE) AS fee_month FROM dated
  UNION
  SELECT category, CAST(date_trunc('month', end_date) + INTERVAL 1 MONTH AS DATE) FROM dated
  WHERE end_date IS NOT NULL
),
changes AS (
  SELECT category, fee_month, sum(delta) AS change_eur FROM (
    SELECT category, CAST(date_trunc('month', start_date) AS DATE) AS fee_month, monthly_fee_eur AS delta FROM dated
    UNION ALL
    SELECT category, CAST(date_trunc('month', end_date) + INTERVAL 1 MONTH AS DATE), -monthly_fee_eur FROM dated
    WHERE end_date IS NOT NULL) GROUP BY 1, 2
)
SELECT m.category, m.fee_month, CAST(c.change_eur AS DECIMAL(20,2)) AS change_eur,
       CAST((SELECT coalesce(sum(d.monthly_fee_eur), 0) FROM dated d
             WHERE d.category IS NOT DISTINCT FROM m.category
               AND date_trunc('month', d.start_date) <= m.fee_month
               AND (d.end_date IS NULL OR date_trunc('month', d.end_date) + INTERVAL 1 MONTH > m.fee_month))
            AS DECIMAL(20,2)) AS recurring_fee_eur
FROM change_months m JOIN changes c ON c.category IS NOT DISTINCT FROM m.category AND c.fee_month = m.fee_month"""

# ------------------------------------------------------------ change feeds

SNAPSHOT_CUSTOMERS = """
WITH feed AS (SELECT DISTINCT * FROM crm_customer_changes),
marked AS (
  SELECT *, row_number() OVER w AS n,
         hash(full_name, email, phone, status, created_at, address, preferences)
           IS NOT DISTINCT FROM lag(hash(full_name, email, phone, status, created_at, address, preferences)) OVER w AS same
  FROM feed WINDOW w AS (PARTITION BY custID ORDER BY changed_at)
)
SELECT custID AS customer_id, full_name, email, phone, status, created_at, address, preferences,
       changed_at AS valid_from, lead(changed_at) OVER v AS valid_to, lead(changed_at) OVER v IS NULL AS is_current
FROM marked WHERE n = 1 OR NOT same WINDOW v AS (PARTITION BY custID ORDER BY changed_at)"""


def _customer_360_at(day: str) -> str:
    """The customer mart from the last change of each record before ``day``."""
    state = ("SELECT * EXCLUDE (changed_at) FROM {0} WHERE changed_at < TIMESTAMP '{2}' "
             "QUALIFY row_number() OVER (PARTITION BY {1} ORDER BY changed_at DESC) = 1")
    return f"""SELECT DATE '{day}' AS as_of_date, * FROM (
WITH crm_customers AS ({state.format('crm_customer_changes', 'custID', day)}),
crm_contracts AS ({state.format('crm_contract_changes', 'contract_id', day)}),
stg_customers AS ({STAGE_CUSTOMERS}), stg_contracts AS ({STAGE_CONTRACTS}), {_CUSTOMERS_ENRICHED}
SELECT * FROM customers_enriched)"""


CUSTOMER_360_HISTORY = " UNION ALL ".join(map(_customer_360_at, ("2024-04-01", "2024-07-01", "2024-10-01", "2025-01-01")))

MONTHLY_STATUS_FLOW = """
WITH borders AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH)) AS at),
states AS (
  SELECT b.at, f.custID, arg_max(coalesce(f.status, chr(0)), f.changed_at) AS status
  FROM borders b JOIN crm_customer_changes f ON f.changed_at <= b.at GROUP BY ALL
)
SELECT CAST(s.at - INTERVAL 1 MONTH AS DATE) AS month, p.custID IS NULL AS is_new, nullif(p.status, chr(0)) AS from_status,
       nullif(s.status, chr(0)) AS to_status, count(*) AS customers
FROM states s LEFT JOIN states p ON p.custID = s.custID AND p.at = s.at - INTERVAL 1 MONTH
WHERE s.at > TIMESTAMP '2024-01-01' GROUP BY ALL"""

CUSTOMER_360_BY_ENVIRONMENT = f"""
SELECT 'prod' AS target, 'main_marts' AS schema_name, * FROM ({BUILD_CUSTOMER_360})
UNION ALL
SELECT 'test', 'main', * FROM (
  WITH {_STAGED.replace('stg_contracts AS', 'every_contract AS')},
  stg_contracts AS (SELECT * FROM every_contract WHERE start_date >= DATE '2022-01-01'), {_CUSTOMERS_ENRICHED}
  SELECT * FROM customers_enriched)"""

INVOICE_RECONCILIATION = f"""WITH {_STAGED},
received AS (
  SELECT invoice_ref, count(*) AS payments, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS received_eur
  FROM (SELECT DISTINCT * FROM stg_payments) GROUP BY invoice_ref
)
SELECT i.invoice_id, i.customer_id, i.amount_eur, i.status, coalesce(r.payments, 0) AS payments,
       coalesce(r.received_eur, 0) AS received_eur, i.amount_eur - coalesce(r.received_eur, 0) AS balance_eur,
       CASE WHEN i.status = 'credited' THEN 'credited' WHEN i.amount_eur IS NULL THEN 'unknown'
            WHEN r.payments IS NULL THEN 'unpaid' WHEN i.amount_eur > r.received_eur THEN 'underpaid'
            WHEN i.amount_eur < r.received_eur THEN 'overpaid' ELSE 'settled' END AS outcome
FROM stg_invoices i LEFT JOIN received r ON r.invoice_ref = i.invoice_id"""

LATE_PAYMENT_SHARE_BY_METHOD = f"""WITH {_STAGED}, paid AS (
  SELECT CAST(date_trunc('month', paid_on) AS DATE) AS paid_month, lower(method) AS method,
         CAST(paid_on > due_date AS INT) AS late
  FROM (SELECT DISTINCT * FROM stg_payments) p JOIN stg_invoices i ON i.invoice_id = p.invoice_ref
  WHERE paid_on IS NOT NULL AND due_date IS NOT NULL
)
SELECT paid_month, {", ".join(f"avg(late) FILTER (method = '{m}') AS {m}" for m in
                              ("bank_transfer", "card", "credit_card", "direct_debit", "gift_card", "ideal"))}
FROM paid GROUP BY paid_month"""

BILLING_GAPS = f"""WITH {_STAGED},
months AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
unbilled AS (
  SELECT c.customer_id, m.month, sum(c.monthly_fee_eur) AS fee
  FROM months m JOIN stg_contracts c
    ON date_trunc('month', c.start_date) <= m.month AND (c.end_date IS NULL OR date_trunc('month', c.end_date) >= m.month)
  WHERE c.customer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM stg_invoices i WHERE i.customer_id = c.customer_id AND date_trunc('month', i.invoice_date) = m.month)
  GROUP BY ALL
),
runs AS (
  SELECT *, datediff('month', DATE '2022-01-01', month) - row_number() OVER (PARTITION BY customer_id ORDER BY month) AS run FROM unbilled
)
SELECT customer_id, min(month) AS first_month, max(month) AS last_month, count(*) AS months, coalesce(sum(fee), 0) AS missed_fee_eur
FROM runs GROUP BY customer_id, run"""

BUILD_SHOP_ORDERS = f"""
SELECT o.*,
  (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.order_id) AS items,
  coalesce((SELECT sum(p.price) FROM shop_order_items i JOIN shop_products p ON p.id = i.product_id WHERE i.order_id = o.order_id), 0) / 100 AS items_revenue,
  coalesce((SELECT sum(s.cost) FROM shop_order_items i JOIN shop_supplies s ON s.product_id = i.product_id WHERE i.order_id = o.order_id), 0) / 100 AS supply_cost,
  coalesce((SELECT sum(amount) FROM shop_payments p WHERE p.order_id = o.order_id), 0) / 100 AS amount_paid,
  CASE WHEN o.customer_id IS NOT NULL THEN rank() OVER (PARTITION BY o.customer_id ORDER BY o.ordered_at) END AS customer_order_number
FROM ({STAGE_SHOP_ORDERS}) o"""

CUSTOMER_ACCOUNT_STATEMENT = f"""WITH {_STAGED},
items AS (
  SELECT customer_id, invoice_date AS entry_date, amount_eur AS charged, 0 AS received FROM stg_invoices WHERE amount_eur IS NOT NULL
  UNION ALL
  SELECT i.customer_id, p.paid_on, 0, p.amount FROM (SELECT DISTINCT * FROM stg_payments) p
  JOIN (SELECT DISTINCT invoice_id, customer_id FROM stg_invoices) i ON i.invoice_id = p.invoice_ref WHERE p.amount IS NOT NULL
),
daily AS (SELECT customer_id, entry_date, sum(charged) AS charged_eur, sum(received) AS received_eur
          FROM items WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT *, sum(charged_eur - received_eur) OVER (PARTITION BY customer_id ORDER BY entry_date NULLS LAST) AS balance_eur FROM daily"""

CUSTOMER_DOWNTIME = f"""WITH {_STAGED}, {_CURRENT},
down AS (
  SELECT customer_id, reported_at AS a, coalesce(resolved_at, TIMESTAMP '2025-01-01') AS b FROM current
  WHERE customer_id IS NOT NULL AND lower(type) IN ('outage', 'no_service')
),
marked AS (SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY customer_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                          THEN 0 ELSE 1 END AS opens FROM down WHERE b > a),
parts AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS part FROM marked),
joined AS (SELECT customer_id, date_diff('microsecond', min(a), max(b)) / 3.6e9 AS hours FROM parts GROUP BY customer_id, part)
SELECT d.customer_id, count(*) AS incidents, coalesce((SELECT sum(hours) FROM joined j WHERE j.customer_id = d.customer_id), 0) AS downtime_hours,
       coalesce((SELECT max(hours) FROM joined j WHERE j.customer_id = d.customer_id), 0) AS longest_hours
FROM down d GROUP BY d.customer_id"""

INCIDENTS_AT_REPORT_TIME = f"""WITH {_STAGED}, {_CURRENT},
people AS (
  SELECT i.incident_id, arg_max(struct_pack(n := f.full_name, s := f.status), f.changed_at) AS state
  FROM current i JOIN crm_customer_changes f ON f.custID = i.customer_id AND f.changed_at <= i.reported_at GROUP BY ALL
),
versions AS (SELECT *, lead(changed_at) OVER (PARTITION BY contract_id ORDER BY changed_at) AS until
             FROM (SELECT DISTINCT * FROM crm_contract_changes))
SELECT i.*, p.state.n AS customer_name, p.state.s AS customer_status,
       CASE WHEN p.incident_id IS NOT NULL AND EXISTS (
         SELECT 1 FROM versions v WHERE v.cust_id = i.customer_id AND v.status = 'active' AND v.changed_at <= i.reported_at
           AND (v.until IS NULL OR v.until > i.reported_at)) THEN 'active' END AS contract_status,
       {_MINUTES} AS resolution_time_minutes
FROM current i LEFT JOIN people p ON p.incident_id = i.incident_id"""

LINKED_CUSTOMERS = """WITH RECURSIVE
details AS (
  SELECT DISTINCT custID AS customer_id, 'e' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS detail FROM crm_customer_changes
  UNION
  SELECT DISTINCT custID, 'p' || regexp_replace(regexp_replace(phone, '[^0-9]', '', 'g'), '^31', '0') FROM crm_customer_changes
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM details a JOIN details b ON a.detail = b.detail AND length(a.detail) > 1),
reached AS (
  SELECT DISTINCT custID AS a, custID AS b FROM crm_customer_changes
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
),
groups AS (SELECT a AS customer_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
