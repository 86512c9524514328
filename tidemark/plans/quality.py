"""The project's declared data checks on staged tables and entity models.

Seven checks are known to fail on the delivered data (dirty on purpose) and
are declared ``warn`` so they report without blocking a gated build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.checks import Check

ACCEPTED_CONTRACT_STATUSES = ("active", "suspended", "terminated")
ACCEPTED_SEVERITIES = ("low", "medium", "high")
# Staged tables by short name, and what checks call them.
STAGED_MODELS = {
    "customers": "stg__crm_customers",
    "contracts": "stg__crm_contracts",
    "invoices": "stg__billing_invoices",
    "payments": "stg__billing_payments",
    "activations": "stg__network_service_activations",
    "incidents": "stg__network_incidents",
    "products": "stg__catalog_products",
}
# Models with a row for each row of a staged table, whose columns they carry on.
CARRIED_ON = {
    "invoices": "int__billing_invoice_settlement",
    "incidents": "int__network_incidents_enriched",
}


def _key(model: str, column: str) -> list[Check]:
    return [Check(model, "unique", column), Check(model, "not_null", column)]


def declared_checks() -> list[Check]:
    """The 40 declared checks, in declaration order."""
    c = Check
    return [
        *_key("stg__crm_customers", "customer_id"),
        c("stg__crm_customers", "not_null", "email", "warn"),
        c("stg__crm_customers", "not_null", "phone", "warn"),
        *_key("stg__crm_contracts", "contract_id"),
        c("stg__crm_contracts", "not_null", "customer_id"),
        c("stg__crm_contracts", "unique", "customer_id", "warn"),
        c("stg__crm_contracts", "accepted_values", "status",
          params={"values": ACCEPTED_CONTRACT_STATUSES}),
        *_key("stg__billing_invoices", "invoice_id"),
        c("stg__billing_invoices", "not_null", "customer_id"),
        c("stg__billing_invoices", "relationships", "customer_id", "warn",
          params={"to": "stg__crm_customers", "field": "customer_id"}),
        c("stg__billing_invoices", "is_positive_or_credited", "amount_eur"),
        c("stg__billing_invoices", "expression_is_true", "due_date",
          params={"expression": ">= invoice_date"}),
        *_key("stg__billing_payments", "payment_id"),
        c("stg__billing_payments", "not_null", "invoice_ref"),
        c("stg__billing_payments", "unique", "invoice_ref", "warn"),
        *_key("stg__network_service_activations", "activation_id"),
        c("stg__network_service_activations", "not_null", "customer_id"),
        c("stg__network_service_activations", "unique", "customer_id", "warn"),
        *_key("stg__network_incidents", "incident_id"),
        c("stg__network_incidents", "accepted_values", "severity",
          params={"values": ACCEPTED_SEVERITIES}),
        c("stg__catalog_products", "not_null", "product_code"),
        c("stg__catalog_products", "unique", "product_code", "warn"),
        *_key("int__customers_enriched", "customer_id"),
        c("int__billing_invoice_settlement", "unique_combination_of_columns", "invoice_id,customer_id"),
        *_key("int__billing_invoice_settlement", "invoice_id"),
        c("int__billing_invoice_settlement", "not_null", "customer_id"),
        *_key("int__customers_activations", "customer_id"),
        *_key("int__network_incidents_enriched", "incident_id"),
        c("int__network_incidents_enriched", "not_null", "customer_id"),
        c("int__network_incidents_enriched", "accepted_values", "severity",
          params={"values": ACCEPTED_SEVERITIES}),
    ]


def blocking_checks(name: str) -> list[Check]:
    """Error-level checks that a row of a staged table must pass, there or in the model that carries it on."""
    return [c for c in declared_checks() if c.severity == "error" and c.model in (STAGED_MODELS[name], CARRIED_ON.get(name))]


def model_frames(staged: dict[str, DataFrame], models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Map the checked model names to frames: staged tables and entity models by short name."""
    return {
        **{model: staged[name] for name, model in STAGED_MODELS.items()},
        "int__customers_enriched": models["customers_enriched"],
        "int__billing_invoice_settlement": models["invoice_settlement"],
        "int__customers_activations": models["customer_activations"],
        "int__network_incidents_enriched": models["incidents_enriched"],
    }
