"""How likely each customer is to leave within three months, learned from who left before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.history import states_at

#: Account statuses with a weight of their own.
STATUSES = ("active", "suspended", "pending")
GONE = "terminated"


def customer_traits(customers: DataFrame, contracts: DataFrame, incidents: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """``customer_id, as_of, status`` and traits of every customer at several moments, from what was known before each.

    ``left`` is 1 if the customer has left by the next moment, and NULL at the last.
    """
    state = states_at(customers.select("custID", "status", "changed_at"), "custID", "changed_at", moments)
    holds = (states_at(contracts.select("contract_id", "cust_id", "status", "changed_at"), "contract_id", "changed_at", moments)
             .where("status = 'active'").groupBy(F.col("cust_id").alias("custID"), "as_of").agg(F.count("*").alias("contracts")))
    # an incident counts at the moments of the 90 days after its report
    near = F.explode(F.filter(F.array(*[F.lit(str(m)).cast("timestamp_ntz") for m in moments]),
                              lambda m: (F.col("reported_at") < m) & (F.col("reported_at") >= m - F.expr("interval 90 days"))))
    troubles = (incidents.select("inc_id", F.col("customer_ref").alias("custID"), near.alias("as_of")).distinct()
                .groupBy("custID", "as_of").agg(F.count("*").alias("incidents")))
    joined = state.join(holds, ["custID", "as_of"], "left").join(troubles, ["custID", "as_of"], "left").fillna(0, ["contracts", "incidents"])
    following = F.lead(F.coalesce((F.col("status") == GONE).cast("int"), F.lit(0))).over(Window.partitionBy("custID").orderBy("as_of"))
    traits = {f"is_{s}": F.coalesce((F.col("status") == s).cast("double"), F.lit(0.0)) for s in STATUSES} | {
        "changed_lately": (F.col("changed_at") >= F.col("as_of") - F.expr("interval 90 days")).cast("double"),
        "has_contract": (F.col("contracts") > 0).cast("double"), "incidents": F.log1p("incidents")}
    return joined.select(F.col("custID").alias("customer_id"), "as_of", "status", following.alias("left"), F.array(*traits.values()).alias("traits"))


def churn_scores(customers: DataFrame, contracts: DataFrame, incidents: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """``customer_id, status, churn_score`` of customers that have not left by the last of ``moments``.

    A logistic regression learns from the earlier moments, each with the next as its
    outcome. Scores lie strictly between 0 and 1, also if nobody or everybody left
    before; without earlier customers they are 0.5.
    """
    known = customer_traits(customers, contracts, incidents, moments).where(F.coalesce(F.col("status") != GONE, F.lit(True)))
    columns = [f"t{i}" for i in range(len(STATUSES) + 3)]
    rows = known.select("*", *[F.col("traits")[i].alias(c) for i, c in enumerate(columns)])
    past = (VectorAssembler(inputCols=columns, outputCol="features").transform(rows.where("left is not null"))
            .select("features", F.col("left").cast("double").alias("label")).persist())
    now = rows.where(F.col("as_of") == F.lit(str(moments[-1])).cast("timestamp_ntz"))
    n = past.count()
    chance = F.lit(0.5)
    if n:
        model = LogisticRegression(regParam=1e-4).fit(past)
        # a plain expression: the model holds on to the session, which can't always be sent to tasks
        odds = sum((F.col(c) * float(w) for c, w in zip(columns, model.coefficients)), F.lit(float(model.intercept)))
        chance = (n / (1 + F.exp(-odds)) + 0.5) / (n + 1)
    past.unpersist()
    return now.select("customer_id", "status", chance.alias("churn_score"))
