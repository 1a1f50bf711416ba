"""How likely a customer is to stop ordering.

The model learns from the past: at several earlier dates, what a customer had
ordered until then is known, and so is whether they ordered in the 90 days
after.  One aggregation over the orders describes every customer at all these
dates and at the present one.  The features are whole steps on logarithmic
scales, so the examples come down to a bounded number of different ones with
their counts, however many customers there are.  A logistic regression is
fitted to those in a fixed order, which makes its result repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = 90
WINDOWS = 8       # earlier windows that the model learns from
FEATURES = ["recency", "orders", "last_year", "last_window", "gap", "overdue"]


def _at(date: dt.date):
    """What is known of a customer's orders on ``date``, and how many follow
    within the window that starts there."""
    day, order = F.lit(date), F.col("o_orderdate")
    before = order < day

    def since(days: int):
        return F.count_if(before & (order >= F.date_sub(day, days)))

    return F.struct(
        F.datediff(day, F.max(F.when(before, order))).alias("since_last"), F.datediff(day, F.min(F.when(before, order))).alias("since_first"),
        F.count_if(before).alias("n"), since(365).alias("n_year"), since(DAYS).alias("n_window"),
        F.count_if(~before & (order < F.date_add(day, DAYS))).alias("following"), F.lit(date).alias("date"))


def _steps(value):
    """Half steps on a scale of powers of two, from 0 for 0 to about 30."""
    return F.round(2 * F.log2(1 + value)).cast("int")


def churn_examples(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """(c_custkey, date, features, churned) per customer with an order before
    the date, at ``as_of`` and at the starts of the windows before it."""
    dates = [as_of - dt.timedelta(days=DAYS * k) for k in range(WINDOWS + 1)]
    dated = orders.filter(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    states = dated.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.array(*[_at(d) for d in dates]).alias("states"))
    known = states.select("c_custkey", F.explode("states").alias("s")).filter("s.n > 0").select("c_custkey", "s.*")
    gap = (F.col("since_first") - F.col("since_last")) / F.greatest(F.col("n") - 1, F.lit(1))
    return known.select(
        "c_custkey", "date", _steps(F.col("since_last")).alias("recency"), _steps(F.col("n")).alias("orders"), _steps(F.col("n_year")).alias("last_year"),
        _steps(F.col("n_window")).alias("last_window"), _steps(gap).alias("gap"), _steps(F.col("since_last") / (1 + gap)).alias("overdue"),
        (F.col("following") == 0).alias("churned"))


def churn_risk(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer who ordered before ``as_of``: whether they ``churned`` (no
    order within 90 days from then) and the ``churn_probability`` that a model
    gives which knows only orders dated before ``as_of``.

    ``orders`` has one row per order; those without a customer or a date don't
    count.  If all earlier examples ended alike, or there are none, everyone
    gets the share of churned ones (a half without any)."""
    examples = churn_examples(orders, as_of)
    now = examples.filter(F.col("date") == F.lit(as_of))
    past = examples.filter(F.col("date") < F.lit(as_of)).groupBy(*FEATURES, "churned").agg(F.count("*").alias("n"))
    totals = past.agg(F.sum("n"), F.sum(F.when(F.col("churned"), F.col("n")).otherwise(0))).first()
    if not totals[0] or totals[1] in (0, totals[0]):
        return now.select("c_custkey", "churned", F.lit(totals[1] / totals[0] if totals[0] else 0.5).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    ordered = vectors.transform(past.coalesce(1).sortWithinPartitions(*FEATURES, "churned")).select(
        "features", F.col("churned").cast("double").alias("label"), F.col("n").cast("double").alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(ordered)
    scored = model.transform(vectors.transform(now))
    return scored.select("c_custkey", "churned", vector_to_array("probability")[1].alias("churn_probability"))
