"""Edge values of the column expressions, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.functions import expressions as X


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_status_and_priority(spark):
    assert one_col(spark, ["F", "O", "P", "X", None, "f"], "string", X.status_description) == [
        "Final", "Ordered", "Pending", "Unknown", "Unknown", "Unknown"]
    pri = ["1-URGENT", "2-HIGH", "3-MEDIUM", "4-NOT SPECIFIED", "4-NOT_SPECIFIED", "5-LOW", "1-urgent",
           " 2-HIGH", "URGENT", "", None]
    assert one_col(spark, pri, "string", X.priority_rank) == [1, 2, 3, 4, 4, 5, 0, 0, 0, 0, 0]


def test_clerk_id(spark):
    vals = ["Clerk#000000951", "Clerk#x", "Clerk#", "Clerk#unknown", "clerk 12", None]
    assert one_col(spark, vals, "string", X.clerk_id) == [951, None, None, None, None, None]


def test_tiers(spark):
    vals = [Decimal("500000"), Decimal("499999.99"), Decimal("200000"), Decimal("100000"), Decimal("50000"),
            Decimal("49999.99"), None]
    assert one_col(spark, vals, "decimal(15,2)", X.customer_tier) == [
        "VIP", "GOLD", "GOLD", "SILVER", "BRONZE", "STANDARD", "STANDARD"]


def test_phone_validation(spark):
    vals = ["25-989-741-2988", "25-989-741-2988\n", "989-741-2988", "25 989 741 2988", "", None,
            "25-989-741-2988 "]
    assert one_col(spark, vals, "string", X.is_valid_phone) == [True, False, False, False, False, False, False]


def test_email_validation(spark):
    vals = ["a.b+c@example.org", "a@b", "****@company.com", None, "customer_1@company.com", "x@y.co\n"]
    assert one_col(spark, vals, "string", X.is_valid_email) == [True, False, False, False, True, False]


def test_phone_normalization(spark):
    vals = ["0123456789", "84123456789", "123", "25-989-741-2988", "", None, "n/a", "+84 (123) 456-789 "]
    assert one_col(spark, vals, "string", X.formatted_phone) == [
        "(01) 234-56789", "+8 (41) 234-56789", "123", "25-989-741-2988", None, None, "n/a", "+8 (41) 234-56789"]


def test_currency(spark):
    vals = [Decimal("1234.5"), Decimal("-1234.5"), Decimal("0.125"), Decimal("1234567.891"), None, Decimal("0")]
    assert one_col(spark, vals, "decimal(20,3)", X.currency) == [
        "$1,234.50", "$-1,234.50", "$0.13", "$1,234,567.89", None, "$0.00"]


def test_year_quarter(spark):
    vals = [dt.date(2019, 3, 31), dt.date(2024, 10, 1), None]
    assert one_col(spark, vals, "date", X.year_quarter) == ["2019-Q1", "2024-Q4", None]


def test_discount_percent(spark):
    rows = [(Decimal("200.00"), Decimal("0.075")), (Decimal("0.00"), Decimal("0.05")), (None, None),
            (Decimal("200.00"), None), (Decimal("100.00"), Decimal("1.50"))]
    df = spark.createDataFrame(rows, "p decimal(12,2), d decimal(12,3)")
    got = [r[0] for r in df.select(X.discount_percent("p", "d")).collect()]
    assert got == [Decimal("7.50"), None, None, Decimal("0.00"), Decimal("150.00")]


def test_sentiment(spark):
    vals = ["GREAT", "glove", "whatever", "good good bad", "", None, "poorly made, not great, the worst"]
    assert one_col(spark, vals, "string", X.sentiment) == [
        "POSITIVE", "POSITIVE", "NEGATIVE", "NEUTRAL", "NEUTRAL", "NEUTRAL", "NEGATIVE"]


def test_haversine(spark):
    df = spark.createDataFrame([(40.7128, -74.0060, 34.0522, -118.2437), (None, 1.0, 2.0, 3.0),
                                (0.0, 0.0, 0.0, 180.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(X.haversine_km("a", "b", "c", "d")).collect()]
    assert round(got[0], 3) == 3935.746
    assert got[1] is None
    assert got[2] == pytest.approx(6371.0 * 3.141592653589793)


def test_future_value(spark):
    vals = [Decimal("1000.00"), Decimal("0.00"), Decimal("-5.00"), None]
    got = one_col(spark, vals, "decimal(12,2)", lambda c: X.future_value(c, 0.05, 10, 12))
    assert round(got[0], 3) == 1647.009 and got[1:] == [None, None, None]
    assert one_col(spark, [Decimal("1000.00")], "decimal(12,2)", lambda c: X.future_value(c, 0.05, 10, 0)) == [None]


def test_masks_by_role(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame(
        [("customer_1@company.com", "25-989-741-2988", "123456789", Decimal("2500.00"), "2 Market Street"),
         ("a@b@c", "12", "12", Decimal("-500.00"), None),
         (None, None, None, Decimal("499.99"), "x")],
        "email string, c_phone string, ssn_last_9 string, c_acctbal decimal(12,2), c_address string")
    from strata.plans.masking import apply_masks

    admin = apply_masks(df, "admin").collect()
    analyst = apply_masks(df, "analyst").collect()
    viewer = apply_masks(df, "viewer").collect()
    assert admin == df.collect()
    assert [tuple(r) for r in analyst] == [
        ("****@company.com", "***-***-2988", "******789", Decimal("2500.00"), "***MASKED***"),
        ("****@****@c", "***-***-12", "******12", Decimal("-500.00"), "***MASKED***"),
        (None, None, None, Decimal("499.99"), "***MASKED***")]
    assert [tuple(r) for r in viewer] == [
        ("***MASKED***", "***MASKED***", "***MASKED***", Decimal("3000.00"), "***MASKED***"),
        ("***MASKED***", "***MASKED***", "***MASKED***", Decimal("-1000.00"), "***MASKED***"),
        ("***MASKED***", "***MASKED***", "***MASKED***", Decimal("0.00"), "***MASKED***")]
    assert apply_masks(df, "viewer").schema == df.schema


def test_identity_number(spark):
    from strata.plans.masking import identity_number

    df = spark.createDataFrame([(0,), (1,), (9,), (-3,), (9_000_000_000_000,)], "k bigint")
    got = [r[0] for r in df.select(identity_number("k")).collect()]
    assert got[:4] == ["000000000", "123456789", "111111101", "370370367"]
    assert got[4] == f"{(9_000_000_000_000 * 123456789) % 10**9:09d}"


def test_masked_view_follows_session_role(spark):
    from strata.plans.masking import apply_masks, register_masked_view

    # Made-up contact details for the test.
    df = spark.createDataFrame(
        [(1, "customer_1@company.com", "25-989-741-2988", "123456789", Decimal("2500.00"), "2 Market Street"),
         (2, None, None, None, None, None)],
        "c_custkey bigint, email string, c_phone string, ssn_last_9 string, c_acctbal decimal(12,2), "
        "c_address string")
    view = register_masked_view(spark, df)
    for role in ("admin", "analyst", "viewer"):
        spark.sql(f"SET VAR strata_role = '{role}'")
        got = sorted(tuple(r) for r in spark.sql(f"SELECT * FROM {view}").collect())
        assert got == sorted(tuple(r) for r in apply_masks(df, role).collect()), role


def test_role_names_are_compared_exactly(spark):
    df = spark.createDataFrame([("a@b.c",)], "email string")
    for role in ("ADMIN", " admin ", "Analyst", None):
        assert df.select(X.mask_email("email", role)).first()[0] == X.MASKED
