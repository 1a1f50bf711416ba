"""The SQL functions return what the column expressions return."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import expressions as X
from strata.functions import sql as S


def test_sql_functions_agree_with_expressions(spark):
    S.register(spark)
    # Made-up phone numbers and addresses for the test.
    rows = [
        (Decimal("500000.00"), "25-989-741-2988", "a.b+c@example.org", dt.date(1996, 2, 28), dt.date(1996, 3, 1),
         Decimal("200.00"), Decimal("0.075"), 40.7128, -74.0060, 34.0522, -118.2437, "GREAT glove", 1000.0),
        (None, "0123456789", "a@b", None, dt.date(2019, 3, 31), Decimal("0.00"), None, None, 1.0, 2.0, 3.0,
         "good good bad", -5.0),
        (Decimal("49999.99"), "84123456789", None, dt.date(2024, 10, 1), None, None, None, 0.0, 0.0, 0.0, 180.0,
         None, None),
    ]
    df = spark.createDataFrame(rows, "spent decimal(15,2), phone string, email string, d1 date, d2 date, "
                                     "price decimal(12,2), disc decimal(12,3), a double, b double, c double, "
                                     "e double, text string, p double")
    df.createOrReplaceTempView("fn_input")
    via_sql = spark.sql("""
        SELECT fn_customer_tier(spent), fn_validate_phone(phone), fn_validate_email(email),
               fn_days_between(d1, d2), fn_format_currency(spent), fn_year_quarter(d2),
               fn_discount_percentage(price, disc * price), fn_calculate_distance(a, b, c, e),
               fn_extract_sentiment(text), fn_compound_interest(p, 0.05, 10, 12), fn_format_phone(phone)
        FROM fn_input""").collect()
    via_columns = df.select(
        X.customer_tier("spent"), X.is_valid_phone("phone"), X.is_valid_email("email"),
        F.datediff("d2", "d1").cast("bigint"), X.currency("spent"), X.year_quarter("d2"),
        X.discount_percent("price", "disc"), X.haversine_km("a", "b", "c", "e"), X.sentiment("text"),
        X.future_value("p", 0.05, 10, 12), X.formatted_phone("phone")).collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_columns]
