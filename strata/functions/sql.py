"""The column expressions as SQL functions, for users who work in SQL.

``register(spark)`` creates session-scoped SQL functions whose bodies are
single expressions; Spark inlines them into the calling query's generated
code, so calling them costs the same as writing the expression out.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from strata.functions.expressions import EARTH_RADIUS_KM, NEGATIVE_WORDS, POSITIVE_WORDS, TIERS


def _tier_body() -> str:
    whens = " ".join(f"WHEN spent >= {bound} THEN '{name}'" for bound, name in TIERS)
    return f"CASE {whens} ELSE 'STANDARD' END"


def _hits(words) -> str:
    return " + ".join(f"CAST(instr(lower(text), '{w}') > 0 AS INT)" for w in words)


FUNCTIONS: dict[str, tuple[str, str, str]] = {
    # name: (parameters, return type, body)
    "fn_customer_tier": ("spent DECIMAL(38,2)", "STRING", _tier_body()),
    "fn_validate_phone": ("phone STRING", "BOOLEAN",
                          r"coalesce(phone RLIKE '\\A[0-9]{2}-[0-9]{3}-[0-9]{3}-[0-9]{4}\\z', false)"),
    "fn_validate_email": ("email STRING", "BOOLEAN",
                          r"coalesce(email RLIKE '\\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{2,}\\z', false)"),
    "fn_days_between": ("start_date DATE, end_date DATE", "BIGINT", "CAST(datediff(end_date, start_date) AS BIGINT)"),
    "fn_format_currency": ("amount DECIMAL(38,6)", "STRING", "concat('$', format_number(round(amount, 2), 2))"),
    "fn_year_quarter": ("d DATE", "STRING", "concat(lpad(CAST(year(d) AS STRING), 4, '0'), '-Q', CAST(quarter(d) AS STRING))"),
    "fn_discount_percentage": (
        "price DECIMAL(38,2), amount DECIMAL(38,6)", "DECIMAL(5,2)",
        "CAST(CASE WHEN price IS NULL OR price = 0 THEN NULL WHEN amount IS NULL THEN 0 "
        "ELSE round(amount / price * 100, 2) END AS DECIMAL(5,2))"),
    "fn_calculate_distance": (
        "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE", "DOUBLE",
        "CASE WHEN lat1 IS NULL OR lon1 IS NULL OR lat2 IS NULL OR lon2 IS NULL THEN NULL "
        f"ELSE {2 * EARTH_RADIUS_KM} * asin(sqrt(least(1.0, pow(sin((radians(lat2) - radians(lat1)) / 2), 2) "
        "+ cos(radians(lat1)) * cos(radians(lat2)) * pow(sin((radians(lon2) - radians(lon1)) / 2), 2)))) END"),
    "fn_extract_sentiment": (
        "text STRING", "STRING",
        f"CASE WHEN text IS NULL THEN 'NEUTRAL' WHEN ({_hits(POSITIVE_WORDS)}) > ({_hits(NEGATIVE_WORDS)}) "
        f"THEN 'POSITIVE' WHEN ({_hits(NEGATIVE_WORDS)}) > ({_hits(POSITIVE_WORDS)}) THEN 'NEGATIVE' "
        "ELSE 'NEUTRAL' END"),
    "fn_compound_interest": (
        "principal DOUBLE, rate DOUBLE, years DOUBLE, n INT", "DOUBLE",
        "CASE WHEN principal > 0 AND n > 0 AND rate IS NOT NULL AND years IS NOT NULL "
        "THEN principal * pow(1 + rate / n, n * years) END"),
    "fn_format_phone": (
        "phone STRING", "STRING",
        "CASE WHEN phone IS NULL OR phone = '' THEN NULL "
        "WHEN length(regexp_replace(phone, '[^0-9]', '')) = 10 THEN concat('(', substr(regexp_replace(phone, "
        "'[^0-9]', ''), 1, 2), ') ', substr(regexp_replace(phone, '[^0-9]', ''), 3, 3), '-', "
        "substr(regexp_replace(phone, '[^0-9]', ''), 6, 5)) "
        "WHEN length(regexp_replace(phone, '[^0-9]', '')) = 11 THEN concat('+', substr(regexp_replace(phone, "
        "'[^0-9]', ''), 1, 1), ' (', substr(regexp_replace(phone, '[^0-9]', ''), 2, 2), ') ', "
        "substr(regexp_replace(phone, '[^0-9]', ''), 4, 3), '-', substr(regexp_replace(phone, '[^0-9]', ''), 7, 5)) "
        "ELSE phone END"),
}


def register(spark: SparkSession) -> list[str]:
    """Create (or replace) the SQL functions in the session; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)
