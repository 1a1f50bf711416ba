"""The sensitive customer table and how each role sees it.

Masks transform data for reports and exports; they are not access control.
The role is an argument: 'admin' sees everything, 'analyst' sees partial
values, any other role gets the strictest masks.  Masking never changes the
schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import expressions as X
from strata.plans.current import CURRENT_CUSTOMERS_SQL, current_customers, nations, regions

SENSITIVE_COLUMNS = ["c_custkey", "c_name", "c_address", "c_phone", "c_acctbal", "nation", "region",
                     "c_mktsegment", "email", "ssn_last_9"]


def identity_number(key) -> F.Column:
    """|key x 123456789 mod 10^9|, 9 digits, zero-padded.  The product is
    taken in decimal, so it never overflows 64 bits."""
    product = F.col(key).cast("decimal(38,0)") * F.lit(123456789).cast("decimal(10,0)")
    return F.lpad(F.abs(product % F.lit(1000000000).cast("decimal(10,0)")).cast("bigint").cast("string"), 9, "0")


def customer_sensitive(cust_accounts: DataFrame, geo_nation: DataFrame, geo_region: DataFrame) -> DataFrame:
    """Current customers with contact details, balance, nation, region, a
    derived email address and identity number.  Customers whose nation or
    region is unknown drop out (inner joins)."""
    cust = current_customers(cust_accounts, ["c_custkey", "c_name", "c_address", "c_nationkey", "c_phone",
                                             "c_acctbal", "c_mktsegment"])
    nat = nations(geo_nation, ["n_nationkey", "n_name", "n_regionkey"])
    reg = regions(geo_region, ["r_regionkey", "r_name"])
    joined = cust.join(nat, cust["c_nationkey"] == nat["n_nationkey"]).join(reg, F.col("n_regionkey") == reg["r_regionkey"])
    return joined.select(
        "c_custkey", "c_name", "c_address", "c_phone", "c_acctbal",
        F.col("n_name").alias("nation"), F.col("r_name").alias("region"), "c_mktsegment",
        F.concat(F.lit("customer_"), F.col("c_custkey").cast("string"), F.lit("@company.com")).alias("email"),
        identity_number("c_custkey").alias("ssn_last_9"),
    )


# Which mask applies to which column of the sensitive table.
MASK_BINDINGS = {
    "email": X.mask_email,
    "c_phone": X.mask_phone,
    "ssn_last_9": X.mask_ssn,
    "c_acctbal": X.mask_balance,
    "c_address": X.mask_address,
}


def apply_masks(df: DataFrame, role: str | None, bindings=None) -> DataFrame:
    """``df`` as ``role`` sees it: each bound column replaced by its mask,
    in place, so column order and names stay the same."""
    bindings = bindings or MASK_BINDINGS
    types = dict(df.dtypes)
    out = {}
    for c, mask in bindings.items():
        if c in types:
            expr = mask(c, role)
            out[c] = expr.cast(types[c])
    return df.withColumns(out)


def role_masked_customers(sensitive: DataFrame, role: str | None) -> DataFrame:
    return apply_masks(sensitive, role)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CUSTOMER_SENSITIVE_SQL = f"""
SELECT c.c_custkey, c.c_name, c.c_address, c.c_phone, c.c_acctbal, n.n_name AS nation, r.r_name AS region,
  c.c_mktsegment, 'customer_' || CAST(c.c_custkey AS VARCHAR) || '@company.com' AS email,
  lpad(CAST(abs((CAST(c.c_custkey AS HUGEINT) * 123456789) % 1000000000) AS VARCHAR), 9, '0') AS ssn_last_9
FROM {CURRENT_CUSTOMERS_SQL} c JOIN geo_nation n ON c.c_nationkey = n.n_nationkey
JOIN geo_region r ON n.n_regionkey = r.r_regionkey
"""

# The sensitive table as the analyst role sees it.
ANALYST_MASKED_CUSTOMERS_SQL = f"""
SELECT c_custkey, c_name, '***MASKED***' AS c_address, '***-***-' || right(c_phone, 4) AS c_phone, c_acctbal,
  nation, region, c_mktsegment, regexp_replace(email, '(.*?)@', '****@', 'g') AS email,
  '******' || right(ssn_last_9, 3) AS ssn_last_9
FROM ({CUSTOMER_SENSITIVE_SQL})
"""


# ---------------------------------------------------------------- masked view for SQL users

ROLE_VARIABLE = "strata_role"


def _case(column: str, admin: str, analyst: str, other: str) -> str:
    return (f"CASE WHEN {ROLE_VARIABLE} = 'admin' THEN {admin} WHEN {ROLE_VARIABLE} = 'analyst' THEN {analyst} "
            f"ELSE {other} END AS {column}")


def register_masked_view(spark, sensitive: DataFrame, view: str = "customer_sensitive_masked",
                         default_role: str = "viewer") -> str:
    """Register ``view`` over the sensitive table for SQL users: it masks by
    the session variable ``strata_role`` (set with ``SET VAR strata_role =
    'analyst'``), applying the same rules as :func:`apply_masks`."""
    base = f"{view}_source"
    sensitive.createOrReplaceTempView(base)
    spark.sql(f"DECLARE OR REPLACE VARIABLE {ROLE_VARIABLE} STRING DEFAULT '{default_role}'")
    masked = "'***MASKED***'"
    cols = {
        "email": _case("email", "email", "regexp_replace(email, '(.*?)@', '****@')", masked),
        "c_phone": _case("c_phone", "c_phone", "concat('***-***-', right(c_phone, 4))", masked),
        "ssn_last_9": _case("ssn_last_9", "ssn_last_9", "concat('******', right(ssn_last_9, 3))", masked),
        "c_acctbal": _case("c_acctbal", "c_acctbal", "c_acctbal", "CAST(round(c_acctbal, -3) AS DECIMAL(12,2))"),
        "c_address": _case("c_address", "c_address", masked, masked),
    }
    select = ", ".join(cols.get(c, c) for c in sensitive.columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT {select} FROM {base}")
    return view
