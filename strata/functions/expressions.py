"""Scalar column expressions.

Each function takes and returns ``Column`` objects, so a job applies it to a
whole table inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- orders

def status_description(status) -> Column:
    """'Final', 'Ordered', 'Pending' for F, O, P; anything else 'Unknown'."""
    s = col(status)
    return (
        F.when(s == "F", "Final")
        .when(s == "O", "Ordered")
        .when(s == "P", "Pending")
        .otherwise("Unknown")
    )


def priority_rank(priority) -> Column:
    """1, 2, 3, 5 for exactly '1-URGENT', '2-HIGH', '3-MEDIUM', '5-LOW';
    4 for '4-NOT...SPECIFIED' spellings; otherwise (NULL too) 0."""
    p = col(priority)
    return (
        F.when(p == "1-URGENT", 1)
        .when(p == "2-HIGH", 2)
        .when(p == "3-MEDIUM", 3)
        .when(p.like("4-NOT%SPECIFIED"), 4)
        .when(p == "5-LOW", 5)
        .otherwise(0)
        .cast("int")
    )


def clerk_id(clerk) -> Column:
    """The integer left after removing every 'Clerk#'; NULL if none."""
    return F.replace(col(clerk), F.lit("Clerk#"), F.lit("")).try_cast("int")


def year_quarter(date) -> Column:
    """'YYYY-Qn' of a date, NULL for NULL."""
    d = col(date)
    return F.concat(F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-Q"), F.quarter(d).cast("string"))


# ---------------------------------------------------------------- customers

# Spending tiers: lower bound of total spend and tier name, highest first.
TIERS = [(500000, "VIP"), (200000, "GOLD"), (100000, "SILVER"), (50000, "BRONZE")]


def customer_tier(spent) -> Column:
    """Tier of a total spend; below every bound, or NULL, is 'STANDARD'."""
    s = col(spent)
    expr = None
    for bound, name in TIERS:
        cond = s >= F.lit(bound)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("STANDARD")


def is_valid_phone(phone) -> Column:
    """Whole value is 2, 3, 3 and 4 ASCII digits joined by hyphens."""
    return F.coalesce(col(phone).rlike(r"\A[0-9]{2}-[0-9]{3}-[0-9]{3}-[0-9]{4}\z"), F.lit(False))


def is_valid_email(email) -> Column:
    """local@domain.tld shape over ASCII letters and digits; NULL is false."""
    return F.coalesce(
        col(email).rlike(r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"), F.lit(False)
    )


def formatted_phone(phone) -> Column:
    """10 digits -> '(dd) ddd-ddddd'; 11 digits -> '+d (dd) ddd-ddddd';
    any other digit count returns the input; NULL or '' gives NULL."""
    p = col(phone)
    d = F.regexp_replace(p, "[^0-9]", "")
    ten = F.concat(F.lit("("), F.substring(d, 1, 2), F.lit(") "), F.substring(d, 3, 3), F.lit("-"),
                   F.substring(d, 6, 5))
    eleven = F.concat(F.lit("+"), F.substring(d, 1, 1), F.lit(" ("), F.substring(d, 2, 2), F.lit(") "),
                      F.substring(d, 4, 3), F.lit("-"), F.substring(d, 7, 5))
    n = F.length(d)
    return (
        F.when(p.isNull() | (p == ""), F.lit(None).cast("string"))
        .when(n == 10, ten)
        .when(n == 11, eleven)
        .otherwise(p)
    )


def future_value(principal, rate: float, years: float, compounds: int) -> Column:
    """P (1 + r/n)^(n t) with P as a double; NULL when P or a parameter is
    NULL, P <= 0 or n <= 0."""
    p = col(principal).cast("double")
    r, t, n = (F.lit(v).cast("double") for v in (rate, years, compounds))
    ok = p.isNotNull() & r.isNotNull() & t.isNotNull() & n.isNotNull() & (p > 0) & (n > 0)
    return F.when(ok, p * F.pow(F.lit(1.0) + r / n, n * t))


# ---------------------------------------------------------------- money, text

def currency(amount) -> Column:
    """'$' and the amount with thousands commas and 2 places, half away from
    zero; NULL stays NULL."""
    a = col(amount)
    return F.concat(F.lit("$"), F.format_number(F.round(a.cast("decimal(38,6)"), 2), 2))


def discount_percent(price, discount) -> Column:
    """discount x price as a percentage of price, to 2 places: NULL when the
    price is NULL or 0, 0 when the amount is NULL."""
    p = col(price)
    amount = col(discount) * p
    return (
        F.when(p.isNull() | (p == 0), F.lit(None))
        .when(amount.isNull(), F.lit(0))
        .otherwise(F.round(amount / p * F.lit(100), 2))
        .cast("decimal(5,2)")
    )


# Praise and complaint keywords of the comment sentiment tag.
POSITIVE_WORDS = ["good", "great", "excellent", "amazing", "wonderful", "perfect", "love", "best"]
NEGATIVE_WORDS = ["bad", "terrible", "awful", "worst", "hate", "poor", "disappointed", "failed"]


def sentiment(text) -> Column:
    """POSITIVE / NEGATIVE by how many distinct keywords occur as
    substrings of the lower-cased text; ties, empty and NULL are NEUTRAL."""
    t = F.lower(col(text))

    def hits(words):
        return sum((F.locate(w, t) > 0).cast("int") for w in words)

    pos, neg = hits(POSITIVE_WORDS), hits(NEGATIVE_WORDS)
    return (
        F.when(t.isNull(), "NEUTRAL")
        .when(pos > neg, "POSITIVE")
        .when(neg > pos, "NEGATIVE")
        .otherwise("NEUTRAL")
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points given in degrees;
    NULL when any coordinate is NULL."""
    p1, l1, p2, l2 = (F.radians(col(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((p2 - p1) / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2)
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


# ---------------------------------------------------------------- masks

MASKED = "***MASKED***"
ADMIN_ROLES = ("admin",)
ANALYST_ROLES = ("analyst",)


def _masked() -> Column:
    """The mask text, typed as a nullable string like the column it hides."""
    return F.nullif(F.lit(MASKED), F.lit(None).cast("string"))


def _role_kind(role: str | None) -> str:
    """Roles are compared exactly: any name not listed gets the strictest masks."""
    if role in ADMIN_ROLES:
        return "admin"
    if role in ANALYST_ROLES:
        return "analyst"
    return "other"


def mask_email(email, role: str | None) -> Column:
    e, kind = col(email), _role_kind(role)
    if kind == "admin":
        return e
    if kind == "analyst":
        return F.regexp_replace(e, r"(.*?)@", "****@")
    return _masked()


def mask_phone(phone, role: str | None) -> Column:
    p, kind = col(phone), _role_kind(role)
    if kind == "admin":
        return p
    if kind == "analyst":
        return F.concat(F.lit("***-***-"), F.right(p, F.lit(4)))
    return _masked()


def mask_ssn(ssn, role: str | None) -> Column:
    s, kind = col(ssn), _role_kind(role)
    if kind == "admin":
        return s
    if kind == "analyst":
        return F.concat(F.lit("******"), F.right(s, F.lit(3)))
    return _masked()


def mask_balance(balance, role: str | None, dtype: str = "decimal(12,2)") -> Column:
    b, kind = col(balance), _role_kind(role)
    if kind in ("admin", "analyst"):
        return b
    return F.round(b, -3).cast(dtype)


def mask_address(address, role: str | None) -> Column:
    a, kind = col(address), _role_kind(role)
    if kind == "admin":
        return a
    return _masked()
