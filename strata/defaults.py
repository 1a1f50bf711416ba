"""Default parameters of the jobs, in Python and as SQL literals."""

import datetime as dt

AS_OF = dt.date(2025, 1, 1)
CHURN_DATE = dt.date(2024, 10, 1)
PLAN_DATE = dt.date(2025, 1, 1)  # the purchase plan covers the year from here on
RUN_TS = dt.datetime(2025, 1, 2, 0, 0, 0)
LATER_TS = dt.datetime(2025, 4, 3, 0, 0, 0)
MASTER_TS = dt.datetime(2025, 5, 10, 0, 0, 0)
CHANGES_FROM = dt.datetime(2024, 1, 1, 0, 0, 0)
CHANGES_TO = dt.datetime(2025, 1, 1, 0, 0, 0)


def date_sql(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def ts_sql(t: dt.datetime) -> str:
    return f"TIMESTAMP '{t.strftime('%Y-%m-%d %H:%M:%S')}'"
