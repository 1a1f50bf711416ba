"""The log of rejected files, kept by an hourly run.

A run at a full hour takes the files landed since the run before, up to and
including that hour.  The log is append-only: each call writes the entries and
the runs that are new, in folders named after the hour that it reached.  The
last folder of runs tells where the next call goes on, and entries count only
once their runs are written, so a call that failed halfway leaves no trace in
the log.  A late call catches up on all hours at once and gives them the same
numbers as one call an hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.landing import judge_files
from strata.sources.warehouse import complete_parts

RUNS = "run_no long, reported_at timestamp_ntz, reached timestamp_ntz"


def _full_hour(time):
    """The first full hour at or after ``time``."""
    hour = F.date_trunc("hour", time).cast("timestamp_ntz")
    return F.when(hour == time, hour).otherwise(hour + F.expr("interval 1 hour"))


def log_rejected_files(files: DataFrame, root: str, until: dt.datetime | None = None) -> DataFrame:
    """Log the rejected ones of the landed ``files`` up to the last full hour
    at or before ``until`` (without it, up to the last file's run).

    Returns the whole log: per rejected file its name, target table, landing
    time, first bad record and column (NULL if no raw table takes the target),
    and the number and hour of the run that reported it.  Runs that found any
    file, accepted or not, are numbered from 1."""
    spark, root = files.sparkSession, root.rstrip("/")
    done = complete_parts(spark, f"{root}/runs")
    runs = spark.read.parquet(*done) if done else spark.createDataFrame([], RUNS)
    number, reached = runs.agg(F.max("run_no"), F.max("reached")).first()

    hours = files.select("*", _full_hour(F.col("landed_at")).alias("reported_at"))
    new = hours if reached is None else hours.filter(F.col("reported_at") > F.lit(reached).cast("timestamp_ntz"))
    if until is not None:
        new = new.filter(F.col("reported_at") <= F.lit(until).cast("timestamp_ntz"))
    last = new.agg(F.max("reported_at")).first()[0]
    if last is not None:
        part = f"{last:%Y%m%dT%H}"
        # as many rows as hours with files, whatever their number of files
        found = new.select("reported_at").distinct().select(
            (F.row_number().over(Window.orderBy("reported_at")) + (number or 0)).cast("long").alias("run_no"),
            "reported_at", F.lit(last).cast("timestamp_ntz").alias("reached"))
        rejected = judge_files(new).filter(~F.col("known") | F.col("bad_column").isNotNull()).drop("known")
        rejected.write.mode("overwrite").parquet(f"{root}/entries/{part}")
        found.write.mode("overwrite").parquet(f"{root}/runs/{part}")
        done = [*done, f"{root}/runs/{part}"]
    if not done:
        return judge_files(files.limit(0)).drop("known").withColumns(
            {"run_no": F.lit(None).cast("long"), "reported_at": F.lit(None).cast("timestamp_ntz")})
    entries = spark.read.parquet(*[f"{root}/entries/{path.rsplit('/', 1)[1]}" for path in done])
    runs = spark.read.parquet(*done).select("run_no", "reported_at")
    return entries.withColumn("reported_at", _full_hour(F.col("landed_at"))).join(runs, "reported_at").select(
        *entries.columns, "run_no", "reported_at")
