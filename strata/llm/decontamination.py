"""Benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed
placeholders, signs and case go.  A name of several words is one placeholder.
Runs of WINDOW template words are joined by hash with those of the benchmark;
a shorter item is one run of its own length.
Words put in or left out move the rest of an item, so a passage is made of
stretches, each in line with the item.  The values behind the placeholders
must map one to one over the whole passage, as in a question asked again with
other parameters; where they don't, only runs with the item's own values
count.  An item counts as leaked if a passage holds enough of its runs.  Only
DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import persist

WINDOW = 8
PIECE = 5                        # words looked up at first, at so many places that every run holds a whole piece
FIXED = 3                        # words besides placeholders by which a run is known with other values
SHARE = 0.3                      # of an item's runs that a document must hold
BROADCAST_WINDOWS = 1_000_000    # benchmark runs up to which they are sent to every executor
# Two to four name words in a row.  Longer rows are titles or headings, which keep their words apart.
_MORE = r"(?<=[\p{L}\p{N}])\s(@\S++)"
NAME = rf"@(?<!@\S{{0,40}}[\p{{L}}\p{{N}}]\s@)(\S++){_MORE}(?:{_MORE})?+(?:{_MORE})?+(?!(?<=[\p{{L}}\p{{N}}])\s@)"
UNITS = "mm|cm|m|km|g|kg|t|l|ml|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inches|pounds?|dollars?|euros?|cents?|percent|degrees?|meters?|metres?|kilometers?|kilometres?|grams?|kilograms?|liters?|litres?"


def _values(text: Column) -> Column:
    """The text with names marked and joined, and signs gone."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;:][ \t\n])(?=\p{Lu})", "@")
    joined = F.regexp_replace(named, NAME, "@$1$2$3$4")
    bare = F.regexp_replace(joined, r"[^\p{L}\p{N}@\s]+|@(?!\p{Lu})", "")
    return F.trim(F.regexp_replace(bare, r"\s+", " "))


def _template(values: Column) -> Column:
    typed = F.regexp_replace(F.regexp_replace(values, r"@\S*", "@"), r"(?<!\S)[^\s\p{N}]*+\p{N}\S*", "#")
    return F.lower(F.regexp_replace(typed, rf"(?<=# )(?:{UNITS})(?= |$)", "%"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used.
    (Catalyst would put a column's expression wherever the column stands, and
    compute it again for every run.)"""
    return F.transform(F.array(value), use)[0]


def _places(words: Column, length: int | Column, stride: int = 1) -> Column:
    """Where runs begin; none in a text shorter than one."""
    last = F.size(words) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(stride))).otherwise(F.array().cast("array<int>"))


def _pieces(text: Column, places: Callable[[Column], list[tuple[int | Column, int]]]) -> Column:
    """Hashes of template words in a row, for every length and stride."""

    def hashes(words: Column) -> Column:
        return F.flatten(F.array(*(F.transform(_places(words, n, stride), lambda i: F.xxhash64(F.slice(words, i, n))) for n, stride in places(words))))

    return _once(F.split(_template(_values(text)), " "), hashes)


def _runs(df: DataFrame, lengths: Callable[[Column], list[int | Column]], key: str) -> DataFrame:
    """One row per run of template words: its place, length, hash and values."""

    def runs(values: Column, template: Column, length: int | Column) -> Column:
        def run(i: Column) -> Column:
            here = F.slice(template, i, length)
            slots = F.filter(F.arrays_zip(here.alias("t"), F.slice(values, i, length).alias("v")), lambda x: x["t"].isin("#", "@", "%"))
            return F.struct(i.alias("at"), (length if isinstance(length, Column) else F.lit(length)).alias("length"), F.xxhash64(here).alias("run"), F.transform(slots, lambda x: x["v"]).alias("slots"))

        return F.transform(_places(template, length), run)

    def all_runs(values: Column, template: Column) -> Column:
        return F.flatten(F.array(*(runs(values, template, n) for n in lengths(template))))

    found = _once(_values(F.col("text")), lambda text: _once(F.split(text, " "), lambda values: _once(F.split(_template(text), " "), lambda template: all_runs(values, template))))
    return df.select(key, F.inline_outer(found)).where("run is not null")  # the plain form computes it again in a filter


def _one_to_one(pairs: Column) -> Column:
    return (F.size(pairs) == F.size(F.array_distinct(pairs["slots"]))) & (F.size(pairs) == F.size(F.array_distinct(pairs["item_slots"])))


def _join_stretches(stretches: Column) -> Column:
    """Item runs of all stretches whose values agree, taken from the longest on."""

    def add(passage: Column, stretch: Column) -> Column:
        both = F.struct(*(F.array_union(passage[x], stretch["held"][x]).alias(x) for x in ("places", "pairs")))
        return _once(both, lambda x: F.when(_one_to_one(x["pairs"]), x).otherwise(passage))

    return F.aggregate(stretches, stretches[0]["held"], add)["places"]


def find_leaks(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, share: float = SHARE) -> DataFrame:
    """(id, item, ``runs``, ``share``) for every document that holds a benchmark item.

    ``runs`` counts the item's different runs found in one passage of the
    document, ``share`` is their part of all its runs.  Rows without an id or text, on either side,
    take no part; neither do items without a letter or digit.  A run with
    fewer than FIXED words besides placeholders, as in rows of numbers, counts
    only with the item's own values.  An item shorter than ``window`` must be
    held whole.  Repeated rows count once.  Clean documents have no row.  Other columns aren't returned.
    """
    docs = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("item is not null and text is not null")
    items = items.where(F.col("text").rlike(r"[\p{L}\p{N}]"))
    # inside a line an item's first word can look like a name, which matters to those that are one run
    inside = items.withColumn("text", F.concat(F.lit(", "), "text"))
    item_runs = _runs(items, lambda words: [F.least(F.size(words), F.lit(window))], "item")
    inside_runs = _runs(inside, lambda words: [F.least(F.size(words), F.lit(window))], "item").where(F.col("length") < window)
    known = persist(item_runs.union(inside_runs).distinct(), "benchmark-runs")
    small = known.count() <= BROADCAST_WINDOWS
    held = F.broadcast if small else lambda side: side

    lengths = sorted({window, *(r["length"] for r in known.select("length").distinct().collect())})
    piece = min(PIECE, window)
    places = [(n, 1) for n in lengths if n < piece] + [(piece, min(n for n in lengths if n >= piece) - piece + 1)]
    known_pieces = items.union(inside).select(F.explode(_pieces(F.col("text"), lambda words: [(F.least(F.size(words), F.lit(piece)), 1)])).alias("piece")).distinct()
    found = docs.select("id", F.explode_outer(_pieces(F.col("text"), lambda words: places)).alias("piece")).where("piece is not null")
    suspects = persist(found.join(held(known_pieces), "piece", "left_semi").select("id").distinct(), "suspects")

    met = _runs(docs.join(suspects, "id"), lambda words: lengths, "id").drop("length").join(held(known.select("item", "run", "length", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))), "run")
    met = met.where((F.col("length") - F.size("slots") >= FIXED) | (F.col("slots") == F.col("item_slots")))
    totals = known.groupBy("item").agg(F.max("at").alias("total"))
    stretches = met.groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("places"),
        F.collect_set(F.when(F.col("slots") == F.col("item_slots"), F.col("item_at"))).alias("same"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("slots", "item_slots")))).alias("pairs"),
    ).join(held(totals), "item")
    own = F.struct(F.col("same").alias("places"), F.filter("pairs", lambda x: x["slots"] == x["item_slots"]).alias("pairs"))
    stretches = stretches.withColumn("held", F.when(_one_to_one(F.col("pairs")), F.struct("places", "pairs")).otherwise(own))
    # stretches moved against each other by less than the item's length meet in one of two overlapping ranges
    near = F.floor(F.col("shift") / (F.col("total") + window - 1))
    passages = stretches.withColumn("range", F.explode(F.array(near, near + 1))).groupBy("id", "item", "total", "range").agg(
        F.sort_array(F.collect_list(F.struct((-F.size("held.places")).alias("order"), "shift", "held"))).alias("stretches"),
        F.size(F.array_distinct(F.flatten(F.collect_list("same")))).alias("same_runs"),
    )
    runs = F.greatest(F.size(_join_stretches(F.col("stretches"))), "same_runs")
    return (
        passages.groupBy("id", "item", "total").agg(F.max(runs).alias("runs"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "runs", (F.col("runs") / F.col("total")).alias("share"))
        .where(F.col("share") >= share)
    )
