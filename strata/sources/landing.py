"""Loading landed CSV exports into typed bronze rows.

Landed files arrive as rows of (file_name, target_table, landed_at,
content bytes), either from the landing table or from a folder read with
:func:`read_landing_dir`.  The dialect:

* records end at LF or CR LF; the first record is a header and is skipped;
* fields split at commas; a field may be wrapped in double quotes, inside
  which ``""`` is one quote and commas are data; outside quotes a backslash
  makes the next character literal;
* blanks and tabs around an unquoted field are dropped; an empty field is
  NULL; missing trailing fields are NULL and extra fields are ignored;
* bytes that are not UTF-8 become U+FFFD.

Fields bind by position to a declared schema.  A file loads whole or not at
all: one value that does not convert, or text longer than its declared
width, rejects the file, and the quarantine report names the first failing
record and field.

Spark's CSV reader does not honour backslash escapes outside quotes, so the
parse is done with built-in expressions: each file's text is split into
records and each record into fields by one regular expression, inside the
file's own row (higher-order array functions).  The accept-or-reject
decision is therefore made without any shuffle or join, and accepted files
are then exploded into records.  A file is a few kilobytes, so its array of
records is small; the table of files itself is split across tasks as usual.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.session import persisted
from strata.sources.warehouse import run_together

# One field of a record that a comma was put before: blanks, then a quoted
# value ("" inside) or a run of escaped and ordinary characters, without the
# blanks behind it.  No repeat gives back what it took, so a field of any
# length needs no stack.
FIELD_PATTERN = (
    r',[ \t]*+("(?:[^"]++|"")*+"(?=[ \t]*+(?:,|\z))'
    r'|(?:[ \t]*+(?:[^,\\ \t]++|(?s:\\.)|\\\z))*+)[ \t]*+'
)


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "long", "money", "date" or "text"
    width: int | None = None


def _fields(columns, widths: dict[str, int]) -> list[Field]:
    out = []
    for name, dtype in columns:
        if isinstance(dtype, T.LongType):
            out.append(Field(name, "long"))
        elif isinstance(dtype, T.DecimalType):
            out.append(Field(name, "money"))
        elif isinstance(dtype, T.DateType):
            out.append(Field(name, "date"))
        else:
            out.append(Field(name, "text", widths.get(name)))
    return out


# What each kind of file loads: its columns, and the raw table whose text
# widths they are held to.
BRONZE_COLUMNS = {
    "orders": (schemas.ORDER_COLUMNS, "order_header"),
    "lineitem": (schemas.LINE_COLUMNS, "order_line"),
    "customer": (schemas.CUSTOMER_COLUMNS, "cust_accounts"),
    "region": (schemas.REGION_COLUMNS, "geo_region"),
    "nation": (schemas.NATION_COLUMNS, "geo_nation"),
    "supplier": (schemas.SUPPLIER_COLUMNS, "supplier_accounts"),
    "part": (schemas.PART_COLUMNS, "part_catalog"),
    "partsupp": (schemas.OFFER_COLUMNS, "part_supply"),
}
EXPORT_KINDS = ("orders", "lineitem", "customer")
REFERENCE_KINDS = ("region", "nation", "supplier", "part", "partsupp")

_WIDTHS = schemas.TEXT_WIDTHS | schemas.REFERENCE_TEXT_WIDTHS
LAYOUTS = {kind: _fields(columns, dict(_WIDTHS[table])) for kind, (columns, table) in BRONZE_COLUMNS.items()}
BRONZE_SCHEMAS = {kind: schemas.struct_of(columns) for kind, (columns, _) in BRONZE_COLUMNS.items()}


def read_landing_dir(spark: SparkSession, path: str, target_table: str, glob: str = "*.csv") -> DataFrame:
    """Landed files of one folder as landing rows; ``landed_at`` is the
    file's modification time."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(
        F.col("path").alias("file_name"), F.lit(target_table).alias("target_table"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"), "content",
    )


def load_csv_folder(spark: SparkSession, path: str, target_table: str, glob: str = "*.csv") -> DataFrame:
    """Typed bronze rows of the accepted CSV files of one folder."""
    return load_files(read_landing_dir(spark, path, target_table, glob), target_table)


def _records(content: Column) -> Column:
    """Array of record texts after the header, CR stripped."""
    text = F.make_valid_utf8(content.cast("string"))
    lines = F.split(text, "\n")
    n = F.size(lines)
    last_empty = F.element_at(lines, -1) == F.lit("")
    kept = F.when(last_empty, n - 1).otherwise(n)
    body = F.when(kept > 1, F.slice(lines, 2, kept - 1)).otherwise(F.array().cast("array<string>"))
    return F.transform(body, lambda l: F.regexp_replace(l, "\r$", ""))


def _clean(raw: Column) -> Column:
    """Field text as loaded: quotes removed ("" -> "), escapes resolved,
    empty -> NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return (
        F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
        .when(quoted, inner)
        .otherwise(F.regexp_replace(raw, r"\\(.)", "$1"))
    )


DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _typed(text: Column, field: Field) -> tuple[Column, Column]:
    """(typed value, failed) for one field's text."""
    present = text.isNotNull()
    if field.kind == "long":
        v = text.try_cast("bigint")
        return v, present & v.isNull()
    if field.kind == "money":
        v = text.try_cast("decimal(12,2)")
        return v, present & v.isNull()
    if field.kind == "date":
        v = F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))
        return v, present & v.isNull()
    too_long = F.lit(False) if field.width is None else F.length(text) > F.lit(field.width)
    return text, present & too_long


def _first_bad(failures: list[Column]) -> Column:
    """Position of the first field that failed, NULL when none did."""
    return F.coalesce(*[F.when(failed, F.lit(i)) for i, failed in enumerate(failures)])


def _typed_record(fields: Column, index: Column, layout: list[Field]) -> Column:
    """Struct of record number, first failing field position and typed
    values, from an array of cleaned field texts."""
    typed = [_typed(F.get(fields, i), field) for i, field in enumerate(layout)]
    values = [value.alias(field.name) for (value, _), field in zip(typed, layout)]
    return F.struct((index + 1).cast("bigint").alias("record_no"), _first_bad([bad for _, bad in typed]).alias("bad_field"), *values)


def _cleaned_records(content: Column) -> Column:
    """Array of the records' arrays of cleaned field texts."""
    split = F.transform(_records(content), lambda l: F.regexp_extract_all(F.concat(F.lit(","), l), F.lit(FIELD_PATTERN), 1))
    return F.transform(split, lambda fs: F.transform(fs, _clean))


def parse_landed_files(landing: DataFrame, target_table: str) -> DataFrame:
    """One row per landed file of ``target_table``: its records parsed and
    typed (``records``), how many there are, and the first failing record
    (``bad``: record number and field position, NULL when the file loads).

    The stages are separate array transforms, so each record is split by
    the field pattern once and each field is cleaned once."""
    layout = LAYOUTS[target_table]
    files = landing.filter(F.col("target_table") == target_table)
    typed = F.transform(_cleaned_records(F.col("content")), lambda fs, i: _typed_record(fs, i, layout))
    parsed = files.select("file_name", "target_table", "landed_at", typed.alias("records"))
    bad = F.get(F.filter(F.col("records"), lambda r: r["bad_field"].isNotNull()), 0)
    return parsed.withColumns({"n_records": F.size("records").cast("bigint"), "bad": bad})


def bronze_rows(parsed: DataFrame, target_table: str) -> DataFrame:
    """Records of the accepted files among ``parsed``: ``source_file``,
    ``record_no``, ``landed_at`` and the declared columns."""
    # Explode only accepted files' records.  Folding the decision into the
    # generator (instead of a filter) keeps the parse evaluated once.
    accepted = F.when(F.col("bad").isNull(), F.col("records"))
    exploded = parsed.select("file_name", "landed_at", F.explode(accepted).alias("r"))
    declared = BRONZE_SCHEMAS[target_table]
    return exploded.select(F.col("file_name").alias("source_file"), F.col("r.record_no"), "landed_at",
                           *[F.col(f"r.{f.name}").cast(f.dataType).alias(f.name) for f in declared])


def load_files(landing: DataFrame, target_table: str) -> DataFrame:
    """Typed bronze rows of every accepted file of ``target_table``."""
    return bronze_rows(parse_landed_files(landing, target_table), target_table)


def _first_bad_record(records: Column, layout: list[Field]) -> Column:
    """Number and column of the first record with a value that ``layout``
    doesn't take, from the records' cleaned field texts; NULL without one."""
    names = F.array(*[F.lit(field.name) for field in layout])

    def judged(fields: Column, index: Column) -> Column:
        bad = _first_bad([_typed(F.get(fields, i), field)[1] for i, field in enumerate(layout)])
        return F.struct((index + 1).cast("bigint").alias("bad_record_no"), F.get(names, bad).alias("bad_column"))

    return F.get(F.filter(F.transform(records, judged), lambda r: r["bad_column"].isNotNull()), 0)


def judge_files(landing: DataFrame) -> DataFrame:
    """Every landed file with ``known`` (some raw table takes it), and the
    number and column of its first bad record, both NULL if it has none.

    All kinds of files are judged in one pass: they are split alike, and only
    the layout that the values are held to differs."""
    files = landing.select("file_name", "target_table", "landed_at", _cleaned_records(F.col("content")).alias("fields"))
    of_kind = [F.when(F.col("target_table") == kind, _first_bad_record(F.col("fields"), layout)) for kind, layout in LAYOUTS.items()]
    known = F.coalesce(F.col("target_table").isin(*LAYOUTS), F.lit(False))
    judged = files.select("file_name", "target_table", "landed_at", known.alias("known"), F.coalesce(*of_kind).alias("bad"))
    return judged.select("file_name", "target_table", "landed_at", "known", "bad.bad_record_no", "bad.bad_column")


def rejected_files(landing: DataFrame, target_tables=EXPORT_KINDS) -> DataFrame:
    """Quarantine list: every rejected file of ``target_tables`` with its
    first failing record number and field name."""
    judged = judge_files(landing.filter(F.col("target_table").isin(*target_tables)))
    return judged.filter(F.col("bad_column").isNotNull()).drop("known")


def file_inventory(landing: DataFrame) -> DataFrame:
    """Every landed file with its size in bytes and its number of data
    records (records after the header)."""
    return landing.select(
        "file_name", "target_table", "landed_at",
        F.octet_length("content").cast("bigint").alias("bytes"),
        F.size(_records(F.col("content"))).cast("bigint").alias("data_records"),
    )


def reconcile_loads(landing: DataFrame, loaded: DataFrame, target_table: str) -> DataFrame:
    """Per landed file of ``target_table``: records in the file, rows
    loaded from it, and whether the load kept the file whole."""
    inv = file_inventory(landing.filter(F.col("target_table") == target_table))
    rows = loaded.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded_rows"))
    joined = inv.join(rows, inv["file_name"] == rows["source_file"], "left")
    return joined.select("file_name", "target_table", "landed_at", "data_records",
                         F.coalesce(F.col("loaded_rows"), F.lit(0)).alias("loaded_rows"),
                         (F.coalesce(F.col("loaded_rows"), F.lit(0)) == F.col("data_records")).alias("complete"))


def load_reconciliation(landing: DataFrame, target_tables=("orders", "lineitem", "customer")) -> DataFrame:
    """Every landed file with its data records, the bronze rows its load
    produced and whether the load kept the file whole (a rejected file
    loads 0 rows and is not complete unless it had no records)."""
    parts = [reconcile_loads(landing, load_files(landing, t), t) for t in target_tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _load_parsed(parsed: DataFrame, target_table: str, bronze_path: str) -> tuple[DataFrame, DataFrame]:
    """Write the accepted files among ``parsed`` to ``bronze_path`` and check
    that each loaded as many rows as it has records.  Returns a scan of the
    written rows and the list of rejected files."""
    bronze_rows(parsed, target_table).write.mode("overwrite").parquet(bronze_path)
    bronze = parsed.sparkSession.read.parquet(bronze_path)
    loaded = bronze.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded"))
    short = parsed.filter(F.col("bad").isNull() & (F.col("n_records") > 0)).join(loaded, F.col("file_name") == F.col("source_file"), "left").filter(
        F.coalesce(F.col("loaded"), F.lit(0)) != F.col("n_records")).select("file_name").limit(5).collect()
    if short:
        raise RuntimeError(f"accepted files did not load whole: {[r.file_name for r in short]}")
    names = F.array(*[F.lit(f.name) for f in LAYOUTS[target_table]])
    rejected = parsed.filter(F.col("bad").isNotNull()).select(
        "file_name", "target_table", "landed_at", F.col("bad.record_no").alias("bad_record_no"),
        F.get(names, F.col("bad.bad_field")).alias("bad_column"))
    return bronze, rejected


def load_to_bronze(landing: DataFrame, target_table: str, out: str) -> DataFrame:
    """Load the accepted files of ``target_table`` into a typed bronze table
    at ``<out>/bronze``, write the rejected files to ``<out>/quarantine``,
    and check that every accepted file loaded exactly its record count.
    Each file is parsed once.  Returns a scan of the written bronze rows."""
    out = out.rstrip("/")
    with persisted(parse_landed_files(landing, target_table)) as parsed:
        bronze, rejected = _load_parsed(parsed, target_table, f"{out}/bronze")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return bronze


def load_reference_tables(landing: DataFrame, out: str) -> dict[str, DataFrame]:
    """Load the files of all five reference tables: typed bronze rows to
    ``<out>/bronze/<kind>``, rejected files to ``<out>/quarantine/<kind>``.
    The kinds load together.  Returns a scan of each bronze table."""
    out = out.rstrip("/")

    def load(kind: str) -> DataFrame:
        with persisted(parse_landed_files(landing, kind)) as parsed:
            bronze, rejected = _load_parsed(parsed, kind, f"{out}/bronze/{kind}")
            rejected.write.mode("overwrite").parquet(f"{out}/quarantine/{kind}")
        return bronze

    return run_together({kind: (lambda k=kind: load(k)) for kind in REFERENCE_KINDS})


def as_texts(bronze: dict[str, DataFrame]) -> DataFrame:
    """Records of several bronze tables in one layout: the declared columns
    as an array of texts, in order."""
    parts = [
        rows.select(F.lit(kind).alias("target_table"), "source_file", "record_no", "landed_at",
                    F.array(*[F.col(f.name).cast("string") for f in LAYOUTS[kind]]).alias("field_values"))
        for kind, rows in bronze.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
