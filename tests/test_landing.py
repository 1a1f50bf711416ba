"""Loading landed CSV files: the Spark parse against a plain character-by-
character parser of the same dialect, over every landed file of the test
data, plus hand-made files with each dialect rule."""

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from strata.sources import landing as L
from tests.support import assert_same_rows, data_dir


def split_record(line: str) -> list[str | None]:
    """Fields of one record: quotes with "" inside, backslash escapes
    outside quotes, blanks and tabs around unquoted fields dropped."""
    fields, i, n = [], 0, len(line)
    while True:
        while i < n and line[i] in " \t":
            i += 1
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    break
                else:
                    buf.append(line[j])
                    j += 1
            k = j + 1
            while k < n and line[k] in " \t":
                k += 1
            if j < n and (k == n or line[k] == ","):
                fields.append("".join(buf))
                i = k
                if i == n:
                    return fields
                i += 1
                continue
        buf, j = [], i
        while j < n and line[j] != ",":
            if line[j] == "\\" and j + 1 < n:
                buf.append(line[j + 1])
                j += 2
            else:
                buf.append(line[j])
                j += 1
        fields.append("".join(buf).rstrip(" \t") or None)
        if j >= n:
            return fields
        i = j + 1


def records(content: bytes) -> list[str]:
    lines = content.decode("utf-8", errors="replace").split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [ln[:-1] if ln.endswith("\r") else ln for ln in lines[1:]]


def convert(text, field):
    if text is None:
        return None, False
    if field.kind == "long":
        return (int(text), False) if re.fullmatch(r"[+-]?[0-9]+", text.strip()) else (None, True)
    if field.kind == "money":
        try:
            v = Decimal(text)
        except InvalidOperation:
            return None, True
        return (v.quantize(Decimal("0.01")), False) if v.is_finite() and abs(v) < Decimal("1e10") else (None, True)
    if field.kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None, True
        try:
            return dt.date.fromisoformat(text), False
        except ValueError:
            return None, True
    return text, field.width is not None and len(text) > field.width


def brute_force(rows, target):
    layout = L.LAYOUTS[target]
    loaded, rejected = [], []
    for file_name, tt, landed_at, content in rows:
        if tt != target:
            continue
        out, bad = [], None
        for no, rec in enumerate(records(content), start=1):
            fields = split_record(rec)
            values = []
            for pos, field in enumerate(layout):
                v, failed = convert(fields[pos] if pos < len(fields) else None, field)
                if failed and bad is None:
                    bad = (no, field.name)
                values.append(v)
            out.append((file_name, no, landed_at, *values))
        if bad is None:
            loaded.extend(out)
        else:
            rejected.append((file_name, tt, landed_at, *bad))
    return loaded, rejected


def landing_rows(scale, table="landing_files"):
    t = pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()
    return [(r["file_name"], r["target_table"], r["landed_at"], r["content"]) for r in t]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("target", ["orders", "lineitem", "customer"])
def test_load_matches_plain_parser(spark, scale, target):
    rows = landing_rows(scale)
    expected, expected_rejects = brute_force(rows, target)
    landing = spark.read.parquet(f"{data_dir(scale)}/landing_files.parquet")
    got = [tuple(r) for r in L.load_files(landing, target).collect()]
    assert_same_rows(got, expected, label=f"{scale} {target}")
    rejects = [tuple(r) for r in L.rejected_files(landing, [target]).collect()]
    assert sorted(rejects) == sorted(expected_rejects)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_reference_files_match_plain_parser(spark, scale, scratch):
    rows = landing_rows(scale, "intake_files")
    landing = spark.read.parquet(f"{data_dir(scale)}/intake_files.parquet")
    loaded = L.load_reference_tables(landing, scratch)
    assert set(loaded) == {"region", "nation", "supplier", "part", "partsupp"}
    expected_texts = []
    for kind, bronze in loaded.items():
        expected, expected_rejects = brute_force(rows, kind)
        assert_same_rows([tuple(r) for r in bronze.collect()], expected, label=f"{scale} {kind}")
        rejects = spark.read.parquet(f"{scratch}/quarantine/{kind}").collect()
        assert sorted(map(tuple, rejects)) == sorted(expected_rejects)
        expected_texts += [(kind, r[0], r[1], [None if v is None else str(v) for v in r[3:]]) for r in expected]
    texts = [(r.target_table, r.source_file, r.record_no, r.field_values) for r in L.as_texts(loaded).collect()]
    assert sorted(texts, key=lambda r: r[:3]) == sorted(expected_texts, key=lambda r: r[:3])


HEADER = b"o_orderkey,o_custkey,o_orderstatus,o_totalprice,o_orderdate,o_orderpriority,o_clerk,o_shippriority,o_comment"


def test_dialect_rules(spark):
    # Made-up files for the test, one per dialect rule.
    files = [
        ("ok.csv", HEADER + b"\r\n"
         b'  1 ,2,F,  10.50 ,2025-01-02,1-URGENT,Clerk#000000001,0,"says ""fragile, keep dry"""\r\n'
         b"3,4,O,1.00,2025-01-03,,Clerk#1,0,great\\, not bad,EXTRA,9\r\n"
         b"5,6,P\r\n"
         b"7,8,F,2.00,2025-01-04,5-LOW,Clerk#2,0,BEST \xff\n"),
        ("bad_key.csv", HEADER + b"\n1,2,F,1.00,2025-01-02,1-URGENT,C,0,x\nzz,2,F,1.00,2025-01-02,1-URGENT,C,0,x\n"),
        ("bad_date.csv", HEADER + b"\n1,2,F,1.00,2025-1-2,1-URGENT,C,0,x"),
        ("too_long.csv", HEADER + b"\n1,2,FF,1.00,2025-01-02,1-URGENT,C,0,x\n"),
        ("empty.csv", HEADER + b"\n"),
    ]
    landing = spark.createDataFrame([(n, "orders", dt.datetime(2025, 1, 2), c) for n, c in files],
                                    "file_name string, target_table string, landed_at timestamp_ntz, content binary")
    got = sorted(tuple(r) for r in L.load_files(landing, "orders").drop("landed_at").collect())
    assert got == [
        ("ok.csv", 1, 1, 2, "F", Decimal("10.50"), dt.date(2025, 1, 2), "1-URGENT", "Clerk#000000001", 0,
         'says "fragile, keep dry"'),
        ("ok.csv", 2, 3, 4, "O", Decimal("1.00"), dt.date(2025, 1, 3), None, "Clerk#1", 0, "great, not bad"),
        ("ok.csv", 3, 5, 6, "P", None, None, None, None, None, None),
        ("ok.csv", 4, 7, 8, "F", Decimal("2.00"), dt.date(2025, 1, 4), "5-LOW", "Clerk#2", 0, "BEST �"),
    ]
    rejects = sorted((r.file_name, r.bad_record_no, r.bad_column) for r in L.rejected_files(landing, ["orders"]).collect())
    assert rejects == [("bad_date.csv", 1, "o_orderdate"), ("bad_key.csv", 2, "o_orderkey"),
                       ("too_long.csv", 1, "o_orderstatus")]
    inv = {r.file_name: r.data_records for r in L.file_inventory(landing).collect()}
    assert inv == {"ok.csv": 4, "bad_key.csv": 2, "bad_date.csv": 1, "too_long.csv": 1, "empty.csv": 0}


def test_inventory_counts_every_file(spark):
    rows = landing_rows("sf0.01")
    landing = spark.read.parquet(f"{data_dir('sf0.01')}/landing_files.parquet")
    inv = {r.file_name: (r.bytes, r.data_records) for r in L.file_inventory(landing).collect()}
    assert inv == {n: (len(c), len(records(c))) for n, _, _, c in rows}


def test_load_reconciliation(spark):
    from strata import jobs

    base = data_dir("sf0.01")
    rows = {r.file_name: r for r in jobs.load_reconciliation(spark, base).collect()}
    rejected = {r.file_name for r in jobs.rejected_landing_files(spark, base).collect()}
    assert len(rows) == len(landing_rows("sf0.01"))
    for name, r in rows.items():
        if name in rejected:
            assert r.loaded_rows == 0
        else:
            assert r.complete and r.loaded_rows == r.data_records


def test_load_csv_folder_matches_landing_table(spark, scratch):
    import os

    rows = [r for r in landing_rows("sf0.01") if r[1] == "orders"]
    for name, _, _, content in rows:
        with open(os.path.join(scratch, os.path.basename(name)), "wb") as f:
            f.write(content)
    got = L.load_csv_folder(spark, scratch, "orders")
    expected, _ = brute_force(rows, "orders")
    assert got.count() == len(expected)
    keys = sorted((os.path.basename(r.source_file), r.record_no, r.o_orderkey) for r in got.collect())
    assert keys == sorted((os.path.basename(r[0]), r[1], r[3]) for r in expected)


@pytest.mark.parametrize("record, fields", [
    (",b", [None, "b"]),
    ("a,b\\", ["a", "b\\"]),
    ("a , \"x, \"\"y\"\"\" ,", ["a", 'x, "y"', None]),
    ("a\\,b  ,c", ["a,b", "c"]),
    ("a b\\  ,c", ["a b ", "c"]),
    ("x" * 100_000 + "," + "y z " * 30_000, ["x" * 100_000, ("y z " * 30_000).strip()]),
])
def test_fields_of_a_record(spark, record, fields):
    split = F.transform(F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(L.FIELD_PATTERN), 1), L._clean)
    assert spark.createDataFrame([(record,)], "line string").select(split).first()[0] == fields
