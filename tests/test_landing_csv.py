"""Landing-line parsing checked against a plain Python parse of the same lines."""

import csv
import io
import os

import pyarrow.parquet as pq

from tests.compare import same_rows
from tidyledger import jobs
from tidyledger.sources.landing_csv import HEADER, parse_lines

NULLS = {"", "N/A", "NA", "n/a", "null", "NULL", "nan", "NaN", "None"}


def _is_int(s):
    t = s[1:] if s[:1] in "+-" else s
    return t.isdigit() and t.isascii()


def _is_num(s):
    import re
    return re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", s) is not None


def brute_force(path):
    table = pq.read_table(path).to_pylist()
    files = {}
    for r in table:
        files.setdefault(r["file_name"], []).append(r)
    out = []
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        try:
            texts = [(r["line_no"], r["raw"].decode("utf-8")) for r in lines]
        except UnicodeDecodeError:
            texts = [(r["line_no"], r["raw"].decode("latin-1")) for r in lines]
        texts = [(n, t[1:] if n == 1 and t.startswith("\ufeff") else t) for n, t in texts]
        texts = [(n, t[:-1] if t.endswith("\r") else t) for n, t in texts]
        if not texts or texts[0][0] != 1 or texts[0][1] != ",".join(HEADER):
            continue
        for n, t in texts[1:]:
            if t == "":
                continue
            fields = next(csv.reader(io.StringIO(t)))
            if len(fields) != len(HEADER):
                continue
            vals = [None if f in NULLS else f for f in fields]
            rec = dict(zip(HEADER, vals))
            if any(rec[c] is not None and not _is_int(rec[c]) for c in ("quantity", "delivery_days")):
                continue
            if any(rec[c] is not None and not _is_num(rec[c]) for c in ("unit_price", "shipping_cost")):
                continue
            for c in ("quantity", "delivery_days"):
                rec[c] = int(rec[c]) if rec[c] is not None else None
            for c in ("unit_price", "shipping_cost"):
                rec[c] = float(rec[c]) if rec[c] is not None else None
            out.append(tuple(rec[c] for c in HEADER) + (name, n))
    return out


def test_landing_lines_match_plain_parse(spark, data_root):
    for sample in ["sf0.001", "odd"]:
        folder = os.path.join(data_root, sample)
        ours = [tuple(r) for r in jobs.ingest_landing_csv(spark, folder).collect()]
        assert same_rows(ours, brute_force(os.path.join(folder, "landing_lines.parquet")))


def test_malformed_lines_are_quarantined(spark):
    header = ",".join(HEADER).encode()
    # made-up export lines, one per kind of defect
    lines = [(1, b"\xef\xbb\xbf" + header), (2, b"T1,P,1/1/2025,2,3.5,N/A,4,x,\"Cali, V\",App\r"),
             (3, b"T2,P,1/1/2025,2.5,3.5,1,4,x,Cali,App"), (4, b"T3,P,1/1/2025,2,3.5,1,4"),
             (5, b""), (6, b"T4,P,1/1/2025,2,abc,1,4,x,Cali,App")]
    df = spark.createDataFrame([("f.csv", n, r) for n, r in lines], "file_name string, line_no bigint, raw binary")
    parsed = parse_lines(df)
    rows = parsed.rows.collect()
    assert [(r.txn_id, r.city, r.shipping_cost) for r in rows] == [("T1", "Cali, V", None)]
    reasons = {r.line_no: r.reason for r in parsed.quarantine.collect()}
    assert reasons == {3: "bad_quantity", 4: "field_count", 6: "bad_unit_price"}


def test_quotes_headers_and_marks(spark):
    header = ",".join(HEADER)
    good = "T1,P1,1/1/2024,1,2.0,3.0,4,Entregado,Cali,App"
    lines = [  # made-up export lines
        ("a", 1, "﻿" + header), ("a", 2, good + '"'), ("a", 3, '"' * 10_000 + good), ("a", 4, '﻿T2,"P,2"' + good[5:]),
        ("a", 5, good.replace("Cali", "C\x01li")), ("b", 1, good), ("b", 2, good)]
    raw = spark.createDataFrame([(f, n, bytearray(t.encode())) for f, n, t in lines], "file_name string, line_no long, raw binary")
    parsed = parse_lines(raw)
    rows = {(r.file_name, r.line_no): r for r in parsed.rows.collect()}
    assert set(rows) == {("a", 2), ("a", 3), ("a", 4), ("a", 5)}
    assert rows["a", 2].channel == "App" and rows["a", 3].txn_id == "T1"
    assert (rows["a", 4].txn_id, rows["a", 4].sku) == ("﻿T2", "P,2") and rows["a", 5].city == "C\x01li"
    assert {(r.file_name, r.line_no, r.reason) for r in parsed.quarantine.collect()} == {
        ("b", 1, "missing_header"), ("b", 2, "missing_header")}
