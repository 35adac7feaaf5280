"""Readers and writers: CSV round trips keep quotes, spaces, NULLs and empty
text; workbooks decode shared and inline strings, sparse cells and numbers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile
from collections import Counter
from decimal import Decimal as D

from ledgerline.sources.csv import read_csv, write_csv, write_named_csv
from ledgerline.sources.pairs import pair_row_counts, read_table_pairs
from ledgerline.sources.xlsx import read_xlsx


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerline-test-")


def test_csv_round_trip_text(spark):
    # Made-up values chosen to stress the CSV dialect.
    rows = [
        (" padded ", '{"a": "x, y", "b": "say ""hi"""}', ""),
        (None, "back\\slash, comma", "ünïcödé"),
        ("", None, "  "),
        ("", None, "  "),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = f"{_scratch()}/out"
    write_csv(df, path)
    back = read_csv(spark, path, "string", columns=["a", "b", "c"])
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    write_csv(df, path, mode="overwrite")
    assert read_csv(spark, path, "a string, b string, c string").count() == 4


def test_csv_typed_and_inferred(spark):
    ts = dt.datetime(2024, 3, 1, 6, 5, 4)
    rows = [(3000000000, D("12.50"), dt.date(2024, 3, 1), ts, "x"), (1, None, None, ts, None)]
    schema = "id bigint, amount decimal(18,2), day date, at timestamp_ntz, note string"
    df = spark.createDataFrame(rows, schema)
    path = f"{_scratch()}/typed"
    write_csv(df, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    assert [tuple(r) for r in read_csv(spark, path, schema).orderBy("id").collect()] == sorted(rows, key=lambda r: r[0])
    inferred = read_csv(spark, path, "infer")
    assert dict(inferred.dtypes)["id"] == "bigint"
    assert dict(inferred.dtypes)["amount"] == "double"
    assert dict(inferred.dtypes)["day"] == "date"


def test_named_csv_file(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "metric string, value bigint")
    target = f"{_scratch()}/report.csv"
    write_named_csv(spark, df, target)
    assert os.path.isfile(target)
    assert sorted(tuple(r) for r in read_csv(spark, target, "metric string, value bigint").collect()) == [("a", 1), ("b", 2)]


def test_table_pairs(spark):
    root = _scratch()
    schema = "id bigint"
    for side, n in (("source", 3), ("target", 2)):
        write_csv(spark.range(n).withColumnRenamed("id", "id"), f"{root}/{side}/t1")
        write_csv(spark.range(0).withColumnRenamed("id", "id"), f"{root}/{side}/empty")
    pairs = read_table_pairs(spark, f"{root}/source", f"{root}/target", ["t1", "empty"],
                             lambda s, p: read_csv(s, p, schema))
    got = sorted(tuple(r) for r in pair_row_counts(pairs).collect())
    assert got == [("empty", "source", 0), ("empty", "target", 0), ("t1", "source", 3), ("t1", "target", 2)]


SHEET_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook(path: str, sheets: dict[str, str], shared: list[str]) -> None:
    """A minimal workbook: ``sheets`` maps names to <sheetData> bodies."""
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    )
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {SHEET_NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
            + "</sheets></workbook>",
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        for i, body in enumerate(sheets.values(), 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", f"<worksheet {SHEET_NS}><sheetData>{body}</sheetData></worksheet>")
        z.writestr(
            "xl/sharedStrings.xml",
            f"<sst {SHEET_NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>",
        )


def test_workbooks(spark):
    root = _scratch()
    header = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>'
              '<c r="C1" t="s"><v>2</v></c><c r="D1" t="inlineStr"><is><t>desk_id</t></is></c></row>')
    trades = header + (
        '<row r="2"><c r="A2"><v>1000000001</v></c><c r="B2" t="s"><v>3</v></c><c r="C2"><v>1250.5</v></c>'
        '<c r="D2" t="inlineStr"><is><t>DESK_A</t></is></c></row>'
        '<row r="3"><c r="A3"><v>1000000002</v></c><c r="D3" t="inlineStr"><is><t> DESK B </t></is></c></row>'
    )
    shared = ["trade_id", "commodity_code", "amount", "CU"]
    _workbook(f"{root}/a.xlsx", {"notes": '<row r="1"><c r="A1" t="inlineStr"><is><t>x</t></is></c></row>', "trades": trades}, shared)
    _workbook(f"{root}/b.xlsx", {"trades": header + '<row r="2"><c r="A2"><v>7</v></c><c r="C2"><v>1E3</v></c></row>'}, shared)
    _workbook(f"{root}/c.xlsx", {"other": header}, shared)
    schema = "trade_id bigint, commodity_code string, amount decimal(18,2), desk_id string"
    got = sorted(tuple(r) for r in read_xlsx(spark, f"{root}/*.xlsx", schema, sheet="trades").collect())
    assert got == [
        (7, None, D("1000.00"), None),
        (1000000001, "CU", D("1250.50"), "DESK_A"),
        (1000000002, None, None, " DESK B "),
    ]
    first = read_xlsx(spark, f"{root}/a.xlsx", "x string")
    assert [tuple(r) for r in first.collect()] == []


def test_workbook_dates_and_flags(spark):
    root = _scratch()
    body = ('<row r="1"><c r="A1" t="inlineStr"><is><t>day</t></is></c><c r="B1" t="inlineStr"><is><t>at</t></is></c>'
            '<c r="C1" t="inlineStr"><is><t>ok</t></is></c></row>'
            '<row r="2"><c r="A2"><v>45292</v></c><c r="B2"><v>45292.25</v></c><c r="C2" t="b"><v>1</v></c></row>'
            '<row r="3"><c r="C3" t="b"><v>0</v></c></row>')
    _workbook(f"{root}/d.xlsx", {"s": body}, [])
    rows = read_xlsx(spark, f"{root}/d.xlsx", "day date, at timestamp_ntz, ok boolean").collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 6, 0, 0), True),
        (None, None, False),
    ]


def test_workbook_glob_matching_nothing(spark):
    empty = read_xlsx(spark, f"{_scratch()}/*.xlsx", "trade_id bigint")
    assert empty.count() == 0 and empty.columns == ["trade_id"]
