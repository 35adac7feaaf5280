"""Read one sheet of many spreadsheet workbooks (.xlsx) as one table.

Workbooks are listed and loaded by Spark's ``binaryFile`` source and decoded
on the executors inside ``mapInPandas``: each workbook is one unit of work,
so throughput grows with the number of files and executors, and no workbook
passes through the driver.

A workbook is a zip of XML parts. The decoder reads the workbook part to
find the sheet by name (or takes the first sheet), the shared-strings part,
and the sheet's rows. Cells may be sparse; their column comes from the cell
reference (``C7``). Supported cell kinds: shared strings, inline strings,
plain strings, booleans and numbers; dates and timestamps are read from
serial day numbers. The first row is the header; values
are matched to the declared schema by header name, and an empty or missing
cell is NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgerline.session import filesystem, ship_package

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
EXCEL_EPOCH = dt.date(1899, 12, 30)
_REF = re.compile(r"([A-Z]+)(\d+)")


def _q(tag: str, ns: str = MAIN_NS) -> str:
    return f"{{{ns}}}{tag}"


def _column_index(ref: str) -> int:
    letters = _REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    """Concatenated text runs of a string item (``<t>`` or rich ``<r><t>``)."""
    return "".join(t.text or "" for t in node.iter(_q("t")))


def _sheet_part(archive: zipfile.ZipFile, sheet: str | None) -> str | None:
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    sheets = workbook.find(_q("sheets"))
    chosen = None
    for node in sheets:
        if sheet is None or node.get("name") == sheet:
            chosen = node.get(_q("id", REL_NS))
            break
    if chosen is None:
        return None
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(_q("Relationship", PKG_REL_NS)):
        if rel.get("Id") == chosen:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def iter_sheet_rows(content: bytes, sheet: str | None) -> Iterator[list[str | bool | None]]:
    """The rows of one sheet as lists of cell texts (booleans as bool), dense
    by column; nothing when the workbook has no such sheet. The sheet is
    parsed incrementally and each row is released once read, so memory stays
    bounded by the shared strings and one row."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part = _sheet_part(archive, sheet)
        if part is None:
            return
        shared: list[str] = []
        if "xl/sharedStrings.xml" in archive.namelist():
            strings = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.iter(_q("si"))]
        with archive.open(part) as stream:
            for _, row in ElementTree.iterparse(stream, events=("end",)):
                if row.tag != _q("row"):
                    continue
                cells: dict[int, str | bool | None] = {}
                for position, cell in enumerate(row.iter(_q("c"))):
                    ref = cell.get("r")
                    col = _column_index(ref) if ref else position
                    kind = cell.get("t", "n")
                    value_node = cell.find(_q("v"))
                    raw = value_node.text if value_node is not None else None
                    if kind == "s":
                        value = shared[int(raw)] if raw is not None else None
                    elif kind == "inlineStr":
                        node = cell.find(_q("is"))
                        value = _text(node) if node is not None else None
                    elif kind == "b":
                        value = None if raw is None else raw.strip() == "1"
                    else:
                        value = raw
                    cells[col] = value
                row.clear()
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]


def read_sheet_rows(content: bytes, sheet: str | None) -> list[list[str | bool | None]]:
    """All rows of one sheet (see :func:`iter_sheet_rows`)."""
    return list(iter_sheet_rows(content, sheet))


def _convert(value, data_type: DataType):
    if value is None or (isinstance(value, str) and value == "" and not isinstance(data_type, StringType)):
        return None
    if isinstance(data_type, StringType):
        return value if isinstance(value, str) else str(value)
    if isinstance(data_type, BooleanType):
        return value if isinstance(value, bool) else str(value).strip().lower() in ("1", "true")
    text = str(value).strip()
    try:
        number = Decimal(text)
    except InvalidOperation:
        return None
    if isinstance(data_type, (LongType, IntegerType, ShortType)):
        return int(number) if number == number.to_integral_value() else None
    if isinstance(data_type, DecimalType):
        return number.quantize(Decimal(1).scaleb(-data_type.scale))
    if isinstance(data_type, (DoubleType, FloatType)):
        return float(number)
    if isinstance(data_type, DateType):
        return EXCEL_EPOCH + dt.timedelta(days=int(number))
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        # Serial days with the time as a fraction, kept to the millisecond.
        return dt.datetime.combine(EXCEL_EPOCH, dt.time()) + dt.timedelta(milliseconds=round(float(number) * 86_400_000))
    return text


CHUNK_ROWS = 10_000


def _decoder(schema: StructType, sheet: str | None):
    names = [f.name for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = iter_sheet_rows(bytes(content), sheet)
                first = next(rows, None)
                if first is None:
                    continue
                header = [str(h).strip() if h is not None else None for h in first]
                position = [header.index(n) if n in header else None for n in names]
                records = []
                for row in rows:
                    if not any(v not in (None, "") for v in row):
                        continue
                    records.append(
                        [
                            _convert(row[i] if i is not None and i < len(row) else None, f.dataType)
                            for i, f in zip(position, schema.fields)
                        ]
                    )
                    if len(records) == CHUNK_ROWS:
                        yield pd.DataFrame.from_records(records, columns=names)
                        records = []
                if records:
                    yield pd.DataFrame.from_records(records, columns=names)

    return decode


def read_xlsx(
    spark: SparkSession,
    path_glob: str,
    schema: StructType | str,
    sheet: str | None = None,
) -> DataFrame:
    """Rows of sheet ``sheet`` (the first sheet when None) of every workbook
    matching ``path_glob``, typed by ``schema``. Workbooks without the sheet
    contribute no rows, and a pattern matching no file gives an empty table."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fs, pattern = filesystem(spark, path_glob)
    if not fs.globStatus(pattern):
        return spark.createDataFrame([], schema)
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path_glob).select("content")
    return files.mapInPandas(_decoder(schema, sheet), schema)
