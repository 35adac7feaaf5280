"""Embedded JSON documents: parse with a declared schema, flag gaps, and list
what the documents hold.

Parsing runs in the JVM, and with a declared schema reads only the declared
fields. Text that is NULL or not one JSON object (truncated, not JSON, or
followed by more text) gives NULL in every field.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from ledgerline.functions.columns import as_list

# The four fields of the trade metadata document; the date stays text.
TRADE_METADATA_SCHEMA = StructType(
    [
        StructField("counterparty", StringType()),
        StructField("settlement_date", StringType()),
        StructField("currency", StringType()),
        StructField("broker_id", StringType()),
    ]
)

PARSING = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Type names of parsed JSON values, by how they begin; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}


def parse_object(text: Column, kind: DataType | str) -> Column:
    """The JSON object in ``text`` as ``kind`` (a struct or map type), or NULL
    when the text is not exactly one complete object.

    The parser stops after the first complete value, so the text is parsed
    inside brackets that must close after it: as the only element of an array,
    which text after the object breaks unless it begins with ``]``, and then as
    a field of an object, which such text breaks.
    """
    kind = kind if isinstance(kind, str) else kind.simpleString()
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", PARSING)
    closed = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}')), "closed boolean", PARSING)
    whole = text.rlike(r"^\s*\{[\s\S]*\}\s*$") & (F.size(found) == 1)
    return F.when(whole & (~text.contains("]") | closed["closed"]), F.get(found, F.lit(0)))


def flatten_json(frame: DataFrame, column: str, schema: StructType | str) -> DataFrame:
    """Replaces ``column`` with one column per top-level field of ``schema``,
    in place. Absent fields and JSON nulls are NULL; extra fields are
    ignored."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    parsed = parse_object(F.col(column), schema)
    out = []
    for name in frame.columns:
        if name == column:
            out += [parsed.getField(f.name).alias(f.name) for f in schema.fields]
        else:
            out.append(F.col(name))
    return frame.select(*out)


def field_inventory(frame: DataFrame, column: str) -> DataFrame:
    """Every top-level field of the JSON objects in ``column``, without a
    schema: ``field_name``, ``json_type`` (string, number, boolean, object,
    array or null) and ``row_count``, the rows that hold the field with a value
    of that type. Text that is not one complete object is left out, and so is
    an object that Spark's variant type cannot hold, such as one with a nested
    object that names a field twice. A top-level field named twice counts once
    per type. Rows are counted per map task first, so only distinct fields are
    shuffled.
    """
    fields = F.map_entries(parse_object(F.col(column), "map<string,variant>"))

    def described(field: Column) -> Column:
        kind = F.schema_of_variant(field["value"])
        name = F.lit("number")
        for start, json_type in JSON_TYPES.items():
            name = F.when(kind.startswith(start), F.lit(json_type)).otherwise(name)
        return F.struct(field["key"].alias("field_name"), name.alias("json_type"))

    found = frame.select(F.explode(F.array_distinct(F.transform(fields, described))).alias("field"))
    return found.groupBy("field.field_name", "field.json_type").agg(F.count(F.lit(1)).alias("row_count"))


def flag_missing(frame: DataFrame, required: str | Iterable[str], flag: str = "data_quality_flag") -> DataFrame:
    """Adds ``flag``: ``MISSING_<FIELD>`` for the first NULL required field,
    else ``OK``. An empty string is present."""
    expr = None
    for name in as_list(required):
        cond = F.col(name).isNull()
        label = F.lit(f"MISSING_{name.upper()}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return frame.withColumn(flag, expr.otherwise(F.lit("OK")))


def quality_issues(frame: DataFrame, flag: str = "data_quality_flag") -> DataFrame:
    """The flagged rows that are not OK."""
    return frame.filter(F.col(flag) != "OK")
