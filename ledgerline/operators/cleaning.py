"""Cleaning of raw extracts, with every dropped row accounted for.

The cleaning runs three ordered steps:

1. ``remove_duplicates`` - of rows equal in every column (NULL equals NULL),
   one goes on;
2. ``remove_bad_amount`` - rows whose numeric column is NULL, a NULL token
   or not a plain number that fits the target decimal;
3. ``remove_missing_date`` - rows whose required columns are NULL or empty.

A row is charged to the first step it fails. Clean rows, rejected rows and
the drop report all come from one aggregate of the input by every column:
each distinct row appears once with its number of copies, so duplicates are
never shuffled one by one and a heavily repeated row costs one row per map
task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.columns import as_list
from ledgerline.functions.numbers import parse_decimal

# Text that stands for "no value" in legacy extracts, compared exactly.
NULL_TOKENS = ("N/A", "NULL", "null", "na", "NA", "NaN", "nan", "")

STEPS = ("remove_duplicates", "remove_bad_amount", "remove_missing_date")


def _present(frame: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(frame.schema[name].dataType, StringType):
        return col.isNotNull() & (col != "")
    return col.isNotNull()


def _amount_ok(numeric: Sequence[str], null_tokens: Sequence[str], numeric_type: str) -> Column:
    ok = F.lit(True)
    for name in numeric:
        col = F.col(name)
        text = col.cast("string")
        ok = ok & col.isNotNull() & ~text.isin(*null_tokens) & parse_decimal(text, numeric_type).isNotNull()
    return ok


def _required_ok(frame: DataFrame, required: Sequence[str]) -> Column:
    ok = F.lit(True)
    for name in required:
        ok = ok & _present(frame, name)
    return ok


def _upper(text: Column) -> Column:
    """Upper case by Unicode rules, whatever the locale of the cluster."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def _typed(frame: DataFrame, numeric: Sequence[str], upper: Sequence[str], numeric_type: str) -> list[Column]:
    out = []
    for name in frame.columns:
        if name in numeric:
            out.append(parse_decimal(F.col(name).cast("string"), numeric_type).alias(name))
        elif name in upper:
            out.append(_upper(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return out


def distinct_with_copies(frame: DataFrame, copies: str = "_copies") -> DataFrame:
    """Each distinct row once, with its number of copies."""
    return frame.groupBy(*frame.columns).agg(F.count(F.lit(1)).alias(copies))


def classify(
    frame: DataFrame,
    numeric: str | Iterable[str] = (),
    required: str | Iterable[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
    numeric_type: str = "decimal(18,2)",
) -> DataFrame:
    """Distinct rows with ``_copies`` and ``_step``: NULL for a clean row,
    else the step that rejects its first copy. Clean rows, rejects and the
    report can all be cut from this one aggregate (see the ``*_from``
    functions), for instance after writing it once."""
    numeric, required = as_list(numeric), as_list(required)
    distinct = distinct_with_copies(frame)
    step = (
        F.when(~_amount_ok(numeric, null_tokens, numeric_type), F.lit(STEPS[1]))
        .when(~_required_ok(frame, required), F.lit(STEPS[2]))
    )
    return distinct.withColumn("_step", step)


def clean_records(
    frame: DataFrame,
    numeric: str | Iterable[str] = (),
    required: str | Iterable[str] = (),
    upper: str | Iterable[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
    numeric_type: str = "decimal(18,2)",
) -> DataFrame:
    """The clean rows: one per distinct input row passing both tests, with the
    ``numeric`` columns parsed to ``numeric_type`` and the ``upper`` columns
    upper-cased (Unicode rules). Rows differing only in case both survive."""
    classified = classify(frame, numeric, required, null_tokens, numeric_type)
    return clean_from(classified, numeric, upper, numeric_type)


def clean_from(
    classified: DataFrame,
    numeric: str | Iterable[str] = (),
    upper: str | Iterable[str] = (),
    numeric_type: str = "decimal(18,2)",
) -> DataFrame:
    """The clean rows of a :func:`classify` result, typed and upper-cased."""
    numeric, upper = as_list(numeric), as_list(upper)
    columns = _row_columns(classified)
    return classified.filter(F.col("_step").isNull()).select(
        *_typed(classified.select(*columns), numeric, upper, numeric_type)
    )


def _row_columns(classified: DataFrame) -> list[str]:
    return [c for c in classified.columns if c not in ("_copies", "_step")]


def clean_typed_records(
    frame: DataFrame,
    required: str | Iterable[str] = (),
    upper: str | Iterable[str] = (),
) -> DataFrame:
    """The lighter cleaning of typed input: repeated rows once, rows with a NULL
    required column dropped, ``upper`` columns upper-cased, nothing cast."""
    required, upper = as_list(required), as_list(upper)
    kept = frame.dropDuplicates().filter(_required_ok(frame, required) if required else F.lit(True))
    return kept.select(*_typed(frame, [], upper, ""))


def rejected_rows(
    frame: DataFrame,
    numeric: str | Iterable[str] = (),
    required: str | Iterable[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
    numeric_type: str = "decimal(18,2)",
    step_name: str = "reject_step",
) -> DataFrame:
    """Every row the cleaning drops, as it arrived, with the step that rejected
    it. Of each group of n identical rows, n - 1 are duplicates; the copy that
    goes on is charged to the first test it fails, if any."""
    classified = classify(frame, numeric, required, null_tokens, numeric_type)
    return rejects_from(classified, step_name)


def rejects_from(classified: DataFrame, step_name: str = "reject_step") -> DataFrame:
    """The rejected rows of a :func:`classify` result, as they arrived."""
    columns = _row_columns(classified)
    row = F.struct(*[F.col(c) for c in columns]).alias("r")
    copies = (F.col("_copies") - 1).cast("int")
    duplicates = F.array_repeat(F.struct(row, F.lit(STEPS[0]).alias("s")), copies)
    first = F.array_repeat(
        F.struct(row, F.col("_step").alias("s")),
        F.when(F.col("_step").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
    )
    rejects = classified.select(F.explode(F.concat(duplicates, first)).alias("_x"))
    return rejects.select(
        *[F.col(f"_x.r.{c}").alias(c) for c in columns], F.col("_x.s").alias(step_name)
    )


def drop_report(
    frame: DataFrame,
    numeric: str | Iterable[str] = (),
    required: str | Iterable[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
    numeric_type: str = "decimal(18,2)",
) -> DataFrame:
    """``(step_no, step, rows_left, rows_removed)``: 0 input, 1-3 the steps,
    4 total. Each row is charged to the first step it fails, so the removals
    of steps 1-3 add up to the total. One aggregate over the distinct rows."""
    return report_from(classify(frame, numeric, required, null_tokens, numeric_type))


def report_from(classified: DataFrame) -> DataFrame:
    """The drop report of a :func:`classify` result."""
    totals = classified.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n0"),
        F.count(F.lit(1)).cast("bigint").alias("n1"),
        F.count_if(F.col("_step").isNull() | (F.col("_step") == STEPS[2])).cast("bigint").alias("n2"),
        F.count_if(F.col("_step").isNull()).cast("bigint").alias("n3"),
    )
    def entry(no, name, left, removed):
        return F.struct(
            F.lit(no).alias("step_no"),
            F.lit(name).alias("step"),
            left.cast("bigint").alias("rows_left"),
            removed.cast("bigint").alias("rows_removed"),
        )

    n0, n1, n2, n3 = (F.col(c) for c in ("n0", "n1", "n2", "n3"))
    entries = [
        entry(0, "input", n0, F.lit(0)),
        entry(1, STEPS[0], n1, n0 - n1),
        entry(2, STEPS[1], n2, n1 - n2),
        entry(3, STEPS[2], n3, n2 - n3),
        entry(4, "total", n3, n0 - n3),
    ]
    return totals.select(F.inline(F.array(*entries)))
