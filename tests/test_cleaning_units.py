"""Cleaning of text extracts: number forms, NULL tokens, decimal overflow,
digits of other scripts, rows failing two steps, rows differing only in
case, and the funnel and quarantine laws."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions.numbers import parse_decimal
from ledgerline.operators import cleaning

RAW = "trade_id string, commodity string, amount string, trade_date string, desk_id string"
RULES = dict(numeric=["amount"], required=["trade_date"])


@pytest.mark.parametrize(
    "text, value",
    [
        ("1250.00", D("1250.00")),
        (" 6000.00 ", D("6000.00")),
        ("-1.005", D("-1.01")),
        ("1.005", D("1.01")),
        ("+.5", D("0.50")),
        ("5.", D("5.00")),
        ("1e3", D("1000.00")),
        ("2E-2", D("0.02")),
        ("١٢٣.00", D("123.00")),
        ("१२", D("12.00")),
        ("７５", D("75.00")),
        ("1234567890123456.994", D("1234567890123456.99")),
        ("123456789012345678901", None),
        ("12345678901234567.999", None),
        ("1,250.00", None),
        ("$4800.00", None),
        ("7 500", None),
        ("12.500.75", None),
        ("0x1F", None),
        ("1e3x", None),
        ("--", None),
        ("NaN", None),
        ("Infinity", None),
        ("abc", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_decimal(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_decimal(df.s).alias("v")).collect()[0].v == value


def _extract(spark):
    rows = [
        ("1", "Copper", "100.00", "2024-01-02", "D1"),
        ("1", "Copper", "100.00", "2024-01-02", "D1"),  # exact repeat
        ("1", "COPPER", "100.00", "2024-01-02", "D1"),  # differs only in case
        ("2", "Zinc", "N/A", "2024-01-03", "D2"),
        ("3", "Zinc", "abc", None, "D2"),               # fails amount and date: charged to amount
        ("4", "Lead", "50", "", "D3"),
        ("5", "Lead", "50", "  ", "D3"),                # blank date stays
        ("6", "Lead", None, "2024-01-03", "D3"),
        ("6", "Lead", None, "2024-01-03", "D3"),        # repeat of a bad row
        (None, None, None, None, None),
        (None, None, None, None, None),
        ("7", "straße", "1e2", "03/01/2024", "D4"),
    ]
    return spark.createDataFrame(rows, RAW)


def test_clean_records(spark):
    clean = cleaning.clean_records(_extract(spark), upper=["commodity"], **RULES)
    got = Counter((r.trade_id, r.commodity, r.amount) for r in clean.collect())
    assert got == Counter({("1", "COPPER", D("100.00")): 2, ("5", "LEAD", D("50.00")): 1, ("7", "STRASSE", D("100.00")): 1})


def test_rejects_and_report_account_for_every_row(spark):
    df = _extract(spark)
    rejects = cleaning.rejected_rows(df, **RULES).collect()
    steps = Counter(r.reject_step for r in rejects)
    assert steps == Counter({"remove_duplicates": 3, "remove_bad_amount": 4, "remove_missing_date": 1})
    report = [tuple(r) for r in cleaning.drop_report(df, **RULES).orderBy("step_no").collect()]
    assert report == [
        (0, "input", 12, 0),
        (1, "remove_duplicates", 9, 3),
        (2, "remove_bad_amount", 5, 4),
        (3, "remove_missing_date", 4, 1),
        (4, "total", 4, 8),
    ]
    clean = cleaning.clean_records(df, upper=["commodity"], **RULES).count()
    assert clean + len(rejects) == df.count()
    # Rejected rows keep their text as it arrived.
    assert ("3", "Zinc", "abc", None, "D2", "remove_bad_amount") in [tuple(r) for r in rejects]


def test_typed_cleaning_keeps_padding(spark):
    schema = "trade_id bigint, commodity string, amount decimal(18,2), trade_date date"
    import datetime as dt

    day = dt.date(2024, 1, 2)
    df = spark.createDataFrame(
        [(1, " copper ", D("1.00"), day), (1, " copper ", D("1.00"), day), (2, "zinc", None, day), (3, "lead", D("2.00"), None)],
        schema,
    )
    got = [tuple(r) for r in cleaning.clean_typed_records(df, ["amount", "trade_date"], ["commodity"]).collect()]
    assert got == [(1, " COPPER ", D("1.00"), day)]


def _python_amount(text):
    """A plain-Python statement of the amount rule, for comparison."""
    import re
    import unicodedata
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if text is None or text in cleaning.NULL_TOKENS:
        return None
    stripped = text.strip()
    digits = "".join(str(unicodedata.decimal(c)) if not c.isascii() and unicodedata.decimal(c, None) is not None else c
                     for c in stripped)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", digits):
        return None
    try:
        value = Decimal(digits)
        if value.adjusted() > 40:
            return None
        value = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal(10) ** 16 else None


amount_texts = st.one_of(
    st.none(),
    st.sampled_from(list(cleaning.NULL_TOKENS) + ["abc", "1,000", "$5", " 12.5 ", "1e3", "-0.005", "٣٫٥", "１２.３４"]),
    st.from_regex(r"[ ]?[+-]?[0-9١٢३７]{0,20}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?[ ]?", fullmatch=True),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(amount_texts, min_size=1, max_size=30))
def test_amount_rule_matches_a_plain_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.v for r in df.select(parse_decimal(df.s).alias("v")).collect()]
    assert got == [_python_amount(t) for t in texts]


extract_rows = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", None]),
        st.sampled_from(["Zinc", "ZINC", None]),
        st.sampled_from(["10.00", "N/A", "abc", " 5 ", "", None]),
        st.sampled_from(["2024-01-02", "", "  ", None]),
        st.just("D1"),
    ),
    max_size=25,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=extract_rows)
def test_cleaning_accounts_for_every_row(spark, rows):
    df = spark.createDataFrame(rows, RAW)
    clean = [tuple(r) for r in cleaning.clean_records(df, upper=["commodity"], **RULES).collect()]
    rejects = [tuple(r) for r in cleaning.rejected_rows(df, **RULES).collect()]
    report = {r.step: (r.rows_left, r.rows_removed) for r in cleaning.drop_report(df, **RULES).collect()}
    assert len(clean) + len(rejects) == len(rows)
    steps = Counter(r[-1] for r in rejects)
    assert report["total"] == (len(clean), len(rows) - len(clean))
    for step in cleaning.STEPS:
        assert report[step][1] == steps.get(step, 0)
    want_clean = Counter()
    for row in set(rows):
        trade_id, commodity, amount, trade_date, desk = row
        value = _python_amount(amount)
        if value is not None and trade_date not in (None, ""):
            want_clean[(trade_id, commodity.upper() if commodity else commodity, value, trade_date, desk)] += 1
    assert Counter(clean) == want_clean
    assert Counter(r[:5] for r in rejects) + Counter(set(rows)) == Counter(rows) + Counter(
        r for r in set(rows) if _python_amount(r[2]) is None or r[3] in (None, "")
    )


def test_upper_case_ignores_the_locale(spark):
    frame = spark.createDataFrame([("silver é",), ("straße",), (None,)], "commodity string")
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    try:
        locale.setDefault(locale.forLanguageTag("tr"))
        found = cleaning.clean_typed_records(frame, required=[], upper=["commodity"])
        assert {r.commodity for r in found.collect()} == {"SILVER É", "STRASSE", None}
    finally:
        locale.setDefault(before)
    assert found.schema["commodity"].dataType.simpleString() == "string"
