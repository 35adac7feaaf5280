"""Lookup enrichment, net positions and JSON flattening on small tables."""

from __future__ import annotations

from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.operators import enrich, flatten, positions
from ledgerline.operators.flatten import TRADE_METADATA_SCHEMA

FACTS = "trade_id bigint, commodity_code string, amount decimal(18,2), currency string"
LOOKUP = "commodity_code string, commodity_name string, lot_size int, currency string"


def test_enrich_rounding_zero_lots_and_fan_out(spark):
    facts = spark.createDataFrame(
        [(1, "CU", D("25000.50"), "EUR"), (2, "ZN", D("32000.00"), None), (3, "XX", D("5.00"), None),
         (4, "AL", D("10.00"), None), (5, None, D("1.00"), None), (6, "CU", D("-25000.50"), None)],
        FACTS,
    )
    lookup = spark.createDataFrame(
        [("CU", "Copper", 20, "USD"), ("ZN", "Zinc", 6, "USD"), ("AL", "Alu", 0, "usd"),
         ("NI", "Nickel", 1, "USD"), ("ZN", "Zinc B", 3, "USD")],
        LOOKUP,
    )
    joined = enrich.with_lots(enrich.enrich(facts, lookup, "commodity_code"))
    got = sorted((r.trade_id, r.commodity_name, r.trade_value_lots, r.currency) for r in joined.collect())
    assert got == [
        (1, "Copper", D("1250.03"), "USD"),      # 1250.025 rounds up, lookup currency replaces
        (2, "Zinc", D("5333.33"), "USD"),
        (2, "Zinc B", D("10666.67"), "USD"),     # duplicated code fans out
        (3, None, None, None),
        (4, "Alu", None, "usd"),                 # zero lot size gives NULL
        (5, None, None, None),
        (6, "Copper", D("-1250.03"), "USD"),     # half away from zero
    ]
    unmatched = sorted(r.trade_id for r in enrich.unmatched_references(facts, lookup, "commodity_code").collect())
    assert unmatched == [3, 5]
    codes = {r.commodity_code: r.trade_rows for r in enrich.unmatched_codes(facts, lookup, "commodity_code").collect()}
    assert codes == {"XX": 1, None: 1}


def test_net_positions_limit_and_unknown_directions(spark):
    schema = "commodity string, direction string, amount decimal(18,2)"
    df = spark.createDataFrame(
        [("A", "BUY", D("50000.00")), ("B", "BUY", D("50000.01")), ("C", "SELL", D("60000.00")),
         ("D", "XFER", D("10.00")), ("D", None, D("5.00")), ("D", "BUY", None), ("D", "buy", D("1.00")),
         (None, "BUY", D("2.00"))],
        schema,
    )
    rows = positions.net_positions(df, ["commodity"], limit=50000).collect()
    got = [(r.commodity, r.gross_buy, r.gross_sell, r.net_position, r.status) for r in rows]
    assert got == [
        ("B", D("50000.01"), D("0.00"), D("50000.01"), "BREACHED"),
        ("A", D("50000.00"), D("0.00"), D("50000.00"), "OK"),
        (None, D("2.00"), D("0.00"), D("2.00"), "OK"),
        ("D", D("0.00"), D("0.00"), D("-16.00"), "OK"),
        ("C", D("0.00"), D("60000.00"), D("-60000.00"), "OK"),
    ]


def test_flatten_json_edge_cases(spark):
    # Made-up metadata documents, including broken ones.
    texts = [
        '{"counterparty":"CP1","settlement_date":"2024-01-02","currency":"USD","broker_id":"B1"}',
        '{ "currency" : "EUR", "counterparty" : "caf\\u00e9" , "tags":["a"], "desk_note":"x"}',
        '{"counterparty":null,"currency":"GBP"}',
        '{"counterparty":"","currency":"GBP"}',
        '{"counterparty":"CP2","settle',
        "counterparty=CP3",
        None,
        '{"counterparty":"CP4"} trailing text',
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "trade_id int, metadata_json string")
    flat = flatten.flag_missing(flatten.flatten_json(df, "metadata_json", TRADE_METADATA_SCHEMA), ["counterparty"])
    got = [(r.trade_id, r.counterparty, r.currency, r.data_quality_flag) for r in flat.orderBy("trade_id").collect()]
    assert got == [
        (0, "CP1", "USD", "OK"),
        (1, "café", "EUR", "OK"),
        (2, None, "GBP", "MISSING_COUNTERPARTY"),
        (3, "", "GBP", "OK"),
        (4, None, None, "MISSING_COUNTERPARTY"),
        (5, None, None, "MISSING_COUNTERPARTY"),
        (6, None, None, "MISSING_COUNTERPARTY"),
        (7, None, None, "MISSING_COUNTERPARTY"),
    ]
    assert flat.columns == ["trade_id", "counterparty", "settlement_date", "currency", "broker_id", "data_quality_flag"]
    assert flatten.quality_issues(flat).count() == 5


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    pairs=st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(-10**15, 10**15).map(lambda c: D(c).scaleb(-2))),
            st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
        ),
        min_size=1,
        max_size=30,
    )
)
def test_lots_round_half_away_from_zero_exactly(spark, pairs):
    from decimal import ROUND_HALF_UP, localcontext

    from ledgerline.functions.numbers import divide_half_up

    df = spark.createDataFrame(pairs, "amount decimal(18,2), lot_size int")
    got = [r.v for r in df.select(divide_half_up(df.amount, df.lot_size).alias("v")).collect()]

    def expected(amount, lot):
        if amount is None or lot is None or lot == 0:
            return None
        with localcontext() as ctx:
            ctx.prec = 60
            value = (amount / D(lot)).quantize(D("0.01"), rounding=ROUND_HALF_UP)
        return value if abs(value) < D(10) ** 16 else None

    assert got == [expected(a, lot) for a, lot in pairs]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["A", "B", None]),
            st.sampled_from(["BUY", "SELL", "buy", None]),
            st.one_of(st.none(), st.integers(-10**7, 10**7).map(lambda c: D(c).scaleb(-2))),
        ),
        max_size=30,
    )
)
def test_net_positions_match_a_plain_statement(spark, rows):
    df = spark.createDataFrame(rows, "commodity string, direction string, amount decimal(18,2)")
    got = {r.commodity: (r.gross_buy, r.gross_sell, r.net_position, r.status)
           for r in positions.net_positions(df, ["commodity"], limit=50000).collect()}
    want = {}
    for commodity, direction, amount in rows:
        buy, sell, net = want.get(commodity, (D(0), D(0), D(0)))[:3]
        if amount is not None:
            buy += amount if direction == "BUY" else 0
            sell += amount if direction == "SELL" else 0
            net += amount if direction == "BUY" else -amount
        want[commodity] = (buy, sell, net)
    want = {k: (b, s, n, "BREACHED" if n > 50000 else "OK") for k, (b, s, n) in want.items()}
    assert got == want


def test_text_that_is_not_one_json_object_gives_nulls(spark):
    # Damaged and doubled documents, made up for the test.
    texts = ['{"counterparty":"A"} {"x":1}', '{"counterparty":"D"} junk }', "{'counterparty':'B'}", ' {"counterparty":"C"}\n']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    found = flatten.flatten_json(frame, "t", flatten.TRADE_METADATA_SCHEMA).orderBy("i").collect()
    assert [r.counterparty for r in found] == [None, None, None, "C"]


# Made-up documents: each is one object, or looks like one and is not.
WHOLE = ['{"counterparty":"A"}', ' {"x":[1,2],"counterparty":"A"}\n', '{"counterparty":"A","tags":[{"counterparty":"B"}]}']
BROKEN = [
    '{"counterparty":"A"}] junk }',
    '{"counterparty":"A"}],[{"x":1}',
    '{"counterparty":"A"}]}',
    '{"counterparty":"A"},"closed":true},{"x":[1]}',
    '{"counterparty":"A"}{"x":1}',
    '{"counterparty":"A"',
    '[{"counterparty":"A"}]',
    "{'counterparty':'A'}",
    '{"counterparty":"A","x":NaN}',
    "null", "", None,
]


def test_only_whole_objects_are_read(spark):
    frame = spark.createDataFrame([(text,) for text in WHOLE + BROKEN], "document string")
    read = [r.counterparty for r in flatten.flatten_json(frame, "document", "counterparty string").collect()]
    assert read == ["A"] * len(WHOLE) + [None] * len(BROKEN)


def test_field_inventory_needs_no_schema(spark):
    texts = [
        '{"a":1,"b":"","c":null,"d":{"a":"inner"},"e":[{"f":1}],"g":true}',
        '{ "a" : 1.5e3 , "\\u0061" : "twice", "A ":false}',
        '{"a":-7,"b":"x"}', "{}", *BROKEN,
    ]
    frame = spark.createDataFrame([(text,) for text in texts], "document string")
    assert {tuple(r) for r in flatten.field_inventory(frame, "document").collect()} == {
        ("a", "number", 3), ("a", "string", 1), ("b", "string", 2), ("c", "null", 1), ("d", "object", 1),
        ("e", "array", 1), ("g", "boolean", 1), ("A ", "boolean", 1),
    }
