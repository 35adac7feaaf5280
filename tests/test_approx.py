"""Approximate distinct keys and quantiles against exact answers."""

from __future__ import annotations

import duckdb
import pytest

from ledgerline.plans.positions import approx_amount_quantiles
from ledgerline.plans.validation import approx_distinct_key_validation
from ledgerline.sources.tables import table_path


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_within_two_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {r.table_name: (r.source_distinct_keys, r.target_distinct_keys)
           for r in approx_distinct_key_validation(spark, path).collect()}
    for name, (s, t, key) in {"trades": ("src_trades", "tgt_trades", "trade_id"),
                              "settlements": ("src_settlements", "tgt_settlements", "settlement_id")}.items():
        for estimate, table in zip(got[name], (s, t)):
            exact = duckdb.sql(f"SELECT count(DISTINCT {key}) FROM '{table_path(path, table)}'").fetchall()[0][0]
            assert abs(estimate - exact) <= 0.02 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    values = duckdb.sql(
        f"SELECT commodity_code, list(amount ORDER BY amount) FILTER (WHERE amount IS NOT NULL), count(*) "
        f"FROM '{table_path(path, 'src_trades')}' GROUP BY commodity_code"
    ).fetchall()
    exact = {code: (sorted(v or []), n) for code, v, n in values}
    rows = approx_amount_quantiles(spark, path).collect()
    assert len(rows) == len(exact)
    for r in rows:
        ordered, n = exact[r.commodity_code]
        assert r.trade_rows == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not ordered:
                assert value is None
                continue
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks, (r.commodity_code, q, value)
            target = q * len(ordered)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(ordered))
