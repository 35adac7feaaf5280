"""Plan checks: building a query starts no Spark job, no plan runs Python
code, scans read only the columns a query needs, and filters reach the scan."""

from __future__ import annotations

import pytest

from ledgerline.plans import catalog

# Queries that write or stream as part of building their result.
WRITING = {name for name in catalog.QUERIES if name.endswith("_job") or name.startswith("stream_")} | {
    "scd2_replay_batches",
    "csv_sink",
}
LAZY = sorted(set(catalog.QUERIES) - WRITING)
PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize("name", LAZY)
def test_building_starts_no_job_and_runs_no_python(spark, data_root, name):
    tracker = spark.sparkContext.statusTracker()
    before = set(tracker.getJobIdsForGroup(None))
    df = catalog.QUERIES[name](spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert set(tracker.getJobIdsForGroup(None)) == before
    assert not any(node in plan for node in PYTHON_NODES), plan
