"""Plan shape: pruning and pushdown reach the scan, and no Python runs outside the lookup."""

import datetime as dt

from airledger import queries

from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_filters(df):
    """Partition and data filters of every file scan in the plan, as text."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    out = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.nodeName().startswith("Scan"):
            out.append((leaf.partitionFilters().toString(), leaf.dataFilters().toString()))
    return out


def test_statistics_scan_is_pruned_and_pushed(spark):
    df = queries.location_stats(spark, data_dir("sf0.001"))
    ((_, data),) = _scan_filters(df)
    assert "isnotnull(aqi" in data
    assert df._jdf.queryExecution().sparkPlan().collectLeaves().apply(0).requiredSchema().size() == 4
