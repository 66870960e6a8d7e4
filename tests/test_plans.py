"""Physical plans: built-in expressions only, pushdown, and map-side aggregation."""

from __future__ import annotations

import pytest

from candleworks.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["dedupe_candles", "returns_1h", "missing_intervals", "load_summary",
                                  "enrich_candles", "return_quantiles_approx", "top_daily_movers"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES), plan


def test_dedupe_aggregates_before_the_shuffle(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = jobs.dedupe_candles(spark, sf001)
        text = df._jdf.queryExecution().executedPlan().treeString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "partial_min_by" in text
    pushed = text[text.index("PushedFilters: ["):].split("]", 1)[0]
    assert "EqualTo(interval,1m)" in pushed and "IsNotNull(open)" in pushed


def test_bars_read_only_needed_columns(spark, sf001):
    text = jobs.ohlc_1d(spark, sf001)._jdf.queryExecution().executedPlan().treeString()
    assert "request_start" not in text
