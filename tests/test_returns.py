"""Simulated returns and histograms do not depend on row order or rounding."""

from __future__ import annotations

from basketlens.functions.stats import equal_width_bins
from basketlens.operators.returns import simulate


def test_simulation_ignores_row_order(spark):
    rows = [("baseline", "targeted", 100 * (i + 1), 0.05 * (i + 1), 40.0 + i, 30.0 * (i + 1), 0.4, 0.1) for i in range(3)]
    rows.append(("baseline", "blanket", 600, 0.02, 41.0, 60.0, 0.4, 0.1))
    columns = "scenario string, arm string, n_customers long, response_prior double, mean_aov double, total_cost double, margin double, discount double"
    one, other = (simulate(spark.createDataFrame(r, columns).coalesce(1)).orderBy("iteration").toPandas() for r in (rows, rows[::-1]))
    assert one.equals(other)


def test_bins_follow_their_reported_bounds(spark):
    values = spark.createDataFrame([(float(v),) for v in range(45)], "v double")
    bins = equal_width_bins(values, "v", 20).collect()
    for b in bins:
        last = b["bin"] == 19
        assert b["n"] == sum(b["lower"] <= v < b["upper"] or last and v == b["upper"] for v in range(45))
