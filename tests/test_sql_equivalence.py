"""Each relational job equals its reference SQL, run by DuckDB on the same tables.

Runs on the smallest scale and on the odd tables (nulls, repeated rows and
repeated keys), where cleaning and the per-customer aggregates are most
likely to go wrong.
"""

from __future__ import annotations

import os

import pytest

from basketlens.operators import churn_labels as CL
from basketlens.operators import cleaning as C
from basketlens.operators import features as FT
from basketlens.operators import lifetime as LV
from basketlens.operators import migration as MG
from basketlens.operators import scaling as SC
from basketlens.plans import jobs as J
from basketlens.plans.stages import forget_materialised

from duckdb_tables import duck_views
from frames import mismatch

PAIRS = {
    "clean_invoice_lines": (J.clean_invoice_lines, C.CLEAN_INVOICE_LINES_SQL),
    "cleaning_audit": (J.cleaning_audit, C.CLEANING_AUDIT_SQL),
    "cleaning_audit_total": (J.cleaning_audit_total, C.CLEANING_AUDIT_TOTAL_SQL),
    "rejected_lines": (J.rejected_lines, C.REJECTED_LINES_SQL),
    "snapshot_time": (J.snapshot_time, FT.SNAPSHOT_TIME_SQL),
    "customer_features": (J.customer_features, FT.CUSTOMER_FEATURES_SQL),
    "feature_summary": (J.feature_summary, FT.FEATURE_SUMMARY_SQL),
    "row_and_customer_counts": (J.row_and_customer_counts, FT.ROW_AND_CUSTOMER_COUNTS_SQL),
    "skewed_feature_selection": (J.skewed_feature_selection, SC.SKEWED_FEATURE_SELECTION_SQL),
    "scaler_parameters": (J.scaler_parameters, SC.SCALER_PARAMETERS_SQL),
    "scale_features": (J.scale_features, SC.SCALE_FEATURES_SQL),
    "unscale_features": (J.unscale_features, SC.UNSCALE_FEATURES_SQL),
    "feature_histograms": (J.feature_histograms, SC.FEATURE_HISTOGRAMS_SQL),
    "period_segments": (J.period_segments, MG.PERIOD_SEGMENTS_SQL),
    "segment_migration": (J.segment_migration, MG.SEGMENT_MIGRATION_SQL),
    "migration_cohorts": (J.migration_cohorts, MG.MIGRATION_COHORTS_SQL),
    "segment_retention": (J.segment_retention, MG.SEGMENT_RETENTION_SQL),
    "churn_labels": (J.churn_labels, CL.CHURN_LABELS_SQL),
    "churn_base_rate": (J.churn_base_rate, CL.CHURN_BASE_RATE_SQL),
    "lifetime_summary": (J.lifetime_summary, LV.LIFETIME_SUMMARY_SQL),
    "lifetime_holdout_summary": (J.lifetime_holdout_summary, LV.LIFETIME_HOLDOUT_SUMMARY_SQL),
    "spend_frequency_correlation": (J.spend_frequency_correlation,
                                    LV.SPEND_FREQUENCY_CORRELATION_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    job, sql = PAIRS[name]
    forget_materialised()
    got = job(spark, folder).toPandas()
    want = duck_views(folder).execute(sql).df()
    problem = mismatch(got, want)
    assert problem is None, f"{name} on {scale}: {problem}"
