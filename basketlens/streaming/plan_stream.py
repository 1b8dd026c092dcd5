"""Keep a derived per-customer table (the campaign plan) current after every merged batch.

The plan depends on population quantiles of the features, so any customer's
row can change when others' lines arrive; after each batch the plan is
rebuilt from the current feature table and the stored table replaced. The
rebuild is one customer-sized job, independent of how many lines exist.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from basketlens.streaming.feature_state import FeatureState


def table_refresher(path: str, build: Callable[[DataFrame], DataFrame]):
    """An ``on_batch`` hook writing ``build(features)`` to ``path`` (overwrite) after each batch."""
    def refresh(state: FeatureState) -> None:
        build(state.features()).write.mode("overwrite").parquet(path)
    return refresh
