"""Customer analytics on Spark.

DataFrame operators that clean raw invoice lines, build per-customer
behaviour features, scale and cluster customers, judge those clusterings,
name segments, estimate lifetime value, train churn models, follow customers
between periods, build a rule-based campaign plan and estimate its return.

Every operator is a function from DataFrames to a DataFrame; jobs that read
and write stored tables live in :mod:`basketlens.plans`.
"""

from basketlens.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
