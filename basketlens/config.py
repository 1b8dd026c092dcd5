"""Default parameters of every analysis, as frozen dataclasses.

Every operator takes its thresholds as arguments; these are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

SEED = 42

# The seven customer features, in their fixed order.
FEATURES = ("recency", "frequency", "monetary", "tenure",
            "avg_order_value", "avg_gap_days", "products")

# Churn models never see recency: the label is defined from it.
CHURN_INPUTS = ("frequency", "monetary", "tenure", "avg_order_value",
                "avg_gap_days", "products")

# Segment names in best-to-worst order; 'noise' is the label -1 segment.
SEGMENTS = ("top", "loyal", "big_spender", "at_risk", "lost", "potential", "general")
NOISE_SEGMENT = "noise"


@dataclass(frozen=True)
class CleaningRules:
    min_quantity: int = 1
    min_price: float = 0.01
    cancel_prefix: str = "C"


@dataclass(frozen=True)
class ScalingParams:
    skew_threshold: float = 0.5


@dataclass(frozen=True)
class ClusteringParams:
    k_min: int = 2
    k_max: int = 10
    k_override: int | None = None
    kmeans_starts: int = 4
    gmm_min: int = 2
    gmm_max: int = 10
    gmm_starts: int = 8
    start_rows: int = 3000
    min_points: int = 5
    hdbscan_min_cluster_size: int = 50
    hdbscan_min_samples: int = 5
    spectral_neighbours: int = 10
    silhouette_sample: int = 3000
    seed: int = SEED


@dataclass(frozen=True)
class ValidationParams:
    bootstrap_rounds: int = 50
    bootstrap_rows: int = 3000
    stable_ari: float = 0.70
    max_noise: float = 0.30
    seed: int = SEED


@dataclass(frozen=True)
class ChurnParams:
    pct: float = 90.0
    test_share: float = 0.2
    folds: int = 5
    knn_neighbours: int = 15
    max_fit_rows: int = 200_000
    seed: int = SEED


@dataclass(frozen=True)
class LifetimeParams:
    penalty: float = 0.001
    months: int = 12
    monthly_discount: float = 0.01
    horizons: tuple[int, ...] = (90, 180, 365)
    holdout_days: int = 365
    penalty_ladder: tuple[float, ...] = (0.0, 0.001, 0.01, 0.1)


@dataclass(frozen=True)
class PlanParams:
    churn_high: float = 0.50
    churn_medium: float = 0.25
    clv_high_q: float = 0.80
    clv_low_q: float = 0.40
    cadence_factor: float = 0.6
    default_contact_days: int = 30
    max_priority: int = 5
    fallback_segment: str = "general"
    retention_row: str = "@retention"
    low_cost_row: str = "@low_cost"


@dataclass(frozen=True)
class ReturnParams:
    iterations: int = 10_000
    interval: float = 0.95
    concentration: float = 150.0
    basket_noise_sd: float = 0.20
    blanket_channel: str = "Email"
    default_prior: float = 0.05
    max_prior: float = 0.99
    seed: int = SEED
    blocks: int = 16


@dataclass(frozen=True)
class AnalyticsParams:
    cleaning: CleaningRules = field(default_factory=CleaningRules)
    scaling: ScalingParams = field(default_factory=ScalingParams)
    clustering: ClusteringParams = field(default_factory=ClusteringParams)
    validation: ValidationParams = field(default_factory=ValidationParams)
    churn: ChurnParams = field(default_factory=ChurnParams)
    lifetime: LifetimeParams = field(default_factory=LifetimeParams)
    plan: PlanParams = field(default_factory=PlanParams)
    returns: ReturnParams = field(default_factory=ReturnParams)
