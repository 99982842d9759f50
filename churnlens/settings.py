"""Settings of the feature build and of the model.

Defaults: quarterly periods, churn when the next observed period's sales fall
by more than half, the 10,000 highest-selling clients per period, a 90-day
last-order limit, an expanding training window and churn rows weighted 5 to 1.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace


@dataclass(frozen=True)
class FeatureSettings:
    """Parameters of the feature build.

    period: period length such as ``"3mo"``, ``"1mo"``, ``"1w"``, ``"7d"`` or ``"1y"``.
    churn_threshold: a period is churn when the next observed sales change is below it.
    n_clients: clients kept per period, ranked by sales.
    last_order_days: keep a row only when the client's last order is fewer than this
        many days after the period end; ``None`` switches the filter off.
    relationship_order_col: column whose smallest value orders the relationship codes.
    """

    period: str = "3mo"
    churn_threshold: float = -0.5
    n_clients: int = 10_000
    last_order_days: int | None = 90
    relationship_order_col: str = "client_id"

    def with_(self, **changes) -> "FeatureSettings":
        return replace(self, **changes)

    def as_dict(self) -> dict:
        return asdict(self)


@dataclass(frozen=True)
class ModelSettings:
    """Parameters of the boosted-tree classifier and the backtest.

    window: -1 fits each fold on all earlier training periods; k >= 1 on the previous k.
    positive_weight: sample weight of churn rows (other rows weigh 1).
    parallelism: folds of other estimators fitted at the same time, as in Spark's CrossValidator.
    """

    window: int = -1
    positive_weight: float = 5.0
    max_iter: int = 100
    step_size: float = 0.1
    max_depth: int = 5
    min_instances_per_node: int = 20
    max_bins: int = 255
    seed: int = 42
    parallelism: int = 32

    def with_(self, **changes) -> "ModelSettings":
        return replace(self, **changes)

    def describe(self) -> str:
        """Text naming the classifier and its class weight, as stored in the run log."""
        return (
            f"BoostedTrees(maxIter={self.max_iter}, stepSize={self.step_size}, "
            f"maxDepth={self.max_depth}, minInstancesPerNode={self.min_instances_per_node}, "
            f"positive_weight={self.positive_weight:g})"
        )
