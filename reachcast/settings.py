"""Job configuration: parameters, defaults and TOML loading."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from datetime import UTC, datetime
from typing import Any, Literal

CUSTOMER_COL = "customer_id"
SENT_COL = "sent"
LABEL_COL = "opened"
SCORE_COL = "pred_open_prob"

ClassWeight = Literal["balanced"] | Mapping[int, float] | None


def check_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` for a value outside [0, 1], such as a percentage passed by mistake."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value}")


@dataclass(frozen=True)
class TransactionColumns:
    """Column names of a transaction table."""

    key: str = "tx_id"
    user: str = "user_id"
    time: str = "tx_time"
    amount: str = "amount"
    fraud: str = "is_fraud"
    issued: str = "card_issue_date"


@dataclass(frozen=True)
class FeatureEngineeringConfig:
    """Which transaction features to derive.

    ``prior_fraud`` is the fraud rate excluding the row's own label, which avoids target leakage.
    ``as_of`` is the reference time for computing card age; ``None`` means now.
    """

    velocity: bool = False
    window_hours: float = 1
    z_score: bool = True
    rolling_fraud: bool = False
    prior_fraud: bool = False
    window_transactions: int = 7
    card_age: bool = False
    as_of: datetime | None = None
    columns: TransactionColumns = TransactionColumns()

    def __post_init__(self) -> None:
        if self.window_hours < 0 or self.window_transactions < 1:
            raise ValueError(
                "window_hours must be 0 or more, and window_transactions 1 or more"
            )

    def pinned(self) -> FeatureEngineeringConfig:
        """Return a copy with ``as_of`` fixed, so that features do not depend on the run date."""
        return replace(self, as_of=self.as_of or datetime.now(UTC).replace(tzinfo=None))

    def to_json(self) -> str:
        """Serialize the config to JSON, to be stored with the outputs it produced."""
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, text: str) -> FeatureEngineeringConfig:
        """Deserialize a config written by :meth:`to_json`."""
        values = json.loads(text)
        as_of = datetime.fromisoformat(values["as_of"]) if values["as_of"] else None
        return apply_overrides(cls(), {**values, "as_of": as_of})


@dataclass(frozen=True)
class FeatureConfig:
    """A model's feature columns, in encoding order.

    ``derived_by`` is set by the step that adds transaction features. It is saved with the
    model, so that scoring and training derive them the same way.
    """

    numeric: tuple[str, ...] = (
        "age",
        "income",
        "tenure",
        "last_purchase_days",
        "avg_order_value",
    )
    categorical: tuple[str, ...] = ("campaign_channel", "campaign_type")
    derived_by: FeatureEngineeringConfig | None = None

    @property
    def names(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. A ``max_depth`` of 0 means unlimited.

    Nodes below ``min_split`` rows are not split, and a leaf holds at least ``min_leaf`` rows.
    """

    n_trees: int = 100
    max_depth: int = 10
    min_split: int = 2
    min_leaf: int = 1
    class_weight: ClassWeight = None
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with log loss and no early stopping.

    MLlib does not regularize the values of small leaves, so leaf size controls overfitting. A
    leaf holds at least ``min_leaf_share`` of the rows.
    """

    n_rounds: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    min_leaf_share: float = 0.04
    max_bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class GridSearchConfig:
    """Hyperparameter grid for tuning the random forest.

    Trees of unlimited depth grow with the data, and MLlib keeps a model in one process. Each
    candidate, and the refitted best model, is therefore trained on a stratified random sample of
    at most ``max_fit_rows``. Encoders are fitted, and AUCs computed, on all rows.
    """

    n_trees: tuple[int, ...] = (50, 100, 150)
    max_depth: tuple[int, ...] = (10, 20, 0)
    min_split: tuple[int, ...] = (5, 10, 15)
    max_fit_rows: int = 100_000


@dataclass(frozen=True)
class SplitConfig:
    """Settings for the holdout, test and cross-validation splits."""

    holdout_fraction: float = 0.2
    test_fraction: float = 0.2
    folds: int = 5
    seed: int = 42

    def __post_init__(self) -> None:
        check_fraction("holdout_fraction", self.holdout_fraction)
        check_fraction("test_fraction", self.test_fraction)
        if self.folds < 2:
            raise ValueError(f"folds must be 2 or more, got {self.folds}")


@dataclass(frozen=True)
class TargetingConfig:
    """The fraction of customers to contact, and settings for the backtest vs. random targeting."""

    fraction: float = 0.3
    months: int = 6
    random_months: int = 3
    runs: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        check_fraction("fraction", self.fraction)
        if (
            self.runs < 1
            or self.months < 1
            or not 0 <= self.random_months <= self.months
        ):
            raise ValueError(
                "a backtest needs a run, a month, and random_months within months"
            )


@dataclass(frozen=True)
class EconomicsConfig:
    """Campaign economics: cost per send, open-to-order conversion rate and order value."""

    cost_per_send: float = 0.05
    conversion_rate: float = 0.1
    order_value: float = 100.0

    def __post_init__(self) -> None:
        check_fraction("conversion_rate", self.conversion_rate)


@dataclass(frozen=True)
class AlertConfig:
    """Weekly alert thresholds for score drift from the baseline (PSI) and ranking quality (AUC)."""

    max_psi: float = 0.1
    min_auc: float = 0.76


@dataclass(frozen=True)
class Settings:
    """Top-level config. A TOML file has one table per section and lists only its overrides."""

    experiment: str = "open_model"
    features: FeatureConfig = FeatureConfig()
    engineering: FeatureEngineeringConfig = FeatureEngineeringConfig()
    forest: Forest = Forest()
    boosting: Boosting = Boosting()
    grid: GridSearchConfig = GridSearchConfig()
    splits: SplitConfig = SplitConfig()
    targeting: TargetingConfig = TargetingConfig()
    economics: EconomicsConfig = EconomicsConfig()
    alerts: AlertConfig = AlertConfig()


def load_settings(path: str) -> Settings:
    """Load settings from a TOML file, using defaults for omitted values."""
    with open(path, "rb") as file:
        return apply_overrides(Settings(), tomllib.load(file))


def apply_overrides(config: Any, overrides: Mapping[str, Any]) -> Any:
    """Return a copy of ``config`` with nested overrides applied. Unknown keys raise an error."""
    unknown_keys = sorted(set(overrides) - {field.name for field in fields(config)})
    if unknown_keys:
        raise ValueError(
            f"Unknown settings in {type(config).__name__}: {', '.join(unknown_keys)}"
        )
    values = {}
    for name, value in overrides.items():
        if is_dataclass(getattr(config, name)):
            values[name] = apply_overrides(getattr(config, name), value)
        else:
            values[name] = tuple(value) if isinstance(value, list) else value
    return replace(config, **values)
