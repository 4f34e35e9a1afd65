"""Model specification: a feature list, a scaler, window parameters and a predictor."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearily.catalog import PROFILE_FEATURES


class Predictor(Protocol):
    """Interface for mapping a column of input vectors to a column of scores."""

    def check_width(self, width: int) -> None:
        """Raise ValueError if the predictor is incompatible with vectors of length ``width``."""

    def predict(self, vectors: Column) -> Column:
        """Return the score for each vector, or null for a null vector."""


@dataclass(frozen=True)
class ModelInputs:
    """A model's ordered features and its scaler: value * scale_mul + scale_add."""

    name: str
    features: tuple[str, ...]
    scale_mul: tuple[float, ...]
    scale_add: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.features:
            raise ValueError(f"model {self.name!r} has no features")
        if not len(self.features) == len(self.scale_mul) == len(self.scale_add):
            raise ValueError(
                f"the scaler of model {self.name!r} doesn't match its features"
            )

    @property
    def reads_profile_only(self) -> bool:
        """Whether only profile features are used, so even a day without records can be complete."""
        return set(self.features) <= set(PROFILE_FEATURES)

    @property
    def scaler_terms(self) -> list[tuple[str, float, float]]:
        """The (feature, scale_mul, scale_add) tuple for each feature."""
        return list(
            zip(self.features, map(float, self.scale_mul), map(float, self.scale_add))
        )

    def unscaled(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Return a day's unscaled features as an array; ``get_column`` resolves feature names."""
        return F.array(*map(get_column, self.features)).cast("array<double>")

    def scaled(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Return a day's scaled features as an array."""
        return F.array(
            *(get_column(name) * mul + add for name, mul, add in self.scaler_terms)
        )

    def is_complete(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Return whether all of a day's features are non-null. Other columns are ignored."""
        complete = F.lit(True)
        for name in self.features:
            complete &= get_column(name).isNotNull()
        return complete


@dataclass(frozen=True)
class Model(ModelInputs):
    """A model's inputs, window parameters and optional predictor, which is required for scoring.

    A window is the latest ``window_size`` complete days. It is stale if its latest day is more
    than ``max_data_staleness`` days after its oldest.
    """

    window_size: int
    max_data_staleness: int
    deep_learning: bool = False
    predictor: Predictor | None = field(default=None, compare=False, repr=False)

    def __post_init__(self) -> None:
        super().__post_init__()
        if not isinstance(self.window_size, int) or self.window_size < 1:
            raise ValueError(
                f"the window of model {self.name!r} must be at least 1 whole day"
            )
        if self.max_data_staleness < 0:
            raise ValueError(
                f"max_data_staleness of model {self.name!r} must not be negative"
            )
        if self.predictor is not None:
            self.predictor.check_width(self.width)

    @property
    def width(self) -> int:
        """The length of the input vector."""
        return self.window_size * len(self.features)


def get_required_features(models: Iterable[ModelInputs]) -> tuple[str, ...]:
    """Return the distinct features used by the models, in order of first appearance."""
    return tuple(dict.fromkeys(name for model in models for name in model.features))
