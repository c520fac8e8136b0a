"""Weight-of-evidence (WoE) scorecard parameters and their validation."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from scoreloom.definitions import FEATURES


class InvalidScorecardError(ValueError):
    """Raised when a scorecard is invalid and cannot be used for scoring."""

    def __init__(self, name: str, errors: Sequence[str]):
        super().__init__(f"scorecard {name!r} is refused: {'; '.join(errors)}")


@dataclass(frozen=True)
class ScoreScaling:
    """Scaling from log-odds to points. The defaults give 600 at odds of 50:1, with 20 points to double the odds."""

    offset: float = 487.122876205
    factor: float = 28.853900818


@dataclass(frozen=True)
class Binning:
    """A feature's `[lower, upper)` bins, their WoE values and the feature's coefficient."""

    feature: str
    splits: Sequence[float]
    woe: Sequence[float]
    beta: float
    missing_woe: float = 0.0
    special_values: Sequence[float] = ()
    special_woe: float = 0.0

    def __post_init__(self) -> None:
        for name in ("splits", "woe", "special_values"):
            object.__setattr__(self, name, tuple(getattr(self, name)))

    def faults(self) -> list[str]:
        scalars = (self.beta, self.missing_woe, self.special_woe)
        if not _all_finite([*scalars, *self.splits, *self.woe, *self.special_values]):
            return [f"{self.feature} has a number that is not finite"]
        errors = []
        if any(lower >= upper for lower, upper in pairwise(self.splits)):
            errors.append(f"{self.feature} has splits that do not rise")
        if len(self.woe) != len(self.splits) + 1:
            errors.append(
                f"{self.feature} has {len(self.woe)} weights for {len(self.splits)} splits"
            )
        return errors


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model over binned features. `valid_from` is when it took effect, if ever."""

    name: str
    intercept: float
    binnings: Sequence[Binning]
    valid_from: datetime | None = None
    scaling: ScoreScaling = ScoreScaling()

    def __post_init__(self) -> None:
        object.__setattr__(self, "binnings", tuple(self.binnings))

    def faults(self) -> list[str]:
        """Return all validation errors, or an empty list if the scorecard is valid."""
        errors = find_binning_errors(self.binnings)
        if not _all_finite([self.intercept]):
            errors.append("the intercept is not finite")
        return errors


def find_binning_errors(binnings: Sequence[Binning]) -> list[str]:
    """Return validation errors for a model's binnings, which must cover exactly the nine features, once each."""
    actual = Counter(binning.feature for binning in binnings)
    expected = Counter(FEATURES)
    return [
        *(f"{feature} is absent" for feature in expected - actual),
        *(f"{feature} is unknown or repeated" for feature in actual - expected),
        *(error for binning in binnings for error in binning.faults()),
    ]


def _all_finite(values: Iterable[float | None]) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)
