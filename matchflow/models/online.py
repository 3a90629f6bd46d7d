"""An online match model that updates incrementally without reprocessing earlier examples.

A random forest cannot be updated, so this is a Bayesian linear regression of the final goal margin on half-time
home-away differences. Its only state is sums of cross products. These sufficient statistics are additive, so the model
does not depend on how results are batched, and there is no learning rate to tune.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchflow.models.match import most_likely_outcome

# Feature expressions mapped to the prior standard deviation of their weights, in goals.
_INPUTS = {
    "1D": 0.5,
    "double(home_goals - away_goals)": 1.0,
    "(home_xg - away_xg)": 0.3,
    "(home_shots - away_shots) / 3": 0.2,
    "(home_event_count - away_event_count) / (home_event_count + away_event_count) * 5": 0.2,
}
_TERMS = (*_INPUTS, "double(margin)")
# Prior variance of the goal margin, and the strength of that prior as a pseudo-count of matches.
_PRIOR_VARIANCE = 2.0
_PRIOR_MATCHES = 5

# Per-side totals that the features are derived from.
SIDE_TOTALS = ("goals", "xg", "shots", "event_count")
PARAMETERS_SCHEMA = "weights array<double>, spread double, matches_learned long"


@dataclass(frozen=True)
class OnlineModel:
    """Regression state. ``moments`` is the flattened outer product of features and margin, summed over all matches."""

    moments: Sequence[float] = (0.0,) * len(_TERMS) ** 2

    @property
    def matches_learned(self) -> int:
        return round(self.moments[0])

    def learn(self, moments: Sequence[float]) -> "OnlineModel":
        """Return a new model updated with a batch's ``moments``, as computed by :func:`aggregate_moments`."""
        return OnlineModel(np.add(self.moments, moments).tolist())

    def parameters(self) -> tuple[list[float], float, int]:
        """Return the posterior weights, logistic error scale and match count, in ``PARAMETERS_SCHEMA`` order."""
        moments = np.reshape(self.moments, (len(_TERMS), len(_TERMS)))
        ridge_penalty = np.diag(_PRIOR_VARIANCE / np.square(list(_INPUTS.values())))
        weights = np.linalg.solve(moments[:-1, :-1] + ridge_penalty, moments[:-1, -1])
        penalised_rss = max(moments[-1, -1] - weights @ moments[:-1, -1], 0)
        variance = (_PRIOR_MATCHES * _PRIOR_VARIANCE + penalised_rss) / (
            _PRIOR_MATCHES + self.matches_learned
        )
        return weights.tolist(), math.sqrt(3 * variance) / math.pi, self.matches_learned


def aggregate_moments() -> Column:
    """Aggregate matches into sufficient statistics. Requires both sides' ``SIDE_TOTALS`` and the final ``margin``."""
    return expr(
        f"array({', '.join(f'sum({left} * ({right}))' for left in _TERMS for right in _TERMS)})"
    )


def with_forecast(matches: DataFrame) -> DataFrame:
    """Add the forecast columns. Requires both sides' ``SIDE_TOTALS`` and the ``PARAMETERS_SCHEMA`` columns."""
    expected_margin_sql = " + ".join(
        f"weights[{index}] * {feature}" for index, feature in enumerate(_INPUTS)
    )
    p_away_win, p_away_or_draw = (
        expr(f"1 / (1 + exp(({expected_margin_sql} + {offset}) / spread))")
        for offset in (0.5, -0.5)
    )
    probabilities = {
        "p_away_win": p_away_win,
        "p_draw": p_away_or_draw - p_away_win,
        "p_home_win": 1 - p_away_or_draw,
    }
    return matches.withColumns(probabilities).withColumn(
        "prediction", most_likely_outcome()
    )
