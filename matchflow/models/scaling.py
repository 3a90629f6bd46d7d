"""Feature standardisation using statistics fitted once on the training data and then persisted."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, expr, inline, lit, zip_with

from matchflow.operators.features import build_feature_array
from matchflow.storage.folders import Folder, Snapshot

_SCALING_FILE = "scaling.json"


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and population standard deviation. Constant features use a standard deviation of 1.

    MLlib's scaler always maps a feature that was constant in training to 0, which would hide later changes in it.
    """

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling | None":
        """Compute statistics for all features in a single aggregation. Return None if ``df`` is empty."""
        values = [f"values[{index}]" for index in range(len(features))]
        means_sql = ", ".join(f"avg({value})" for value in values)
        stddevs_sql = ", ".join(
            f"if(min({value}) = max({value}), 1D, stddev_pop({value}))"
            for value in values
        )
        stats = (
            df.select(build_feature_array(df, features).alias("values"))
            .selectExpr(
                "count(*) AS rows",
                f"array({means_sql}) AS means",
                f"array({stddevs_sql}) AS deviations",
            )
            .first()
        )
        return (
            cls(list(features), stats.means, stats.deviations) if stats.rows else None
        )

    def apply(self, values: Column) -> Column:
        """Standardise an array column whose elements are in ``self.features`` order."""
        stats_sql = ", ".join(
            f"array({mean!r}D, {stddev!r}D)"
            for mean, stddev in zip(self.means, self.deviations)
        )
        return zip_with(
            values,
            expr(f"array({stats_sql})"),
            lambda value, stats: (value - stats[0]) / stats[1],
        )

    def save(self, folder: Folder) -> None:
        Snapshot(folder).replace(
            lambda staging: (staging / _SCALING_FILE).write_text(
                json.dumps(asdict(self))
            )
        )

    @classmethod
    def load(cls, folder: Folder) -> "Scaling":
        return cls(**json.loads((Snapshot(folder).current / _SCALING_FILE).read_text()))


def scaled_values(
    df: DataFrame, key: str, features: Sequence[str], scaling: Scaling | None
) -> DataFrame:
    """Return one row per ``key`` and feature with ``raw_value`` and ``scaled_value`` (null if ``scaling`` is None)."""
    feature_names = features if scaling is None else scaling.features
    raw = build_feature_array(df, feature_names)
    scaled = array().cast("array<double>") if scaling is None else scaling.apply(raw)
    columns = (
        lit(list(feature_names)).alias("feature"),
        raw.alias("raw_value"),
        scaled.alias("scaled_value"),
    )
    return df.select(key, inline(arrays_zip(*columns)))
