"""Random forests bundled with their feature names, classes and scaling to prevent training-serving skew."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from matchflow.models.scaling import Scaling
from matchflow.operators.features import build_feature_array
from matchflow.storage.workspace import cached

_ROWS_PER_TRAINING_TASK = 200_000
_MIN_TRAINING_TASKS = 4
# Weights rounded to this step sum exactly in any order, so task completion order cannot change a tree split.
_WEIGHT_GRID = 2**-12

Label = int | str


@dataclass(frozen=True)
class TrainingConfig:
    """Features and hyperparameters for training. ``keys`` are the columns that identify an example."""

    features: Sequence[str]
    keys: Sequence[str]
    trees: int = 10
    depth: int = 5
    min_leaf_rows: int = 1
    seed: int = 42
    balanced: bool = False
    standardised: bool = False


@dataclass(frozen=True)
class Model:
    """A trained random forest and its metadata. ``version`` is set once the model has been saved."""

    forest: RandomForestClassificationModel
    features: list[str]
    classes: list[Label]
    scaling: Scaling | None
    training_rows: int
    trained_at: str
    model_type: str = "RandomForestClassifier"
    version: int | None = None

    def with_probabilities(
        self, df: DataFrame, output_columns: Mapping[Label, str]
    ) -> DataFrame:
        """Add a probability column for each given class, using 0 for classes not seen in training.

        Features are resolved by name: column order and extra columns are ignored, and missing features default to 0.
        """
        scored = self.forest.transform(
            df.withColumn(
                "_features", _assemble_features(df, self.features, self.scaling)
            )
        )
        probabilities = {
            label: col("_probability")[index]
            for index, label in enumerate(self.classes)
        }
        return (
            scored.withColumn("_probability", vector_to_array(col("_probability")))
            .withColumns(
                {
                    name: probabilities.get(label, lit(0.0))
                    for label, name in output_columns.items()
                }
            )
            .drop("_features", "_probability")
        )


def class_sizes(examples: DataFrame) -> dict[Label, int]:
    """Return the row count for each non-null ``label``, sorted by label."""
    return dict(
        sorted(examples.filter("label IS NOT NULL").groupBy("label").count().collect())
    )


def balanced_weights(class_counts: Mapping[Label, int]) -> dict[Label, float]:
    """Compute class weights that give each class the same total weight while keeping the mean row weight at 1."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * count)
        for label, count in class_counts.items()
    }


def lookup_by_label(values: Mapping[Label, float]) -> Column:
    """Map each row's ``label`` to its entry in ``values``."""
    cases = (
        when(col("label") == label, float(value)) for label, value in values.items()
    )
    return coalesce(*cases, lit(None).cast("double"))


def train(examples: DataFrame, config: TrainingConfig) -> Model | None:
    """Fit a random forest on the labelled rows of ``examples``, or return None if there are none.

    The input is scanned several times. MLlib draws bootstrap samples per partition, so partitioning and sort order
    depend only on the keys and row count. This makes training deterministic regardless of how the input was stored.
    """
    labelled = examples.filter("label IS NOT NULL")
    class_counts = class_sizes(labelled)
    if not class_counts:
        return None
    row_count = sum(class_counts.values())
    scaling = Scaling.fit(labelled, config.features) if config.standardised else None
    weights = (
        balanced_weights(class_counts)
        if config.balanced
        else dict.fromkeys(class_counts, 1.0)
    )
    # Declare the number of classes so MLlib does not need an extra pass to infer it.
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(len(class_counts), 2)}
    }
    training_df = (
        labelled.repartition(
            max(_MIN_TRAINING_TASKS, math.ceil(row_count / _ROWS_PER_TRAINING_TASK)),
            *config.keys,
        )
        .sortWithinPartitions(*config.keys)
        .select(
            _assemble_features(labelled, config.features, scaling).alias("_features"),
            lookup_by_label(
                {label: index for index, label in enumerate(class_counts)}
            ).alias("_class", metadata=label_metadata),
            (F.round(lookup_by_label(weights) / _WEIGHT_GRID) * _WEIGHT_GRID).alias(
                "_weight"
            ),
        )
    )
    classifier = RandomForestClassifier(
        featuresCol="_features",
        labelCol="_class",
        weightCol="_weight",
        probabilityCol="_probability",
        predictionCol="",
        rawPredictionCol="",
        numTrees=config.trees,
        maxDepth=config.depth,
        minInstancesPerNode=config.min_leaf_rows,
        seed=config.seed,
    )
    with cached(training_df):
        forest = classifier.fit(training_df)
    return Model(
        forest,
        list(config.features),
        list(class_counts),
        scaling,
        row_count,
        datetime.now(UTC).isoformat(),
    )


def _assemble_features(
    df: DataFrame, features: Sequence[str], scaling: Scaling | None
) -> Column:
    values = build_feature_array(df, features)
    return array_to_vector(values if scaling is None else scaling.apply(values))
