"""Base classes and shared helpers for classifiers.

A classifier is fitted on a vector column ``features`` and a binary column ``label``. The fitted
model adds ``score``, the probability of label 1.
"""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, when

from panelspark.features.scaling import MedianImputer
from panelspark.functions.numeric import classify
from panelspark.operators.sampling import class_counts
from panelspark.stages import FittedStage, StageEstimator

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"
SCORE = "score"
PREDICTED = "predicted"
BALANCED = "balanced"

ClassCounts = tuple[int, int]


def make_assembler(
    columns: Sequence[str], output_col: str = FEATURES
) -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=output_col)


def fit_scaler(train_df: DataFrame, input_col: str) -> Model:
    """Fit a stage that standardizes a vector column into ``features`` (mean 0, variance 1)."""
    if train_df.isEmpty():
        return make_assembler([input_col])
    return StandardScaler(withMean=True, inputCol=input_col, outputCol=FEATURES).fit(
        train_df
    )


def fit_preprocessor(train_df: DataFrame, columns: Sequence[str]) -> PipelineModel:
    """Fit a pipeline that median-imputes ``columns`` and assembles them into a feature vector."""
    return PipelineModel(
        [MedianImputer(columns).fit(train_df), make_assembler(columns)]
    )


def select_training_columns(
    df: DataFrame, label_col: str, *extra_cols: str
) -> DataFrame:
    """Select ``extra_cols``, the features and the label (cast to double), in that order."""
    return df.select(*extra_cols, FEATURES, col(label_col).cast("double").alias(LABEL))


def compute_class_weights(
    positive_weight: float | str, counts: ClassCounts
) -> tuple[float, float]:
    """Return the (negative, positive) class weights. ``balanced`` equalizes the class totals."""
    if positive_weight == BALANCED:
        return sum(counts) / (2 * counts[0]), sum(counts) / (2 * counts[1])
    return 1.0, float(positive_weight)


def with_class_weights(df: DataFrame, weights: tuple[float, float]) -> DataFrame:
    return df.withColumn(
        WEIGHT, when(col(LABEL) == 1, weights[1]).otherwise(weights[0])
    )


@dataclass(eq=False)
class ConstantModel(FittedStage):
    """Fallback model with a constant score, for training data with fewer than two classes."""

    probability: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(SCORE, lit(self.probability))


@dataclass(eq=False)
class ProbabilityModel(FittedStage):
    """Wraps a probabilistic MLlib classifier to output its positive-class probability."""

    classifier: Model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.classifier.transform(dataset)
        probability = vector_to_array(col("probability"))[1]
        return scored_df.withColumn(SCORE, probability).drop(
            "rawPrediction", "probability", "prediction"
        )


@dataclass(eq=False)
class AverageModel(FittedStage):
    """Averaging ensemble. Adds ``member_scores``, in member order, and their mean as ``score``."""

    members: Sequence[Model]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score_cols = [f"_{self.uid}_{i}" for i in range(len(self.members))]
        for member, score_col in zip(self.members, score_cols, strict=True):
            scored_df = member.transform(dataset).withColumnRenamed(SCORE, score_col)
            dataset = scored_df.drop(
                *(set(scored_df.columns) - {*dataset.columns, score_col})
            )
        mean = expr("aggregate(member_scores, 0D, (total, one) -> total + one)") / len(
            score_cols
        )
        combined_df = dataset.withColumn("member_scores", array(*score_cols)).drop(
            *score_cols
        )
        return combined_df.withColumn(SCORE, mean)


@dataclass(eq=False)
class DecisionThreshold(FittedStage):
    """Final stage of a published model. Adds the model name, threshold and binary prediction."""

    model_name: str
    threshold: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                "model_name": lit(self.model_name),
                "threshold": lit(self.threshold),
                PREDICTED: classify(SCORE, self.threshold),
            }
        )


@dataclass(eq=False)
class Classifier(StageEstimator):
    """Base binary classifier that falls back to a constant model when a class is missing.

    Fitting makes several passes over the input, so cache it first.
    """

    def _fit(self, dataset: DataFrame) -> FittedStage:
        counts = class_counts(dataset, LABEL)
        if min(counts) > 0:
            return self._train(dataset, counts)
        return self._constant(counts[1] / sum(counts) if sum(counts) else 0.5)

    @abstractmethod
    def _train(self, rows: DataFrame, counts: ClassCounts) -> FittedStage:
        """Fit a model on training data that contains both classes."""

    def _constant(self, probability: float) -> FittedStage:
        return ConstantModel(probability)
