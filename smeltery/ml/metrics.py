"""Classification metrics computed from the output of `Classifier.assess`."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from smeltery.operators.reports import record

# Cap the loss of a confident misclassification, equivalent to clipping probabilities at 1e-15.
_MAX_LOG_LOSS = -math.log(1e-15)


class Scores(NamedTuple):
    """Overall evaluation metrics. `log_loss` and `accuracy` are None if there are no rows."""

    scored_rows: int
    log_loss: float | None
    accuracy: float | None


def overall_scores(predictions: DataFrame) -> Scores:
    capped_loss = least("log_loss", lit(_MAX_LOG_LOSS))
    is_correct = (col("label") == col("prediction")).cast("int")
    weight = col("copies")
    means = [
        F.sum(value * weight) / F.sum(weight) for value in (capped_loss, is_correct)
    ]
    return Scores(*predictions.agg(coalesce(F.sum(weight), lit(0)), *means).first())


def class_metrics(predictions: DataFrame, classes: Sequence[int | str]) -> DataFrame:
    """Compute counts, precision, recall and F1 for each of `classes` and any other observed label.

    Every row also includes the overall `accuracy` and its baseline, `majority_share`: the fraction
    of samples with the most frequent label. Ratios with a zero denominator are 0.
    """
    label = col("label")
    prediction = col("prediction")
    count = col("count")
    zero = lit(0)
    correct = when(label == prediction, count).otherwise(0)

    def build_counts(
        class_label: Column, support: Column, predicted: Column, correct: Column
    ) -> Column:
        return record(
            {
                "label": class_label,
                "support": support,
                "predicted": predicted,
                "correct": correct,
            }
        )

    label_type = predictions.schema["label"].dataType
    zero_counts = [
        build_counts(lit(class_label).cast(label_type), zero, zero, zero)
        for class_label in classes
    ]
    observed_counts = [
        build_counts(label, count, zero, correct),
        build_counts(prediction, zero, count, zero),
    ]
    per_class_df = (
        predictions.groupBy(label, prediction)
        .agg(F.sum("copies").alias("count"))
        .select(inline(array(*observed_counts)))
        .unionByName(
            predictions.sparkSession.range(0, 1, 1, 1).select(
                inline(array(*zero_counts))
            )
        )
        .groupBy(label)
        .agg(*[F.sum(name).alias(name) for name in ("support", "predicted", "correct")])
    )
    support, predicted, correct = col("support"), col("predicted"), col("correct")
    return (
        per_class_df.agg(
            collect_list(struct("*")).alias("classes"),
            _safe_divide(F.sum(correct), F.sum(support)).alias("accuracy"),
            _safe_divide(F.max(support), F.sum(support)).alias("majority_share"),
        )
        .select(inline("classes"), "accuracy", "majority_share")
        .select(
            *per_class_df.columns,
            _safe_divide(correct, predicted).alias("class_precision"),
            _safe_divide(correct, support).alias("class_recall"),
            _safe_divide(2 * correct, predicted + support).alias("class_f1"),
            "accuracy",
            "majority_share",
        )
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
