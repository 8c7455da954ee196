"""Classifier evaluation metrics. Multiple prediction columns are evaluated in a single pass."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.rounding import ratio_or_zero
from tallyworks.operators.ranking import rank_rows, running_total
from tallyworks.operators.reshape import as_rows

_METRICS = ("precision", "recall", "f1")


def confusion_counts(
    df: DataFrame,
    label_col: str,
    prediction_cols: Sequence[str],
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Return each prediction column's confusion matrix as ``actual``, ``predicted`` and ``n``, including zeros."""
    cells = as_rows(
        {
            "predictor": prediction_col,
            "actual": actual,
            "predicted": predicted,
            "n": F.count_if(
                (F.col(label_col) == actual) & (F.col(prediction_col) == predicted)
            ),
        }
        for prediction_col, actual, predicted in product(
            prediction_cols, classes, classes
        )
    )
    return df.select(cells)


def classification_report(
    df: DataFrame,
    label_col: str,
    prediction_cols: Sequence[str],
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support for each prediction column.

    Includes ``macro avg`` and support-weighted ``weighted avg`` rows, and repeats the overall accuracy on every row.
    Undefined metrics are reported as 0.
    """

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    actual = F.col("actual")
    predicted = F.col("predicted")
    total = F.sum("n")
    rows = []
    for class_label in classes:
        tp = count_where((actual == class_label) & (predicted == class_label))
        support = count_where(actual == class_label)
        num_predicted = count_where(predicted == class_label)
        metrics = (
            ratio_or_zero(tp, num_predicted),
            ratio_or_zero(tp, support),
            ratio_or_zero(2 * tp, support + num_predicted),
        )
        rows.append(
            {
                "label": str(class_label),
                **dict(zip(_METRICS, metrics)),
                "support": support,
            }
        )

    macro_avg = {name: sum(row[name] for row in rows) / len(rows) for name in _METRICS}
    weighted_avg = {
        name: ratio_or_zero(sum(row[name] * row["support"] for row in rows), total)
        for name in _METRICS
    }
    rows.append({"label": "macro avg", **macro_avg, "support": total})
    rows.append({"label": "weighted avg", **weighted_avg, "support": total})
    accuracy = ratio_or_zero(count_where(actual == predicted), total)
    report = as_rows({**row, "accuracy": accuracy} for row in rows)
    return (
        confusion_counts(df, label_col, prediction_cols, classes)
        .groupBy("predictor")
        .agg(report)
    )


def gains_curve(
    df: DataFrame, label_col: str, score_col: str, key_col: str
) -> DataFrame:
    """Compute cumulative gains, ranking rows by descending ``score_col`` and breaking ties by the unique ``key_col``.

    Each row gets its rank (``place``) and the metrics for selecting all rows up to that rank: the fraction of rows
    selected (``picked_share``), true positives (``hits``), ``precision``, ``recall`` (0 if there are no positives) and
    ``lift`` over random selection.
    """
    ranked = rank_rows(df, [F.desc(score_col), key_col])
    cumulative = running_total(ranked, [], ["place"], F.col(label_col).cast("long"))
    tp = F.col("running")
    share = F.col("place") / ranked.count()
    recall = ratio_or_zero(tp, F.col("total"))
    metrics = {
        "picked_share": share,
        "hits": tp,
        "precision": tp / F.col("place"),
        "recall": recall,
    }
    return cumulative.withColumns({**metrics, "lift": recall / share}).drop(
        "running", "total"
    )
