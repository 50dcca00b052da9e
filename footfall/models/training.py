"""Reproducible training and exact evaluation of scoring models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_TASKS = 4
EXAMPLES_PER_TASK = 100_000

# Floating-point sums depend on task completion order. Scores are rounded coarsely enough to hide that noise.
SCORE_DECIMALS = 6


def repartition_deterministically(
    examples: DataFrame, key_col: str, num_examples: int
) -> DataFrame:
    """Partition and sort the examples by key, so that training does not depend on the input file layout."""
    return examples.repartition(
        MIN_TASKS + num_examples // EXAMPLES_PER_TASK, key_col
    ).sortWithinPartitions(key_col)


def train_scorer(
    examples: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    label_col: str,
    path: str,
) -> None:
    """Fit a logistic regression on the rows with a non-null boolean `label_col`, and save it to `path`.

    Unless both classes are present, the saved model falls back to a constant score.
    """
    labelled = examples.filter(F.isnotnull(label_col)).withColumn(
        "label", F.col(label_col).cast("double")
    )
    num_examples, num_positives = labelled.select(
        F.count("*"), F.count_if(label_col)
    ).first()
    if 0 < num_positives < num_examples:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        regression = LogisticRegression(regParam=0.01, maxIter=50)
        stages = [
            assembler,
            regression.fit(
                assembler.transform(
                    repartition_deterministically(labelled, key_col, num_examples)
                )
            ),
        ]
    else:
        stages = [
            SQLTransformer(
                statement=f"SELECT *, {(num_positives + 1) / (num_examples + 2)}D AS prior FROM __THIS__"
            )
        ]
    PipelineModel(stages).save(path)


def score(df: DataFrame, path: str, score_col: str) -> DataFrame:
    """Add `score_col`, the positive-class probability predicted by the model saved at `path`."""
    scored = PipelineModel.load(path).transform(df)
    probability = (
        F.col("prior")
        if "prior" in scored.columns
        else vector_to_array("probability")[1]
    )
    return scored.select(
        *df.columns, F.round(probability, SCORE_DECIMALS).alias(score_col)
    )


def evaluate_auc(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return the `positives`, `negatives` and `auc` (area under the ROC curve) of the labelled rows.

    Rows are aggregated by score first, and `SCORE_DECIMALS` bounds the number of distinct scores.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy(score_col)) - negatives / 2
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scored.groupBy(score_col)
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
        )
        .withColumn("outranked", negatives_below)
        .select(
            F.coalesce(F.sum(positives), F.lit(0)).alias("positives"),
            F.coalesce(F.sum(negatives), F.lit(0)).alias("negatives"),
            F.try_divide(F.sum(positives * F.col("outranked")), total_pairs).alias(
                "auc"
            ),
        )
    )
