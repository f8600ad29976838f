"""Binary classification of tabular data using feature hashing and logistic regression."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, lit, try_divide

from crmloom.operators.reshape import stack
from crmloom.sources.tables import TableFolder

_NUM_HASHED_FEATURES = 1 << 14
_REG_PARAM = 5e-4
_SCORE_BINS = 10_000

logger = logging.getLogger(__name__)


def fit_and_score(
    train_df: DataFrame,
    scoring_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output: TableFolder,
    model_name: str,
) -> DataFrame:
    """Train on the boolean ``label_col``, save the model, then reload it to score ``scoring_df``.

    Writes and returns ``<model_name> Scores``: the rows without feature columns, plus a
    ``probability``. ``<model_name> Quality`` stores metrics for the labeled rows and the model path.
    """
    model_path = (
        f"{output.location}/_models/{model_name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    )
    fit(train_df, feature_cols, label_col).save(model_path)
    scores_table = output.table(f"{model_name} Scores")
    scores_table.replace(
        score(PipelineModel.load(model_path), scoring_df).drop(*feature_cols)
    )
    metrics_df = compute_quality_metrics(scores_table.read(), label_col).withColumn(
        "model_path", lit(model_path)
    )
    report_quality_metrics(metrics_df, output, model_name)
    return scores_table.read()


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit the classifier on numeric and string ``feature_cols``.

    Feature hashing needs no vocabulary and handles null and unseen values.
    """
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    # Without standardization, rare values (e.g. owners with few deals) are regularized the most.
    regression = LogisticRegression(
        regParam=_REG_PARAM, standardization=False, maxIter=15, tol=1e-4
    )
    # One featureless example per class acts as a prior, so an empty training set predicts 0.5.
    prior_df = train_df.sparkSession.range(0, 2, numPartitions=1).toDF("label")
    examples_df = train_df.select(
        *feature_cols, col(label_col).cast("bigint").alias("label")
    )
    return Pipeline(stages=[hasher, regression]).fit(stack([examples_df, prior_df]))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias("probability"))


def compute_quality_metrics(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the count, positive rate, mean score and ROC AUC of the labeled rows.

    The AUC is computed from a fixed-size histogram of the scores.
    """
    histogram_df = (
        scored_df.filter(col(label_col).isNotNull())
        .groupBy(floor(col("probability") * _SCORE_BINS).alias("bin"))
        .agg(
            count_if(col(label_col)).alias("yes"),
            count_if(~col(label_col)).alias("no"),
            F.sum("probability").alias("expected"),
        )
    )
    positives, negatives = col("yes"), col("no")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    labeled_count = F.sum(positives + negatives)
    return histogram_df.withColumn("well_ordered", positives * negatives_below).agg(
        coalesce(labeled_count, lit(0)).alias("labelled_count"),
        (F.sum(positives) / labeled_count).alias("positive_share"),
        (F.sum("expected") / labeled_count).alias("mean_probability"),
        try_divide(
            F.sum("well_ordered"), F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    )


def report_quality_metrics(
    metrics_df: DataFrame, output: TableFolder, model_name: str
) -> None:
    """Write a model's single row of metrics to ``<model_name> Quality`` and log it."""
    table = output.table(f"{model_name} Quality")
    table.replace(metrics_df)
    logger.info(
        "Quality of the %s model: %s", model_name, table.read().first().asDict()
    )
