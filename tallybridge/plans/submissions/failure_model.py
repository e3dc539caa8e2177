"""Predict which submissions will fail on their first delivery attempt, so operators can intervene early."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    hour,
    lit,
    log,
    log1p,
    min_by,
    octet_length,
    pmod,
    struct,
    try_divide,
    weekday,
    xxhash64,
)

from tallybridge.functions.dates import timestamp_ntz_literal
from tallybridge.functions.expressions import is_true
from tallybridge.operators.keyed import join_lookup
from tallybridge.plans.submissions.log import EVENT_ORDER, STATUS_GROUPS
from tallybridge.plans.submissions.replies import read_result_events
from tallybridge.plans.submissions.requests import deduplicate_submissions
from tallybridge.sources.tables import read_table
from tallybridge.storage.folders import Folder, checkpoint, resolve_output_folder
from tallybridge.storage.tables import Table, publish

# Pseudo-count that smooths a sender's failure rate toward the global rate, so small samples carry little weight.
PRIOR_WEIGHT = 5.0

# Sender target encoding is computed out-of-fold to prevent label leakage.
N_FOLDS = 10

# Far more hash buckets than distinct hours and weekdays, to limit collisions.
N_FEATURES = 4096

# Floating-point sums depend on task order, so scores are rounded to keep reruns reproducible.
RISK_DECIMALS = 4

_COUNT_COLUMNS = ("n_sent", "n_failed")


def build_examples(submissions: DataFrame, results: DataFrame) -> DataFrame:
    """Build each submission's arrival-time features and first-attempt `failed` label (null if it has no result)."""
    is_failed = is_true(col("status").isin(*STATUS_GROUPS["n_failed"]))
    labels = results.groupBy("submission_id").agg(
        min_by(is_failed, struct(*EVENT_ORDER)).alias("failed")
    )
    features = submissions.select(
        "submission_id",
        "received_at",
        "sender",
        hour("received_at").cast("string").alias("hour"),
        weekday(col("received_at").cast("date")).cast("string").alias("weekday"),
        log1p(coalesce(octet_length("body"), lit(0))).alias("log_size"),
    )
    return deduplicate_submissions(features).join(labels, "submission_id", "left")


def train(examples: DataFrame, folder: Folder) -> None:
    """Fit a model on labelled examples and save it.

    The model consists of per-sender counts and a logistic regression on the target-encoded sender, arrival
    time and body size. The regression is skipped unless both classes are present.
    """
    with_folds = examples.withColumn(
        "fold", pmod(xxhash64("submission_id"), lit(N_FOLDS))
    )
    fold_counts = checkpoint(
        with_folds.groupBy("sender", "fold").agg(
            count("*").alias("n_sent"), count_if("failed").alias("n_failed")
        )
    )
    sender_counts = fold_counts.groupBy("sender").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    sender_counts.write.parquet((folder / "senders").path)
    global_rate = _compute_failure_rate(fold_counts)
    if 0 < global_rate < 1:
        out_of_fold = fold_counts.withColumns(
            {
                n: F.sum(n).over(Window.partitionBy("sender")) - col(n)
                for n in _COUNT_COLUMNS
            }
        )
        labelled = join_lookup(with_folds, out_of_fold, ["sender", "fold"]).withColumn(
            "label", col("failed").cast("double")
        )
        model = LogisticRegression(regParam=0.002, maxIter=25, tol=1e-5).fit(
            _with_features(labelled, global_rate)
        )
        model.save((folder / "regression").path)


def score(examples: DataFrame, folder: Folder) -> DataFrame:
    """Add the saved model's predicted `risk`, and `baseline`, the sender's unsmoothed failure rate in training."""
    sender_counts = folder.spark.read.schema(
        "sender string, n_sent long, n_failed long"
    ).parquet((folder / "senders").path)
    global_rate = _compute_failure_rate(sender_counts)
    baseline = coalesce(col("n_failed") / col("n_sent"), lit(global_rate))
    enriched = join_lookup(examples, sender_counts, "sender").withColumn(
        "baseline", baseline
    )
    if not (folder / "regression").exists():
        return enriched.withColumn("risk", lit(global_rate))
    scored = LogisticRegressionModel.load((folder / "regression").path).transform(
        _with_features(enriched, global_rate)
    )
    return scored.select(
        *enriched.columns,
        F.round(vector_to_array("probability")[1], RISK_DECIMALS).alias("risk")
    )


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC and mean score of `risk` and `baseline` over the labelled rows."""
    # Scores are rounded, so the running sum below is over a few thousand rows at most.
    score_counts = (
        scored.filter(col("failed").isNotNull())
        .unpivot("failed", ["risk", "baseline"], "scorer", "score")
        .groupBy("scorer", F.round("score", RISK_DECIMALS).alias("score"))
        .agg(
            expr("double(count_if(failed)) AS bad"),
            expr("double(count_if(NOT failed)) AS good"),
        )
    )
    positives, negatives = col("bad"), col("good")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("scorer").orderBy("score"))
        - negatives / 2
    )
    return (
        score_counts.withColumn("good_below", negatives_below)
        .groupBy("scorer")
        .agg(
            F.sum(positives + negatives).cast("long").alias("n_labelled"),
            try_divide(
                F.sum(positives * col("good_below")),
                F.sum(positives) * F.sum(negatives),
            ).alias("area_under_roc"),
            (
                F.sum((positives + negatives) * col("score"))
                / F.sum(positives + negatives)
            ).alias("mean_score"),
            (F.sum(positives) / F.sum(positives + negatives)).alias("failure_share"),
        )
    )


def delivery_failure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split_at: datetime = datetime(2025, 5, 1)
) -> DataFrame:
    """Train on the submissions received before `split_at`, and score those received from then on.

    The model is saved to `failure_model` and reloaded for scoring; `model_quality` compares it with the baseline.
    """
    examples = checkpoint(
        build_examples(
            read_table(spark, data_dir, "submissions"),
            read_result_events(spark, data_dir),
        )
    )
    is_before_split = col("received_at") < timestamp_ntz_literal(split_at)
    training_examples = examples.filter(is_before_split & col("failed").isNotNull())

    output = resolve_output_folder(spark, output_dir)
    model_folder = publish(
        output / "failure_model", lambda folder: train(training_examples, folder)
    )
    scored = checkpoint(
        score(examples.filter(~is_before_split), model_folder).select(
            "submission_id", "failed", "risk", "baseline"
        )
    )
    Table(output / "model_quality").replace(evaluate_scores(scored))
    return scored.drop("baseline")


def _compute_failure_rate(counts: DataFrame) -> float:
    return counts.agg(coalesce(F.sum("n_failed") / F.sum("n_sent"), lit(0.0))).first()[
        0
    ]


def _with_features(df: DataFrame, global_rate: float) -> DataFrame:
    """Add the feature vector to examples that are already joined to their sender's counts."""
    n_sent, n_failed = (coalesce(name, lit(0)) for name in _COUNT_COLUMNS)
    smoothed_rate = (n_failed + PRIOR_WEIGHT * global_rate) / (n_sent + PRIOR_WEIGHT)
    input_columns = ["sender_odds", "log_size", "hour", "weekday"]
    hasher = FeatureHasher(
        numFeatures=N_FEATURES, inputCols=input_columns, outputCol="features"
    )
    return hasher.transform(
        df.withColumn("sender_odds", log(smoothed_rate / (1 - smoothed_rate)))
    )
