"""Binary classification of records from their tokens."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry import storage

log = logging.getLogger(__name__)

# Feature hashing fixes the number of model weights regardless of data size.
_FEATURES = 1 << 15


def data_split(label: Column, record_id: Column) -> Column:
    """Assign each row to the ``unlabelled``, ``holdout`` or ``train`` split.

    GUIDs ending in 0 to 3 (25%) are held out. Splitting by ID keeps duplicates of a record in the
    same split.
    """
    is_holdout = F.right(record_id, F.lit(1)).isin("0", "1", "2", "3")
    return (
        F.when(label.isNull(), "unlabelled")
        .when(is_holdout, "holdout")
        .otherwise("train")
    )


def train_and_score(examples_df: DataFrame, out_dir: str) -> DataFrame:
    """Fit a logistic regression on the ``train`` split and add a ``score`` in [0, 1] to every row.

    ``examples_df`` needs ``tokens``, a boolean ``label`` and ``data_split``. The model is saved to
    ``model`` and reloaded for scoring. Label counts and the holdout ROC AUC are written to
    ``quality.json``. If the training split lacks either class, all scores are 0.5.
    """
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_FEATURES, binary=True
    )
    labelled_df = examples_df.withColumn("target", F.col("label").cast("double"))
    df = storage.checkpoint(hasher.transform(labelled_df).drop("tokens"))
    count_rows = (
        df.dropna(subset=["label"]).groupBy("data_split", "label").count().collect()
    )
    counts = {(split, label): n for split, label, n in count_rows}

    def has_both_classes(split: str) -> bool:
        return (split, True) in counts and (split, False) in counts

    scored_df = df.withColumn("score", F.lit(0.5))
    if has_both_classes("train"):
        estimator = LogisticRegression(
            labelCol="target",
            maxIter=20,
            regParam=1e-3,
            standardization=False,
            tol=1e-3,
        )
        estimator.fit(df.filter(F.col("data_split") == "train")).save(
            f"{out_dir}/model"
        )
        pred_df = LogisticRegressionModel.load(f"{out_dir}/model").transform(df)
        scored_df = pred_df.select(
            *df.columns, vector_to_array("probability")[1].alias("score")
        )

    metrics = {
        f"{split}_{'yes' if label else 'no'}": n for (split, label), n in counts.items()
    }
    if has_both_classes("holdout"):
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="target"
        )
        metrics["holdout_auc"] = evaluator.evaluate(
            scored_df.filter(F.col("data_split") == "holdout")
        )
    storage.write_note(df.sparkSession, f"{out_dir}/quality.json", metrics)
    log.info("model quality: %s", metrics)
    return scored_df.drop("features", "target")
