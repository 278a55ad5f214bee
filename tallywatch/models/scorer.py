"""Binary classification on named feature columns: training, scoring, persistence and evaluation."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.columns import ColumnOrName
from tallywatch.functions.times import DAY, to_micros
from tallywatch.session import cached
from tallywatch.sources.literals import single_row_df

log = logging.getLogger(__name__)

_HASH_BUCKETS = 4096


@dataclass(frozen=True)
class Scorer:
    """A logistic regression on hashed features.

    String columns are treated as categorical and numeric columns are used as is. Hashing needs no
    vocabulary, so the model's size is fixed and null or unseen values still get a score.
    """

    pipeline: PipelineModel

    @classmethod
    def train(
        cls, examples: DataFrame, features: Sequence[str], reg_param: float = 5e-4
    ) -> "Scorer":
        """Fit a model to the boolean ``label``. If either class is missing, every score is 0.5."""
        with cached(
            examples.select(*features, F.col("label").cast("double"))
        ) as training_data:
            if training_data.agg(F.count_distinct("label")).first()[0] < 2:
                return cls(PipelineModel([]))
            stages = [
                FeatureHasher(
                    inputCols=list(features),
                    outputCol="features",
                    numFeatures=_HASH_BUCKETS,
                ),
                LogisticRegression(
                    regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
                ),
            ]
            return cls(Pipeline(stages=stages).fit(training_data))

    @classmethod
    def load(cls, path: str) -> "Scorer":
        """Load a saved model from ``path``."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the model to ``path``, which must not already exist."""
        self.pipeline.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the positive-class probability, to a batch or streaming DataFrame."""
        if not self.pipeline.stages:
            return df.withColumn("score", F.lit(0.5))
        probability = vector_to_array(F.col("probability"))[1]
        return self.pipeline.transform(df).select(
            *df.columns, probability.alias("score")
        )


def train_and_score(
    df: DataFrame, key: str, features: Sequence[str], folder: str
) -> DataFrame:
    """Train on the labelled rows that are not ``held_out``, then score and return all rows.

    Writes the ``model``, the ``scores`` and the holdout ``quality`` metrics under ``folder``.
    """
    has_label = F.col("label").isNotNull()
    scorer = Scorer.train(df.filter(has_label & ~F.col("held_out")), features)
    scorer.save(f"{folder}/model")

    scorer.score(df).select(key, "label", "held_out", "score").write.parquet(
        f"{folder}/scores"
    )
    scores = df.sparkSession.read.parquet(f"{folder}/scores")
    quality(scores.filter(has_label & F.col("held_out"))).write.parquet(
        f"{folder}/quality"
    )
    return scores


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of evaluation metrics: ``positives``, ``negatives`` and ``area_under_roc``.

    The AUC is null unless both classes are present.
    """
    label = F.col("label")
    positives, negatives = scored.agg(F.count_if(label), F.count_if(~label)).first()
    auc = None
    if positives and negatives:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(scored.select("score", label.cast("double")))
    log.info(
        "area under ROC %s on %d positives and %d negatives", auc, positives, negatives
    )
    return single_row_df(
        scored.sparkSession,
        F.lit(positives).cast("bigint").alias("positives"),
        F.lit(negatives).cast("bigint").alias("negatives"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )


def time_of_day(timestamp: ColumnOrName) -> dict[str, Column]:
    """Encode time of day as cyclical sine and cosine features, so 23:59 is close to 00:00."""
    angle = (
        F.pmod(F.unix_micros(timestamp), F.lit(to_micros(DAY)))
        / to_micros(DAY)
        * 2
        * F.pi()
    )
    return {"clock_x": F.cos(angle), "clock_y": F.sin(angle)}
