"""Account segmentation by spending behaviour."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.session import materialize


def segment_accounts(
    transactions: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster accounts with k-means on standardised, log-scaled payment counts and amounts."""
    features = {
        "log_count": F.log(F.count("*")),
        "mean_log_amount": F.avg(F.log1p("amount")),
        "log_max_amount": F.log1p(F.max("amount")),
    }
    accounts = materialize(
        transactions.filter(F.col("account_id").isNotNull() & (F.col("amount") > 0))
        .groupBy("account_id")
        .agg(*(expr.alias(name) for name, expr in features.items()))
    )
    too_few_distinct_points = len(accounts.select(*features).distinct().take(2)) < 2
    if too_few_distinct_points:
        return accounts.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, seed=seed, maxIter=30, tol=0.01, predictionCol="segment"
        ),
    ]
    model = Pipeline(stages=stages).fit(accounts)
    return model.transform(accounts).select(*accounts.columns, "segment")
