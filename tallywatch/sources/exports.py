"""Reader for a directory of exported tables, each stored as ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch import schemas
from tallywatch.session import configure_session

TABLE_SCHEMAS = {
    "payment_requests": schemas.PAYMENT_REQUEST,
    "topic_records": schemas.TOPIC_RECORD,
    "landing_files": schemas.LANDING_FILE,
    "landing_writes": schemas.LANDING_WRITE,
    "lake_transactions": schemas.LAKE_TRANSACTION,
    "emitted_alerts": schemas.EMITTED_ALERT,
    "stored_alerts": schemas.STORED_ALERT,
    "alert_reviews": schemas.ALERT_REVIEW,
    "transaction_labels": schemas.TRANSACTION_LABEL,
    "fx_rates": schemas.FX_RATE,
}


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table, treating timestamps without a time zone as UTC.

    The explicit schema avoids an inference job and a cast, so timestamp filters are pushed down.
    """
    return (
        configure_session(spark)
        .read.schema(TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
