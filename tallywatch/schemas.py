"""Explicit schemas for the monitor's tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

HOME_CURRENCY = "MYR"

# Alert table limits: the maximum account ID length and the data type of a window total.
MAX_ACCOUNT_LENGTH = 20
ALERT_TOTAL_TYPE = DecimalType(12, 2)

# Decimal types for exact sums of alert totals, per account and across all accounts.
ACCOUNT_VOLUME_TYPE = DecimalType(22, 2)
OVERALL_VOLUME_TYPE = DecimalType(32, 2)


def table(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


_PAYMENT = table(
    account_id=StringType(),
    amount=DoubleType(),
    currency=StringType(),
    merchant_category=StringType(),
)

PAYMENT_REQUEST = table(
    table(request_id=LongType()), _PAYMENT, created_at=TimestampType()
)

TOPIC_RECORD = table(
    partition_no=IntegerType(),
    record_offset=LongType(),
    record_key=BinaryType(),
    payload=BinaryType(),
    arrived_at=TimestampType(),
)

REJECTED_RECORD = table(TOPIC_RECORD, reason=StringType())

LANDING_FILE = table(
    file_path=StringType(), modified_at=TimestampType(), file_text=StringType()
)

LANDING_WRITE = table(
    write_id=LongType(),
    file_path=StringType(),
    written_at=TimestampType(),
    appended_text=StringType(),
)

LAKE_TRANSACTION = table(
    table(transaction_id=StringType()),
    _PAYMENT,
    event_time=TimestampType(),
    ingested_at=TimestampType(),
)

ALERT = table(
    account_id=StringType(),
    total_amount=ALERT_TOTAL_TYPE,
    transaction_count=IntegerType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    detected_at=TimestampType(),
)

STORED_ALERT = table(table(id=LongType()), ALERT)

REFUSED_ALERT = table(
    account_id=StringType(),
    total_amount=DoubleType(),
    transaction_count=IntegerType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    detected_at=TimestampType(),
    reason=StringType(),
)

EMITTED_ALERT = table(
    account_id=StringType(),
    total_amount=DoubleType(),
    transaction_count=IntegerType(),
    window_start=StringType(),
    window_end=StringType(),
    detected_at=StringType(),
)

ALERT_REVIEW = table(
    review_id=LongType(),
    alert_id=LongType(),
    verdict=StringType(),
    reviewed_at=TimestampType(),
    remark=StringType(),
)

TRANSACTION_LABEL = table(
    transaction_id=StringType(), is_fraud=BooleanType(), labelled_at=TimestampType()
)

FX_RATE = table(
    currency=StringType(), valid_from=TimestampType(), myr_per_unit=DoubleType()
)
