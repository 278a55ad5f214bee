"""Serialize payments to keyed JSON messages and deserialize them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions import wire
from tallywatch.functions.columns import ColumnOrName, any_of, to_column, once
from tallywatch.functions.money import round_money
from tallywatch.functions.times import format_instant, parse_instant

# Reasons for excluding a record. All except SKIPPED are producer errors.
EMPTY = "empty"
MALFORMED = "malformed"
BAD_FIELD = "bad_field"
MISSING_ACCOUNT = "no_account"
SKIPPED = "skipped"

FOLDER_TOPIC_PARTITIONS = 12


def payments_to_transactions(
    payments: DataFrame, created_at: ColumnOrName | None = None
) -> DataFrame:
    """Add a random transaction id and a timestamp (now by default), and round amounts to cents."""
    timestamp = F.current_timestamp() if created_at is None else created_at
    return payments.withColumns(
        {
            "transaction_id": F.uuid(),
            "amount": round_money("amount"),
            "timestamp": format_instant(timestamp),
        }
    )


def restore_message_fields(lake_rows: DataFrame) -> DataFrame:
    """Restore the message fields on lake rows, preserving ids and non-null amounts."""
    return lake_rows.withColumns(
        {
            "amount": F.coalesce("amount", F.lit(0.0)),
            "timestamp": format_instant("event_time"),
        }
    )


def encode_records(
    transactions: DataFrame, offset: ColumnOrName, arrived_at: ColumnOrName
) -> DataFrame:
    """Encode transactions as topic records, keyed by account to preserve per-account ordering."""
    return transactions.select(
        F.pmod(F.hash("account_id"), F.lit(FOLDER_TOPIC_PARTITIONS)).alias(
            "partition_no"
        ),
        to_column(offset).cast("bigint").alias("record_offset"),
        F.col("account_id").cast("binary").alias("record_key"),
        wire.to_message().cast("binary").alias("payload"),
        to_column(arrived_at).alias("arrived_at"),
    )


def parse_transactions(df: DataFrame, json_col: ColumnOrName) -> DataFrame:
    """Parse the six message fields from ``json_col`` and set ``problem`` for invalid input.

    Valid input is UTF-8 and starts with one strict JSON object. Trailing content and unknown
    fields are ignored, and the last value of a duplicate key is used. ``amount`` is a quoted or
    unquoted number; in the other fields, numbers and booleans keep their literal text. Field
    values are undefined when ``problem`` is set.
    """
    valid_text = F.try_validate_utf8(to_column(json_col).cast("string"))
    plain, tagged = F.col("_plain"), F.col("_marked")

    # Use the slower type-tagged parse only in the rare case that a text field may not be a string.
    is_ambiguous = any_of(
        wire.has_ambiguous_type(plain[name]) for name in wire.TEXT_FIELDS
    )
    parsed = df.withColumn("_plain", once(wire.parse_fields(valid_text))).withColumn(
        "_marked",
        once(F.when(is_ambiguous, wire.parse_fields(wire.tag_value_types(valid_text)))),
    )

    fields = {
        name: F.coalesce(wire.strip_type_tag(tagged[name]), plain[name])
        for name in wire.TEXT_FIELDS
    }
    nested = any_of(wire.is_nested(tagged[name]) for name in wire.TEXT_FIELDS)
    invalid_amount = plain["amount"].isNotNull() & F.col("amount").isNull()
    problem = F.when(wire.is_corrupt_record(plain), MALFORMED).when(
        invalid_amount | nested, BAD_FIELD
    )
    return (
        parsed.withColumn("amount", once(wire.to_number(plain["amount"])))
        .withColumns({**fields, "problem": problem})
        .select(*df.columns, *wire.FIELDS, "problem")
    )


def decode_records(records: DataFrame, fail_on_bad: bool = False) -> DataFrame:
    """Decode topic records, adding transaction fields and ``problem`` (null for valid records).

    A missing amount defaults to 0. If ``fail_on_bad`` is set, a rejected record fails the job.
    """
    payload = F.col("payload").cast("string")
    trimmed = F.coalesce(F.btrim(payload, F.lit(wire.JSON_WHITESPACE)), F.lit(""))
    parse_error = (
        F.when(trimmed == "", EMPTY)
        .when(trimmed == "null", SKIPPED)
        .otherwise(MALFORMED)
    )
    problem = (
        F.when(F.col("problem") == MALFORMED, parse_error)
        .when(F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("account_id").isNull(), MISSING_ACCOUNT)
    )
    decoded = parse_transactions(records, payload).withColumn("problem", once(problem))
    if fail_on_bad:
        message = F.format_string(
            "bad record (%s) at partition %d, offset %d",
            "problem",
            "partition_no",
            "record_offset",
        )
        checked = F.when(is_rejected(), F.raise_error(message)).otherwise(
            F.col("problem")
        )
        decoded = decoded.withColumn("problem", once(checked))
    return decoded.withColumn("amount", F.coalesce("amount", F.lit(0.0)))


def is_valid_record() -> Column:
    """Return whether a decoded record is valid."""
    return F.col("problem").isNull()


def is_rejected() -> Column:
    """Return whether a decoded record belongs in the rejects table."""
    return F.col("problem") != SKIPPED


def get_valid_transactions(decoded: DataFrame) -> DataFrame:
    """Return valid records as typed transactions, with null ``event_time`` if it fails to parse."""
    return decoded.filter(is_valid_record()).select(
        "partition_no",
        "record_offset",
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "merchant_category",
        parse_instant("timestamp").alias("event_time"),
        "arrived_at",
    )


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Return rejected records with their raw bytes and the rejection ``reason``."""
    return decoded.filter(is_rejected()).select(
        "partition_no",
        "record_offset",
        "record_key",
        "payload",
        "arrived_at",
        F.col("problem").alias("reason"),
    )


def profile_schema_drift(records: DataFrame) -> DataFrame:
    """Count records per top-level field and JSON type, including fields unknown to the decoder."""
    text = F.try_validate_utf8(F.col("payload").cast("string"))
    members = records.select(
        "arrived_at", once(wire.parse_tagged_members(text)).alias("members")
    )
    return (
        members.select(
            "arrived_at", F.inline(wire.deduplicate_members(F.col("members")))
        )
        .groupBy(
            F.col("key").alias("field_name"),
            wire.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("is_known", F.col("field_name").isin(*wire.FIELDS))
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Compute each topic partition's share of records and the record count of its hottest key."""
    key_stats = records.groupBy("partition_no", "record_key").agg(
        F.count("*").alias("records"), F.sum(F.length("payload")).alias("bytes")
    )
    has_key = F.col("record_key").isNotNull()
    return key_stats.groupBy("partition_no").agg(
        F.sum("records").alias("record_count"),
        (F.sum("records") / records.agg(F.count("*")).scalar()).alias("record_share"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("payload_bytes"),
        F.sum(F.when(has_key, 0).otherwise(F.col("records"))).alias("null_keys"),
        F.count("record_key").alias("distinct_keys"),
        F.max(F.when(has_key, F.col("records")).otherwise(0)).alias("top_key_records"),
    )
