"""Query plans for publishing to the topic and analyzing its records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch import schemas
from tallywatch.jobs.publishing import publish_payments, republish_lake, start_publisher
from tallywatch.operators import messages
from tallywatch.plans.common_sql import RECORDS_CTE
from tallywatch.session import new_work_dir
from tallywatch.sources.exports import read_export
from tallywatch.sources.tables import FolderTable
from tallywatch.sources.topics import FolderTopic
from tallywatch.streaming.replay import Replay, split_points_by_size
from tallywatch.streaming.sinks import await_all


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every payment request as a transaction and return the topic's messages."""
    topic = FolderTopic(spark, new_work_dir(spark, "topic"))
    publish_payments(read_export(spark, data_dir, "payment_requests"), topic)
    return _read_topic_messages(topic).withColumnRenamed("record_offset", "request_id")


def stream_publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests to the topic, restarting twice mid-stream and once with no new input."""
    requests = read_export(spark, data_dir, "payment_requests")
    work_dir = new_work_dir(spark, "publisher")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    split_points = split_points_by_size(requests, "created_at", 3)
    replay = Replay(requests, "created_at", split_points, f"{work_dir}/requests")
    start_query = partial(
        start_publisher, replay.log.stream(), topic, f"{work_dir}/checkpoint"
    )
    replay.run(start_query)
    await_all(start_query())
    return _read_topic_messages(topic).drop("record_offset")


def replay_lake_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the lake's transactions and return the topic's messages."""
    topic = FolderTopic(spark, new_work_dir(spark, "topic"))
    republish_lake(read_export(spark, data_dir, "lake_transactions"), topic)
    return _read_topic_messages(topic).drop("record_offset")


def decode_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic's valid records into typed transactions."""
    records = read_export(spark, data_dir, "topic_records")
    return messages.get_valid_transactions(messages.decode_records(records))


DECODED_TRANSACTIONS_SQL = f"""
WITH {RECORDS_CTE}
SELECT partition_no, record_offset, transaction_id, account_id, amount, currency,
       merchant_category, event_time, arrived_at
FROM good
"""


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that the detector cannot process to a rejects table and return them."""
    decoded = messages.decode_records(read_export(spark, data_dir, "topic_records"))
    rejects = FolderTable(
        spark, new_work_dir(spark, "rejects"), schemas.REJECTED_RECORD
    )
    rejects.append(messages.rejected_records(decoded))
    size = F.coalesce(F.length("payload"), F.lit(0)).alias("payload_bytes")
    return rejects.read().select(
        "partition_no", "record_offset", "arrived_at", "reason", size
    )


REJECTED_RECORDS_SQL = rf"""
WITH {RECORDS_CTE}
SELECT partition_no, record_offset, arrived_at,
       CASE WHEN payload IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
            WHEN object IS NULL THEN 'malformed'
            WHEN NOT well_formed THEN 'bad_field'
            ELSE 'no_account' END AS reason,
       coalesce(octet_length(payload), 0)::INT AS payload_bytes
FROM records
WHERE NOT (well_formed AND account_id IS NOT NULL)
  AND NOT regexp_full_match(coalesce(text, ''), '[ \t\r\n]*null[ \t\r\n]*')
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, with first and last seen times."""
    return messages.profile_schema_drift(read_export(spark, data_dir, "topic_records"))


SCHEMA_DRIFT_SQL = f"""
WITH {RECORDS_CTE}
SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS record_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen,
       member.key IN ('transaction_id', 'account_id', 'amount', 'currency', 'merchant_category',
                      'timestamp') AS is_known
FROM records, json_each(object) AS member
GROUP BY ALL
"""


def topic_partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the partition skew caused by keying the topic by account."""
    return messages.compute_partition_skew(
        read_export(spark, data_dir, "topic_records")
    )


PARTITION_SKEW_SQL = """
SELECT partition_no, count(*) AS record_count,
       count(*) / (SELECT count(*) FROM topic_records) AS record_share,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) - count(record_key) AS null_keys,
       count(DISTINCT record_key) AS distinct_keys,
       max(key_records) AS top_key_records
FROM (SELECT *, count(record_key) OVER (PARTITION BY partition_no, record_key) AS key_records
      FROM topic_records)
GROUP BY partition_no
"""


def _read_topic_messages(topic: FolderTopic) -> DataFrame:
    raw_messages = topic.read().select(
        "record_offset",
        F.col("record_key").cast("string").alias("record_key"),
        F.col("payload").cast("string").alias("message"),
    )
    parsed = messages.parse_transactions(raw_messages, "message")
    return parsed.drop("problem").withColumnRenamed("timestamp", "timestamp_text")
