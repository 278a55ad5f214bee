"""Test CLI commands end to end, as an operator would run them. Hosts and passwords are fake."""

import pytest

from tallywatch import cli
from tallywatch.sources.lake import Lake
from tallywatch.sources.topics import from_kafka_rows, to_kafka_rows
from tests.support import at, message, record, make_records_df, rows, write_export

DETECT_COMMAND = "detect --topic @topic --alerts @alerts --landing @landing --home @job --from-start --once"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""
    requests = [
        {
            "request_id": request_id,
            "account_id": account,
            "amount": 6000.0,
            "created_at": at(seconds),
        }
        for request_id, (account, seconds) in enumerate(
            [("A", 0), ("A", 30), ("B", 40), ("B", 60)]
        )
    ]
    write_export(tmp_path, payment_requests=requests)

    def run_command(command):
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_requests_are_relayed_once_and_old_rows_expire(spark, tmp_path, run):
    spark.read.parquet(f"{tmp_path}/payment_requests.parquet").write.parquet(
        f"{tmp_path}/inbox"
    )
    for _ in range(2):
        run("relay --requests @inbox --topic @topic --home @job --once")
    run(f"{DETECT_COMMAND} --recorded-clock")
    run("sync --landing @landing --lake @lake --as-of 2999-01-01T00:00")
    assert "2999/01/01/00" in run(
        "expire --lake @lake --alerts @alerts --as-of 2999-02-01T00:00"
    )
    assert rows(Lake(spark, f"{tmp_path}/lake").read(), "account_id") == [
        ("A",),
        ("A",),
    ]


def test_each_wall_clock_run_writes_new_records_to_landing(tmp_path, run):
    for run_count in (1, 2, 3):
        run("publish --requests @payment_requests.parquet --topic @topic")
        run(DETECT_COMMAND)
        landing_jsonl = "".join(
            file.read_text() for file in tmp_path.glob("landing/*.jsonl")
        )
        assert len(landing_jsonl.splitlines()) == 4 * run_count


def test_late_records_log_warning_with_recorded_clock(run, caplog):
    warning_logged = []
    for _ in range(2):
        run("publish --requests @payment_requests.parquet --topic @topic")
        run(f"{DETECT_COMMAND} --recorded-clock")
        warning_logged.append("after their window had closed" in caplog.text)
    assert warning_logged == [False, True]


def test_runs_predefined_query_by_name(run):
    assert "2026-02-21T10:00:30Z" in run("query publish_transactions --data @")


def test_kafka_url_and_settings_are_passed_to_connector(spark, tmp_path):
    settings_path = tmp_path / "kafka.properties"
    settings_path.write_text("# made up\nkafka.ssl.key.password = not=real\n")
    command = f"publish --requests x --topic kafka://one:9092,two:9092 --kafka-settings {settings_path}"
    topic = cli.open_topic(spark, cli.parse_args(command.split()))

    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.ssl.key.password": "not=real",
    }
    assert topic.writer_options() == common_options | {
        "topic": "transactions",
        "kafka.acks": "1",
    }
    assert (
        topic.reader_options("latest").items()
        >= {"subscribe": "transactions", **common_options}.items()
    )
    assert "not=real" not in repr(topic)


def test_kafka_schema_round_trip_preserves_key_and_payload(spark):
    records_df = make_records_df(
        spark, [record(5, 0, message(1), partition=2) | {"record_key": b"A"}]
    )
    kafka_df = to_kafka_rows(records_df).selectExpr(
        "*",
        "2 AS partition",
        "5L AS offset",
        "timestamp'2026-02-21 10:00:00' AS timestamp",
    )
    assert rows(from_kafka_rows(kafka_df)) == rows(records_df)
