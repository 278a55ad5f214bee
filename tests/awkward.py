"""Small synthetic tables in which nearly every value is an edge case.

Timestamps fall on a coarse grid or one microsecond off it, across a year boundary, so ties and
exact gaps are common. Amounts are multiples of 0.25, so sums are exact in any order. One hot
account has a third of the rows. The corrupt messages and files are synthetic too.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

_MIDNIGHT = datetime(2026, 1, 1, tzinfo=UTC)
_MINUTE = timedelta(minutes=1)
_ACCOUNTS = ["hot"] * 5 + [
    "a",
    "A",
    "a ",
    "",
    "\u00e9",
    "e\u0301",
    "Ａ",
    "😀" * 20,
    "x" * 21,
    "7",
]
_AMOUNTS = [
    0,
    0.25,
    1,
    5,
    5.25,
    999.75,
    1000,
    1000,
    4000,
    6000,
    9000,
    10000,
    10000.25,
    -3000,
]
_CURRENCIES = ["MYR"] * 5 + ["myr ", "USD", " usd", "SGD", "NOK", "", None]
_CATEGORIES = ["dining", "Dining", "fuel", "", 'a "b" \\ c', "杂货", "{x}", "12", None]
_INVALID_PAYLOADS = [
    None,
    b"",
    b" \n",
    b"null",
    b"{}",
    b"[1]",
    b"\xff\xfe",
    b'{"account_id":"a',
    b"prose",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every exported table."""
    return _RowGenerator(seed).tables()


class _RowGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        lake_rows = [self.lake_row() for _ in range(900)]
        stored_alerts = [
            self.stored_alert(alert_id) for alert_id in self.sample(range(900), 300)
        ]
        return {
            "lake_transactions": lake_rows + self.choices(lake_rows, k=60),
            "topic_records": [
                self.record(offset) for offset in self.sample(range(5000), 900)
            ],
            "landing_files": [
                self.landing_file(file_index) for file_index in range(60)
            ],
            "payment_requests": [self.request(request_id) for request_id in range(300)],
            "stored_alerts": stored_alerts,
            "emitted_alerts": [
                self.emitted_alert(self.choice(stored_alerts)) for _ in range(200)
            ],
            "alert_reviews": [self.review(review_id) for review_id in range(30)],
            "transaction_labels": [self.label() for _ in range(400)],
            "fx_rates": [self.quote() for _ in range(30)],
            "landing_writes": [
                write for index in range(20) for write in self.writes(index)
            ],
        }

    def time(self, hours: tuple[int, ...] = (-72, -24, 0, 6, 24)) -> datetime:
        return _MIDNIGHT + timedelta(
            hours=self.choice(hours),
            seconds=self.choice([10, 30, 60]) * self.randint(-6, 6),
            microseconds=self.choice([0, 0, 0, 0, 1, -1]),
        )

    def sometimes_null(self, value: object) -> object:
        return None if self.random() < 0.05 else value

    def transaction_id(self) -> str:
        return f"t{self.randrange(500)}" if self.random() < 0.9 else "again"

    def payment(self) -> dict:
        return {
            "account_id": self.sometimes_null(self.choice(_ACCOUNTS)),
            "amount": 2e10 if self.random() < 0.004 else float(self.choice(_AMOUNTS)),
            "currency": self.choice(_CURRENCIES),
            "merchant_category": self.choice(_CATEGORIES),
        }

    def transaction(self) -> dict:
        payment = self.payment()
        return payment | {
            "transaction_id": self.sometimes_null(self.transaction_id()),
            "amount": self.sometimes_null(payment["amount"]),
        }

    def instant(self, timestamp: datetime) -> str | None:
        if self.random() < 0.08:
            return self.choice(
                [None, "", "2026-02-30T00:00:00Z", "2026-01-01 00:00:00"]
            )
        zone = self.choice([UTC, timezone(timedelta(hours=8))])
        return timestamp.astimezone(zone).isoformat().replace("+00:00", "Z")

    def message(self, sent_at: datetime) -> str:
        fields = self.transaction() | {"timestamp": self.instant(sent_at)}
        if self.random() < 0.1:
            fields |= self.choice(
                [{"amount": "4000"}, {"account_id": 7}, {"more": {"amount": []}}]
            )
        return json.dumps(fields, ensure_ascii=self.random() < 0.5) + self.choice(
            ["", "", " #x"]
        )

    def lake_row(self) -> dict:
        paid_at = self.time()
        lag = timedelta(
            seconds=self.choice([-1, 0, 0.5, 0.75, 30, 300, 300.000001, 90_000])
        )
        timestamps = {
            "event_time": self.sometimes_null(paid_at),
            "ingested_at": paid_at + lag,
        }
        return self.transaction() | timestamps

    def record(self, offset: int) -> dict:
        arrived_at = self.time((0, 0, 6, 24, 48))
        delay = timedelta(
            seconds=self.choice([0, 0, 0, 30, 300, 360, 370, -120, -21_600])
        )
        payload = self.message(arrived_at - delay).encode()
        return {
            "partition_no": self.randrange(3),
            "record_offset": offset,
            "record_key": self.choice([None, b"", b"a", b"hot"]),
            "payload": (
                self.choice(_INVALID_PAYLOADS) if self.random() < 0.08 else payload
            ),
            "arrived_at": arrived_at,
        }

    def landing_file(self, file_index: int) -> dict:
        lines = [self.message(self.time()) for _ in range(self.randrange(12))]
        lines += self.choice(
            [[], [], [""], ["  ", ""], ["{bad"], ['{"amount":true}'], ["null"]]
        )
        self.shuffle(lines)
        templates = ["{}.jsonl"] * 6 + [
            "{} +%é.jsonl",
            "_{}:.jsonl",
            "{}.JSONL",
            "old/{}.jsonl",
        ]
        return {
            "file_path": self.choice(templates).format(file_index),
            "modified_at": self.time((0, 1)),
            "file_text": self.choice(["\n", "\r\n"]).join(lines),
        }

    def writes(self, file_index: int) -> list[dict]:
        """Generate a landing file as four appends, split at random offsets."""
        file = self.landing_file(file_index)
        offsets = sorted(self.choices(range(len(file["file_text"]) + 1), k=3))
        seconds = sorted(self.choices([0, 20, 20.000001, 30, 45, 50], k=4))
        return [
            {
                "write_id": 4 * file_index + chunk_index,
                "file_path": file["file_path"],
                "written_at": _MIDNIGHT + timedelta(seconds=seconds[chunk_index]),
                "appended_text": file["file_text"][start:stop],
            }
            for chunk_index, (start, stop) in enumerate(
                zip([0, *offsets], [*offsets, None])
            )
        ]

    def request(self, request_id: int) -> dict:
        return self.payment() | {
            "request_id": request_id,
            "created_at": self.time((0, 1)),
        }

    def stored_alert(self, alert_id: int) -> dict:
        detected_at = self.time((-216, -168, -24, 0, 0, 6))
        window_end = detected_at.replace(second=0, microsecond=0)
        return {
            "id": alert_id,
            "account_id": self.choice(_ACCOUNTS),
            "total_amount": Decimal(
                self.choice(["10000.25", "12000.00", "-12000.00", "0.00"])
            ),
            "transaction_count": self.randint(1, 3),
            "window_start": window_end - _MINUTE,
            "window_end": window_end,
            "detected_at": detected_at,
        }

    def emitted_alert(self, stored_alert: dict) -> dict:
        time_shift = self.choice([-1, 0, 1]) * _MINUTE
        return {
            "account_id": self.sometimes_null(
                self.choice([stored_alert["account_id"], "new"])
            ),
            "total_amount": self.choice(
                [12000.0, 10000.125, -0.125, 9999999999.99, 1e10, -1e10]
            ),
            "transaction_count": self.randint(1, 3),
            "window_start": self.instant(stored_alert["window_start"]),
            "window_end": self.instant(stored_alert["window_end"]),
            "detected_at": self.instant(stored_alert["detected_at"] + time_shift),
        }

    def review(self, review_id: int) -> dict:
        return {
            "review_id": review_id,
            "alert_id": self.randrange(900),
            "verdict": self.choice(
                ["confirmed", "Confirmed", "cleared", "escalated", None]
            ),
            "reviewed_at": self.time(),
        }

    def label(self) -> dict:
        return {
            "transaction_id": self.transaction_id(),
            "is_fraud": self.choice([True, False, None]),
            "labelled_at": _MIDNIGHT + self.randrange(3) * _MINUTE,
        }

    def quote(self) -> dict:
        return {
            "currency": self.choice(["USD", "usd ", "SGD", "MYR"]),
            "valid_from": self.time((-24, 0, 6)),
            "myr_per_unit": self.choice([4.25, 3.5, 0.5, 0.0, -1.0, None]),
        }
