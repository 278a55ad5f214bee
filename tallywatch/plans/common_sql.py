"""SQL fragments shared by the DuckDB reference queries."""


def rounded(amount: str) -> str:
    """Build a SQL expression that rounds ``amount`` to cents, matching the detection rule."""
    return f"(floor(100 * ({amount})::DOUBLE + 0.5) / 100)"


def instant(text: str) -> str:
    """Build a SQL expression that parses an ISO-8601 instant to UTC, or null if invalid."""
    datetime_pattern = r"^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d)"
    instant_pattern = datetime_pattern + r"(?:(\.\d{1,6})\d{0,3})?(Z|[+-]\d\d:\d\d)$"
    truncated_text = rf"regexp_replace({text}, '{instant_pattern}', '\1\2\3')"
    return (
        f"(CASE WHEN regexp_matches({text}, '{instant_pattern}')"
        f" THEN make_timestamp(epoch_us(try_cast({truncated_text} AS TIMESTAMPTZ))) END)"
    )


def parse_json_sql(source: str) -> str:
    """Build a subquery that adds the leading JSON ``object`` in ``text`` and its fields to ``source``.

    Supports up to four levels of nesting, which is enough to validate exported data.
    """
    object_pattern = ""
    for _ in range(4):
        nested_pattern = f"|{object_pattern}" if object_pattern else ""
        object_pattern = rf'\{{(?:[^{{}}"]|"(?:[^"\\]|\\.)*"{nested_pattern})*\}}'
    number_pattern = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    return rf"""(
    SELECT *,
           object ->> 'transaction_id' AS transaction_id,
           object ->> 'account_id' AS account_id,
           try_cast(object ->> 'amount' AS DOUBLE) AS amount,
           object ->> 'currency' AS currency,
           object ->> 'merchant_category' AS merchant_category,
           object ->> 'timestamp' AS timestamp_text,
           {instant("object ->> 'timestamp'")} AS event_time,
           object IS NOT NULL
           AND regexp_full_match(coalesce(object ->> 'amount', '0'), '{number_pattern}')
           AND NOT list_has_any(
               json_type(object, ['transaction_id', 'account_id', 'currency', 'merchant_category',
                                  'timestamp']),
               ['OBJECT', 'ARRAY']) AS well_formed
    FROM (SELECT *, try_cast(nullif(regexp_extract(text, '^[ \t\r\n]*({object_pattern})', 1), '') AS JSON)
                    AS object
          FROM {source}))"""


RECORDS_CTE = f"""
records AS {parse_json_sql("(SELECT *, try(decode(payload)) AS text FROM topic_records)")},
good AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount)
    FROM records WHERE well_formed AND account_id IS NOT NULL)"""

LANDED_LINES_CTE = f"""
split_lines AS (
    SELECT file_path, modified_at, unnest(parts) AS text, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\\r?\\n') AS parts FROM landing_files)),
lines AS {parse_json_sql("(SELECT * FROM split_lines WHERE NOT regexp_full_match(text, ' *'))")},
loadable AS (
    SELECT * FROM lines
    WHERE NOT contains(file_path, '/') AND ends_with(file_path, '.jsonl')
    QUALIFY bool_and(well_formed) OVER (PARTITION BY file_path))"""


def minute_totals_sql(source: str, time_col: str) -> str:
    """Build a subquery that aggregates ``source`` by account and one-minute ``time_col`` window."""
    return f"""(
    SELECT account_id,
           date_trunc('minute', {time_col}) AS window_start,
           date_trunc('minute', {time_col}) + INTERVAL 1 MINUTE AS window_end,
           {rounded("sum(amount)")} AS total_amount,
           count(*)::INT AS transaction_count
    FROM {source} GROUP BY ALL)"""


def storable_alerts_sql(totals: str) -> str:
    """Build a subquery for the alerts in window ``totals`` that fit the alert table's schema."""
    return f"""(
    SELECT account_id, total_amount::DECIMAL(12, 2) AS total_amount, transaction_count,
           window_start, window_end, window_end AS detected_at
    FROM {totals} AS totals
    WHERE totals.total_amount > 10000 AND totals.total_amount < 1e10
      AND length(account_id) <= 20)"""


LATEST_LABELS_SUBQUERY = """(
    SELECT transaction_id, last(is_fraud ORDER BY labelled_at, is_fraud) AS label
    FROM transaction_labels WHERE is_fraud IS NOT NULL GROUP BY ALL)"""

LAKE_MINUTES_CTE = f"""
payments AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount),
           date_trunc('minute', event_time) AS window_start
    FROM lake_transactions WHERE account_id IS NOT NULL AND event_time IS NOT NULL),
minutes AS {minute_totals_sql("payments", "event_time")}"""
