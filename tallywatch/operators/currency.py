"""Alert detection on amounts converted to the home currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.functions.columns import sum_or_zero
from tallywatch.functions.money import cents, currency_code
from tallywatch.functions.times import HOUR, floor_time, time_value
from tallywatch.operators.bounds import latest
from tallywatch.operators.detection import WINDOW_KEYS, assign_windows
from tallywatch.rule import STANDARD_RULE, Rule
from tallywatch.schemas import HOME_CURRENCY


def with_fx_rates(transactions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the exchange ``rate`` as of each ``event_time``, or null if there is no quote yet.

    A positive quote is valid until the next one; timestamp ties go to the highest quote. Quotes
    are exploded into hourly buckets, turning the as-of join into an equi-join that does not need
    to sort the transactions. Transactions after the last quote's hour use that hour's bucket.
    """
    last_hour = floor_time(time_value(latest(quotes, "valid_from")), HOUR)
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("code").orderBy("valid_from")
    )
    hour_buckets = F.sequence(
        floor_time("valid_from", HOUR),
        F.coalesce(floor_time("valid_until", HOUR), last_hour),
        F.lit(HOUR),
    )
    hourly_quotes = (
        quotes.filter(F.col("myr_per_unit") > 0)
        .groupBy(currency_code("currency").alias("code"), "valid_from")
        .agg(F.max("myr_per_unit").alias("quote"))
        .withColumn("valid_until", next_valid_from)
        .withColumn("quote_hour", F.explode(hour_buckets))
    )
    event_time = F.col("event_time")
    currency = currency_code("currency")
    join_condition = (
        (currency == F.col("code"))
        & (F.least(floor_time(event_time, HOUR), last_hour) == F.col("quote_hour"))
        & (event_time >= F.col("valid_from"))
        & (F.col("valid_until").isNull() | (event_time < F.col("valid_until")))
    )
    rate = F.when(currency == HOME_CURRENCY, 1.0).otherwise(F.col("quote"))
    return transactions.join(hourly_quotes, join_condition, "left").select(
        *transactions.columns, rate.alias("rate")
    )


def detect_converted_alerts(
    transactions: DataFrame, quotes: DataFrame, rule: Rule = STANDARD_RULE
) -> DataFrame:
    """Return windows above the threshold after converting each payment and rounding to cents.

    Payments without a rate are excluded from the total and counted in ``unconverted_count``.
    """
    return (
        with_fx_rates(assign_windows(transactions, rule), quotes)
        .groupBy(*WINDOW_KEYS)
        .agg(
            (sum_or_zero(cents(F.col("amount") * F.col("rate"))) / 100.0).alias(
                "total_myr"
            ),
            F.count("*").cast("int").alias("transaction_count"),
            F.count_if(F.col("rate").isNull()).cast("int").alias("unconverted_count"),
        )
        .filter(rule.exceeded_by("total_myr"))
    )
