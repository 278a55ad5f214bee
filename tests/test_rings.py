"""Tests for links, rings and risk against the pairwise definition, with and without cohorts."""

import random

import pytest
from pyspark.sql import functions as F

from tallywatch.functions.times import MINUTE
from tallywatch.operators import lockstep
from tallywatch.operators.components import connected_components
from tallywatch.operators.labels import get_confirmed_accounts
from tallywatch.plans.accounts import PROPAGATED_RISK_SQL, RINGS_SQL
from tallywatch.sources.exports import read_export
from tests.support import (
    alert,
    assert_matches_sql,
    at,
    make_lake_df,
    lake_row,
    rows,
    write_export,
)


@pytest.fixture(scope="module")
def tangled_export(tmp_path_factory):
    """An export skewed on accounts and (amount, minute) keys, so large account groups overlap."""
    rng = random.Random(11)

    def skewed_int(size):
        return int(size * rng.random() ** 3)

    payments = [
        lake_row(
            1000 + skewed_int(3),
            60 * skewed_int(40) + rng.randrange(60),
            f"a{skewed_int(150)}",
        )
        for _ in range(700)
    ]
    return write_export(
        tmp_path_factory.mktemp("tangled"),
        lake_transactions=payments,
        stored_alerts=[alert(i, 0, account=f"a{i}") for i in range(1, 150, 7)],
        alert_reviews=[{"alert_id": i, "verdict": "confirmed"} for i in range(150)],
    )


@pytest.mark.parametrize("crowd_size", [2, 5, 1000])
def test_rings_and_risk_are_independent_of_graph_representation(
    spark, tangled_export, crowd_size
):
    transactions, alerts, reviews = (
        read_export(spark, tangled_export, name)
        for name in ("lake_transactions", "stored_alerts", "alert_reviews")
    )
    graph = lockstep.build_link_graph(transactions, crowd_size=crowd_size)
    assert (graph.cohorts is None) == (crowd_size == 1000)
    assert_matches_sql(lockstep.find_rings(graph), RINGS_SQL, tangled_export)
    risk = lockstep.propagate_risk(graph, get_confirmed_accounts(alerts, reviews))
    assert_matches_sql(risk, PROPAGATED_RISK_SQL, tangled_export)


def test_single_minute_matches_and_small_amounts_create_no_links(spark):
    amount_time_pairs = [(1000, 0), (2000, 59), (999.99, 60), (999.99, 120)]
    payments = [
        lake_row(*pair, account) for pair in amount_time_pairs for account in "AB"
    ]
    assert lockstep.build_link_graph(make_lake_df(spark, payments)).accounts().isEmpty()


def test_large_group_is_counted_without_materializing_pairs(spark):
    size = 50_000
    payments = spark.range(size).select(
        F.col("id").cast("string").alias("account_id"),
        F.lit(1000.0).alias("amount"),
        F.explode(F.lit([at(0), at(60), at(120)])).alias("event_time"),
    )
    graph = lockstep.build_link_graph(payments)
    assert (graph.pairs.count(), graph.cohorts.links.count()) == (0, 0)
    assert rows(lockstep.find_rings(graph).drop("account_id").distinct()) == [
        ("0", size, size - 1)
    ]


@pytest.mark.parametrize("size", [500, 2000])
def test_large_group_with_varied_activity_uses_linear_storage(spark, size):
    rng = random.Random(size)
    payments = [
        lake_row(1000, 60 * minute, str(account))
        for account in range(size)
        for minute in (0, 1, *rng.sample(range(2, 40), 4))
    ]
    graph = lockstep.build_link_graph(make_lake_df(spark, payments))
    row_count = graph.pairs.count() + sum(
        table.count() for table in vars(graph.cohorts).values()
    )
    assert row_count <= 17 * size
    assert rows(graph.link_counts().groupBy("link_count").count()) == [(size - 1, size)]


def test_long_running_ring_avoids_per_minute_pair_explosion(spark):
    size = 1_000
    payments = spark.range(size).select(
        F.col("id").cast("string").alias("account_id"),
        F.lit(1000.0).alias("amount"),
        F.explode(F.sequence(F.lit(at(0)), F.lit(at(60 * 900)), F.lit(MINUTE))).alias(
            "event_time"
        ),
    )
    counts = lockstep.build_link_graph(payments).link_counts()
    assert rows(counts.groupBy("link_count").count()) == [(size - 1, size)]


def test_each_long_chain_forms_one_connected_component(spark):
    nodes = random.Random(2).sample(range(600), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = spark.createDataFrame(
        [edge for chain in chains for edge in zip(chain, chain[1:])]
    )
    expected = {node: min(chain) for chain in chains for node in chain}
    assert dict(rows(connected_components(edges))) == expected
