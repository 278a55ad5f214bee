"""Link accounts that pay in lockstep, detect rings, and propagate risk across the links.

A *payment key* is a (minute, amount) pair. Two accounts are linked when they share payment keys in
two different minutes. A self-join on the key would explode on a common amount, so:

* Among keys with identical account sets, only the first and the last are kept.
* The search for two accounts with two shared keys (a 4-cycle) always starts from the
  highest-degree vertex (Chiba and Nishizeki, "Arboricity and Subgraph Listing Algorithms", 1985).
  This avoids enumerating all account pairs of a hot key or all key pairs of a high-degree account.
* All accounts that share the same two keys form a clique. A large clique (the ``crowd`` column) is
  stored by membership instead of as pairs. Accounts in exactly the same large cliques form a
  *cohort*. A cohort's largest clique is its *primary clique* (the ``home`` column), and only links
  to cohorts outside it are stored explicitly.

All three optimizations are exact, with no capping or sampling: every link is counted exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.functions.times import MINUTE, floor_time
from tallywatch.operators.components import connected_components
from tallywatch.operators.joins import lookup_join
from tallywatch.session import materialize


@dataclass(frozen=True)
class Cohorts:
    """Compact representation of the links within large cliques.

    ``members`` maps each ``account_id`` to its ``cohort``, identified by its minimum account id.
    ``crowds`` lists the cohorts in each clique (``crowd``), and ``homes`` maps each cohort to its
    primary (largest) clique. ``links`` pairs a ``cohort`` with each ``other_cohort`` that shares
    a clique with it but is not in its primary clique.
    """

    members: DataFrame
    crowds: DataFrame
    homes: DataFrame
    links: DataFrame

    def neighbour_sums(self, values: DataFrame) -> DataFrame:
        """Sum ``value`` over each member's primary clique and linked cohorts, excluding itself."""
        total = F.sum("value").alias("value")
        members = self.members.join(values, "account_id")
        by_cohort = members.groupBy("cohort").agg(total)
        by_clique = (
            lookup_join(self.crowds, by_cohort, ["cohort"]).groupBy("crowd").agg(total)
        )
        primary = lookup_join(self.homes, by_clique, ["crowd"])
        linked = lookup_join(
            self.links, by_cohort.toDF("other_cohort", "value"), ["other_cohort"]
        )
        terms = primary.select("cohort", "value").union(
            linked.select("cohort", "value")
        )
        inclusive_sums = terms.groupBy("cohort").agg(F.sum("value").alias("around"))
        neighbour_sum = (F.col("around") - F.col("value")).alias("value")
        return lookup_join(members, inclusive_sums, ["cohort"]).select(
            "account_id", neighbour_sum
        )

    def uncovered(self, pairs: DataFrame) -> DataFrame:
        """Return the account pairs that are not already linked through their cohorts."""
        return (
            pairs.join(self.members.join(self.homes, "cohort"), "account_id", "left")
            .join(self.members.toDF("other_id", "other_cohort"), "other_id", "left")
            .withColumn("other_cohort", F.coalesce("other_cohort", "other_id"))
            .join(
                self.crowds.toDF("crowd", "other_cohort"),
                ["crowd", "other_cohort"],
                "left_anti",
            )
            .join(self.links, ["cohort", "other_cohort"], "left_anti")
            .select("account_id", "other_id")
        )

    def spanning_edges(self) -> DataFrame:
        """Return edges from members to cohorts and from cohorts to each clique's minimum cohort."""
        roots = self.crowds.groupBy("crowd").agg(F.min("cohort").alias("first"))
        root_edges = lookup_join(self.crowds, roots, ["crowd"]).select(
            "cohort", "first"
        )
        return self.members.select("account_id", "cohort").union(root_edges)


@dataclass(frozen=True)
class LinkGraph:
    """Undirected graph of linked accounts.

    ``pairs`` holds the links not covered by ``cohorts`` as (``account_id``, ``other_id``) rows, in
    both directions.
    """

    pairs: DataFrame
    cohorts: Cohorts | None = None

    def accounts(self) -> DataFrame:
        """Return the accounts with at least one link."""
        ids = self.pairs.select("account_id")
        if self.cohorts:
            ids = ids.union(self.cohorts.members.select("account_id"))
        return ids.distinct()

    def link_counts(self) -> DataFrame:
        """Return each account's degree as ``link_count``."""
        ones = self.accounts().withColumn("value", F.lit(1))
        return self.neighbour_sums(ones).withColumnRenamed("value", "link_count")

    def neighbour_sums(self, values: DataFrame) -> DataFrame:
        """Given a ``value`` per account, return the sum over each account's neighbours."""
        neighbour_values = values.select(F.col("account_id").alias("other_id"), "value")
        terms = self.pairs.join(neighbour_values, "other_id").select(
            "account_id", "value"
        )
        if self.cohorts:
            terms = terms.union(self.cohorts.neighbour_sums(values))
        return terms.groupBy("account_id").agg(F.sum("value").alias("value"))

    def spanning_edges(self) -> DataFrame:
        """Return a reduced edge set with the same connected components as the full graph."""
        return (
            self.pairs.union(self.cohorts.spanning_edges())
            if self.cohorts
            else self.pairs
        )


def build_link_graph(
    transactions: DataFrame, min_amount: float = 1_000.0, crowd_size: int = 32
) -> LinkGraph:
    """Link accounts that paid matching amounts of at least ``min_amount`` in two distinct minutes.

    ``crowd_size`` is the minimum size of a clique stored by membership instead of as pairs. It
    affects only how links are stored, not which links exist.
    """
    payments = materialize(_find_shared_payment_keys(transactions, min_amount))
    cliques = materialize(_groups_from_hot_keys(payments))
    small = cliques.filter(F.col("size") < crowd_size).select("beats", "account_id")
    edges = small.join(small.withColumnRenamed("account_id", "other_id"), "beats").drop(
        "beats"
    )
    edges = edges.unionByName(_pairs_from_high_degree_accounts(payments))

    both_directions = F.array(
        F.struct("account_id", "other_id"),
        F.struct(
            F.col("other_id").alias("account_id"), F.col("account_id").alias("other_id")
        ),
    )
    pairs = edges.filter(F.col("account_id") != F.col("other_id")).select(
        F.inline(both_directions)
    )
    large_cliques = cliques.filter(F.col("size") >= crowd_size)
    if large_cliques.isEmpty():
        return LinkGraph(materialize(pairs.distinct()))
    cohorts = _build_cohorts(large_cliques)
    return LinkGraph(materialize(cohorts.uncovered(pairs.distinct())), cohorts)


def find_rings(graph: LinkGraph) -> DataFrame:
    """Assign each linked account to a ring, which is a connected component of the graph."""
    members = connected_components(graph.spanning_edges()).toDF("account_id", "ring_id")
    sizes = members.groupBy("ring_id").agg(F.count("*").alias("ring_size"))
    return lookup_join(
        members.join(graph.link_counts(), "account_id"), sizes, ["ring_id"]
    ).select("account_id", "ring_id", "ring_size", "link_count")


def propagate_risk(
    graph: LinkGraph,
    confirmed: DataFrame,
    iterations: int = 10,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Propagate risk from the ``confirmed`` accounts through the graph.

    Each iteration sets an account's risk to a weighted average of its prior (1 if confirmed,
    otherwise 0) and the mean risk of its neighbours.
    """
    prior = F.col("is_confirmed").cast("double")
    accounts = materialize(
        graph.link_counts()
        .join(confirmed.withColumn("is_confirmed", F.lit(True)), "account_id", "left")
        .fillna({"is_confirmed": False})
    )
    updated_risk = prior_weight * prior + (1 - prior_weight) * F.col("value") / F.col(
        "link_count"
    )
    risk = accounts.withColumn("value", prior)
    for _ in range(iterations):
        sums = graph.neighbour_sums(risk.select("account_id", "value"))
        risk = materialize(
            accounts.join(sums, "account_id").withColumn("value", updated_risk)
        )
    return risk.select(
        "account_id", "is_confirmed", F.least("value", F.lit(1.0)).alias("risk")
    )


def _find_shared_payment_keys(transactions: DataFrame, min_amount: float) -> DataFrame:
    """Return the payment keys that each account shares with another account.

    ``account_is_busier`` is true when the account's degree is at least the key's degree.
    """
    payments = (
        transactions.filter(F.col("amount") >= min_amount)
        .filter(F.col("account_id").isNotNull() & F.col("event_time").isNotNull())
        .select(
            "account_id", floor_time("event_time", MINUTE).alias("minute"), "amount"
        )
        .distinct()
    )
    payment_key = F.struct("minute", "amount")
    representative_keys = (
        payments.groupBy("minute", "amount")
        .agg(F.count("*").alias("accounts"), _fingerprint("account_id"))
        .filter(F.col("accounts") > 1)
        .groupBy("accounts", "fingerprint")
        .agg(
            F.array_distinct(F.array(F.min(payment_key), F.max(payment_key))).alias(
                "ends"
            )
        )
        .select("accounts", F.inline("ends"))
    )
    shared = lookup_join(payments, representative_keys, ["minute", "amount"])
    return _with_group_size(shared, ["account_id"], "beats").select(
        *payments.columns,
        (F.col("beats") >= F.col("accounts")).alias("account_is_busier"),
    )


def _pairs_from_high_degree_accounts(payments: DataFrame) -> DataFrame:
    """Find the links where an account's degree is at least that of both shared payment keys."""
    other_payments = payments.select(
        F.col("account_id").alias("other_id"), "minute", "amount"
    )
    return (
        payments.filter("account_is_busier")
        .join(other_payments, ["minute", "amount"])
        .groupBy("account_id", "other_id")
        .agg((F.min("minute") < F.max("minute")).alias("linked"))
        .filter("linked")
        .drop("linked")
    )


def _groups_from_hot_keys(payments: DataFrame) -> DataFrame:
    """Find the remaining links, as cliques of accounts sharing two payment keys (``beats``)."""
    key = F.struct("minute", "amount")
    hot_keys = payments.filter(~F.col("account_is_busier")).select(
        "account_id", key.alias("one")
    )
    members = (
        hot_keys.join(payments.select("account_id", key.alias("another")), "account_id")
        .filter(F.col("one.minute") != F.col("another.minute"))
        .select(F.sort_array(F.array("one", "another")).alias("beats"), "account_id")
        .distinct()
    )
    return _with_group_size(members, ["beats"], "size")


def _build_cohorts(cliques: DataFrame) -> Cohorts:
    accounts = cliques.groupBy("account_id").agg(_fingerprint("beats"))
    cohort_ids = accounts.groupBy("fingerprint").agg(
        F.min("account_id").alias("cohort")
    )
    members = materialize(
        lookup_join(accounts, cohort_ids, ["fingerprint"]).drop("fingerprint")
    )

    roots = members.filter(F.col("account_id") == F.col("cohort"))
    clique_cohorts = materialize(
        cliques.join(roots, "account_id").select(
            F.col("beats").alias("crowd"), "cohort", "size"
        )
    )
    largest_clique = F.max(F.struct("size", "crowd"))["crowd"].alias("crowd")
    primary = materialize(clique_cohorts.groupBy("cohort").agg(largest_clique))
    clique_cohorts = clique_cohorts.drop("size")
    return Cohorts(
        members,
        clique_cohorts,
        primary,
        materialize(_find_cross_group_links(clique_cohorts, primary)),
    )


def _find_cross_group_links(cliques: DataFrame, primary: DataFrame) -> DataFrame:
    """Find each cohort's links to cohorts outside its primary clique.

    External cohorts are computed once per (primary, secondary) clique pair and reused for all
    cohorts with that pair.
    """
    secondary = cliques.join(primary.toDF("cohort", "home"), "cohort").filter(
        "crowd != home"
    )
    external = (
        secondary.select("home", "crowd")
        .distinct()
        .join(cliques.toDF("crowd", "other_cohort"), "crowd")
        .join(
            cliques.toDF("home", "other_cohort"), ["home", "other_cohort"], "left_anti"
        )
    )
    return (
        secondary.join(external, ["home", "crowd"])
        .select("cohort", "other_cohort")
        .distinct()
    )


def _fingerprint(member_col: str) -> Column:
    """Compute a 128-bit hash of a group's distinct members, which may be too many to collect."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(salt), member_col)).alias(salt)
        for salt in ("high", "low")
    )
    return F.struct(*hashes).alias("fingerprint")


def _with_group_size(df: DataFrame, keys: list[str], size_col: str) -> DataFrame:
    """Add the group size as ``size_col`` and drop single-row groups."""
    sizes = (
        df.groupBy(*keys).agg(F.count("*").alias(size_col)).filter(F.col(size_col) > 1)
    )
    return lookup_join(df, sizes, keys)
