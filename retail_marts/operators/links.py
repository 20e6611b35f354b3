"""Customer accounts that belong together because they share contact data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.operators.relational import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an undirected graph is connected to.

    ``edges`` has two columns, ``a`` and ``b``; the result has ``node`` and
    ``component`` for every node but the smallest of each component. Each round points all
    larger neighbours of a node at its smallest one, then all smaller ones, which
    halves long chains and keeps the number of edges from growing. A node with
    very many edges is aggregated before its shuffle and joined back, never
    gathered. Rounds are written to the checkpoint folder, so a lost executor
    costs one round at most.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        # Every node sees all neighbours and points the larger ones at the smallest of them and itself.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        # Then it sees smaller neighbours only and points them and itself at the smallest.
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        down = up.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(down.unionAll(least.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def linked_customers(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """The group of every customer: all who share an email address or phone number, directly or through others.

    Emails are compared without surrounding spaces and in lower case, phone
    numbers by their first ten digits; texts without an ``@`` or with fewer
    digits link nobody. All rows of a customer count, older versions included,
    and phone numbers of unknown customers do not. A contact shared by many
    customers links each of them to the smallest one, not to each other.
    """
    known = customers.select(F.col("CustomerKey").cast("long").alias("customer_id")).where("customer_id IS NOT NULL").distinct()
    email = F.lower(F.trim("EmailAddress"))
    emails = customers.where(F.contains("EmailAddress", F.lit("@"))).select(
        F.col("CustomerKey").cast("long").alias("customer_id"), F.concat(F.lit("e"), email).alias("contact")
    )
    digits = F.regexp_replace("Phone", "[^0-9]", "")
    numbers = phones.where(F.length(digits) >= 10).select(
        F.col("CustomerKey").cast("long").alias("customer_id"), F.concat(F.lit("p"), F.substring(digits, 1, 10)).alias("contact")
    )
    contacts = materialize(emails.unionAll(numbers.join(known, "customer_id", "left_semi")).distinct())
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("b"))
    groups = connected_components(contacts.join(first, "contact").select(F.col("customer_id").alias("a"), "b"))
    found = known.join(groups, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id", F.coalesce("component", "customer_id").alias("group_id")
    )
    sizes = found.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "group_id").select("customer_id", "group_id", "group_size")
