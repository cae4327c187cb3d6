"""Identity resolution reports that link users belonging to the same person or office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
    xxhash64,
)

from gavelpost.functions.contacts import email_class, email_key, phone_key
from gavelpost.functions.money import sum_money
from gavelpost.operators.decisions import has_email
from gavelpost.operators.eligibility import (
    filter_eligible_bidders,
    is_pending,
    open_auctions,
)
from gavelpost.operators.graphs import connected_components
from gavelpost.operators.joins import lookup_join
from gavelpost.plans import selection
from gavelpost.sources.tables import Source, read_tables

__all__ = ["duplicate_bidder_clusters", "blocked_bidder_aliases", "linked_bidder_debts"]


def duplicate_bidder_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster users transitively by shared email or phone; the lowest user id is the cluster id."""
    users = read_tables(spark, source).users
    user_ids = users.select(col("id").alias("user_id"))
    return user_ids.join(cluster_linked_users(users), "user_id", "left").select(
        "user_id",
        coalesce("cluster_id", "user_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def blocked_bidder_aliases(spark: SparkSession, source: Source) -> DataFrame:
    """Find registrations for open auctions by eligible bidders linked to a blocked user."""
    tables = read_tables(spark, source)
    codes = tables.codes
    users = tables.users.withColumnRenamed("id", "user_id")
    linked_users = cluster_linked_users(tables.users).join(users, "user_id")
    pending_invoices = tables.invoice.where(is_pending(codes))
    pending_counts = pending_invoices.groupBy(col("bidder_id").alias("user_id")).count()
    blocked_clusters = (
        linked_users.where(col("flag") == codes.flag_blocked)
        .join(pending_counts, "user_id", "left")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("blocked_logins"),
            coalesce(F.sum("count"), lit(0)).alias("pending_invoices"),
        )
    )
    aliases = lookup_join(
        filter_eligible_bidders(linked_users, codes), blocked_clusters, "cluster_id"
    )
    auctions = open_auctions(tables.auction, codes).withColumnRenamed(
        "id", "auction_id"
    )
    registrations = lookup_join(tables.auction_bidder, aliases, "user_id")
    return (
        lookup_join(registrations, auctions, "auction_id")
        .select("auction_id", "user_id", "account_id", *blocked_clusters.columns)
        .distinct()
    )


def linked_bidder_debts(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the outstanding balance of each cluster of linked users, across accounts.

    ``unreachable`` is the amount owed by users without an email. ``contact_id`` is the cluster's
    oldest user with a valid email, who could be contacted about that amount.
    """
    tables = read_tables(spark, source)
    linked_users = cluster_linked_users(tables.users)
    debts = selection.debts(tables).withColumnRenamed("bidder_id", "user_id")
    debt_totals = (
        lookup_join(debts, linked_users, "user_id")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            count_distinct("user_id").alias("debtors"),
            count("*").alias("invoices"),
            sum_money("balance").alias("owed"),
            sum_money(when(~has_email(), col("balance"))).alias("unreachable"),
        )
    )
    reachable_users = tables.users.where(email_class(col("email")) == "valid")
    contacts = (
        linked_users.join(reachable_users.select(col("id").alias("user_id")), "user_id")
        .groupBy("cluster_id")
        .agg(F.min("user_id").alias("contact_id"))
    )
    return debt_totals.join(contacts, "cluster_id", "left")


def cluster_linked_users(users: DataFrame) -> DataFrame:
    """Return the cluster id and size for each user who shares an email or phone with another.

    Users who share a contact are linked to the one with the lowest id rather than pairwise, so
    the edge count stays linear even when a million users share one agent's contact details.
    """
    # Email keys contain '@' and phone keys do not, so the two cannot collide.
    contact_keys = array(email_key(col("email")), phone_key(col("phone")))
    contacts = (
        users.select(col("id").alias("a"), explode(contact_keys).alias("contact"))
        .dropna()
        .withColumn("digest", xxhash64("contact"))
    )
    shared_contacts = (
        contacts.groupBy("digest", "contact")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    members = connected_components(
        lookup_join(contacts, shared_contacts, ["digest", "contact"])
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, "component").select(
        col("node").alias("user_id"), "cluster_id", "cluster_size"
    )
