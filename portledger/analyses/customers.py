"""Customer entity resolution across services and name variants."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lower

from portledger.functions.text import identifier
from portledger.operators.cleaning import sentinel_to_null, union_by_name
from portledger.operators.graph import connected_components, to_undirected_links
from portledger.operators.joins import join_required
from portledger.operators.similarity import find_similar_names
from portledger.plans.feeds import BILLING_ACCOUNT_SENTINELS
from portledger.sources.scratch import save

NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)


def assign_billing_groups(*profiles: DataFrame) -> DataFrame:
    """Assign each service to a group: the connected component of services linked by shared billing accounts."""
    service_accounts = union_by_name(
        df.select(
            identifier("service_id").alias("service"),
            identifier("billing_account_no").alias("account"),
        )
        for df in profiles
    )
    service_accounts = save(
        sentinel_to_null(service_accounts, ["account"], BILLING_ACCOUNT_SENTINELS)
        .dropna(subset=["service"])
        .distinct()
    )
    # Link each service to its account's minimum service id, which needs one edge per service instead of one per pair.
    accounts = (
        service_accounts.dropna()
        .groupBy("account")
        .agg(F.min("service").alias("holder"))
    )
    links = save(
        to_undirected_links(
            join_required(service_accounts, accounts, ["account"]), "service", "holder"
        )
    )

    account_holders = accounts.select(col("holder").alias("service"), "account")
    services = (
        union_by_name([service_accounts.select("service"), account_holders])
        .groupBy("service")
        .agg(count("account").alias("accounts"))
    )
    members = services.join(
        connected_components(links).toDF("service", "component"), "service", "left"
    )
    members = members.withColumn("component", coalesce("component", "service"))
    groups = members.groupBy("component").agg(
        F.min("service").alias("group_id"),
        count("*").alias("group_services"),
        F.sum("accounts").alias("group_accounts"),
    )
    return join_required(members, groups, ["component"]).drop("component", "accounts")


def find_similar_customer_names(
    *profiles: DataFrame, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs of customer names whose character trigram similarity is at least ``threshold``."""
    names = union_by_name(
        df.select(lower("customer_account").alias("name")) for df in profiles
    )
    return find_similar_names(names.dropna().distinct(), threshold)
