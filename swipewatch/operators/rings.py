"""Graph analysis of customers connected through shared devices.

A shared device such as a kiosk connects all its users without generating pairwise edges. Each user
is linked to the device, or to its user with the smallest id, so the graph has no more edges than
there are distinct (customer, device) pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    lit,
    substr,
    when,
)

from swipewatch.functions.verdicts import holds, is_alert, is_high_amount
from swipewatch.operators.graphs import find_component_roots, find_nearest_sources
from swipewatch.operators.joins import skew_aware_join
from swipewatch.settings import AMOUNT_THRESHOLD
from swipewatch.storage import Scratch, materialize

# One-letter node id prefixes that prevent collisions between customer ids and device ids.
_CUSTOMER, _DEVICE = "c", "d"


def _node_id(prefix: str, id_col: str) -> Column:
    return concat(lit(prefix), id_col)


def _aggregate_device_usage(
    transactions: DataFrame, agg_expr: Column, scratch: Scratch
) -> DataFrame:
    """Compute `agg_expr` per customer and device, keeping rows without a device.

    This is the only scan of `transactions`.
    """
    with_customer = transactions.filter(isnotnull("customer_id"))
    return scratch.store(
        with_customer.groupBy("customer_id", "device_id").agg(agg_expr)
    )


def _filter_shared_devices(usage: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the (customer, device) pairs for devices with more than one user.

    Each row includes the device's user count (`users`) and smallest customer id (`least_user`).
    """
    customer_devices = usage.filter(col("device_id") != "").select(
        "customer_id", "device_id"
    )
    shared_devices = (
        customer_devices.groupBy("device_id")
        .agg(F.min("customer_id").alias("least_user"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    return skew_aware_join(
        customer_devices, scratch.store(shared_devices), ["device_id"], "users"
    )


def find_device_sharing_groups(
    transactions: DataFrame, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Return each customer's connected component, with its size and alert count.

    `group_id` is the smallest customer id in the component.
    """
    with Scratch() as scratch:
        usage = _aggregate_device_usage(
            transactions, count_if(is_alert(threshold)).alias("alerts"), scratch
        )
        edges = _filter_shared_devices(usage, scratch).select(
            "customer_id", "least_user"
        )
        roots = find_component_roots(edges, scratch).withColumnRenamed(
            "node", "customer_id"
        )
        members = scratch.store(
            usage.groupBy("customer_id")
            .agg(F.sum("alerts").alias("alerts"))
            .join(roots, "customer_id", "left")
            .withColumn("group_id", coalesce("root", "customer_id"))
        )
        groups = scratch.store(
            members.groupBy("group_id").agg(
                count("*").alias("group_size"), F.sum("alerts").alias("group_alerts")
            )
        )
        enriched_members = skew_aware_join(members, groups, ["group_id"], "group_size")
        return materialize(enriched_members.select("customer_id", *groups.columns))


def _build_half_hop_edges(customer_devices: DataFrame) -> DataFrame:
    """Build weighted edges that put customers who share a device at distance 2.

    A device with exactly two users becomes a direct edge and needs no device node.
    """
    has_two_users = col("users") == 2
    dst_node = when(has_two_users, _node_id(_CUSTOMER, "least_user")).otherwise(
        _node_id(_DEVICE, "device_id")
    )
    edges = customer_devices.select(
        _node_id(_CUSTOMER, "customer_id").alias("one"),
        dst_node.alias("other"),
        when(has_two_users, 2).otherwise(1).alias("length"),
    )
    return edges.filter("one != other").distinct()


def distance_to_fraud(
    transactions: DataFrame, threshold: float = AMOUNT_THRESHOLD
) -> DataFrame:
    """Return each customer's distance, in shared-device hops, to the nearest fraud source.

    A source is a customer with a transaction that triggered both live rules: the `is_fraud` flag
    and the amount threshold.
    """
    matches_both_rules = holds(col("is_fraud") & is_high_amount(threshold))
    with Scratch() as scratch:
        usage = _aggregate_device_usage(
            transactions, bool_or(matches_both_rules).alias("is_source"), scratch
        )
        edges = _build_half_hop_edges(_filter_shared_devices(usage, scratch))
        sources = (
            usage.filter("is_source")
            .select(_node_id(_CUSTOMER, "customer_id"))
            .distinct()
        )
        nearest_sources = find_nearest_sources(edges, sources, scratch)
        customer_distances = nearest_sources.filter(
            col("node").startswith(_CUSTOMER)
        ).select(
            substr("node", lit(2)).alias("customer_id"),
            (col("distance") / 2).cast("int").alias("hops"),
            substr("source", lit(2)).alias("nearest_source"),
        )
        customers = usage.select("customer_id").distinct()
        return materialize(customers.join(customer_distances, "customer_id", "left"))
