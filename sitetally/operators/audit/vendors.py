"""Entity resolution for companies that use multiple vendor IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitetally.functions.money import total, sum_or_zero
from sitetally.functions.text import vendor_name_key
from sitetally.operators.components import find_connected_components
from sitetally.operators.joins import skew_aware_join
from sitetally.sources.scratch import materialize


def vendor_identity_groups(contracts: DataFrame) -> DataFrame:
    """Return each vendor ID with its group's smallest ID, size and total contract value.

    IDs are grouped if their contracts share a normalized vendor name, directly or transitively.
    Each ID is linked only to the smallest ID for each of its names, which avoids all-pairs edges.
    """
    aliases = materialize(
        contracts.filter(F.isnotnull("vendor_id"))
        .groupBy("vendor_id", "vendor_name")
        .agg(total("revised_contract_value").alias("value"))
        .select("vendor_id", vendor_name_key("vendor_name").alias("name_key"), "value")
    )
    nonempty_aliases = aliases.filter(F.col("name_key") != "")
    min_ids = nonempty_aliases.groupBy("name_key").agg(
        F.min("vendor_id").alias("first_id")
    )
    edges = skew_aware_join(
        nonempty_aliases, min_ids, ["name_key"], spread_by=["vendor_id"]
    )
    components = find_connected_components(edges.select("vendor_id", "first_id")).toDF(
        "vendor_id", "root"
    )

    members = materialize(
        aliases.groupBy("vendor_id")
        .agg(total("value").alias("value"))
        .join(components, "vendor_id", "left")
        .select("vendor_id", F.coalesce("root", "vendor_id").alias("group_id"), "value")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        sum_or_zero("value").alias("group_contract_value"),
    )
    joined_df = skew_aware_join(members, groups, ["group_id"], spread_by=["vendor_id"])
    return joined_df.select("vendor_id", *groups.columns)
