"""Host accounts that probably belong to one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.dates import dmy_date_or_null
from lodgeflow.operators.components import connected_components
from lodgeflow.schemas import MISSING


def linked_host_accounts(kept: DataFrame) -> DataFrame:
    """Hosts linked by an equal name, start date and listing area, over any number of links.

    Names and areas compare in lower case and without blanks around them; a row that
    lacks one of the three links nothing. Each host of a group is linked to the
    group's smallest host only, so links grow with the hosts, not with their pairs.
    """
    rows = kept.where(F.col("host_id") != MISSING)
    traits = ["name", "since", "area"]
    known = (
        rows.where((F.col("host_name") != MISSING) & (F.col("listing_neighbourhood") != MISSING))
        .select(
            "host_id",
            F.lower(F.trim("host_name")).alias("name"),
            dmy_date_or_null("host_since").alias("since"),
            F.lower(F.trim("listing_neighbourhood")).alias("area"),
        )
        .where("name <> '' and since is not null and area not in ('', 'nan')")
        .distinct()
    )
    first = known.groupBy(*traits).agg(F.min("host_id").alias("first"))
    operators = connected_components(known.join(first, traits).select(F.col("host_id").alias("a"), F.col("first").alias("b")))
    operators = operators.select(F.col("node").alias("host_id"), F.col("component").alias("operator_id"))
    hosts = operators.groupBy("operator_id").agg(F.count(F.lit(1)).alias("operator_hosts"))
    listings = (
        rows.select("host_id", "listing_id").distinct().join(operators, "host_id")
        .groupBy("operator_id").agg(F.count_distinct("listing_id").alias("operator_listings"))
    )
    return operators.join(hosts, "operator_id").join(listings, "operator_id").select(
        "host_id", "operator_id", "operator_hosts", "operator_listings"
    )
