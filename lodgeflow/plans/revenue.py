"""Revenue as known on earlier dates and by how long hosts have been there, and expected prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.dates import dmy_date_or_null, iso_date, month_start
from lodgeflow.functions.numbers import RESULT, exact_money_ratio, text_to_int, text_to_money
from lodgeflow.operators.arrivals import first_arrivals, require_keys, stage_listing_lines
from lodgeflow.operators.point_in_time import value_as_of
from lodgeflow.plans.star import host_order, latest_per_key
from lodgeflow.schemas import ACTIVE, LISTING_KEY, MISSING


def _revenue(availability: Column, price: Column) -> Column:
    return (F.lit(30) - availability) * price


def revenue_restatements(lines: DataFrame) -> DataFrame:
    """Each month's listings and revenue as known at the end of every date on which a drop arrived.

    A row counts from its arrival until a newer scrape of its listing and month
    arrives. It adds to the month's totals on the first date and takes itself away
    on the second, so history is summed from changes, and no row is repeated for
    the dates between.
    """
    order = ["arrived_at", "source_file", "line_no"]
    staged = first_arrivals(require_keys(stage_listing_lines(lines, extra=order)), LISTING_KEY, order)
    active = F.coalesce(F.col("has_availability") == F.lit(ACTIVE), F.lit(False))
    revenue = _revenue(text_to_int("availability_30", "availability_30"), text_to_money("price", "price"))
    scraped = iso_date("scraped_date")
    rows = staged.select(
        "listing_id", scraped.alias("scraped"), month_start(scraped).alias("month"), F.to_date("arrived_at").alias("known_on"),
        active.cast("long").alias("active"), F.when(active, revenue).alias("revenue"),
    )
    # A listing has a few scrapes a month. A row never counts if a newer scrape was there by its date.
    of_month = Window.partitionBy("listing_id", "month").orderBy(F.col("scraped").desc()).rowsBetween(Window.unboundedPreceding, -1)
    counted = rows.withColumn("until", F.min("known_on").over(of_month)).where("until is null or until > known_on")
    events = F.array(F.struct(F.col("known_on").alias("on"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("on"), F.lit(-1).alias("sign")))
    changes = (
        counted.select("month", "active", "revenue", F.explode(events).alias("event"))
        .where("event.on is not null")
        .groupBy("month", F.col("event.on").alias("known_on"))
        .agg(
            F.sum("event.sign").alias("listings"),
            F.sum(F.col("active") * F.col("event.sign")).alias("active_listings"),
            F.coalesce(F.sum(F.col("revenue") * F.col("event.sign")), F.lit(0)).cast(RESULT).alias("revenue"),
        )
    )
    # From here on, tables have one row per arrival date and month.
    dates = lines.select(F.collect_set(F.to_date("arrived_at")).alias("dates")).scalar()
    first = changes.groupBy("month").agg(F.min("known_on").alias("first"))
    grid = first.select("month", "first", F.explode(dates).alias("known_on")).where("known_on >= first")
    so_far = Window.partitionBy("month").orderBy("known_on")
    known = grid.join(changes, ["known_on", "month"], "left").select(
        "known_on",
        "month",
        *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).cast("long").alias(c) for c in ("listings", "active_listings")],
        F.sum(F.coalesce("revenue", F.lit(0))).over(so_far).cast(RESULT).alias("total_estimated_revenue"),
    )
    before = F.lag("total_estimated_revenue").over(so_far)
    return known.withColumn("revenue_change", (F.col("total_estimated_revenue") - before).cast(RESULT))


def host_tenure_revenue(month_latest: DataFrame, bronze: DataFrame) -> DataFrame:
    """Monthly hosts, active listings and revenue by the whole years since the host's start.

    A host's newest row of the month tells its start. Hosts without one, or with one
    later than that row, form a group of their own.
    """
    seen = bronze.select("host_id", "host_since", "listing_id", "updated_at", month_start("updated_at").alias("month"))
    newest = latest_per_key(seen.where(F.col("host_id") != MISSING), ["host_id", "month"], host_order())
    since = dmy_date_or_null("host_since")
    digits = lambda d: F.date_format(d, "yyyyMMdd").cast("int")
    years = F.floor((digits(F.col("updated_at")) - digits(since)) / 10_000).cast("int")
    hosts = newest.select(
        "host_id", "month", F.when(since <= F.col("updated_at"), years).alias("tenure_years")
    )
    earned = month_latest.where(F.col("has_availability") == ACTIVE).groupBy("host_id", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum(_revenue(F.col("availability_30"), F.col("price"))).alias("revenue")
    )
    groups = hosts.join(earned, ["host_id", "month"], "left").groupBy("month", "tenure_years").agg(
        F.count(F.lit(1)).alias("hosts"),
        F.coalesce(F.sum("active"), F.lit(0)).alias("active_listings"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(RESULT).alias("total_estimated_revenue"),
    )
    return groups.select(
        "*",
        exact_money_ratio("total_estimated_revenue", "hosts").alias("revenue_per_host"),
        exact_money_ratio("total_estimated_revenue", F.nullif("active_listings", F.lit(0))).alias("revenue_per_active_listing"),
    )


def revenue_by_superhost_status(month_latest: DataFrame, bronze: DataFrame) -> DataFrame:
    """Monthly active listings and revenue by whether the host was a superhost at the time.

    The status is the newest one known on the day of the scrape; a later scrape never
    changes it. Listings are summed per host and day before they meet it.
    """
    statuses = bronze.where((F.col("host_id") != MISSING) & F.col("host_is_superhost").isin("t", "f")).select(
        "host_id", F.col("updated_at").alias("scraped"), F.col("host_is_superhost").alias("superhost"), "listing_id"
    )
    daily = (
        month_latest.where(F.col("has_availability") == ACTIVE)
        .groupBy("month", "host_id", F.to_date("scraped_date").alias("scraped"))
        .agg(F.count(F.lit(1)).alias("active"), F.sum(_revenue(F.col("availability_30"), F.col("price"))).alias("revenue"))
    )
    per_host = (
        value_as_of(daily, statuses, ["host_id"], "scraped", "superhost", tie_order=["listing_id"])
        .groupBy("month", F.coalesce("superhost", F.lit("unknown")).alias("superhost"), "host_id")
        .agg(F.sum("active").alias("active"), F.sum("revenue").alias("revenue"))
    )
    return per_host.groupBy("month", "superhost").agg(
        F.count(F.when(F.col("host_id") != MISSING, 1)).alias("hosts"),
        F.sum("active").alias("active_listings"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(RESULT).alias("total_estimated_revenue"),
    ).withColumn("revenue_per_active_listing", exact_money_ratio("total_estimated_revenue", "active_listings"))


PLACEHOLDER_PRICE = 9999


def predicted_prices(month_latest: DataFrame) -> DataFrame:
    """A price for each active listing of the newest month, learnt from earlier months only.

    It is the listing's own last price, else the median price of its room type and
    capacity, else that of all listings. Without any earlier price there are no rows.
    """
    active = month_latest.where(F.col("has_availability") == ACTIVE)
    newest = active.select(F.max("month")).scalar()
    earlier = active.where((F.col("month") < newest) & (F.col("price") > 0) & (F.col("price") != PLACEHOLDER_PRICE))
    own = earlier.groupBy("listing_id").agg(F.max_by("price", "month").cast("double").alias("own"))
    alike = earlier.groupBy(F.col("room_type").alias("_room"), F.col("accommodates").alias("_size")).agg(F.median("price").alias("alike"))
    rows = active.where(F.col("month") == newest).select("listing_id", "price", "room_type", "accommodates")
    same = F.col("room_type").eqNullSafe(F.col("_room")) & F.col("accommodates").eqNullSafe(F.col("_size"))
    predicted = F.coalesce("own", "alike", earlier.select(F.median("price")).scalar())
    return rows.join(own, "listing_id", "left").join(alike, same, "left").select(
        "listing_id", "price", predicted.alias("predicted_price")
    ).where("predicted_price is not null")
