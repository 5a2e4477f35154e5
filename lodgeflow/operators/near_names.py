"""Known names that a misspelt text probably means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(text: Column) -> Column:
    """All texts that lack one character of `text`."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _shortened(text: Column, most: int) -> Column:
    """Hashes of `text` and of all that is left of it without up to `most` characters."""
    levels = [F.array(text)]
    for _ in range(most):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], _without_one))))
    return F.array_distinct(F.transform(F.concat(*levels), lambda t: F.xxhash64(t)))


def nearest_names(texts: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """For each of `texts` (`text`), the nearest of `names` (`name`) within `most` edits.

    An edit inserts, deletes or replaces one character. Returns `text`, `name` and
    `distance`; equally near names all stay, and a text without any gives no row. Two
    texts that are so near have an equal remainder once up to `most` characters are
    deleted from each, so they meet in an index of such remainders, and only those
    that meet are compared. A name of n characters has about n * n / 2 of them at two
    edits, which suits names, not whole texts; texts longer than any name can match
    are left out first.
    """
    names = names.where("name is not null").select("name").distinct()
    longest = names.agg(F.max(F.length("name"))).first()[0]
    texts = texts.where(F.length("text") <= (longest or 0) + most).select("text").distinct()
    known = names.select("name", F.explode(_shortened(F.col("name"), most)).alias("part"))
    asked = texts.select("text", F.explode(_shortened(F.col("text"), most)).alias("part"))
    distance = F.levenshtein("text", "name", most)
    met = asked.join(known, "part").select("text", "name").distinct().withColumn("distance", distance).where("distance >= 0")
    nearest = met.groupBy("text").agg(F.min("distance").alias("distance"))
    return met.join(nearest, ["text", "distance"]).select("text", "name", "distance")
