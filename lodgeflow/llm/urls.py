"""Page filtering by rules and by the reputation of hosts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Second-level labels under which country registries sell domains.
REGISTRY_LABELS = ["ac", "co", "com", "edu", "gov", "net", "or", "org"]


def host_of(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?` or `#`, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The public suffix: the last label, or two where a country registry sells below a generic one."""
    labels = F.split(host, r"\.")
    two = (F.size(labels) > 2) & (F.length(F.get(labels, F.size(labels) - 1)) == 2) & F.get(labels, F.size(labels) - 2).isin(REGISTRY_LABELS)
    return F.when(two, F.substring_index(host, ".", -2)).otherwise(F.substring_index(host, ".", -1))


def domain_of(host: Column) -> Column:
    """The registered domain: the public suffix and one label more."""
    return F.when(suffix_of(host).contains("."), F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """A struct (`rule`, `verdict`) of the longest rule that fits, or null.

    A rule (verdict, host, path) fits its host and all subdomains if the url's
    path starts with the rule's. Of equally long rules the first one given wins.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    ranked = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    for verdict, rule_host, rule_path in reversed(ranked):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shrunk(counts: DataFrame, level: str, parents: DataFrame, above: str) -> DataFrame:
    """Posterior means of one level, each shrunk towards its parent's.

    All groups of a level share one prior strength, by the method of moments: the
    more the groups' rates spread beyond chance, the less they are shrunk.
    """
    groups = counts.groupBy(above, level).agg(F.sum("bad").alias("bad"), F.sum("judged").alias("judged")).join(parents, above)
    m, n = F.col("mean"), F.col("judged")
    chance = m * (1 - m)
    excess = F.sum(F.pow(F.col("bad") - n * m, 2) - n * chance)
    # Beta-binomial variance: n m (1-m) (1 + (n-1) rho), so the excess is rho times this sum.
    room = F.sum(n * (n - 1) * chance)
    rho = F.least(F.greatest(F.coalesce(excess / F.nullif(room, F.lit(0.0)), F.lit(0.0)), F.lit(1e-4)), F.lit(0.9))
    strength = groups.agg(1 / rho - 1).first()[0]
    a, b = F.col("bad") + strength * m, n - F.col("bad") + strength * (1 - m)
    return groups.select(level, (a / (a + b)).alias("mean"), a.alias("a"), b.alias("b"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """The share of bad pages to expect from each host, from judged pages.

    `outcomes` has `host` and `bad` (0 or 1). Counts of a host are shrunk towards
    its registered domain, those towards its suffix, and those towards the whole:
    each level's posterior is the next one's beta-binomial prior. Returns `host`,
    and `a` and `b` of its beta posterior.
    """
    judged = outcomes.where("host is not null and bad is not null")
    counts = judged.groupBy("host").agg(F.sum("bad").cast("double").alias("bad"), F.count(F.lit(1)).cast("double").alias("judged"))
    counts = counts.select(
        "host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"), F.lit(0).alias("all"), "bad", "judged"
    ).checkpoint()
    whole = counts.agg(((F.sum("bad") + 1) / (F.sum("judged") + 2)).alias("mean")).select(F.lit(0).alias("all"), "mean")
    means = whole
    for level, above in (("suffix", "all"), ("domain", "suffix"), ("host", "domain")):
        shrunk = _shrunk(counts, level, means, above)
        means = shrunk.select(level, "mean")
    return shrunk.select("host", "a", "b")


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: list[tuple[str, str, str]],
    id_column: str = "page_id",
    url_column: str = "url",
    most_bad: float | None = None,
    certainty: float = 1.645,
) -> DataFrame:
    """Allow or block each page by the longest rule that fits its url, else by its host's reputation.

    `outcomes` has `id` (of a judged page) and `bad` (0 or 1). A host is blocked if
    the share of bad pages to expect from it is over `most_bad` even `certainty`
    standard deviations below the mean of its posterior. By default `most_bad` is the
    share of bad pages among all judged ones, so hosts that are surely worse than
    the whole are blocked, however rare bad pages are. Hosts without judged pages
    are allowed. Returns `id`, `host`, `path`, `rule`, `verdict` and
    `bad_share`. Null urls and urls without `://` have an empty host and path, and
    share the reputation of the empty host. Repeated rows stay.
    """
    url = F.col(url_column)
    parsed = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    known = parsed.join(outcomes.select("id", "bad"), "id").select("host", "bad")
    a, b = F.col("a"), F.col("b")
    spread = F.sqrt(a * b / (F.pow(a + b, 2) * (a + b + 1)))
    limit = known.select(F.avg("bad")).scalar() if most_bad is None else F.lit(most_bad)
    reputation = host_reputation(known).select("host", (a / (a + b)).alias("bad_share"), (a / (a + b) - certainty * spread > limit).alias("blocked"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_host = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    return (
        parsed.join(reputation, "host", "left")
        .withColumn("match", rule)
        .select("id", "host", "path", "match.rule", F.coalesce("match.verdict", by_host).alias("verdict"), "bad_share")
    )
