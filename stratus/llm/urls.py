"""Which pages to fetch or keep, by rules and by the reputation of their hosts.

Labelled pages give each host a share of bad ones. Few labels say little, so a
host's share is drawn towards that of its registered domain, the domain's
towards its suffix and the suffix's towards the whole: at each level a beta
prior, whose weight comes from how much groups of that level differ. A page is
blocked when its host is bad beyond doubt: the lower bound of its share is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.shared import Workspace

#: Suffixes of two parts under which names are registered.
LONG_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp", "or.jp", "com.br", "com.cn", "com.mx", "com.ar", "com.tr", "co.in", "co.kr", "co.za"]
LEVELS = ["suffix", "domain", "host"]

#: Rules as ``host/path`` prefixes with their verdicts.
Rules = dict[str, str]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def parsed(pages: DataFrame) -> DataFrame:
    """``page_id, host, path``; both are empty for a null url and one without ``://``."""
    parts = [F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2)]
    return pages.select("page_id", F.translate(parts[0], UPPER, LOWER).alias("host"), parts[1].alias("path"))


def fitting_rule(rules: Rules) -> Column:
    """The longest rule that fits ``host`` (or a parent of it) and the start of ``path``, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _named(hosts: DataFrame) -> DataFrame:
    """Add the registered domain and the suffix of each host; a port counts for neither."""
    name = F.regexp_replace("host", ":[0-9]*$", "")
    last = lambda n: F.substring_index(name, ".", -n)
    long = last(2).isin(LONG_SUFFIXES)
    return hosts.withColumns({"suffix": F.when(long, last(2)).otherwise(last(1)), "domain": F.when(long, last(3)).otherwise(last(2))})


def host_reputation(spark: SparkSession, pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``host, bad_share, lower_bound`` for every host of ``pages(page_id, host)``.

    ``outcomes`` has ``page_id, bad`` for some pages. A host without labels has
    its domain's share, with a wide bound. Only counts per host are joined and kept.
    """
    labelled = pages.join(outcomes, "page_id", "left").groupBy("host")
    counts = labelled.agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("x"))
    hosts = Workspace(spark, "reputation").store(_named(counts))
    total = hosts.agg(F.sum("n"), F.sum("x")).first()
    n, x = (total[0] or 0), (total[1] or 0)
    overall = (x + 1) / (n + 2)

    hosts = hosts.withColumn("share", F.lit(overall))
    for level in LEVELS:
        groups = hosts.groupBy(level).agg(F.sum("n").alias("gn"), F.sum("x").alias("gx"))
        weight = _prior_weight(groups, overall)
        posterior = (F.col("gx") + weight * F.col("share")) / (F.col("gn") + weight)
        hosts = hosts.join(groups, level).withColumn("share", posterior).withColumn("seen", F.col("gn") + weight).drop("gn", "gx")
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("seen") + 1))
    return hosts.select("host", F.col("share").alias("bad_share"), (F.col("share") - 1.645 * spread).alias("lower_bound"))


def _prior_weight(groups: DataFrame, mean: float) -> float:
    """How many labels the prior is worth: much where groups hardly differ (method of moments)."""
    labelled = groups.where("gn > 0")
    sums = labelled.agg(
        F.count("*").alias("k"),
        F.sum("gn").alias("n"),
        F.sum(F.col("gn").cast("double") * F.col("gn")).alias("squares"),
        F.sum(F.col("gn") * (F.col("gx") / F.col("gn") - mean) ** 2).alias("spread"),
    ).first()
    if sums["k"] < 2:
        return 10.0
    binomial = mean * (1 - mean)
    between = (sums["spread"] - (sums["k"] - 1) * binomial) / max(1.0, sums["n"] - sums["squares"] / sums["n"])
    return min(1000.0, max(2.0, binomial / between - 1)) if between > 0 else 1000.0


def judged_pages(spark: SparkSession, pages: DataFrame, outcomes: DataFrame, rules: Rules, most_bad: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page: its rule's verdict, else its host's.

    A host is blocked when the lower bound of its bad share is above ``most_bad``.
    """
    rows = parsed(pages)
    blocked = host_reputation(spark, rows.select("page_id", "host"), outcomes).where(F.col("lower_bound") > most_bad)
    rows = rows.withColumn("rule", fitting_rule(rules)).join(blocked.select("host", F.lit("block").alias("reputation")), "host", "left")
    by_rule = F.create_map(*(F.lit(x) for item in rules.items() for x in item))
    verdict = F.coalesce(F.element_at(by_rule, F.col("rule")), F.col("reputation"), F.lit("allow"))
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
