"""Filter pages by URL rules and, where none fits, by their host's reputation.

Pages that a rule fits are labelled by it: blocked or allowed. A host's share of
blocked pages among them is shrunk towards that of its registered domain, the
domain's towards its suffix, and the suffix's towards the whole table, each
through a beta prior whose strength is estimated from how much the hosts, domains
or suffixes differ. Each host counts once for its domain and each domain once for its
suffix, so a host with very many pages doesn't speak for others. A page without a rule is blocked if even the lower bound of its
host's share is over one half.

NULL urls and urls without ``://`` have an empty host and path. Only column
functions, aggregates and joins are used. Repeated rows each count and are each
judged; a url may be of any length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecforge.session import new_work_dir

#: Verdict, host and path of each rule.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Standard deviations between a share and its lower bound.
CAUTION = 1.645


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def split_host(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix; endings such as ``co.uk`` are one suffix."""
    double = host.rlike(r"(^|\.)(ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    last = lambda n: F.substring_index(host, ".", -n)
    return F.when(double, last(3)).otherwise(last(2)), F.when(double, last(2)).otherwise(last(1))


def prior_strength(groups: DataFrame) -> float:
    """How many outcomes a prior counts for, from (k, n, prior) of the groups it serves.

    Groups with equal shares differ by chance alone; only what they differ beyond
    that weakens the prior.
    """
    k, n, prior = F.col("k"), F.col("n"), F.col("prior")
    noise = prior * (1 - prior)
    beyond, room = groups.agg(F.sum((k - n * prior) ** 2 - n * noise), F.sum(n * (n - 1) * noise)).first()
    alike = min(max(beyond / room, 0.05), 0.95) if room else 0.5
    return 1 / alike - 1


def shrink(groups: DataFrame, name: str) -> DataFrame:
    """(name, share, size): each group's share drawn to its prior, and what it rests on."""
    strength = prior_strength(groups)
    size = F.col("n") + strength
    return groups.select(name, ((F.col("k") + strength * F.col("prior")) / size).alias("share"), size.alias("size"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, share, bound) of each host in a table of (host, blocked) pages.

    ``blocked`` is 1, 0, or NULL for pages without a known outcome, which only
    name their host. ``bound`` is the lower bound of the host's share.
    """
    spark, path = outcomes.sparkSession, new_work_dir(outcomes.sparkSession, "host-outcomes")
    domain, suffix = split_host(F.col("host"))
    counted = outcomes.groupBy("host").agg(F.coalesce(F.sum("blocked"), F.lit(0)).alias("k"), F.count("blocked").alias("n"))
    counted.withColumns({"domain": domain, "suffix": suffix}).write.parquet(path)
    hosts = spark.read.parquet(path)
    vote = F.try_divide("k", "n")
    votes = [F.coalesce(F.sum(vote), F.lit(0.0)).alias("k"), F.count(vote).alias("n")]
    domains = hosts.groupBy("domain", "suffix").agg(*votes)
    suffixes = domains.groupBy("suffix").agg(*votes)
    overall = suffixes.agg(F.try_divide(F.sum("k"), F.sum("n"))).first()[0] or 0.0
    known = shrink(suffixes.withColumn("prior", F.lit(overall)), "suffix")
    known = shrink(domains.join(known.select("suffix", F.col("share").alias("prior")), "suffix"), "domain")
    known = shrink(hosts.join(known.select("domain", F.col("share").alias("prior")), "domain"), "host")
    share = F.col("share")
    bound = share - CAUTION * F.sqrt(share * (1 - share) / (F.col("size") + 1))
    return known.select("host", "share", bound.alias("bound"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, url: str = "url", output: str = "judged") -> DataFrame:
    """Add a struct: host, path, rule (NULL without one), verdict and the host's share of blocked pages."""
    host, path = split_url(F.col(url))
    pages = pages.withColumn(output, F.struct(host.alias("host"), path.alias("path")))
    part = F.col(output)
    pages = pages.withColumn(output, part.withField("found", match_rule(part["host"], part["path"], rules)))
    blocked = (part["found"]["verdict"] == "block").cast("int")
    known = host_reputation(pages.select(part["host"].alias("host"), blocked.alias("blocked")))
    known = known.select(F.struct("*").alias(f"{output}_host"))
    reputation = F.col(f"{output}_host")
    method = F.when(reputation["bound"] > 0.5, "block").otherwise("allow")
    judged = F.struct(
        part["host"].alias("host"), part["path"].alias("path"), part["found"]["rule"].alias("rule"),
        F.coalesce(part["found"]["verdict"], method).alias("verdict"), reputation["share"].alias("share"),
    )
    return pages.join(known, part["host"] == reputation["host"], "left").withColumn(output, judged).drop(f"{output}_host")
