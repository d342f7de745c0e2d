"""URL filters: allow and block rules, and trust spread over links between hosts.

Rules decide the urls they fit.  For the others, hosts are judged by their
neighbourhood.  Trust starts at every host by the share of its pages that the rules
allow and follows links, as a personalised PageRank; distrust starts by the share
that they block and runs against the links, since a host that links to blocked
ones is suspect.  A host is blocked if its distrust exceeds its trust and a base that
every host has, so a few blocked pages among many don't condemn it.

Two hosts are linked by the addresses in their pages' ``href`` attributes, and
every host with all its parent domains, in both directions.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.session import store

#: (verdict, host and path) of the default rules.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
DAMPING = 0.85
#: Share of blocked pages that a host may have without being distrusted.
TOLERATED = 1 / 3
#: The ranks have settled when this share of all mass is left to spread.
SETTLED = 0.01
#: Steps of the propagation between two written tables.
STEPS = 10
#: A host is blocked if its distrust exceeds this many times its trust.
MARGIN = 1.0

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LINK = r"""(?i)href\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, _CAPITALS, _CAPITALS.lower())


def host(url: Column | str) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; empty if there is none."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column | str) -> Column:
    """What follows the host, up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(hosts: Column, paths: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """A struct (verdict, rule) of the longest rule that fits, or null.

    A rule fits its host and all subdomains, for paths that start with its path.
    """
    if not rules:
        return F.lit(None).cast("struct<verdict: string, rule: string>")
    branches = F
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, start = rule.partition("/")
        fits = ((hosts == domain) | hosts.endswith("." + domain)) & paths.startswith(slash + start)
        branches = branches.when(
            fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        )
    return branches.otherwise(F.lit(None))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (src, dst) between different hosts of (host, html)."""
    named = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))))
    linked = pages.where(F.col("html").contains("//")).select(F.col("host").alias("src"), named.alias("dst"))
    linked = linked.select("src", lower_ascii(F.col("dst")).alias("dst"))
    child = pages.select("host", F.split("host", r"\.").alias("names")).distinct()
    count = F.size("names")
    parents = F.transform(
        F.sequence(F.lit(2), count - 1), lambda at: F.array_join(F.slice("names", at, count), ".")
    )
    up = child.where(count > 2).select(F.col("host").alias("src"), F.explode(parents).alias("dst"))
    both = up.unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    ends = (F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst"))
    return linked.unionByName(both).where(ends).distinct()


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(kind, host, rank)`` after spreading the seeds' mass over the links of their kind.

    ``links`` holds (kind, src, dst) and ``seeds`` (kind, host, mass).  Mass is
    summed before it is shuffled, so a host that many link to is no burden.
    """
    shares = links.groupBy("kind", "src").agg(F.count("*").alias("n"))
    edges = store(
        links.join(shares, ["kind", "src"]).select(
            "kind", F.col("src").alias("host"), "dst", (F.lit(DAMPING) / F.col("n")).alias("share")
        )
    )
    kept = seeds.select("kind", "host", (F.col("mass") * (1 - DAMPING)).alias("rank"))
    rank = seeds.select("kind", "host", F.col("mass").alias("rank"))
    for step in range(1, ceil(log(SETTLED) / log(DAMPING)) + 1):
        passed = rank.join(edges, ["kind", "host"]).select(
            "kind", F.col("dst").alias("host"), (F.col("rank") * F.col("share")).alias("rank")
        )
        rank = passed.unionByName(kept).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STEPS == 0:
            rank = store(rank)
    return rank


def blocked_hosts(pages: DataFrame) -> DataFrame:
    """Hosts with more distrust than trust, from (host, html, verdict) of every page."""
    allowed, blocked = (
        F.avg(F.when(F.col("verdict") == verdict, 1).otherwise(0)) for verdict in ("allow", "block")
    )
    votes = pages.groupBy("host").agg(
        allowed.alias("trust"), F.when(blocked > 0, blocked - TOLERATED).otherwise(0).alias("distrust")
    )
    kinds = [votes.select(F.lit(k).alias("kind"), "host", F.col(k).alias("mass")) for k in ("trust", "distrust")]
    seeds = store(reduce(DataFrame.unionByName, kinds).where("host != '' AND mass != 0"))
    links = host_links(pages)
    both = links.select(F.lit("trust").alias("kind"), "src", "dst").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    signed = F.when(F.col("kind") == "distrust", F.col("rank")).otherwise(-MARGIN * F.col("rank"))
    sums = spread(both, seeds).groupBy("host").agg(F.sum(signed).alias("excess"))
    return sums.where("excess > 0").select("host")


def judge(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` added to (url, html, ...) rows.

    The rule's verdict holds where one fits; else the page is blocked if its host
    is.  Null urls and urls without a host are allowed.  Columns of ``pages`` with
    these four names are replaced; repeated rows stay and count as pages of their own.
    """
    placed = pages.withColumns({"host": host("url"), "path": path("url")})
    fitted = placed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    judged = fitted.withColumns({"verdict": F.col("rule.verdict"), "rule": F.col("rule.rule")})
    blocked = store(blocked_hosts(judged)).withColumn("verdict_of_host", F.lit("block"))
    return judged.join(blocked, "host", "left").withColumn(
        "verdict", F.coalesce("verdict", "verdict_of_host", F.lit("allow"))
    ).drop("verdict_of_host")
