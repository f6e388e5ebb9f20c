"""Allow or block page addresses by rules, and by trust that spreads over links between hosts.

Hosts with allowed pages are trusted seeds, hosts with blocked pages are distrusted ones.  Trust
follows links (a trusted site links to good ones); distrust goes against them (a site that links to
bad ones is suspect).  Both are personalised PageRanks; a host is allowed while its trust is at
least its distrust, but for rounding.  Everything is DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.rows import read_table, stored

#: Share of a rank that moves on along links; ranks are final once a step changes them by less than TOLERANCE in all.
DAMPING, TOLERANCE = 0.85, 1e-6
#: Steps between two looks at the change.
_STEPS = 8
#: Longest host name that the domain name system allows.
_HOST_LENGTH = 253
_LINK = r"""(?i)(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """Allow or block addresses whose host is this one or below it, and whose path starts so."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty if it is null or has no ://."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return _ascii_lower(F.coalesce(F.regexp_extract(url, parts, 1), F.lit(""))), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def _links(pages: DataFrame) -> DataFrame:
    """Distinct links between different hosts: those in pages, and between each domain and the one above it.

    Domains of one label are not linked.  Nor are names that are too long for a host.
    """
    linked = pages.where("host <> ''").select(F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("target"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    sites = pages.where(f"host like '%.%.%' and length(host) <= {_HOST_LENGTH}").select("host").distinct().select(domains.alias("domains"))
    steps = F.arrays_zip(F.slice("domains", 1, F.size("domains") - 1).alias("source"), F.slice("domains", 2, F.size("domains")).alias("target"))
    tree = sites.select(F.inline(steps)).distinct()
    both = tree.union(tree.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return linked.select("source", _ascii_lower(F.col("target")).alias("target")).union(both).where("source <> target").distinct()


def host_trust(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) from seeds (host, kind, seed) over links (source, target).

    kind is 'allow' or 'block'; the seeds of a kind add up to 1.  Each step moves ranks on by one link;
    change is what it adds to a rank, and shrinks by DAMPING at least.  Hosts that neither reaches are left out.
    """
    ways = links.select(F.lit("allow").alias("kind"), "source", "target").union(links.select(F.lit("block"), F.col("target"), F.col("source")))
    degree = ways.groupBy("kind", "source").agg(F.count("*").alias("degree"))
    ways = stored(ways.join(degree, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (DAMPING / F.col("degree")).alias("share")), "host-links")
    start = seeds.select("host", "kind", (F.col("seed") * (1 - DAMPING)).alias("rank"), F.lit(0.0).alias("change"))
    ranks, change = start.withColumn("change", F.col("rank")), 1.0
    while change >= TOLERANCE:
        for _ in range(_STEPS):
            moved = ranks.join(ways, ["host", "kind"]).select(F.col("target").alias("host"), "kind", *((F.col(c) * F.col("share")).alias(c) for c in ("rank", "change")))
            ranks = start.union(moved).groupBy("host", "kind").agg(F.sum("rank").alias("rank"), F.sum("change").alias("change"))
        ranks = stored(ranks, "host-ranks")
        change = ranks.agg(F.sum("change")).first()[0] or 0.0
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0))
    return ranks.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))


def judge_addresses(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of pages (page_id, url, html).

    The longest rule that fits decides; rule is its host and path.  Without one, rule is null and the
    host's trust decides; hosts that no seed reaches, and addresses without a host, are allowed.
    Null pages have no links.  Repeated rows are judged each.  Rules are configuration: they become
    part of the query, so a list may have hundreds of entries, not millions.
    """
    host, path = address_parts(F.col("url"))
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    pick = lambda value: F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), F.lit(value(r))) for r in ordered), F.lit(None).cast("string"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = placed.select("page_id", "host", "path", pick(lambda r: r.host + r.path).alias("rule"), pick(lambda r: r.verdict).alias("verdict"))
    counts = judged.where("verdict is not null").groupBy("host", F.col("verdict").alias("kind")).agg(F.count("*").alias("pages"))
    totals = counts.groupBy("kind").agg(F.sum("pages").alias("total"))
    seeds = stored(counts.join(F.broadcast(totals), "kind").select("host", "kind", (F.col("pages") / F.col("total")).alias("seed")), "host-seeds")
    trust = host_trust(seeds, _links(placed)).select("host", F.when(F.col("trust") >= F.col("distrust") * (1 - TOLERANCE), "allow").otherwise("block").alias("spread"))
    return judged.join(trust, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's address."""
    return judge_addresses(read_table(spark, folder, "pages"))
