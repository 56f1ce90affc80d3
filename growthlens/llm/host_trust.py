"""URL filtering by site rules and, where no rule speaks, by links.

Trust spreads from hosts with allowed pages to the hosts they link to.
Distrust spreads backwards, from hosts with blocked pages to the hosts that
link to them. A host is blocked when more distrust than trust reaches it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.storage import saved

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


class SiteRule(NamedTuple):
    """``verdict`` for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[SiteRule]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, as a struct of
    ``name`` and ``verdict``; null if none does. Meant for up to some hundred rules."""
    found = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith(
            "path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts as ``source``, ``target`` and ``weight``,
    the share of the source's outgoing links."""
    linked = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))))
    counts = saved(pages.where("host != '' and html is not null")
                   .select(F.col("host").alias("source"), linked.alias("target"))
                   .withColumn("target", F.translate("target", _UPPER, _LOWER))
                   .where("source != target").groupBy("source", "target").agg(F.count("*").alias("n")), "host-links")
    totals = counts.groupBy("source").agg(F.sum("n").alias("total"))
    return counts.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3,
              most_passes: int = 50) -> DataFrame:
    """Personalised PageRank of hosts from ``seeds`` (``host``, ``mass``).

    In each pass a host hands ``damping`` of its rank on along ``links``;
    hosts without links hand it back to the seeds. Ends when all ranks
    together change by less than ``tolerance`` of the seeds' mass, or after
    ``most_passes``, when at most ``damping ** most_passes`` of it can still
    move. Returns ``host`` and ``rank``.
    """
    total = seeds.agg(F.sum("mass")).first()[0]
    ranks = seeds.select("host", F.col("mass").alias("rank"))
    if not total or links.isEmpty():
        return ranks
    for _ in range(most_passes):
        moved = saved(links.join(ranks, links.source == ranks.host)
                      .groupBy(F.col("target").alias("host"))
                      .agg(F.sum(F.col("rank") * F.col("weight")).alias("gained")), "moved-rank")
        returned = total - (moved.agg(F.sum("gained")).first()[0] or 0.0)
        share = (1 - damping) + damping * returned / total
        after = saved(moved.select("host", (F.col("gained") * damping).alias("rank"))
                      .unionByName(seeds.select("host", (F.col("mass") * share).alias("rank")))
                      .groupBy("host").agg(F.sum("rank").alias("rank")), "host-ranks")
        change = (after.join(ranks.withColumnRenamed("rank", "before"), "host", "full")
                  .agg(F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("before", F.lit(0.0))))).first()[0])
        ranks = after
        if change < tolerance * total:
            break
    return ranks


def judge_urls(pages: DataFrame, rules: list[SiteRule], distrust_share: float = 0.5) -> DataFrame:
    """A verdict for every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (null where none fits)
    and ``verdict``: the rule's, else ``block`` for hosts of whose trust and
    distrust together more than ``distrust_share`` is distrust, else
    ``allow``. A null url or one without ``://`` has an empty host and path
    and is allowed. Seeds weigh as much as they have pages under a rule.
    """
    judged = (pages.select("page_id", "html", url_host("url").alias("host"), url_path("url").alias("path"))
              .withColumn("rule", matching_rule(rules)))
    seeds = saved(judged.where("rule is not null and host != ''")
                  .groupBy("host", "rule.verdict").agg(F.count("*").cast("double").alias("mass")), "seeds")
    links = saved(host_links(judged), "weighted-links")
    incoming = links.groupBy("target").agg(F.sum("weight").alias("total"))
    reversed_links = saved(links.join(incoming, "target").select(
        F.col("target").alias("source"), F.col("source").alias("target"),
        (F.col("weight") / F.col("total")).alias("weight")), "reversed-links")
    trust = propagate(links, seeds.where("verdict = 'allow'"))
    distrust = propagate(reversed_links, seeds.where("verdict = 'block'"))
    blocked = saved(
        distrust.withColumnRenamed("rank", "bad").join(trust, "host", "left")
        .where(F.col("bad") > distrust_share * (F.col("bad") + F.coalesce("rank", F.lit(0.0))))
        .select("host", F.lit("block").alias("by_links")), "blocked-hosts")
    return (judged.drop("html").join(blocked, "host", "left")
            .select("page_id", "host", "path", F.col("rule.name").alias("rule"),
                    F.coalesce("rule.verdict", "by_links", F.lit("allow")).alias("verdict")))
