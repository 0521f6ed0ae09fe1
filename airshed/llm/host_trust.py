"""Judging pages by rules and by what their hosts link to, with built-in functions only.

Rules name hosts and paths that are allowed or blocked.  Pages that a rule
covers make their hosts seeds.  Trust starts at hosts with allowed pages and
follows links (personalised PageRank); distrust starts at hosts with blocked
pages and runs against the links, to the hosts that point at them.  A page that
no rule covers is blocked if its host has more distrust than trust.  Blocked
pages count only where they are more than half of their host's pages: a rule
for one section says nothing about the rest of a host, or about who links there.

A url without ``://`` (or null) has an empty host, takes no part in the graph
and is allowed.  Hosts that no seed reaches are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airshed.session import checkpointed

#: Part of its trust or distrust that a host passes on.
DAMPING = 0.85

#: Distrust starts at hosts of whose pages more than this share is blocked.
BLOCKED_SHARE = 0.5

#: Propagation ends when no host's share changes by more than this, in seed pages.
TOLERANCE = 1e-3

LINK_HOST = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Covers a host and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_part(url: Column, part: int) -> Column:
    """Host (1, A-Z as lower case) or path (2) of a url; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", part)
    return F.translate(found, UPPER, LOWER) if part == 1 else found


def deciding_rule(rules: list[Rule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(*(F.when(rule.fits(host, path), F.lit(value(rule))) for rule in ordered))


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: pages of one host that link to another."""
    hosts = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINK_HOST), F.lit(1)),
                                         lambda host: F.translate(host, UPPER, LOWER)))
    return (pages.select(F.col("host").alias("source"), F.explode(hosts).alias("target"))
            .where("source <> '' AND source <> target")
            .groupBy("source", "target").agg(F.count("*").alias("weight")))


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` from ``seeds`` (host, allowed, blocked pages)."""
    links = checkpointed(links)
    sent = links.groupBy("source").agg(F.sum("weight").alias("all"))
    got = links.groupBy("target").agg(F.sum("weight").alias("all"))
    moves = checkpointed(
        links.join(sent, "source").select(
            F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"),
            (F.col("weight") / F.col("all")).alias("part"))
        .union(links.join(got, "target").select(
            F.lit("distrust"), F.col("target"), F.col("source"), F.col("weight") / F.col("all"))))
    start = checkpointed(
        seeds.select("host", F.expr("stack(2, 'trust', allowed, 'distrust', blocked) AS (kind, pages)"))
        .where("pages > 0").select("kind", "host", (F.col("pages") * (1 - DAMPING)).alias("mass")))
    now, change = start, None
    while change is None or change > TOLERANCE:
        before = now
        for _ in range(5):
            passed = now.join(moves, ["kind", "host"]).select(
                "kind", F.col("to").alias("host"), (F.col("mass") * F.col("part") * DAMPING).alias("mass"))
            now = start.union(passed).groupBy("kind", "host").agg(F.sum("mass").alias("mass"))
        now = checkpointed(now)
        moved = now.union(before.select("kind", "host", -F.col("mass"))).groupBy("kind", "host").agg(
            F.abs(F.sum("mass")).alias("mass"))
        change = moved.agg(F.max("mass")).first()[0] or 0.0
    mass = {kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
            for kind in ("trust", "distrust")}
    return now.groupBy("host").agg(mass["trust"], mass["distrust"])


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    ``rule`` is the longest rule that covers the page, or null.
    """
    pages = pages.select("page_id", "html", url_part(F.col("url"), 1).alias("host"),
                         url_part(F.col("url"), 2).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = pages.select("page_id", "host", "path",
                          deciding_rule(rules, host, path, lambda rule: rule.name).alias("rule"),
                          deciding_rule(rules, host, path, lambda rule: rule.allow).alias("allow"))
    seeds = judged.where("host <> ''").groupBy("host").agg(
        F.count_if("allow").alias("allowed"), F.count_if(~F.col("allow")).alias("blocked"),
        F.count("*").alias("all"))
    seeds = seeds.withColumn("blocked", F.when(F.col("blocked") > BLOCKED_SHARE * F.col("all"), F.col("blocked"))
                             .otherwise(0))
    scores = propagate(host_links(pages), seeds)
    allow = F.coalesce("allow", F.coalesce("distrust", F.lit(0.0)) <= F.coalesce("trust", F.lit(0.0)))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.when(allow, "allow").otherwise("block").alias("verdict"),
        "trust", "distrust")
