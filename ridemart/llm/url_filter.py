"""Which urls to keep: rules for hosts and paths, and the company a host keeps for all others.

Trust spreads along links from hosts that the rules allow (a good site links to good sites), distrust spreads
against them from hosts that the rules block (who links to a bad site is suspect).  Both are personalised
PageRanks over the graph of hosts, computed together, a join and a grouped sum per round.  A host is blocked
if its distrust outweighs its trust by a threshold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemart.llm.session import ensure_checkpoint_dir

LINK = r"""<[aA]\s[^>]*?href\s*=\s*["']?([A-Za-z][A-Za-z0-9+.-]*://[^"'\s>]+)"""
DAMPING = 0.7
TOLERANCE = 0.005
BLOCK_ABOVE = 2 / 3
ROUNDS_PER_CHECKPOINT = 4
# The share of distrust in what reaches a host has settled once it moves by less than this.
SETTLED = 0.001

Rule = tuple[str, str, str]
"""Host, path and verdict, like ("example.net", "/en/", "allow")."""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty
    for a url that is null or has no ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, null if none does.  A rule fits its host and the host's
    subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """(src, dst): the hosts of each page (url, html) and of the absolute links on it, others' only."""
    links = pages.select(host_of(F.col("url")).alias("src"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("to"))
    return links.select("src", host_of(F.col("to")).alias("dst")).where("src != dst AND src != '' AND dst != ''")


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Trust and distrust of every host they reach, as (host, trust, distrust).

    ``links`` holds (src, dst), one row per link; ``seeds`` holds (host, trust, distrust), weights that are
    scaled to add up to 1.  After n rounds at most ``damping`` to the power n of all trust is still under way,
    so there are at least as many rounds as ``tolerance`` needs.  Rounds go on until no new host is reached and the share
    of distrust has settled everywhere, so hosts many links away from all seeds are judged as well.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.groupBy("src", "dst").agg(F.count("*").alias("n")).checkpoint(eager=True)

    def shares(kind: str, start: str, end: str) -> DataFrame:
        out = edges.groupBy(F.col(start).alias("__start")).agg(F.sum("n").alias("__all"))
        rows = edges.join(out, F.col(start) == F.col("__start"))
        return rows.select(F.lit(kind).alias("kind"), F.col(start).alias("from"), F.col(end).alias("to"), (F.col("n") / F.col("__all")).alias("share"))

    ways = shares("trust", "src", "dst").union(shares("distrust", "dst", "src")).checkpoint(eager=True)
    total = seeds.agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).first()
    parts = [seeds.select(F.lit(k).alias("kind"), "host", (F.col(k) / float(total[k] or 1)).alias("x")).where("x > 0") for k in ("trust", "distrust")]
    seeds = parts[0].union(parts[1]).groupBy("kind", "host").agg(F.sum("x").alias("x")).checkpoint(eager=True)
    source = seeds.withColumn("x", F.col("x") * (1 - damping))
    ranks = source
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("x")).otherwise(0.0)).alias(kind)
    by_host = lambda ranks: ranks.groupBy("host").agg(of("trust"), of("distrust"))
    share = lambda ranks, name: by_host(ranks).select("host", (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias(name))
    turns, least_turns = 0, math.ceil(math.log(tolerance) / math.log(damping))
    while True:
        before = ranks
        for _ in range(ROUNDS_PER_CHECKPOINT):
            moved = ranks.withColumnRenamed("host", "from").join(ways, ["kind", "from"])
            moved = moved.select("kind", F.col("to").alias("host"), (F.col("x") * F.col("share") * damping).alias("x"))
            ranks = source.union(moved).groupBy("kind", "host").agg(F.sum("x").alias("x"))
        ranks, turns = ranks.checkpoint(eager=True), turns + ROUNDS_PER_CHECKPOINT
        if turns >= least_turns:
            both = share(ranks, "new").join(share(before, "old"), "host", "left")
            moving = both.where(F.col("old").isNull() | (F.abs(F.col("new") - F.col("old")) > SETTLED))
            if moving.isEmpty():
                return by_host(ranks)


def judge(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], block_above: float = BLOCK_ABOVE) -> DataFrame:
    """A verdict for the url of every page (page_id, url), given the ``links`` (src, dst) between hosts.

    Returns (page_id, host, path, rule, verdict, distrust), a row per input row.  Where a rule fits, the
    longest one decides.  The pages it decides on make their hosts seeds, each in proportion to its pages. All
    other hosts are blocked if more than ``block_above`` of what reaches them is distrust; a host that
    nothing reaches is allowed.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.col("url")
    rows = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    rows = rows.withColumn("__rule", longest_rule(F.col("host"), F.col("path"), rules)).checkpoint(eager=True)
    many = lambda verdict: F.count_if(F.col("__rule.verdict") == verdict)
    seeds = rows.where("__rule IS NOT NULL").groupBy("host").agg(many("allow").alias("trust"), many("block").alias("distrust"))
    known = spread(links, seeds).select(F.col("host").alias("__host"), (F.col("distrust") / (F.col("trust") + F.col("distrust"))).alias("distrust"))
    judged = rows.join(known, F.col("host") == F.col("__host"), "left")
    own = F.when(F.col("distrust") > block_above, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", own).alias("verdict"), "distrust")
