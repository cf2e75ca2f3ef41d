"""URL filters: prefix rules, and trust spread over the host graph for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, functions as F

from accesslens.llm.common import spread_join, staged

# The host of every absolute link of a page (scheme optional, as in //host/path).
LINK_HOST = r"""[hH][rR][eE][fF]\s*=\s*["']?(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#"'\s<>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both null if none fits.

    A rule is (verdict, ``host/path-prefix``); it holds for the host and all of
    its subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, prefix in sorted(rules, key=lambda r: len(r[1])):  # the last, longest one is asked first
        domain, _, rest = prefix.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, prefix).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts, from columns ``host`` and ``html``.

    A page links its host to the hosts of its absolute links. Each host is also
    linked with its parent domain, both ways: who runs a domain runs its
    subdomains. Rows are ``source, target``.
    """
    linked = F.array_distinct(F.transform(
        F.expr("regexp_extract_all(html, '{}', 1)".format(LINK_HOST.replace("\\", "\\\\").replace("'", "\\'"))),
        lambda h: F.translate(h, UPPER, LOWER)))
    links = pages.select(F.col("host").alias("source"), F.explode(linked).alias("target")).distinct()
    hosts = links.select(F.explode(F.array("source", "target")).alias("host")).union(pages.select("host")).distinct()
    up = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("target"))
    down = up.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return (links.union(up).union(down)
            .where("source <> '' and target <> '' and source <> target").distinct())


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.6, precision: float = 1e-3) -> DataFrame:
    """Personalised PageRank of trust along the links and of distrust against them.

    ``seeds`` has ``kind`` (``trust`` or ``distrust``), ``host`` and ``weight``.
    A trusted host passes trust on to the hosts it links to; a host that links
    to distrusted ones gains distrust. Returns ``kind, host, score``. Scores count
    in shares of all seeds' weight, so trust and distrust compare: a trusted
    page weighs as much as a distrusted one. Rounds go on until every host
    within reach has a score and all further changes together are below
    ``precision``. Every fourth round's scores are stored, so a lost executor
    costs four rounds at most.
    """
    both = edges.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next")).union(
        edges.select(F.lit("distrust"), "target", "source"))
    fans = both.groupBy("kind", "host").agg(F.count("*").alias("fan"))
    steps = staged(both.join(fans, ["kind", "host"]).select("kind", "host", "next", (damping / F.col("fan")).alias("share")),
                   "host-links")
    seeds = staged(seeds, "host-seeds")
    total = seeds.agg(F.sum("weight")).first()[0]
    start = seeds.select("kind", "host", (F.col("weight") / F.lit(total)).alias("score"))
    scores, reached = start, -1
    for i in count(1):
        moved = scores.join(steps, ["kind", "host"]).select("kind", F.col("next").alias("host"), F.expr("score * share as score"))
        again = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"))
        scores = moved.union(again).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if i % 4 == 0:
            scores, before = staged(scores, "host-scores"), reached
            reached = scores.count()
            if reached == before and damping**i <= precision:
                return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], tolerance: float = 1.0) -> DataFrame:
    """Every page's host, path, fitting rule and verdict.

    Takes ``page_id, url, html``. Where a rule fits, it decides. Other pages are
    judged by their host: hosts of allowed pages are the seeds of trust, hosts of
    blocked pages those of distrust, each weighted by its pages, and a host is
    blocked when its distrust exceeds ``tolerance`` times its trust. Hosts that
    neither reaches are allowed. A url that is null or has no ``://`` has an
    empty host and path and is blocked, since nothing vouches for it. Returns
    ``page_id, host, path, rule, verdict, trust, distrust``, a row for each page.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, said = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.select("*", rule.alias("rule"), said.alias("said"))
    seeds = (judged.where("said is not null and host <> ''")
             .groupBy(F.when(F.col("said") == "allow", "trust").otherwise("distrust").alias("kind"), "host")
             .agg(F.count("*").cast("double").alias("weight")))
    scores = spread_trust(host_edges(pages.select(host.alias("host"), "html")), seeds)
    hosts = scores.groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("score"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("score"))).alias("distrust"))
    hosts = judged.groupBy("host").agg(F.count("*").alias("rows")).join(hosts, "host", "left")
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    method = F.when((F.col("host") == "") | (distrust > trust * tolerance), "block").otherwise("allow")
    return spread_join(judged, hosts, "host", "rows").select(
        "page_id", "host", "path", "rule", F.coalesce("said", method).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
