"""Judges URLs by rules, and by templates of their paths learned per host."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.work import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (``host/path``) that covers the host or a parent domain and starts the path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def template_scores(
    pages: DataFrame, levels: int = 4, least_share: float = 0.02, least_count: int = 5, doubt: float = 0.05, prior: float = 0.75, weight: float = 4.0
) -> DataFrame:
    """Adds ``template`` and ``purity`` to pages with host, path and label (1 good, 0 bad, null unknown).

    A tree of path segments is grown per host, level by level; what lies
    below ``levels`` counts as one segment.  A segment stays as it is if
    ``least_count`` pages and a ``least_share`` of its siblings have it, and
    if the share of good pages below it differs from that of its siblings
    (``prior`` where they have no labels) by more than chance allows
    (Hoeffding's bound at ``doubt``).  All others are merged into the
    wildcard ``*``.  The purity of a template is its share of good labels,
    smoothed by ``weight`` pages of purity ``prior``, so a template without
    labels has purity ``prior``.
    """
    chance = math.sqrt(math.log(2 / doubt) / 2)
    counts = [F.count("*").alias("n"), F.count("label").alias("known"), F.coalesce(F.sum("label"), F.lit(0)).alias("good")]
    rows = pages.withColumns({"template": F.lit(""), "path parts": F.split(F.regexp_replace("path", "^/", ""), "/", levels)})
    for level in range(levels):
        rows = rows.withColumn("part", F.get("path parts", F.lit(level)))
        seen = rows.where("part is not null").groupBy("host", "template", "part").agg(*counts)
        total = seen.groupBy("host", "template").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n", "known", "good")])
        both = seen.where((F.col("n") >= least_count) & (F.col("known") > 0)).join(total, ["host", "template"])
        others = F.col("all_known") - F.col("known")
        rest = F.when(others > 0, (F.col("all_good") - F.col("good")) / others).otherwise(prior)
        room = chance * (1 / F.sqrt("known") + F.when(others > 0, 1 / F.sqrt(others)).otherwise(0))
        own = both.where((F.col("n") >= F.col("all_n") * least_share) & (F.abs(F.col("good") / F.col("known") - rest) > room))
        own = saved(own.select("host", "template", "part", F.lit(True).alias("stays")), "url-branches")
        step = F.when(F.col("stays"), F.concat(F.lit("/"), "part")).when(F.col("part").isNotNull(), "/*").otherwise("")
        rows = rows.join(own, ["host", "template", "part"], "left").withColumn("template", F.concat("template", step))
        rows = saved(rows.drop("stays", "part"), "url-templates")
    purity = (F.coalesce(F.sum("label"), F.lit(0)) + weight * prior) / (F.count("label") + weight)
    scores = saved(rows.groupBy("host", "template").agg(purity.alias("purity")), "url-purity")
    return rows.drop("path parts").join(scores, ["host", "template"])


def page_text(html: Column) -> Column:
    """The text of a page's article, or of the whole page if it has none, without scripts, styles and tags."""
    article = F.regexp_extract(html, r"(?is)<article\b[^>]*>(.*?)</article\s*>", 1)
    whole = F.when(article == "", html).otherwise(article)
    return F.regexp_replace(F.regexp_replace(whole, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), "<[^>]*>", " ")


def clear_label(score: Column, least: float = 0.1, most: float = 0.9) -> Column:
    """1 for a score of at least ``most``, 0 for one of at most ``least``, else null."""
    return F.when(score >= most, 1).when(score <= least, 0)


def judge_urls(
    pages: DataFrame, block: Sequence[str], allow: Sequence[str], page_id: str = "page_id", url: str = "url", label: str | None = None
) -> DataFrame:
    """A verdict for every URL: that of its longest rule, or else of its path template.

    ``label`` names a column that tells good pages (1) from bad ones (0), null
    where unknown; the templates learn from it, and one is blocked if its
    purity is below a half.  Without labels only rules block.  Returns
    page_id, host, path, rule (null if none fits), verdict (allow or block),
    template and purity, one row per row of ``pages``.  A null URL, or one
    without ``://``, has an empty host and path.
    """
    known = F.lit(None) if label is None else F.when(F.col(label).isin(0, 1), F.col(label))
    rows = pages.select(F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), known.cast("int").alias("label"))
    scored = template_scores(saved(rows, "urls")).withColumn("rule", matched_rule(F.col("host"), F.col("path"), [*block, *allow]))
    good = F.when(F.col("rule").isNull(), F.col("purity") >= 0.5).otherwise(F.col("rule").isin(*allow))
    return scored.select("page_id", "host", "path", "rule", F.when(good, "allow").otherwise("block").alias("verdict"), "template", "purity")
