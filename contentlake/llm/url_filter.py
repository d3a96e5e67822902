"""URL verdicts from explicit rules and a learned tree of path templates.

Rules decide the URLs they fit, and label them. All paths of a host form a tree of segments.
Segments that vary from page to page become wildcards, and sibling branches whose labels
don't differ significantly are merged. Each template then gets the smoothed share of blocked
pages among its labelled ones, falling back on its parent, and those above a threshold are
rejected. Everything is plain DataFrame work on counts per template.

The first segments of a path are levels of their own; deeper ones are taken two, four, eight
and more at a time, so endless paths of a crawler trap add few steps.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentlake.llm.storage import Workspace

WILDCARD = "*"
SINGLE_LEVELS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains, and a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, with A-Z in lower case; else ''."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else ''."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[UrlRule], value: str) -> Column:
    """Text or verdict of the longest rule that fits ``host`` and ``path``; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host), r.text)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))) & F.startswith("path", F.lit(rule.path))
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def tree_levels(depth: int) -> list[tuple[int, int]]:
    """First segment and number of segments of each level, for paths of up to ``depth`` segments."""
    levels, start, width = [], 0, 1
    while start < depth:
        levels.append((start, width))
        start += width
        if start >= SINGLE_LEVELS:
            width *= 2
    return levels


def templates(shapes: DataFrame, work: Workspace, levels: list[tuple[int, int]], most_branches: int, pages_per_branch: float, significance: float) -> DataFrame:
    """Replace segments by wildcards, level by level from the root to the deepest path.

    ``shapes`` has a row per ``host`` and ``segments`` with counts ``n``, ``blocked`` and
    ``labelled``; the result adds ``template``, an array with an entry for each level.
    """
    counts = [F.sum(c).alias(c) for c in ("n", "blocked", "labelled")]
    shapes, finished = shapes.withColumn("template", F.array().cast("array<string>")), []
    for level, (start, width) in enumerate(levels):
        segment = F.array_join(F.slice("segments", start + 1, width), "/")
        rows = shapes.withColumn("segment", segment)
        branch = rows.groupBy("host", "template", "segment").agg(*counts)
        parent = branch.groupBy("host", "template").agg(F.count("*").alias("branches"), F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled"))
        share = F.coalesce(F.try_divide("all_blocked", "all_labelled"), F.lit(0.0))
        deviation = F.abs(F.col("blocked") - F.col("labelled") * share) / F.sqrt(F.greatest(F.col("labelled") * share * (1 - share), F.lit(0.25)))
        varies = (F.col("branches") > most_branches) & (F.col("all_n") < pages_per_branch * F.col("branches"))
        alike = (F.col("all_labelled") > 0) & (F.col("labelled") > 0) & (deviation < significance)
        kept = F.when((F.col("segment") != "") & (varies | alike), F.lit(WILDCARD)).otherwise(F.col("segment"))
        decided = branch.join(parent, ["host", "template"]).select("host", "template", "segment", kept.alias("kept"))
        rows = rows.join(decided, ["host", "template", "segment"]).withColumn("template", F.when(F.col("kept") == "", F.col("template")).otherwise(F.array_append("template", F.col("kept"))))
        rows = work.save(rows.drop("segment", "kept"), f"templates-{level}")
        finished.append(rows.where(F.size("segments") <= start))
        shapes = rows.where(F.size("segments") > start)
    return reduce(DataFrame.unionByName, finished, shapes)


def purities(tree: DataFrame, work: Workspace, depth: int, overall: Column, smoothing: float) -> DataFrame:
    """Add ``purity``, smoothed towards the parent's at every level down to a template's end.

    A template that goes on below its end is last smoothed by its own pages alone.
    """
    rate, finished = overall, []
    for level in range(depth + 1):
        prefix, ends = F.slice("template", 1, level), F.size("template") == level
        own = [F.coalesce(F.sum(F.when(ends, F.col(c))), F.lit(0)).alias(f"own_{c[0]}") for c in ("blocked", "labelled")]
        nodes = tree.groupBy("host", prefix.alias("prefix")).agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("l"), F.max(~ends).alias("goes_on"), *own)
        below = (F.col("b") + smoothing * rate) / (F.col("l") + smoothing)
        alone = (F.col("own_b") + smoothing * below) / (F.col("own_l") + smoothing)
        joined = tree.withColumn("prefix", prefix).join(nodes, ["host", "prefix"])
        tree = joined.withColumn("purity", F.when(ends & F.col("goes_on"), alone).otherwise(below)).drop("prefix", *nodes.columns[2:])
        tree, rate = work.save(tree, f"purity-{level}"), F.col("purity")
        finished.append(tree.where(ends))
        tree = tree.where(~ends)
    return reduce(DataFrame.unionByName, finished)


def judge_urls(pages: DataFrame, rules: list[UrlRule], most_branches: int = 50, pages_per_branch: float = 3.0, significance: float = 2.0, smoothing: float = 4.0, reject_at: float = 0.6) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` of every page.

    ``rule`` is the longest fitting one; its verdict stands. Other pages are blocked if
    their template's smoothed share of blocked pages is at least ``reject_at``. Digits in a
    segment always vary. Segments of one parent are taken to vary if there are over
    ``most_branches`` of them with fewer than ``pages_per_branch`` pages each on average. From the
    ninth segment on, a wildcard may stand for several segments. A null URL, or one without ``://``, has an
    empty host and path and is judged by the overall share. One row per input row.
    """
    work = Workspace(pages.sparkSession)
    segments = F.filter(F.split(F.regexp_replace("path", "[0-9]+", WILDCARD), "/"), lambda s: s != "")
    judged = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = judged.withColumns({"rule": longest_rule(rules, "text"), "decided": longest_rule(rules, "verdict"), "segments": segments})
    blocked = F.sum((F.col("decided") == "block").cast("long"))
    shapes = work.save(judged.groupBy("host", "segments").agg(F.count("*").alias("n"), F.coalesce(blocked, F.lit(0)).alias("blocked"), F.count("decided").alias("labelled")), "shapes")
    overall = shapes.agg(F.sum("blocked"), F.sum("labelled"), F.max(F.size("segments"))).first()
    levels = tree_levels(overall[2] or 0)
    tree = templates(shapes, work, levels, most_branches, pages_per_branch, significance)
    tree = purities(tree, work, len(levels), F.lit((overall[0] or 0) / (overall[1] or 1)), smoothing)
    found = tree.select("host", "segments", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")
    learned = F.when(F.col("purity") >= reject_at, "block").otherwise("allow")
    return judged.join(found, ["host", "segments"]).select("page_id", "host", "path", "rule", F.coalesce("decided", learned).alias("verdict"), "template", "purity")
