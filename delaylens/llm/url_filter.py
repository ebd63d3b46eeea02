"""Judge URLs by given rules and, where none fits, by the path templates of their hosts.

The paths of each host form a tree. Numbers become wildcards, and so do branches that are blocked about as often as their
siblings. What a branch is expected to be comes from its labelled pages and, as long as these are few, from its parent, or at
the top from pages of all hosts that start with the same segment. So a branch without labels has an expectation too, and
stays apart if that is unlike its siblings'. A template, a way from the root to a branch, is rejected if enough of its
pages are expected to be blocked. The pages that rules decide are the labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaylens.llm.storage import saved

# An expectation counts as much as this many labelled pages.
SMOOTHING = 10.0
# A branch is like its siblings if it differs from them by less than this many standard errors.
ALIKE = 2.0


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host with its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``name`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_segments(path: Column) -> Column:
    """The segments of a path, with runs of digits as ``{n}``."""
    return F.split(F.regexp_replace(F.regexp_replace(path, "^/", ""), "[0-9]+", "{n}"), "/")


def template_purity(pages: DataFrame) -> DataFrame:
    """The smoothed share of blocked pages for every ``host`` and ``segments`` of ``pages``.

    ``pages`` also has ``verdict``, null for pages without a label. Returns ``host``, ``segments``, ``template``
    and ``purity``.
    """
    blocked = (F.col("verdict") == "block").cast("long")
    shapes = saved(
        pages.groupBy("host", "segments").agg(
            F.count("verdict").alias("labelled"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked")
        ),
        "url_filter",
    )
    smooth = lambda blocked, labelled, towards: (F.col(blocked) + SMOOTHING * F.col(towards)) / (F.col(labelled) + SMOOTHING)
    total = shapes.agg(((F.sum("blocked") + 1) / (F.sum("labelled") + 2)).alias("overall"))
    starts = shapes.groupBy(F.col("segments")[0].alias("start")).agg(F.sum("blocked").alias("b"), F.sum("labelled").alias("n"))
    starts = starts.crossJoin(total).select("start", smooth("b", "n", "overall").alias("purity"))
    tree = shapes.join(starts, F.col("segments")[0] == F.col("start")).drop("start").withColumn("template", F.lit(""))
    siblings, depth, parts = ["host", "template"], 0, []
    sums = lambda prefix: (F.sum(c).alias(prefix + c) for c in ("labelled", "blocked"))
    while not depth or not tree.isEmpty():
        # Sums by branch, then by sibling group, are joined back to the branches: no host's branches meet in one task.
        segment = F.coalesce(F.get("segments", F.lit(depth)), F.lit(""))
        branches = tree.groupBy(*siblings, segment.alias("segment")).agg(*sums(""), F.avg("purity").alias("purity"))
        branches = saved(branches.withColumn("expected", smooth("blocked", "labelled", "purity")), "url_filter")
        groups = branches.groupBy(*siblings).agg(*sums("all_"), F.avg("purity").alias("all_purity"))
        groups = groups.select(*siblings, smooth("all_blocked", "all_labelled", "all_purity").alias("usual"))
        error = F.sqrt(F.col("usual") * (1 - F.col("usual")) / (F.col("labelled") + SMOOTHING))
        alike = F.abs(F.col("expected") - F.col("usual")) <= ALIKE * error
        named = saved(branches.join(groups, siblings).withColumn("branch", F.when(alike, "*").otherwise(F.col("segment"))), "url_filter")
        merged = named.groupBy(*siblings, "branch").agg(*sums("merged_"), F.avg("purity").alias("merged_purity"))
        named = named.join(merged, [*siblings, "branch"]).select(
            *siblings,
            "segment",
            "branch",
            smooth("merged_blocked", "merged_labelled", "merged_purity").alias("branch_purity"),
            ((F.col("merged_blocked") > 0) & (F.col("merged_blocked") < F.col("merged_labelled"))).alias("mixed"),
        )
        depth += 1
        tree = saved(
            tree.withColumn("segment", segment)
            .join(named, [*siblings, "segment"])
            .withColumn("template", F.concat("template", F.lit("/"), "branch"))
            .withColumn("purity", F.col("branch_purity"))
            # Only what follows in a branch with both kinds of labels can tell its pages apart.
            .withColumn("goes_on", F.col("mixed") & (F.size("segments") > depth))
            .drop("segment", "branch", "branch_purity", "mixed"),
            "url_filter",
        )
        parts.append(tree.where("not goes_on").select("host", "segments", "template", "purity"))
        tree = tree.where("goes_on").drop("goes_on")
    return reduce(DataFrame.unionByName, parts)


def judge_urls(pages: DataFrame, rules: list[UrlRule], purest: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` (allow or block) to ``pages`` (``url``).

    The longest fitting rule decides; its name is ``rule``. Without one, a page is blocked if the ``purity`` of its
    template reaches ``purest``. A null URL and one without ``://`` has an empty host and path, and is judged like
    the other pages of that host. Columns of ``pages`` with these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "template", "purity", "verdict")
    found = matching_rule(F.col("host"), F.col("path"), rules)
    placed = pages.withColumn("host", url_host("url")).withColumn("path", url_path("url"))
    judged = placed.withColumn("rule", found["name"]).withColumn("verdict", found["verdict"])
    segments = path_segments(F.col("path"))
    purity = saved(template_purity(judged.select("host", segments.alias("segments"), "verdict")), "url_filter")
    by_method = F.when(F.col("purity") >= purest, "block").otherwise("allow")
    keys = purity.select(F.col("host").alias("of_host"), F.col("segments").alias("of_segments"), "template", "purity")
    return (
        judged.join(keys, (F.col("host") == F.col("of_host")) & (segments == F.col("of_segments")), "left")
        .withColumn("verdict", F.coalesce("verdict", by_method))
        .select(*(F.col(f"`{c}`") for c in pages.columns), "host", "path", "rule", "template", "purity", "verdict")
    )
