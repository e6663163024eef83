"""Judge URLs by rules and, where no rule fits, by the labelled purity of their path template.

Paths are read as a tree per host.  A segment that few of its siblings' pages
share is a variable (an article number, a title) and becomes ``*``; the others
keep their text.  Branches under one parent whose share of bad pages does not
differ from the parent's by more than chance are merged.  A template is rejected
if the smoothed share of bad pages among its labelled ones is high.  Where it has few
labels or none, the pages around it and like templates of other hosts decide.

Everything is built from DataFrame expressions, and each step of the tree groups
and joins on (host, template, segment), so a host with a third of all pages is
spread over its segments.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage


class Rule(NamedTuple):
    """``prefix`` is a host, a slash and the beginning of a path; the rule holds for subdomains too."""

    prefix: str
    verdict: str


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``struct(length, rule, verdict)``; null if none does.

    Meant for lists of up to some hundred rules: each one is an expression.
    """
    fits = []
    for rule in rules:
        host, slash, rest = rule.prefix.partition("/")
        here = (F.col("host") == host) | F.col("host").endswith("." + host)
        found = F.struct(F.lit(len(rule.prefix)).alias("length"), F.lit(rule.prefix).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits.append(F.when(here & F.col("path").startswith(slash + rest), found))
    return F.array_max(F.array(*fits))


def templates(paths: DataFrame, least_rows: int = 5, least_share: float = 0.05) -> DataFrame:
    """``paths`` (``host``, ``path``, ``n`` pages, more columns) with ``parent`` and ``template`` of all its segments.

    A segment keeps its text if it holds at least ``least_rows`` pages and
    ``least_share`` of its parent's; otherwise it is a wildcard.  ``parent`` is the
    template without its last segment.  The tree is built level by level, down to where fewer than
    ``least_rows`` pages are left together: all segments below are wildcards.
    """
    tree = paths.withColumn("_rest", F.slice(F.split("path", "/"), 2, 1 << 30)).withColumn("parent", F.lit("")).withColumn("template", F.lit(""))
    tree = cut_lineage(tree)
    done = [tree.where(F.size("_rest") == 0)]
    while not (tree := tree.where(F.size("_rest") > 0)).isEmpty():
        tree = tree.withColumn("_segment", F.get("_rest", F.lit(0)))
        own = tree.groupBy("host", "template", "_segment").agg(F.sum("n").alias("_own"))
        nodes = own.groupBy("host", "template").agg(F.sum("_own").alias("_all"))
        kept = (F.col("_own") >= least_rows) & (F.col("_own") >= least_share * F.col("_all"))
        decided = own.join(nodes, ["host", "template"]).select("host", "template", "_segment", kept.alias("_kept"), (F.col("_all") < least_rows).alias("_few"))
        left = F.size("_rest")
        here = F.concat("template", F.lit("/"), F.when(F.col("_kept"), F.col("_segment")).otherwise("*"))
        # Each level reads the one before it several times, so it is written down.
        tree = cut_lineage(
            tree.join(decided, ["host", "template", "_segment"]).select(
                *paths.columns,
                F.when(F.col("_few"), F.slice("_rest", 1, 0)).otherwise(F.slice("_rest", 2, 1 << 30)).alias("_rest"),
                F.when(F.col("_few"), F.concat("template", F.repeat(F.lit("/*"), left - 1))).otherwise(F.col("template")).alias("parent"),
                F.when(F.col("_few"), F.concat("template", F.repeat(F.lit("/*"), left))).otherwise(here).alias("template"),
            )
        )
        done.append(tree.where(F.size("_rest") == 0))
    return reduce(DataFrame.unionByName, done).drop("_rest")


def template_purity(tree: DataFrame, weight: float = 5.0) -> DataFrame:
    """``host``, ``template`` and ``bad_share``, the smoothed share of bad pages among the labelled ones.

    ``tree`` has ``host, parent, template`` and the numbers ``labelled`` and
    ``bad``.  A branch with a share like that of all its siblings together (within
    two standard errors) is merged with them and takes their share.

    A share is drawn towards a more general one, which counts as ``weight`` labelled pages: from the
    template to the same one in its domain (the last two parts of the host), in all hosts, to its
    siblings, its host and the whole table.  So the labels closest to a template decide.  Without any label all shares are 0.
    """
    own = tree.groupBy("host", "parent", "template").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("bad"))
    own = cut_lineage(own.withColumn("domain", F.substring_index("host", ".", -2)))
    total = own.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("n")), F.lit(0.0))).scalar()
    found, share = own, total
    for i, keys in enumerate((["host"], ["host", "parent"], ["template"], ["domain", "template"])):
        found = found.join(own.groupBy(*keys).agg(F.sum("n").alias(f"n{i}"), F.sum("bad").alias(f"bad{i}")), keys)
        share = (F.col(f"bad{i}") + weight * share) / (F.col(f"n{i}") + weight)
    # n1 and bad1 count the siblings of a branch, itself included.
    together = F.try_divide("bad1", "n1")
    error = F.sqrt(F.try_divide(F.lit(1), F.col("n")) * together * (1 - together))
    alike = F.coalesce(F.abs(F.try_divide("bad", "n") - together) <= 2 * error, F.lit(False))
    bad, n = F.when(alike, F.col("bad1")).otherwise(F.col("bad")), F.when(alike, F.col("n1")).otherwise(F.col("n"))
    return found.select("host", "template", ((bad + weight * share) / (n + weight)).alias("bad_share"))


def judge(pages: DataFrame, rules: list[Rule], reject_from: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and, where no rule fits, ``template`` and ``bad_share``.

    The longest fitting rule decides.  The pages that rules decide are also the
    labelled examples (blocked: bad) for all others, which are blocked if their
    template's smoothed share of bad pages is at least ``reject_from``.  A null URL
    or one without ``://`` has an empty host and path and is judged like any other.
    """
    parsed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).withColumn("_found", longest_rule(rules))
    blocked = F.coalesce(F.col("_found.verdict") == "block", F.lit(False)).cast("long")
    # Pages with the same path count as one row from here on.
    paths = parsed.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("_found").alias("labelled"), F.sum(blocked).alias("bad")
    )
    tree = templates(paths)
    judged = tree.join(template_purity(tree), ["host", "template"]).where("labelled = 0").select("host", "path", "template", "bad_share")
    by_template = F.when(F.col("bad_share") >= reject_from, "block").otherwise("allow")
    return parsed.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", by_template).alias("verdict"), "template", "bad_share"
    )
