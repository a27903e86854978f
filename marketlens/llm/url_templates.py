"""URL filter: explicit rules, and for other URLs the purity of their path template.

Per host, paths form a tree of segments.  Going down the tree, a segment stays literal if it holds
a fair share of what reaches its branch and becomes a wildcard otherwise.  Branches whose share of
blocked pages does not differ from their siblings' by more than chance are merged.  A template is
blocked if most of its labelled pages are; with few labels the host's and all pages' shares decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import stored

#: A literal segment has at least this many pages and this share of its branch.
MIN_PAGES, MIN_SHARE = 5, 0.05
#: Pages that the smoothing counts as if they were labelled.
PRIOR_PAGES = 10.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query and fragment; empty without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_for(rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (allow or block, host/path) that fits; a struct (rule, verdict).

    A rule fits its host and all subdomains, for paths that start with its own.
    """
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):  # the longest is asked first
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def path_templates(paths: DataFrame) -> DataFrame:
    """``paths`` (host, path, n, ...) with its template, an array of segments and wildcards.

    It goes down the tree until no branch has enough pages for a literal segment; what lies deeper is
    one wildcard.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    tree = stored(paths.withColumn("segments", segments).withColumn("template", F.array().cast("array<string>")), "path-tree")
    depth = 0
    while True:
        at = F.get("segments", F.lit(depth))
        branch = tree.where(at.isNotNull()).groupBy("host", "template", at.alias("segment")).agg(F.sum("n").alias("pages"))
        whole = branch.groupBy("host", "template").agg(F.sum("pages").alias("all_pages"))
        if (whole.agg(F.max("all_pages")).first()[0] or 0) < MIN_PAGES:
            break
        literal = (
            branch.join(whole, ["host", "template"])
            .where((F.col("pages") >= MIN_PAGES) & (F.col("pages") >= MIN_SHARE * F.col("all_pages")))
            .select("host", "template", "segment", F.lit(True).alias("literal"))
        )
        step = F.when(F.col("literal"), F.col("segment")).otherwise(F.lit("*"))
        tree = stored(
            tree.withColumn("segment", at).join(literal, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.array_append("template", step)))
            .select(*tree.columns), "path-tree",
        )
        depth += 1
    deeper = F.size("segments") > depth
    return tree.withColumn("template", F.when(deeper, F.array_append("template", F.lit("**"))).otherwise(F.col("template")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], block_at: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity) of every row of ``pages`` (page_id, url).

    rule is the explicit rule that fits, else NULL.  The pages that rules decide are the labels from
    which templates get their purity, the smoothed share of blocked pages.  NULL and malformed URLs
    share the empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    judged = stored(
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("fit", rule_for(rules)).select("page_id", "host", "path", "fit.*"), "page-rules",
    )
    paths = judged.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    tree = path_templates(paths)
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    total = tree.agg(*sums).first()
    overall = ((total["blocked"] or 0) + 0.5) / ((total["labelled"] or 0) + 1.0)
    smooth = lambda blocked, labelled, prior: (blocked + PRIOR_PAGES * prior) / (labelled + PRIOR_PAGES)

    # siblings differ in their last literal segment
    literal = F.filter(F.sequence(F.lit(0), F.size("template")), lambda i: ~F.coalesce(F.get("template", i), F.lit("*")).isin("*", "**"))
    last = F.array_max(literal)
    family = F.transform("template", lambda s, i: F.when(i == last, F.lit("*")).otherwise(s))
    leaves = tree.groupBy("host", "template").agg(*sums).withColumn("family", family)
    families = leaves.groupBy("host", "family").agg(F.sum("labelled").alias("f_labelled"), F.sum("blocked").alias("f_blocked"))
    hosts = leaves.groupBy("host").agg(F.sum("labelled").alias("h_labelled"), F.sum("blocked").alias("h_blocked"))
    rate = smooth(F.col("f_blocked"), F.col("f_labelled"), smooth(F.col("h_blocked"), F.col("h_labelled"), F.lit(overall)))
    noise = 2 * F.sqrt(rate * (1 - rate) / F.greatest("labelled", F.lit(1)))
    alike = (F.col("labelled") == 0) | (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - rate) <= noise)
    verdicts = (
        leaves.join(families, ["host", "family"]).join(hosts, "host").select(
            "host", "template", F.concat(F.lit("/"), F.array_join(F.when(alike, F.col("family")).otherwise(F.col("template")), "/")).alias("merged"),
            F.when(alike, rate).otherwise(smooth(F.col("blocked"), F.col("labelled"), rate)).alias("purity"),
        )
    )
    by_path = stored(tree.select("host", "path", "template").join(verdicts, ["host", "template"]).select("host", "path", "merged", "purity"), "path-verdicts")
    own = F.when(F.col("purity") >= block_at, F.lit("block")).otherwise(F.lit("allow"))
    return judged.join(by_path, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), F.col("merged").alias("template"), "purity"
    )
