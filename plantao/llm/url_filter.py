"""Filter urls by rules and by templates learned from what the rules decide.

Rules name a domain and a path start and allow or block everything below.
For urls that no rule fits, each host's paths form a tree of templates over all
their segments.  Numbers, and segments of a node with too many different ones,
are generalised to a wildcard, except those that a rule names.  A branch whose
share of blocked urls does not differ from its parent's, or in which the rules
judged nothing, is merged into its parent.  A template is rejected when its share
of blocked urls is high.  Urls that no rule judged count as not blocked in that
share, and it is smoothed towards the host's, and the host's towards that of all
urls, so a few blocked urls do not decide for a host.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantao.session import job_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(text, pattern, 1), CAPITALS, CAPITALS.lower()),
            F.regexp_extract(text, pattern, 2))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``domain/path``) that fits a host or a parent domain of it and the path's start."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _n_named(host: Column, parts: Column, rules: dict[str, str]) -> Column:
    """How many of a path's first segments a rule for the host names."""
    named = [F.lit(0), F.lit(0)]
    for domain, _, start in (rule.partition("/") for rule in rules):
        *whole, last = start.split("/")
        same = [F.get(parts, F.lit(i)) == name for i, name in enumerate(whole)]
        same += [F.get(parts, F.lit(len(whole))).startswith(last)] if last else []
        n = F.lit(0)
        for test in reversed(same):
            n = F.when(test, n + 1).otherwise(0)
        if same:
            named.append(F.when((host == domain) | host.endswith("." + domain), n).otherwise(0))
    return F.greatest(*named)


def _written(rows: DataFrame) -> DataFrame:
    """The rows, stored in the shared folder.

    Unlike a checkpoint, a table carries over no size estimate from the joins
    behind it; those would multiply from level to level.
    """
    path = job_dir(rows.sparkSession, "url_templates", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _generalised(templates: DataFrame, max_branches: int) -> DataFrame:
    """Turn the segments below a node into wildcards where the node has too many different ones.

    Goes from the first level that has such a node to the next one that then
    has.  One aggregation over the beginnings of all paths finds it, so levels
    at which paths do not part cost nothing.
    """
    level, segment = 0, F.get("template", F.col("_level") - 1)
    while True:
        below = templates.filter(F.size("template") > level).select(
            "host", "template", "_named", F.explode(F.sequence(F.lit(level + 1), F.size("template"))).alias("_level"))
        node = F.concat_ws("/", F.slice("template", F.lit(1), F.col("_level") - 1)).alias("_node")
        wide = (below.filter(F.col("_named") < F.col("_level")).groupBy("host", "_level", node)
                .agg(F.count_distinct(segment).alias("_branches")).filter(F.col("_branches") > max_branches).checkpoint())
        level = wide.agg(F.min("_level")).first()[0]
        if level is None:
            return templates
        here = wide.filter(F.col("_level") == level).select("host", "_node", F.lit(True).alias("_wide"))
        general = F.transform("template", lambda s, i: F.when(i == level - 1, F.lit("*")).otherwise(s))
        templates = _written(
            templates.withColumn("_node", F.when(F.size("template") >= level, F.concat_ws("/", F.slice("template", 1, level - 1))))
            .join(here, ["host", "_node"], "left")
            .withColumn("template", F.when(F.col("_wide") & (F.col("_named") < level), general).otherwise(F.col("template")))
            .drop("_node", "_wide"))


def judge_urls(pages: DataFrame, rules: dict[str, str], max_branches: int = 50, min_purity: float = 0.8,
               prior_weight: float = 5.0, similar: float = 2.0) -> DataFrame:
    """page_id, host, path, rule, verdict, template and purity of every page.

    ``rules`` maps rules to allow or block.  ``purity`` is the smoothed share
    of blocked urls of the page's template, or of the nearest one above that it
    is merged into; without a rule a page is blocked if it reaches
    ``min_purity``.  A branch within ``similar`` standard errors of its parent
    is merged.  Only page_id and url are read.  Purity is null where the rules
    judged no url of the host; such pages are allowed, and so are urls without
    a host.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    pages = pages.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    pages = (pages.withColumn("_ruled", verdicts[F.col("rule")])
             .withColumn("_found", F.filter(F.split("path", "/"), lambda s: s != ""))
             .withColumn("_named", _n_named(F.col("host"), F.col("_found"), rules))
             .withColumn("_found", F.transform("_found", lambda s, i: F.when(i < F.col("_named"), s)
                                               .otherwise(F.regexp_replace(s, "[0-9]+", "#")))))

    # From here on one row per host and template as found, not per url.
    counts = pages.groupBy("host", "_found").agg(
        F.max("_named").alias("_named"), F.count_if(F.col("_ruled") == "block").alias("blocked"),
        F.count("_ruled").alias("judged"), F.count("*").alias("urls"))
    tree = _generalised(counts.withColumn("template", F.col("_found")).checkpoint(), max_branches)
    sums = [F.sum(c).alias(c) for c in ("blocked", "judged", "urls")]
    total = tree.agg(*sums).first()
    everywhere = (total.blocked or 0) / (total.urls or 1)

    def smoothed(prior: Column) -> Column:
        return (F.col("blocked") + prior_weight * prior) / (F.col("urls") + prior_weight)

    def node(depth: Column) -> Column:
        return F.concat_ws("/", F.slice("template", F.lit(1), depth))
    # Every template belongs to the nodes of all its beginnings, from the host itself (depth 0) down.
    depth = F.col("depth")
    nodes = (tree.groupBy("host", "template").agg(*sums)
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("template"))))
             .select("host", F.concat_ws("/", "template").alias("branch"), "depth", node(depth).alias("node"),
                     node(F.greatest(depth - 1, F.lit(0))).alias("parent"), "blocked", "judged", "urls"))
    own = nodes.groupBy("host", "depth", "node", "parent").agg(*sums).checkpoint()
    above = own.select("host", F.col("node").alias("parent"), (F.col("blocked") / F.col("urls")).alias("_rate"))
    hosts = own.filter((depth == 0) & (F.col("judged") > 0)).select("host", smoothed(F.lit(everywhere)).alias("_prior"))
    error = F.sqrt(F.col("_rate") * (1 - F.col("_rate")) / F.col("urls"))
    differs = F.abs(F.col("blocked") / F.col("urls") - F.col("_rate")) > similar * error
    alone = (own.join(above, ["host", "parent"]).filter((depth == 0) | (F.col("judged") > 0) & differs)
             .join(hosts, "host").select("host", "node", smoothed(F.col("_prior")).alias("purity")))
    learned = (nodes.select("host", "branch", "depth", "node").join(alone, ["host", "node"])
               .groupBy("host", "branch").agg(F.max_by("purity", "depth").alias("purity")))
    learned = (tree.select("host", "_found", F.concat_ws("/", "template").alias("branch"))
               .join(learned, ["host", "branch"], "left")
               .select("host", "_found", F.col("branch").alias("template"), "purity"))
    verdict = F.coalesce("_ruled", F.when((F.col("host") != "") & (F.col("purity") >= min_purity), F.lit("block"))
                         .otherwise(F.lit("allow")))
    return (pages.join(learned, ["host", "_found"], "left")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity"))
