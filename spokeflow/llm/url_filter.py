"""Allow or block pages by URL rules, propagating blocks to each page's aliases.

Redirects and canonical links indicate that two URLs serve the same content. Their connected
components form classes of equivalent URLs. If a rule blocks any URL in a class, crawled or not,
the whole class is blocked, except for URLs that a rule explicitly allows.

Every step is a DataFrame operation, so there is no limit on the number of rules or links.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    least,
    left,
    length,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    when,
)

from spokeflow.llm import urls
from spokeflow.llm.expressions import bind
from spokeflow.llm.graph import find_connected_components
from spokeflow.operators.lookup import Lookup
from spokeflow.workspace import materialize

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "action string, host string, path string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each row of ``pages``, using only ``page_id``, ``url`` and ``html``.

    A rule (``RULES_SCHEMA``) matches its host and all subdomains by path prefix. The longest rule
    wins; ties go to an allow rule, then to the first by name. A rule with a null path matches every
    path, and one without a host or a known action is ignored.
    ``redirects`` optionally supplies a crawler's redirects as two columns: source and target URL.

    The result has ``page_id``, ``host``, ``path``, the winning ``rule`` or null, the ``verdict``,
    the smallest URL in the page's class as ``alias_class``, and, if the page inherits a block, the
    smallest blocked alias as ``blocked_alias``. A null or malformed URL has an empty host and path
    and no class, and is allowed. Duplicate rows get the same verdict.
    """
    url = col("url")
    aliases = transform(
        urls.extract_declared_aliases(col("html")),
        lambda target: bind(urls.resolve(url, target), urls.address),
    )
    parsed = pages.select(
        "page_id",
        *_extract_host_and_path(url),
        urls.address(url).alias("node"),
        aliases.alias("aliases")
    )
    crawled = materialize(parsed, "page-addresses")
    edges = crawled.select("node", explode("aliases"))
    if redirects is not None:
        endpoints = [urls.address(col(name)) for name in ("source", "target")]
        edges = edges.union(redirects.toDF("source", "target").select(*endpoints))
    components = find_connected_components(edges, may_broadcast=False).select(
        "*", *_extract_host_and_path(col("node"))
    )

    host_paths = crawled.select("host", "path").union(components.select("host", "path"))
    # Force a sort-merge join: URLs compress so well that Spark would broadcast a large table
    # based on its file size.
    matched_rules = materialize(
        _select_best_rules(host_paths, rules), "ruled-places"
    ).hint("merge")
    blocked_urls = components.join(
        matched_rules.where(col("action") == BLOCK), ["host", "path"]
    )
    blocked_components = blocked_urls.groupBy("component").agg(
        F.min("node").alias("blocked_alias")
    )
    # Materializing forces a new shuffle, which lets adaptive execution split a skewed component.
    blocked_components = materialize(blocked_components, "blocked-classes").hint(
        "merge"
    )
    alias_classes = components.select("node", "component").join(
        blocked_components, "component", "left"
    )

    inherited_block = when(isnull("action"), col("blocked_alias"))
    verdict = coalesce("action", when(inherited_block.isNull(), ALLOW).otherwise(BLOCK))
    return (
        crawled.join(matched_rules, ["host", "path"], "left")
        .join(alias_classes.hint("merge"), "node", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            coalesce("component", "node").alias("alias_class"),
            inherited_block.alias("blocked_alias"),
        )
    )


def infer_redirects(pages: DataFrame) -> DataFrame:
    """Map each ``url`` to its ``urls.normalize_url`` form, for crawls that recorded no redirects.

    This stops a variant such as ``example.com:443/en/../%64e/`` from bypassing a block.
    A null or malformed URL gets a null target.
    """
    return pages.select("url", urls.normalize_url(col("url")).alias("target"))


def _extract_host_and_path(url: Column) -> tuple[Column, Column]:
    return urls.host(url).alias("host"), urls.path(url).alias("path")


def _select_best_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the winning ``rule`` and ``action`` for each host and path that matches a rule.

    Each path is joined on its own prefixes, at the lengths used by its domains' rules. The join
    therefore yields only matching rules, even on a host with millions of pages and rules.
    """
    valid_rules = rules.where(
        col("action").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        "action",
        urls.host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    action = (
        when(bool_or(col("action") == ALLOW), ALLOW).otherwise(BLOCK).alias("action")
    )
    action_lookup = Lookup(
        valid_rules.groupBy("domain", "prefix").agg(action), ["domain", "prefix"]
    )
    distinct_lengths = collect_set(length("prefix")).alias("lengths")
    prefix_lengths = action_lookup.table.groupBy("domain").agg(distinct_lengths)
    (max_depth,) = prefix_lengths.agg(F.max(_count_host_labels("domain"))).first()

    depths = sequence(lit(1), least(_count_host_labels("host"), lit(max_depth or 1)))
    domain = expr("substring_index(host, '.', -depth)")
    candidates = (
        Lookup(prefix_lengths, ["domain"])
        .attach(
            host_paths.withColumn("depth", explode(depths)).withColumn("domain", domain)
        )
        .withColumn("length", explode("lengths"))
        .select("host", "path", "domain", left("path", "length").alias("prefix"))
    )
    rule = concat("domain", "prefix")
    sort_key = struct(
        -length(rule), col("action") != ALLOW, rule.alias("rule"), "action"
    )
    best_rules = (
        action_lookup.attach(candidates)
        .groupBy("host", "path")
        .agg(F.min(sort_key).alias("winner"))
    )
    return best_rules.select("host", "path", "winner.rule", "winner.action")


def _count_host_labels(host_column: str) -> Column:
    return regexp_count(host_column, lit(r"\.")) + 1
