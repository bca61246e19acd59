"""Filter pages with URL allow/block rules and propagate blocks to URL aliases.

Redirects and canonical links form an alias graph whose connected components are groups of equivalent URLs.
Blocking any URL in a component, whether crawled or only linked to, blocks the whole component. A URL that
is explicitly allowed by a rule stays allowed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    lit,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from orderlens.llm import urls
from orderlens.llm.components import connected_components
from orderlens.llm.staging import Stage, scratch_tables, staged
from orderlens.operators.joins import join_lookup_tables

ALLOW, BLOCK = "allow", "block"


def create_rule_table(spark: SparkSession, rules: Mapping[str, str]) -> DataFrame:
    """Build the ``classify_pages`` rule table from a small mapping such as ``{"example.com/private/": "block"}``."""
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    pairs = lit([list(pair) for pair in rules.items()]).cast("array<array<string>>")
    rule, verdict = col("pair")[0], col("pair")[1]
    host, path = (regexp_extract(rule, "([^/]*)(.*)", group) for group in (1, 2))
    exploded = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    return exploded.select(
        host.alias("host"), path.alias("path"), verdict.alias("verdict")
    )


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return ``url, target`` for each canonical link and meta refresh redirect in the pages' HTML."""
    markup = pages.filter(col("html").rlike("(?i)canonical|refresh")).select(
        "url", urls.strip_hidden_markup(col("html")).alias("markup")
    )
    raw_links = array(
        urls.canonical_link(col("markup")), urls.refresh_target(col("markup"))
    )
    links = markup.select("url", explode(raw_links).alias("link"))
    return links.select(
        "url", urls.resolve_url(col("url"), col("link")).alias("target")
    ).dropna()


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id, url, html``) as allowed or blocked.

    A rule (``host, path, verdict``) matches URLs on its host or any subdomain by path prefix. The longest
    matching rule wins; ties prefer allow rules, then the longer host. A page with no matching rule is blocked
    if any of its aliases is blocked, and allowed otherwise. ``redirects`` (``url, target``), such as a crawler
    log, supplement the aliases extracted from the HTML. The rule table can be of any size.

    Returns ``page_id, host, path, rule, verdict, blocked_alias``. For pages blocked only through an alias,
    ``blocked_alias`` is the lexicographically smallest blocked alias. A URL that is null or has no host matches
    no rule and has no aliases, and null HTML has no links. Rules containing nulls are ignored. Duplicate rows
    are preserved, and empty input produces empty output.
    """
    url = col("url").cast("string")
    parsed_pages = pages.select(
        "page_id",
        urls.host(url).alias("host"),
        urls.path(url).alias("path"),
        urls.address(url).alias("address"),
    )
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    with scratch_tables(pages.sparkSession) as stage:
        endpoints = [col("url"), col("target")]
        edges = links.filter(
            (urls.host(endpoints[0]) != "") & (urls.host(endpoints[1]) != "")
        )
        edges = stage(
            edges.select(*map(urls.address, endpoints)).toDF("address", "target")
        )
        addresses = parsed_pages.select("address").union(
            edges.select(explode(array("address", "target")))
        )
        rule_matches = staged(_match_best_rules(addresses.distinct(), rules))
        aliases = staged(
            _find_blocked_aliases(
                edges, rule_matches.filter(col("verdict") == BLOCK), stage
            )
        )

    joined = join_lookup_tables(
        join_lookup_tables(parsed_pages, {"address": aliases}, "left"),
        {"address": rule_matches},
        "left",
    )
    blocked_alias = when(isnull("rule"), col("blocked_alias"))
    verdict = coalesce("verdict", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK))
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best match (``address, rule, verdict``) per matched address via an equi-join on parent domains."""
    rules = rules.select(
        urls.lower_ascii(col("host")).alias("domain"),
        col("path").alias("prefix"),
        "verdict",
    ).dropna()
    max_labels = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    url = concat(lit("://"), "address")
    url_parts = addresses.select(
        "address", urls.host(url).alias("host"), urls.path(url).alias("path")
    ).filter("host != ''")
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    matches = join_lookup_tables(
        url_parts.withColumn("domain", explode(domains)), {"domain": rules}
    )
    matches = matches.filter(startswith("path", "prefix")).withColumn(
        "rule", concat("domain", "prefix")
    )
    precedence = struct(
        length("rule"), col("verdict") == ALLOW, length("domain"), "rule", "verdict"
    )
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
    return best_matches.select("address", "best.rule", "best.verdict")


def _find_blocked_aliases(
    edges: DataFrame, blocked: DataFrame, stage: Stage
) -> DataFrame:
    """Return ``address, blocked_alias`` for every member of a connected component containing a blocked address."""
    non_root_members = connected_components(edges, stage).toDF("address", "class")
    members = non_root_members.union(
        non_root_members.select("class", "class").distinct()
    )
    blocked_by_component = members.join(blocked, "address", "left_semi").groupBy(
        "class"
    )
    return join_lookup_tables(
        members,
        {
            "class": stage(
                blocked_by_component.agg(F.min("address").alias("blocked_alias"))
            )
        },
    ).drop("class")
