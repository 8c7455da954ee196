"""Filter pages with URL allow and block rules, following redirects and canonical links.

URLs connected by redirects or canonical links are aliases of the same page and are grouped as connected components.
A block on any alias propagates to the rest of its component, except for URLs that a rule explicitly allows.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.errors import InvalidInputError
from tallyworks.llm import urls
from tallyworks.llm.components import connected_components
from tallyworks.llm.corpus import workspace
from tallyworks.operators.joins import join_many_to_one
from tallyworks.session import create_small_dataframe, stage_as_parquet

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for :func:`filter_urls` from a small collection of (verdict, host, path) tuples."""
    return create_small_dataframe(
        spark, rules, "verdict string, host string, path string"
    )


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, directly matching ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules_df`` has columns ``verdict``, ``host`` and ``path``, and may be of any size. A rule matches its host and all
    subdomains, by path prefix. The longest rule wins, with ties going to the longer host and then to allow. A page
    with no matching rule is blocked if any of its aliases is, and ``blocked_alias`` is then the lexicographically first
    blocked address; otherwise it is allowed. Aliases come from the links in ``html`` and from ``redirects_df``, a
    crawler log with columns ``url`` and ``target``. They need not appear in ``pages_df``.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. Null HTML has no
    links, and long HTML is scanned in full. Duplicate rows are preserved, empty input gives an empty result, and other
    columns are ignored.
    """
    url = F.coalesce("url", F.lit("")).alias("url")
    page_links_df = stage_as_parquet(
        pages_df.select(
            "page_id", url, urls.extract_alias_links(F.col("html")).alias("links")
        ),
        "page-links",
    )
    links_df = page_links_df.select("url", F.explode("links").alias("target"))
    if redirects_df is not None:
        links_df = links_df.union(redirects_df.select(url, "target"))

    with workspace(pages_df.sparkSession) as stage:
        links_df = stage(
            links_df.withColumn(
                "target", urls.resolve_url(F.col("target"), F.col("url"))
            ),
            "links",
        ).dropna()
        urls_df = (
            page_links_df.select("url")
            .union(links_df.select(F.explode(F.array("url", "target"))))
            .distinct()
        )
        extractors = {
            "host": urls.host_of,
            "path": urls.path_of,
            "address": urls.address_of,
        }
        urls_df = stage(
            urls_df.withColumns(
                {name: extract(F.col("url")) for name, extract in extractors.items()}
            ),
            "urls",
        )

        roots_df = connected_components(
            links_df.select(
                urls.address_of(F.col("url")), urls.address_of(F.col("target"))
            )
        )
        url_rules_df = join_many_to_one(
            urls_df, roots_df.withColumnRenamed("node", "address"), ["address"], "left"
        )
        url_rules_df = url_rules_df.withColumn(
            "root", F.coalesce("root", "address")
        ).join(_match_rules(urls_df, rules_df), "url", "left")
        url_rules_df = stage(url_rules_df, "ruled-urls")

        blocked_df = (
            url_rules_df.filter(F.col("verdict") == BLOCK)
            .groupBy("root")
            .agg(F.min("address").alias("blocked_alias"))
        )
        verdict_columns = {
            "verdict": F.coalesce(
                "verdict",
                F.when(F.col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK),
            ),
            "blocked_alias": F.when(F.col("rule").isNull(), F.col("blocked_alias")),
        }
        verdicts_df = stage_as_parquet(
            join_many_to_one(url_rules_df, blocked_df, ["root"], "left").withColumns(
                verdict_columns
            ),
            "judged-urls",
        )
    return join_many_to_one(page_links_df, verdicts_df, ["url"]).select(
        "page_id", "host", "path", "rule", *verdict_columns
    )


def _match_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each ``url`` that matches a rule.

    Each URL is expanded into candidate (domain, prefix) join keys, using only the lengths that occur in the rules.
    """
    rules_df = rules_df.select(
        urls.lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    is_valid = F.coalesce(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("domain") != ""), F.lit(False)
    )
    *length_sets, invalid_count = rules_df.agg(
        F.collect_set(F.length("domain")),
        F.collect_set(F.length("prefix")),
        F.count_if(~is_valid),
    ).first()
    if invalid_count:
        raise InvalidInputError(
            f"{invalid_count} URL rules lack a host, or a verdict of {ALLOW} or {BLOCK}"
        )

    domain_lengths, prefix_lengths = (
        F.lit(lengths).cast("array<int>") for lengths in length_sets
    )
    dotted_host = F.concat(F.lit("."), "host")
    host_suffix_lengths = F.filter(
        domain_lengths,
        lambda n: (n <= F.length("host")) & F.right(dotted_host, n + 1).startswith("."),
    )
    path_prefix_lengths = F.filter(prefix_lengths, lambda n: n <= F.length("path"))
    candidates_df = urls_df.withColumn(
        "domain",
        F.explode(F.transform(host_suffix_lengths, lambda n: F.right("host", n))),
    )
    candidates_df = candidates_df.withColumn(
        "prefix",
        F.explode(F.transform(path_prefix_lengths, lambda n: F.left("path", n))),
    )

    distinct_rules_df = rules_df.groupBy("domain", "prefix").agg(
        F.min("verdict").alias("verdict")
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.length("domain"), rule.alias("rule"), "verdict"
    )
    matches_df = join_many_to_one(
        candidates_df, distinct_rules_df, ["domain", "prefix"]
    )
    return (
        matches_df.groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
