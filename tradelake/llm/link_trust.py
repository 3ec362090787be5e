"""URL filter: rules first, link-graph trust for the rest.

Rules allow or block whole domains or paths below them. Hosts that no rule
settles are judged by who links to whom: trust flows from hosts that rules
allow along their links, distrust from hosts that rules block back to the
hosts that link to them, both as personalised PageRank over host edges.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.storage import stored

_LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""

_ADDRESS = "[.][0-9]+(:[0-9]*)?$"


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return _lower(F.regexp_extract(rest, "^([^/?#]*)", 1)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.

    rules: ``domain/path`` to ``allow`` or ``block``. A rule fits its domain,
    all subdomains, and every path that starts with its own.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):  # the last one that fits wins
        domain, slash, below = name.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(rules[name])).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts: src, dst.

    pages: host, html. Links in the pages count once per pair of hosts. A
    host is also linked both ways with the domain it lies under, and that with
    the next one, up to the last that has two labels. So hosts of one site or
    one owner reach each other through their common domain, whether or not it
    has pages of its own.
    """
    links = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("dst"))
    links = links.select(F.col("host").alias("src"), _lower(F.col("dst")).alias("dst"))
    labels = F.split("host", "[.]")
    domain = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.struct(domain(i).alias("src"), domain(i + 1).alias("dst")))
    named = pages.select("host").distinct().where((F.size(labels) > 2) & ~F.col("host").rlike(_ADDRESS))
    below = named.select(F.explode(steps).alias("step")).select("step.*")
    edges = links.union(below).union(below.select(F.col("dst"), F.col("src")))
    return edges.where((F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst"))).distinct()


def spread_trust(edges: DataFrame, seeds: DataFrame, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Trust and distrust of every host that either reaches: host, trust,
    distrust.

    edges: src, dst; seeds: host, trust, distrust (weights of at least 0).
    Trust follows the links, distrust goes against them; each is scaled so
    that the seeds hold 1 together.
    """
    both = edges.select(F.lit("trust").alias("kind"), "src", "dst").union(
        edges.select(F.lit("distrust"), F.col("dst"), F.col("src"))
    )
    degree = both.groupBy("kind", "src").agg(F.count(F.lit(1)).alias("links"))
    both = stored(both.join(degree, ["kind", "src"]), "host-links")
    starts = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "weight"))
    starts = stored(starts.where(F.col("weight") > 0), "host-seeds")
    sums = starts.groupBy("kind").agg(F.sum("weight").alias("all"))
    starts = stored(starts.join(sums, "kind").select("kind", "host", (F.col("weight") / F.col("all")).alias("rank")), "host-starts")
    ranks = starts
    for _ in range(rounds):
        moved = ranks.withColumnRenamed("host", "src").join(both, ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), (damping * F.col("rank") / F.col("links")).alias("rank")
        )
        kept = starts.withColumn("rank", (1 - damping) * F.col("rank"))
        ranks = stored(moved.union(kept).groupBy("kind", "host").agg(F.sum("rank").alias("rank")), "host-ranks")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str], max_distrust_share: float = 0.9) -> DataFrame:
    """Per page: page_id, host, path, rule, verdict, trust, distrust.

    A rule decides where one fits. Otherwise a page is blocked if distrust
    makes up more than ``max_distrust_share`` of what reached its host, and
    allowed if not, so hosts that nothing reaches stay. A host is a seed of
    trust by its share of allowed pages, and one of distrust only as far as its
    blocked pages outnumber those that no rule settles. URLs that are null or lack
    ``://`` have an empty host and path; repeated rows are judged alike.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = split.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("_verdict"))
    share = lambda is_so: F.avg(F.coalesce(is_so, F.lit(False)).cast("double"))
    blocked, unruled = share(F.col("_verdict") == "block"), share(F.col("_verdict").isNull())
    seeds = ruled.where("host != ''").groupBy("host").agg(
        share(F.col("_verdict") == "allow").alias("trust"), F.greatest(blocked - unruled, F.lit(0.0)).alias("distrust")
    )
    reach = spread_trust(host_edges(split.select("host", "html")), seeds)
    blocked = F.col("distrust") > max_distrust_share * (F.col("trust") + F.col("distrust"))
    by_host = F.when(blocked, "block").otherwise("allow")
    return ruled.join(reach, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("_verdict", by_host).alias("verdict"), "trust", "distrust"
    )
