"""URL verdicts from host rules and from trust that spreads over the link graph.

Hosts that an allow rule fits are trusted seeds, hosts that a block rule fits
are distrusted ones.  Personalised PageRank carries trust along links and
distrust against them; a host without a rule is blocked when more distrust
than trust reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import ascii_lower, read, saved

# verdict, host, path; a rule fits the host, its subdomains and every path that starts with its path.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
DAMPING = 0.85
# Ranks have settled when a step moves less than this, of 1 for each kind.
SETTLED = 0.001
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(https?://[^"'\s>]+)"""


def host(url: Column) -> Column:
    """What stands between the first '://' and the next '/', '?' or '#', with A-Z lower-cased."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to '?', '#' or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits columns host and path, as a struct of size, rule and verdict, or NULL."""
    fits = [F.when(((F.col("host") == h) | F.col("host").endswith(f".{h}")) & F.col("path").startswith(p),
                   F.struct(F.lit(len(h + p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in rules]
    return F.array_max(F.array(*fits))


def host_edges(pages: DataFrame) -> DataFrame:
    """(source, target, links) between hosts, from columns host and html.

    Besides its links, a host is tied to the host it is a subdomain of, in
    both directions: who runs one mostly runs the other.
    """
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
    links = links.select("source", host(F.col("link")).alias("target"))
    child, parent = F.col("host"), F.regexp_replace("host", r"^[^.]*\.", "")
    # a parent has a dot itself, so hosts don't all meet in 'com'
    ties = (pages.select("host").distinct().where(parent.contains(".") & (parent != child))
            .select(F.explode(F.array(F.struct(child.alias("source"), parent.alias("target")),
                                      F.struct(parent.alias("source"), child.alias("target")))).alias("e")).select("e.*"))
    return (links.union(ties).where("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def spread(edges: DataFrame, seeds: DataFrame, settled: float = SETTLED) -> DataFrame:
    """Personalised PageRank of trust and distrust: (host, kind, rank), kind being allow or block.

    seeds has host, kind and share, the shares of a kind adding up to 1.
    Trust follows the edges, distrust runs against them.  Steps are repeated
    until one reaches no further host and changes the ranks by less than
    settled in total.
    """
    both = edges.select(F.lit("allow").alias("kind"), "source", "target", "links").union(
        edges.select(F.lit("block"), "target", "source", "links"))
    totals = both.groupBy("kind", "source").agg(F.sum("links").alias("total"))
    moves = saved(both.join(totals, ["kind", "source"]).select("kind", "source", "target", (F.col("links") / F.col("total")).alias("part")), "edges")
    start = saved(seeds.select("host", "kind", (F.col("share") * (1 - DAMPING)).alias("rank")), "seeds")
    ranks, unknown = start, F.lit(None).cast("double").alias("before")
    while True:
        moved = (ranks.select(F.col("host").alias("source"), "kind", "rank").join(moves, ["kind", "source"])
                 .select(F.col("target").alias("host"), "kind", (F.col("rank") * F.col("part") * DAMPING).alias("rank"), unknown))
        # A host once reached is reached by every later step too.
        ranks = saved(moved.union(start.select("*", unknown)).union(ranks.select("host", "kind", F.lit(0.0), "rank"))
                      .groupBy("host", "kind").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before")), "ranks")
        change = ranks.agg(F.count_if(F.col("before").isNull()).alias("new"),
                           F.coalesce(F.sum(F.abs(F.col("rank") - F.col("before"))), F.lit(0.0)).alias("moved")).first()
        if not change.new and change.moved < settled:
            return ranks.drop("before")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, settled: float = SETTLED) -> DataFrame:
    """Judge every page's url by the longest fitting rule or else by its host's trust.

    Returns page_id, host, path, rule (NULL where none fits), verdict, trust
    and distrust, one row per input row.  A host that neither reaches is
    allowed, and so is one that both reach equally.  A NULL url or one without '://' has empty host and path, no
    rule, and is allowed.  Other columns are ignored.
    """
    rules = RULES if rules is None else rules
    placed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "html")
    placed = placed.withColumn("fit", fitting_rule(rules) if rules else F.lit(None).cast("struct<size:int,rule:string,verdict:string>"))
    judged = saved(placed.drop("html"), "pages")
    seeds = judged.where("fit is not null").groupBy("host", F.col("fit.verdict").alias("kind")).agg(F.count(F.lit(1)).alias("n"))
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("all"))
    ranks = spread(host_edges(placed), seeds.join(totals, "kind").select("host", "kind", (F.col("n") / F.col("all")).alias("share")), settled)
    trust = ranks.groupBy(F.col("host").alias("h")).agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("rank"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("rank"))).alias("distrust"))
    return (judged.join(trust, F.col("host") == F.col("h"), "left")
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("by_rule"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
            .select("page_id", "host", "path", "rule", F.coalesce("by_rule", F.when(
                F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"), "trust", "distrust"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every row of the pages table."""
    return judge_urls(read(spark, tables_dir, "pages"))
