"""Secrets in texts, told apart by how widely their owners share them.

Three patterns find assignments, access keys and long hexadecimal values.
Further long mixed tokens are candidates.  Over the whole corpus, the hash of
every candidate is counted by distinct repositories and owners: a value that
many owners hold, or very many repositories, is a copied example; any other
looks live.  Everything is a column expression, so no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import read, saved

# kind, pattern, group that holds the value, least length of the value
PATTERNS = [
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
# A token of this many characters with a digit, a capital and a small letter
# may be a credential without a name beside it.
CANDIDATE = ("owned", r"[A-Za-z0-9+/_-]{20,}+", 0, 20)
KINDS = [kind for kind, *_ in PATTERNS] + [CANDIDATE[0]]
# A value held by this many owners is a shared example, and so is one in this
# many repositories, whoever owns them.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 100

SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:bigint>>"


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches in code points, with the hash of the value; those with a short value are left out.

    The pieces between the matches give each match's place.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(seen: Column, item: Column) -> Column:
        at = seen["at"] + F.char_length(item["gap"])
        end = at + F.coalesce(F.char_length(item["match"]), F.lit(0))
        span = F.struct(at.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        F.xxhash64(item["value"]).alias("value"))
        return F.struct(end.alias("at"), F.when(F.char_length(item["value"]) >= least,
                                                F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    return F.when(text.rlike(shortest(pattern, least)), F.aggregate(found, start, step)["spans"]).otherwise(
        F.array().cast(SPANS))


def shortest(pattern: str, least: int) -> str:
    """The pattern with its last repetition long enough, to pass over texts without a match quickly."""
    if not pattern.endswith("]+"):
        return pattern
    fixed = len("AKIA") if pattern.startswith("AKIA") else 0
    return f"{pattern[:-1]}{{{least - fixed},}}"


def listed(found: Column) -> Column:
    """Spans as 'kind:start:end', by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(found: Column, kind: str) -> Column:
    """How many of the spans are of this kind."""
    return F.size(F.filter(found, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Secrets of every document, with the corpus-wide spread of their values.

    Returns, per input row: doc_id; base (spans of the three patterns); owned
    (spans of further candidates that are no examples); spread (for each span
    of both, in text order, the repositories and owners that hold its value);
    live and examples (how many of all values are none, and how many are).  A
    value is an example with at least example_owners owners or
    example_repositories repositories.  A span is a struct of start, kind
    (position in KINDS), end and value (a hash).  A NULL text has no spans; a NULL
    repository or owner counts as one of its own.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = documents.select("doc_id", F.xxhash64(repository).alias("repository"), F.xxhash64(owner).alias("owner"),
                            text.alias("text"))
    tokens = F.filter(spans(F.col("text"), *CANDIDATE), lambda c: F.substr(
        F.col("text"), (c["start"] + 1).cast("int"), (c["end"] - c["start"]).cast("int")).rlike(
        "(?s)^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"))
    found = docs.select("doc_id", "repository", "owner", F.concat(*[spans(F.col("text"), *p) for p in PATTERNS]).alias("base"),
                        tokens.alias("tokens"))
    found = found.withColumn("tokens", F.filter("tokens", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))))
    found = saved(found.withColumn("row", F.monotonically_increasing_id()), "secrets")

    held = found.select("row", "repository", "owner", F.explode(F.concat("base", "tokens")).alias("span"))
    spread = (held.select(F.col("span.value").alias("v"), "repository", "owner").distinct()
              .groupBy("v", "owner").agg(F.count(F.lit(1)).alias("repositories"))
              .groupBy("v").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    example = (F.col("owners") >= example_owners) | (F.col("repositories") >= example_repositories)
    further = F.col("span.kind") == KINDS.index("owned")
    marked = held.join(spread, F.col("span.value") == F.col("v")).groupBy("row").agg(
        F.collect_list(F.when(further & ~example, F.col("span"))).alias("owned"),
        F.sort_array(F.collect_list(F.when(~further | ~example, F.struct("span", "repositories", "owners")))).alias("spread"),
        F.count_if(~example).alias("live"), F.count_if(example).alias("examples"))
    return found.join(marked, "row", "left").select(
        "doc_id", "base", F.coalesce("owned", F.array().cast(SPANS)).alias("owned"),
        F.coalesce(F.transform("spread", lambda s: F.struct(s["repositories"].alias("repositories"), s["owners"].alias("owners"))),
                   F.array().cast("array<struct<repositories:bigint,owners:bigint>>")).alias("spread"),
        F.coalesce("live", F.lit(0)).alias("live"), F.coalesce("examples", F.lit(0)).alias("examples"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of the documents table as counts, a digest of the pattern matches and a list of all spans.

    spread has 'repositories:owners' for every span of the list, in its order.
    """
    found = find_secrets(read(spark, tables_dir, "documents"))
    counts = [count_of(F.col("base"), kind).alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.concat("base", "owned")).alias("spans"),
                        F.array_join(F.transform("spread", lambda s: F.concat_ws(
                            ":", s["repositories"].cast("string"), s["owners"].cast("string"))), ",").alias("spread"),
                        "live", "examples")
