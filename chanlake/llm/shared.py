"""Helpers shared by the training-data operators: words, saved tables, components, running sums."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.session import work_dir

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"

LOWERED = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table '<tables_dir>/<name>.parquet'."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet below the shared checkpoint folder and read back.

    Later steps start from the written table, so a lost executor never makes
    them repeat the work before it, and Spark knows the table's size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_slices(batches: Iterator[pd.DataFrame | pd.Series], rows: int = 1000) -> Iterator[pd.DataFrame | pd.Series]:
    """The same rows in smaller batches, so a task never holds what it makes of a whole large one."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start:start + rows]


def ascii_lower(text: Column) -> Column:
    """text with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, *LOWERED)


class WordHashes(dict):
    """64-bit hashes of words (bytes or text), remembered up to a fixed number of words."""

    LIMIT = 100_000

    def __missing__(self, word: bytes | str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        data = word if isinstance(word, bytes) else word.encode("utf-8", "surrogatepass")
        value = self[word] = xxhash.xxh3_64_intdigest(data)
        return value

    def of(self, words: Collection[bytes | str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def scrambled(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit integers, so that nearby inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of an undirected graph; root is its component's least node.

    links has columns a and b.  Each pass ties every node's larger neighbours
    to its least one, then its smaller neighbours likewise; stars remain
    after a number of passes that grows with the logarithm of the longest
    chain.  Nodes are grouped by aggregates and joins only, so one node with
    very many links doesn't end in one task.
    """
    def fingerprint(df: DataFrame):
        # 32-bit hashes summed as longs can't overflow below 2^31 links
        row = df.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        return row[0], row[1]

    edges = saved(links.where(F.col("a") != F.col("b"))
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = fingerprint(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = saved(small.select("e.a", "e.b").where("a != b").distinct(), "links")
        after = fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())


def with_row_keys(df: DataFrame, name: str) -> DataFrame:
    """df with a unique number for each row, which stays the same however often df is read.

    Rows of a stored table are numbered by their file and their place in it,
    so nothing is copied; other rows are stored first.
    """
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    try:
        files = df.select(file.alias("_file")).distinct()
    except AnalysisException:
        return saved(df.withColumn(name, F.monotonically_increasing_id()), "keyed")
    # one row for each file
    files = saved(files.select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number")), "files")
    return (df.withColumns({"_path": file, "_place": place}).join(files, F.col("_path") == F.col("_file"))
            .select(*df.columns, (F.shiftleft("_number", 40) + F.col("_place")).alias(name)))


def _spot(value: Column, bits: int) -> Column:
    return F.xxhash64(value).bitwiseAND((1 << bits) - 1)


def _spotted(df: DataFrame, column: str, ids: DataFrame, bits: int, how: str) -> tuple[DataFrame, Column]:
    """df joined with a bitmap of the ids, and whether a row's id may be among them."""
    spot = _spot(F.col(ids.columns[0]), bits)
    words = (ids.select(F.shiftright(spot, 6).alias("_word"), spot.bitwiseAND(63).cast("int").alias("_bit"))
             .groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    met = df.withColumn("_spot", _spot(F.col(column), bits)).join(F.broadcast(words), F.shiftright("_spot", 6) == F.col("_word"), how)
    return met, F.expr("coalesce(_bits & shiftleft(1L, cast(_spot & 63 as int)), 0L) != 0")


def among(df: DataFrame, column: str, ids: DataFrame, bits: int = 26) -> DataFrame:
    """Rows of df whose id may be in ids (a table of one column): all that are, few others.

    The ids are folded into a bitmap of 2^bits bits, broadcast as at most
    2^(bits-6) rows whatever their number, so df isn't shuffled.  With very
    many ids more other rows stay, and the exact join that follows drops them.
    """
    met, possible = _spotted(df, column, ids, bits, "inner")
    return met.where(possible).select(*[df[c] for c in df.columns])


def without(df: DataFrame, column: str, ids: DataFrame, bits: int = 26) -> DataFrame:
    """Rows of df whose id, never NULL, is not in ids (a stored table of one column).

    Only rows that the same bitmap can't clear are joined with the ids; the
    others pass without a shuffle.
    """
    met, possible = _spotted(df, column, ids, bits, "left")
    unsure = met.where(possible).select(*[df[c] for c in df.columns])
    clear = met.where(~possible).select(*[df[c] for c in df.columns])
    return clear.union(unsure.join(ids, unsure[column] == ids[ids.columns[0]], "left_anti"))


def running_totals(df: DataFrame, groups: list[str], bucket: Column, order: list[str], size: str,
                   name: str) -> DataFrame:
    """Add name: the sum of size over the group's rows up to and with this one.

    bucket must never decrease along the order.  Rows are summed inside their
    bucket only; the buckets' totals, one row each, give what came before.
    """
    keys = [*groups, "_bucket"]
    rows = df.withColumn("_bucket", bucket)
    totals = rows.groupBy(*keys).agg(F.sum(size).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"{k}_of") for k in keys],
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in keys])
    return (rows.withColumn("_inside", F.sum(size).over(inside)).join(offsets, same)
            .select(*df.columns, (F.col("_offset") + F.col("_inside")).alias(name)))
