"""Mixing sources to target weights by weighted fair queueing.

The documents of each source are shuffled and served one after the other,
again from the start when the source is used up.  A document's virtual finish
time is the number of words its source has served by then, divided by the
source's target.  Sorted by that time, the sources advance in proportion to
their targets; as the targets share out the whole budget, all of them, and
the budget, are reached at time 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm.shared import WORD, read, running_totals, saved, with_row_keys

MOST_PASSES = 3
# Documents of a source are summed up in so many parts.
PARTS_BITS = 12


def cycling_weights(position: Column) -> Column:
    """Weights 1, 2, 3 and again, by the source's position from 0."""
    return position % 3 + 1


def source_targets(sizes: DataFrame, most_passes: int = MOST_PASSES, weight=cycling_weights) -> DataFrame:
    """Add weight and target to a table of source and source_size.

    The targets share the sum of all sizes by weight.  None is above
    most_passes times its source's size: the sources that would be, those
    with the least size for their weight, take that much, and the others
    share the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    room = F.col("source_size") * most_passes
    by_room = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("weight", weight(F.row_number().over(by_name) - 1))
              .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(room).over(before), F.lit(0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
              .withColumn("full", F.col("level") * F.col("weight") > room))
    # the level at the first source with room is the one that all others get
    level = F.min(F.when(~F.col("full"), F.struct((room / F.col("weight")).alias("r"), F.col("level").alias("level")))).over(everything)
    return ranked.withColumn("common", level["level"]).select(
        "source", "source_size", "weight",
        F.when(F.col("full"), room).otherwise(F.least(F.col("common") * F.col("weight"), room)).cast("double").alias("target"))


def mix(documents: DataFrame, seed: int = 1, most_passes: int = MOST_PASSES, weight=cycling_weights,
        key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The served copies and the documents they come from.

    Copies have row, pass (from 0), finish (virtual time) and words: the
    words served before time 1, fewer than the document's only for the one
    copy of a source that is under way then.  Documents have row, doc_id,
    source, size, source_size and target, one for each input row, whatever
    its values; a NULL source is a source, and a text without words is never
    served.  row is the column named by key, if any.  The shuffle depends on
    seed, doc_id and text only, so reruns agree.  Other columns are ignored.
    """
    size = F.coalesce(F.regexp_count(F.col("text"), F.lit(WORD)), F.lit(0)).cast("long")
    row = F.monotonically_increasing_id() if key is None else F.col(key)
    docs = saved(documents.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"),
                                  F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffle"), row.alias("row")), "sizes")
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), most_passes, weight)
    targets = saved(targets.withColumnRenamed("source", "s"), "targets")
    docs = docs.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s", "weight")
    served = running_totals(docs.where("size > 0 and target > 0"), ["source"],
                            F.shiftright("shuffle", 64 - PARTS_BITS), ["shuffle", "doc_id", "row"], "size", "served")
    copies = served.select("*", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))).alias("pass"))
    by_then = F.col("pass") * F.col("source_size") + F.col("served")
    left = F.col("target") - (by_then - F.col("size"))
    copies = (copies.where(left >= 1)
              .select("row", "pass", (by_then / F.col("target")).alias("finish"),
                      F.least(F.col("size"), F.floor(left)).cast("long").alias("words")))
    return copies, docs.drop("shuffle")


def mixed_documents(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The mixture as documents, in serving order, each as often as it is served.

    Texts stay whole: a copy under way at the end is in if half of it was
    served.  Rows are told apart even if they share a doc_id or have none.
    """
    keyed = with_row_keys(documents, "_row_key")
    copies, docs = mix(keyed, seed, key="_row_key")
    served = saved(copies.join(docs.select("row", "size"), "row").where(2 * F.col("words") >= F.col("size"))
                   .select(F.col("row").alias("_served"), F.col("finish").alias("_finish")), "served")
    return (keyed.join(served, F.col("_row_key") == F.col("_served")).orderBy("_finish", "_served")
            .select(*[keyed[c] for c in documents.columns]))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mixture takes of every row of the documents table."""
    copies, docs = mix(read(spark, tables_dir, "documents"))
    taken = copies.groupBy(F.col("row").alias("r")).agg(F.sum("words").alias("taken"), F.min("finish").alias("first_finish"))
    return docs.join(taken, F.col("row") == F.col("r"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source", "first_finish")
