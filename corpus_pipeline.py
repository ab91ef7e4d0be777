"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and write.

Each stage takes (spark, docs, tables_dir) and returns what it keeps of docs;
run() writes every stage's result as a table, and the next stage reads it.
All stages but the last return the columns of the documents they are given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.decontamination import find_leaks
from chanlake.llm.mixing import mixed_documents
from chanlake.llm.near_duplicates import near_duplicate_groups
from chanlake.llm.quality import classify_quality, trusted_documents
from chanlake.llm.shared import read, saved, with_row_keys, without
from chanlake.llm.training_order import ranks_file, shared_folder, write_shards


# Names a row within one stage; ids may be missing or repeated.
KEY = "_row_key"


def _by_key(keyed: DataFrame) -> DataFrame:
    """Key, as doc_id, and text of every row, for operators that tell documents apart by doc_id."""
    return keyed.select(F.col(KEY).alias("doc_id"), "text")


def _without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose key is not in dropped (a table of one column), without their keys."""
    return without(keyed, KEY, saved(dropped.toDF("dropped_key").distinct(), "dropped")).drop(KEY)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    keyed = with_row_keys(docs, KEY)
    judged = classify_quality(keyed, trusted_documents(spark, tables_dir), carried=[KEY])
    return _without(keyed, judged.where("not accepted").select(KEY))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the least id, if any has one."""
    keyed = with_row_keys(docs, KEY)
    groups = near_duplicate_groups(_by_key(keyed)).select(F.col("doc_id").alias("member"), "component_id")
    placed = saved(groups.join(keyed.select(KEY, "doc_id"), F.col("member") == F.col(KEY))
                   .select("member", "component_id", F.struct(F.col("doc_id").isNull(), "doc_id", "member").alias("rank")), "groups")
    first = placed.groupBy("component_id").agg(F.min("rank")["member"].alias("first"))
    return _without(keyed, placed.select("member").join(first, F.col("member") == F.col("first"), "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_row_keys(docs, KEY)
    return _without(keyed, find_leaks(_by_key(keyed), read(spark, tables_dir, "benchmark")).select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the mixture's proportions; some are left out, some repeated."""
    return mixed_documents(docs)


def write_training_order(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each sequence of token ids lies in the shards written for training."""
    return write_shards(docs, shared_folder(spark), ranks_file())


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("token output", write_training_order),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
