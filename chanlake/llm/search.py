"""Ranked lexical search with bit-sliced Bloom signatures.

The index keeps documents in blocks of similar size.  A block is a matrix of
bits: a column for each document, and rows (slices) that terms are hashed to.
The slices of a term, and-ed together, tell in which documents it may stand;
further slices tell where it may stand more than once, twice, four times and
so on.  They never miss an occurrence, so the weighted sum over a query's
terms is an upper bound of every document's score.  Only documents whose bound
reaches the score of documents already known to be good are read and scored
exactly.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chanlake.llm.shared import WordHashes, among, read, saved, scrambled, with_row_keys

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Documents in a block, slices that a term is hashed to, and slices for each
# term of the block's largest document: about one bit in five is set there.
BLOCK, HASHES, SLICES_PER_TERM = 1024, 3, 14
# Queries are answered together up to so many terms; more take further passes over the index.
TERMS_AT_ONCE = 10_000

INDEX = "term string, df long, documents long, length long, doc_ids array<long>, texts array<long>, sizes array<long>, slices binary"


def terms(text: str | None) -> list[str]:
    """A text's terms: runs of letters, digits and non-ASCII characters, only A-Z lower-cased."""
    # bytes.lower() changes ASCII letters only
    return TERM.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")) if text else []


def levels(counts: np.ndarray) -> np.ndarray:
    """0 for one occurrence, 1 for two, 2 for up to four, 3 for up to eight and so on."""
    return np.ceil(np.log2(counts)).astype(np.int64)


def places(hashes: np.ndarray, level: int, slices: int) -> np.ndarray:
    """The slices of terms at a level, one row per term."""
    steps = np.arange(level * HASHES, (level + 1) * HASHES, dtype=np.uint64)
    return (scrambled(hashes[:, None] + steps) % np.uint64(slices)).astype(np.int64)


def text_key(text: str | None) -> int:
    """A signed 64-bit hash that tells apart texts with the same doc_id."""
    return int(np.uint64(xxhash.xxh3_64_intdigest((text or "").encode("utf-8", "surrogatepass"))).view(np.int64))


def _rows(**columns: list) -> pd.DataFrame:
    """Rows of the index with these columns, all others NULL."""
    return pd.DataFrame({name: columns.get(name) for name in (c.split()[0] for c in INDEX.split(", "))})


def _block(docs: list[tuple[int, int, int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One block of documents: id, text key, length, and the hashes and levels of their terms."""
    slices = max(64, SLICES_PER_TERM * max(int(d[4].sum()) + len(d[4]) for d in docs))
    bits = np.zeros((slices, -(-len(docs) // 8) * 8), bool)
    columns = np.repeat(np.arange(len(docs)), [len(d[3]) for d in docs])
    hashes, highest = np.concatenate([d[3] for d in docs]), np.concatenate([d[4] for d in docs])
    for level in range(int(highest.max()) + 1):
        held = highest >= level
        bits[places(hashes[held], level, slices), columns[held, None]] = True
    return _rows(doc_ids=[[d[0] for d in docs]], texts=[[d[1] for d in docs]], sizes=[[d[2] for d in docs]],
                 slices=[np.packbits(bits, axis=1).tobytes()])


def _indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of signatures, and counts of documents by term, a part of them at a time."""
    waiting: dict[int, list] = {}
    found, documents, length = Counter(), 0, 0
    hashes = WordHashes()

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            held = terms(text)
            if not held:
                continue
            counts = Counter(held)
            documents, length = documents + 1, length + len(held)
            found.update(counts.keys())
            if len(found) > 500_000:
                yield _rows(term=list(found), df=list(found.values()))
                found.clear()
            if pd.isna(doc_id):
                continue
            # documents of a block differ in size by a third at most; large ones are few to a block
            size = len(counts)
            kind = int(3 * math.log2(size))
            docs = waiting.setdefault(kind, [])
            times = np.fromiter(counts.values(), np.int64, size)
            docs.append((int(doc_id), text_key(text), len(held), hashes.of(counts), levels(times)))
            if len(docs) >= max(8, min(BLOCK, 400_000 // size // 8 * 8)):
                yield _block(waiting.pop(kind))
    for docs in waiting.values():
        yield _block(docs)
    if found:
        yield _rows(term=list(found), df=list(found.values()))
    if documents:
        yield _rows(documents=[documents], length=[length])


def build_index(documents: DataFrame) -> DataFrame:
    """The stored index of documents: blocks of signatures, documents per term, and totals of each task.

    All texts are read once and whole.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return saved(docs.mapInPandas(_indexed, INDEX), "index")


def share(tf: np.ndarray | int, size: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied by, for tf occurrences in a document of relative size."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * size)


class Queries:
    """Weighted terms of some queries, and the corpus figures that document sizes are relative to."""

    def __init__(self, rows: list, documents: int, length: int):
        self.documents, self.length = documents, length
        self.items = sorted({r["item_id"] for r in rows})
        number = {item: i for i, item in enumerate(self.items)}
        self.terms = sorted({r["term"] for r in rows})
        known = {term: i for i, term in enumerate(self.terms)}
        self.weights = np.zeros(len(self.terms), np.int64)
        self.asked: list[list[int]] = [[] for _ in self.items]
        for r in rows:
            self.weights[known[r["term"]]] = r["weight"]
            self.asked[number[r["item_id"]]].append(known[r["term"]])
        self.hashes = WordHashes().of(self.terms)
        # every query's terms one after the other; each query has at least one
        self.flat, self.starts = np.concatenate(self.asked), np.cumsum([0, *map(len, self.asked[:-1])])

    def relative(self, sizes: np.ndarray) -> np.ndarray:
        return 100 - 90 + 90 * sizes * self.documents // self.length

    def bounds(self, sizes: np.ndarray, slices: bytes) -> np.ndarray:
        """Upper bounds of the scores in a block, one row for each query and one column for each document."""
        bits = np.frombuffer(slices, np.uint8).reshape(-1, -(-len(sizes) // 8))
        relative = self.relative(sizes)
        most = [share(2 ** k, relative) for k in range(int(sizes.max()).bit_length() + 1)]
        # what each term adds at most: the share at the highest level where it may stand
        added = np.zeros((len(self.terms), len(sizes)), np.int64)
        left = np.arange(len(self.terms))
        for level, highest in enumerate(most):
            at = places(self.hashes[left], level, len(bits))
            here = bits[at[:, 0]] & bits[at[:, 1]] & bits[at[:, 2]]
            some = here.any(axis=1)
            left, here = left[some], np.unpackbits(here[some], axis=1, count=len(sizes)).view(bool)
            if not len(left):
                break
            added[left] = np.where(here, self.weights[left, None] * highest, added[left])
        return np.add.reduceat(added[self.flat], self.starts, axis=0)


PAIRS = "block long, item_id long, doc long, text_key long, bound long, rest long"


def _pairs(blocks: DataFrame, queries, k: int, least: dict | None = None) -> DataFrame:
    """Documents of each block with the k highest bounds for a query, or all whose bound reaches least.

    rest is the highest bound of the block's other documents.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = queries.value
        for batch in batches:
            for block, ids, texts, sizes, slices in zip(*(batch[c] for c in ("block", "doc_ids", "texts", "sizes", "slices"))):
                bounds = asked.bounds(np.asarray(sizes), slices)
                order = np.argsort(-bounds, axis=1, kind="stable")
                ranked = np.take_along_axis(bounds, order, axis=1)
                if least is None:
                    kept = (ranked > 0) & (np.arange(len(sizes)) < k)
                else:
                    kept = ranked >= np.array([max(1, least.get(item, 1)) for item in asked.items])[:, None]
                query, rank = np.nonzero(kept)
                rest = np.pad(ranked, ((0, 0), (0, 1)))[np.arange(len(ranked)), kept.sum(axis=1)]
                yield pd.DataFrame({"block": block, "item_id": np.array(asked.items)[query], "doc": np.asarray(ids)[order[query, rank]],
                                    "text_key": np.asarray(texts)[order[query, rank]], "bound": ranked[query, rank], "rest": rest[query]})

    return blocks.mapInPandas(run, PAIRS)


def _scored(documents: DataFrame, pairs: DataFrame, queries) -> DataFrame:
    """Exact scores (item_id, doc_id, score) of pairs, from the whole texts of their documents only."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = queries.value
        number = {item: i for i, item in enumerate(asked.items)}
        for batch in batches:
            rows = []
            for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"]):
                held, key = terms(text), text_key(text)
                counts, relative = Counter(held), asked.relative(len(held))
                for item in {w["item_id"] for w in wanted if w["text_key"] == key}:
                    score = sum(int(asked.weights[t]) * int(share(counts[asked.terms[t]], relative))
                                for t in asked.asked[number[item]] if asked.terms[t] in counts)
                    rows.append((item, doc_id, score))
            yield pd.DataFrame(rows, columns=["item_id", "doc_id", "score"]).astype("int64")

    wanted = pairs.groupBy("doc").agg(F.collect_set(F.struct("item_id", "text_key")).alias("wanted"))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    met = among(docs, "doc_id", pairs.select("doc")).join(wanted, F.col("doc_id") == F.col("doc")).drop("doc")
    return met.mapInPandas(run, "item_id long, doc_id long, score long")


def query_terms(queries: DataFrame) -> DataFrame:
    """(item_id, term), once for each different term of a query."""
    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(set(terms(t))) for t in texts])

    asked = queries.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), split(F.col("text").cast("string")).alias("t"))
    return asked.select("item_id", F.explode("t").alias("term")).distinct()


def search(documents: DataFrame, queries: DataFrame, k: int = 10, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The k documents that score highest for each query.

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id, and only scores above 0 count.  A query or text that is NULL or
    has no terms finds nothing.  Rows without an id are not returned, though
    their texts count in the corpus figures.  Queries that share an id are
    one query.  Rows that repeat a doc_id each compete with their own text.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    index = build_index(documents)
    blocks = with_row_keys(index.where("slices is not null").select("doc_ids", "texts", "sizes", "slices"), "block")
    asked = saved(query_terms(queries), "terms")
    total = index.agg(F.coalesce(F.sum("documents"), F.lit(0)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("l")).first()
    counts = index.where("term is not null").join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.n + 2) / (2 * F.col("df") + 1)))
    passes = max(1, -(-asked.count() // terms_at_once))
    weighted = saved(asked.join(counts, "term").select("item_id", "term", weight.cast("long").alias("weight"),
                                                       F.pmod(F.xxhash64("item_id"), F.lit(passes)).alias("pass")), "queries")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long, rank int")
    for number in range(passes):
        rows = weighted.where(F.col("pass") == number).collect()
        if not rows:
            continue
        sent = spark.sparkContext.broadcast(Queries(rows, total.n, total.l))
        # the k best bounds overall are scored first; the k-th score is what others must be able to reach
        highest = Window.partitionBy("item_id").orderBy(F.desc("bound"), "doc")
        bounds = saved(_pairs(blocks, sent, k), "bounds")
        first = saved(bounds.withColumn("r", F.row_number().over(highest)).where(F.col("r") <= k).drop("r"), "first")
        scores = _scored(documents, first, sent).withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
        least = {r.item_id: r.score for r in scores.select("item_id", "score").collect()}
        reached = spark.createDataFrame([(item, least.get(item, 1)) for item in sent.value.items], "item long, least long")
        able = bounds.join(F.broadcast(reached), F.col("item_id") == F.col("item"))
        # only blocks that may hold more such documents are looked through again
        again = able.where("rest >= least").select(F.col("block").alias("_block")).distinct()
        more = _pairs(blocks.join(again, F.col("block") == F.col("_block"), "left_semi"), sent, k, least)
        able = saved(able.where("bound >= least").select(*more.columns).union(more).drop("rest").distinct(), "candidates")
        found = found.union(_scored(documents, able, sent).where("score > 0")
                            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
    return found.select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents nearest to each benchmark item."""
    return search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
