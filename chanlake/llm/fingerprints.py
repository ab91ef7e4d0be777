"""Document fingerprints from closed syncmers.

A text's anchors are its k-mers (runs of K characters) whose least inner
s-mer stands first or last among them.  Whether a k-mer is an anchor depends
on its own characters only, so an edit elsewhere neither adds nor removes
it, and shared passages carry the same anchors at a constant distance.  A
fingerprint is the list of a text's least distinct anchor hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import read, scrambled

K, S = 12, 4
SIZE, DIGITS = 64, 8
DOCS_PER_PARTITION = 5_000


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(positions, 64-bit hashes) of a text's closed syncmers, in text order.

    A text with no anchor (shorter than K characters, say) has one at 0 for
    the whole text; an empty text has none.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(chars) >= K:
        inner = chars[:len(chars) - S + 1].copy()
        for i in range(1, S):
            inner *= np.uint64(0x100000001B3)
            inner += chars[i:len(chars) - S + 1 + i]
        inner = scrambled(inner)
        # least of K - S + 1 = 9 neighbours, by doubling
        least, width = inner, 1
        while 2 * width <= K - S + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if rest := K - S + 1 - width:
            least = np.minimum(least[:-rest], least[rest:])
        found = np.flatnonzero((least == inner[:len(least)]) | (least == inner[K - S:]))
        if len(found):
            parts = [inner[found + i] for i in range(0, K - S + 1, S)]
            return found, scrambled(parts[0] * np.uint64(3) + parts[1] * np.uint64(5) + parts[2] * np.uint64(7))
    whole = hashlib.sha256(text.encode("utf-8", "surrogatepass")).digest()[:8]
    return np.zeros(min(1, len(text)), np.int64), np.frombuffer(whole, np.uint64)[:len(text)]


def fingerprint(text: str) -> str:
    """The least SIZE anchor hashes, ascending, as hexadecimal digits ('' for an empty text)."""
    hashes = anchors(text)[1] >> np.uint64(64 - 4 * DIGITS)
    return np.unique(hashes)[:SIZE].astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of anchors that two fingerprints' texts have in common, 0 to 1."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (one, other))
    least = np.union1d(a, b)[:SIZE]
    return float(np.isin(least, np.intersect1d(a, b)).sum() / len(least))


def anchor_positions(documents: DataFrame) -> DataFrame:
    """(doc_id, position, anchor) of every anchor of every text, to match passages by position."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                where, hashes = anchors(text or "")
                yield pd.DataFrame({"doc_id": pd.array([doc_id] * len(where), dtype="Int64"),
                                    "position": where, "anchor": hashes.view(np.int64)})

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInPandas(run, "doc_id long, position long, anchor long")


def _with_next(docs: DataFrame) -> DataFrame:
    """Deal documents to tasks by descending id; each task also gets the document after its last one.

    Adds 'part' (the task) and 'after' (true for that extra row).
    """
    count = docs.count()
    parts = max(1, round(count / DOCS_PER_PARTITION))
    inner = [i / parts for i in range(1, parts)]
    bounds = np.array(sorted(set(docs.approxQuantile("doc_id", inner, 0.1 / parts))) if inner else [], np.float64)

    def part(ids: pd.Series) -> np.ndarray:
        # descending ids; rows without an id come last
        values = pd.to_numeric(ids).astype("float64").fillna(-np.inf).to_numpy()
        return len(bounds) - np.searchsorted(bounds, values, side="right")

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(part(ids), dtype="int32")

    # one row per part
    firsts = [(r[0], r[1]) for r in docs.groupBy(part_of("doc_id").alias("part"))
              .agg(F.max("doc_id")).orderBy("part").collect()]
    also = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def parts_of(ids: pd.Series) -> pd.Series:
        known = [None if pd.isna(i) else int(i) for i in ids]
        return pd.Series([[int(p), also[i]] if i in also else [int(p)] for p, i in zip(part(ids), known)])

    dealt = docs.select("doc_id", "text", F.posexplode(parts_of("doc_id")).alias("after", "part"))
    return (dealt.withColumn("after", F.col("after") > 0).repartitionById(len(bounds) + 1, F.col("part"))
            .sortWithinPartitions("part", "after", F.desc_nulls_last("doc_id"), "text"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for batch in batches:
        rows = []
        for doc_id, text, after, part in zip(batch["doc_id"], batch["text"], batch["after"], batch["part"]):
            text = text or ""
            now = (doc_id, text, after, part, fingerprint(text))
            if last and not last[2] and last[3] == part:
                old, half = last[1], len(last[1]) // 2
                edited = old[:len(old) - half] + text[:half]
                mark = fingerprint(edited)
                rows.append((last[0], len(old), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                             last[4], mark, likeness(last[4], mark), likeness(last[4], now[4])))
            last = now
        out = pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])
        yield out.astype({"doc_id": "Int64", "n_chars": "int64", "near_edited": "float64", "near_next": "float64"})


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and a half-replaced copy of it, and compare them.

    The copy's last half (rounded down) is replaced by as many first
    characters of the next document in descending doc_id order, the first
    one following the last.  Returns one row per input row: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to
    the copy) and near_next (to the next document).  A NULL text counts as
    empty; two empty texts are alike.  Rows without doc_id come last, equal
    ids are ordered by text.  Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_next(docs).mapInPandas(_compared, RESULT)


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of the documents table and of its half-replaced copies."""
    return compare_with_edits(read(spark, tables_dir, "documents"))
