"""Token sequences written as binary shards in training order.

Texts become token ids, packed into sequences of a fixed length.  A keyed
Feistel permutation gives every sequence its place (slot) among all of them,
without sorting or a table: sequence and slot follow from each other.  Shards
hold consecutive slots of a fixed number of bytes, so training reads them
front to back and resumes at any slot.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import read, saved, scrambled
from chanlake.session import work_dir

LENGTH = 1024
SHARD_SEQUENCES = 8192
RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ids are below 65,536, so two bytes hold one.
DTYPE = np.dtype("u2")
# Longer texts are encoded in pieces of about so many characters, as a list of ids takes far more memory than its text.
PIECE = 100_000
_GAP = re.compile(r"\S ")


class Tokenizer:
    """Byte-level BPE from a file of ranks; the first free id ends a document."""

    def __init__(self, ranks: bytes):
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
        self.end = len(known)
        if self.end >= 65_536:
            raise ValueError("token ids must fit two bytes")
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})

    def _encode(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def _pieces(self, text: str) -> Iterator[str]:
        """The text in pieces whose ids, one after the other, are the whole text's.

        No token spans a space that follows a visible character.
        """
        start = 0
        while len(text) - start > PIECE and (gap := _GAP.search(text, start + PIECE - 1)):
            yield text[start:gap.start() + 1]
            start = gap.start() + 1
        yield text[start:]

    def encode(self, text: str) -> bytes:
        """The whole text's ids as bytes."""
        return b"".join(map(self._encode, self._pieces(text)))

    def count(self, text: str) -> int:
        """How many ids the whole text has."""
        return sum(len(self.encoding.encode_ordinary(piece)) for piece in self._pieces(text))

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())


@lru_cache(maxsize=1)
def tokenizer_of(ranks: bytes) -> Tokenizer:
    """The tokenizer of these ranks, kept from one task to the next."""
    return Tokenizer(ranks)


class Permutation:
    """Keyed one-to-one order of the numbers 0 to size - 1."""

    ROUNDS = 6

    def __init__(self, size: int, key: int):
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = scrambled(np.arange(1, self.ROUNDS + 1, dtype=np.uint64) + np.uint64(key * 1_000_003 % 2**63))

    def _walk(self, numbers: np.ndarray, once) -> np.ndarray:
        # the network permutes a power of two; numbers beyond size go on until they are back inside
        out = once(np.asarray(numbers, np.uint64))
        while (outside := out >= self.size).any():
            out[outside] = once(out[outside])
        return out.astype(np.int64)

    def slots(self, sequences: np.ndarray) -> np.ndarray:
        def once(x):
            left, right = x >> self.half, x & self.mask
            for key in self.keys:
                left, right = right, left ^ (scrambled(right ^ key) & self.mask)
            return (left << self.half) | right

        return self._walk(sequences, once)

    def sequences(self, slots: np.ndarray) -> np.ndarray:
        """The inverse of slots."""
        def once(x):
            left, right = x >> self.half, x & self.mask
            for key in self.keys[::-1]:
                left, right = right ^ (scrambled(left ^ key) & self.mask), left
            return (left << self.half) | right

        return self._walk(slots, once)


def _packed(batches: Iterator[pd.DataFrame], tokenizer: Tokenizer, length: int) -> Iterator[tuple[bytes, list[int]]]:
    """Sequences of the texts one after the other, with the ids of the documents in them."""
    end, width = np.array([tokenizer.end], DTYPE).tobytes(), length * DTYPE.itemsize
    held, ids = b"", []
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            if not text:
                continue
            held += tokenizer.encode(text) + end
            if not pd.isna(doc_id):
                ids.append(int(doc_id))
            at = 0
            while len(held) - at >= width:
                yield held[at:at + width], ids
                at += width
                ids = ids[-1:] if at < len(held) and not pd.isna(doc_id) else []
            held = held[at:]
    if held:
        yield held + end * ((width - len(held)) // DTYPE.itemsize), ids


def write_shards(documents: DataFrame, root: str, ranks_path: str, key: int = 1, length: int = LENGTH,
                 shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Write all texts as sequences of token ids below root, in a keyed random order.

    documents must come from a stored table: it is read twice, first to count
    the sequences of each task, then to write them, and a task that finds
    another number of sequences fails.  Returns slot, sequence, shard (file
    name), position (in bytes) and doc_ids, one row per sequence.  A text
    that is NULL or empty gives no tokens; a row without doc_id is written
    but not listed.  Repeated rows are written each time.  The last sequence
    of a task is filled up with the end token.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(ranks.value)
        # every text is followed by the end token
        tokens = sum(tokenizer.count(text) + 1 for batch in batches for text in batch["text"] if text)
        yield pd.DataFrame({"task": [TaskContext.get().partitionId()], "n": [-(-tokens // length)]})

    # one row per task
    counts = {r["task"]: r["n"] for r in docs.select("text").mapInPandas(count, "task int, n long").collect()}
    offsets, total = {}, 0
    for task in sorted(counts):
        offsets[task] = total
        total += counts[task]
    order = Permutation(total, key)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        done, rows = 0, []

        def frame() -> pd.DataFrame:
            numbers = np.arange(offsets[task] + done - len(rows), offsets[task] + done)
            return pd.DataFrame({"slot": order.slots(numbers), "sequence": numbers,
                                 "doc_ids": [r[1] for r in rows], "tokens": [r[0] for r in rows]})

        for row in _packed(batches, tokenizer_of(ranks.value), length):
            rows.append(row)
            done += 1
            if len(rows) == 2000:
                yield frame()
                rows = []
        if done != counts.get(task, 0):
            raise RuntimeError("the documents changed while they were written; write them to a table first")
        if rows:
            yield frame()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = arrow_fs.FileSystem.from_uri(root)
        filesystem.create_dir(base, recursive=True)
        name = out = part = None

        def close() -> None:
            out.close()
            filesystem.move(part, f"{base}/{name}")

        for batch in batches:
            shards = [shard_name(s // shard_sequences) for s in batch["slot"]]
            for shard, tokens in zip(shards, batch["tokens"]):
                if shard != name:
                    if out:
                        close()
                    name, part = shard, f"{base}/{shard}.{uuid.uuid4().hex}.part"
                    out = filesystem.open_output_stream(part)
                out.write(tokens)
            yield pd.DataFrame({"slot": batch["slot"], "sequence": batch["sequence"], "shard": shards,
                                "position": batch["slot"] % shard_sequences * length * DTYPE.itemsize,
                                "doc_ids": batch["doc_ids"]})
        if out:
            close()

    placed = docs.mapInPandas(place, "slot long, sequence long, doc_ids array<long>, tokens binary")
    shards = max(1, -(-total // shard_sequences))
    in_order = (placed.repartitionById(shards, F.floor(F.col("slot") / shard_sequences).cast("int"))
                .sortWithinPartitions("slot"))
    return saved(in_order.mapInPandas(write, "slot long, sequence long, shard string, position long, doc_ids array<long>"), "slots")


def shard_name(number: int) -> str:
    return f"shard-{number:06d}.bin"


def read_sequences(root: str, start: int = 0, length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES) -> Iterator[np.ndarray]:
    """Sequences from slot start on, in training order."""
    filesystem, base = arrow_fs.FileSystem.from_uri(root)
    shard, skip = divmod(start, shard_sequences)
    while filesystem.get_file_info(path := f"{base}/{shard_name(shard)}").type == arrow_fs.FileType.File:
        with filesystem.open_input_file(path) as file:
            file.seek(skip * length * DTYPE.itemsize)
            while data := file.read(length * DTYPE.itemsize):
                yield np.frombuffer(data, DTYPE)
        shard, skip = shard + 1, 0


def ranks_file(folder: str | None = None) -> str:
    """The tokenizer's ranks in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def shared_folder(spark: SparkSession) -> str:
    """A new folder for shards below the shared checkpoint folder, as a URI."""
    root = work_dir(spark, "shards")
    return root if "://" in root or root.startswith("file:") else f"file://{root}"


def write_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table as shards in training order; where each sequence lies."""
    return write_shards(read(spark, tables_dir, "documents"), shared_folder(spark), ranks_file())
