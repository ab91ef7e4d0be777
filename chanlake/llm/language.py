"""Language identification with a byte convolutional network trained in numpy.

Filters of several widths run over a fixed-length window of UTF-8 bytes; the
largest response of each filter feeds a softmax over the languages.  Every
window of a text votes, weighted by the bytes it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm.shared import read

WINDOW, WIDTHS, FILTERS = 128, (2, 3, 4), 16
TRAINING_ROWS, STEPS, BATCH, RATE = 6_000, 400, 256, 0.01
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """Whether a text has a letter; numerals such as ½ or ① are none."""
    return any(map(str.isalpha, text))


def windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole texts cut into windows: (windows as bytes, each text's first window, bytes held).

    Padding is zero bytes.  Texts must not be empty.
    """
    parts, counts, held = [], [], []
    for text in texts:
        data = text.lower().encode("utf-8", "replace")
        n = -(-len(data) // WINDOW)
        parts.append(data.ljust(n * WINDOW, b"\0"))
        counts.append(n)
        held.extend([WINDOW] * (n - 1) + [len(data) - (n - 1) * WINDOW])
    cut = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, WINDOW)
    return cut, np.cumsum([0, *counts[:-1]]), np.array(held, np.float32)


class ByteNetwork:
    """Multi-width filters, max pooling and softmax over labels."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        for table in self.filters.values():
            table[:, 0] = 0
        self.dense = np.zeros((len(WIDTHS) * FILTERS + 1, len(labels)), np.float32)

    def fit(self, cut: np.ndarray, target: np.ndarray, seed: int = 11) -> "ByteNetwork":
        """Train by Adam on windows and their labels' positions."""
        rng = np.random.default_rng(seed)
        weights = [*self.filters.values(), self.dense]
        first, second = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
        for step in range(1, STEPS + 1):
            pick = rng.integers(0, len(cut), BATCH)
            x, y, each = cut[pick].astype(np.int64), target[pick], np.arange(BATCH)
            # half of the windows are shortened, as texts can be a few words
            keep = np.where(rng.random(BATCH) < 0.5, WINDOW, rng.integers(6, WINDOW, BATCH))
            x[np.arange(WINDOW) >= keep[:, None]] = 0
            pooled, tops = [], []
            for w, table in self.filters.items():
                out = sum(table[i][x[:, i:WINDOW - w + 1 + i]] for i in range(w))
                tops.append(out.argmax(axis=1))
                pooled.append(out.max(axis=1))
            features = np.concatenate([*pooled, np.ones((BATCH, 1), np.float32)], axis=1)
            error = self._softmax(features @ self.dense)
            error[each, y] -= 1
            error /= BATCH
            back = error @ self.dense.T
            slopes = []
            for k, (w, table) in enumerate(self.filters.items()):
                slope = np.zeros_like(table)
                for i in range(w):
                    np.add.at(slope[i], (x[each[:, None], tops[k] + i], np.arange(FILTERS)),
                              back[:, k * FILTERS:(k + 1) * FILTERS])
                slope[:, 0] = 0
                slopes.append(slope)
            slopes.append(features.T @ error + 1e-4 * self.dense)
            if step == 1:  # the dense layer starts at zero, which would hold the filters still
                self.dense += rng.normal(0, 0.1, self.dense.shape).astype(np.float32)
            for weight, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                weight -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        powers = np.exp(scores - scores.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def pairs(self) -> dict[int, list[np.ndarray]]:
        """Filter responses to every two neighbouring bytes, so that a window needs half the look-ups."""
        return {w: [(t[i][None, :] + t[i + 1][:, None]).reshape(65536, FILTERS) if i + 1 < w else t[i]
                    for i in range(0, w, 2)] for w, t in self.filters.items()}

    def log_probabilities(self, cut: np.ndarray, pairs: dict[int, list[np.ndarray]]) -> np.ndarray:
        """Log probability of every label for every window."""
        out = []
        for start in range(0, len(cut), 256):
            x = cut[start:start + 256].astype(np.int64)
            two = x[:, :-1] + 256 * x[:, 1:]
            pooled = []
            for w, tables in pairs.items():
                n = WINDOW - w + 1
                response = np.take(tables[0], two[:, :n], axis=0)
                for i, table in enumerate(tables[1:], 1):
                    response += np.take(table, (two if len(table) > 256 else x)[:, 2 * i:2 * i + n], axis=0)
                pooled.append(response.max(axis=1))
            features = np.concatenate([*pooled, np.ones((len(x), 1), np.float32)], axis=1)
            out.append(np.log(self._softmax(features @ self.dense) + 1e-9))
        return np.concatenate(out)


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Fit the network on about 'rows' labelled texts (columns doc_id, text, lang); None without any.

    The sample is the rows whose hashed id lies below the share that gives so
    many, however many tasks there are, and every window of their texts.
    """
    labelled = labelled.where("lang is not null and text is not null")
    share = min(1.0, rows / max(1, labelled.count()))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 30))
    sample = [r for r in labelled.where(place < int(share * (1 << 30))).select("lang", "text").collect() if has_letter(r["text"])]
    if not sample:
        return None
    sample.sort()
    labels = sorted({r["lang"] for r in sample})
    cut, starts, _ = windows([r["text"] for r in sample])
    target = np.repeat([labels.index(r["lang"]) for r in sample], np.diff([*starts, len(cut)]))
    return ByteNetwork(labels).fit(cut, target)


def predict(network: ByteNetwork | None) -> Column:
    """Column function over text: struct of lang_pred and score, from all windows of the text."""
    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = network and network.pairs()
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            known = [i for i, t in enumerate(texts) if network and t and has_letter(t)]
            for start in range(0, len(known), 500):
                some = known[start:start + 500]
                cut, starts, held = windows([texts.iloc[i] for i in some])
                votes = np.add.reduceat(network.log_probabilities(cut, pairs) * held[:, None], starts)
                chance = network._softmax(votes / np.add.reduceat(held, starts)[:, None])
                out.loc[some, "lang_pred"] = np.array(network.labels, object)[chance.argmax(axis=1)]
                out.loc[some, "score"] = chance.max(axis=1).astype("float64")
            yield out

    return run("text")


def identify_languages(documents: DataFrame) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones.

    Returns doc_id, held_out, lang_pred and score, one row per input row.
    Documents whose crc32(doc_id) leaves 2 when divided by 4 are held out:
    nothing is learnt from them.  A text that is NULL or has no letter is
    'und' with score 0, and so is every text if nothing is labelled.  Only
    the text decides; other columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents.select("doc_id", "text", F.col("lang").cast("string").alias("lang"), held_out.alias("held_out"))
    network = train(docs.where("not held_out and doc_id is not null"))
    return docs.select("doc_id", "held_out", predict(network).alias("found")).select("doc_id", "held_out", "found.*")


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of the documents table."""
    return identify_languages(read(spark, tables_dir, "documents"))
