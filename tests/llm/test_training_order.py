"""Token shards: exact round trip, order and resuming."""

import random
import tracemalloc

import numpy as np
import pytest

from chanlake.llm import training_order as order


@pytest.fixture(scope="module")
def tokenizer():
    with open(order.ranks_file(), "rb") as file:
        return order.Tokenizer(file.read())


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_every_slot_is_taken_once(size):
    numbers = np.arange(size)
    permutation = order.Permutation(size, key=9)
    slots = permutation.slots(numbers)
    assert sorted(slots.tolist()) == numbers.tolist()
    assert permutation.sequences(slots).tolist() == numbers.tolist()
    if size > 100:
        assert slots.tolist() != order.Permutation(size, key=10).slots(numbers).tolist()


def test_word_by_word_ids_equal_those_of_the_whole_text(tokenizer):
    rng = random.Random(1)
    pieces = ["word", " ", " ", "  ", "\n", " \n", "don't", "12", "é", "!?", "\t", "\u00a0", "a b", "'s", "Ünï"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 12)))
        assert tokenizer.encode(text) == tokenizer._encode(text), repr(text)


def test_long_texts_are_encoded_in_pieces(tokenizer, monkeypatch):
    rng = random.Random(3)
    pieces = ["word", " ", " ", "  ", "\n", " \n", "don't", "12", "é", "!?", "\u00a0", "\x1c", "a b", "'s", "ÜNï"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(2000)]
    whole = [tokenizer._encode(text) for text in texts]
    monkeypatch.setattr(order, "PIECE", 5)
    assert any(len(list(tokenizer._pieces(text))) > 5 for text in texts)
    assert [tokenizer.encode(text) for text in texts] == whole
    assert [2 * tokenizer.count(text) for text in texts] == [len(ids) for ids in whole]


def test_nothing_of_the_texts_stays_in_memory(tokenizer):
    text = " ".join(f"w{i}" for i in range(50_000))
    tracemalloc.start()
    assert len(tokenizer.encode(text)) == 2 * tokenizer.count(text)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 100_000


def test_round_trip(spark, tokenizer, tmp_path):
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["alpha", "beta", "größe", "x\ny"], k=rng.randint(1, 300))) for i in range(300)}
    rows = [(i, t, "x") for i, t in texts.items()] + [(400, None, "x"), (401, "", "x"), (None, "no id", "x"), (402, "long " * 40_000, "x")]
    folder = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, slot string").repartition(5).write.parquet(folder)
    root = f"file://{tmp_path}/shards"
    placed = order.write_shards(spark.read.parquet(folder), root, order.ranks_file(), length=64, shard_sequences=100).collect()
    stored = list(order.read_sequences(root, length=64, shard_sequences=100))
    assert len(stored) == len(placed) and all(len(s) == 64 for s in stored)
    ids = np.concatenate([stored[r.slot] for r in sorted(placed, key=lambda r: r.sequence)])
    ends = np.flatnonzero(ids == tokenizer.end)
    found = [tokenizer.decode(part[part != tokenizer.end]) for part in np.split(ids, ends)]
    assert sorted(t for t in found if t) == sorted(t for _, t, _ in rows if t)
    assert {i for r in placed for i in r.doc_ids} == {i for i, t, _ in rows if t and i is not None}
    resumed = list(order.read_sequences(root, start=250, length=64, shard_sequences=100))
    assert all((a == b).all() for a, b in zip(resumed, stored[250:])) and len(resumed) == len(stored) - 250


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path / "documents")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(folder)
    assert order.write_shards(spark.read.parquet(folder), f"file://{tmp_path}/none", order.ranks_file()).count() == 0
