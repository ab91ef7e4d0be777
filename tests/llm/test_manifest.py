"""The Merkle manifest against plain hashing of the same rows."""

import hashlib
import zlib

from pyspark.sql import functions as F

from chanlake.llm.manifest import build_manifest, leaf_hash, verify


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, source, lang, n_chars, text = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The top of the tree over nodes and each one's siblings as (comes before, hash)."""
    paths = [[] for _ in nodes]
    level = 0
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            other = i >> level ^ 1
            path.append((i >> level & 1, nodes[other] if other < len(nodes) else ""))
        nodes, level = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], level + 1
    return nodes[0], paths


def expected(rows, tampered):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    langs = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    tops, paths = {}, {}
    for lang in langs:
        trees[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        tops[lang], paths[lang] = climb([leaf(r) for r in trees[lang]])
    root, above = climb([tops[lang] for lang in langs])
    out = []
    for lang, crown in zip(langs, above):
        for row, path in zip(trees[lang], paths[lang]):
            folded = leaf(row, tampered(row[0]))
            for before, other in path + crown:
                folded = digest(other, folded) if before else digest(folded, other)
            out.append((row[0], leaf(row), tops[lang], root, "".join(o for _, o in path + crown), folded, folded == root))
    return sorted(out, key=repr)


def manifest_of(spark, rows, stride):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("position", F.lit("an extra column"))
    claimed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, leaf_hash(n_chars=F.col("n_chars") + 1))
    got = verify(*build_manifest(docs, claimed, stride)).collect()
    return sorted([(r.doc_id, *[bytes(v).hex() for v in (r.leaf, r.subroot, r.root)],
                    "".join(bytes(s).hex() for s in r.siblings if s), bytes(r.folded).hex(), r.verified) for r in got], key=repr)


def test_every_row_climbs_to_the_root(spark):
    # invented rows: NULLs, repeated rows and ids, a lone language, an odd number of leaves
    langs = ["en"] * 40 + ["de"] * 7 + [None] * 3 + ["é"] + ["a b"] * 2
    rows = [(i, f"s{i % 3}", lang, i * 2 if i % 5 else None, f"text {i}" * (i % 4) if i % 6 else None) for i, lang in enumerate(langs)]
    rows += [rows[3], rows[3], (None, None, "en", None, None), (3, "s", "en", 1, "another text"), (99, "s", "en", 1, "x" * 500_000)]

    def tampered(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0

    for stride in (2, 12):
        assert manifest_of(spark, rows, stride) == expected(rows, tampered)


def test_one_row_and_no_rows(spark):
    row = (1, "s", "en", 4, "text")
    assert manifest_of(spark, [row], 12) == expected([row], lambda _: False)
    assert manifest_of(spark, [], 12) == []
