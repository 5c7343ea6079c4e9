"""The dataset's hash tree against a plain version that sorts and hashes level by level."""

from __future__ import annotations

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest
from quarry.llm.manifest import checked_copy, verified_documents
from tests.conftest import data_root

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    fields = [*row[:4], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])


def tree(nodes):
    """Root, and for each node the (left, right) neighbours of its way up."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, at in zip(ways, places):
            way.append((nodes[at - at % 3:at], nodes[at + 1:at - at % 3 + 3]))
        nodes, places = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [at // 3 for at in places]
    return nodes[0], ways


def plain(rows):
    """rows: (doc_id, source, lang, n_chars, text) with one row per id, in any order."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r[0] is not None, r[0] or 0))
        trees[name] = tree([leaf_of(r, r[4]) for r in sources[name]])
    root, tops = tree([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        subroot, ways = trees[name]
        for row, way in zip(sources[name], ways):
            text = row[4]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0 and text is not None:
                text = text.replace("\n", "")
            node, way = leaf_of(row, text), way + top
            for left, right in way:
                node = h(*left, node, *right)
            out.append((row[0], leaf_of(row, row[4]), subroot, root, h(*[x for left, right in way for x in left + right]), node, node == root))
    return sorted(out, key=str)


def found(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def damaged():
    lost = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    return F.when(lost, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))


@pytest.mark.parametrize("levels", [1, 2, 9])
def test_matches_a_plain_tree(spark, levels):
    """Few levels at once give trees of many runs and tables."""
    pick = random.Random(1)
    ids = pick.sample(range(-70000, 200000), 150) + [2 ** 62 + 5, 2 ** 62 + 6, -2 ** 62, None]
    rows = [(i, pick.choice(["a", "a", "a", "b", "É", None]), pick.choice(["en", None]), 3, pick.choice(["x\ny", "xy", "", None, "é\n" * 9])) for i in ids]
    rows += [(1, "only", None, None, "z\nz"), (2, "", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert found(verified_documents(docs, damaged(), levels)) == plain(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_tables_match_a_plain_tree(spark, scale):
    folder = os.path.join(data_root(), scale)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    assert found(checked_copy(spark, folder)) == plain(rows)


def test_repeated_rows_and_ids(spark):
    row, other = (1, "a", None, 1, "x"), (1, "a", None, 1, "y")
    rest = [(i, "a", None, 1, "z") for i in range(2, 9)]
    docs = spark.createDataFrame([row] * 500 + [other] + rest, SCHEMA)
    rows = verified_documents(docs).collect()
    kept = min(row, other, key=lambda r: leaf_of(r, r[4]))
    assert len(rows) == 508 and {r.root for r in rows} == {plain([kept, *rest])[0][3]}
    assert {r.leaf: r.verified for r in rows} == {leaf_of(r, r[4]): r is kept or r in rest for r in (row, other, *rest)}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None, None, "clash", 5)], SCHEMA + ", node string, at int")
    result = verified_documents(one).first()
    assert result.leaf == result.subroot == result.root == result.folded_root and result.proof_sha256 == h()
    assert verified_documents(one.limit(0)).collect() == []


def test_ranks_count_the_ids_before():
    for count in (1, 30, 4095, 4096, 60000, 65536):
        places = np.sort(np.random.default_rng(count).choice(65536, count, replace=False))
        container = manifest.packed(places)
        assert len(container) <= 8192
        assert (manifest.ranks(container, places) == np.arange(count)).all()
