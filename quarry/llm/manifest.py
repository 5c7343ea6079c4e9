"""A hash tree over a dataset, with which any document can be checked against one root hash.

Each document is a leaf. The leaves of a source, by ascending id, form a tree in which every three neighbours are hashed
into their parent; the sources' roots form the tree above.

No source is sorted to find where its leaves belong. Tasks turn the ids they hold into bitmaps of 65,536 ids, compressed
where few are set; these are merged per source, with a directory of how many ids come before each. A document's place is then
the number of ids set before its own. Runs of 3^9 places are hashed together in an array that has a slot for each, which
makes nine levels at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import stored

FANOUT = 3
LEVELS = 9  # hashed at once, in runs of 3^9 places
CONTAINER = 1 << 16  # ids that share all but their last 16 bits
NO_ID = np.iinfo(np.int64).min
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_hash(text: Column) -> Column:
    """Hash of a document with the given text. Each field is ``-`` or its length in bytes, a colon and the value, so no two
    different documents have the same input."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[field(text if name == "text" else F.col(name)) for name in FIELDS]), 256)


def numbered(frame: DataFrame, column: str, number: str) -> DataFrame:
    """Rows numbered from 0 in the order of a column, NULL first, without a task that sees them all."""
    rows = stored(frame.orderBy(column).withColumn("mark", F.monotonically_increasing_id()), "numbered")
    # A mark is the number of the row's partition, followed by 33 bits for its place there.
    parts = rows.groupBy(F.shiftright("mark", 33).alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = parts.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    return (rows.join(F.broadcast(before), F.shiftright("mark", 33) == F.col("part"))
            .withColumn(number, F.col("before") + F.col("mark") % (1 << 33)).drop("mark", "part", "before"))


# Bitmaps of ids.

def packed(places: np.ndarray) -> bytes:
    """A container's sorted places: two bytes for each, or one bit for every possible place if that is shorter."""
    if len(places) * 16 < CONTAINER:
        return places.astype("<u2").tobytes()
    bits = np.zeros(CONTAINER, bool)
    bits[places] = True
    return np.packbits(bits, bitorder="little").tobytes()


def unpacked(container: bytes) -> np.ndarray:
    if len(container) * 8 < CONTAINER:
        bits = np.zeros(CONTAINER, bool)
        bits[np.frombuffer(container, "<u2")] = True
        return bits
    return np.unpackbits(np.frombuffer(container, np.uint8), bitorder="little").astype(bool)


def ranks(container: bytes, places: np.ndarray) -> np.ndarray:
    """How many ids are set before each place."""
    words = np.packbits(unpacked(container), bitorder="little").view("<u8")
    directory = np.concatenate([[0], np.bitwise_count(words).cumsum(dtype=np.int64)])
    word, bit = np.divmod(places, 64)
    below = words[word] & ((np.uint64(1) << bit.astype(np.uint64)) - np.uint64(1))
    return directory[word] + np.bitwise_count(below)


def id_index(rows: DataFrame) -> DataFrame:
    """Per tree and container: its ids as a bitmap, how many ids the tree has ``before`` it and in all (``count``)."""
    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            tree, ids = np.unique(np.stack([batch.column("tree"), batch.column("id")]), axis=1)
            starts = np.flatnonzero(np.r_[True, (np.diff(tree) != 0) | (np.diff(ids // CONTAINER) != 0)])
            bits = [packed(part % CONTAINER) for part in np.split(ids, starts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(tree[starts]), pa.array(ids[starts] // CONTAINER), pa.array(bits, pa.binary())],
                                             ["tree", "container", "bits"])

    def merged(group: pa.Table) -> pa.Table:
        bits = np.zeros(CONTAINER, bool)
        for part in group["bits"].to_pylist():
            bits |= unpacked(part)
        places = np.flatnonzero(bits)
        return pa.table({"tree": group["tree"][:1], "container": group["container"][:1],
                         "bits": pa.array([packed(places)], pa.binary()), "ids": pa.array([len(places)])})

    index = (rows.select("tree", "id").mapInArrow(collected, "tree bigint, container bigint, bits binary")
             .groupBy("tree", "container").applyInArrow(merged, "tree bigint, container bigint, bits binary, ids bigint"))
    tree = Window.partitionBy("tree")
    return index.select("tree", "container", "bits", (F.sum("ids").over(tree.orderBy("container")) - F.col("ids")).alias("before"),
                        F.sum("ids").over(tree).alias("count"))


def placed(rows: DataFrame) -> DataFrame:
    """Add each row's place ``at`` among the ids of its tree, and the tree's ``count``. Rows of one id share a place."""
    def look_up(group: pa.Table, index: pa.Table) -> pa.Table:
        before, count = index["before"][0].as_py(), index["count"][0].as_py()
        at = before + ranks(index["bits"][0].as_py(), group["id"].to_numpy() % CONTAINER)
        return group.drop_columns(["id", "container"]).append_column("at", pa.array(at)).append_column(
            "count", pa.array(np.full(len(at), count)))

    schema = rows.drop("id").withColumns({"at": F.lit(0).cast("bigint"), "count": F.lit(0).cast("bigint")}).schema
    groups = rows.withColumn("container", F.shiftright("id", 16)).groupBy("tree", "container")
    return groups.cogroup(id_index(rows).groupBy("tree", "container")).applyInArrow(look_up, schema)


# Trees. A node has a tree, its place ``at`` on its level, its hash ``node`` and the number of nodes on the level.

def run_levels(run: pa.Table, most: int) -> tuple[list[list[str]], list[int]]:
    """A run's nodes by place, and up to ``most`` levels above them; and each row's place in the run. Of several nodes in one
    place, the smallest counts."""
    places = [at - run["run"][0].as_py() * FANOUT ** most for at in run["at"].to_pylist()]
    slots = [""] * (max(places) + 1)
    for at, node in zip(places, run["node"].to_pylist()):
        slots[at] = min(node, slots[at] or node)
    levels, count = [slots], run["count"][0].as_py()
    while count > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
        count = -(-count // FANOUT)
    return levels, places


def paths(levels: list[list[str]], above: str) -> list[str]:
    """Each lowest node's way to the root: per level the nodes beside its own, whose place is a ``|``, then a comma."""
    found = [above]
    for level in reversed(levels[:-1]):
        found = ["".join(level[i - i % FANOUT:i]) + "|" + "".join(level[i + 1:i - i % FANOUT + FANOUT]) + "," + found[i // FANOUT]
                 for i in range(len(level))]
    return found


def folded(node: str, path: str) -> str:
    """The root that follows from a node and the nodes beside its way."""
    for level in path.split(",")[:-1]:
        left, right = level.split("|")
        node = digest(left + node + right)
    return node


def runs(nodes: DataFrame, levels: int):
    return nodes.withColumn("run", F.expr(f"at div {FANOUT ** levels}")).groupBy("tree", "run")


def climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, and above them one node for each run, until every tree has one node."""
    def joined(run: pa.Table) -> pa.Table:
        return pa.table({"tree": run["tree"][:1], "at": run["run"][:1], "node": run_levels(run, levels)[0][-1],
                         "count": [-(-run["count"][0].as_py() // FANOUT ** levels)]})

    tables = [nodes]
    while not tables[-1].where("count > 1").isEmpty():
        below = runs(tables[-1].select("tree", "at", "node", "count"), levels)
        tables.append(stored(below.applyInArrow(joined, "tree bigint, at bigint, node string, count bigint"), "tree-nodes"))
    return tables


def descend(tables: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """From the paths of the last table's runs (tree, run, path) to those of the first table's nodes, which are the runs of
    the table below."""
    def lower(run: pa.Table, above: pa.Table) -> pa.Table:
        nodes, places = run_levels(run, levels)
        found = paths(nodes, above["path"][0].as_py())
        return pa.table({"tree": run["tree"], "run": run["at"], "path": [found[at] for at in places]})

    for nodes in reversed(tables):
        above = runs(nodes, levels).cogroup(above.groupBy("tree", "run")).applyInArrow(lower, "tree bigint, run bigint, path string")
    return above


def verified_documents(docs: DataFrame, copy: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """Every document's ``leaf``, its source's ``subroot``, the dataset's ``root`` and ``proof_sha256``, a hash of all nodes
    that its proof needs. ``folded_root`` is the root that follows from that proof and the text in a copy of the dataset,
    ``copy`` (by default the text itself); ``verified`` tells whether it is the dataset's.

    NULL sources come first, and a NULL id comes before all others of its source. Equal rows are one leaf and get equal
    results. The tree holds one row per source and id: of different ones it takes the smallest hash, and the others fail
    to verify. An empty table gives no rows. ``levels`` is how many levels of a tree one task hashes at once.
    """
    leaf = leaf_hash(F.col("text"))
    received = leaf if copy is None else F.when(copy.eqNullSafe(F.col("text")), leaf).otherwise(leaf_hash(copy))
    leaves = stored(docs.select("source", F.col("doc_id").cast("bigint").alias("doc_id"), leaf.alias("node"), received.alias("received"))
                    .groupBy("source", "doc_id", "node", "received").agg(F.count(F.lit(1)).alias("copies")), "leaves")
    sources = stored(numbered(leaves.select("source").distinct(), "source", "tree"), "sources")
    rows = (leaves.join(sources.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("source", "s")
            .withColumn("id", F.coalesce("doc_id", F.lit(int(NO_ID)))))

    trees = climb(stored(placed(rows), "placed-leaves"), levels)
    # Each tree's top is a node of the tree of sources.
    tops = trees[-1].groupBy("tree").agg(F.min("node").alias("node"))
    top_nodes = stored(tops.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"), "node",
                                   F.lit(sources.count()).cast("bigint").alias("count")), "source-roots")
    top_trees = climb(top_nodes, levels)
    root = F.lit((top_trees[-1].first() or {"node": None})["node"]).cast("string")
    first_run = F.lit(0).cast("bigint").alias("run")
    above = descend(top_trees, top_trees[-1].select("tree", first_run, F.lit("").alias("path")), levels)
    above = descend(trees[1:], above.select(F.col("run").alias("tree"), first_run, "path"), levels)

    def prove(run: pa.Table, above: pa.Table) -> pa.Table:
        nodes, places = run_levels(run, levels)
        found = paths(nodes, above["path"][0].as_py())
        ways = [found[at] for at in places]
        return pa.table({
            "tree": run["tree"], "doc_id": run["doc_id"], "leaf": run["node"], "copies": run["copies"],
            "proof_sha256": [digest(way.replace("|", "").replace(",", "")) for way in ways],
            "folded_root": [folded(node, way) for node, way in zip(run["received"].to_pylist(), ways)]})

    proved = runs(trees[0], levels).cogroup(above.groupBy("tree", "run")).applyInArrow(
        prove, "tree bigint, doc_id bigint, leaf string, copies bigint, proof_sha256 string, folded_root string")
    subroots = top_nodes.select(F.col("at").alias("tree"), F.col("node").alias("subroot"))
    return (proved.join(subroots, "tree").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
                    (F.col("folded_root") == root).alias("verified")))


def checked_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' manifest, checked against a copy in which every second document (by CRC-32 of its id) has lost its
    line breaks."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return verified_documents(docs, copy)
