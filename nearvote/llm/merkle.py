"""A manifest of a dataset as a hash tree, with a proof for every row.

Each row is a leaf.  In every group, runs of consecutive nodes are hashed together until one
node, the subroot, remains; the groups' subroots become the root in the same way.  A proof
holds the siblings on the way from a leaf to the root, so one row can be checked without the
others.

The tree is computed in two sweeps.  On the way up, nodes are handled in the order of their
labels (level, then place): a queue ordered by label delivers digests to the parents.  Spark's
shuffle carries the queue between blocks of consecutive leaves, and a heap within a block, so
few rounds are enough for any number of rows.  The sweep back hands the upper part of each
proof to the block below.
"""

from __future__ import annotations

import string
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearvote.session import checkpoint_dir
from nearvote.sources.tables import table

#: Consecutive nodes that one parent has.
FAN = 8
#: Levels that one task climbs with one block of nodes.
LEVELS = 4

# Steps of a proof, from the leaf up: the siblings' digests before and after the own one, joined.
PROOF = "array<struct<before: string, after: string>>"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


def parent_digest(children: list[str]) -> str:
    return sha256("".join(children).encode()).hexdigest()


def climb(digests: list[str], levels: int) -> tuple[list[list[list[str]]], str]:
    """The runs of nodes on each level of a block, from the leaves up, and the digest at the top."""
    queue = [(0, place, digest) for place, digest in enumerate(digests)]  # in order, so a heap
    runs: list[list[list[str]]] = [[] for _ in range(levels)]
    while queue[0][0] < levels:
        level, first, digest = heappop(queue)
        run = [digest]
        while queue and queue[0][0] == level and queue[0][1] // FAN == first // FAN:
            run.append(heappop(queue)[2])
        runs[level].append(run)
        heappush(queue, (level + 1, first // FAN, parent_digest(run)))
    return runs, queue[0][2]


def descend(runs: list[list[list[str]]], above: list[dict]) -> list[list[dict]]:
    """The proof of each leaf of a block, given the steps `above` the block's top."""
    proofs = [above]
    for level in reversed(runs):
        proofs = [
            [{"before": "".join(run[:i]), "after": "".join(run[i + 1:])}, *above]
            for run, above in zip(level, proofs) for i in range(len(run))
        ]
    return proofs


def numbered(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add `place`, counted from 0 in `order` within each tree, and `size`, the number of its rows.

    Rows are sorted in ranges, so a large tree is spread over many tasks.
    """
    checkpoint_dir(rows.sparkSession)
    # the last key splits equal rows; the checkpoint fixes which range each row is in
    keys = [F.asc_nulls_first(c) for c in (tree, *order, "_tie")]
    tagged = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranges = tagged.drop("_tie").withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    parts = ranges.groupBy(tree, "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    parts = parts.withColumn("size", F.sum("_n").over(Window.partitionBy(tree)))
    place = F.col("_before") + F.col("_row") - F.col("_first")
    return ranges.join(parts, [tree, "_part"]).withColumn("place", place).select(*rows.columns, "place", "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes with the number of their `block`, the `levels` to climb in it and how many nodes of the tree are `left` then."""
    # a level is needed while more than one node is left
    levels = sum((F.col("size") > FAN**level).cast("int") for level in range(LEVELS))
    left = F.ceil(F.col("size") / FAN**LEVELS)
    return nodes.withColumns({"block": F.floor(F.col("place") / FAN**LEVELS), "levels": levels, "left": left})


def _block_top(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    tree, block, levels, left = (nodes[c][0].as_py() for c in ("tree", "block", "levels", "left"))
    top = climb(nodes["digest"].to_pylist(), levels)[1]
    return pa.table({"tree": [tree], "place": [block], "size": [left], "digest": [top]})


def sweep_up(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes that each round began with, and the top node of each tree.

    `leaves` have `tree`, `place`, `size` (see `numbered`) and `digest`.
    """
    checkpoint_dir(leaves.sparkSession)
    rounds, tops = [], leaves
    while not rounds or not tops.filter("size > 1").isEmpty():
        rounds.append(_blocks(tops))
        found = rounds[-1].groupBy("tree", "block").applyInArrow(_block_top, "tree string, place bigint, size bigint, digest string")
        tops = found.checkpoint()
    return rounds, tops


def _block_proofs(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    runs, _ = climb(nodes["digest"].to_pylist(), nodes["levels"][0].as_py())
    proofs = descend(runs, above["proof"][0].as_py())
    return nodes.append_column("proof", pa.array(proofs, pa.list_(STEP)))


def sweep_down(rounds: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The leaves of the first round with their `proof`; `proofs` has that of each tree's top."""
    proofs = proofs.select("tree", F.lit(0).cast("bigint").alias("place"), "proof")
    for nodes in reversed(rounds):
        above = proofs.select("tree", F.col("place").alias("block"), "proof").groupBy("tree", "block")
        layout = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + f", proof {PROOF}"
        proofs = nodes.groupBy("tree", "block").cogroup(above).applyInArrow(_block_proofs, layout)
    return proofs


def field(column: str | Column) -> Column:
    """A value as hashed text that can't run into the next one: `-` for null, else its bytes, a colon and the value."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: list[str | Column]) -> Column:
    return F.sha2(F.concat(*map(field, columns)), 256)


def manifest(rows: DataFrame, *, group: str = "lang", order: str = "doc_id") -> DataFrame:
    """All rows with their `subroot`, `root` and `proof` in the hash tree over `digest`.

    `rows` hold the `digest` of each leaf, lower-case hex, and the columns `group` and `order`;
    other columns are kept unless they have a name used here.  A null group is a group of its
    own and comes first, as null values of `order` do.  Rows with equal `order` are placed by
    digest.  The proof of a single row is empty, and an empty table gives no rows.
    """
    leaves = numbered(rows.withColumn("tree", field(group)), "tree", [order, "digest"])
    rounds, tops = sweep_up(leaves)
    name = F.when(F.col("tree") != "-", F.expr("substring(tree, instr(tree, ':') + 1)"))
    subroots = tops.select(F.lit("").alias("tree"), F.col("tree").alias("of"), name.alias("name"), "digest")
    upper_rounds, top = sweep_up(numbered(subroots, "tree", ["name"]))
    row = top.first()
    upper = sweep_down(upper_rounds, top.withColumn("proof", F.array().cast(PROOF)))
    own = subroots.select(F.col("of").alias("tree"), F.col("digest").alias("subroot"))
    rounds[0] = rounds[0].join(own, "tree")
    proved = sweep_down(rounds, upper.select(F.col("of").alias("tree"), "proof"))
    return proved.withColumn("root", F.lit(row and row.digest)).drop("tree", "place", "size", "block", "levels", "left")


def folded(proof: str, digest: str | Column) -> Column:
    """The root that a proof gives for a leaf's digest."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda d, step: F.sha2(F.concat(step.before, d, step.after), 256))


def proof_digest(proof: str) -> Column:
    """One digest over all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def without_capitals(text: str) -> Column:
    """A text with A-Z in lower case and all else as it was."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Hash all documents into a tree and check each proof, with the text of a third of them altered first."""
    docs = table(spark, tables, "documents")
    before = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    leaves = docs.select(
        "doc_id", "lang", row_digest([*before, "text"]).alias("digest"),
        F.when(altered, row_digest([*before, without_capitals("text")])).alias("changed"),
    )
    checked = manifest(leaves).withColumn("folded_root", folded("proof", F.coalesce("changed", "digest")))
    return checked.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", proof_digest("proof").alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
