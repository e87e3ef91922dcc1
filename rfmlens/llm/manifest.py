"""A Merkle manifest of a document table: one root digest, and a proof for every document.

Each document is a leaf. Within a source, leaves ascend by doc_id, and every ``FANOUT``
consecutive ones become their parent, again and again, until one digest is left: the source's
subroot. The subroots, in order of their source, become the root in the same way.

A parent is made by spreading its children over one column per slot. The columns side by side are
what is hashed, and the columns but for a child's own are its siblings in the proof. Places within
a source come from a sort over all tasks, so no task holds all documents of a large source.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.storage import written

FANOUT = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) over the values: ``-`` for NULL, else the UTF-8 length, a colon and the value."""
    texts = [v.cast("string") for v in values]
    told = [F.concat(F.octet_length(t).cast("string"), F.lit(":"), t) for t in texts]
    return F.sha2(F.concat(*(F.coalesce(t, F.lit("-")) for t in told)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) over all siblings in a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


@dataclass
class Tree:
    """One tree per group: its placed leaves, the runs of each level above them, and its top node."""

    leaves: DataFrame
    levels: list[DataFrame]
    tops: DataFrame


def _placed(nodes: DataFrame) -> DataFrame:
    """``nodes`` (_group, _key, _node) with _i, the place within its group, and the group's size _n.

    A sort over all tasks numbers the rows of each task. What a group has in earlier tasks is
    then added, which takes one row per group and task.
    """
    order = ("_group", "_key", "_node.digest")
    in_order = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = written(in_order.withColumn("_row", F.monotonically_increasing_id()), "manifest")
    stored = stored.withColumn("_task", F.shiftright("_row", 33))
    runs = stored.groupBy("_group", "_task").agg(F.min("_row").alias("_begin"), F.count("*").alias("_size"))
    group = Window.partitionBy("_group")
    earlier = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_group",
        "_task",
        (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_begin")).alias("_shift"),
        F.sum("_size").over(group).alias("_n"),
    )
    found = stored.join(runs, ["_group", "_task"])
    return found.select("_group", (F.col("_row") + F.col("_shift")).alias("_i"), "_n", "_node")


SLOTS = [f"_slot{k}" for k in range(FANOUT)]
DIGESTS = [f"{slot}.digest" for slot in SLOTS]


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per run of up to ``FANOUT`` nodes: its children in slot columns, and its own digest."""
    slot = F.col("_i") % FANOUT
    slots = [F.max(F.when(slot == k, F.col("_node"))).alias(name) for k, name in enumerate(SLOTS)]
    place = F.expr(f"_i div {FANOUT}").alias("_i")
    size = F.expr(f"(_n + {FANOUT - 1}) div {FANOUT}").alias("_n")
    runs = nodes.filter("_n > 1").groupBy("_group", place, size).agg(*slots)
    return runs.withColumn("_node", F.struct(F.sha2(F.concat_ws("", *DIGESTS), 256).alias("digest")))


def _children(runs: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """The nodes in the slots of ``runs``, each with its siblings put before the steps above it."""
    slots = runs.select("_group", "_i", "_proof", *carried, F.array(*DIGESTS).alias("_all"), F.posexplode(F.array(*SLOTS)))
    before = F.array_join(F.slice("_all", F.lit(1), F.col("pos")), "")
    after = F.array_join(F.slice("_all", F.col("pos") + 2, F.lit(FANOUT)), "")
    step = F.struct(before.alias("before"), after.alias("after"))
    return slots.filter("col IS NOT NULL").select(
        "_group",
        (F.col("_i") * FANOUT + F.col("pos")).alias("_i"),
        F.col("col").alias("_node"),
        F.concat(F.array(step), "_proof").alias("_proof"),
        *carried,
    )


def _grown(nodes: DataFrame) -> Tree:
    """The trees over ``nodes`` (_group, _key, _node with a digest)."""
    leaves = _placed(nodes)
    size = leaves.agg(F.max("_n")).first()[0] or 0
    levels, below, tops = [], leaves, []

    def finished(level: DataFrame, depth: int) -> DataFrame:
        done = level.filter("_n = 1")
        return done.select("_group", F.col("_node.digest").alias("_top"), F.lit(depth).alias("_depth"))

    tops.append(finished(leaves, 0))
    while size > 1:
        below = written(_parents(below), "manifest")
        levels.append(below)
        tops.append(finished(below, len(levels)))
        size = -(-size // FANOUT)
    return Tree(leaves, levels, reduce(DataFrame.unionAll, tops))


def _proven(tree: Tree, tops: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Each leaf's _node and _proof; ``tops`` has _group, _depth, the _proof above it and ``carried``."""
    columns = ("_group", "_i", "_proof", *carried)
    tops = tops.withColumn("_i", F.lit(0).cast("long"))
    above = None
    for depth in range(len(tree.levels), 0, -1):
        here = tops.filter(F.col("_depth") == depth).select(*columns)
        here = here if above is None else here.unionAll(above.select(*columns))
        above = _children(tree.levels[depth - 1].drop("_node").join(here, ["_group", "_i"]), carried)
    lone = tops.filter("_depth = 0").select(*columns)
    lone = tree.leaves.filter("_n = 1").join(lone, ["_group", "_i"]).select("_group", "_i", "_node", "_proof", *carried)
    return lone if above is None else lone.unionAll(above)


def build_manifest(docs: DataFrame, current_text: str | None = None) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof) for every row of ``docs``.

    ``proof`` lists, from the leaf up to the root, the sibling digests before and after the node.
    ``docs`` has ``LEAF_COLUMNS``, each of which may be NULL; other columns don't count. A NULL
    source is a group of its own, and the first. Rows with equal doc_id are ordered by digest, so
    the root doesn't depend on how the table is stored. An empty table gives no rows.

    With ``current_text``, a column holding the text that a document has now, each row also has
    ``current_leaf``: the digest of the document with that text.
    """
    values = [docs[c] for c in LEAF_COLUMNS]
    leaf = leaf_digest(*values)
    node = [leaf.alias("digest"), docs["doc_id"].alias("doc_id")]
    if current_text is not None:
        now = leaf_digest(*values[:-1], docs[current_text])
        node.append(F.when(docs[current_text].eqNullSafe(docs["text"]), leaf).otherwise(now).alias("current"))
    group = F.coalesce(F.concat(F.lit("="), docs["source"].cast("string")), F.lit(""))
    # Stored before it is sorted, so that sampling for the sort doesn't hash every text again.
    leaves = written(docs.select(group.alias("_group"), docs["doc_id"].alias("_key"), F.struct(*node).alias("_node")), "manifest")

    sources = _grown(leaves)
    subroots = sources.tops.select(
        F.lit("").alias("_group"),
        F.col("_group").alias("_key"),
        F.struct(F.col("_top").alias("digest"), F.col("_group").alias("source"), "_depth").alias("_node"),
    )
    whole = _grown(subroots)
    root = whole.tops.select("_group", "_depth", F.col("_top").alias("root"), F.array().cast(STEPS).alias("_proof"))
    tops = _proven(whole, root, ("root",)).select(
        F.col("_node.source").alias("_group"),
        F.col("_node._depth").alias("_depth"),
        F.col("_node.digest").alias("subroot"),
        "root",
        "_proof",
    )
    found = _proven(sources, written(tops, "manifest"), ("subroot", "root"))
    extra = [] if current_text is None else [F.col("_node.current").alias("current_leaf")]
    return found.select(
        F.col("_node.doc_id").alias("doc_id"),
        F.col("_node.digest").alias("leaf"),
        "subroot",
        "root",
        F.col("_proof").alias("proof"),
        *extra,
    )
