"""A Merkle manifest of a document set: one digest for all of it, and a proof for every document.

Documents are leaves, ranked by id within their source. Every node of a source's
tree is labelled with the interval of leaf ranks that it covers, so the parent of a
node is the one node of the next level whose interval contains the node's own, and
its siblings cover what is left of the parent's interval. The roots of the sources
are the leaves of one more tree, whose root stands for the whole set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgrid.llm.storage import Workspace

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = 3  # levels of a tree between two tables of its nodes
PATH = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str] = DOCUMENT_COLUMNS) -> Column:
    """SHA-256 of a row's columns, each as ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves`` has one row per document: doc_id, digest, its source's tree and its place in it.

    ``tables`` holds the nodes of all sources' trees (see ``grown``); ``tops`` their
    roots with the path from there to ``root``, which is None for an empty set.
    ``fanout`` and ``columns`` are those it was built with.
    """
    leaves: DataFrame
    tables: list[DataFrame]
    tops: DataFrame
    root: str | None
    fanout: int
    columns: tuple[str, ...]


def ranked(rows: DataFrame, order: Sequence[str], work: Workspace) -> DataFrame:
    """``rows`` as leaves: the interval [lo, hi) of each one's rank within its tree, and the tree's size n.

    The rows are sorted over all tasks and written with their position. Only the row
    counts of each sorted partition are then summed up, so no task sees a whole tree.
    """
    placed = work.keep(rows.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    runs = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("begin"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    starts = runs.select("tree", "part", F.sum("rows").over(tree).alias("n"),
                         (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("begin")).alias("shift"))
    return (placed.withColumn("part", part).join(starts, ["tree", "part"])
            .select(*rows.columns, "n", (F.col("at") + F.col("shift")).alias("lo"),
                    (F.col("at") + F.col("shift") + 1).alias("hi")))


def joined(nodes: Column, fanout: int) -> Column:
    """The parents of sorted nodes of one level, each covering the interval of its run."""
    def parent(at: Column) -> Column:
        run = F.slice(nodes, at * fanout + 1, fanout)
        return F.struct(run[0].lo.alias("lo"), F.element_at(run, -1).hi.alias("hi"),
                        F.sha2(F.array_join(run.digest, ""), 256).alias("digest"))
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int")), parent)


def grown(leaves: DataFrame, fanout: int, work: Workspace) -> list[DataFrame]:
    """The nodes (tree, n, lo, hi, digest, levels) of every ``STEPS``-th level, the leaves first.

    ``levels`` holds the nodes below one, level by level, down to those of the table before.
    """
    below = F.array().cast("array<array<struct<lo: long, hi: long, digest: string>>>")
    tables = [leaves.select("tree", "n", "lo", "hi", "digest", below.alias("levels"))]
    largest = leaves.agg(F.max("n")).first()[0] or 0
    width = 1
    while width < largest:
        block = F.floor(F.col("lo") / (width * fanout ** STEPS))
        nodes = (tables[-1].where(F.col("n") > width).groupBy("tree", "n", block.alias("block"))
                 .agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("level0")))
        for step in range(STEPS):  # a tree ends at the level with a single node
            grows = F.col("n") > width * fanout ** step
            nodes = nodes.withColumn(f"level{step + 1}", F.when(grows, joined(F.col(f"level{step}"), fanout)))
        width *= fanout ** STEPS
        top = F.coalesce(*[F.col(f"level{step}") for step in range(STEPS, 0, -1)])[0]
        tables.append(work.keep(nodes.select("tree", "n", top.lo.alias("lo"), top.hi.alias("hi"), top.digest.alias("digest"),
                                             F.array(*[f"level{step}" for step in range(STEPS)]).alias("levels"))))
    return tables


def is_top() -> Column:
    return F.col("hi") - F.col("lo") == F.col("n")


def roots(tables: list[DataFrame]) -> DataFrame:
    found = [nodes.where(is_top()).select("tree", "digest", F.lit(k).alias("table")) for k, nodes in enumerate(tables)]
    return reduce(DataFrame.unionByName, found)


def siblings(level: Column, width: int) -> Column:
    """Digests before and after the node that covers rank ``lo``, within its parent's interval of ``width`` ranks."""
    mine = F.floor(F.col("lo") / width)
    before = F.filter(level, lambda x: (F.floor(x.lo / width) == mine) & (x.hi <= F.col("lo")))
    after = F.filter(level, lambda x: (F.floor(x.lo / width) == mine) & (x.lo > F.col("lo")))
    return F.struct(F.array_join(before.digest, "").alias("before"), F.array_join(after.digest, "").alias("after"))


def attach_paths(leaves: DataFrame, tables: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with the digests that lead from each to the root, as ``path``, and its tree's root as ``subroot``.

    Going down from the roots, nodes join those of the next table in buckets as wide as
    the latter. The ancestor whose interval contains a node hands down its own path and
    the levels in between, where the node's siblings are what its parent covers besides
    itself. Each table is a small part of the one below, so the work is that of the last join.
    """
    above = None
    for table in range(len(tables) - 1, -1, -1):
        nodes = leaves if table == 0 else tables[table]
        at_top = tops.where(F.col("table") == table).select("tree", "path", "subroot")
        done = nodes.where(is_top()).join(at_top, "tree").select(*nodes.columns, "path", "subroot")
        if above is not None:
            width = fanout ** (STEPS * table)
            block = width * fanout ** STEPS
            up = above.select(*[F.col(c).alias(f"up_{c}") for c in ("tree", "lo", "hi", "levels", "path", "subroot")])
            inside = ((F.col("tree") == F.col("up_tree")) & (F.floor(F.col("lo") / block) == F.floor(F.col("up_lo") / block))
                      & (F.col("lo") >= F.col("up_lo")) & (F.col("hi") <= F.col("up_hi")))
            steps = [F.when(F.col("n") > width * fanout ** k, siblings(F.col("up_levels")[k], width * fanout ** (k + 1)))
                     for k in range(STEPS)]
            done = done.unionByName(nodes.where(~is_top()).join(up, inside).select(
                *nodes.columns, F.concat(F.array_compact(F.array(*steps)), "up_path").alias("path"),
                F.col("up_subroot").alias("subroot")))
        above = done
    return above


def build_manifest(docs: DataFrame, fanout: int = 3, columns: Sequence[str] = DOCUMENT_COLUMNS) -> Manifest:
    """The Merkle trees over ``docs``: one per source, joined by one over the sources.

    Nodes are joined in runs of ``fanout``; a run's digest is the SHA-256 of its
    digests as hex text. Leaves come in order of doc_id (nulls first, equal ids by
    digest), sources in order of their bytes, documents without a source first. A
    repeated row is a leaf of its own. Columns other than ``columns`` don't count.
    """
    work = Workspace(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit(":"), F.col("source")), F.lit(""))
    leaves = ranked(docs.select("doc_id", tree.alias("tree"), row_digest(columns).alias("digest")), ["doc_id", "digest"], work)
    tables = grown(leaves, fanout, work)
    subroots = roots(tables).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.col("table").alias("of_table"))
    forest = ranked(subroots, ["name"], work)
    above = grown(forest, fanout, work)
    root = roots(above).withColumns({"path": F.array().cast(PATH), "subroot": F.lit("")})
    tops = work.keep(attach_paths(forest, above, root, fanout).select(
        F.col("name").alias("tree"), F.col("of_table").alias("table"), "path", F.col("digest").alias("subroot")))
    first = root.first()
    return Manifest(leaves, tables, tops, first.digest if first else None, fanout, tuple(columns))


def verify_copy(manifest: Manifest, copy: DataFrame) -> DataFrame:
    """Whether a copy still holds each document of ``manifest`` unchanged: one row per leaf.

    Columns: doc_id; leaf, subroot and root as recorded; ``path``, the siblings before
    and after on each level up to the root; folded_root, computed from the copy's
    document and the recorded siblings (null if the copy lacks it); and verified. Of
    several rows of the copy with one doc_id, the one with the smallest digest counts.
    Null ids are equal.
    """
    received = copy.select(F.col("doc_id").alias("copy_id"), row_digest(manifest.columns).alias("received"))
    received = received.groupBy("copy_id").agg(F.min("received").alias("received"))
    leaves = manifest.leaves.join(received, F.col("doc_id").eqNullSafe(F.col("copy_id")), "left").drop("copy_id")
    proofs = attach_paths(leaves, manifest.tables, manifest.tops, manifest.fanout)
    folded = F.aggregate("path", F.col("received"), lambda node, at: F.sha2(F.concat(at.before, node, at.after), 256))
    return (proofs.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).cast("string").alias("root"),
                          "path", folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))


def proof_digest(path: str = "path") -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at.before, at.after)), ""), 256)
