"""Near-duplicate documents by a chosen-path set similarity join on word shingles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.shingles import mixed, shingle_sets, slices, text_bytes
from pricelens.llm.storage import stored, whole_groups


@dataclass(frozen=True)
class JoinSettings:
    """How documents are compared.

    ``words`` in a shingle; ``percent`` of the union that two sets must share. Trees are independent searches, each
    branching at most ``depth`` times while a node holds over ``node_documents`` documents. At 80 percent a single
    branching keeps a pair together with probability 0.8. There are ``trees`` of them at least, which miss 1 in 10^7
    such pairs, and as many as find a pair with probability ``recall`` even if all of its nodes branch as often as
    any node did. Sketches of ``PLACES`` minima must agree at ``sketch_percent`` of
    the places; a pair at 80 percent fails that once in a million times. ``task_shingles`` bounds what one task
    compares exactly.
    """

    words: int = 5
    percent: int = 80
    trees: int = 10
    recall: float = 0.9999
    depth: int = 6
    node_documents: int = 2000
    sketch_percent: int = 55
    task_shingles: int = 4_000_000

    def trees_at(self, depth: int) -> int:
        """How many trees it takes where nodes branch ``depth`` times."""
        return max(self.trees, math.ceil(math.log(1 - self.recall) / math.log(1 - (self.percent / 100) ** depth)))

    @property
    def places(self) -> int:
        """Minwise tokens for every branching of as many trees as there can be, and for sketches."""
        return max(PLACES, self.depth * self.trees_at(self.depth))


PLACES = 64
SIGNED = "doc_id bigint, text_hash bigint, set_key binary, n_shingles bigint, minima array<int>, sketch binary"


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signed(words: int, places: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Maps documents to the key, the size and the minwise tokens of their shingle sets."""
    flips = mixed(np.arange(1, places + 1, dtype=np.uint64))
    factors = mixed(np.arange(10_001, places + 10_001, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = text_bytes(batch.column(1))
            for first, last in slices(at):
                shingles, own = shingle_sets(data, at[first : last + 1], words)
                full = np.flatnonzero(np.diff(own))
                minima = np.zeros((last - first, places), np.uint32)
                for k in range(places if len(full) else 0):
                    hashes = (shingles ^ flips[k]) * factors[k]
                    minima[full, k] = np.minimum.reduceat(hashes, own[full]) >> np.uint64(32)
                spread = mixed(minima[:, :PLACES].astype(np.uint64)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, last - first),
                    batch.column(2).slice(first, last - first),
                    pa.array([_set_key(shingles[a:b]) for a, b in zip(own[:-1], own[1:], strict=True)], pa.binary()),
                    pa.array(np.diff(own)),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(0, minima.size + 1, places, dtype=np.int32)), pa.array(minima.ravel().view(np.int32))),
                    pa.array([row.tobytes() for row in spread], pa.binary()),
                ], ["doc_id", "text_hash", "set_key", "n_shingles", "minima", "sketch"])

    return sign


def spanning_links(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that hold each component of ``count`` items together, found by searching outwards from each item.

    ``similar(i, others)`` tells which of the others are linked to item i. Items already reached aren't compared
    with each other, so a group of close copies takes few comparisons.
    """
    unreached = np.arange(count)
    while unreached.size:
        reached, unreached = [int(unreached[0])], unreached[1:]
        while reached and unreached.size:
            i = reached.pop()
            linked = similar(i, unreached)
            for j in unreached[linked].tolist():
                yield i, j
                reached.append(j)
            unreached = unreached[~linked]


def _sketch_links(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links members of a node whose sketches agree at ``least`` places."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "node"):
            node = table["node"].to_numpy()
            keys = table["set_key"].to_pylist()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, PLACES)
            edges = [0, *(np.flatnonzero(node[1:] != node[:-1]) + 1).tolist(), len(node)]
            pairs = set()
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                own = sketches[a:b]
                for i, j in spanning_links(b - a, lambda i, others: (own[others] == own[i]).sum(1) >= least):
                    pairs.add((min(keys[a + i], keys[a + j]), max(keys[a + i], keys[a + j])))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)], ["one", "other"])

    return link


class ShingleGroup:
    """Exact comparison within a group of shingle sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        values, codes = np.unique(np.concatenate(sets) if sets else np.empty(0, np.uint64), return_inverse=True)
        self.codes = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(values), bool)

    def similar(self, i: int, others: np.ndarray) -> np.ndarray:
        sizes, own = self.sizes[others], self.sizes[i]
        linked = 100 * np.minimum(sizes, own) >= self.percent * np.maximum(sizes, own)
        linked &= (sizes > 0) & (own > 0)
        maybe = np.flatnonzero(linked)
        if maybe.size:
            self.marked[self.codes[i]] = True
            found = self.marked[np.concatenate([self.codes[j] for j in others[maybe].tolist()])]
            shared = np.add.reduceat(found, np.concatenate(([0], np.cumsum(sizes[maybe])[:-1])), dtype=np.int64)
            self.marked[self.codes[i]] = False
            linked[maybe] = 100 * shared >= self.percent * (sizes[maybe] + own - shared)
        return linked


def _sets(texts: pa.ChunkedArray | pa.Array, words: int) -> list[np.ndarray]:
    """The shingle set of each text."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    data, at = text_bytes(column)
    sets = []
    for first, last in slices(at):
        shingles, own = shingle_sets(data, at[first : last + 1], words)
        sets += np.split(shingles, own[1:-1])
    return sets


def _exact_links(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links texts of a cluster whose full shingle sets are similar."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cluster"):
            keys, clusters = table["set_key"].to_pylist(), table["cluster"].to_pylist()
            sets, pairs, first = _sets(table["text"], words), [], 0
            for last in range(1, len(keys) + 1):
                if last == len(keys) or clusters[last] != clusters[first]:
                    group = ShingleGroup(sets[first:last], percent)
                    pairs += [(keys[first + i], keys[first + j]) for i, j in spanning_links(last - first, group.similar)]
                    first = last
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.binary()) for k in (0, 1)], ["one", "other"])

    return link


def _blocks_compared(members: DataFrame, queries: DataFrame, weights: DataFrame, join: JoinSettings) -> DataFrame:
    """Links between every query text and every member of its cluster, in pairs of blocks of bounded size."""
    block = lambda salt, blocks: F.pmod(F.xxhash64("set_key", F.lit(salt)), blocks)
    spans = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))
    asked = queries.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / F.lit(join.task_shingles / 2)).alias("asked_blocks"))
    weights = weights.join(asked, "cluster").withColumn("blocks", F.ceil(F.col("weight") / F.lit(join.task_shingles / 2)))
    left = members.join(weights, "cluster").select(
        "cluster", "set_key", "text", block("member", F.col("blocks")).alias("block"), spans(F.col("asked_blocks")).alias("asked"))
    right = queries.join(weights, "cluster").select(
        "cluster", "set_key", "text", spans(F.col("blocks")).alias("block"), block("query", F.col("asked_blocks")).alias("asked"))

    def link(own: pa.Table, asked: pa.Table) -> pa.Table:
        group = ShingleGroup(_sets(own["text"], join.words) + _sets(asked["text"], join.words), join.percent)
        keys, others = own["set_key"].to_pylist() + asked["set_key"].to_pylist(), np.arange(len(own))
        pairs = [(keys[i], keys[j]) for i in range(len(own), len(keys)) for j in others[group.similar(i, others)].tolist() if len(own)]
        return pa.table({"one": pa.array([a for a, _ in pairs], pa.binary()), "other": pa.array([b for _, b in pairs], pa.binary())})

    # Both sides may come from one table, so each gets columns of its own.
    grouped = lambda side: side.toDF(*side.columns).groupBy("cluster", "block", "asked")
    return grouped(left).cogroup(grouped(right)).applyInArrow(link, "one binary, other binary")


def _large_cluster_links(members: DataFrame, weights: DataFrame, join: JoinSettings, pivots: int = 8) -> DataFrame:
    """Links that hold together the components of clusters too large for one task.

    A few documents of each cluster are compared with all others, which joins most of a group of close copies.
    Every document outside the cluster's largest component so far is then compared with all of it.
    """
    chosen = members.groupBy("cluster", F.pmod(F.xxhash64("set_key"), F.lit(pivots)).alias("salt")).agg(F.min("set_key").alias("set_key"))
    first = stored(_blocks_compared(members, members.join(chosen.drop("salt"), ["cluster", "set_key"], "left_semi"), weights, join), "pivots")
    joined = connected_components(first).withColumnRenamed("node", "set_key")
    joined = members.select("cluster", "set_key", "n_shingles").join(joined, "set_key", "left")
    joined = joined.withColumn("component", F.coalesce("component", "set_key"))
    main = joined.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", "count").alias("main"))
    apart = joined.join(main, "cluster").where("component != main").select("set_key")
    rest = _blocks_compared(members, members.join(apart, "set_key", "left_semi"), weights, join)
    return first.union(rest)


def _tree_nodes(sets: DataFrame, join: JoinSettings, first: int, last: int) -> tuple[DataFrame, DataFrame, int]:
    """Nodes of a range of trees: those small enough to compare, those that no branching can split, and the depth reached."""
    position = lambda depth: F.get("minima", F.col("tree") * join.depth + F.lit(depth))
    rows = sets.select("set_key", "minima", F.explode(F.sequence(F.lit(first), F.lit(last - 1))).alias("tree"))
    rows = rows.select("set_key", "tree", F.xxhash64("tree", position(0)).alias("node"))
    rows = rows.join(rows.groupBy("node").count().where("count > 1"), "node")
    rows = stored(rows, "nodes")
    small, large = rows.where(F.col("count") <= join.node_documents), rows.where(F.col("count") > join.node_documents)
    nodes, reached = small.select("node", "set_key"), 1
    while reached < join.depth and large.take(1):
        large = large.drop("count").join(sets.select("set_key", "minima"), "set_key")
        large = large.select("set_key", "tree", F.xxhash64("node", position(reached)).alias("node"))
        large = stored(large.join(large.groupBy("node").count().where("count > 1"), "node"), "nodes")
        nodes = nodes.union(large.where(F.col("count") <= join.node_documents).select("node", "set_key"))
        large = large.where(F.col("count") > join.node_documents)
        reached += 1
    return nodes, large.select("node", "set_key"), reached


def _all_nodes(sets: DataFrame, join: JoinSettings) -> tuple[DataFrame, DataFrame]:
    """Small and crowded nodes of as many trees as the depth that they reach asks for."""
    trees = join.trees_at(1)
    nodes, large, reached = _tree_nodes(sets, join, 0, trees)
    while (wanted := join.trees_at(reached)) > trees:
        more, crowded, depth = _tree_nodes(sets, join, trees, wanted)
        nodes, large, reached, trees = nodes.union(more), large.union(crowded), max(reached, depth), wanted
    return nodes, large


def _candidate_clusters(sets: DataFrame, join: JoinSettings) -> DataFrame:
    """Groups of sets within which all similar ones lie: ``node`` (a set's key) and ``component``."""
    nodes, large = _all_nodes(sets, join)
    compared = nodes.join(sets.select("set_key", "sketch"), "set_key").repartition("node").sortWithinPartitions("node")
    links = compared.mapInArrow(_sketch_links(-(-PLACES * join.sketch_percent // 100)), "one binary, other binary")
    # What no branching can split is one candidate group as it stands.
    crowded = large.join(large.groupBy("node").agg(F.min("set_key").alias("one")), "node").select("one", F.col("set_key").alias("other"))
    return connected_components(links.union(crowded))


def near_duplicates(docs: DataFrame, join: JoinSettings = JoinSettings()) -> DataFrame:
    """Groups documents that are linked by chains of similar word shingle sets.

    Documents with equal sets are one to begin with. Each tree sends a set to the node of one of its minwise
    tokens, and crowded nodes branch by further tokens. Members of a node are compared by sketches; what these
    connect is then compared on full sets, and only such links count. Documents without words are linked with
    nothing.

    Reads ``doc_id`` and ``text`` and returns, for each input row, ``doc_id``, ``n_shingles``, ``component_id``
    (smallest doc_id that links reach, its own included) and ``kept`` (whether that is its own). A null text counts
    as empty. A row with a null doc_id has ``kept`` true only if no row of its group has an id. Rows that repeat
    both id and text stay or go together. Further columns are ignored; no rows give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash"))
    signed = stored(docs.mapInArrow(_signed(join.words, join.places), SIGNED), "signed")
    sets = stored(signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("source"), F.first("n_shingles").alias("n_shingles"), F.first("minima").alias("minima"),
        F.first("sketch").alias("sketch")), "sets")
    clusters = _candidate_clusters(sets, join)

    members = sets.select("set_key", "source", "n_shingles").join(
        clusters.select(F.col("node").alias("set_key"), F.col("component").alias("cluster")), "set_key")
    weights = members.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    members = members.join(weights, "cluster")
    # The hash tells apart rows that share an id, or have none, and keeps them in separate tasks.
    source = F.col("doc_id").eqNullSafe(F.col("source.doc_id")) & (docs["text_hash"] == F.col("source.text_hash"))
    members = docs.join(members, source).select("cluster", "set_key", "n_shingles", "weight", "text")
    members = stored(members.dropDuplicates(["set_key"]), "members")
    small = members.where(F.col("weight") <= join.task_shingles).select("cluster", "set_key", "text")
    links = small.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(
        _exact_links(join.words, join.percent), "one binary, other binary")
    large = members.where(F.col("weight") > join.task_shingles)
    if large.take(1):
        links = links.union(_large_cluster_links(large, weights.where(F.col("weight") > join.task_shingles), join))
    found = connected_components(links).withColumnRenamed("node", "set_key")

    rows = signed.select("doc_id", "set_key", "n_shingles").join(found, "set_key", "left")
    rows = rows.withColumn("component", F.coalesce("component", "set_key"))
    least = rows.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(least, "component", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
