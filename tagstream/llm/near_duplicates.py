"""Find near-duplicate documents with a chosen-path similarity join.

Documents branch down trees by minwise tokens: at each node a document follows the
token of its shingle set that comes first in that node's random order, so two documents stay
together with the probability of their similarity. Small nodes are compared
exhaustively; independent trees repeat the search until a similar pair is all but sure to meet.
Links are confirmed on whole shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.tables import written
from tagstream.operators.components import connected_components

TREES, DEPTH = 16, 3
# Further levels for nodes that are still very large; they branch by minwise draws of the sketch.
DEEPER, LARGE_NODE = 3, 4096
# Minwise draws in a sketch, and how many of them a first look compares.
SKETCH, GLANCE = 512, 128
# Document ids that are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
# Documents in a node that is branched no further.
SMALL_NODE = 64
# Earlier members of a node with which the first round compares a document.
NEIGHBOURS = 256
# Cells of the tables in which the members of a node are compared.
CELLS = 8_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct runs of `words` words as sorted 64-bit codes; a shorter text is one run.

    A-Z are lower-cased; words are separated by ASCII white space.
    """
    split = (text or "").encode("utf-8", "surrogatepass").lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), "uint64", len(split))
    size = min(words, len(codes))
    out = np.zeros(len(codes) - size + 1 if size else 0, "uint64")
    for i in range(size):
        out = (out ^ codes[i:i + len(out)]) * MIX
        out ^= out >> np.uint64(29)
    return np.unique(out)


class Branching:
    """Draws of all trees and of the sketch, the same in every task."""

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.first = draw.integers(1, 2**63, TREES, dtype="uint64") | np.uint64(1)
        self.factors = draw.integers(1, 2**31, SKETCH, dtype="uint32") | np.uint32(1)
        self.offsets = draw.integers(0, 2**32, SKETCH, dtype="uint32")

    def paths(self, codes: np.ndarray) -> np.ndarray:
        """TREES x DEPTH node numbers; each level's order depends on the path so far."""
        order, out = self.first, []
        for _ in range(DEPTH):
            token = np.full(TREES, np.iinfo("uint64").max)
            for at in range(0, len(codes), 4096):
                token = np.minimum(token, (codes[at:at + 4096, None] * order).min(axis=0))
            order = (token ^ (order >> np.uint64(31))) * MIX | np.uint64(1)
            out.append(order)
        return np.stack(out, axis=1)

    def sketch(self, codes: np.ndarray) -> bytes:
        """One byte per minwise draw; the share of equal bytes estimates the similarity."""
        short, least = (codes >> np.uint64(32)).astype("uint32"), np.full(SKETCH, 2**32 - 1, "uint32")
        for at in range(0, len(short), 4096):
            least = np.minimum(least, (short[at:at + 4096, None] * self.factors + self.offsets).min(axis=0))
        return (least * np.uint32(2654435761) >> np.uint32(24)).astype("uint8").tobytes()


def profiles(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, same, paths, sketch); `same` identifies equal shingle sets."""
    names = ["doc_id", "n_shingles", "same", "paths", "sketch"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]

    def describe(batches):
        branching = Branching()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for doc_id, text in zip(*(batch.column(i).slice(at, 500).to_pylist() for i in (0, 1))):
                    own = shingles(text, words)
                    rows.append((doc_id, len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(),
                                 branching.paths(own).view("int64").ravel(), branching.sketch(own)) if len(own) else
                                (doc_id, 0, None, None, None))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, same binary, paths array<long>, sketch binary")


def leaf_members(distinct: DataFrame) -> DataFrame:
    """(node, doc_id) of every node with company, each document at the first small node of each tree's path.

    Only members of large nodes go on to the next level, so deep levels are short. A pair at a similarity of 0.85 meets in some
    tree with a probability above 0.9999, and above 0.999 if both are in the midst of thousands of similar documents.
    """
    levels = [f"n{i}" for i in range(DEPTH)]
    # Each tree has draws of its own, from the end of the sketch.
    draws = F.substring("sketch", SKETCH + 1 - DEEPER * (F.col("tree") + 1), F.lit(DEEPER))
    rows = distinct.select("doc_id", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "paths", "sketch").select(
        "doc_id", *[F.get("paths", F.col("tree") * DEPTH + i).alias(n) for i, n in enumerate(levels)], draws.alias("draws"))
    rows, done = rows.withColumn("node", F.col("n0")), []
    after = [F.col(n) for n in levels[1:]] + [F.xxhash64("node", F.substring("draws", i + 1, 1)) for i in range(DEEPER)]
    for i, branch in enumerate([*after, None]):
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sized = rows.join(sizes, "node")
        large = F.lit(False) if branch is None else F.col("size") > (SMALL_NODE if i < DEPTH - 1 else LARGE_NODE)
        done.append(sized.where(~large).select("node", "doc_id"))
        if branch is not None:
            rows = written(sized.where(large).select("doc_id", branch.alias("node"), *levels[i + 2:], "draws"), "large-nodes")
    return reduce(DataFrame.unionByName, done)


def least_agreement(percent: int, draws: int) -> float:
    """How many draws agree at least, up to four standard deviations below the similarity sought."""
    share = percent / 100
    return draws * share - 4 * (draws * share * (1 - share)) ** 0.5


def by_node(members: DataFrame, look: Callable[[pd.DataFrame], np.ndarray], names: list[str]) -> DataFrame:
    """The rows of whole numbers that `look` finds in each node. A task holds one node and one batch at a time."""
    def each(batches):
        rest = None
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
                nodes = rest["node"].to_numpy()
                # The last node may go on in the next batch.
                ready, rest = (rest[nodes != nodes[-1]], rest[nodes == nodes[-1]]) if len(nodes) else (rest, None)
            else:
                ready, rest = rest, None
            if ready is not None and len(ready):
                cuts = np.flatnonzero(np.diff(ready["node"].to_numpy())) + 1
                found = [look(ready.iloc[a:b]) for a, b in zip([0, *cuts], [*cuts, len(ready)])]
                yield pd.DataFrame(np.concatenate(found), columns=names)

    return members.repartition("node").sortWithinPartitions("node", "n_shingles", "doc_id").mapInPandas(
        each, ", ".join(f"{n} long" for n in names))


def sketches_of(node: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(node["sketch"]), "uint8").reshape(len(node), -1)


def neighbour_pairs(members: DataFrame, percent: int) -> DataFrame:
    """(a, b), a < b: each document and its most similar earlier neighbour in a node, if their sketches
    allow for the similarity sought."""
    least = least_agreement(percent, GLANCE)

    def look(node: pd.DataFrame) -> np.ndarray:
        ids, sketches, found = node["doc_id"].to_numpy(), sketches_of(node), []
        for i in range(1, len(ids)):
            begin = max(0, i - NEIGHBOURS)
            shares = (sketches[begin:i] == sketches[i]).sum(axis=1)
            best = int(shares.argmax())
            if shares[best] >= least:
                found.append(sorted((ids[begin + best], ids[i])))
        return np.array(found, "int64").reshape(-1, 2)

    return by_node(members, look, ["a", "b"]).distinct()


def members_with_partners(members: DataFrame, percent: int) -> DataFrame:
    """The members (node, doc_id, component, n_shingles) of which some other component in their node has one similar enough by sketch."""
    names = ["node", "doc_id", "component", "n_shingles"]
    least, least_at_a_glance = least_agreement(percent, SKETCH), least_agreement(percent, GLANCE)

    def look(node: pd.DataFrame) -> np.ndarray:
        groups, whole = node["component"].to_numpy(), sketches_of(node)
        sketches, paired = np.ascontiguousarray(whole[:, :GLANCE]), np.zeros(len(node), bool)
        # Members of the largest component need no comparison among themselves.
        values, sizes = np.unique(groups, return_counts=True)
        for i in np.flatnonzero(groups != values[sizes.argmax()]).tolist():
            near = np.flatnonzero(((sketches == sketches[i]).sum(axis=1) >= least_at_a_glance) & (groups != groups[i]))
            near = near[(whole[near] == whole[i]).sum(axis=1) >= least]
            paired[near] = True
            paired[i] |= len(near) > 0
        return np.stack([node[n].to_numpy()[paired] for n in names], axis=1)

    return by_node(members, look, names)


def joining_links(sets: list[np.ndarray], groups: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Places (i, j) of similar sets of different groups, as many as it takes to join the groups that are linked.

    Products of tables of sets by shingles count what all pairs have in common, some rows and columns at a time.
    """
    sizes, labels, leader = np.array(list(map(len, sets))), np.array(groups), {g: g for g in groups}

    def lead(g: int) -> int:
        while leader[g] != g:
            leader[g] = g = leader[leader[g]]
        return g

    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # What only one set has is in no intersection.
    shared = uses > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column, n_columns = owner[order], column[order], int(shared.sum())
    width, height = max(1, CELLS // len(sets)), max(1, CELLS // len(sets))
    for top in range(0, len(sets), height):
        rows = min(height, len(sets) - top)
        both = np.zeros((rows, len(sets)), "float32")
        for left in range(0, n_columns, width):
            a, b = np.searchsorted(column, (left, left + width))
            table = np.zeros((len(sets), min(width, n_columns - left)), "float32")
            table[owner[a:b], column[a:b] - left] = 1
            both += table[top:top + rows] @ table.T
        similar = 100 * both >= percent * (sizes[top:top + rows, None] + sizes - both)
        similar &= labels[top:top + rows, None] != labels
        for i in np.flatnonzero(similar.any(axis=1)).tolist():
            others = np.flatnonzero(similar[i])
            for j in others[np.unique(labels[others], return_index=True)[1]].tolist():
                one, other = lead(groups[top + i]), lead(groups[j])
                if one != other:
                    leader[one] = other
                    yield top + i, j


def links_between_groups(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links on whole shingle sets that join different components within a node; at most one less than components."""
    texts = needed_texts(members.select("doc_id"), docs)

    def look(node: pd.DataFrame) -> np.ndarray:
        ids, sets = node["doc_id"].tolist(), [shingles(t, words) for t in node["text"]]
        found = [sorted((ids[i], ids[j])) for i, j in joining_links(sets, node["component"].tolist(), percent)]
        return np.array(found, "int64").reshape(-1, 2)

    return by_node(members.join(texts, "doc_id"), look, ["a", "b"]).distinct()


def needed_texts(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, text) of some documents."""
    needed = written(ids.distinct(), "candidate-ids")
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    return written(docs.select("doc_id", "text").join(needed, "doc_id"), "candidate-texts")


def confirmed(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    texts = needed_texts(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs)

    def check(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = shingles(a, words), shingles(b, words)
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("tb")), "b")
            .select("a", "b", "ta", "tb").mapInArrow(check, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by similar shingle sets.

    Two documents are linked if their sets share at least `percent` per cent of all their
    shingles; component_id is the smallest doc_id reachable by links. Equal sets are
    searched once. A document without words has an empty set and stays alone. Repeated rows come
    back as often as they occur.
    """
    every = written(profiles(docs, words), "shingle-profiles")
    first = written(every.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("doc_id")), "equal-sets")
    distinct = every.join(first.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    distinct = written(distinct, "distinct-sets")
    members = written(leaf_members(distinct), "tree-nodes")
    sketches = distinct.select("doc_id", "n_shingles", "sketch")
    glances = sketches.withColumns({"sketch": F.substring("sketch", 1, GLANCE), "component": F.col("doc_id")})
    links = written(confirmed(written(neighbour_pairs(members.join(glances, "doc_id"), percent), "pairs"),
                              docs, words, percent), "links")
    groups = written(connected_components(links.toDF("src", "dst")), "groups")
    labelled = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    mixed = labelled.groupBy("node").agg((F.min("component") != F.max("component")).alias("mixed")).where("mixed")
    paired = members_with_partners(labelled.join(mixed.select("node"), "node").join(sketches, "doc_id"), percent)
    more = written(links_between_groups(written(paired, "members-with-partners"), docs, words, percent), "links-between-groups")
    groups = connected_components(links.unionByName(more).toDF("src", "dst"))
    component = first.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "same", F.coalesce("component", "doc_id").alias("component_id"))
    return every.join(component, "same", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, that with the smallest doc_id; all columns stay."""
    groups = near_duplicate_groups(docs, words, percent)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
