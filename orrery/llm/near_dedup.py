"""Near-duplicate documents by a chosen-path similarity join.

Documents are sets of word shingles, linked when the Jaccard similarity of two
sets reaches a threshold.

1. Equal sets collapse to one representative.
2. Each of ``trees`` independent trees leads a representative along a path of ``STEPS``
   minwise tokens of its set.  Similar sets share most minwise tokens, so they reach
   the same node in at least one tree with a probability close to one, while sets
   with little in common hardly ever do.  A representative is in one node of each
   tree, however many others resemble it.
3. Small nodes are compared exhaustively on minwise signatures, with a margin
   below the threshold.  Nodes of more than ``node_size`` members are cut into
   blocks that share some pivots.  Copies of one text are then connected, and only
   members that are not meet all others.  Every part reports one link per member at most.
4. The groups so found are compared again, now on the full shingle sets, and
   only links that reach the threshold join documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.llm.components import connected_components
from orrery.llm.tables import map_groups, saved
from orrery.llm.words import Windows, text_bytes, word_hashes
from orrery.sources.tables import read_table

SIGNATURE = 128
#: Four standard errors of a similarity of 0.85 estimated from 128 minwise tokens, and a bit.
MARGIN = 0.15
#: Minwise tokens that lead to a node.
STEPS = 3
#: Members of a large group that all others are compared with first.
PIVOTS = 32


class _Shingles:
    """Distinct shingle hashes of texts, sorted."""

    def __init__(self, width: int):
        self.width, self.windows = width, Windows()

    def of(self, text: bytes) -> np.ndarray:
        words = word_hashes(text.lower().split())
        if not len(words):
            return words
        return np.unique(self.windows.of(words, min(self.width, len(words))))


def _minwise(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each multiplicative order."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for part in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[part : part + 2048, None] * factors).min(axis=0))
    return least


def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(20_011).integers(1, 2**63, n).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _features(docs: DataFrame, width: int, trees: int) -> DataFrame:
    """Per document: set size, a fingerprint of the set, the end of its path in each tree, and a signature of one byte a token."""

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, factors = _Shingles(width), _factors(trees * STEPS + SIGNATURE)
        whole = Windows()
        turns = np.array([[pow(0x9E3779B97F4A7C15, step, 1 << 64)] for step in range(STEPS)], np.uint64)
        for batch in batches:
            sizes, prints, roots, signatures = [], [], [], []
            for text in text_bytes(batch["text"]):
                found = shingles.of(text)
                sizes.append(len(found))
                least = _minwise(found, factors)
                prints.append(int(whole.of(found, len(found)).view(np.int64)[0]) if len(found) else 0)
                roots.append((least[: trees * STEPS].reshape(STEPS, trees) * turns).sum(axis=0, dtype=np.uint64).view(np.int64))
                signatures.append((least[trees * STEPS :] & np.uint64(255)).astype(np.uint8).tobytes())
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": pa.array(sizes, pa.int64()), "fingerprint": pa.array(prints, pa.int64()),
                "roots": pa.array(roots, pa.list_(pa.int64())), "signature": pa.array(signatures, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        of_texts, "doc_id long, n_shingles long, fingerprint long, roots array<long>, signature binary")


def _nodes(sets: DataFrame, least_members: int = 2) -> DataFrame:
    """The node of each set in each tree, with its number of ``members``, if there are ``least_members`` or more."""
    reached = (sets.select("doc_id", F.posexplode("roots").alias("tree", "root"))
               .select("doc_id", F.xxhash64("tree", "root").alias("node")))
    return reached.join(reached.groupBy("node").agg(F.count("*").alias("members")).where(F.col("members") >= least_members), "node")


def _dealt(members: DataFrame, block_size: int) -> DataFrame:
    """``doc_id`` and ``part`` of all members: groups of up to ``block_size`` members are one part.

    A larger group is cut into blocks, and some of its members, the pivots, join every block.
    """
    blocks = F.ceil(F.col("members") / F.lit(block_size)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    first = Window.partitionBy("group").orderBy(F.xxhash64("doc_id"))
    pivots = (members.where(F.col("members") > block_size).withColumn("place", F.row_number().over(first))
              .where(F.col("place") <= PIVOTS).withColumn("own", own)
              .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).where("block != own"))
    return (members.withColumn("block", own).select("group", "doc_id", "block")
            .unionByName(pivots.select("group", "doc_id", "block")).select("doc_id", F.xxhash64("group", "block").alias("part")))


def _left_over(members: DataFrame, linked: DataFrame, block_size: int) -> DataFrame:
    """Parts in which the members that pivots left apart meet all members of their group.

    Most members of a large group are already ``linked`` to each other.  Only the others can still have
    links that are not known, so their number decides how many parts there are.
    """
    crowded = saved(members.where(F.col("members") > block_size).join(linked, "doc_id", "left")
                    .select("group", "doc_id", "members", F.coalesce("component", "doc_id").alias("component")), "crowded-groups")
    main = (crowded.groupBy("group", "component").agg(F.count("*").alias("n"))
            .groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n")))
    rest = saved(crowded.join(main, "group").where("component != main").select("group", "doc_id", "members"), "members-apart")
    number = rest.groupBy("group").agg(F.ceil(F.count("*") / F.lit(block_size)).cast("int").alias("rest_blocks"))
    blocks = F.ceil(F.col("members") / F.lit(block_size)).cast("int")
    deal = lambda n: F.pmod(F.xxhash64("doc_id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    apart = rest.join(number, "group").select("group", "doc_id", deal(F.col("rest_blocks")).alias("own"), every(blocks).alias("other"))
    others = crowded.join(number, "group").select("group", "doc_id", deal(blocks).alias("other"), every(F.col("rest_blocks")).alias("own"))
    return apart.unionByName(others).select("doc_id", F.xxhash64("group", "own", "other").alias("part")).distinct()


def _linked_groups(members: DataFrame, block_size: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected documents among the members of each ``group``: ``doc_id`` and ``component``.

    ``members`` has ``group``, ``doc_id`` and the number of ``members`` of the group; ``compare`` links the
    documents of each part.  Finds what comparing all pairs of a group would connect.
    """
    members = saved(members, "group-members")
    linked = connected_components(compare(_dealt(members, block_size)))
    if members.where(F.col("members") > block_size).isEmpty():
        return linked
    more = compare(_left_over(members, linked, block_size))
    return connected_components(more.unionByName(linked.select(F.col("doc_id").alias("a"), F.col("component").alias("b"))))


def _least_tokens(threshold: float) -> int:
    """Equal minwise tokens from which two sets may reach the threshold."""
    return int((threshold - MARGIN) * SIGNATURE)


def _alike_in_node(threshold: float):
    """Joins the members of a node whose signatures nearly reach the threshold: one link per member."""

    def links(table: pa.RecordBatch) -> pa.RecordBatch:
        ids = table["doc_id"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), SIGNATURE)
        least = _least_tokens(threshold)
        group = _joined(len(ids), lambda i, rest: (signatures[rest] == signatures[i]).sum(axis=1) >= least)
        return _stars(ids, group)

    return links


def _joined(n: int, linked) -> np.ndarray:
    """Group numbers of 0..n-1 under ``linked(i, others)``.

    Walks each group breadth-first over the members not yet reached, so a member
    found once is not compared with the rest of its own group again.
    """
    group, rest = np.full(n, -1), np.arange(n)
    while len(rest):
        start, rest = rest[0], rest[1:]
        group[start], queue = start, [start]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            group[rest[hit]] = start
            queue.extend(rest[hit].tolist())
            rest = rest[~hit]
    return group


def _stars(ids: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
    """A link from each member to the smallest id of its group."""
    order = np.lexsort((ids, group))
    first = np.r_[True, group[order][1:] != group[order][:-1]]
    least = ids[order][np.flatnonzero(first)][np.cumsum(first) - 1]
    return pa.record_batch({"a": ids[order][~first], "b": least[~first]})


class _Bitmaps:
    """Exact intersection sizes within a part, from one bit for each shingle that two members share."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        every, counts = np.unique(np.concatenate(sets), return_counts=True)
        shared = every[counts > 1]
        width = len(shared) // 64 + 1
        self.bits = np.zeros((len(sets), width), np.uint64)
        for i, own in enumerate(sets):
            at = np.searchsorted(shared, own)
            at = at[shared[np.minimum(at, len(shared) - 1)] == own] if len(shared) else at[:0]
            at = at[at < len(shared)]
            np.bitwise_or.at(self.bits[i], at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))

    def common(self, i: int, rest: np.ndarray) -> np.ndarray:
        filled = np.flatnonzero(self.bits[i])
        own, out = self.bits[i, filled], np.empty(len(rest), np.int64)
        for at in range(0, len(rest), 256):
            part = self.bits[np.ix_(rest[at : at + 256], filled)]
            out[at : at + 256] = np.bitwise_count(part & own).sum(axis=1)
        return out


def _linked_in_part(percent: int):
    """Joins the members of a part whose full sets reach the threshold: one link per member."""

    def links(table: pa.RecordBatch) -> pa.RecordBatch:
        ids = table["doc_id"].to_numpy()
        sets = _Bitmaps([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])

        def close(i: int, rest: np.ndarray) -> np.ndarray:
            common = sets.common(i, rest)
            return 100 * common >= percent * (sets.sizes[i] + sets.sizes[rest] - common)

        return _stars(ids, _joined(len(ids), close))

    return links


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, trees: int = 16, node_size: int = 512) -> DataFrame:
    """Groups of documents linked by near-equal shingle sets.

    ``docs`` has ``doc_id`` (long, unique) and ``text``.  Words are runs of
    characters other than white space, with A-Z in lower case.  Two documents are
    linked when the intersection of their sets of ``shingle``-word runs is at
    least ``percent`` hundredths of the union.  Texts with fewer words are one
    shingle.  Returns per document ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id that links lead to, itself included) and ``kept`` (whether
    it is that document).  Null texts and texts without words have an empty set,
    which nothing is linked with.
    """
    features = saved(_features(docs, shingle, trees), "shingle-features")
    filled = features.where("n_shingles > 0")
    classes = saved(filled.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "shingle-classes")
    sets = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")

    def alike(parts: DataFrame) -> DataFrame:
        return map_groups(parts.join(features.select("doc_id", "signature"), "doc_id"), ["part"], _alike_in_node(percent / 100), "a long, b long")

    groups = saved(_linked_groups(_nodes(sets).withColumnRenamed("node", "group"), node_size, alike), "alike-documents")
    suspects = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component").withColumnRenamed("component", "group")
    alike_texts = saved(docs.select("doc_id", "text").join(groups.select("doc_id"), "doc_id", "left_semi"), "alike-texts")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = _Shingles(shingle)
        for batch in batches:
            found = [shingles.of(text).tobytes() for text in text_bytes(batch["text"])]
            yield pa.record_batch({"part": batch["part"], "doc_id": batch["doc_id"], "shingles": pa.array(found, pa.binary())})

    def near(parts: DataFrame) -> DataFrame:
        texts = alike_texts.join(parts.hint("merge"), "doc_id").select("part", "doc_id", "text")
        return map_groups(texts.mapInArrow(full_sets, "part long, doc_id long, shingles binary"), ["part"], _linked_in_part(percent), "a long, b long")

    linked = _linked_groups(suspects, node_size, near)

    of_class = (classes.join(linked.select(F.col("doc_id").alias("first_id"), "component"), "first_id", "left")
                .select("fingerprint", F.coalesce("component", "first_id").alias("component")))
    return (features.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("fingerprint")).alias("fingerprint"))
            .join(of_class, "fingerprint", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity of 85 percent or more."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, percent=85)
