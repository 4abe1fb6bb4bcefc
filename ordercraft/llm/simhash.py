"""SimHash near-duplicates: fingerprints joined to themselves through a binary trie.

The trie holds the distinct fingerprints, most significant bit first. A traversal
walks pairs of nodes of equal depth together, counts the bits in which their
prefixes differ and drops a pair as soon as the count exceeds the budget.

The walk is distributed over subtrees. The bits are cut into two blocks more than the
budget, so fingerprints within the budget agree in at least two whole blocks. For
each two blocks there is a trie that has these blocks on top: one of the tries holds
both fingerprints in the same subtree below them. Each fingerprint is copied once a
trie, 15 times for a budget of 4, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.components import components
from ordercraft.llm.names import set_aside
from ordercraft.session import work_root

BITS = 64
SEED = 42
TASK_LEAVES = 1 << 14     # fingerprints of one trie that are walked together, on average
PAIRS_AT_ONCE = 1 << 19   # node pairs that a step of the traversal works on
LEAF_PAIRS = 16           # node pairs with so few leaf pairs are compared directly


def simhash(text: bytes, words: int) -> int:
    """The 64-bit SimHash of the word shingles of a UTF-8 text, as an unsigned integer."""
    from xxhash import xxh64_intdigest

    found = text.lower().split()
    if not found:
        return 0
    if len(found) < words:
        found = [b" ".join(found)]
    else:
        found = list(map(b" ".join, zip(*(found[i:] for i in range(words)))))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(found), 1 << 15):
        part = found[at:at + (1 << 15)]
        hashes = np.fromiter((xxh64_intdigest(x, SEED) for x in part), ">u8", len(part))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(found)).tobytes(), "big")


def fingerprint(text: Column, words: int) -> Column:
    """SimHash of ``text`` as a bigint holding the 64 bits; null and wordless texts give zero."""
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [simhash(x.as_py() or b"", words) for x in batch.cast(pa.binary())]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return F.arrow_udf(hashed, "bigint")(text)


class Trie:
    """Binary trie over sorted distinct 64-bit values; nodes are built level by level."""

    def __init__(self, values: np.ndarray, top: int):
        self.values, self.top, self.levels = values, top, {}

    def level(self, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First leaf of each node, leaves in each node, and the node of each leaf."""
        if depth not in self.levels:
            new = np.ones(len(self.values), bool)
            if depth:
                prefix = self.values >> np.uint64(BITS - depth)
                new[1:] = prefix[1:] != prefix[:-1]
            else:
                new[1:] = False
            start = np.flatnonzero(new).astype(np.int32)
            count = np.diff(np.append(start, len(new))).astype(np.int32)
            self.levels[depth] = start, count, (np.cumsum(new) - 1).astype(np.int32)
        return self.levels[depth]

    def children(self, depth: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The 0 and the 1 child of each node, or -1 where there is none."""
        start, count, _ = self.level(depth)
        below = self.level(depth + 1)[2]
        first, last = start[nodes], start[nodes] + count[nodes] - 1
        bit = np.uint64(1 << (BITS - 1 - depth))
        return (np.where(self.values[first] & bit, -1, below[first]),
                np.where(self.values[last] & bit, below[last], -1))


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a`` and ``b`` in place; a root is the smallest member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root[root] != root).any():
            root[:] = root[root]


def trie_groups(values: np.ndarray, top: int, budget: int) -> np.ndarray:
    """For sorted distinct ``values``: the smallest index that each value reaches over links of at most
    ``budget`` differing bits between values of the same subtree of depth ``top``.

    Pairs of nodes whose leaves already are in one group are not walked again, so a
    large group of near copies costs no more than its spanning links need.
    """
    trie, root = Trie(values, top), np.arange(len(values), dtype=np.int64)
    nodes = np.arange(len(trie.level(top)[0]), dtype=np.int32)
    todo = [(top, nodes, nodes, np.zeros(len(nodes), np.int8))]
    while todo:
        depth, a, b, bits = todo.pop()
        start, count, _ = trie.level(depth)
        low, high = np.minimum.reduceat(root, start), np.maximum.reduceat(root, start)
        open_ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
        a, b, bits = a[open_], b[open_], bits[open_]
        pairs = count[a].astype(np.int64) * count[b]
        few = (pairs <= LEAF_PAIRS) | (depth == BITS)
        if few.any():
            fa, fb, n = a[few], b[few], pairs[few]
            each = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
            x = start[fa][each] + at // count[fb][each]
            y = start[fb][each] + at % count[fb][each]
            near = np.bitwise_count(values[x] ^ values[y]) <= budget
            _merge(root, x[near], y[near])
            a, b, bits = a[~few], b[~few], bits[~few]
        if not len(a):
            continue
        (a0, a1), (b0, b1) = trie.children(depth, a), trie.children(depth, b)
        own = a == b
        more = bits + np.int8(1)
        # Across one bit: 0 with 1, and 1 with 0 unless both nodes are the same.
        left = np.concatenate([a0, a1, a0, np.where(own, -1, a1)])
        right = np.concatenate([b0, b1, b1, b0])
        spent = np.concatenate([bits, bits, more, more])
        keep = (left >= 0) & (right >= 0) & (spent <= budget)
        left, right, spent = left[keep], right[keep], spent[keep]
        for at in range(0, len(left), PAIRS_AT_ONCE):
            cut = slice(at, at + PAIRS_AT_ONCE)
            todo.append((depth + 1, left[cut], right[cut], spent[cut]))
    return root


def block_orders(budget: int) -> list[list[tuple[int, int]]]:
    """The orders of bit blocks ``(first, end)``, counted from the most significant bit, of all tries:
    each two blocks come first once."""
    count = budget + 2
    cuts = [BITS * i // count for i in range(count + 1)]
    blocks = list(zip(cuts, cuts[1:]))
    return [[*two, *(b for b in blocks if b not in two)] for two in combinations(blocks, 2)]


def in_order(values: np.ndarray, blocks: list[tuple[int, int]]) -> np.ndarray:
    """``values`` with their bit blocks put in the given order."""
    out = np.zeros_like(values)
    for first, end in blocks:
        width = np.uint64(end - first)
        out = out << width | values >> np.uint64(BITS - end) & np.uint64((1 << end - first) - 1)
    return out


def near_links(prints: DataFrame, budget: int) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``prints(fp)`` exactly as all pairs
    within ``budget`` bits would, at most one per fingerprint and trie."""
    orders = block_orders(budget)
    tops = [sum(end - first for first, end in blocks[:2]) for blocks in orders]
    masks = [sum((1 << end - first) - 1 << BITS - end for first, end in blocks[:2]) for blocks in orders]
    signed = [mask - (1 << BITS) if mask >> BITS - 1 else mask for mask in masks]
    parts = prints.count() // TASK_LEAVES + 1
    subtree = F.col("fp").bitwiseAND(F.get(F.lit(signed).cast("array<bigint>"), F.col("trie")))
    spread = (prints.select("fp", F.explode(F.lit(list(range(len(orders)))).cast("array<int>")).alias("trie"))
              .withColumn("part", F.pmod(F.xxhash64(subtree), F.lit(parts))))
    # The walk is long for its few bytes: a fixed number of tasks keeps adaptive execution from merging them.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def walk(table: pa.Table) -> pa.Table:
        trie = table["trie"][0].as_py()
        prints = table["fp"].to_numpy()
        values = in_order(prints.view(np.uint64), orders[trie])
        order = np.argsort(values)
        root = trie_groups(values[order], tops[trie], budget)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": prints[order[linked]], "b": prints[order[root[linked]]]})

    return (spread.repartition(tasks, "trie", "part").groupBy("trie", "part")
            .applyInArrow(walk, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = 4, budget: int = 4, id_col: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``budget`` bits;
    ``component_id`` is the smallest id reachable. Texts without words, null ones
    included, have fingerprint zero and are linked like any other. Equal texts share
    one fingerprint, which enters the join once. Repeated rows stay; a null id
    never names a component unless no member has an id. Other columns are ignored.
    """
    work_root(docs.sparkSession)
    prints = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text), words).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    groups = components(near_links(classes.select("fp"), budget))
    labelled = (classes.join(groups, classes["fp"] == groups["node"], "left")
                .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    named = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    labelled = labelled.join(named, "root").select("fp", "component_id")
    return (prints.join(labelled, "fp")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, words: int = 4, budget: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat the id of the document kept are reduced to one; a group without
    any id keeps one row.
    """
    # Rows without an id are told apart by their texts.
    docs, restore = set_aside(docs, "_key")
    unnamed = F.col("doc_id").isNull()
    keyed = docs.withColumn("_key", F.struct(unnamed.alias("unnamed"), F.col("doc_id").alias("id"),
                                             F.when(unnamed, F.xxhash64("text")).alias("text")))
    groups = near_duplicates(keyed, words, budget, id_col="_key")
    kept = groups.where(F.col("_key") == F.col("component_id")).select("_key").distinct()
    return restore(keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key"))
