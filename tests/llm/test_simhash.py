"""Near-duplicate groups equal those of a comparison of all pairs."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordercraft.llm import simhash


def reachable(values, budget):
    """Smallest index that each value reaches, by comparing all pairs."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if (int(a) ^ int(values[j])).bit_count() <= budget:
                lo, hi = sorted((find(i), find(j)))
                root[hi] = lo
    return [find(i) for i in range(len(values))]


def clustered(seed, centres, copies):
    """Made-up fingerprints: some centres, each with variants of a few flipped bits."""
    seeded = random.Random(seed)
    out = {0, 1, 2 ** 64 - 1}
    for _ in range(centres):
        centre = seeded.getrandbits(64)
        for _ in range(seeded.randint(1, copies)):
            value = centre
            for _ in range(seeded.randint(0, 5)):
                value ^= 1 << seeded.randrange(64)
            out.add(value)
    return np.array(sorted(out), np.uint64)


@pytest.mark.parametrize("budget", [0, 1, 4])
def test_trie_walk_finds_all_links(budget):
    values = clustered(budget, 120, 8)
    assert simhash.trie_groups(values, 0, budget).tolist() == reachable(values, budget)


@pytest.mark.parametrize("budget", [0, 1, 4, 7])
def test_each_near_pair_shares_a_subtree(budget):
    seeded = random.Random(budget)
    orders = simhash.block_orders(budget)
    assert all(sorted(bit for first, end in blocks for bit in range(first, end)) == list(range(64))
               for blocks in orders)
    for _ in range(300):
        a = seeded.getrandbits(64)
        b = a
        for bit in seeded.sample(range(64), budget):
            b ^= 1 << bit
        pair = np.array([a, b], np.uint64)
        tops = [sum(end - first for first, end in blocks[:2]) for blocks in orders]
        moved = [simhash.in_order(pair, blocks) for blocks in orders]
        assert any(int(x) >> 64 - top == int(y) >> 64 - top for (x, y), top in zip(moved, tops, strict=True))
        assert all((int(x) ^ int(y)).bit_count() == budget for x, y in moved)


def test_links_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_LEAVES", 40)
    values = clustered(7, 150, 6)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    found = {i: i for i in values.view(np.int64).tolist()}
    groups = simhash.components(simhash.near_links(prints, 4)).collect()
    found.update({r["node"]: r["root"] for r in groups})
    expected = reachable(values, 4)
    signed = values.view(np.int64).tolist()
    members = {}
    for value, root in zip(signed, expected, strict=True):
        members.setdefault(root, set()).add(found[value])
    assert all(len(roots) == 1 for roots in members.values())
    assert len({next(iter(r)) for r in members.values()}) == len(members)


def plain_simhash(text, words):
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        tokens = tokens.replace(space, " ")
    tokens = [t for t in tokens.split(" ") if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_documents(spark):
    base = "One two three four five six seven eight nine ten eleven twelve " * 4
    texts = [None, "", " \n", "One two", "ONE\ttwo", "Ü one\xa0two three four FIVE", base, base.upper(), base + "x"]
    rows = [(100 - i, t, "s") for i, t in enumerate(texts)] + [(None, base, "s"), (94, base, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    out = simhash.near_duplicates(docs).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in out}
    assert len(out) == len(rows)
    for i, text in enumerate(texts):
        assert prints[100 - i] == f"{plain_simhash(text, 4):016x}"
    values = [plain_simhash(t, 4) for _, t, _ in rows]
    expected = reachable(values, 4)
    for row in out:
        own = expected[next(i for i, r in enumerate(rows) if r[0] == row["doc_id"])]
        assert row["component_id"] == min(r[0] for r, e in zip(rows, expected, strict=True)
                                          if e == own and r[0] is not None)
    kept = simhash.keep_one(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == sorted({r["component_id"] for r in out})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_groups_without_ids_keep_one_row_each(spark):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "green", "blue")]
    rows = [(None, t) for t in texts * 2] + [(5, texts[0])]
    out = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in out) == sorted([(5, texts[0]), (0, texts[1]), (0, texts[2])])
