"""Token quotas equal a plain top-down allocation, and leaves fill them."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordercraft.llm import mixing, positions

SCHEMA = "doc_id long, text string, lang string, source string, kind string, epoch string"
WEIGHTS = {"domain": {"a": 3.0}, "lang": {"en": 4.0}, "source": {"s1": 2.0}}


def pour(budget, nodes):
    """Share ``budget`` over ``{name: (weight, capacity)}`` step by step."""
    got = dict.fromkeys(nodes, 0.0)
    while budget > 1e-9 and (open_ := [n for n in nodes if got[n] < nodes[n][1] - 1e-9]):
        total = sum(nodes[n][0] for n in open_)
        step = min(budget / total, min((nodes[n][1] - got[n]) / nodes[n][0] for n in open_))
        for n in open_:
            got[n] += step * nodes[n][0]
        budget -= step * total
    return got


def allocate(leaves, share, epochs):
    budgets = {(): share * sum(leaves.values())}
    for depth, level in enumerate(mixing.LEVELS, 1):
        below = {}
        for parent, budget in budgets.items():
            caps = defaultdict(float)
            for leaf, n in leaves.items():
                if leaf[:depth - 1] == parent:
                    caps[leaf[:depth]] += epochs * n
            below |= pour(budget, {k: (WEIGHTS[level].get(k[-1], 1.0), c) for k, c in caps.items()})
        budgets = below
    return budgets


@pytest.mark.parametrize(("share", "epochs", "bucket"), [(1.0, 2, 50_000), (0.5, 1, 5), (3.0, 2, 50_000)])
def test_leaves_fill_their_quotas(spark, monkeypatch, share, epochs, bucket):
    monkeypatch.setattr(positions, "BUCKET_ROWS", bucket)
    rows = []
    for i in range(400):
        lang = ["en", "en", "de", None][i % 4]
        rows.append((i, "w " * (1 + i % 13), lang, f"s{i % 3}", "a" if i % 10 == 0 else "b", "clash"))
    rows += [(500, None, "en", "s1", "b", ""), (501, "", "en", None, "b", ""), rows[7]]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = mixing.mix_sources(docs, WEIGHTS, share, epochs, domain=F.col("kind")).collect()
    leaves, got, longest = Counter(), Counter(), 13 * 2
    for _, text, lang, source, kind, _ in rows:
        leaves[kind, lang, source] += len((text or "").split())
    for r in out:
        got[r["kind"], r["lang"], r["source"]] += len((r["text"] or "").split())
    for leaf, quota in allocate(leaves, share, epochs).items():
        assert quota - 1e-6 <= got[leaf] <= quota + longest, leaf
    copies = Counter((r["doc_id"], r["epoch"]) for r in out)
    assert max(r["epoch"] for r in out) <= epochs and copies.pop((7, 1), 2) == 2


def test_empty_table(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA), WEIGHTS).count() == 0
