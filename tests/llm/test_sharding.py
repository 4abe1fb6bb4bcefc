"""Shards are even, slots gapless, and copies stay together."""

from collections import Counter
from zlib import crc32

import pytest

from ordercraft.llm import positions, sharding


@pytest.mark.parametrize("bucket", [50_000, 7])
def test_even_shards(spark, monkeypatch, bucket):
    monkeypatch.setattr(positions, "BUCKET_ROWS", bucket)
    texts = ([f"own {i}" for i in range(150)] + ["hot"] * 90 + [f"pair {i // 2}" for i in range(60)]
             + [None, "", "é"])
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(5, "own 5", 1), (None, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    out = sharding.shard_documents(docs, shards=8).collect()
    sizes = Counter(r["shard"] for r in out)
    assert len(out) == len(rows) and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(n))
    by_text = {}
    for row in out:
        text = dict((a, b) for a, b, _ in rows)[row["doc_id"]] or ""
        assert (row["size"], row["text_crc32"]) == (len(text.encode()) + 1, crc32(text.encode()))
        by_text.setdefault(text, []).append(row["shard"])
    pairs = [s for t, s in by_text.items() if t.startswith("pair")]
    assert sum(len(set(s)) == 1 for s in pairs) >= 28
    assert max(Counter(by_text["hot"]).values()) >= 15


def test_fewer_rows_than_shards(spark):
    schema = "doc_id long, text string"
    out = sharding.shard_documents(spark.createDataFrame([(1, "a"), (2, "a")], schema)).collect()
    assert [r["slot"] for r in out] == [0, 0] and len({r["shard"] for r in out}) == 2
    assert sharding.shard_documents(spark.createDataFrame([], schema)).count() == 0
