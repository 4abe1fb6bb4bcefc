"""Removed bytes equal those found by looking up every window of every text."""

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from ordercraft.llm import passages


def plain(texts, length):
    """Which bytes of each text go, from the definition."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        out.append(gone)
    return out


def made_up(seed):
    seeded = random.Random(seed)

    def prose(n):
        return "".join(seeded.choices("abcdefg é\n", k=n))
    shared, other = prose(600), prose(420)
    texts = [prose(900) + shared + prose(300), shared[:500], prose(50) + shared[120:580] + prose(700),
             shared[:399], other + prose(10) + other, "ab " * 900, prose(333) + "ab " * 200, "x" * 401, "x" * 400]
    base = prose(3000)
    texts += [base, base, base[:1500] + "!" + base[1500:], base[:700] + "é" + base[900:]]
    return texts + [prose(seeded.randint(0, 2000)) for _ in range(20)]


@pytest.mark.parametrize("shard", [1 << 18, 1500])
def test_merged_transforms(monkeypatch, shard):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard)
    texts = [t.encode() for t in made_up(shard)]
    seen = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    for text, found in zip(texts, passages.repeated_windows(texts, 400), strict=True):
        assert found.tolist() == [i for i in range(len(text) - 399) if seen[text[i:i + 400]] > 1]


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(passages, "MERGE_BYTES", 5000)
    texts = [*made_up(5), None, ""]
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept_bytes string")
    out = passages.remove_repeats(docs).collect()
    expected = Counter()
    for (i, t, _), gone in zip(rows, plain([(t or "").encode() for t in texts], 400), strict=True):
        expected[i, t, bytes(b for b, g in zip((t or "").encode(), gone) if not g), gone.count(b"\x00\x01")
                 + gone.startswith(b"\x01")] += 1
    assert Counter((r["doc_id"], r["text"], bytes(r["kept_bytes"]), len(r["removed_spans"])) for r in out) == expected
    assert passages.remove_repeats(docs.limit(0)).count() == 0


def test_a_task_merges_few_texts_at_a_time():
    seeded = random.Random(3)
    texts = [seeded.randbytes(2000) for _ in range(1500)]
    rows = [(i % 1500, i, texts[i % 1500] + b"!" * (i // 1500)) for i in range(3000)]
    seeded.shuffle(rows)
    table = pa.table(dict(zip(("anchor", "body_hash", "body"), map(list, zip(*rows)))))
    tracemalloc.start()
    found = passages._merge_texts(400)(table).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted((r["anchor"], r["body_hash"], r["low"], r["high"]) for r in found) == sorted(
        (anchor, body_hash, 0, 1600) for anchor, body_hash, _ in rows)
    assert peak < 40 * table["body"].nbytes
