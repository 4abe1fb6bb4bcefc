"""Pieces hold the library's token ids, each once, and fill sequences without gaps."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordercraft.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "a", " a  b ", "end\n next \n more", "don't  stop 's 12 3½ ²x", "日本語 テキスト 🙂🙂",
         "a b  c", "word " * 700, "x\x1c y \x85z"]


LIBRARY = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def library_ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


def read_back(pieces):
    """Token ids by document, and the pieces by sequence."""
    documents, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u2").tolist()
        assert len(ids) == p["length"] > 0
        documents[p["doc_id"]][p["start"]] = ids
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
    whole = {}
    for doc, own in documents.items():
        whole[doc] = [i for start in sorted(own) for i in own[start]]
        assert sorted(own) == [0, *np.cumsum([len(own[s]) for s in sorted(own)]).tolist()[:-1]]
    return whole, sequences


@pytest.mark.parametrize("size", [16, 64])
def test_documents_come_back_whole(spark, size):
    seeded = random.Random(4)
    texts = TEXTS + ["".join(seeded.choices("ab 'st\n.1é", k=seeded.randrange(90))) for _ in range(150)] + ["same text"] * 90
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = packing.pack_documents(docs, RANKS, size=size).cache()
    rows = pieces.collect()
    whole, sequences = read_back(rows)
    assert whole == {i: [*library_ids(t or ""), 0] for i, t in enumerate(texts)}
    held = [sum(n for _, n in own) for own in sequences.values()]
    tokens = sum(map(len, whole.values()))
    assert max(held) <= size and len(held) * size < 1.02 * tokens + 2 * size
    sums = pieces.select("ids", packing.checksum("ids", "length").alias("crc")).collect()
    assert all(crc == crc32(np.frombuffer(ids, "<u2").astype("<u4").tobytes()) for ids, crc in sums)
    lengths = [len(r["ids"]) for r in packing.sequences(pieces, size).collect()]
    assert len(lengths) == len(sequences) and all(n == size or n & (n - 1) == 0 for n in lengths)


def test_rests_that_never_fit_together_are_cut():
    plan, packs = packing.pack_lengths({60: 1000}, 100)
    assert packs == 606
    room = defaultdict(int)
    for (length, rank, places), following in zip(plan, [*plan[1:], (60, 1000, [])], strict=True):
        assert sum(part for _, part, _, _ in places) == length
        for k in range(following[1] - rank):
            for _, part, pack, _ in places:
                room[pack + k] += part
    assert max(room.values()) <= 100 and sum(room.values()) == 60_000


def test_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    out = packing.pack_documents(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], schema), RANKS).collect()
    assert len({r["sequence_id"] for r in out}) == 1 and sorted(r["offset"] for r in out) in ([0, 3, 6], [0, 1, 4], [0, 3, 4])
    assert packing.pack_documents(spark.createDataFrame([], schema), RANKS).count() == 0
