"""Packing tokenized documents into sequences of a fixed length.

Documents are cut into full sequences and a rest. The rests are packed shortest pack
first over the histogram of their lengths: longest first, each goes to the pack that
holds least so far. Packs with the same contents are one pattern with a count, so the
size of the plan depends on the sequence length, not on the number of documents. Spark
numbers the documents of each length and finds their places in the plan by that rank.

Usually all rests fit whole. Where their lengths do not match (very many copies of one
document, say), the number of packs stops at ``SPARE`` more than the tokens need, and
rests that fit no pack are cut.
"""

from __future__ import annotations

import base64
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.positions import hash_key, positions
from ordercraft.session import job_dir

# How the vocabulary's texts are split before byte pairs are merged.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TABLE_WORDS = 500_000
SPARE = 0.01            # share of packs opened beyond what the tokens need before rests are cut
BATCH_TOKENS = 1 << 20  # tokens handed to Spark at once


class WordIds(dict):
    """Token ids, as little-endian bytes, of each word with the space before it.

    No token crosses a single space between two other characters, so such words are
    encoded apart. Words next to further white space map to None.
    """

    def __init__(self, ranks: dict[bytes, int]):
        from tiktoken import Encoding

        super().__init__()
        self.dtype = np.dtype("<u2" if len(ranks) <= 1 << 16 else "<u4")
        self.encoding = Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _bytes(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        apart = word and not word[0].isspace() and not word[-1].isspace()
        if len(self) >= TABLE_WORDS:
            self.clear()
        self[word] = self._bytes(" " + word) if apart else None
        return self[word]

    def encode(self, text: str) -> np.ndarray:
        first, *words = text.split(" ")
        found = [*map(self.__getitem__, words)]
        whole = None in found or first[-1:].isspace()
        return np.frombuffer(self._bytes(text) if whole else self._bytes(first) + b"".join(found), self.dtype)


@lru_cache(maxsize=1)
def word_table(ranks: bytes) -> WordIds:
    """The table for a rank file's contents; a worker keeps it from task to task."""
    return WordIds({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def cut_documents(docs: DataFrame, ranks: bytes, size: int, end: int, id_col: str, text: str) -> DataFrame:
    """Pieces of at most ``size`` tokens of each document and its end token.

    ``(id, start, length, doc_tokens, ids)``; ``ids`` holds two bytes a token, or four for
    vocabularies of over 65,536 tokens, little-endian.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(ranks)
        for batch in batches:
            rows, held = [], 0
            for at, body in enumerate(batch["text"]):
                ids = np.append(table.encode(body.as_py() or ""), table.dtype.type(end))
                rows += [(at, start, min(size, len(ids) - start), len(ids), ids[start:start + size].tobytes())
                         for start in range(0, len(ids), size)]
                held += len(ids)
                if held >= BATCH_TOKENS or at == len(batch) - 1:
                    owners, *columns = zip(*rows)
                    yield pa.record_batch([batch["id"].take(pa.array(owners)), *map(pa.array, columns)],
                                          ["id", "start", "length", "doc_tokens", "ids"])
                    rows, held = [], 0

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
            .mapInArrow(cut, f"id {kind}, start long, length long, doc_tokens long, ids binary"))


def pack_lengths(counts: dict[int, int], size: int, spare: float = SPARE
                 ) -> tuple[list[tuple[int, int, list[tuple[int, int, int, int]]]], int]:
    """Places of ``counts[length]`` rests of each length in packs of ``size``, and the number of packs.

    A row ``(length, rank, places)`` holds for the rests of that length from ``rank`` up to
    the next row's: each place ``(start, length, pack, offset)`` takes a part of a rest; the
    rest after ``rank`` by k uses the pack after ``pack`` by k.
    """
    most = math.ceil(sum(length * n for length, n in counts.items()) / size * (1 + spare))
    packs, opened = [], 0  # (tokens held, first pack, number of packs alike)
    runs = defaultdict(list)
    for length, n in counts.items():
        runs[length].append((length, 0, n, 0))
    placed = defaultdict(list)
    for left in range(size, 0, -1):
        for length, rank, n, start in runs.pop(left, []):
            while n:
                if opened < most and not (packs and packs[0][0] + left <= size):
                    new = min(n, most - opened)
                    heappush(packs, (0, opened, new))
                    opened += new
                held, pack, alike = heappop(packs)
                now, part = min(n, alike), min(left, size - held)
                placed[length].append((rank, rank + now, start, part, pack, held))
                if part < left:
                    runs[left - part].append((length, rank, now, start + part))
                if now < alike:
                    heappush(packs, (held, pack + now, alike - now))
                if held + part < size:
                    heappush(packs, (held + part, pack, now))
                rank, n = rank + now, n - now
    rows = []
    for length, own in placed.items():
        cuts = sorted({first for first, *_ in own})
        spans = [(cut, []) for cut in cuts]
        for first, end, start, part, pack, held in own:
            for i in range(bisect_right(cuts, first) - 1, len(cuts)):
                if cuts[i] >= end:
                    break
                spans[i][1].append((start, part, pack + cuts[i] - first, held))
        rows += [(length, cut, places) for cut, places in spans]
    return sorted(rows), opened


def pack_documents(docs: DataFrame, rank_file: str, size: int = 1024, end: int = 0, id_col: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``(id, start, length, doc_tokens, ids, sequence_id, offset)`` for each piece of a document.

    A document's tokens are those of ``text`` and the token ``end``; a null text counts as
    empty. Each token lies in one piece, and a sequence's pieces follow each other from
    offset 0. Repeated
    rows and null ids are packed like any others, other columns are ignored, and strings of
    control tokens in a text are ordinary text. Sequence ids are unique, not consecutive.
    """
    spark = docs.sparkSession
    path = f"{job_dir(spark, 'packing', fresh=True)}/pieces"
    with open(rank_file, "rb") as f:
        ranks = f.read()
    (cut_documents(docs, ranks, size, end, id_col, text)
     .withColumn("key", F.monotonically_increasing_id()).write.parquet(path))
    pieces = spark.read.parquet(path)
    rests = pieces.where(F.col("length") < size)
    counts = {r["length"]: r["count"] for r in rests.groupBy("length").count().collect()}  # below size rows
    plan, shared = pack_lengths(counts, size)
    full = pieces.where(F.col("length") == size).withColumns({
        "sequence_id": F.col("key") + shared, "offset": F.lit(0).cast("long")})
    if not plan:
        return full.drop("key").withColumnRenamed("id", id_col)

    # Ranks rise with the lengths before them, so one search finds length and rank.
    before = np.cumsum([0] + [counts.get(length, 0) for length in range(size)])
    starts = np.array([before[length] + rank for length, rank, _ in plan])

    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for length, rank in batches:
            at = before[length.to_numpy()] + rank.to_numpy()
            yield pa.array(np.searchsorted(starts, at, side="right") - 1)

    span = F.arrow_udf(find, "long")
    ranked = positions(rests.select("key", "length", hash_key("key").alias("order")), "length", "order",
                       sum(counts.values()), "rank").select("key", "length", "rank").checkpoint()
    places = spark.createDataFrame(
        [(i, rank, places) for i, (_, rank, places) in enumerate(plan)],
        "span long, first long, places array<struct<start: long, length: long, pack: long, offset: long>>")
    placed = (ranked.withColumn("span", span("length", "rank")).join(F.broadcast(places), "span")
              .select("key", (F.col("rank") - F.col("first")).alias("after"), "places"))
    parts = (rests.join(placed, "key").withColumn("place", F.explode("places"))
             .withColumn("ids", F.expr("substring(ids, int(place.start * octet_length(ids) / length) + 1, "
                                       "int(place.length * octet_length(ids) / length))"))
             .select("id", (F.col("start") + F.col("place.start")).alias("start"), "place.length", "doc_tokens", "ids",
                     "key", (F.col("place.pack") + F.col("after")).alias("sequence_id"), "place.offset"))
    return full.unionByName(parts).drop("key").withColumnRenamed("id", id_col)


def checksum(ids: str, length: str) -> Column:
    """CRC-32 of token ids taken as 32-bit little-endian numbers."""
    def sums(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch, lengths in batches:
            yield pa.array([crc32(np.frombuffer(b, f"<u{len(b) // n}").astype("<u4").tobytes())
                            for b, n in zip(batch.to_pylist(), lengths.to_pylist())], pa.int64())

    return F.arrow_udf(sums, "long")(ids, length)


def sequences(pieces: DataFrame, size: int = 1024, pad: int = 0) -> DataFrame:
    """``(sequence_id, ids)``: each sequence's pieces joined and padded to ``size``.

    A sequence whose length is a power of two stays as it is. ``pieces`` are those of ``pack_documents``.
    """
    joined = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias("parts"))  # at most ``size`` tokens

    def fill(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for parts in batch.to_pylist():
                ids = np.concatenate([np.frombuffer(p["ids"], f"<u{len(p['ids']) // p['length']}") for p in parts])
                whole = len(ids) & (len(ids) - 1) == 0
                rows.append(ids if whole else np.pad(ids, (0, size - len(ids)), constant_values=pad))
            yield pa.array([r.astype(np.int32) for r in rows], pa.list_(pa.int32()))

    return joined.select("sequence_id", F.arrow_udf(fill, "array<int>")("parts").alias("ids"))
