"""Removal of byte passages that occur more than once in a corpus.

Equal passages are found with Burrows-Wheeler transforms. A task builds the
transform of each shard of its texts and merges them by interleave refinement:
starting from the shards one after the other, each pass moves every suffix to where
its preceding symbol puts it, after which the order is right for one symbol more. Runs
that a pass cannot tell apart share that many symbols, so after enough passes the runs
with two or more suffixes are the repeated passages; no suffix is sorted again. A
symbol stands for ``WIDTH`` bytes, and every offset has its own sequence of symbols.

Only texts that can hold a repeated passage are merged. Each window of the wanted
length is filed under its smallest 32-byte hash; equal windows have the same. Windows
with the same smallest hash lie in runs, equal runs are handled once, and runs
whose hash occurs nowhere else are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.llm.names import set_aside
from ordercraft.session import work_root

WIDTH = 100             # bytes to a symbol; the passage length is a multiple of it
ANCHOR = 32             # bytes to an anchor
SHARD_BYTES = 1 << 18   # text in a shard
MERGE_BYTES = 4 << 20   # text that a task merges, on average
BATCH_BYTES = 1 << 20   # of it, text that is merged at a time: a merge needs some ninety times its text in memory
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * _FACTOR) ^ (right + (left >> np.uint64(31)))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from each offset on."""
    size, power = 1, (data.astype(np.uint64) + np.uint64(1)) * _FACTOR
    out, covered = None, 0
    while True:
        if width & size:
            part = power[covered:]
            out = part if out is None else _join_hashes(out[:len(part)], part)
            covered += size
        if size * 2 > width:
            return out[:max(0, len(data) - width + 1)]
        power = _join_hashes(power[:max(0, len(power) - size)], power[size:])
        size *= 2


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each offset on."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def window_runs(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, bool]]:
    """Runs of windows with the same smallest anchor.

    Yields the first window, the number of windows, the anchor's hash, a hash of the
    run's text, and whether the anchor occurs in the run more than once.
    """
    from xxhash import xxh3_64_intdigest

    if len(text) < length:
        return
    anchors = gram_hashes(np.frombuffer(text, np.uint8), ANCHOR)
    least = _window_minimum(anchors, length - ANCHOR + 1)
    starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    ends = np.append(starts[1:], len(least))
    for start, end, anchor in zip(starts.tolist(), ends.tolist(), least[starts]):
        twice = np.count_nonzero(anchors[start:end + length - ANCHOR] == anchor) > 1
        yield start, end - start, int(anchor), xxh3_64_intdigest(text[start:end + length - 1]), twice


def _order(keys: np.ndarray) -> np.ndarray:
    """The stable order of non-negative keys; a plain sort of key and place is the fastest way to it."""
    n = len(keys)
    if int(keys.max()) < (1 << 62) // n:
        return np.sort(keys * n + np.arange(n)) % n
    return np.argsort(keys, kind="stable")


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Equal numbers from 0 without gaps for equal keys, in the keys' order."""
    order = _order(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, np.diff(keys[order]) != 0))
    return ranks


class Shard:
    """The transform of some texts: suffixes in order, and the symbol before each."""

    def __init__(self, texts: list[bytes], first_end: int):
        symbols, before, after, at = [], [], [], 0
        for text in texts:
            size = len(text) + 1
            own = np.empty(size, np.uint64)
            hashes = gram_hashes(np.frombuffer(text, np.uint8), WIDTH)
            full = len(hashes)
            own[:full] = hashes | np.uint64(1 << 63)
            # Less than a symbol is left: an end mark of its own, so no match crosses it.
            own[full:] = np.arange(first_end + at + full, first_end + at + size, dtype=np.uint64)
            place = np.arange(size)
            last = place + (size - 1 - place) // WIDTH * WIDTH
            before.append(at + np.where(place >= WIDTH, place - WIDTH, last))
            after.append(at + np.where(place < full, place + WIDTH, place))
            symbols.append(own)
            at += size
        symbols, before, after = map(np.concatenate, (symbols, before, after))
        rank = np.unique(symbols, return_inverse=True)[1]
        while (size := int(rank.max()) + 1) < len(rank):
            rank = _ranks(rank * size + rank[after])
            after = after[after]
        self.suffixes = np.empty(len(rank), np.int64)
        self.suffixes[rank] = np.arange(len(rank))
        self.preceding = symbols[before[self.suffixes]]


def merge(shards: list[Shard], symbols: int) -> np.ndarray:
    """For each suffix, in the order of the shards' texts: whether another one has the same first ``symbols``."""
    preceding = np.unique(np.concatenate([s.preceding for s in shards]), return_inverse=True)[1]
    shard = np.repeat(np.arange(len(shards), dtype=np.uint16), [len(s.suffixes) for s in shards])
    place = np.arange(len(shard))            # where the merged order finds each suffix in its shard
    block = np.zeros(len(shard), np.int64)   # suffixes not told apart so far
    for _ in range(symbols):
        now = preceding[place]
        order = _order(now)
        now, was, shard = now[order], block[order], shard[order]
        new = np.append(False, (now[1:] != now[:-1]) | (was[1:] != was[:-1]))
        block = np.cumsum(new)
        place = np.empty(len(shard), np.int64)
        place[np.argsort(shard, kind="stable")] = np.arange(len(shard))
    offsets = np.cumsum([0, *[len(s.suffixes) for s in shards]])[:-1]
    suffixes = np.concatenate([s.suffixes + at for s, at in zip(shards, offsets)])
    out = np.zeros(len(shard), bool)
    out[suffixes[place]] = np.bincount(block)[block] > 1
    return out


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the offsets at which a passage of ``length`` starts that also starts elsewhere."""
    shards, own, held, ends = [], [], 0, 0
    for text in texts:
        own.append(text)
        held += len(text) + 1
        if held >= SHARD_BYTES:
            shards.append(Shard(own, ends))
            own, held, ends = [], 0, ends + held
    if own:
        shards.append(Shard(own, ends))
    found = merge(shards, length // WIDTH)
    cuts = np.cumsum([len(t) + 1 for t in texts])[:-1]
    return [np.flatnonzero(part) for part in np.split(found, cuts)]


def _intervals(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    cut = np.flatnonzero(np.diff(places) != 1)
    return places[np.append(0, cut + 1)], places[np.append(cut, len(places) - 1)]


def _batches(anchors: list[int], bodies: list[bytes]) -> Iterator[slice]:
    """Slices of about ``BATCH_BYTES`` of text; neighbours with the same anchor stay together."""
    start = held = 0
    for i, body in enumerate(bodies):
        if held >= BATCH_BYTES and anchors[i] != anchors[i - 1]:
            yield slice(start, i)
            start, held = i, 0
        held += len(body)
    yield slice(start, len(bodies))


def _merge_texts(length: int):
    def work(table: pa.Table) -> pa.Table:
        keys = zip(table["anchor"].to_pylist(), table["body_hash"].to_pylist())
        first = sorted({key: i for i, key in enumerate(keys)}.items())
        table = table.take(pa.array([i for _, i in first]))
        anchors, bodies = [anchor for (anchor, _), _ in first], table["body"].to_pylist()
        # Equal passages have the same anchor, so texts of different anchors need not meet.
        found = [at for part in _batches(anchors, bodies) for at in repeated_windows(bodies[part], length)]
        out = [(i, *map(np.asarray, _intervals(at))) for i, at in enumerate(found) if len(at)]
        rows = np.repeat([i for i, _, _ in out], [len(a) for _, a, _ in out]).astype(np.int64)
        low = np.concatenate([a for _, a, _ in out]) if out else np.array([], np.int64)
        high = np.concatenate([b for _, _, b in out]) if out else np.array([], np.int64)
        return pa.table({"anchor": table["anchor"].take(pa.array(rows)), "body_hash": table["body_hash"].take(pa.array(rows)),
                         "low": pa.array(low.astype(np.int32)), "high": pa.array(high.astype(np.int32))})
    return work


def _wanted_texts(length: int, text: str):
    """Cuts the wanted runs out of the first copy of each text that a task meets."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            bodies, wanted, out = batch[text].cast(pa.binary()), batch["_wanted"], []
            for i, key in enumerate(batch["_key"].to_pylist()):
                if key not in seen:
                    seen.add(key)
                    body = bodies[i].as_py()
                    out += [(w["anchor"], w["body_hash"], body[w["start"]:w["start"] + w["n"] + length - 1])
                            for w in wanted[i].as_py()]
            anchor, body_hash, body = zip(*out) if out else [()] * 3
            yield pa.record_batch([pa.array(anchor, pa.int64()), pa.array(body_hash, pa.int64()),
                                   pa.array(body, pa.binary())], ["anchor", "body_hash", "body"])
    return work


def repeated_spans(docs: DataFrame, length: int, text: str) -> DataFrame:
    """``(key, spans)``: for the hash of each text with repeated passages, where they lie.

    ``docs`` has the hash of each text as ``_key``. Its rows are joined whole, as the
    caller joins them again: Spark then shuffles the texts once for both joins.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, *run) for key, body in zip(batch["key"].to_pylist(), batch["body"])
                    for run in window_runs(body.as_py(), length)]
            key, start, n, anchor, body_hash, twice = zip(*rows) if rows else [()] * 6
            signed = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (anchor, body_hash)]
            yield pa.record_batch([pa.array(key, pa.int64()), pa.array(start, pa.int32()), pa.array(n, pa.int32()),
                                   *signed, pa.array(twice, pa.bool_())],
                                  ["key", "start", "n", "anchor", "body_hash", "twice"])

    bodies = docs.select(F.col("_key").alias("key"), F.col(text).cast("binary").alias("body")).where("body is not null")
    found = (bodies.mapInArrow(runs, "key bigint, start int, n int, anchor bigint, body_hash bigint, twice boolean")
             .groupBy("key", "start", "n", "anchor", "body_hash", "twice").agg(F.count("*").alias("copies")).checkpoint())
    same = found.groupBy("anchor", "body_hash").agg(
        F.sum("copies").alias("copies"), F.max("twice").alias("twice"), F.min(F.struct("key", "start", "n")).alias("one"))
    shared = (same.groupBy("anchor").agg(F.count("*").alias("texts"), F.max("twice").alias("twice"))
              .where("texts > 1 or twice").select("anchor"))
    wanted = same.join(shared, "anchor").select("anchor", "body_hash", "one.*").checkpoint()
    tasks = max(1, (wanted.agg(F.sum(F.col("n") + length)).first()[0] or 0) // MERGE_BYTES)
    runs_of = wanted.groupBy(F.col("key").alias("_key")).agg(
        F.collect_list(F.struct("anchor", "body_hash", "start", "n")).alias("_wanted"))
    texts = docs.join(runs_of, "_key").mapInArrow(_wanted_texts(length, text),
                                                  "anchor bigint, body_hash bigint, body binary")
    merged = (texts.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
              .applyInArrow(_merge_texts(length), "anchor bigint, body_hash bigint, low int, high int"))
    whole = same.where("copies > 1").select("anchor", "body_hash", F.lit(0).alias("low"), (F.col("one.n") - 1).alias("high"))
    return (found.join(merged.union(whole), ["anchor", "body_hash"])
            .groupBy("key").agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"),
                                                       (F.col("start") + F.col("high") + length).alias("high"))).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text", removed: str = "removed_spans",
                   kept: str = "kept_bytes") -> DataFrame:
    """``docs`` with the bytes left in ``kept`` and the byte ranges taken out in ``removed``.

    A byte goes if a string of ``length`` bytes that covers it also starts at another
    place in the corpus, the same text included; all such strings go, the first one
    too. Texts are taken as UTF-8, so a range may begin inside a character; matches
    do not cross rows. Null texts count as empty. Repeated rows are copies of each
    other. Columns named like the results are replaced.
    """
    if length % WIDTH or length < ANCHOR:
        raise ValueError(f"the passage length must be a multiple of {WIDTH}")
    work_root(docs.sparkSession)

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for bodies, spans in batches:
            ranges, rest = [], []
            for body, own in zip(bodies, spans):
                body, out, parts, at = body.as_py() or b"", [], [], 0
                for low, high in sorted((s["low"], s["high"]) for s in own.as_py() or ()):
                    if out and low <= out[-1]["high"]:
                        out[-1]["high"] = max(out[-1]["high"], high)
                    else:
                        out.append({"low": low, "high": high})
                for span in out:
                    parts.append(body[at:span["low"]])
                    at = span["high"]
                ranges.append(out)
                rest.append(b"".join([*parts, body[at:]]))
            kind = pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))
            yield pa.StructArray.from_arrays([pa.array(ranges, kind), pa.array(rest, pa.binary())], ["spans", "rest"])

    udf = F.arrow_udf(cut, "spans array<struct<low: int, high: int>>, rest binary")
    docs, restore = set_aside(docs, "_key", "_spans", "_cut")
    keyed = docs.withColumn("_key", F.xxhash64(text))
    spans = repeated_spans(keyed, length, text).select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    return restore(
            keyed.join(spans, "_key", "left")
            .withColumn("_cut", udf(F.col(text).cast("binary"), F.col("_spans")))
            .withColumns({removed: F.col("_cut")["spans"], kept: F.col("_cut")["rest"]})
            .drop("_key", "_spans", "_cut"))
