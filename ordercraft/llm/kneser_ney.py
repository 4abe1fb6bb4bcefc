"""Kneser-Ney character language models, counted by Spark and kept in sorted hash arrays.

One model holds a distribution for each group of documents (a language, say). Spark
counts the n-grams of all texts and works out discounts and context totals. The
n-grams are dealt to parts of about ``PART`` by the two characters before the last one,
so a part has all that scoring a character after such a pair needs. The number of parts
grows with the n-grams; the driver builds and a task loads one part at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercraft.session import job_dir

PART = 1 << 20           # n-grams of order 3 or more in a part
FEW_COPIED = 500_000     # so many texts with copies are sent to all tasks
COUNT_BLOCK = 1 << 20    # characters whose n-grams are counted at once
SCORE_BLOCK = 1 << 17    # characters that are scored at once
PAD = "\x02"             # stands for what precedes a text
UNIFORM = 1 / 0x110000   # any code point, below the lowest order
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _extend(context: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their contexts and their last characters."""
    mixed = (context + chars.astype(np.uint64) + np.uint64(1)) * _FACTOR
    return mixed ^ (mixed >> np.uint64(29))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def blocks(texts: Iterable[str], order: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts as blocks of about ``size`` code points.

    Yields the characters of a block, each text part's place in it (first character
    and end) and the parts' texts. Each part follows its ``order - 1`` predecessors,
    so long texts lose no n-gram where they are cut.
    """
    back = order - 1
    parts, places, owners, held = [], [], [], 0
    for owner, text in enumerate(texts):
        padded = PAD * back + text
        for at in range(back, len(padded), size):
            part = padded[at - back:at + size]
            parts.append(part)
            places.append((held + back, held + len(part)))
            owners.append(owner)
            held += len(part)
            if held >= size:
                yield _codes("".join(parts)), np.array(places), np.array(owners)
                parts, places, owners, held = [], [], [], 0
    if parts:
        yield _codes("".join(parts)), np.array(places), np.array(owners)


def _inside(places: np.ndarray, size: int) -> np.ndarray:
    """Which characters belong to the parts themselves."""
    edge = np.zeros(size + 1, np.int8)
    edge[places[:, 0]] += 1
    edge[places[:, 1]] -= 1
    return np.cumsum(edge[:-1]).astype(bool)


def _hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """For k from 0 to ``order``: the hash of the k characters up to each position."""
    out = [np.zeros(len(codes), np.uint64)]
    for _ in range(order):
        before = np.concatenate([out[-1][:1], out[-1][:-1]])
        out.append(_extend(before, codes))
    return out


def distinct_ngrams(codes: np.ndarray, ends: np.ndarray, order: int) -> tuple[list[str], np.ndarray]:
    """The distinct n-grams whose last characters stand at ``ends``, and how often each occurs.

    An n-gram is sorted as one number whose digits are its characters' places in the
    block's alphabet. Where such numbers would not fit 64 bits, halves are counted apart.
    """
    found = np.zeros(0x110000, bool)
    found[codes] = True
    alphabet = np.flatnonzero(found)
    if len(alphabet) ** order >= 1 << 64:
        cut = len(ends) // 2
        first, last = (distinct_ngrams(codes[part[0] - order + 1:part[-1] + 1], part - part[0] + order - 1, order)
                       for part in (ends[:cut], ends[cut:]))
        return first[0] + last[0], np.concatenate([first[1], last[1]])
    digit = np.zeros(0x110000, np.uint64)
    digit[alphabet] = np.arange(len(alphabet))
    digits, base = digit[codes], np.uint64(len(alphabet))
    numbers = np.zeros(len(codes) - order + 1, np.uint64)  # by first character
    for i in range(order):
        numbers *= base
        numbers += digits[i:i + len(numbers)]
    numbers, n = np.unique(numbers[ends - order + 1], return_counts=True)
    chars = np.empty((len(n), order), np.uint32)
    for i in range(order - 1, -1, -1):
        numbers, rest = np.divmod(numbers, base)
        chars[:, i] = alphabet[rest]
    flat = chars.tobytes().decode("utf-32-le")
    return [flat[i:i + order] for i in range(0, len(flat), order)], n


def count_ngrams(docs: DataFrame, group: Column, text: Column, order: int, clean) -> DataFrame:
    """``(grp, gram, n)``: how often each n-gram of ``order`` occurs in the distinct texts of a group.

    ``clean`` turns a text into the characters to count. Each of c copies of a text adds a
    c-th of its counts, so texts need no shuffle unless very many have copies.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = defaultdict(list)
            for i, key in enumerate(zip(batch["grp"].to_pylist(), batch["copies"].to_pylist())):
                rows[key].append(i)
            for (name, copies), own in rows.items():
                texts = (clean(batch["text"][i].as_py()) for i in own)
                for codes, places, _ in blocks(texts, order, COUNT_BLOCK):
                    grams, n = distinct_ngrams(codes, np.flatnonzero(_inside(places, len(codes))), order)
                    yield pa.record_batch({"grp": pa.array([name] * len(n), pa.string()),
                                           "gram": pa.array(grams, pa.string()), "n": pa.array(n / copies)})

    rows = (docs.select(group.alias("grp"), text.alias("text")).where("grp is not null and text is not null")
            .withColumn("key", F.xxhash64("grp", "text")))
    copied = rows.groupBy("key").agg(F.count("*").alias("copies")).where("copies > 1").checkpoint()
    if copied.count() <= FEW_COPIED:
        copied = F.broadcast(copied)
    return (rows.join(copied, "key", "left").select("grp", "text", F.coalesce("copies", F.lit(1)).alias("copies"))
            .mapInArrow(count, "grp string, gram string, n double")
            .groupBy("grp", "gram").agg(F.round(F.sum("n")).cast("bigint").alias("n")))


def _discount(modified: bool) -> Column:
    """Absolute discount of a count, from the numbers of n-grams seen one to four times."""
    y = F.coalesce(F.expr("try_divide(n1, n1 + 2 * n2)"), F.lit(0.5))
    if not modified:
        return F.greatest(F.lit(0.1), y)
    steps = [F.coalesce(k - (k + 1) * y * F.expr(f"try_divide(n{k + 1}, n{k})"), F.lit(k / 2)) for k in (1, 2, 3)]
    d = F.when(F.col("n") == 1, steps[0]).when(F.col("n") == 2, steps[1]).otherwise(steps[2])
    return F.greatest(F.lit(0.1), F.least(d, F.col("n") - 0.05))


class SortedHashes:
    """Distinct hashes in ascending order, with the place where each range of leading bits starts."""

    def __init__(self, hashes: np.ndarray):
        self.size = len(hashes)
        self.hashes = np.append(hashes, np.uint64(2 ** 64 - 1))  # ends each search
        bits = max(1, self.size.bit_length())
        self.shift = np.uint64(64 - bits)
        self.starts = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes ``wanted`` are present, and the places of those."""
        at = self.starts[wanted >> self.shift]
        behind = np.flatnonzero(self.hashes[at] < wanted)
        while len(behind):
            at[behind] += 1
            behind = behind[self.hashes[at[behind]] < wanted[behind]]
        hit = (self.hashes[at] == wanted) & (at < self.size)
        return hit, at[hit]


class Part:
    """Sorted hash arrays with the log probability of each n-gram and the weight of each context.

    Of the characters of a text it scores those that follow a pair from ``first`` up to ``end``,
    in the order of ``_pairs``; without bounds it scores all.
    """

    def __init__(self, groups: Sequence[str], order: int, rows: dict[int, tuple],
                 first: int | None = None, end: int | None = None):
        self.groups, self.order, self.first, self.end = list(groups), order, first, end
        self.grams, self.logs, self.contexts, self.weights = [None], [None], [None], [None]
        for k in range(1, order + 1):
            text, group, seen = rows.get(k, ("", [], []))
            codes = _codes(text).reshape(-1, k)
            whole, context, lower = (np.zeros(len(codes), np.uint64) for _ in range(3))
            for i in range(k):
                context = whole
                whole = _extend(whole, codes[:, i])
                if i:
                    lower = _extend(lower, codes[:, i])
            keys, first, at = np.unique(whole, return_index=True, return_inverse=True)
            places, to = np.unique(context, return_inverse=True)
            own = np.zeros((len(keys), len(self.groups)))
            own[at, group] = seen
            left = np.ones((len(places), len(self.groups)))
            np.subtract.at(left, (to, group), seen)
            left = np.maximum(left, 1e-9)
            if k == 1:
                below = np.full(own.shape, UNIFORM)
            else:
                below = np.exp(self._lookup(k - 1, lower[first], codes[first][:, 1:]))
            self.grams.append(SortedHashes(keys))
            self.logs.append(np.log(own + left[to[first]] * below).astype(np.float32))
            self.contexts.append(SortedHashes(places))
            self.weights.append(np.log(left).astype(np.float32))

    def _lookup(self, k: int, keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Log probabilities of n-grams given as hashes and characters."""
        hashes = [np.zeros(len(keys), np.uint64)]
        for size in range(1, k + 1):
            value = np.zeros(len(keys), np.uint64)
            for i in range(k - size, k):
                value = _extend(value, codes[:, i])
            hashes.append(value)
        contexts = [np.zeros(len(keys), np.uint64)]
        for size in range(1, k):
            value = np.zeros(len(keys), np.uint64)
            for i in range(k - 1 - size, k - 1):
                value = _extend(value, codes[:, i])
            contexts.append(value)
        return self._logs(hashes, contexts)

    def _logs(self, hashes: list[np.ndarray], contexts: list[np.ndarray], own: np.ndarray | None = None) -> np.ndarray:
        """Log probability by group, from the longest n-gram known and the contexts passed on the way.

        With ``own``, each character's probability in that group only.
        """
        out = np.zeros((len(hashes[0]), len(self.groups)) if own is None else len(hashes[0]), np.float32)
        todo = np.arange(len(out))

        def add(rows: np.ndarray, values: np.ndarray, at: np.ndarray) -> None:
            out[rows] += values[at] if own is None else values[at, own[rows]]

        for k in range(len(hashes) - 1, 0, -1):
            if self.grams[k].size:
                hit, at = self.grams[k].find(hashes[k][todo])
                add(todo[hit], self.logs[k], at)
                todo = todo[~hit]
                hit, at = self.contexts[k].find(contexts[k - 1][todo])
                add(todo[hit], self.weights[k], at)
            if not len(todo):
                return out
        out[todo] += np.float32(np.log(UNIFORM))
        return out

    def _own(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray | slice:
        """Which of the characters at ``ends`` this part scores."""
        if self.first is None and self.end is None:
            return slice(None)
        pairs = _pairs(codes[ends - 2], codes[ends - 1])
        own = np.ones(len(ends), bool)
        if self.first is not None:
            own &= pairs >= self.first
        if self.end is not None:
            own &= pairs < self.end
        return np.flatnonzero(own)

    def score(self, texts: Iterable[str], size: int, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each of ``size`` texts by group, and the texts' lengths.

        With ``group``, each text's likelihood in that group only.
        """
        total, length = np.zeros((size, len(self.groups)) if group is None else size), np.zeros(size, np.int64)
        for codes, places, owners in blocks(texts, self.order, SCORE_BLOCK):
            hashes = _hashes(codes, self.order)
            ends = np.flatnonzero(_inside(places, len(codes)))
            own, sizes = self._own(codes, ends), places[:, 1] - places[:, 0]
            columns = None if group is None else np.repeat(group[owners], sizes)[own]
            logs = np.zeros((len(ends), *total.shape[1:]), np.float32)
            logs[own] = self._logs([h[ends[own]] for h in hashes], [h[ends[own] - 1] for h in hashes[:-1]], columns)
            sums = np.add.reduceat(logs, np.cumsum(sizes) - sizes, axis=0, dtype=np.float64)
            np.add.at(total, owners, sums)
            np.add.at(length, owners, sizes)
        return total, length


class Model:
    """The parts of a model as broadcast variables; it can be sent to tasks."""

    def __init__(self, groups: Sequence[str], parts: Sequence[Broadcast]):
        self.groups, self.parts = list(groups), list(parts)

    def score(self, texts: Iterable[str], size: int, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log likelihood of each of ``size`` texts by group or in its own ``group``, and the texts' lengths."""
        if len(self.parts) == 1:
            return self.parts[0].value.score(texts, size, group)
        texts, total = list(texts), 0.0
        for part in self.parts:
            own, length = part.value.score(texts, size, group)
            total += own
            if hasattr(part, "_path"):  # it can be read again, so only one part is held
                vars(part).pop("_value", None)
        return total, length


def _pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs of code points as numbers that sort like the strings."""
    return a.astype(np.int64) << 21 | b.astype(np.int64)


def _by_order(found: pa.Table, groups: Sequence[str]) -> dict[int, tuple]:
    """For each order: its n-grams in one string, the places of their groups, and their shares of their contexts."""
    rows = {}
    for k in pc.unique(found["k"]).to_pylist():
        own = found.filter(pc.equal(found["k"], k))
        text = "".join("".join(batch["gram"].to_pylist()) for batch in own.to_batches(max_chunksize=1 << 16))
        rows[k] = text, pc.index_in(own["grp"], pa.array(groups, pa.string())).to_numpy(), own["seen"].to_numpy()
    return rows


def _cuts(grams: DataFrame) -> list[str]:
    """The pairs at which a new part begins, for n-grams with their ``pair``."""
    sizes = grams.groupBy("pair").count().toArrow().sort_by("pair")  # as many rows as there are bigrams at most
    part = (np.cumsum(sizes["count"].to_numpy()) - 1) // PART
    return sizes["pair"].take(pa.array(np.flatnonzero(np.diff(part)) + 1)).to_pylist()


def train(docs: DataFrame, group: Column, text: Column, order: int, clean, modified: bool) -> Model:
    """A model of the texts of each ``group``; null groups and texts are left out, copies count once.

    ``modified`` uses three discounts (for n-grams seen once, twice and more often)
    instead of one. Lower orders count the distinct characters before an n-gram.
    """
    folder = job_dir(docs.sparkSession, "language_models", fresh=True)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        # Compressed columns take a fraction of the space of checkpointed rows.
        rows.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    counts = {order: stored(count_ngrams(docs, group, text, order, clean), f"order-{order}")}
    for k in range(order - 1, 0, -1):
        counts[k] = stored(counts[k + 1].groupBy("grp", F.substring("gram", 2, k).alias("gram"))
                           .agg(F.count("*").alias("n")), f"order-{k}")
    table = None
    for k, level in counts.items():
        level = level.select(F.lit(k).alias("k"), "grp", "gram", F.expr(f"left(gram, {k - 1})").alias("context"), "n")
        table = level if table is None else table.unionByName(level)
    sizes = table.groupBy("k", "grp").agg(*[F.count_if(F.col("n") == i).alias(f"n{i}") for i in range(1, 5)])
    groups = sorted(r["grp"] for r in sizes.select("grp").distinct().collect())
    totals = table.groupBy("k", "grp", "context").agg(F.sum("n").alias("total"))
    seen = (table.join(sizes, ["k", "grp"]).join(totals, ["k", "grp", "context"])
            .select("k", "grp", "gram", ((F.col("n") - _discount(modified)) / F.col("total")).alias("seen"),
                    F.expr("if(k > 2, substring(gram, k - 2, 2), null)").alias("pair")))
    seen = stored(seen, "shares")
    short, long = seen.where("pair is null"), seen.where("pair is not null")
    shared, cuts, parts = _by_order(short.toArrow(), groups), _cuts(long), []
    for first, end in zip([None, *cuts], [*cuts, None]):
        own = long
        if first is not None:
            own = own.where(F.col("pair") >= first)
        if end is not None:
            own = own.where(F.col("pair") < end)
        bounds = [pair and int(_pairs(*_codes(pair))) for pair in (first, end)]
        part = Part(groups, order, shared | _by_order(own.toArrow(), groups), *bounds)
        parts.append(docs.sparkSession.sparkContext.broadcast(part))
    return Model(groups, parts)
