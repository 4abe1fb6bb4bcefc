"""Sharding by balanced label propagation.

Documents with equal texts are linked. Each round every linked document learns, by
a join, in which shard most of its neighbours are, and groups move there as far as
the shard's capacity goes. Unlinked documents have no preference: in the end they
level the shards, so that row counts differ by one at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercraft.llm.positions import KEY_BITS, hash_key, positions
from ordercraft.session import work_root

ADMISSION_STEPS = 1024  # parts of the moves into a shard that are admitted together


def _split_large(state: DataFrame, capacity: int) -> DataFrame:
    """Divide groups of over half a shard into pieces that can be placed apart."""
    sizes = state.groupBy("link").agg(F.count("*").alias("members")).where("members > 1")
    pieces = F.ceil(F.col("members") / max(1, capacity // 2)).cast("bigint")
    return (state.join(sizes.withColumnRenamed("link", "_l"), F.col("link") == F.col("_l"), "left")
            .withColumn("linked", F.col("members").isNotNull())
            .withColumn("link", F.when(pieces > 1, F.xxhash64("link", F.pmod("key", pieces)))
                        .otherwise(F.col("link")))
            .drop("_l", "members"))


def _propagate(state: DataFrame, capacity: int, turn: int) -> DataFrame:
    """One round: linked documents follow the majority of their neighbours under quotas."""
    votes = state.where("linked").groupBy("link", "shard").agg(F.count("*").alias("n"))
    wants = votes.groupBy("link").agg(
        F.max_by("shard", F.struct("n", F.xxhash64("link", "shard", F.lit(turn)))).alias("wanted"),
        F.sum("n").alias("members"))
    step = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(ADMISSION_STEPS))
    wants = wants.withColumn("step", step)
    # A shard takes whole groups, in a seeded order, until its capacity is used up.
    so_far = Window.partitionBy("wanted").orderBy("step")
    admitted = (wants.groupBy("wanted", "step").agg(F.sum("members").alias("n"))
                .withColumn("total", F.sum("n").over(so_far))
                .where(F.col("total") <= capacity).select("wanted", "step"))
    moves = wants.join(admitted, ["wanted", "step"]).select(F.col("link").alias("_l"), "wanted")
    return (state.join(moves, F.col("link") == F.col("_l"), "left")
            .withColumn("shard", F.coalesce("wanted", "shard")).drop("_l", "wanted").checkpoint())


def shard_documents(docs: DataFrame, shards: int = 16, rounds: int = 3, id_col: str = "doc_id",
                    text: str = "text", link: Column | None = None) -> DataFrame:
    """``(id, size, text_crc32, shard, slot, link)`` for every row of ``docs``.

    ``link`` names a document's group, by default equal texts. Row counts of the
    shards differ by one at most and slots run from 0 without gaps. Null texts count
    as empty, repeated rows get slots of their own, null ids are allowed, other
    columns are ignored. ``size`` is the text's UTF-8 length plus one.
    """
    work_root(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    link = F.xxhash64(body, F.octet_length(body)) if link is None else link
    state = (docs.select(F.col(id_col).alias("id"), (F.octet_length(body) + 1).cast("bigint").alias("size"),
                         F.crc32(body.cast("binary")).alias("text_crc32"), link.alias("link"))
             .withColumn("key", hash_key("id", "link"))
             .withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int")).checkpoint())
    rows = state.count()
    capacity = rows // shards
    state = _split_large(state, capacity)
    for turn in range(rounds):
        state = _propagate(state, capacity, turn)
    level = _level(state, rows, shards)
    return level.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot", "link")


def _level(state: DataFrame, rows: int, shards: int) -> DataFrame:
    """Number the rows of each shard and move what exceeds its share, unlinked documents first."""
    free = F.when(F.col("linked"), 0).otherwise(1).cast("bigint")
    state = state.withColumn("key", free * F.lit(1 << KEY_BITS) + F.col("key"))
    state = positions(state, "shard", "key", rows, "slot").checkpoint()
    held = {r["shard"]: r["count"] for r in state.groupBy("shard").count().collect()}
    share = [rows // shards + (s < rows % shards) for s in range(shards)]
    room = [max(0, share[s] - held.get(s, 0)) for s in range(shards)]
    ends = list(accumulate(room))
    shares = F.lit(share).cast("array<bigint>")
    over = F.col("slot") >= F.get(shares, F.col("shard"))
    spare = positions(state.where(over).withColumn("all", F.lit(0)).withColumn("key", hash_key("key")),
                      "all", "key", max(1, sum(room)), "at")
    # The rows to move fill the free slots of the shards in turn.
    to = F.size(F.filter(F.lit(ends).cast("array<bigint>"), lambda end: end <= F.col("at")))
    first = F.lit([held.get(s, 0) - ends[s] + room[s] for s in range(shards)]).cast("array<bigint>")
    spare = spare.withColumn("shard", to).withColumn("slot", F.col("at") + F.get(first, F.col("shard")))
    return state.where(~over).unionByName(spare.select(state.columns))
