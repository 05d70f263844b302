"""Exact de-duplication of incoming documents against an immutable snapshot.

The snapshot's text digests are dealt into small shards, and each shard is
compiled once into a static binary-fuse filter of about nine bits a digest.
Incoming digests are first grouped among themselves, then screened by the
filter of their shard. Only those that may be known are joined with the
snapshot's groups; all others stand alone. Within every group of copies the
whole texts are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, keep_decided, shard_count, whole_text, written

DIGESTS_PER_SHARD = 1024
MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit finaliser that spreads the keys anew for every seed."""
    with np.errstate(over="ignore"):
        h = keys ^ np.uint64((seed * 0x9E3779B97F4A7C15) & int(MASK))
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        return h ^ (h >> np.uint64(33))


class BinaryFuseFilter:
    """Static filter over distinct 64-bit keys: no false negatives, about one false positive in 256.

    Every key owns one slot in each of three neighbouring segments; the XOR of
    its slots equals its fingerprint. Slots are assigned by peeling keys that
    are alone in a slot, all such keys of a round at once.
    """

    def __init__(self, seed: int, segment: int, segments: int, slots: np.ndarray):
        self.seed, self.segment, self.segments, self.slots = seed, segment, segments, slots

    @staticmethod
    def _places(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
        start = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
        mask = np.uint64(segment - 1)
        first = start
        second = (start + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
        third = (start + np.uint64(2 * segment)) ^ (h & mask)
        return np.stack([first, second, third]).astype(np.int64)

    @staticmethod
    def _fingerprints(h: np.ndarray) -> np.ndarray:
        return ((h ^ (h >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)

    @classmethod
    def build(cls, keys: np.ndarray) -> BinaryFuseFilter:
        keys = np.unique(keys.astype(np.uint64))
        n = max(len(keys), 2)
        segment = max(4, 2 ** int(math.log(n) / math.log(3.33) + 2.25))
        slots = int(n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n)))
        segments = max(1, math.ceil(slots / segment) - 2)
        seed = 0
        while True:
            seed += 1
            if seed % 20 == 0:
                segments += 1
            h = _mixed(keys, seed)
            order = cls._peel(cls._places(h, segment, segments), (segments + 2) * segment)
            if order is not None:
                break
        places, prints = cls._places(h, segment, segments), cls._fingerprints(h)
        table = np.zeros((segments + 2) * segment, dtype=np.uint8)
        for chosen, slot in reversed(order):
            table[slot] = 0
            table[slot] = prints[chosen] ^ np.bitwise_xor.reduce(table[places[:, chosen]], axis=0)
        return cls(seed, segment, segments, table)

    @staticmethod
    def _peel(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Rounds of (keys, the slot each was alone in), or None if some keys never come free."""
        left = places.shape[1]
        counts = np.bincount(places.ravel(), minlength=size)
        owner = np.zeros(size, dtype=np.int64)
        index = np.arange(left)
        for row in places:
            np.bitwise_xor.at(owner, row, index)
        order = []
        while left:
            alone = np.flatnonzero(counts == 1)
            if not len(alone):
                return None
            chosen, at = np.unique(owner[alone], return_index=True)
            order.append((chosen, alone[at]))
            for row in places[:, chosen]:
                np.subtract.at(counts, row, 1)
                np.bitwise_xor.at(owner, row, chosen)
            left -= len(chosen)
        return order

    def __contains__(self, key: int) -> bool:
        return bool(self.may_hold(np.array([key], dtype=np.uint64))[0])

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        h = _mixed(keys.astype(np.uint64), self.seed)
        found = np.bitwise_xor.reduce(self.slots[self._places(h, self.segment, self.segments)], axis=0)
        return found == self._fingerprints(h)


def digest() -> Column:
    """The SHA-256 of the whole text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(whole_text().cast("binary"), 256)).alias("digest")


def grouped(digested: DataFrame) -> DataFrame:
    """One row per digest: the largest id that carries it and the number of rows."""
    return digested.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("rows"))


def snapshot_filters(snapshot_groups: DataFrame, shards: int) -> DataFrame:
    """(shard, seed, segment, segments, slots): one binary-fuse filter per shard of the snapshot's digests."""

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        f = BinaryFuseFilter.build(pdf["key"].to_numpy())
        return pd.DataFrame({"shard": [pdf["shard"].iat[0]], "seed": [f.seed], "segment": [f.segment],
                             "segments": [f.segments], "slots": [f.slots.tobytes()]})

    return _sharded(snapshot_groups, shards).groupBy("shard").applyInPandas(
        build, "shard long, seed long, segment long, segments long, slots binary")


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.select("*", key.alias("key"), F.pmod(key, F.lit(shards)).alias("shard"))


def screen(incoming_groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Add ``maybe_known``: whether the snapshot may hold the digest. It is true for all that it holds."""
    names = incoming_groups.columns

    def probe(new: pa.Table, known: pa.Table) -> pa.Table:
        found = np.zeros(new.num_rows, dtype=bool)
        if new.num_rows and known.num_rows:
            row = known.slice(0, 1).to_pylist()[0]
            held = BinaryFuseFilter(row["seed"], row["segment"], row["segments"], np.frombuffer(row["slots"], dtype=np.uint8))
            found = held.may_hold(new["key"].to_numpy())
        return new.select(names).append_column("maybe_known", pa.array(found, pa.bool_()))

    schema = ", ".join(f"{name} {kind}" for name, kind in incoming_groups.dtypes)
    return _sharded(incoming_groups, shards).groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(
        probe, f"{schema}, maybe_known boolean")


def merged(screened: DataFrame, known: DataFrame) -> DataFrame:
    """(digest, keep_id, group_size) over the snapshot's groups and the screened new ones."""
    maybe = screened.where("maybe_known").select("digest", F.col("keep_id").alias("new_id"), F.col("rows").alias("new_rows"))
    met = known.join(maybe, "digest", "full_outer").select(
        "digest", F.greatest("keep_id", "new_id").alias("keep_id"),
        (F.coalesce("rows", F.lit(0)) + F.coalesce("new_rows", F.lit(0))).alias("group_size"))
    return met.union(screened.where("not maybe_known").select("digest", "keep_id", "rows"))


def differing(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Digests of ``groups`` whose documents do not all hold the same bytes."""
    repeated = groups.where("group_size > 1").select("digest")
    # written first, so that the join may split a large group and each task sends on two texts of it at most
    texts = written(docs.select(digest(), whole_text().alias("whole")).join(repeated, "digest", "left_semi"), "copied-texts")
    return texts.groupBy("digest").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a != b").select("digest")


def copy_groups(docs: DataFrame, incoming: str) -> DataFrame:
    """Group equal texts of a table of which the rows matching ``incoming`` are the new batch.

    Returns (doc_id, keep_id, group_size, kept, text_sha256) for every row,
    kept or not. The largest doc_id of a group stays. Null texts count as
    empty, and empty texts form one group. Rows without an id count in
    ``group_size`` and stay only where no row of their group has an id. An
    empty table gives no rows; other columns are ignored.
    """
    base = docs.select("doc_id", "text")
    rows = written(base.select("doc_id", digest(), F.coalesce(F.expr(incoming), F.lit(True)).alias("is_new")), "digests")
    shards = shard_count(rows.count(), DIGESTS_PER_SHARD)
    known = written(grouped(rows.where("not is_new")), "snapshot")
    screened = written(screen(grouped(rows.where("is_new")), snapshot_filters(known, shards), shards), "incoming")
    groups = written(merged(screened, known), "copy-groups")
    if not differing(base, groups).isEmpty():
        raise ValueError("two different texts share one SHA-256 digest")
    return (rows.join(groups, "digest")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def newer_half(docs: DataFrame, column: str = "doc_id") -> str:
    """Condition for the upper half of the id range: the batch that came last."""
    low, high = docs.agg(F.min(column), F.max(column)).first()
    return f"{column} > {((low or 0) + (high or 0)) // 2}"


def document_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents, the newer half screened against the older half."""
    docs = documents(spark, root)
    return copy_groups(docs, newer_half(docs))


def drop_copies(docs: DataFrame) -> DataFrame:
    """Documents with one row left of every group of equal texts, columns unchanged."""
    return keep_decided(docs, lambda rows, given: copy_groups(rows, newer_half(rows, given)).select("doc_id", "kept"))
