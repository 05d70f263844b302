"""Best-fit packing of documents into training sequences, with conflicts.

A sequence never holds two pieces of the same source or of the same group of
copies. Documents are dealt into shards of a few thousand pieces, and each
shard is packed on its own: pieces come in order of falling length, and each
goes to the fullest sequence that still has room for it and holds nothing that
conflicts with it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, shard_count, whole_text

PIECES_PER_SHARD = 4096
SEQUENCE_CHARS = 16384


def pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, source, cluster): whole texts cut at every ``capacity`` characters.

    Null texts count as empty; an empty text is one piece of length 0. Rows
    with equal texts share a cluster. An unknown source stays null.
    """
    n = F.char_length("whole")
    last = F.greatest(F.ceil(n / F.lit(capacity)) - 1, F.lit(0))
    return (docs.select("doc_id", F.col("source").cast("string").alias("source"), whole_text().alias("whole"))
            .select("doc_id", "source", F.xxhash64("whole").alias("cluster"), n.alias("n"),
                    F.explode(F.sequence(F.lit(0), last.cast("int"))).alias("piece"))
            .select("doc_id", "piece", (F.col("piece") * F.lit(capacity)).cast("long").alias("start"),
                    F.least(F.col("n") - F.col("piece") * F.lit(capacity), F.lit(capacity)).cast("long").alias("length"),
                    "source", "cluster"))


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """Sequence number of each piece, for pieces given in the order in which they are placed.

    Open sequences are kept in order of the room they have left. The search
    starts at the least sufficient room and moves to the next larger one until
    no source or cluster bit of the sequence conflicts. A source of None
    conflicts with nothing.
    """
    source_bits = {s: 1 << i for i, s in enumerate(dict.fromkeys(s for s in sources if s is not None))}
    cluster_bits = {c: 1 << i for i, c in enumerate(c for c, n in Counter(clusters).items() if n > 1)}
    by_room: list[tuple[int, int]] = []
    held_sources: list[int] = []
    held_clusters: list[int] = []
    out = []
    for length, source, cluster in zip(lengths, sources, clusters):
        s, c = source_bits.get(source, 0), cluster_bits.get(cluster, 0)
        at = bisect_left(by_room, (length, -1))
        while at < len(by_room) and (held_sources[by_room[at][1]] & s or held_clusters[by_room[at][1]] & c):
            at += 1
        if at < len(by_room):
            room, chosen = by_room.pop(at)
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= s
        held_clusters[chosen] |= c
        insort(by_room, (room - length, chosen))
        out.append(chosen)
    return out


def pack(items: DataFrame, capacity: int, pieces_per_shard: int = PIECES_PER_SHARD) -> DataFrame:
    """Assign each row of ``items`` (as :func:`pieces` returns them) to a sequence of at most ``capacity``.

    Adds ``sequence_id``, unique over all shards, and ``offset``, where the
    piece starts within its sequence. Rows are dealt by a hash of id and piece
    number, so a source or a group of copies of any size spreads evenly.
    """
    shards = shard_count(items.count(), pieces_per_shard)
    dealt = items.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", F.lit(17)), F.lit(shards)))

    def pack_shard(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sources = [s if isinstance(s, str) else None for s in pdf["source"]]
        chosen = best_fit(pdf["length"].tolist(), sources, pdf["cluster"].tolist(), capacity)
        pdf["sequence_id"] = pdf["shard"] * (1 << 32) + pd.Series(chosen, index=pdf.index)
        pdf["offset"] = pdf.groupby("sequence_id")["length"].cumsum() - pdf["length"]
        return pdf.drop(columns="shard")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in items.schema)
    return dealt.groupBy("shard").applyInPandas(pack_shard, f"{schema}, sequence_id long, offset long")


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed whole into sequences of 16,384 characters."""
    return pack_documents(documents(spark, root))


def pack_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, piece, start, length, source, cluster, sequence_id, offset) for the whole of every document."""
    return pack(pieces(docs, SEQUENCE_CHARS), SEQUENCE_CHARS)
