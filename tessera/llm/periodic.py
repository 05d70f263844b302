"""Stretches of text that repeat the same words with a fixed period (runs).

Every run holds a Lyndon word of its period's length: a word that is smaller
than all its suffixes, under the usual order of the alphabet or the reversed
one. The first phase of Baier's suffix sorter yields the longest such word at
every position directly. Each is extended to both sides by longest common
extensions; what repeats often enough is a run.

Only passages in which every five words occur again in the same text are
searched. A run of at least six words and four periods lies wholly within one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import whole_text
from tessera.llm.words import mix, numbered, slices, split_words

LEAST_WORDS = 6
LEAST_PERIODS = 4
WINDOW = 5


def lyndon_lengths(text: list[int]) -> np.ndarray:
    """Length of the longest Lyndon word at every position.

    ``text`` begins and ends with 0, which is smaller than all other symbols,
    so that no such word reaches past a 0.

    Suffixes are grouped by the longest Lyndon prefix known of them, first by
    their first symbol. Groups are taken from the highest down. Each suffix of a
    group points to the nearest one before it that belongs to a lower group,
    whose prefix it continues: that one moves to a new group just above its own.
    """
    members: list[list[int]] = []
    for symbol in sorted(places := _places(text)):
        members.append(places[symbol])
    size = [1] * len(members)
    lower, higher = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    group = [0] * len(text)
    for g, held in enumerate(members):
        for i in held:
            group[i] = g
    before = list(range(len(text)))
    now = len(members) - 1
    while now > 0:
        here = [i for i in members[now] if group[i] == now]
        for i in here:
            before[i] = i - 1
        pointed: dict[int, int] = {}
        for i in here:
            j = i - 1
            while before[j] != j:
                before[j] = j = before[before[j]]
            before[i] = j
            if text[j]:
                pointed[j] = pointed.get(j, 0) + 1
        moved = defaultdict(list)
        for j, times in pointed.items():
            moved[times, group[j]].append(j)
        for times, old in sorted(moved, reverse=True):
            new, above = len(members), higher[old]
            held = moved[times, old]
            for j in held:
                group[j] = new
            members.append(held)
            size.append(size[old] + times * size[now])
            lower.append(old)
            higher.append(above)
            higher[old] = new
            lower[above] = new
        now = lower[now]
    return np.array(size)[group]


def _places(text: list[int]) -> dict[int, list[int]]:
    places = defaultdict(list)
    for i, symbol in enumerate(text):
        places[symbol].append(i)
    return places


class Extensions:
    """Longest common extensions, from names of all stretches whose length is a power of two."""

    def __init__(self, text: np.ndarray, longest: int):
        self.names = [np.unique(text, return_inverse=True)[1].astype(np.int64)]
        while 1 << len(self.names) <= longest:
            last, step = self.names[-1], 1 << (len(self.names) - 1)
            ahead = np.full(len(text), -1)
            ahead[:-step] = last[step:]
            self.names.append(np.unique(last * (len(text) + 1) + ahead + 1, return_inverse=True)[1].astype(np.int64))

    def forward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols are the same from ``i`` on and from ``j`` on."""
        done = np.zeros(len(i), dtype=np.int64)
        for k in reversed(range(len(self.names))):
            name = self.names[k]
            done += (name[i + done] == name[j + done]) * (1 << k)
        return done

    def backward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols are the same before ``i`` and before ``j``."""
        done = np.zeros(len(i), dtype=np.int64)
        for k in reversed(range(len(self.names))):
            name, a, b = self.names[k], i - done - (1 << k), j - done - (1 << k)
            done += ((a >= 0) & (name[a] == name[b])) * (1 << k)
        return done


def runs(text: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Rows (start, length, period) of all runs with ``least`` symbols and ``periods`` >= 3 periods or more.

    ``text`` holds one or more passages of positive symbols, each between zeros.
    """
    if len(text) < 3:
        return np.zeros((0, 3), dtype=np.int64)
    same = Extensions(text, int(np.diff(np.flatnonzero(text == 0)).max()))
    found = []
    for ordered in (text, np.where(text > 0, text.max() + 1 - text, 0)):
        root = np.flatnonzero(text)
        period = lyndon_lengths(ordered.tolist())[root]
        ahead = same.forward(root, root + period)
        # the first root of a run is followed by what makes up the other periods
        long = ahead > (periods - 2) * period
        root, period, ahead = root[long], period[long], ahead[long]
        start = root - same.backward(root, root + period)
        found.append(np.stack([start, root + period + ahead - start, period], axis=1))
    out = np.unique(np.concatenate(found), axis=0)
    return out[(out[:, 1] >= least) & (out[:, 1] >= periods * out[:, 2])]


def repeated_passages(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the longest stretches of which every five words occur again in their text."""
    if len(words) < WINDOW:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    n = len(words) - WINDOW + 1
    key = text[:n].astype(np.uint64)
    for j in range(WINDOW):
        key = mix(key, words[j:n + j])
    inside = text[:n] == text[WINDOW - 1:]
    ordered = np.sort(key[inside])
    repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(repeated):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    again = inside & (repeated[np.minimum(np.searchsorted(repeated, key), len(repeated) - 1)] == key)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
    # a new text also ends a stretch: no window lies in two texts, so one that is not inside parts them
    return edges[::2], edges[1::2] + WINDOW - 1


def runs_of_texts(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period), in order, for texts given as word numbers one after another."""
    text = np.repeat(np.arange(len(sizes)), sizes)
    starts, ends = repeated_passages(words, text)
    lengths = ends - starts
    # passages one after another, each behind a zero
    begin = np.cumsum(lengths + 1) - lengths
    joined = np.zeros(int((lengths + 1).sum()) + 1, dtype=np.int64)
    at = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[np.repeat(begin, lengths) + at] = words[np.repeat(starts, lengths) + at] + 1
    found = runs(joined)
    passage = np.searchsorted(begin, found[:, 0], side="right") - 1
    start = found[:, 0] - begin[passage] + starts[passage] if len(found) else found[:, 0]
    of = text[start]
    out = np.column_stack([of, start - (np.cumsum(sizes) - sizes)[of], found[:, 1], found[:, 2]])
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def text_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``docs`` (doc_id, text).

    ``runs`` lists (start, length, period) in words, by start and period.
    ``collapsed`` is the text with only the first period of every run left, its
    words joined by one space. Null and empty texts have no runs and collapse
    to an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b):
                sizes, flat = split_words(part.column("text"))
                found = runs_of_texts(numbered(flat)[0], sizes)
                first = np.cumsum(sizes) - sizes
                # +1 where the repetition begins, -1 where it ends
                change = np.zeros(len(flat) + 1, dtype=np.int64)
                begin = first[found[:, 0]] + found[:, 1]
                np.add.at(change, begin + found[:, 3], 1)
                np.add.at(change, begin + found[:, 2], -1)
                kept = np.cumsum(change)[:-1] == 0
                left = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[kept], minlength=len(sizes))
                offsets = lambda n: pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
                texts = pc.binary_join(pa.ListArray.from_arrays(offsets(left), flat.filter(pa.array(kept))), " ")
                items = pa.StructArray.from_arrays([pa.array(c) for c in found[:, 1:].T], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(offsets(np.bincount(found[:, 0], minlength=len(sizes))), items), texts],
                    ["doc_id", "runs", "collapsed"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs``: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length, the first counts, then that of the least period.
    Without a run its columns are null.
    """
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n"))), "")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    return (text_runs(docs).withColumn("longest", longest).withColumn("length", -F.col("longest.shorter")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "length", "longest.period",
        F.expr("1000 * length div longest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))
