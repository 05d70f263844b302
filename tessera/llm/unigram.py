"""Unigram encoding of texts into SentencePiece pieces, and back.

Pieces lie in a double-array trie. For every word the Viterbi search finds the
split with the largest sum of log scores. Characters outside the vocabulary
fall back to their bytes. Spaces become the marker ``▁``, and decoding turns
them back, so a text survives the round trip unchanged.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tessera.llm.tables import documents, whole_text

MARK = "▁"
NORMAL, BYTE, UNIGRAM = 1, 6, 1
# A character without a piece scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
# Words up to this many characters are split together, longer ones singly.
SHORT = 1000
# Documents whose distinct words are looked up together, and words that are split together.
SLICE = 1000
WORDS_AT_ONCE = 20_000


# Bytes of a UTF-8 character by its first byte.
CHAR_BYTES = np.repeat(np.arange(1, 5, dtype=np.int32), [0xC0, 0x20, 0x10, 0x10])


class DoubleArray:
    """Trie over UTF-8 bytes: a child of state s on byte c is base[s] + c if check there says s."""

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        size = 2 * len(children) + 512
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        # a family of children takes new room at the end; single children fill the gaps that families leave
        free, end, queue = 257, 257, [(0, 0)]
        for node, slot in queue:
            self.value[slot] = values[node]
            codes = sorted(children[node])
            if not codes:
                continue
            while self.check[free] >= 0:
                free += 1
            base = (free if len(codes) == 1 else max(free, end)) - codes[0]
            end = max(end, base + codes[-1] + 1)
            self._grow(base)
            self.base[slot] = base
            for byte, child in children[node].items():
                self.check[base + byte] = slot
                queue.append((child, base + byte))
        self.base, self.check, self.value = (np.array(x, dtype=np.int32) for x in (self.base, self.check, self.value))

    def _grow(self, base: int) -> None:
        if base + 512 >= len(self.check):
            more = len(self.check)
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more


@dataclass
class Vocabulary:
    """Pieces with log scores, as the Spark driver ships them to the executors."""

    pieces: list[str]
    scores: list[float]
    trie: DoubleArray
    byte_ids: list[int]
    unknown: float

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a SentencePiece model file with byte pieces.

        A unigram model brings its log scores. A merge vocabulary only ranks
        its pieces; there, scores follow Zipf's law over the ranks.
        """
        proto = model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        kinds = [p.type for p in proto.pieces]
        normal = [i for i, k in enumerate(kinds) if k == NORMAL]
        scores = [p.score for p in proto.pieces]
        if proto.trainer_spec.model_type != UNIGRAM:
            total = math.log(sum(1 / (r + 1) for r in range(len(normal))))
            for rank, i in enumerate(normal):
                scores[i] = float(np.float32(-math.log(rank + 1) - total))
        pieces = [p.piece for p in proto.pieces]
        byte_ids = [i for i, k in enumerate(kinds) if k == BYTE]
        if len(byte_ids) != 256 or any(MARK in pieces[i].lstrip(MARK) or "\0" in pieces[i] for i in normal):
            raise ValueError("the model needs all byte pieces, markers only at the start of a piece, and no piece with a null character")
        return cls(pieces, scores, DoubleArray({pieces[i].encode(): i for i in normal}), byte_ids,
                   min(scores[i] for i in normal) - UNKNOWN_PENALTY)

    def best_split(self, word: str) -> np.ndarray:
        """Piece ids of the split of ``word`` with the largest total score; the earlier start wins ties.

        Spaces are read as markers. A marker that the text itself holds is
        spelled in bytes, so that it does not come back as a space.
        """
        if MARK in word:
            own = np.array([self.byte_ids[b] for b in MARK.encode()], np.int32)
            first, *rest = (self.best_split(part) for part in word.split(MARK))
            return np.concatenate([first, *(x for part in rest for x in (own, part))])
        raw = word.replace(" ", MARK).encode("utf-8", "replace")
        n = len(raw)
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        best, back, ids = [-math.inf] * (n + 1), [0] * (n + 1), [-1] * (n + 1)
        best[0] = 0.0
        start = 0
        while start < n:
            char = int(CHAR_BYTES[raw[start]])
            here, slot, whole = best[start], 0, False
            for end in range(start, n):
                child = base[slot] + raw[end]
                if check[child] != slot:
                    break
                slot = child
                piece = value[slot]
                if piece >= 0:
                    whole = whole or end + 1 == start + char
                    if here + scores[piece] > best[end + 1]:
                        best[end + 1], back[end + 1], ids[end + 1] = here + scores[piece], start, piece
            if not whole and here + self.unknown > best[start + char]:
                best[start + char], back[start + char], ids[start + char] = here + self.unknown, start, -1
            start += char
        out, at = [], n
        while at:
            out.append([ids[at]] if ids[at] >= 0 else [self.byte_ids[b] for b in raw[back[at]:at]])
            at = back[at]
        return np.fromiter(chain.from_iterable(reversed(out)), np.int32)

    def best_splits(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all ``words``, one after another, and how many each has: :meth:`best_split` for many words.

        All words lie in one byte array, with a null byte after each, where no
        piece goes on. The trie is walked from every character at once. The
        search then takes one character position of all words after another.
        Words must not hold markers of their own.
        """
        coded = [w.replace(" ", MARK).encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        raw = np.frombuffer(b"\0".join([*coded, b""]), np.uint8)
        ends = np.cumsum(sizes + 1) - 1
        first = ends - sizes
        depth = np.arange(len(raw)) - np.repeat(first, sizes + 1)
        lead = (raw & 0xC0) != 0x80
        lead[ends] = False
        starts = np.flatnonzero(lead).astype(np.int32)

        base, check, value = self.trie.base, self.trie.check, self.trie.value
        whole = np.zeros(len(raw), dtype=bool)
        origin, at, slot, edges = starts, starts, np.zeros(len(starts), np.int32), []
        while len(origin):
            child = base[slot] + raw[at]
            fits = check[child] == slot
            origin, at, slot = origin[fits], at[fits] + 1, child[fits]
            piece = value[slot]
            hit = piece >= 0
            edges.append((origin[hit], at[hit], piece[hit]))
            whole[origin[hit & (at == origin + CHAR_BYTES[raw[origin]])]] = True
        lone = starts[~whole[starts]]
        edges.append((lone, lone + CHAR_BYTES[raw[lone]], np.full(len(lone), -1, np.int32)))
        origin, at, piece = (np.concatenate(x) for x in zip(*edges))
        order = np.argsort(depth[origin].astype(np.uint16), kind="stable")
        origin, at, piece = origin[order], at[order], piece[order]
        gain = np.append(self.scores, self.unknown)[piece]

        best, back, ids = np.full(len(raw), -np.inf), np.zeros(len(raw), np.int64), np.full(len(raw), -1, np.int32)
        best[first] = 0.0
        cuts = np.searchsorted(depth[origin], np.arange(depth.max(initial=0) + 2))
        for low, high in zip(cuts, cuts[1:]):
            o, to = origin[low:high], at[low:high]
            total = best[o] + gain[low:high]
            better = total > best[to]
            to = to[better]
            best[to], back[to], ids[to] = total[better], o[better], piece[low:high][better]

        chosen = np.zeros(len(raw), dtype=bool)
        at = ends[sizes > 0]
        while len(at):
            chosen[at] = True
            at = back[at]
            at = at[depth[at] > 0]
        at = np.flatnonzero(chosen)
        width = np.where(ids[at] < 0, at - back[at], 1)
        out = np.repeat(ids[at], width)
        byte = np.repeat(back[at] - np.cumsum(width) + width, width) + np.arange(len(out))
        out = np.where(out < 0, np.array(self.byte_ids, np.int32)[raw[byte]], out)
        return out, np.bincount(np.searchsorted(ends, at), weights=width, minlength=len(words)).astype(np.int64)

    def decode(self, ids: list[int], plain: list[bytes]) -> str:
        text = b"".join(map(plain.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    def piece_bytes(self) -> list[bytes]:
        """What each piece stands for in a decoded text."""
        out = [p.replace(MARK, " ").encode() for p in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            out[i] = bytes([byte])
        return out


WORD = re.compile(" +[^ ]*")


def encode(docs: DataFrame, vocabulary, columns: str) -> DataFrame:
    """Replace ``text`` by ``pieces``, the ids of its pieces; ``columns`` is the DDL of the other columns.

    ``vocabulary`` is a broadcast :class:`Vocabulary`. An empty text has no
    pieces. No piece spans a marker after other characters, so words are split
    one by one, each distinct word of a slice of documents once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        for b in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            split = [WORD.findall(" " + t) if t else [] for t in b.column("text").to_pylist()]
            words = set(chain.from_iterable(split))
            single = [w for w in words if len(w) > SHORT or MARK in w]
            words = [*words.difference(single), *single]
            many = len(words) - len(single)
            parts = [v.best_splits(words[i:min(i + WORDS_AT_ONCE, many)]) for i in range(0, many, WORDS_AT_ONCE)]
            parts += [(x, np.array([len(x)])) for x in map(v.best_split, single)]
            ids = np.concatenate([np.zeros(0, np.int32), *(x for x, _ in parts)])
            sizes = np.concatenate([np.zeros(0, np.int64), *(n for _, n in parts)])
            starts = np.cumsum(sizes) - sizes
            number = dict(zip(words, range(len(words))))
            at = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes[at])])
            flat = ids[np.repeat(starts[at] - ends[:-1], sizes[at]) + np.arange(ends[-1])]
            offsets = ends[np.cumsum([0, *map(len, split)])].astype(np.int32)
            yield pa.RecordBatch.from_pydict({n: b.column(n) for n in b.schema.names if n != "text"} | {
                "pieces": pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))})

    return docs.mapInArrow(run, f"{columns}, pieces array<int>")


def decode(encoded: DataFrame, vocabulary, columns: str) -> DataFrame:
    """Add ``text``, decoded from ``pieces``; ``columns`` is the DDL of the columns of ``encoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        plain = v.piece_bytes()
        for b in batches:
            # one text at a time, because a list of Python numbers takes ten times the room of its column
            ids, ends = b.column("pieces").values.to_numpy(), b.column("pieces").offsets.to_numpy()
            texts = (v.decode(ids[i:j].tolist(), plain) for i, j in zip(ends, ends[1:]))
            yield b.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, f"{columns}, text string")


def document_pieces_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again and report both.

    Returns doc_id, the number of pieces and of byte pieces among them, a hash
    of the piece sequence, and whether decoding gave back the text. Null texts
    count as empty.
    """
    vocabulary = Vocabulary.load(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    low, high = vocabulary.byte_ids[0], vocabulary.byte_ids[-1]
    shipped = spark.sparkContext.broadcast(vocabulary)
    docs = documents(spark, root)
    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.sha2(whole_text().cast("binary"), 256).alias("text_sha256"), whole_text().alias("text"))
    columns = f"doc_id {kind}, text_sha256 string"
    back = decode(encode(texts, shipped, columns), shipped, f"{columns}, pieces array<int>")
    return back.select(
        "doc_id", F.size("pieces").cast("long").alias("n_pieces"),
        F.size(F.filter("pieces", lambda p: p.between(low, high))).cast("long").alias("n_byte_pieces"),
        F.xxhash64("pieces").alias("pieces_hash"),
        (F.sha2(F.col("text").cast("binary"), 256) == F.col("text_sha256")).alias("restored"))
