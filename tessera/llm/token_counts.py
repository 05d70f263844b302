"""Token counts of whole texts by a transducer compiled from a byte-pair vocabulary.

The tokenizer is turned into a deterministic machine over bytes whose
transitions carry the change in the number of tokens, so a word is counted by
reading it once, without merging anything. States are compiled when a text
first reaches them. The machine is reset at every word boundary: each word maps
the reset state to itself and adds a number, so the maps of neighbouring words
compose by addition, and a running sum over a batch gives every document's count.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, whole_text

# The split pattern of the byte-level vocabulary.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LIMIT = 512
# A machine with more compiled states starts over, so its memory stays bounded.
MOST_STATES = 300_000


def byte_alphabet() -> dict[str, int]:
    """Byte of each character that byte-level vocabulary files write: printable bytes stand for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class CountingTransducer:
    """Counts the tokens of one word.

    A state holds every way in which a token may be under way: where in the
    vocabulary's trie it stands, which token came before it, and how many
    tokens there were by then. Among the tokens that end at a byte exactly one
    follows its predecessor as merging would leave them; it ends the encoding
    of the word so far.
    """

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        letters = byte_alphabet()
        as_bytes = lambda piece: bytes(letters[c] for c in piece)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.children: dict[int, int] = {}
        self.tokens: dict[int, int] = {}
        self.spelled: list[bytes] = [b""]
        nodes = 1
        added = set(self.specials)
        for piece in spec["model"]["vocab"]:
            if piece in added:
                continue
            token, node = as_bytes(piece), 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.children:
                    self.children[key] = nodes
                    nodes += 1
                node = self.children[key]
            self.tokens[node] = len(self.spelled)
            self.spelled.append(token)
        self.reset()

    def reset(self) -> None:
        """Forget the compiled states; they are compiled again when needed."""
        self.follows: dict[int, bool] = {}
        self.states = {(0, 0, 0): 0}
        self.items = [(0, 0, 0)]
        self.moves: dict[int, int] = {}

    def may_follow(self, before: int, token: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two; 0 stands for no token before."""
        key = before << 20 | token
        known = self.follows.get(key)
        if known is None:
            known = self.follows[key] = self._stay_apart(self.spelled[before], self.spelled[token])
        return known

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        parts = [bytes([b]) for b in left + right]
        ranks, border = self.ranks, len(left)
        none = len(ranks)
        pairs = [ranks.get(p, none) for p in zip(parts, parts[1:])]
        while pairs and (rank := min(pairs)) < none:
            at = pairs.index(rank)
            if at + 1 == border:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            border -= at < border
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get((parts[at - 1], parts[at]), none)
            if at < len(pairs):
                pairs[at] = ranks.get((parts[at], parts[at + 1]), none)
        return len(parts) == (2 if left else 1)

    def compile(self, state: int, byte: int) -> int:
        """The transition of a state on a byte: next state << 8 | 128 + change in the number of tokens."""
        under_way, token, change = [], 0, 0
        flat = self.items[state]
        for i in range(0, len(flat), 3):
            node = self.children.get(flat[i] << 8 | byte)
            if node is None:
                continue
            under_way.append((node, flat[i + 1], flat[i + 2]))
            ending = self.tokens.get(node)
            if not token and ending is not None and self.may_follow(flat[i + 1], ending):
                token, change = ending, flat[i + 2] + 1
        items = tuple(x for n, b, c in under_way for x in (n, b, c - change)) + (0, token, 0)
        number = self.states.setdefault(items, len(self.items))
        if number == len(self.items):
            self.items.append(items)
        self.moves[state << 8 | byte] = move = number << 8 | (128 + change)
        return move

    def count(self, word: str) -> int:
        if len(self.items) > MOST_STATES:
            self.reset()
        state = total = 0
        moves = self.moves
        for byte in word.encode("utf-8", "surrogatepass"):
            move = moves.get(state << 8 | byte) or self.compile(state, byte)
            state = move >> 8
            total += (move & 255) - 128
        return total


@lru_cache(maxsize=1)
def compiled(tokenizer_json: bytes) -> CountingTransducer:
    """The machine of this worker process; its states serve all tasks that follow."""
    return CountingTransducer(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text under a byte-level ``tokenizer.json``.

    Strings of special tokens inside a text count as one token each. Null texts
    count as empty and have no tokens. The Spark driver reads the file, a few
    megabytes, and ships it to the executors once.
    """
    with open(tokenizer_path, "rb") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = compiled(spec.value)
        special = regex.compile("|".join(map(regex.escape, machine.specials)) or r"(?!)")
        for b in batches:
            gc.freeze()
            texts = b.column("text").to_pylist()
            extra = np.zeros(len(texts), dtype=np.int64)
            split = []
            for i, text in enumerate(texts):
                parts = special.split(text)
                extra[i] = len(parts) - 1
                split.append(WORDS.findall(text) if len(parts) == 1 else [w for p in parts for w in WORDS.findall(p)])
            counts = {w: machine.count(w) for w in set(chain.from_iterable(split))}
            ends = np.cumsum([len(s) for s in split])
            running = np.concatenate([[0], np.cumsum(np.fromiter(
                map(counts.__getitem__, chain.from_iterable(split)), np.int64, int(ends[-1]) if len(ends) else 0))])
            yield pa.RecordBatch.from_pydict({
                "doc_id": b.column("doc_id"), "n_bytes": b.column("n_bytes"),
                "n_tokens": pa.array(np.diff(running[ends], prepend=0) + extra)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), whole_text().alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts_job(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary, and whether they exceed 512."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(documents(spark, root), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
