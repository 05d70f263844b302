"""Log probabilities of whole texts under a hidden Markov language model.

Latent states emit symbols: each frequent word is a symbol, and the others share
symbols by their last letters. A rare word's probability is that of its symbol
times its smoothed share of the counts behind the symbol. Baum-Welch counts
are summed over partitions for every training document, and the scaled forward
recursion gives each text's exact probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, remainder, whole_text, written
from tessera.llm.words import numbered, slices, split_words
from tessera.operators.partials import spread, sum_partials

STATES = 8
SYMBOL_WORDS = 20_000
ENDINGS = 512
# Counts of this many frequent words travel to every task; the others are looked up by a join.
SHIPPED_WORDS = 200_000
SMOOTHING = 0.1
PASSES = 14
SEGMENT = 256
END = ""


def lower_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(number of words of each text, spelling number of every word, spellings), with A-Z in lower case."""
    sizes, flat = split_words(pc.ascii_lower(texts))
    return sizes, *numbered(flat)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, c) over all ``docs``, added up per batch before anything is shuffled. Every text ends with the end mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in slices(b):
                _, at, spellings = lower_words(part.column("text"))
                counts = np.append(np.bincount(at, minlength=len(spellings)), part.num_rows)
                yield pa.RecordBatch.from_arrays([pa.concat_arrays([spellings, pa.array([END])]), pa.array(counts)], ["word", "c"])

    return docs.select(whole_text().alias("text")).mapInArrow(run, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def frequent_words(counts: DataFrame, most: int) -> pd.DataFrame:
    """The end mark, then the most frequent words in falling order of ``c``, at most ``most`` of them.

    A histogram of log counts gives the count above which so few words lie, so
    no task and no driver ever holds more rows than that.
    """
    level = F.floor(16 * F.log2("c"))
    cut, held = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        held += row["count"]
        if held > most:
            break
        cut = row["level"]
    chosen = counts.where((F.col("word") == END) | (level >= cut if cut is not None else F.lit(False))).toPandas()
    return chosen.assign(other=chosen["word"] != END).sort_values(["other", "c", "word"], ascending=[True, False, True])


@dataclass
class Lexicon:
    """What a task needs to turn words into symbols: frequent words with their counts, and totals."""

    words: list[str]
    counts: np.ndarray
    n: int
    v: int
    ending_totals: np.ndarray

    @staticmethod
    def ending(word: str) -> int:
        return zlib.crc32(word[-3:].encode("utf-8", "replace")) % ENDINGS

    @classmethod
    def of(cls, counts: DataFrame) -> Lexicon:
        n, v = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
        top = frequent_words(counts, SHIPPED_WORDS)
        words = top["word"].tolist()
        frequent = top["c"].to_numpy(dtype=np.float64)
        by_ending = counts.groupBy(F.pmod(F.crc32(F.expr("right(word, 3)").cast("binary")), F.lit(ENDINGS)).alias("e")).agg(
            F.sum(F.col("c") + SMOOTHING).alias("t")).collect()
        totals = np.full(ENDINGS, SMOOTHING)
        for row in by_ending:
            totals[row["e"]] += row["t"]
        for word, c in zip(words[:SYMBOL_WORDS], frequent):
            totals[cls.ending(word)] -= c + SMOOTHING
        return cls(words, frequent, n, v, np.maximum(totals, SMOOTHING))

    @property
    def symbols(self) -> int:
        return SYMBOL_WORDS + ENDINGS


def as_symbols(docs: DataFrame, lexicon) -> DataFrame:
    """Turn texts into symbol sequences; ``lexicon`` is a broadcast :class:`Lexicon`.

    Per document: its number of tokens, the sums over shipped words of log10
    smoothed counts (``base``) and of log10 shares behind an ending's symbol
    (``within``), and the words that must still be looked up (``rest``).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lex = lexicon.value
        shipped = pa.array(lex.words, pa.string())
        endings = np.array([lex.ending(w) for w in lex.words], dtype=np.int64)
        symbol = np.where(np.arange(len(endings)) < SYMBOL_WORDS, np.arange(len(endings)), SYMBOL_WORDS + endings)
        log_count = np.log10(lex.counts + SMOOTHING)
        log_total = np.log10(lex.ending_totals)
        share = np.where(symbol >= SYMBOL_WORDS, log_count - log_total[endings], 0.0)
        for b in batches:
            for part in slices(b):
                sizes, at, spellings = lower_words(part.column("text"))
                spellings = pa.concat_arrays([spellings, pa.array([END])])
                # the end mark follows the words of every text
                words = np.full(len(at) + len(sizes), len(spellings) - 1)
                text = np.repeat(np.arange(len(sizes)), sizes + 1)
                words[np.arange(len(at)) + np.repeat(np.arange(len(sizes)), sizes)] = at
                # what is known of each spelling, then of each word
                index = pc.fill_null(pc.index_in(spellings, value_set=shipped), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                here, absent = index >= 0, np.flatnonzero(index < 0)
                own = np.array([lex.ending(w) for w in spellings.take(pa.array(absent)).to_pylist()], dtype=np.int64)
                symbols, base, within = np.zeros(len(index), dtype=np.uint16), np.zeros(len(index)), np.zeros(len(index))
                symbols[here], symbols[absent] = symbol[index[here]], SYMBOL_WORDS + own
                base[here], within[here], within[absent] = log_count[index[here]], share[index[here]], -log_total[own]
                total = lambda values: pa.array(np.bincount(text, weights=values[words], minlength=len(sizes)))
                offsets = lambda n: np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
                rest, times = np.unique((text * len(index) + words)[~here[words]], return_counts=True)
                rest_text, rest_word = np.divmod(rest, len(index))
                items = pa.StructArray.from_arrays([spellings.take(pa.array(rest_word)), pa.array(times)], ["word", "n"])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                    "symbols": pa.Array.from_buffers(pa.binary(), len(sizes), [
                        None, pa.py_buffer(offsets(2 * (sizes + 1))), pa.py_buffer(symbols[words])]),
                    "n_tokens": pa.array(sizes + 1), "n_shipped": total(here).cast(pa.int64()), "base": total(base), "within": total(within),
                    "rest": pa.ListArray.from_arrays(pa.array(offsets(np.bincount(rest_text, minlength=len(sizes)))), items)})

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "held_out", whole_text().alias("text")).mapInArrow(
        run, f"doc_id {kind}, held_out boolean, symbols binary, n_tokens long, n_shipped long, base double, within double, "
             "rest array<struct<word: string, n: bigint>>")


@dataclass
class HiddenMarkov:
    """Start probabilities (of a document, of a later segment), transitions, and emissions (symbol × state)."""

    start: np.ndarray
    moves: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, lexicon: Lexicon) -> HiddenMarkov:
        rng = np.random.default_rng(7)
        mass = np.zeros(lexicon.symbols)
        k = min(SYMBOL_WORDS, len(lexicon.words))
        mass[:k] = lexicon.counts[:k]
        mass[SYMBOL_WORDS:] = lexicon.ending_totals
        emit = (mass[:, None] + SMOOTHING) * np.exp(rng.normal(size=(len(mass), STATES)))
        moves = np.full((STATES, STATES), 0.05 / (STATES - 1))
        np.fill_diagonal(moves, 0.95)
        return cls(np.full((2, STATES), 1 / STATES), moves, emit / emit.sum(axis=0))

    def counts(self, block: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Expected starts, moves and emissions of a block from :func:`segments`, packed in one vector."""
        rows, steps = block.shape
        # rows come in order of rising length, so those that reach step t are the last ones, from begin[t] on
        begin = np.searchsorted((block >= 0).sum(axis=1), np.arange(steps), side="right")
        symbols = np.maximum(block.T, 0)
        seen = self.emit.astype(np.float32)[symbols]
        moves = self.moves.astype(np.float32)
        turned = np.ascontiguousarray(moves.T)
        # a product with this matrix puts a row's sum in each of its columns, faster than sum() and broadcasting
        ones = np.ones((STATES, STATES), dtype=np.float32)
        forward = np.zeros((steps, rows, STATES), dtype=np.float32)
        for t, a in enumerate(begin):
            state = (forward[t - 1, a:] @ moves if t else self.start[later].astype(np.float32)) * seen[t, a:]
            scale = np.maximum(state @ ones, 1e-30)
            np.divide(state, scale, out=forward[t, a:])
            seen[t, a:] /= scale
        back = np.ones((rows, STATES), dtype=np.float32)
        move_counts = np.zeros((STATES, STATES))
        for t in range(steps - 1, -1, -1):
            a = begin[t]
            forward[t, a:] *= back[a:]
            if t:
                ahead = seen[t, a:] * back[a:]
                move_counts += forward[t - 1, a:].T @ ahead
                np.matmul(ahead, turned, out=back[a:])
        held = forward.reshape(-1, STATES)
        held /= np.maximum(held @ ones, 1e-30)
        # padding adds nothing, as its states are all zero
        emitted = np.stack([np.bincount(symbols.ravel(), weights=held[:, k], minlength=len(self.emit)) for k in range(STATES)], axis=1)
        starts = np.stack([forward[0][later == i].sum(axis=0) for i in (0, 1)])
        return np.concatenate([starts.ravel(), (move_counts * self.moves).ravel(), emitted.ravel()])

    def updated(self, sums: np.ndarray, prior: np.ndarray) -> HiddenMarkov:
        """The model that the expected counts call for, smoothed towards the symbols' overall shares."""
        start = sums[:2 * STATES].reshape(2, STATES) + 1
        moves = sums[2 * STATES:2 * STATES + STATES**2].reshape(STATES, STATES) + 1
        emit = sums[2 * STATES + STATES**2:].reshape(-1, STATES) + 5 * SMOOTHING * len(prior) * prior[:, None]
        return HiddenMarkov(start / start.sum(axis=1, keepdims=True), moves / moves.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))

    def log10_likelihood(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Exact log10 probability of each symbol sequence, all sequences stepping together."""
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        lengths = np.array([len(sequences[i]) for i in order])
        flat = np.concatenate([sequences[i] for i in order]).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        total = np.zeros(len(order))
        state = np.repeat(self.start[:1], len(order), axis=0)
        for t in range(lengths[0]):
            active = int(np.searchsorted(-lengths, -t, side="left"))
            state = state[:active] if t == 0 else state[:active] @ self.moves
            state = state * self.emit[flat[starts[:active] + t]]
            scale = state.sum(axis=1)
            total[:active] += np.log10(scale)
            state = state / scale[:, None]
        out = np.zeros(len(order))
        out[order] = total
        return out


def segments(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of segments of up to 256 symbols, with a mark for those that do not begin a document.

    A block's segments come in order of rising length and are padded with -1.
    """
    parts = [(s[i:i + SEGMENT], int(i > 0)) for s in sequences for i in range(0, len(s), SEGMENT)]
    parts.sort(key=lambda p: len(p[0]))
    for at in range(0, len(parts), 1024):
        some = parts[at:at + 1024]
        block = np.full((len(some), len(some[-1][0])), -1, dtype=np.int64)
        for row, (symbols, _) in zip(block, some):
            row[:len(symbols)] = symbols
        yield block, np.array([later for _, later in some])


def _sequences(b: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype=np.uint16) for x in b.column("symbols")]


def fit(sequences: DataFrame, lexicon: Lexicon) -> HiddenMarkov:
    """Baum-Welch, every pass over the symbol sequences of all training documents.

    Long documents are cut into segments for this; states are carried on by a
    start distribution of their own.
    """
    model = HiddenMarkov.initial(lexicon)
    if sequences.isEmpty():
        return model
    rows = spread(sequences.select("symbols")).persist()
    size = 2 * STATES + STATES**2 + lexicon.symbols * STATES
    prior = np.zeros(lexicon.symbols)
    prior[:min(SYMBOL_WORDS, len(lexicon.words))] = lexicon.counts[:SYMBOL_WORDS]
    prior[SYMBOL_WORDS:] = lexicon.ending_totals
    prior = prior / prior.sum()
    for _ in range(PASSES):
        def expected(b: pa.RecordBatch, now: HiddenMarkov = model) -> np.ndarray:
            return sum((now.counts(*part) for part in segments(_sequences(b))), np.zeros(size))

        model = model.updated(sum_partials(rows, expected, size), prior)
    rows.unpersist()
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all ``docs`` (doc_id, text, held_out), learning from those that are not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (the
    smoothed word frequencies alone) and score (the hidden Markov model), both
    log10 probabilities of the whole text. Null texts count as empty and hold
    the end mark only. Every row has its own score, also where ids repeat.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "held_out")
    counts = written(word_counts(docs.where("not held_out")), "word-counts")
    lexicon = Lexicon.of(counts)
    rows = written(as_symbols(docs, spark.sparkContext.broadcast(lexicon)).withColumn("row", F.monotonically_increasing_id()), "symbols")
    model = fit(rows.where("not held_out"), lexicon)
    rest = rows.select("row", F.explode("rest").alias("r")).select("row", "r.word", "r.n")
    looked_up = (rest.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING)).alias("rare"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known")))
    shipped = spark.sparkContext.broadcast(model)

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = shipped.value.log10_likelihood(_sequences(b)) if b.num_rows else np.zeros(0)
            yield b.drop_columns(["symbols"]).append_column("forward", pa.array(found))

    kind = dict(docs.dtypes)["doc_id"]
    scored = rows.select("row", "doc_id", "held_out", "n_tokens", "n_shipped", "base", "within", "symbols").mapInArrow(
        forward, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_shipped long, base double, within double, forward double")
    norm = float(np.log10(lexicon.n + SMOOTHING * (lexicon.v + 1)))
    rare = F.coalesce("rare", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_shipped") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.n).cast("long").alias("train_tokens"),
        (F.col("base") + rare - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("forward") + F.col("within") + rare).alias("score"))


def document_likelihoods_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a fixed tenth of the ids is never learned from."""
    return score_texts(documents(spark, root).withColumn("held_out", remainder(10) == 0))
