"""Corpus operators against brute force, exact round trips and the tokenizer libraries, on small rows.

All texts, toxic words and labels here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tessera.llm import (exact_dedup, fingerprints, language_model, packing, quality, token_counts,
                         toxicity, unigram, warc)
from tessera.llm.tables import keep_rows, settled, written
from tessera.session import path_exists

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, words int, shard int"
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(2, 8)))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, tiny, very long and repeated texts, with edited copies of one base text."""
    rng = random.Random(3)
    base = [word(rng) for _ in range(120)]
    edited = [" ".join(base[:i] + ["edit"] + base[i + 1:]) for i in (5, 40, 80, 119)]
    return [None, "", "", " \n\t ", "one", "one two three", "one two three", "Übung 世界 😀 'll <|endoftext|> x",
            " ".join(base), " ".join(base), *edited, " ".join(word(rng) for _ in range(6000)),
            " ".join([word(rng) for _ in range(60)] + base[:40]), *[" ".join(word(rng) for _ in range(40)) for _ in range(12)]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, None, "hot" if i % 3 else None, None, "x", 1, 2) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_copy_groups_match_plain_grouping(docs, none):
    texts = texts_of(docs)
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[t].append(i)
    got = exact_dedup.copy_groups(docs, "doc_id > 50").collect()
    assert len(got) == len(texts)
    for r in got:
        group = groups[texts[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(group), len(group), r["doc_id"] == max(group))
        assert r["text_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
    assert exact_dedup.copy_groups(none, "doc_id > 50").count() == 0


def test_new_groups_are_merged_as_the_screen_says(spark):
    known = spark.createDataFrame([(b"a", 1, 2), (b"b", 2, 1)], "digest binary, keep_id long, rows long")
    new = spark.createDataFrame([(b"b", 2**60 + 1, 3), (b"c", 8, 1), (b"d", None, 4)], known.schema)
    for shards in (1, 50):
        screened = exact_dedup.screen(new, exact_dedup.snapshot_filters(known, shards), shards)
        assert {bytes(r["digest"]) for r in screened.where("maybe_known").collect()} >= {b"b"}
        got = {bytes(r["digest"]): (r["keep_id"], r["group_size"]) for r in exact_dedup.merged(screened, known).collect()}
        assert got == {b"a": (1, 2), b"b": (2**60 + 1, 4), b"c": (8, 1), b"d": (None, 4)}
    # a digest that the screen rules out is not looked up in the snapshot
    ruled_out = new.selectExpr("*", "false as maybe_known")
    assert exact_dedup.merged(ruled_out, known).count() == 5


def test_texts_are_compared_within_every_group(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (9, "a")], "doc_id long, text string")
    got = exact_dedup.copy_groups(rows, "doc_id > 5").collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in got) == [(1, 1, 1), (1, 9, 2), (9, 9, 2)]
    # a made-up digest of the first byte only, so that different texts share it
    sha2 = exact_dedup.F.sha2
    monkeypatch.setattr(exact_dedup.F, "sha2", lambda c, bits: sha2(exact_dedup.F.substring(c, 1, 1), bits))
    alike = spark.createDataFrame([(1, "xa"), (2, "xb")], "doc_id long, text string")
    for incoming in ("true", "false"):
        with pytest.raises(ValueError, match="two different texts"):
            exact_dedup.copy_groups(alike, incoming)


def test_filter_holds_every_key_and_few_others():
    rng = np.random.default_rng(1)
    for n in (1, 2, 50, 3000):
        keys = rng.integers(0, 2**63, n).astype(np.uint64)
        held = exact_dedup.BinaryFuseFilter.build(keys)
        assert held.may_hold(keys).all()
        assert held.may_hold(rng.integers(0, 2**63, 20_000).astype(np.uint64)).mean() < 0.02


def similarity(a: str, b: str) -> float:
    def runs(t):
        w = t.lower().split()
        return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()

    x, y = runs(a), runs(b)
    return 1.0 if not x and not y else (x & y).total() / (x | y).total()


def classes_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    label = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if similarity(texts[a], texts[b]) >= 0.8:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    return label


def test_intermediate_tables_are_deleted(spark):
    files = []

    def build():
        inner = written(spark.range(5), "inner")
        files.extend(inner.inputFiles())
        return inner.where("id > 2")

    result = settled(build, "outer")
    assert result.count() == 2 and files and not any(path_exists(spark, f) for f in files)


def test_repeated_and_missing_ids_are_kept_once_or_always(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    decisions = spark.createDataFrame([(1, True), (1, True), (2, False), (None, False)], "doc_id long, kept boolean")
    assert sorted(r["text"] for r in keep_rows(rows, decisions).collect()) == ["a", "c"]


def test_packing_keeps_texts_whole_and_apart(docs, none):
    capacity = 500
    got = packing.pack(packing.pieces(docs, capacity), capacity, pieces_per_shard=40).collect()
    total, sources, clusters = Counter(), Counter(), Counter()
    for r in got:
        total[r["sequence_id"]] += r["length"]
        sources[r["sequence_id"], r["source"]] += 1
        clusters[r["sequence_id"], r["cluster"]] += 1
    assert max(total.values()) <= capacity and max(clusters.values()) == 1
    assert max(n for (_, source), n in sources.items() if source is not None) == 1
    lengths = Counter()
    for r in got:
        lengths[r["doc_id"]] += r["length"]
    assert lengths == {i: len(t) for i, t in texts_of(docs).items()}
    assert packing.pack_documents(none).count() == 0


def test_best_fit_takes_the_tightest_compatible_sequence():
    # rooms left after the first two pieces: 3 and 5; the third fits the tighter one, but its source is there
    assert packing.best_fit([7, 5, 3], ["a", "b", "a"], [1, 2, 3], 10) == [0, 1, 1]
    assert packing.best_fit([7, 5, 3], ["a", "b", "c"], [1, 2, 3], 10) == [0, 1, 0]


def test_best_fit_agrees_with_a_search_over_all_sequences():
    rng = random.Random(7)
    for _ in range(40):
        items = [(rng.randint(0, 60), rng.choice(["a", "b", "c", None, None]), rng.randint(0, 30)) for _ in range(60)]
        held, expected = [], []
        for length, source, cluster in items:
            fits = [(100 - sum(x[0] for x in h), i) for i, h in enumerate(held) if 100 - sum(x[0] for x in h) >= length
                    and not any(cluster == x[2] or source is not None and source == x[1] for x in h)]
            chosen = min(fits)[1] if fits else len(held)
            held += [] if fits else [[]]
            held[chosen].append((length, source, cluster))
            expected.append(chosen)
        assert packing.best_fit(*map(list, zip(*items)), 100) == expected


def test_texts_without_a_source_share_sequences(spark):
    rows = spark.createDataFrame([(i, f"text {i}", None) for i in range(300)], "doc_id long, text string, source string")
    assert packing.pack_documents(rows).select("sequence_id").distinct().count() == 1


def test_ordinary_and_missing_archives_are_read(spark, tmp_path):
    warc.register(spark)
    row = dict.fromkeys(warc.FIELDS)
    records = [warc.record_bytes(row | {"record_id": str(i), "record_type": ["response", "revisit"][i % 2], "payload": b"x\r\n\r\n" * i}) for i in range(6)]
    assert sum(b"WARC-Profile: http" in r for r in records) == 3
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    read = spark.read.format("warc").load(str(tmp_path))
    assert Counter((r["record_id"], bytes(r["payload"])) for r in read.collect()) == {(str(i), b"x\r\n\r\n" * i): 2 for i in range(6)}
    assert read.where("record_type = 'revisit'").count() == 6
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.archive_records(none).write.format("warc").mode("append").save(str(tmp_path / "none"))
    assert spark.read.format("warc").load(str(tmp_path / "none")).count() == 0
    with pytest.raises(ValueError, match="use a local path"):
        warc.located("s3a://bucket/archives")


def test_archives_round_trip(spark, tmp_path):
    long = "<p>" + "é" * 600 + "</p>"
    rows = [(1, "http://a", long), (5, "http://b", long), (3, None, long), (4, "http://c", "short"), (6, "http://d", "short"),
            (7, "http://e", None), (8, "http://f\r\nX: y", "")]
    warc.register(spark)
    folder = str(tmp_path / "archives")
    warc.archive_records(spark.createDataFrame(rows, "page_id long, url string, html string")).write.format("warc").mode("append").save(folder)
    got = {r["record_id"]: r for r in spark.read.format("warc").load(folder).collect()}
    assert len(got) == 7
    for i, _, html in rows:
        r, body = got[f"<urn:page:{i}>"], (html or "").encode()
        assert (r["payload_length"], r["payload_sha1"]) == (len(body), hashlib.sha1(body).hexdigest())
        revisit = i in (1, 3)
        assert (r["record_type"], r["refers_to"]) == (("revisit", "<urn:page:5>") if revisit else ("response", None))
        assert bytes(r["payload"]) == (b"" if revisit else body)
    heads = spark.read.format("warc").option("payload", "false").load(folder).where("record_type = 'revisit'")
    assert [r["payload"] for r in heads.collect()] == [None, None]
    plain = b"".join(gzip.decompress((tmp_path / "archives" / f).read_bytes()) for f in os.listdir(folder) if f.endswith(".gz"))
    assert plain.count(b"WARC/1.1\r\n") == 7


def test_archives_are_read_in_ranges(spark, tmp_path, monkeypatch):
    record = dict.fromkeys(warc.FIELDS) | {"record_type": "response"}
    path = tmp_path / "many.warc.gz"
    path.write_bytes(b"".join(warc.gzip_member(warc.record_bytes(record | {"record_id": str(i), "payload": os.urandom(50 + i)})) for i in range(200)))
    monkeypatch.setattr(warc, "RANGE_BYTES", 3000)
    reader = warc.WarcReader(str(path), True)
    parts = reader.partitions()
    ids = [x for p in parts for b in reader.read(p) for x in b.column("record_id").to_pylist()]
    assert len(parts) > 5 and ids == [str(i) for i in range(200)]


def test_token_counts_match_the_library(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = texts_of(docs)
    for r in token_counts.count_tokens(docs, path).collect():
        text = texts[r["doc_id"]]
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    assert token_counts.count_tokens(none, path).count() == 0
    rng = random.Random(5)
    machine = token_counts.compiled(open(path, "rb").read())
    for _ in range(500):
        text = "".join(rng.choice("ab estin'\n\t ÄéßТ世0123,.!?# 😀srell") for _ in range(rng.randint(0, 40)))
        assert sum(map(machine.count, token_counts.WORDS.findall(text))) == len(library.encode(text, add_special_tokens=False).ids)


def test_pieces_have_the_best_score_and_decode_to_the_text():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = unigram.Vocabulary.load(path)
    proto = unigram.model_pb2.ModelProto()
    proto.ParseFromString(open(path, "rb").read())
    proto.trainer_spec.model_type = unigram.UNIGRAM
    for piece, score in zip(proto.pieces, own.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    plain = own.piece_bytes()
    for text in [t or "" for t in odd_texts()] + ["a ▁ marker▁", "  two  spaces "]:
        ids = [i for w in (unigram.WORD.findall(" " + text) if text else []) for i in own.best_split(w)]
        assert own.decode(ids, plain) == text
        if "▁" not in text:
            # equal totals may be reached by different splits
            total = lambda s: sum(own.scores[i] if i not in own.byte_ids else 0 for i in s)
            assert total(ids) == pytest.approx(total(library.encode(text)), rel=1e-5)


def test_words_split_together_as_they_do_singly():
    own = unigram.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(4)
    words = ["", " ", " \0x", *("".join(rng.choice("abestin' \n\tÄéßТ世0,.😀srell") for _ in range(rng.randint(1, 30))) for _ in range(500))]
    ids, sizes = own.best_splits(words)
    ends = np.cumsum(sizes)
    assert all(np.array_equal(ids[e - n:e], own.best_split(w)) for w, n, e in zip(words, sizes, ends))
    assert [len(x) for x in own.best_splits([])] == [0, 0]


def test_fingerprints_match_plain_winnowing(spark):
    rng = random.Random(8)
    texts = ["", "a b", " ".join(word(rng) for _ in range(90)), " ".join(["same"] * 70), " ".join(word(rng) for _ in range(12))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = fingerprints.with_fingerprint(df, "text", "kept").select("doc_id", fingerprints.as_text("kept").alias("f")).collect()
    marks = {r["doc_id"]: [m.split("@") for m in r["f"].split()] for r in every}
    assert marks[0] == [] and len(marks[1]) == 1
    # on ties the rightmost run of every window is kept: 66 equal runs, windows of 4
    assert [int(p) for _, p in marks[3]] == list(range(3, 66))
    for i in (2, 4):
        at = [int(p) for _, p in marks[i]]
        runs = max(1, len(texts[i].split()) - 4)
        assert all(any(s <= p < s + 4 for p in at) for s in range(max(1, runs - 3)))


def test_short_edited_texts_share_a_fingerprint(spark):
    rng = random.Random(12)
    texts = [" ".join(word(rng) for _ in range(rng.randint(20, 39))) for _ in range(200)]
    got = fingerprints.edited_fingerprints(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    near = {r["doc_id"]: r["near_edited"] for r in got}
    # words that the edit leaves whole: 8 of them hold a window of 4 runs
    kept = [len(t[:len(t) - len(t) // 2].split()) - 1 for t in texts]
    assert all(near[i] > 0 for i, n in enumerate(kept) if n >= 8) and sum(n >= 8 for n in kept) > 150


def test_edited_texts_use_the_next_document(docs, none):
    texts = texts_of(docs)
    order = sorted(texts)
    got = {r["doc_id"]: r for r in fingerprints.edited_fingerprints(docs).collect()}
    assert sorted(got) == order
    for i, following in zip(order, order[1:] + order[:1]):
        text, half = texts[i], len(texts[i]) // 2
        edited = text[:len(text) - half] + texts[following][:half]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and got[i]["n_chars"] == len(text)
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    assert fingerprints.edited_fingerprints(none).count() == 0


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(2)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    k = language_model.STATES
    model = language_model.HiddenMarkov(norm(rng.random((2, k)), 1), norm(rng.random((k, k)), 1), norm(rng.random((5, k)), 0))
    sequences = [np.array([1, 4, 0]), np.array([2]), np.array([3, 3, 3])]
    for s, got in zip(sequences, model.log10_likelihood(sequences)):
        total = sum(np.prod([model.start[0][p[0]] * model.emit[s[0], p[0]]] + [
            model.moves[p[t - 1], p[t]] * model.emit[s[t], p[t]] for t in range(1, len(s))])
            for p in itertools.product(range(k), repeat=len(s)))
        assert got == pytest.approx(np.log10(total))


def test_expected_counts_sum_over_all_state_paths(monkeypatch):
    monkeypatch.setattr(language_model, "STATES", 2)
    rng = np.random.default_rng(5)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    model = language_model.HiddenMarkov(norm(rng.random((2, 2)), 1), norm(rng.random((2, 2)), 1), norm(rng.random((5, 2)), 0))
    block = np.array([[2, -1, -1, -1], [1, 4, 0, -1], [3, 3, 1, 0]])
    later = np.array([1, 0, 1])
    starts, moves, emitted = np.zeros((2, 2)), np.zeros((2, 2)), np.zeros((5, 2))
    for row, kind in zip(block, later):
        s = row[row >= 0]
        paths = list(itertools.product(range(2), repeat=len(s)))
        weights = np.array([model.start[kind][p[0]] * np.prod([model.emit[x, k] for x, k in zip(s, p)])
                            * np.prod([model.moves[m] for m in itertools.pairwise(p)]) for p in paths])
        for p, w in zip(paths, weights / weights.sum()):
            starts[kind, p[0]] += w
            for m in itertools.pairwise(p):
                moves[m] += w
            for x, k in zip(s, p):
                emitted[x, k] += w
    assert model.counts(block, later) == pytest.approx(np.concatenate([starts.ravel(), moves.ravel(), emitted.ravel()]), abs=1e-5)


def test_every_training_pass_covers_all_training_texts(spark, monkeypatch):
    covered = []
    add = language_model.sum_partials
    monkeypatch.setattr(language_model, "sum_partials", lambda df, *more: covered.append(df.count()) or add(df, *more))
    language_model.score_texts(spark.range(6000).selectExpr("id as doc_id", "concat('w', id % 7) as text", "id % 10 = 0 as held_out"))
    assert covered == [5400] * language_model.PASSES


def tokens(text: str) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)), language_model.END]


def test_text_scores_count_training_tokens_only(docs, none):
    marked = docs.selectExpr("*", "doc_id % 5 = 0 as held_out")
    split = {r["doc_id"]: (tokens(r["text"] or ""), r["held_out"]) for r in marked.collect()}
    counts = Counter(w for words, held in split.values() if not held for w in words)
    n, v = counts.total(), len(counts)
    got = language_model.score_texts(marked).collect()
    assert len(got) == len(split)
    for r in got:
        words, _ = split[r["doc_id"]]
        base = sum(np.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert language_model.score_texts(none.selectExpr("*", "false as held_out")).count() == 0


def test_rows_of_one_id_are_scored_by_themselves(spark):
    texts = [("a b a", False), ("new words", True), ("other", True)]
    for ids in ([1, 1, 1], [1, 2, 3], [None] * 3):
        rows = [(i, t, held) for i, (t, held) in zip(ids, texts)]
        got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
        # training counts: a 2, b 1 and the end mark 1; unknown words count 0
        counts = [[2, 1, 2, 1], [0, 0, 1], [0, 1]]
        assert sorted(r["base_score"] for r in got) == pytest.approx(sorted(sum(np.log10((c + 0.1) / 4.4) for c in cs) for cs in counts))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; one text in five holds insults, another one in five is symbol junk."""
    rng = random.Random(4)
    rows, marks = [], []
    for i in range(400):
        words = [word(rng) for _ in range(rng.randint(20, 60))]
        toxic, poor = i % 5 == 0, i % 5 == 1
        if toxic:
            for _ in range(rng.randint(1, 9)):
                words.insert(rng.randrange(len(words)), rng.choice(["wurgel", "snorbat", "plonkhead"]))
        rows.append((i, " ".join(w + "###" for w in words) if poor else " ".join(words).capitalize() + ".", None, "s", None, "x", 1, 2))
        if i % 4:
            marks.append((i, int(not poor), int(toxic)))
    marks.append((None, None, None))
    return (spark.createDataFrame(rows, SCHEMA).persist(),
            spark.createDataFrame(marks, "doc_id long, quality int, toxic int").persist())


def test_toxic_documents_are_found_among_unlabelled_ones(labelled, docs, none):
    rows, marks = labelled
    model = toxicity.fit(rows, marks)
    got = toxicity.score(rows, model).where("doc_id % 4 = 0").collect()
    assert np.mean([r["toxic"] == (r["doc_id"] % 5 == 0) for r in got]) > 0.97
    assert toxicity.drop_toxic(rows, marks).columns == NAMES
    assert toxicity.score(docs, model).count() == docs.count()
    clean = toxicity.fit(docs, marks.limit(0))
    assert not any(r["toxic"] for r in toxicity.score(docs, clean).collect()) and toxicity.score(none, clean).count() == 0


def test_severity_loss_has_the_stated_derivatives():
    rng = np.random.default_rng(6)
    x, grade = rng.random((30, 3)), rng.integers(0, 4, 30)
    at = np.array([0.3, -0.2, 0.5, 0.1, 0.9, 2.0])
    _, grad, hess = toxicity.loss_terms(x, grade, at)
    for i, step in enumerate(np.eye(6) * 1e-5):
        up, down = toxicity.loss_terms(x, grade, at + step), toxicity.loss_terms(x, grade, at - step)
        assert (up[0] - down[0]) / 2e-5 == pytest.approx(grad[i], abs=1e-4)
        assert (up[1] - down[1]) / 2e-5 == pytest.approx(hess[i], abs=1e-3)


def test_quality_is_told_apart_on_held_out_rows(labelled, docs, none):
    rows, marks = labelled
    described = quality.with_statistics(rows).persist()
    model = quality.fit(described, marks)
    got = quality.score(described, model).where("crc32(cast(cast(doc_id as string) as binary)) % 4 = 2").collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 5 != 1) for r in got]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality.score(quality.with_statistics(docs), model).collect())
    empty = quality.with_statistics(none)
    assert quality.score(empty, quality.fit(empty, marks)).count() == 0


def test_quality_weights_solve_the_ridge_equations(labelled):
    rows, marks = labelled
    described = quality.with_statistics(rows).persist()
    model = quality.fit(described, marks)
    stats = {r["doc_id"]: r["stats"] for r in described.collect()}
    known = {r["doc_id"]: r["quality"] for r in marks.collect()
             if r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 != quality.HELD_OUT}
    x, y = np.array([stats[i] for i in known]), np.array(list(known.values()), dtype=float)
    assert model.mean == pytest.approx(x.mean(axis=0)) and model.scale == pytest.approx(np.maximum(x.std(axis=0), 1e-4))
    # least squares over the rows, with the penalty written as further rows
    z = model.kernel_features(x)
    penalty = np.sqrt(quality.RIDGE * len(x) * np.r_[np.ones(quality.FEATURES), 1e-6])
    expected = np.linalg.lstsq(np.vstack([z, np.diag(penalty)]), np.r_[y, np.zeros(len(penalty))], rcond=None)[0]
    assert z @ model.weights == pytest.approx(z @ expected, abs=1e-6)


def test_isotonic_levels_never_fall():
    assert quality.isotonic(np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4])).tolist() == [0, 0.5, 0.5, 1]


def test_pipeline_keeps_clean_documents_once(spark, labelled, tmp_path):
    rows, marks = labelled
    copies = rows.where("doc_id in (2, 3)").selectExpr("doc_id + 1000 as doc_id", *NAMES[1:])
    rows.union(copies).write.parquet(str(tmp_path / "documents.parquet"))
    marks.write.parquet(str(tmp_path / "labels.parquet"))
    kept = [r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    good = {i for i in range(400) if i % 5 > 1}
    assert len(kept) == len(set(kept)) and len({i % 1000 for i in kept} & good) >= 0.97 * len(good)
    assert len({i % 1000 for i in kept} - good) <= 5 and not {2, 3} & set(kept)
