"""Runs of repeated words against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from tessera.llm import periodic


def by_brute_force(w, least=6, periods=4):
    out = set()
    for q in range(1, len(w) // periods + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            part = w[i:j + q]
            smallest = next(p for p in range(1, q + 1) if part[p:] == part[:-p])
            if smallest == q and len(part) >= max(least, periods * q):
                out.add((i, len(part), q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def odd_sequences():
    rng = random.Random(4)
    out = [[], [1], [1, 1], [2] * 5, [2] * 6, [3] * 40, [1, 2] * 4, [1, 2] * 3, [2, 1, 1] * 30, list(range(1, 51))]
    for _ in range(300):
        w = [rng.randint(1, 3) for _ in range(rng.randint(0, 12))]
        for _ in range(rng.randint(0, 3)):
            root = [rng.randint(1, 4) for _ in range(rng.randint(1, 7))]
            w += (root * 9)[:rng.randint(len(root), 9 * len(root))] + [rng.randint(1, 3) for _ in range(rng.randint(0, 4))]
        out.append(w)
    return out


def test_lyndon_lengths_are_those_of_the_definition():
    for w in odd_sequences()[:150]:
        got = periodic.lyndon_lengths([0, *w, 0])[1:-1].tolist()
        lyndon = lambda x: all(x < x[i:] for i in range(1, len(x)))
        assert got == [max(j - i for j in range(i + 1, len(w) + 1) if lyndon(w[i:j])) for i in range(len(w))]


def test_runs_match_brute_force():
    every = odd_sequences()
    for w in every:
        assert periodic.runs(np.array([0, *w, 0])).tolist() == [[s + 1, n, q] for s, n, q in by_brute_force(w)]
    together = periodic.runs_of_texts(np.array(sum(every, []), dtype=np.int64), np.array(list(map(len, every))))
    assert together.tolist() == [[i, *r] for i, w in enumerate(every) for r in by_brute_force(w)]


def test_documents_collapse_to_the_first_period(spark):
    texts = [None, "", " \n ", "a b " * 5, "x\x85y\x0bz", "say it again " * 4 + "then the the the the the the the end", "no run here"]
    texts += [" ".join("abcd"[i] for i in w if i < 4) for w in odd_sequences()]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, runs string, length int")
    got = {r["doc_id"]: r for r in periodic.run_summary(df).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        found = by_brute_force(w)
        dropped = {k for s, n, q in found for k in range(s + q, s + n)}
        r = got[i]
        assert r["n_runs"] == len(found) and r["runs_sha256"] == sha("".join(f"{s},{n},{q}\n" for s, n, q in found))
        assert r["collapsed_sha256"] == sha(" ".join(x for k, x in enumerate(w) if k not in dropped))
        s, n, q = min(found, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        assert (r["start"], r["length"], r["period"], r["exponent_milli"]) == (s, n, q, n and 1000 * n // q)
    assert periodic.run_summary(df.limit(0)).count() == 0
