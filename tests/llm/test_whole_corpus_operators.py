"""Whitening, repeated passages and token alignment against plain versions, on small tables with odd rows.

All texts and vectors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from bookguard.llm import repeated_passages, token_alignment, whitening


def _letters(seed, alphabet, n):
    return "".join(random.Random(seed).choices(alphabet, k=n))


# ---------------------------------------------------------------- whitening


def test_eigenvectors_of_clustered_values():
    rng = np.random.default_rng(0)
    q = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    exact = np.sort(np.concatenate([[5, 5 * (1 - 1e-9), 5 * (1 - 2e-9), 3, 3], np.linspace(1, 2, 33), [1e-8, 0]]))[::-1]
    a = (q * exact) @ q.T
    a = (a + a.T) / 2
    values, x = whitening.eigenvectors(a)
    assert np.abs(values - exact).max() < 1e-14
    assert np.abs(x.T @ x - np.eye(40)).max() < 1e-14
    assert np.abs(a @ x - x * values).max() < 1e-14
    # Vectors of eigenvalues that stand alone are fixed but for their sign.
    alone = slice(5, 38)
    order = np.argsort(-np.diag(q.T @ a @ q))
    assert np.abs(np.abs((q[:, order] * x).sum(axis=0))[alone] - 1).max() < 1e-12


def test_float32_start_is_corrected():
    a = np.diag([4.0, 3.0, 2.0]) + 0.1
    start = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    assert np.abs(start.T @ start - np.eye(3)).max() > 1e-9
    values, x = whitening.eigenvectors(a)
    assert np.abs(a @ x - x * values).max() < 1e-15


def test_whitening_matches_plain_version(spark):
    rng = np.random.default_rng(1)
    good = [(k, v.tolist()) for k, v in enumerate(rng.normal(size=(60, 5)) * [9, 7, 5, 3, 1])]
    good += [(60, good[0][1]), (60, good[1][1]), (None, good[2][1])]
    odd = [(70, None), (71, []), (72, [1.0, None, 1.0, 1.0, 1.0]), (73, [float("nan")] * 5), (74, [float("inf")] + [0.0] * 4), (75, [1.0, 2.0]), (76, [1e300] * 5)]
    rows = spark.createDataFrame([(i, v, "x", 0) for i, v in good + odd], "vec_id long, embedding array<double>, n string, size int").repartition(4)
    got = whitening.whiten_embeddings(rows).collect()
    x = np.floor(256 * np.array([v for _, v in good])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    expected = Counter((i, k + 1, n, int(((n * v - sums) ** 2).sum()), round(abs(w[k]), 9)) for (i, _), v, w in zip(good, x, white) for k in range(4))
    assert Counter((r.vec_id, r.component, r.n, r.deviation, round(abs(r.whitened), 9)) for r in got) == expected
    assert max(r.identity_error for r in got) < 1e-12
    assert {r.component: round(r.explained, 12) for r in got} == {k + 1: round(v / values.sum(), 12) for k, v in enumerate(values[::-1][:4])}


def test_whitening_of_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten_embeddings(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten_embeddings(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in same) == [(i, k, 1, 0, 0.0) for i in (1, 2) for k in (1, 2)]


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[3, -5], [2**40, 7]])
    assert whitening.deviations(x, 10**9, (10, 20)) == [(3 * 10**9 - 10) ** 2 + (5 * 10**9 + 20) ** 2, (2**40 * 10**9 - 10) ** 2 + (7 * 10**9 - 20) ** 2]


# ---------------------------------------------------------------- repeated passages


def _without_repeats(rows, size=200):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k : k + size] for _, b in texts for k in range(len(b) - size + 1))
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - size + 1):
            if seen[b[k : k + size]] > 1:
                gone[k : k + size] = b"\1" * size
        kept = bytes(x for x, g in zip(b, gone) if not g)
        yield i, len(b), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


def test_repeated_passages_match_brute_force(spark):
    a, b = _letters(1, "abcd \n", 3000), _letters(2, "efgh é", 3000)
    rows = [
        (1, a), (2, b[:250] + a[100:299] + b[250:600]), (3, a[100:299] + "Z"), (4, a[500:700]), (5, "q" + a[900:1101]),
        (6, a[2900:] + b[600:900]), (7, b[600:760] + a[1500:1700] + b[760:800]), (8, "a" * 1500), (9, "ab" * 600),
        (10, ""), (11, (a[:300] + b[:100]) * 3), (12, a[1200:1399] + b[1200:1399]), (None, a[1000:1400]), (None, None), (None, a[1000:1400]),
        *((20 + k, _letters(20 + k, "xyz .", 400) + a[2000:2330] + _letters(40 + k, "xyz .", 300)) for k in range(8)),
    ]
    docs = spark.createDataFrame([(i, t, 1, "s") for i, t in rows], "doc_id long, text string, place int, check string").repartition(5)
    got = repeated_passages.remove_repeats(docs).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(_without_repeats(rows))
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)
    assert repeated_passages.remove_repeats(docs.where("false")).count() == 0


def test_each_long_string_has_a_sampled_position():
    data = np.frombuffer(_letters(5, "abc", 5000).encode(), np.uint8)
    place, first, last = repeated_passages.sample(data, np.array([5000]), repeated_passages.Fingerprints(data), 200)
    assert first[0] == 0 and last[-1] == 4800 and (first[1:] == last[:-1] + 1).all()
    assert (last <= place).all() and (place - first < repeated_passages.WINDOW).all()


# ---------------------------------------------------------------- token alignment


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, f) for f in (token_alignment.BYTE_TOKENIZER, token_alignment.PIECE_MODEL)]


@pytest.fixture(scope="module")
def aligner(tokenizers):
    with open(tokenizers[0], encoding="utf-8") as a, open(tokenizers[1], "rb") as b:
        return token_alignment.WordAligner(a.read(), b.read())


TEXTS = [
    "I'm sure they don't: unaligned subwordization, 12345 times.", "a  b", "  x", " ", "\n\nfoo\r\nbar  \r\n x\r", "foo\xa0 bar\xa0  baz 　q", "a\x1c!\x1cb",
    "▁x", "日本語 テキスト。 é ü 😀 ​ z", "<|endoftext|> <s></s> <unk>", "\x00 a", "a" * 3000, "!!\r\n!!\r!!", "don't 'S  's\n's", _letters(3, "abcdefg ,.\n", 4000),
]


def _aligned(aligner, text):
    """Groups of overlapping tokens, found by walking both whole encodings byte by byte."""
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text or "")
    owners = [[i for i, t in enumerate(ids) for _ in sizes[t]] for ids, sizes in ((a, aligner.a_bytes), (b, aligner.b_bytes))]
    if not text or not b"".join(aligner.a_bytes[i] for i in a) == (" " + text).encode() == b"".join(aligner.b_bytes[i] for i in b):
        return 0, 0, 0, [], ""
    links = list(dict.fromkeys(zip(*owners)))
    groups, open_a, open_b = [], [], []
    for k, (i, j) in enumerate(links):
        open_a += [i] * (i not in open_a)
        open_b += [j] * (j not in open_b)
        if k + 1 == len(links) or (links[k + 1][0] != i and links[k + 1][1] != j):
            groups.append(",".join(str(a[i]) for i in open_a) + "|" + ",".join(str(b[j]) for j in open_b))
            open_a, open_b = [], []
    return len(a), len(b), len(groups), [(a[i], b[j]) for i, j in links], ";".join(groups)


def test_alignment_matches_whole_encodings(spark, aligner, tokenizers, monkeypatch):
    # So few frequent pairs leave work for the join of all others.
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 7)
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "twice twice"), (50, None), (51, "")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, pairs int").repartition(3)
    plain = [(i, *_aligned(aligner, t)) for i, t in rows]
    pairs = Counter(p for r in plain for p in r[4])
    most = {b: max(n for (_, other), n in pairs.items() if other == b) for _, b in pairs}
    expected = Counter(
        (i, na, nb, ng, len(links), sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if text else "")
        for i, na, nb, ng, links, text in plain
    )
    assert Counter(map(tuple, token_alignment.align_documents(docs, *tokenizers).collect())) == expected
    assert token_alignment.align_documents(docs.where("false"), *tokenizers).count() == 0


def test_pieces_of_any_size_give_one_merge():
    rng = np.random.default_rng(4)
    for _ in range(50):
        a, b = (np.unique(np.append(rng.integers(1, 60, rng.integers(0, 30)), 60)) for _ in range(2))
        ends = np.union1d(a, b)
        for work in (1, 2, 3, 7, 1000):
            left, right, closed = token_alignment.align(a, b, work)
            assert (left == np.searchsorted(a, ends)).all() and (right == np.searchsorted(b, ends)).all()
            assert (closed == (np.isin(ends, a) & np.isin(ends, b))).all()
