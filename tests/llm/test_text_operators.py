"""Text operators against brute force on small tables that hold nulls, empty texts, repeated rows and clashing columns.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bookguard.llm import exact_dedup, jaccard_join, line_quality, packing, pii, piece_transducer, pitman_yor, sharding, toxicity, url_filter
from bookguard.llm.components import connected_components
from bookguard.session import state_root

SPACE = b" \t\n\x0b\x0c\r"
LONG = " ".join(f"w{i * i % 997}" for i in range(3000))


def _prose(seed, n=80):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = _prose(1)
    near = base.replace(base.split()[40], "changed")
    mail = "Write to Ann.Lee@mail.example.org or 10.1.2.3, +1 (555) 010-0199, 4111 1111 1111 1111 or 300.1.1.1"
    rows = [(1, base), (2, near), (3, base.upper()), (4, base), (4, base), (5, " " + base.replace(" ", "\n")), (6, None), (7, ""), (8, " \n"), (None, "one two"), (None, None)]
    return rows + [(9, "One two"), (10, mail), (11, LONG), (12, LONG + " end"), (13, "same line\nsame line\nä ö\xa0ü # x"), (14, _prose(2)), (15, "<|endoftext|> a'b 'S 12")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"h{(i or 0) % 2}", 0, 1.5) for i, t in texts]
    # Columns that share names with those the operators make.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, score double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _words(text):
    return (text or "").encode().split()


def test_quality_measures(docs, texts, empty):
    def expected(text):
        w, text, seen, repeated_lines = _words(text), text or "", set(), 0
        for line in text.split("\n"):
            if _words(line):
                repeated_lines += line in seen
                seen.add(line)
        windows = list(zip(w, w[1:], w[2:]))
        counts = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if counts[x] > 1 for k in range(3)}
        failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
        return len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text), repeated_lines, len(covered), failed

    got = Counter(tuple(r)[:7] for r in line_quality.judge_documents(docs).collect())
    assert got == Counter((i, *expected(t)) for i, t in texts)
    assert line_quality.judge_documents(empty).count() == 0


def test_lines_of_many_documents_deplete_a_text(spark):
    menu = "\n".join(f"menu entry {c} of this site with a few words" for c in "abcdefgh")
    rows = [(i, f"{menu}\n{_prose(i, 60)}", "h") for i in range(6)] + [(6, menu, "h"), (7, menu, "other"), (8, _prose(9), "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rules = line_quality.LineRules(max_documents=3, max_repeated=100)
    kept = {r.doc_id for r in line_quality.judge_documents(docs, rules).collect() if r.kept}
    assert kept >= {0, 1, 2, 3, 4, 5, 7, 8}
    assert {r.doc_id for r in line_quality.keep_good_documents(docs, rules).collect()} == kept


def test_frequent_lines_leave_kept_texts(spark):
    menu = "Menu of this site, page {}"
    rows = [(i, f"{menu.format(i)}\n\n{_prose(i, 60)}\n12", "h", 0) for i in range(6)] + [(6, f"{menu.format(1)}\n{_prose(6, 60)}", "other", 0), (7, None, "h", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    rules = line_quality.LineRules(max_documents=3)
    kept = {r.doc_id: r for r in line_quality.keep_good_documents(docs, rules).collect()}
    whole = [i for i in range(6) if kept[i].text == rows[i][1]]
    # The first bearer of each line keeps it; blank lines stay.
    assert sum(r.text.startswith("Menu") for i, r in kept.items() if i < 6) == 1 == sum(r.text.endswith("\n12") for r in kept.values())
    assert all(kept[i].text == f"\n{_prose(i, 60)}" and kept[i].n_chars == len(kept[i].text) for i in range(6) if i not in whole)
    assert kept.keys() == set(range(7)) and kept[6].text == rows[6][1]
    assert {r.doc_id: r.clean_text for r in line_quality.judge_documents(docs, rules).collect()} == {i: r.text for i, r in kept.items()} | {7: None}


def test_exact_copies(docs, texts, empty):
    groups = defaultdict(list)
    for i, t in texts:
        groups[(t or "").encode().translate(None, SPACE)].append((-len(t or ""), i is None, i or 0, i))
    expected = Counter()
    for plain, rows in groups.items():
        expected.update((r[3], min(rows)[3], len(rows), hashlib.sha256(plain).hexdigest()) for r in rows)
    out = exact_dedup.find_copies(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out) == expected
    assert sum(r.kept for r in out) == len(groups) == exact_dedup.drop_copies(docs).count()
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.find_copies(empty).count() == 0


def test_fingerprints_combine():
    data = os.urandom(3 * exact_dedup.CHUNK + 17)
    base = exact_dedup.BASES[0]
    whole = sum((b + 1) * pow(base, k, exact_dedup.PRIME) for k, b in enumerate(data)) % exact_dedup.PRIME
    assert exact_dedup.combine(exact_dedup.chunk_hashes(data, base), base) == whole


def test_colliding_fingerprints_keep_texts_apart(docs):
    prints = exact_dedup._repeated(docs)[0].withColumn("fp", exact_dedup.F.lit(1).cast("long")).withColumn("size", exact_dedup.F.lit(1).cast("long"))
    collided = prints.select("fp", "size").distinct()
    classes = exact_dedup._with_classes(prints, collided)
    assert classes.select(*exact_dedup.CLASS).distinct().count() == prints.select("text_sha256").distinct().count()


def test_near_duplicates(docs, texts, empty):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}

    sets = [shingles(t) for _, t in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i is None, i or 0, i) for (i, _), h in zip(texts, group) if h == g)[2] for g in group}
    out = jaccard_join.near_duplicates(docs).collect()
    assert Counter(map(tuple, out)) == Counter((i, len(s), least[g]) for (i, _), s, g in zip(texts, sets, group))
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_tree_finds_every_possible_pair():
    rng = np.random.default_rng(0)
    points = rng.poisson(2, (200, 128))
    points[100:] = points[:100]
    rules = jaccard_join.Similarity()
    found = {tuple(p) for p in jaccard_join.tree_pairs(points, np.arange(200), rules).tolist()}
    sizes = points.sum(1)
    assert found == {(a, b) for a in range(200) for b in range(a + 1, 200) if np.minimum(points[a], points[b]).sum() >= rules.least_overlap(sizes[a] + sizes[b])}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (None, 3)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in out} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}


def test_personal_data(docs, texts, empty):
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}[10]
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 1, 1, 1)
    text = dict(texts)[10]
    assert [text[int(a) : int(b)] for _, a, b in (s.split(":") for s in found.spans.split(","))] == ["Ann.Lee@mail.example.org", "10.1.2.3", "+1 (555) 010-0199", "4111 1111 1111 1111"]
    redacted = {r.doc_id: r.text for r in pii.redact_documents(docs).collect()}
    assert redacted[10] == "Write to [EMAIL] or [IP], [PHONE], [CARD] or 300.1.1.1" and redacted[6] is None
    assert pii.find_personal_data(empty).count() == 0


def test_addresses_follow_the_plain_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = np.random.default_rng(3)
    for _ in range(2000):
        text = "".join(rng.choice(list("ab@.- "), 14))
        assert [s[:2] for s in pii.strict_spans(text)] == [m.span() for m in pattern.finditer(text)]


def test_packing_holds_every_id_once(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_TOKENIZER)
    out = packing.pack_documents(docs, path, packing.Packing(length=256, group_tokens=1000)).collect()
    sequences = defaultdict(list)
    for r in out:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] & (ends[-1] - 1) == 0 and ends[-1] <= 256
    tokenizer = Tokenizer.from_file(path)
    for i, t in texts:
        if i is not None and i != 4:
            pieces = sorted((r.start, r.ids) for r in out if r.doc_id == i)
            assert [x for _, ids in pieces for x in ids] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    assert packing.pack_documents(empty, path).count() == 0


def test_pieces_equal_the_library_and_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_transducer.PIECE_MODEL)
    library = piece_transducer.sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_transducer.encode_documents(docs, path)
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect()) == Counter((i, tuple(library.encode(t or ""))) for i, t in texts)
    assert encoded.where("not round_trip").count() == 0
    decoded = Counter(map(tuple, piece_transducer.decode_documents(encoded, path).collect()))
    assert decoded == Counter((i, t or "") for i, t in texts)


def test_encoded_table_gives_its_texts_back(spark, tmp_path):
    texts = {1: "Two  words\nand a line", 2: None, 3: "", 4: "\u4e2d\U0001f600 x"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    encoded = piece_transducer.encode_documents_job(spark, str(tmp_path))
    assert all(r.n_tokens == len(r.ids) for r in encoded.collect())
    decoded = piece_transducer.decode_documents(encoded, os.path.join(os.environ["TOKENIZER_DIR"], piece_transducer.PIECE_MODEL))
    assert dict(map(tuple, decoded.collect())) == {i: t or "" for i, t in texts.items()}


def test_shards_keep_their_limit(docs, spark, empty):
    hot = spark.range(3000).selectExpr("7L as doc_id", "repeat('x', 100) as text")
    for rows, limit in ((hot, 20_000), (docs, 1000)):
        out = sharding.assign_shards(rows, limit=limit).collect()
        sizes = Counter()
        for r in out:
            sizes[r.shard] += r.n_bytes
        assert len(out) == rows.count()
        assert all(sizes[r.shard] == r.shard_bytes and (r.shard_bytes <= limit or r.shard_rows == 1) for r in out)
        names = sorted(sizes)
        assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
        # Only a shard's parent that was too large has been split.
        parents = Counter()
        for r in out:
            for depth in range(r.depth):
                parents[r.shard[:depth]] += r.n_bytes
        assert all(size > limit for size in parents.values())
    assert sharding.assign_shards(empty).count() == 0


def _stored_columns(monkeypatch, module):
    """The top-level columns of every intermediate result that ``module`` stores from now on."""
    stored, store = [], module.stage_result

    def noted(df, name):
        stored.extend(df.columns)
        return store(df, name)

    monkeypatch.setattr(module, "stage_result", noted)
    return stored


def test_texts_are_not_stored_before_they_reach_their_shard(docs, monkeypatch):
    stored = _stored_columns(monkeypatch, sharding)
    assert sharding.assign_shards(docs, limit=1 << 30).count() == docs.count()
    assert stored and "doc" not in stored


def test_texts_are_not_stored_to_judge_them(docs, monkeypatch):
    stored = _stored_columns(monkeypatch, line_quality)
    assert line_quality.judge_documents(docs).count() == docs.count()
    assert stored and not {"text", "whole"} & set(stored)


def test_written_shards_hold_every_row(docs, empty, tmp_path):
    rows = docs.withColumn("Shard", F.lit(1)).withColumn("my col", F.lit("x"))
    for limit in (1000, 1 << 30):
        path = str(tmp_path / f"limit-{limit}")
        assert sharding.write_shards(rows, path, limit=limit) == "shard_"
        stored = docs.sparkSession.read.parquet(path)
        assert stored.drop("shard_").exceptAll(rows).count() == 0 and stored.count() == rows.count()
        assert (len(list((tmp_path / f"limit-{limit}").glob("shard_=*"))) > 1) == (limit == 1000)
    sharding.write_shards(empty, str(tmp_path / "none"))


def test_aliases_share_block_decisions(spark):
    rows = [
        (1, "http://a.example.net/x", '<link rel="canonical" href="https://b.info/y">'),
        (2, "https://www.b.info/y/", None),
        (3, "http://c.org/z", '<meta http-equiv=refresh content="0; url=//b.info/y">'),
        (4, None, None),
        (5, "http://k.org/fr/1", "<link href=http://q.net/t rel=canonical>"),
        (6, "http://Q.net/t?x", ""),
        (7, "http://m.com/v", '<link href="http://k.org/fr/1" rel=canonical>'),
    ]
    out = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [r.verdict for r in out] == ["block", "block", "block", "allow", "allow", "block", "allow"]
    assert [r.rule for r in out] == ["net/", None, None, None, "org/fr/", "net/", None]


def test_relative_links_and_queries_name_pages(spark):
    link = "<link rel=canonical href='{}'>".format
    rows = [
        ("http://a.com/d/view?id=1", link("http://b.net/x"), "block"),
        ("http://b.net/x", None, "block"),
        ("http://a.com/d/view?id=2", None, "allow"),
        ("http://a.com/d/next.html", link("?id=3&amp;k=1"), "allow"),
        ("http://a.com/d/page", link("view?id=1"), "block"),
        ("http://a.com/e/f/page", link("../../d/./view?id=1#top"), "block"),
        ("http://a.com/d/view", link("?id=1"), "block"),
        ("http://a.com", link("d/view?id=1"), "block"),
        ("http://a.com/mail", link("mailto:d/view?id=1"), "allow"),
        ("http://a.com/g/", '<meta http-equiv="refresh" content="0; url=last.html">', "block"),
        ("http://a.com/g/last.html", link("/d/view?id=1"), "block"),
    ]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h, _) in enumerate(rows)], "page_id long, url string, html string")
    out = {r.page_id: r.verdict for r in url_filter.judge_urls(pages).collect()}
    assert [out[i] for i in range(len(rows))] == [v for _, _, v in rows]


def test_language_model_beats_word_frequencies(spark, docs, texts, empty):
    rows = [(i, " ".join(np.random.default_rng(i).choice(["red", "blue", "green", "x" + str(i)], 60))) for i in range(70)]
    table = spark.createDataFrame(rows, "doc_id long, text string").unionByName(docs.select("doc_id", "text").where("doc_id is null"))
    out = pitman_yor.score_documents(table).collect()
    held = [r for r in out if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    words = {r.doc_id: (r.n_tokens, r.n_known) for r in held}
    assert all(n == 61 and n - known == dict(rows)[i].split().count(f"x{i}") for i, (n, known) in words.items())
    assert pitman_yor.score_documents(empty).count() == 0


def test_language_model_follows_word_order(spark):
    rows = [(i, "red fox blue whale " * (1 + i % 3)) for i in range(30)]
    model = pitman_yor.train_language_model(spark.createDataFrame(rows, "doc_id long, text string"))
    known = ["red", "fox", "blue", "whale", "unknown"]
    texts = ["", *known, *(f"{a} {b}" for a in known for b in known), "red fox blue whale", "fox red whale blue"]
    out = pitman_yor.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    score = {texts[r.doc_id]: r.score for r in out.collect()}
    assert score["red fox blue whale"] > score["fox red whale blue"] + 2
    # The probabilities of all texts of any length add up to one.
    single = np.array([10 ** score[a] for a in known])
    longer = np.array([[10 ** (score[f"{a} {b}"] - score[a]) for b in known] for a in known])
    assert abs(10 ** score[""] + single @ np.linalg.solve(np.eye(5) - longer, np.ones(5)) - 1) < 1e-6


def test_letter_sequences_are_bounded_by_the_alphabet():
    letters = np.random.default_rng(5).integers(0x100, 0x800, (300_000, 4)).astype("<u4")
    grams, _ = pitman_yor.word_grams(pitman_yor.pa.array(letters.view("<U4").ravel().tolist()))
    assert len(np.unique(grams)) <= 257 * 257


def test_repeated_ids_are_learned_from_once(spark):
    rows = [(i, f"{_prose(i, 20)} {'vileword grimword' if i % 5 == 0 else ''}") for i in range(100)]
    docs, confirmed = spark.createDataFrame(rows, "doc_id long, text string"), spark.range(0, 100, 5).toDF("doc_id")
    once, often = (toxicity.train_toxicity(d, confirmed, 0.2) for d in (docs, docs.union(docs.where("doc_id < 3").crossJoin(spark.range(50)).drop("id"))))
    assert np.array_equal(once.features, often.features) and np.allclose(once.weights, often.weights)


def test_toxicity_is_learned_from_positives_alone(spark, empty):
    rows = [(i, f"{_prose(i, 40)} {'vileword grimword' if i % 5 == 0 else ''}") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, None), (400, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 400)] + [(None, 1)], "doc_id long, toxic int")
    out = [r for r in toxicity.score_toxicity(docs, labels).collect() if r.held_out and r.doc_id != 400]
    right = sum(r.predicted == (r.doc_id % 5 == 0) for r in out)
    assert right >= 0.97 * len(out) > 100
    assert toxicity.score_toxicity(empty, labels).count() == 0


def test_copies_are_dropped_from_tables_with_any_column_names(spark):
    rows = spark.createDataFrame([(1, "a b", 1), (2, "ab", 2), (3, "c", 3), (3, "c", 4)], ["doc_id", "text", "my col"])
    assert sorted(tuple(r) for r in exact_dedup.drop_copies(rows).collect())[0] == (1, "a b", 1)
    assert exact_dedup.drop_copies(rows).columns == rows.columns and exact_dedup.drop_copies(rows).count() == 2


class CountingTokenizer:
    """Passes texts on and counts them."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_packing_encodes_a_word_once_in_a_large_vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_TOKENIZER), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    whole = encoder.tokenizer
    encoder.tokenizer = counting = CountingTokenizer(whole)
    # Made-up words, and one with the sign that special tokens start with.
    text = "Alpha <b>beta</b> w17 gamma, alpha"
    many = packing.pa.array([" ".join(f"w{i}" for i in range(k, k + 50_000)) for k in range(0, 450_000, 50_000)] + [text])
    encoder.encode(many, 2)
    encoder.encode(packing.pa.array(["delta"]), 2)
    before = counting.texts
    (ids,) = encoder.encode(packing.pa.array([text]), 2)
    assert counting.texts == before
    assert ids.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 2]


def test_language_model_keeps_only_its_weights(spark):
    folder = state_root(spark).removeprefix("file:") + "/scratch"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    pitman_yor.train_language_model(spark.createDataFrame([(1, "a b a b c"), (2, "b a b")], "doc_id long, text string"))
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before}
    assert not left & {"word-pairs", "vocabulary", "seated-words", "seated-pairs"}


def test_search_of_near_copies_takes_little_memory():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 1 << 63, 240).astype("u8") * np.uint64(2)
    sets = [np.sort(np.append(common, rng.integers(0, 1 << 63, 60).astype("u8") * np.uint64(2))) for _ in range(400)]
    points, ids, cells = [jaccard_join.point(s).tobytes() for s in sets], np.arange(400) - 200, 5
    own = np.zeros(400 * cells, np.int32)
    columns = {"cell": np.repeat(np.arange(cells), 400), "part": own, "other": own, "id": np.tile(ids, cells), "component": np.tile(ids, cells)}
    table = packing.pa.table(columns | {"point": packing.pa.array(points * cells, packing.pa.binary())})
    tracemalloc.start()
    found = jaccard_join._searched(jaccard_join.Similarity())(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pairs = set(zip(found["a"].to_pylist(), found["b"].to_pylist(), strict=True))
    linked = {(i - 200, j - 200) for i in range(60) for j in range(i + 1, 60) if 7 * len(np.intersect1d(sets[i], sets[j])) >= 3 * 600}
    assert len(pairs) == found.num_rows and linked <= pairs
    assert peak < 50 << 20
