"""The corpus operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import (
    chat, exact_dedup, html_text, mixing, near_duplicates, packing, ppm, quality, queries, sharding, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, digest string, node long, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng, n=80):
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ne", "su", "tor"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    own = [sentence(rng) for _ in range(40)]
    long = sentence(rng, 3000)
    near = own[0].split()
    near[40] = "changed"
    return [*own, own[1], own[1].replace(" ", "\n"), own[1] + "  ", " ".join(near), None, "", " \t\n", "one two",
            "a b c " * 60, long, "é　ß x", own[5] + "\n" + own[5]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use inside.
    return spark.createDataFrame(
        [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 7 else None, "x", 1, 2) for i, t in enumerate(texts)],
        SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, texts, empty):
    groups: dict[str, list[int]] = {}
    for i, t in enumerate(texts):
        groups.setdefault("".join(WORD.findall(t or "")), []).append(i)
    rows = {r["doc_id"]: r for r in exact_dedup.mark_copies(docs).collect()}
    assert len(rows) == len(texts)
    for key, ids in groups.items():
        best = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        for i in ids:
            r = rows[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (best, len(ids), i == best)
            assert r["text_sha256"] == hashlib.sha256(key.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_copies(empty).count() == 0


def test_quality_statistics(docs, texts, empty):
    rows = {r["doc_id"]: r for r in quality.judge(docs).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        words = WORD.findall(t or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j for a in range(len(words) - 2) if windows[tuple(words[a:a + 3])] > 1 for j in range(a, a + 3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again), failed), i
    assert quality.judge(empty).count() == 0


def test_outliers_are_rejected(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 90), "en", "s") for i in range(300)]
    rows += [(900 + i, sentence(rng, 90).replace(" ", "*** "), "en", "s") for i in range(15)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in got.filter("not kept").collect()} == set(range(900, 915))


def test_small_sources_are_judged_by_their_own_texts(spark):
    """Clean texts rich in symbols stay where they are usual, and go where they are not."""
    rng = random.Random(4)
    rows = [(i, sentence(rng, 90), "en", "plain") for i in range(300)]
    rows += [(500 + i, sentence(rng, 90).replace(" ", "*** "), "en", "rich") for i in range(40)]
    rows += [(900 + i, sentence(rng, 90).replace(" ", "*** "), "en", "plain") for i in range(5)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r["doc_id"] for r in got.filter("not kept").collect()} == set(range(900, 905))


def test_near_duplicates(docs, texts, empty):
    def shingles(t):
        w = [x.lower() for x in WORD.findall(t or "")]
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    sets = [shingles(t) for t in texts]
    links = {(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    degree = Counter(x for pair in links for x in pair)
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (root[i], degree[i]) for i in range(len(sets))}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """A class larger than a block keeps all its links."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(5)
    base = sentence(rng, 200).split()
    rows = [(i, " ".join([*base[:10 + i], f"own{i}", *base[11 + i:]])) for i in range(30)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in got} == {(0, 29)}


@pytest.mark.parametrize("drop", [exact_dedup.drop_copies, near_duplicates.keep_one_each])
def test_documents_without_own_id_stay(spark, drop):
    """Null and shared ids cost no text, and copies still go."""
    rng = random.Random(8)
    a, b, c, d, e = (sentence(rng) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (None, d), (2, e), (3, e)]
    kept = drop(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(None, a), (None, b), (1, c), (1, d), (2, e)])


def test_packing_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, max_length=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert all(r["length"] <= 64 and r["length"] & (r["length"] - 1) == 0 for r in rows)
    for i, t in enumerate(texts):
        mine = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        assert [r["start"] for r in mine] == np.cumsum([0, *[r["length"] for r in mine]])[:-1].tolist()
    assert packing.pack(empty).count() == 0


def test_word_encoder_handles_marks_and_special_tokens():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["it's a.b-c, d*** <|endoftext|> x<|endoftext|>y", "été ≮ ΑΣ. ΑΣ", "1234 a1b2!? «é».", "🙂🙂 a🙂"]
    ids, count = packing.WordEncoder(path).encode(pa.array(odd))
    want = [e.ids for e in Tokenizer.from_file(path).encode_batch(odd, add_special_tokens=False)]
    assert ids.tolist() == sum(want, []) and count.tolist() == list(map(len, want))


def test_trie_is_a_distribution(docs):
    """What may follow the start of a word has probabilities that sum to one."""
    words = pa.array([b"ab", b"ac", b"abc", b"b", b""], pa.binary())
    parts = pa.Table.from_batches(ppm._expand([pa.record_batch({"word": words, "count": pa.array([5, 3, 1, 2, 4])})]))
    table = parts.group_by(["depth", "context", "symbol"]).aggregate([("count", "sum")]).rename_columns(
        ["depth", "context", "symbol", "count"])
    totals = table.group_by(["depth", "context"]).aggregate([("count", "sum")]).rename_columns(["depth", "context", "total"])
    trie = ppm.Trie(table.filter(pa.compute.greater(table["count"], 1)).join(totals, ["depth", "context"]))
    # Every word of one byte, plus the end, plus all longer words by what follows their first byte.
    one = 10 ** trie.word_scores(pa.array([bytes([b]) for b in range(256) if b != 32], pa.binary()))
    two = 10 ** trie.word_scores(pa.array([bytes([97, b]) for b in range(256) if b != 32], pa.binary()))
    end = 10 ** trie.word_scores(pa.array([b""], pa.binary()))[0]
    assert one.sum() + end < 1 and (two > 0).all() and end > 0.2
    assert two.argmax() == 98 - 1  # "ab" is the commonest of them


def test_text_scores(docs, texts, empty):
    def tokens(t):
        return [*[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")], None]
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in tokens(t))
    n, distinct = sum(counts.values()), len(counts)
    rows = {r["doc_id"]: r for r in ppm.score_texts(docs, "doc_id % 5 != 0").collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        own, r = tokens(t), rows[i]
        base = sum(np.log10((counts[w] + 1) / (n + distinct + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), n)
        assert r["base_score"] == pytest.approx(base) and -1e6 < r["score"] < 0
    untrained = {r["doc_id"]: r["score"] for r in ppm.score_texts(docs, "false").collect()}
    assert sum(r["score"] for i, r in rows.items() if i % 5 == 0) > 0.75 * sum(
        score for i, score in untrained.items() if i % 5 == 0)
    assert ppm.score_texts(empty, "true").count() == 0


def test_rare_words_keep_their_contexts(spark, monkeypatch):
    """Spellings learned once stay known in a table of some megabytes, wherever they are scored."""
    rng = random.Random(6)
    common = sentence(rng, 2000)
    rows = [(i, common) for i in range(400)] + [(1000, "quizzaciously"), (1001, "quizzaciously"), (1002, "qzicuaizslyou")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["score"] for r in ppm.score_texts(docs, "doc_id <= 1000").collect()}
    assert got[1001] > got[1002] + 10
    for name in ("WORD_SHARE", "CONTEXT_SHARE", "CHUNK"):
        monkeypatch.setattr(ppm, name, 1)
    joined = {r["doc_id"]: r["score"] for r in ppm.score_texts(docs, "doc_id <= 1000").collect()}
    assert joined == pytest.approx(got)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(2)
    bad = ["vexor", "grumblat", "snarkel"]
    rows = []
    for i in range(400):
        words = sentence(rng, 60).split()
        if i % 4 == 0:
            for w in rng.sample(bad, 2):
                words.insert(rng.randrange(60), w + rng.choice(["", "s", "ish", "!"]))
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(got) == 402 and all(0 <= r["score"] <= 1 for r in got.values())
    assert sum((got[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(200, 400)) >= 195
    assert got[1000]["score"] < 0.5 and not got[1001]["neighbours"]
    assert toxicity.toxicity_scores(docs, labels.limit(0)).count() == 402


def test_block_index_is_exact():
    rng = np.random.default_rng(4)
    dense = rng.random((1500, 30)) * (rng.random((1500, 30)) < 0.2)
    dense /= np.maximum(np.sqrt((dense ** 2).sum(1)), 1e-9)[:, None]
    row, term = np.nonzero(dense)
    index = toxicity.BlockIndex.build(row, term, dense[row, term], np.zeros(1500, int), 30)
    for i in range(0, 1500, 100):
        number = np.flatnonzero(dense[i])
        if len(number):
            _, found = index.nearest(number, dense[i, number])
            assert found == pytest.approx(np.sort(dense @ dense[i])[::-1][:len(found)])


def test_rare_toxic_words_are_enough(spark):
    """Fifty made-up bad words, each in four examples only, give most other texts with them away."""
    rng = random.Random(6)
    bad = ["".join(rng.choices("bcdfgz", k=7)) for _ in range(50)]
    common = sorted(set(sentence(rng, 100).split()))
    def text(*more):
        words = rng.choices(common, k=40) + list(more)
        rng.shuffle(words)
        return " ".join(words)
    rows = [(i, text(bad[i % 50]) if i < 200 else text(), int(i < 200)) for i in range(400)]
    rows += [(i, text(bad[i % 50]) if i < 500 else text(), int(i < 500)) for i in range(400, 600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3)
    scored = {r["doc_id"]: r for r in toxicity.toxicity_scores(table.drop("toxic"), table.filter("doc_id < 400")).collect()}
    assert sum(scored[i]["score"] >= 0.5 for i in range(400, 500)) >= 80
    assert sum(scored[i]["score"] >= 0.5 for i in range(500, 600)) <= 10
    assert all(i not in scored[i]["neighbours"] for i in range(400))


def test_chat_round_trip(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", r"<s\> </s\\> [INST\]"), (1, 2, "assistant", None),
            (1, 3, "assistant", "again"), (2, 0, None, "x"), (None, 0, "user", "[INST][/INST]"), (2, 0, None, "x")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in out.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                              chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [
        ("user", r"<s\> </s\\> [INST\]"), ("assistant", "</s>[INST] ok [/INST]"), ("assistant", ""), ("assistant", "again")]
    assert got[1]["learned"] == "</s>[INST] ok [/INST]again" and got[1]["formatted"].count("</s>") == 2
    assert len(got[2]["turns"]) == 2 and got[None]["turns"][0]["text"] == "[INST][/INST]"


def test_html_main_text(spark):
    prose = "This is one of the paragraphs of the text, and it has the words that are in all of them."
    page = (f"<header><h1>Site</h1></header><nav><a href=x>a</a></nav><div id='cookie-notice'>{prose}</div>"
            f"<div><h2>Title &amp; more</h2><p>{prose}<p>Short  <b>one</b>.</p><script>'</p>'</script><p>{prose}</div>"
            f"<div class='comments'><p>{prose}</div><footer>end</footer>")
    assert html_text.main_text(page) == f"Title & more\n\n{prose}\n\nShort one.\n\n{prose}"
    assert html_text.main_text("<nav>menu</nav><article><h1>Hi</h1>there</article><p>bye") == "Hi\n\nthere"
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "plain")], "page_id int, html string")
    assert [r["text"] for r in html_text.extract(rows).orderBy("page_id").collect()] == ["", "", "plain"]


def test_article_tag_is_only_a_sign():
    """Text beside a teaser's article tag stays, and a list of links inside an article goes."""
    prose = "This is one of the paragraphs of the text, and it has the words that are in all of them."
    assert html_text.main_text(f"<div><h2>Title</h2><p>{prose}<p>{prose}</div><ul><li><a>x</a><li><a>y</a></ul>"
                               "<article><a>More</a></article>") == f"Title\n\n{prose}\n\n{prose}"
    links = "<ul><li><a>One story</a><li><a>Other story</a><li><a>Third story</a></ul>"
    assert html_text.main_text(f"<article><h1><a>Title</a></h1><p>{prose}{links}</article>") == f"Title\n\n{prose}"


def test_names_do_not_outweigh_long_prose():
    """A wrapper named after a sidebar keeps its text; the sidebar in it goes."""
    prose = "This is one of the paragraphs of the text, and it has the words that are in all of them."
    long = " ".join([prose] * 3)
    page = f"<h1>Title</h1><p>{long}<p>{prose}<div class='sidebar'><p>{prose}<p>Short</div>"
    for tag, name in (("div", "has sidebar"), ("div", "has-sidebar"), ("article", "comments-open")):
        assert html_text.main_text(f"<{tag} class='{name}'>{page}</{tag}>") == f"Title\n\n{long}\n\n{prose}"
    assert html_text.main_text(f"<div id='has-sidebar'><p>{prose}</div><footer>end</footer>") == prose


def test_long_prose_around_the_article():
    """Comments, notices, sidebars and adverts go, also when they are long; anchors without a target are no links."""
    prose = "This is one of the paragraphs of the text, and it has the words that are in all of them."
    long = " ".join([prose] * 4)
    for name in ("comments", "cookie-notice", "sidebar", "advert"):
        beside = f"<div class='{name}'><p>{long}<p>{long}<p>{long}</div>"
        for page in (f"<h1>Title</h1><p>{long}{beside}", f"{beside}<h1>Title</h1><p>{long}"):
            assert html_text.main_text(f"<div class='has-sidebar'>{page}</div>") == f"Title\n\n{long}"
    assert html_text.main_text(f"<a name='top'><h1>Title</h1><p>{prose}<p><a href='x'>One<p>{prose}") == f"Title\n\n{prose}\n\n{prose}"


@pytest.mark.parametrize("part", ["<a b='", "x<", "<script", "<a b=\"x' ", "<div class=ad>x", "<div>", "</"])
def test_odd_markup_takes_no_longer_than_text(part):
    began = time.process_time()
    html_text.main_text("<a b='" + part * (500_000 // len(part)) + "</p>" * 1000)
    assert time.process_time() - began < 10


def test_shards(docs, texts, empty):
    rows = sharding.assign_shards(docs.filter("doc_id != 49"), shards=4).collect()
    shards = {}
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        shards.setdefault(r["shard"], []).append(r)
    assert sorted(shards) == [0, 1, 2, 3]
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert sharding.assign_shards(empty).count() == 0


def test_mix(spark, docs, texts, empty):
    rows = mixing.mix(docs, max_repeats=3.0, block_tokens=500).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    assert max(r["repeats"] for r in rows) <= 3.0 + 1e-6
    assert len({(r["doc_id"], r["epoch"]) for r in rows}) == len(rows)
    weights = {r["source"]: r["weight"] for r in rows}
    assert sum(weights.values()) == pytest.approx(1)
    assert mixing.apply_mix(docs).columns == docs.columns
    assert mixing.mix(empty).count() == 0
    sources = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 1)], "source string, tokens long")
    power = mixing.source_exponent(sources, entropy=0.9)
    p = np.array([1000.0, 10.0, 1.0]) ** power
    p /= p.sum()
    assert -(p * np.log(p)).sum() / np.log(3) == pytest.approx(0.9, abs=1e-3)


def test_stages_take_any_ids_and_column_names(spark):
    """Null and shared ids, and columns named like those that the operators add inside."""
    rng = random.Random(9)
    names = ["doc_id", "text", "lang", "source", "_id", "_key", "_uses", "_digest", "key", "row", "id", "uses", "repeats", "a.b"]
    good = [(None if i % 2 else 1, sentence(rng, 90), "en", "a" if i < 30 else "b", *[str(i)] * 10) for i in range(40)]
    poor = [(1, "too short", "en", "a", *["x"] * 10), (None, "so " * 200, "en", "a", *["x"] * 10)]
    docs = spark.createDataFrame(good + poor, ", ".join(f"`{n}` {'long' if n == 'doc_id' else 'string'}" for n in names))
    left = quality.keep_good(docs)
    assert left.columns == names
    assert left.filter("_id = 'x'").count() == 0 and left.count() >= 36
    clean = docs.filter("_id != 'x'")
    for drop in (exact_dedup.drop_copies, near_duplicates.keep_one_each):
        assert Counter(map(tuple, drop(clean).collect())) == Counter(good)
    uses = Counter(r["_id"] for r in mixing.apply_mix(clean, max_repeats=2.0).collect())
    assert all(uses[str(i)] == 1 for i in range(30)) and all(1 <= uses[str(i)] <= 2 for i in range(30, 40))
    assert sum(uses.values()) > 40
    twice = mixing.apply_mix(clean.unionByName(clean), max_repeats=1.0)
    assert twice.count() == 80


@pytest.mark.parametrize("query", ["quality_verdicts", "exact_copies", "near_copies", "page_texts"])
def test_queries_keep_every_row(spark, sf, query):
    got = getattr(queries, query)(spark, sf)
    table = "pages" if query == "page_texts" else "documents"
    assert got.count() == spark.read.parquet(os.path.join(sf, f"{table}.parquet")).count()


def test_pipeline(spark, sf):
    import corpus_pipeline
    packed = corpus_pipeline.run(spark, sf)
    assert packed.select("doc_id").distinct().count() > 600
    assert packed.agg(F.max("length")).first()[0] <= packing.MAX_LENGTH
