"""The text operators against brute force, exact round trips and odd rows.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from eventide.llm import components, decontaminate, html_text, packing, passages, repeats, simhash, token_files, toxicity, url_filter, vector_search, word_encoding

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choice("abcdefgh") for _ in range(6)) for _ in range(2000)]
DOCS = "doc_id long, text string, item_id string"


def words(n: int) -> str:
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, and rows with null, empty, repeated and very long texts."""
    passage, long = words(60), words(300)
    rows = [(i, words(80), "x") for i in range(12)]
    rows += [(20, long, "x"), (21, long, None), (22, long.replace(long.split()[150], "other"), "x")]
    rows += [(30, words(40) + "\n" + passage, "x"), (31, passage + " " + words(20), "x"), (32, "aa " * 30_000, "x"), (33, "aa " * 20_000, "x")]
    rows += [(40, None, None), (41, "", "x"), (42, " \n\t", "x"), (43, "É 漢字 🙂", "x"), (None, long, "x"), (44, None, "x")]
    return spark.createDataFrame(rows, DOCS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-9, 9, (300, 10))
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None]), (None, [1] * 10), (902, [])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = []
    for q in range(0, 300, 50):
        order = [j for j in np.lexsort((np.arange(300), -(x @ x[q]))) if j != q][:5]
        want += [(q, r + 1, j, int(x[j] @ x[q])) for r, j in enumerate(order)]
    got = vector_search.top_k(df, df.where("vec_id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, got)) == [w for w in sorted(want)]
    assert vector_search.top_k(df.limit(0), df, 5).count() == 0


def test_repeats_equal_brute_force(docs):
    texts = [(d, (t or "").encode()) for d, t, _ in docs.where("doc_id IS NOT NULL AND doc_id NOT IN (32, 33)").collect()]
    first: dict[bytes, int] = {}
    for doc, data in sorted(texts):
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], doc)
    got = {r.doc_id: r for r in repeats.cut_repeats(docs.where("doc_id NOT IN (32, 33)")).collect()}
    assert len(got) == len(texts)
    for doc, data in texts:
        cut = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if first[data[i : i + 50]] < doc:
                cut[i : i + 50] = True
        kept = np.frombuffer(data, np.uint8)[~cut].tobytes()
        assert (got[doc].n_removed, got[doc].kept_sha256, bytes(got[doc].text)) == (cut.sum(), hashlib.sha256(kept).hexdigest(), kept)
        assert sum(s.end - s.start for s in got[doc].spans) == cut.sum()


def test_passages_are_found_and_cut(docs):
    found = {r.doc_id: r.other for r in passages.find_repeats(docs).collect()}
    assert found == {21: 20, 22: 20, 31: 30, 33: 32}
    left = {r.doc_id: r for r in passages.cut_repeats(docs).collect()}
    assert left[21].text == "" and len(left[31].text.split()) == 20 and left[40].text is None and left[43].text == "É 漢字 🙂"
    assert passages.cut_repeats(docs).columns == docs.columns
    assert passages.find_repeats(docs.limit(0)).count() == 0


def test_passages_with_words_put_in_or_left_out(spark):
    rows, want = [], {}
    for i in range(0, 200, 2):
        passage = words(60).split()
        changed = passage[:30] + ["new"] + passage[30:] if i % 4 else passage[:30] + passage[31:]
        rows += [(i, " ".join([words(20), *passage, words(20)]), "x"), (i + 1, " ".join([words(30), *changed, words(9)]), "x")]
        want[i + 1] = (i, 30, len(changed))
    got = {r.doc_id: (r.other, r.first_word, r.n_words) for r in passages.find_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == want


@pytest.mark.parametrize("meetings", [1, 2_000_000])
def test_passages_repeat_a_later_holder(spark, monkeypatch, meetings):
    monkeypatch.setattr(passages, "MEETINGS", meetings)
    rows, want = [], set()
    for i in range(0, 300, 3):
        first = words(60).split()
        if i % 2:  # each is a near copy of the one before it only
            second = [*first[:20], "new", *first[21:]]
            third = [*second[:40], "newer", *second[41:]]
            want |= {i + 1, i + 2}
        else:  # the first holds too little of what the others share
            second = third = [*first[:40], *words(20).split()]
            want.add(i + 2)
        rows += [(i + k, " ".join([words(20), *p, words(20)]), "x") for k, p in enumerate((first, second, third))]
    assert {r.doc_id for r in passages.find_repeats(spark.createDataFrame(rows, DOCS)).collect()} == want


def test_simhash_groups(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs, shingle=4, distance=4).collect()}
    assert len(got) == docs.count() and got[21].component_id == 20 and got[44].component_id == 40 == got[42].component_id
    assert got[40].fingerprint == 0 and got[5].component_id == 5
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 50), (50, 50), (60, 60), (100, 50)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 100: 50}


def test_leaks_survive_exchanged_words(spark, docs):
    item = words(30)
    changed = item.split()
    changed[7], changed[20] = "new", "newer"
    more = spark.createDataFrame([(70, words(9) + " " + item, "x"), (71, " ".join(changed) + " " + words(9), "x"), (72, " ".join(item.split()[:9]), "x")], DOCS)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "É 漢字"), (4, words(20))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.matched_words for r in decontaminate.find_leaks(docs.union(more), benchmark).collect()}
    assert got == {(70, 1): 30, (71, 1): 28}
    left = decontaminate.drop_leaks(docs.union(more), benchmark)
    assert left.count() == docs.count() + 1 and left.columns == docs.columns


def test_leaks_count_single_equal_words(spark):
    item = words(30).split()
    changed = ["new" if i in (7, 9, 11, 13, 15, 17) else w for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, " ".join(changed), "x"), (2, " ".join(["new", *changed[1:]]), "x")], DOCS)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    assert [(r.doc_id, r.matched_words) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(1, 24)]


def test_each_word_of_a_leak_counts_once(spark):
    """A phrase twice in the document, a phrase twice in the item, and items of three and five words."""
    texts = ["a b c d e f x y a b c d e f z", "k l m n o p q", "so one two three it is", "v w x1 y z"]
    items = ["a b c d e f g h i j", "k l m n o p k l m n o p", "one two three", "v w x y z", "one two", ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    found = decontaminate.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), 0.8)
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found.collect()) == [(2, 2, 3)]
    assert decontaminate.find_leaks(docs.limit(0), docs.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert decontaminate.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text").limit(0)).count() == 0


def test_leaks_of_every_length_are_found(spark):
    """A fifth of the words, at random places, was exchanged: as many as still count as a leak."""
    texts, items = [], []
    for n in (6, 7, 9, 10, 12, 15, 19, 20, 25, 40, 60):
        for _ in range(40):
            item = words(n).split()
            exchanged = RNG.sample(range(n), n // 5)
            items.append((n * 1000 + len(items), " ".join(item)))
            texts.append((items[-1][0], " ".join([words(15), *("new" if i in exchanged else w for i, w in enumerate(item)), words(15)]), "x"))
    leaks = decontaminate.find_leaks(spark.createDataFrame(texts, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in leaks)
    found = {n: sum(r.item_id // 1000 == n for r in leaks) / 40 for n in {i // 1000 for i, _ in items}}
    assert min(found.values()) >= 0.9, found


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_names_of_added_tokens_are_encoded_as_tokens(name):
    from tokenizers import Tokenizer

    texts = ["one<|endoftext|>two", "a, <|endoftext|> b.", "<|endoftext|>", "<|endof", "text|> c", "<|ENDOFTEXT|> d", "x  <|endoftext|>  y|z"]
    ids, at = word_encoding.word_encoder(tokenizer(name)).encode(pa.array(texts, pa.large_string()))
    plain = Tokenizer.from_file(tokenizer(name))
    assert [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("end_id", [0, 2])
def test_token_files_round_trip(spark, docs, tmp_path, end_id):
    from tokenizers import Tokenizer

    name = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "t"), name, end_id, file_text_bytes=50_000)
    kind = token_files.id_type(name)
    got = token_files.read_token_files(spark, str(tmp_path / "t"), kind).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda d: (d is not None, d))
    texts, at = {r.doc_id: r.text or "" for r in docs.collect()}, 0
    for row in got:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*Tokenizer.from_file(name).encode(texts[row.doc_id], add_special_tokens=False).ids, end_id]
        assert (row.start, row.n_tokens) == (at, len(ids))
        at += len(ids)
    file = next(p for p in sorted((tmp_path / "t").glob("part-*")) if p.stat().st_size)
    ids, names, offsets = token_files.open_tokens(np.memmap(file, np.uint8), kind)
    assert offsets[-1] == len(ids) and ids[offsets[1] - 1] == end_id and len(names) == len(offsets) - 1


def test_packing_uses_every_piece_once(docs):
    pieces = packing.token_pieces(docs, tokenizer("word_bpe_49k.json"), 0, 256).drop("ids").withColumn("offset", F.lit("x"))
    packed = packing.pack(pieces, 256).collect()
    assert len(packed) == pieces.count()
    held: dict[int, list] = {}
    for row in packed:
        held.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for rows in held.values():
        ends = np.cumsum([length for _, length in sorted(rows)])
        assert ends[-1] <= 256 and [o for o, _ in sorted(rows)] == [0, *ends[:-1]]
    assert len(held) <= -(-sum(r.length for r in packed) // 256) + 1


def test_plan_keeps_counts():
    counts = {int(k): int(n) for k, n in zip(np.random.default_rng(2).integers(1, 101, 60), range(1, 61))}
    used: dict[int, int] = {}
    for lengths, times in packing.plan(counts, 100):
        assert sum(lengths) <= 100 and times > 0
        for length in lengths:
            used[length] = used.get(length, 0) + times
    assert used == counts


def test_automaton_equals_edit_distance():
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    terms, rng = ["abcab", "bcbca", "abc"], random.Random(1)
    automaton = toxicity.TermAutomaton(terms, ["ccc"])
    for _ in range(2000):
        word = "".join(rng.choice("abcz") for _ in range(rng.randint(1, 7)))
        kind = automaton.match(np.frombuffer(word.encode(), np.uint8), np.array([0]), np.array([len(word)]))[0]
        near = min(distance(word, t) for t in terms if len(t) >= 5)
        want = toxicity.TERM if word in terms else toxicity.STEM if word.startswith("ccc") else toxicity.SLIP if near <= 1 else toxicity.OTHER
        assert kind == want or {kind, want} == {toxicity.STEM, toxicity.SLIP}, word


def test_toxicity_of_held_out_texts(spark):
    def text(bad: bool) -> str:
        own = words(60).split()
        for _ in range(3 * bad):
            own.insert(RNG.randrange(len(own)), RNG.choice(["rotzig", "quatschig"]))
        return " ".join(own)

    rows = [(i, text(i % 5 == 0)) for i in range(400)]
    df = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "so quatshig, rotzig and rotzzig it is")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxicity for r in toxicity.score(df, toxicity.learn(df, labels)).collect()}
    assert all((got[i] >= 0.5) == (i % 5 == 0) for i in range(300, 400))
    assert got[900] == got[901] < 0.5 < got[902]
    none = toxicity.learn(df, labels.limit(0))
    assert toxicity.score(df, none).count() == df.count()


def test_quoted_terms_and_stems_are_no_abuse():
    model = toxicity.ToxicityModel(["trash"], ["rott"], np.array([9.0, 9, -9, 0, 0, -3]))
    texts = ['"trash" is what they shouted at him', 'they shouted "trash" at him', 'it says "rotten"', "you are trash", "you rotten thing", 'as one "says"', "trash"]
    direct, stems, quoted = (np.round(np.expm1(model.features(pa.array(texts, pa.large_string()))[:, i])).tolist() for i in range(3))
    assert (direct, stems, quoted) == ([0, 0, 0, 1, 0, 0, 1], [0, 0, 0, 0, 1, 0, 0], [1, 1, 1, 0, 0, 0, 0])


def test_url_rules_and_templates(spark):
    rules = [url_filter.Rule("com/", "allow"), url_filter.Rule("bad.com/x", "block")]
    urls = ["http://bad.com/x1", "https://A.BAD.com/x?q", "http://notbad.com/x", "http://bad.com", "com", None, "ftp://bad.org/x#f", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert got[0] == ("bad.com", "/x1", "bad.com/x", "block") and got[1] == ("a.bad.com", "/x", "bad.com/x", "block")
    # Two of the three pages that rules decide are blocked, so pages about which nothing else is known are blocked too.
    assert got[2][2:] == ("com/", "allow") and got[3] == ("bad.com", "", None, "block") and got[6] == ("bad.org", "/x", None, "block")
    assert got[4] == got[5] == got[7] == ("", "", None, "block")


def test_templates_keep_common_segments_of_any_depth(spark):
    paths = [("h", f"/a/b/c/d/e/{i}/x", 1) for i in range(9)] + [("h", "/a/b/q/r/s", 2), ("h", "", 3), ("h", "/a/", 1), ("i", "/" + "z/" * 3000, 2)]
    got = {r.path: (r.parent, r.template) for r in url_filter.templates(spark.createDataFrame(paths, "host string, path string, n long")).collect()}
    assert got["/a/b/c/d/e/3/x"] == ("/a/b/c/d/e/*", "/a/b/c/d/e/*/x") and got["/a/b/q/r/s"] == ("/a/b/*/*", "/a/b/*/*/*")
    assert got[""] == ("", "") and got["/a/"] == ("/a", "/a/*") and got["/" + "z/" * 3000] == ("/*" * 3000, "/*" * 3001)


def test_purity_of_held_out_templates(spark):
    """English pages of one domain and French ones of another are bad.  A third of the templates have no labels."""
    rows = []
    for host in range(40):
        domain = ("one.com", "two.net")[host % 2]
        for at, language in enumerate(("en", "de", "fr", "es")):
            bad = (domain, language) in (("one.com", "en"), ("two.net", "fr"))
            held_out = (host // 2 + at) % 3 == 0
            rows.append((f"h{host}.{domain}", "", f"/{language}/*", 0 if held_out else 6, 0 if held_out else 6 * bad, bad, held_out))
    tree = spark.createDataFrame(rows, "host string, parent string, template string, labelled long, bad long, truth boolean, held_out boolean")
    share = {(r.host, r.template): r.bad_share for r in url_filter.template_purity(tree).collect()}
    right = [(share[r[0], r[2]] >= 0.5) == r[5] for r in rows if r[6]]
    assert np.mean(right) > 0.95 > 0.8 > np.mean([not r[5] for r in rows if r[6]])
    assert {r.bad_share for r in url_filter.template_purity(tree.withColumn("labelled", F.lit(0)).withColumn("bad", F.lit(0))).collect()} == {0.0}
    assert url_filter.template_purity(tree.limit(0)).count() == 0


def test_broken_pages_take_linear_time():
    """Pages of half a megabyte of tags that never end, close nothing or nest without end."""
    started = time.monotonic()
    for part in ("<a ", "<td>x", "<div>x", "<div>x</p>", "<p>x<div>", "<a '>x", '<a "<b \'', "<!-- ", "<!x ", "</", "<svg>"):
        html_text.blocks(part * (500_000 // len(part)))
    assert time.monotonic() - started < 60
    assert [b[0] for b in html_text.blocks("<p>a < b<p title='>'>c<!-- <p>d")] == ["a < b", "c"]
    assert [b[0] for b in html_text.blocks('<p>one</p><a title="x>two</a> 3 > 2 <!-- four')] == ["one", "two 3 > 2"]


LAYOUTS = {
    "unknown names": '<div id="q7"><div class="zz"><h2>{0}</h2><p>{1}</p><p>{2}</p></div></div>',
    "table": "<table><tr><td><p>{1}</p><p>{2}</p></td></tr></table>",
    "article": "<article><h1>{0}</h1><p>{1}</p><h2>{0}</h2><p>{2}</p></article>",
}


def test_paragraphs_of_unknown_layouts_stay(spark):
    """The expected texts are written down here, not taken from the page."""
    usual = "<html><body><nav><ul><li><a href=/>{0}</a><li><a href=/b>{3}</a></ul></nav><article><h1>{0}</h1><p>{1}</p><p>{2}</p></article><footer>{3}</footer></body></html>"
    learn = spark.createDataFrame([(i, "u", usual.format(words(2), words(30), words(20), words(3))) for i in range(60)], "page_id long, url string, html string")
    rows, want = [], {}
    for i, layout in enumerate(LAYOUTS.values()):
        for j in range(10):
            texts = words(3), words(30), words(25)
            rows.append((i * 10 + j, "u", f"<html><body><nav><a href=/>Home</a></nav>{layout.format(*texts)}<footer>{words(3)}</footer></body></html>"))
            want[i * 10 + j] = set(texts[1:])
    model = html_text.train(learn)
    got = {r.page_id: r.text.split("\n") for r in html_text.main_text(spark.createDataFrame(rows, learn.schema), model).collect()}
    assert all(want[i] <= set(got[i]) and "Home" not in got[i] for i in want)


def test_main_text(spark):
    page = "<html><body><nav><a href=/>Home</a></nav><article><h1>On {0}</h1><p>{1} &amp;\n more<p>{2}</article><footer>{0}</footer></body></html>"
    rows = [(i, "u", page.format(words(2), words(20), words(9))) for i in range(40)] + [(90, None, None), (91, "u", ""), (92, "u", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.main_text(pages, html_text.train(pages)).collect()}
    for i, _, source in rows[:40]:
        heading, first, second = re.search(r"<h1>(.*)</h1><p>(.*) &amp;\n more<p>(.*)</article>", source, re.S).groups()
        assert got[i] == f"{heading}\n{first} & more\n{second}"
    assert got[90] == got[91] == ""


def test_token_counts_need_only_the_ends_of_files(spark, tmp_path, monkeypatch):
    """The ids themselves go to Python once, when the documents are read."""
    name, folder, passed = tokenizer("byte_bpe_50k.json"), str(tmp_path / "tokens"), []
    docs = spark.createDataFrame([(i, "some words " * (i % 7)) for i in range(300)], "doc_id long, text string")
    token_files.write_token_files(docs, folder, name, end_id=2, file_text_bytes=2000)
    frame = type(docs)
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, *args: passed.append(self.columns) or run(self, *args))
    found = token_files.read_token_files(spark, folder, token_files.id_type(name)).orderBy("doc_id").collect()
    assert ["content" in columns for columns in passed] == [False, True]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(300)]
