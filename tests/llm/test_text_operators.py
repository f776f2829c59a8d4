"""The text operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
import xxhash

from linetally.llm import fixity, huffman
from linetally.llm.decontamination import benchmark_matches, without_benchmark
from linetally.llm.main_text import main_text, page_texts
from linetally.llm.mixing import mixed_documents, mixture
from linetally.llm.quality import kept_documents, quality_verdicts
from linetally.llm.repeats import Symbols, without_repeats
from linetally.llm.secret_scan import RULES, secrets, trigram_query
from linetally.llm.simhash import near_duplicate_groups, one_per_group, tile_links
from linetally.llm.texts import combined
from linetally.llm.token_attribution import owners, section_tokens
from linetally.llm.token_files import read_token_files, token_report, tokenizer_text, write_token_files
from linetally.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, fingerprint int, row_hash string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("abcdefgh") * rng.randrange(1, 4) + str(rng.randrange(400))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, odd rows and clashing columns."""
    rng = random.Random(5)
    base, passage = prose(rng, 300), prose(rng, 60)
    texts = [base, base, base + " more", base.upper(), None, "", " \n\t", "one", "a  b \n c ", " lead",
             "Ünï çødé 日本  x\n\nend\n", "x " * 120, prose(rng, 9000)]
    texts += [f"{prose(rng, 40)} {passage}\n{prose(rng, 40)}" for _ in range(4)]
    texts += [prose(rng, rng.randrange(20, 90)) for _ in range(12)]
    out = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1, "x") for i, t in enumerate(texts)]
    return [*out, out[0], (None, base, None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_text(rows, result):
    """Sort both sides alike; null ids first."""
    return sorted(map(str, rows)) == sorted(map(str, result))


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, rows, empty):
    prints = [simhash(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
           for g in set(group)}
    want = [(r[0], f"{p:016x}", ids[g]) for r, p, g in zip(rows, prints, group)]
    assert by_text(want, [tuple(r) for r in near_duplicate_groups(docs).collect()])
    kept = one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicate_groups(empty).count() == one_per_group(empty).count() == 0


def test_tile_links_keep_groups_whole():
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.unique(np.concatenate(
        [seeds ^ (np.uint64(1) << rng.integers(0, 64, 12).astype(np.uint64)) for _ in range(20)]))

    def groups(links):
        label = {int(p): int(p) for p in prints}
        for _ in prints:
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        return label

    every = [(int(a), int(b)) for a in prints for b in prints if int(a ^ b).bit_count() <= 4]
    a, b = tile_links(prints, prints, 4)
    assert groups(every) == groups(list(zip(a.tolist(), b.tolist()))) and len(a) < 2 * len(prints)


def test_repeated_passages(docs, rows, empty):
    texts = [WORD.findall(r[1] or "") for r in rows]
    seen = collections.Counter(tuple(t[i:i + 35]) for t in texts for i in range(len(t) - 34))
    want = []
    for row, t in zip(rows, texts):
        gone = {j for i in range(len(t) - 34) if seen[tuple(t[i:i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(t) if i not in gone)
        want.append((row[0], len(t), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = without_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert by_text(want, [tuple(r) for r in got])
    assert without_repeats(empty).count() == 0


@pytest.mark.parametrize("window", [5, 9, 20, 35])
def test_equal_windows_have_equal_anchors(window):
    rng = random.Random(window)
    for letters in (1, 2, 3, 9, 200) * 8:
        def some(n, letters=letters):
            return [str(rng.randrange(letters)) for _ in range(n)]
        shared = some(window + 4)
        symbols = Symbols([" ".join(some(rng.randrange(9)) + shared + some(rng.randrange(9))).encode()
                           for _ in range(5)], window)
        starts, anchors = symbols.anchors()
        names, place = combined(symbols.words.hashes, window), {}
        for start, anchor in zip(starts, anchors):
            assert place.setdefault(names[start], anchor - start) == anchor - start


def test_mixture(docs, rows, empty):
    got = mixture(docs).collect()
    assert by_text([(r[0], len(WORD.findall(r[1] or ""))) for r in rows],
                   [(r["doc_id"], r["size"]) for r in got])
    total = sum(r["size"] for r in got)
    sources = {(r["source_size"], r["target"]) for r in got}
    assert sum(t for _, t in sources) == pytest.approx(1.5 * total)
    assert all(t <= 2 * s + 1e-6 for s, t in sources) and max(r["copies"] for r in got) <= 2
    assert [tuple(r) for r in mixture(docs.repartition(7)).orderBy("row_hash", "copies").collect()] == \
        [tuple(r) for r in mixture(docs).orderBy("row_hash", "copies").collect()]
    assert mixed_documents(docs).count() == sum(r["copies"] for r in got)
    assert mixture(empty).count() == mixed_documents(empty).count() == 0


def test_quality_counts_and_thresholds(spark, docs, rows, empty):
    labels = spark.createDataFrame([(1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    got = quality_verdicts(docs, labels).collect()

    def counts(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1
                 for j in range(i, i + 3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(again))

    assert by_text([(r[0], *counts(r[1])) for r in rows], [tuple(r)[:6] for r in got])
    assert all(r["kept"] == (not r["base_failed"]) for r in got)  # too few labels for any proof
    assert kept_documents(docs, labels).count() == sum(r["kept"] for r in got)
    assert quality_verdicts(empty, labels).count() == 0
    rng = random.Random(1)
    many = [(i, prose(rng, 60) if i % 5 else prose(rng, 60).replace(" ", "### "), "en")
            for i in range(1500)]
    known = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(1500)], "doc_id long, quality int")
    verdicts = quality_verdicts(spark.createDataFrame(many, "doc_id long, text string, lang string"), known)
    assert all(r["kept"] == (r["doc_id"] % 5 > 0) for r in verdicts.collect())


def test_token_files_round_trip(spark, docs, rows, empty):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_str(tokenizer_text())
    path = scratch_path(spark, "test-tokens")
    write_token_files(docs, path, tokenizer_text())
    got = sorted(read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r["start"])
    want = [(r[0], plain.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows]
    assert by_text(want, [(r["doc_id"], r["ids"]) for r in got])
    place = 0
    for r in got:
        assert r["start"] == place and r["n_tokens"] == len(r["ids"])
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        place += r["n_tokens"]
    ids = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert ids == sorted(ids) and token_report(empty, tokenizer_text()).count() == 0


def test_huffman_codes_are_short_and_bounded():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 0])
    free, tight = huffman.code_lengths(counts), huffman.code_lengths(counts, 4)
    assert free.tolist() == [8, 8, 7, 6, 5, 4, 3, 2, 1, 0]
    assert tight.max() == 4 and sum(2.0 ** -x for x in tight[:9]) <= 1
    ids = np.random.default_rng(0).integers(0, 9, 1000)
    for lengths in (free, tight):
        data, marks = huffman.pack(ids, huffman.canonical_codes(lengths), lengths, 64)
        table = huffman.decoding_table(lengths)
        assert (huffman.unpack(data, 1000, marks, 64, table) == ids).all()


def test_section_tokens(docs, rows, empty):
    got = section_tokens(docs, tokenizer_text()).groupBy("doc_id").sum("n_tokens").count()
    assert got == len({r[0] for r in rows}) and section_tokens(empty, tokenizer_text()).count() == 0
    begins, ends, cuts = np.array([0, 2, 6]), np.array([2, 6, 7]), np.array([0, 3, 6])
    assert owners(begins, ends, cuts, "first").tolist() == [0, 0, 2]
    assert owners(begins, ends, cuts, "most").tolist() == [0, 1, 2]


def test_benchmark_matches(spark, docs, empty):
    rng = random.Random(9)
    item = prose(rng, 50)
    near = item.split()
    near[0] = near[-1] = "other"
    texts = [f"{prose(rng, 70)} {item.upper()} {prose(rng, 9)}", " ".join(near), prose(rng, 200), None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (None, None)], "item_id long, text string")
    for block_items in (1, 100):
        got = benchmark_matches(table, items, block_items=block_items).orderBy("doc_id").collect()
        assert [(r["doc_id"], r["item_id"], r["start_word"]) for r in got] == [(0, 7, 70), (1, 7, 0)]
        assert got[0]["similarity"] == 1 and got[1]["similarity"] == pytest.approx(44 / 48)
        clean = without_benchmark(table, items, block_items=block_items)
        assert {r["doc_id"] for r in clean.collect()} == {2, 3}
    assert without_benchmark(docs, items).count() == docs.count()
    assert benchmark_matches(empty, items).count() == benchmark_matches(docs, items.limit(0)).count() == 0


def test_benchmark_items_cut_short(spark):
    """Whole documents that are an item without some of its words, up to the similarity asked for."""
    rng = random.Random(10)
    item = prose(rng, 59).split()
    texts = [" ".join(t) for t in (item[:-4], item[3:], item[:48], item[:47], item[:3])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, prose(rng, 12))], "item_id long, text string")
    got = benchmark_matches(table, items).orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in got] == [(0, 7, 0, 55), (1, 7, 0, 56), (2, 7, 0, 48)]
    assert [r["similarity"] for r in got] == pytest.approx([51 / 55, 52 / 55, 44 / 55])
    assert {r["doc_id"] for r in without_benchmark(table, items).collect()} == {3, 4}


def test_secrets(spark, empty):
    # Invented credentials.
    text = 'é Password: "hunter22x" AKIA' + "Q" * 16 + " token=abc " + "0f" * 15 + " ghp_" + "a1" * 18
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in secrets(table).collect()}
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"]) == (1, 1, 2)
    assert got[1]["spans"].split(",")[:2] == ["assign:2:22", "access:24:44"]
    assert got[2]["spans"] == got[3]["spans"] == "" and secrets(empty).count() == 0
    assert [r.kind for r in RULES if trigram_query(r.pattern) is None] == ["hex"]
    assert trigram_query("ab(cd|ef)+x?gh") == trigram_query("ab(?:cd|ef)+x?gh")


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body>
      <header>Site</header><nav><ul><li><a href=x>Menu</a></ul></nav><div class="ad">Buy, buy, buy!</div>
      <article><h1>Head&amp;line</h1><p><b>One,
      two<br>three<p>Four</p><form>Name</form><div id="comments"><p>First, me!</p></div></article>
      <footer>&copy; Site</footer>"""
    assert main_text(page) == "Head&line One, two three Four"
    assert main_text("") == main_text("<nav>Menu</nav>") == ""
    table = spark.createDataFrame([(1, "u", page), (1, "u", page), (None, None, None)],
                                  "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in page_texts(table).collect()) == [0, 29, 29]


@pytest.mark.parametrize("start", [
    "<html><head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title>", "<title>T</title>",
    "<head><noscript><img src=x></noscript><title>T</title><body>"])
def test_main_text_without_head_end_tag(start):
    assert main_text(f"{start}<article><h1>Head</h1><p>One, two</article>") == "Head One, two"
    assert main_text(f"{start}One, two") == "One, two"


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">', '<div class="no-sidebar">', "<form id=aspnetForm>",
    '<form><div class="post comments-open">', '<span class="widget">'])
@pytest.mark.parametrize("article", ["article", "main", "div"])
def test_main_text_in_a_wrapper_named_like_a_menu(wrapper, article):
    # Made-up page; its comments outweigh the article.
    page = f"""<body><div class="ad">Buy</div>{wrapper}<{article}><h1>Head</h1><p>One, two, three</{article}>
      <div class="sidebar"><article>Latest</article></div><form>Name</form></div></form></span>
      <div id="comments"><article class="comment">{"Me, too, " * 9}</article></div>"""
    assert main_text(page) == "Head One, two, three"


@pytest.mark.parametrize("name", ["ad", "cookie-consent", "sidebar", "comments"])
def test_main_text_leaves_out_adverts_longer_than_the_article(name):
    page = f'<div class="{name}">{"Buy, buy, " * 9}</div><article><h1>Head</h1><p>One, two, three</article>'
    assert main_text(page) == "Head One, two, three"


def test_main_text_in_a_named_wrapper_beside_a_teaser():
    text = "One, two, three, four, five, six, seven, eight, nine, ten, eleven, twelve"
    page = f'<div class="has-sidebar"><p>{text}</p></div><div><article>Latest</article></div>'
    assert text in main_text(page)


LONG = "A long sentence, with commas, that goes on for a while. " * 5


@pytest.mark.parametrize("body, want", [
    (f"<p>Before, {LONG}</p><div><p>{LONG}<p>{LONG}</div><p>After</p>", f"Before, {LONG * 3}After"),
    (f"<div><section><div><p>1 {LONG}</div></section><section><div><p>2 {LONG}</div></section>"
     f"<section><div><p>3 {LONG}</div></section></div>", f"1 {LONG}2 {LONG}3 {LONG}"),
    (f"<div><h1><a href=x>Head</a></h1><div><div><p>{LONG * 9}</div></div><section><h2>Note</h2>Short"
     "</section></div>", f"Head {LONG * 9}Note Short")])
def test_main_text_without_article(body, want):
    page = f"""<head><title>T</title></head><body><div id="header">Site</div><nav>Menu</nav>
      <div><div><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></div></div>
      <div>{body}</div><div class="ad">Buy, buy</div><footer>Site</footer>"""
    assert main_text(page) == want.strip()


ARTICLE = "<article><h1>Head</h1><p>One, two, three, four. Five.</p>{}</article>"


def test_main_text_keeps_sections_named_like_menus():
    kept = ('<section id="related-work"><h2>Related</h2><p>Others did it.</p></section>'
            '<div class="social-science"><p>People, too.</p></div><div class="share-prices">Up.</div>')
    gone = ('<div class="share-buttons"><a href=x>Send.</a></div><div class="related">See. Also.</div>'
            '<div class="social-links">Follow</div><div class="newsletter-box">Sign up. Now.</div>')
    assert main_text(ARTICLE.format(kept + gone)) == (
        "Head One, two, three, four. Five. Related Others did it. People, too. Up.")


def test_main_text_keeps_what_stands_beside_the_article():
    page = (f'<div><h1>Title</h1><p>Lead.</p>{ARTICLE.format("")}<article><p>Second.</p></article>'
            '<article><h2><a href=x>Teaser</a></h2>More</article><p><a href=x>Next</a></p></div>')
    assert main_text(page) == "Title Lead. Head One, two, three, four. Five. Second."


def test_main_text_of_deep_pages_takes_linear_time():
    def seconds(n: int) -> float:
        start = time.process_time()
        assert main_text("<article>" + "<div>a, <a href=x>b</a>" * n) == " ".join(["a, b"] * n)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 12 * seconds(10_000)


def test_rows_that_differ_in_which_column_is_null(spark):
    pages = spark.createDataFrame([(1, "x", None), (1, None, "x")], "page_id long, url string, html string")
    assert len({r["record"] for r in fixity.warc_records(pages).collect()}) == 2
    docs = spark.createDataFrame(
        [(1, "a b", "s", None, {"k": 1}, 5), (1, "a b", None, "s", {"k": 2}, 6)],
        "doc_id long, text string, source string, lang string, tags map<string,int>, _row_hash int")
    mixed = mixed_documents(docs, most_copies=1.0)
    assert {(r["source"], r["tags"]["k"]) for r in mixed.collect()} <= {("s", 1), (None, 2)}
    assert mixed.count() == 2
    assert one_per_group(docs).first()["_row_hash"] in (5, 6)


def test_fixity_audit(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "x" * (i * 37 % 900)) for i in range(300)]
                                  + [(5, "u5", "x" * 185), (None, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages, file_records=50).collect()
    assert len(records) == 302
    left = spark.createDataFrame(records)
    # Made-up damage: one record lost, one changed.
    right = spark.createDataFrame([(r["file"], r["offset"], "bad" if i == 9 else r["record"])
                                   for i, r in enumerate(records) if i != 4], left.schema)
    got = fixity.fixity_audit(left, right, range_bytes=2000, fanout=3).collect()
    assert {(r["file"], r["offset"], r["state"]) for r in got} == {
        (*records[4][:2], "missing_right"), (*records[9][:2], "changed")}
    assert fixity.fixity_audit(left, left, 2000, 3).count() == 0
    assert fixity.fixity_audit(left.limit(0), left.limit(0)).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_text(os.environ["TOKENIZER_DIR"]) == tokenizer_text()
