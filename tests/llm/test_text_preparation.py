"""Each operator against a plain computation over small made-up rows, odd ones included."""

import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from topiclens.llm import (bpe, counts, neighbours, packing, pages, quality, shingles, suffixes, tokenfile, toxicity)
from topiclens.session import new_scratch_dir

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
COLUMNS = "doc_id long, text string, source string, n_words string, score string"


def made_up_text(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeot") for _ in range(r.randint(1, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long = made_up_text(1, 300)
    passage = made_up_text(2, 60)
    texts = [long, long, long.replace(" ", "  ", 3), long + " more words", long[:900] + "X" + long[900:], None, "",
             " \n\t", "one two", "ONE two", "a b c " * 40, passage + made_up_text(3, 80), made_up_text(4, 70) + passage,
             "line\nline\n\nline # $", "é中文\xa0 <|endoftext|> ½\r\n 😀", made_up_text(5, 6000)]
    return [(i, t, None if i == 3 else f"s{i % 2}", "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def words(text):
    return re.findall("[^ \t-\r]+", text or "")


def test_quality_counts_and_verdicts(docs, rows):
    for r in quality.judge(docs).collect():
        text = rows[r.doc_id][1] or ""
        w = words(text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_a_host_of_failures_takes_its_other_documents_along(spark):
    good = made_up_text(9, 80)
    df = spark.createDataFrame([(i, good if i % 40 == 0 or i >= 100 else "short", "bad" if i < 100 else f"h{i % 5}")
                                for i in range(300)], "doc_id long, text string, source string")
    assert {r.doc_id for r in quality.keep_good(df).collect()} == set(range(100, 300))


def test_suffix_array_is_in_order():
    for seed in range(500):
        r = random.Random(seed)
        text = bytes(r.choice(b"abcd"[:r.randint(1, 4)]) for _ in range(r.randint(0, 50)))
        assert suffixes.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for name, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[name] = (len(data), len(data) - len(kept), sum(map(bool, bytes(gone).split(b"\0"))),
                      hashlib.sha256(kept).hexdigest())
    assert {r.doc_id: tuple(r[1:]) for r in suffixes.remove_repeats(docs).collect()} == want


def test_documents_loaded_twice_keep_what_came_first(spark):
    passage = made_up_text(2, 60)
    texts = [passage + made_up_text(3, 80), made_up_text(4, 70) + passage, made_up_text(5, 90)]
    once = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    want = {tuple(r) for r in suffixes.remove_repeats(once).collect()}
    got = [tuple(r) for r in suffixes.remove_repeats(once.union(once)).collect()]
    assert set(got) == want and len(got) == 6
    assert Counter(r.text for r in suffixes.without_repeats(once.union(once)).collect()) == Counter(
        2 * [r.text for r in suffixes.without_repeats(once).collect()])


def test_of_equal_texts_without_id_one_stays(spark):
    long, other = made_up_text(6, 90), made_up_text(7, 90)
    df = spark.createDataFrame([(None, long), (None, long), (None, long), (None, "short"), (None, "short"),
                                (None, None), (1, long), (2, other)], "doc_id long, text string")
    left = Counter((r.doc_id, r.text) for r in suffixes.without_repeats(df).collect())
    assert left == {(None, long): 1, (None, ""): 2, (None, "short"): 2, (None, None): 1, (1, ""): 1, (2, other): 1}
    removed = Counter((r.doc_id, r.n_removed) for r in suffixes.remove_repeats(df).collect())
    assert removed == {(None, 0): 4, (None, len(long)): 2, (1, len(long)): 1, (2, 0): 1}


@pytest.mark.parametrize("capacity", [256, 32_768])
def test_packing_keeps_every_piece_and_leaves_no_gap(docs, rows, capacity):
    tokenizer = Tokenizer.from_file(WORDS)
    want = set()
    for name, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want |= {(name, p, s, len(ids[s:s + capacity]), zlib.crc32(ids[s:s + capacity].tobytes()))
                 for p, s in enumerate(range(0, len(ids), capacity))}
    got = packing.pack_documents(docs, WORDS, capacity=capacity).collect()
    assert {tuple(r[:5]) for r in got} == want and len(got) == len(want)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for slots in sequences.values():
        slots.sort()
        assert [s[0] for s in slots] == [sum(n for _, n in slots[:i]) for i in range(len(slots))]
        assert sum(n for _, n in slots) <= capacity


def test_token_file_round_trip(spark, docs, rows):
    tokenizer, path, start = Tokenizer.from_file(BYTES), new_scratch_dir(spark, "ids"), 0
    tokenfile.write_token_file(docs, BYTES, path)
    got = {r.doc_id: tuple(r[1:]) for r in tokenfile.read_token_file(spark, path).collect()}
    for name, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[name] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    some = np.random.default_rng(0).integers(0, 1 << 20, 3000).astype("u4")
    codes = tokenfile.Codes(tokenfile.pack(some))
    assert [codes[i] for i in range(0, 3000, 11)] == some[::11].tolist()


def test_encoding_decoding_and_counting_equal_the_library(spark, docs, rows):
    tokenizer = Tokenizer.from_file(BYTES)
    for r in bpe.encode_and_decode(docs, BYTES).collect():
        ids = tokenizer.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(
            tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    tokenizer, cache = Tokenizer.from_file(WORDS), new_scratch_dir(spark, "counts")
    want = {(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
            for i, t, *_ in rows}
    for _ in range(2):  # the second time from the cache alone
        assert {tuple(r[:3]) for r in counts.count_tokens(docs, WORDS, cache).collect()} == want


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_cuts_and_a_full_cache_change_no_ids(monkeypatch, path):
    monkeypatch.setattr(bpe, "CACHED_FRAGMENTS", 500)
    encoder, tokenizer, r = bpe.FragmentEncoder(path), Tokenizer.from_file(path), random.Random(4)
    signs = [*" \t\n\r  ,.'’!?-_sStTvel019aéÉß½²…\xa0\u0338\x1c\x85<>/|µж中ſİ\u0307Σς😀", "<|endoftext|>", "'s", "'LL", "\r\n"]
    for _ in range(5000):  # made-up texts of signs that tokenizers treat differently
        text = "".join(r.choices(signs, k=r.randrange(30)))
        assert list(memoryview(encoder.encode(text)).cast("I")) == tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.known.older


def test_a_word_with_an_accent_ends_its_fragment():
    encoder = bpe.FragmentEncoder(BYTES)
    assert encoder.split("caf\u00e9 noir \u00e9t\u00e9 chaud") == ["caf\u00e9", " noir", " \u00e9t\u00e9", " chaud"]


def test_a_task_leaves_no_fragments_in_memory():
    encoder = bpe.FragmentEncoder(WORDS)
    encoder.encode("some words, and a few more")
    encoder.rest()
    assert not encoder.known and not encoder.known.older


def test_near_copies_equal_all_pairs(docs, rows):
    sets = {}
    for name, text, *_ in rows:
        w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[name] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_copies(docs).collect()} == {
        i: (len(sets[i]), component[i]) for i in sets}


def test_near_copies_of_long_texts_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    passage = " ".join(f"shared{i}" for i in range(30))
    rows = []
    for size in (1100, 2100, 5000):
        words = [f"w{i}" for i in draw.integers(0, 10**6, size)]
        for changed in (0, 0.01, 0.02, 0.022, 0.024, 0.03, 0.5):  # five words around each change differ
            other = [f"x{i}" if draw.random() < changed else w for i, w in enumerate(words)]
            rows.append((len(rows), " ".join(other[:int(size * draw.uniform(0.95, 1))]) + " " + passage))
    sets = {i: {tuple(w[j:j + 5]) for j in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    parent = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((parent[a], parent[b]))
            parent = {i: low if p == high else p for i, p in parent.items()}
    got = shingles.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == parent
    assert 3 < len(set(parent.values())) < len(parent)


def test_long_texts_that_quote_the_same_passage_hardly_meet(spark):
    passage = made_up_text(0, 1000)
    rows = [(i, f"{passage} {made_up_text(i, 1000)}") for i in range(1, 21)]
    rows.append((21, rows[0][1] + " " + made_up_text(21, 100)))
    keys = {r.doc_id: set(r.prefix) for r in shingles.prefixes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(keys[1] & keys[21]) > 50
    assert sum(len(keys[a] & keys[b]) for a, b in itertools.combinations(range(1, 21), 2)) < 190 * 10


def test_near_copies_are_found_in_a_table_joined_to_itself(spark):
    r, texts = random.Random(8), []
    for i in range(30):
        text = made_up_text(100 + i, 60).split()
        texts += [" ".join(text), " ".join([*text[:-1], f"end{r.random()}"])]
    once = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(row.doc_id, row.component_id) for row in shingles.near_copies(once.union(once)).collect()}
    assert got == {(i, i - i % 2) for i in range(60)}


def test_near_vectors_equal_all_pairs(spark):
    random_ = np.random.default_rng(3)
    base = random_.normal(size=(40, 8))
    vectors = np.concatenate([base, base[:20] + random_.normal(size=(20, 8)) * 0.05, base[:5]])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] + [1.0] * 7, 1), (903, rows[1][1], None)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & (np.arange(65)[:, None] % 2 == np.arange(65) % 2) & ~np.eye(65, dtype=bool)
    got = neighbours.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int"))
    got = {r.vec_id: r for r in got.collect()}
    assert [got[i].n_links for i in range(65)] == close.sum(axis=1).tolist()
    assert all(got[i].component_id == i and got[i].kept and not got[i].n_links for i in range(900, 904))


def test_rare_links_in_labels_of_several_shards_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 700)
    random_ = np.random.default_rng(5)
    vectors = random_.normal(size=(2000, 48))
    vectors[1960:] = vectors[:40] + random_.normal(size=(40, 48)) * 0.05
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.98) & ~np.eye(2000, dtype=bool)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in neighbours.near_vectors(df).collect()}
    assert [got[i] for i in range(2000)] == close.sum(axis=1).tolist() and close.sum() >= 80


def test_rare_links_are_found_where_the_graph_leads_nowhere():
    random_ = np.random.default_rng(7)
    vectors, others = random_.normal(size=(2, 3000, 32))
    others[:5] = vectors[:5]
    vectors, others = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (vectors, others))
    graph = neighbours.SmallWorld(vectors)
    graph.layers = [(nodes, np.full_like(links, -1)) for nodes, links in graph.layers]
    q, node = graph.within(others, 0.98)
    assert sorted(zip(q.tolist(), node.tolist())) == [(i, i) for i in range(5)]


def test_common_links_are_found_by_graph():
    random_ = np.random.default_rng(6)
    base = random_.normal(size=(1500, 16))
    vectors = np.concatenate([base, base + random_.normal(size=base.shape) * 0.05])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    q, node = neighbours.SmallWorld(vectors).within(vectors, 0.98, own=True)
    want = (vectors @ vectors.T >= 0.98) & ~np.eye(3000, dtype=bool)
    assert want[q, node].all() and len(set(zip(q.tolist(), node.tolist()))) == len(q) >= 0.98 * want.sum()


def test_toxicity_finds_misspelt_insults_in_texts_it_has_not_seen():
    insults = ["moronic", "worthless", "disgusting"]  # made-up examples of toxic texts
    texts = [made_up_text(i, 60) + (f" {insults[i % 3]} " * 2 if i % 4 == 0 else "") for i in range(400)]
    weights = toxicity.train(texts, [int(i % 4 == 0) for i in range(400)])
    clean = [made_up_text(i, 60).encode() for i in range(1000, 1050)]
    score = toxicity.score_texts([c + b" worthles disgustingg" for c in clean] + clean + [b""], weights)
    assert (score[:50] > 0.5).mean() > 0.9 and (score[50:] < 0.5).mean() > 0.9


def test_labels_that_teach_nothing_drop_no_document(spark, docs, rows):
    for labels in [], [(i, 1) for i in range(16)], [(i, i % 2) for i in range(16)]:
        table = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert toxicity.drop_toxic(docs, table).count() == len(rows)


def test_page_text_without_what_surrounds_it(spark):
    paragraph = "<p>Long enough to be read &amp; understood by anyone who comes by.</p>"
    html = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=1>Menu</a>"
            f"</ul></nav><article><h1>Head\n line</h1>{paragraph * 3}<div class=ad>Buy</div><p>En<b>d</b></p></article>"
            "<footer>Foot</footer></body></html>")
    rows = [(i, "u", html) for i in range(20)] + [(20, None, None), (21, "u", "")]
    got = {r.page_id: r for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    sentence = "Long enough to be read & understood by anyone who comes by. "
    assert got[0].text == "Head line " + sentence * 3 + "End" and got[0].n_chars == len(got[0].text)
    assert got[20].text == got[21].text == ""


@pytest.mark.parametrize("box, beside", [("<div class=content>", ""), ("<div>", "Beside ")])
def test_page_text_without_article_tags(spark, box, beside):
    paragraph = "<p>Long enough to be read by anyone who comes by.</p>"
    html = (f"<html><body><nav><ul><li><a href=1>Menu</a></ul></nav><div>Beside</div>{box}{paragraph * 3}</div>"
            "<div class=footer><p>Foot</p></div></body></html>")
    df = spark.createDataFrame([(i, "u", html) for i in range(20)], "page_id long, url string, html string")
    want = beside + " ".join(["Long enough to be read by anyone who comes by."] * 3)
    assert {r.text for r in pages.extract_text(df).collect()} == {want}


SENTENCE = "Long enough to be read by anyone who comes by."
MENU = "<nav><ul><li><a href=1>Menu</a></li><li><a href=2>More</a></li></ul></nav>"
FOOT = "<div class=ad>Buy this now</div><footer>Foot <a href=3>note</a></footer>"
# Made-up article bodies in the forms that templates use, each with the text that it holds.
ARTICLES = [
    (f"<h1>Plain</h1><p>{SENTENCE}</p><p>{SENTENCE}</p>", f"Plain {SENTENCE} {SENTENCE}"),
    (f"<p>{SENTENCE}</p><ul><li>First<li>Second <b>item</b></ul><ol><li>{SENTENCE}</li></ol>",
     f"{SENTENCE} First Second item {SENTENCE}"),
    (f"<table><tr><th>Year<th>Ships<tr><td>1999<td>12</table><p>{SENTENCE}</p>", f"Year Ships 1999 12 {SENTENCE}"),
    (f"<p>{SENTENCE}</p><p><a href=4>A paragraph that is a link</a></p><ul><li><a href=5>Linked</a></li></ul>",
     f"{SENTENCE} A paragraph that is a link Linked"),
    (f"<section><h2>Part</h2><div><p class=side-effects>{SENTENCE}</p></div></section><dl><dt>Term<dd>Meaning</dl>",
     f"Part {SENTENCE} Term Meaning"),
    (f"<figure><img src=x><figcaption>A ship</figcaption></figure><blockquote>{SENTENCE}</blockquote><pre>x = 1</pre>",
     f"A ship {SENTENCE} x = 1"),
    (f"<div><p>{SENTENCE}</p><aside><p>{SENTENCE}</p></aside></div><div class=share><a href=6>Share</a></div><p>End</p>"
     f"<section id=comments><p>{SENTENCE}</p><ul><li>{SENTENCE}</li></ul></section>", f"{SENTENCE} End"),
]


@pytest.mark.parametrize("opening, closing", [("<article>", "</article>"), ("<div class=post-content>", "</div>")])
def test_articles_keep_lists_tables_and_links(spark, opening, closing):
    """Most pages are plain, as in a table of one template; the other forms must survive all the same."""
    forms = [0] * 60 + [*range(len(ARTICLES))]
    rows = [(i, "u", f"<html><body>{MENU}{opening}{ARTICLES[form][0]}{closing}{FOOT}</body></html>")
            for i, form in enumerate(forms)]
    got = {r.page_id: r.text for r in pages.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: got[i] for i in got} == {i: ARTICLES[form][1] for i, form in enumerate(forms)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert quality.judge(none).count() == shingles.near_copies(none).count() == 0
    assert suffixes.remove_repeats(none).count() == packing.pack_documents(none, WORDS).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.classify(none, labels).count() == 0


def test_scoring_for_toxicity_needs_little_memory_at_once():
    tracemalloc.start()
    toxicity.score_texts([b"some words " * (toxicity.SLICE_BYTES // 11)], np.zeros(toxicity.BUCKETS + 1))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
