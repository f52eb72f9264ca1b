"""Fill-in-the-middle examples, mined phrases and the compression classifier on small made-up rows."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from topiclens.llm import compression, infill, phrases

COLUMNS = "doc_id long, text string, lang string, n string, output string, score string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def table(spark, rows):
    """Rows of (doc_id, text, lang), with columns that clash with those of the results."""
    return spark.createDataFrame([(*row, "clash", None, "clash") for row in rows], COLUMNS).repartition(3)


# ---------------------------------------------------------------- fill in the middle
ODD_TEXTS = [None, "", "a", "é", "😀½ word  words\n\x00 end", "holds <S> itself", "<", "P>x<", "x" * 5000 + "é" * 300,
             "One two, THREE.", "ß" * 50 + "abc" * 10]


def expected_example(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    i, j = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    before, inside, after = ("".join(t) for t in (tokens[:i], tokens[i:j], tokens[j:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h4 % 100 < 20:
        return len(tokens), "spm", len(before), len(inside), f"<S>{after}<P>{before}<M>{inside}"
    return len(tokens), "psm", len(before), len(inside), f"<P>{before}<S>{after}<M>{inside}"


def test_examples_equal_a_plain_cut_and_can_be_undone(spark):
    rows = [(i * 100 + k, text, "en") for i, text in enumerate(ODD_TEXTS) for k in range(30)]
    rows += [(None, "no id", None), (5, "an id twice", "en"), (5, "an id twice", "en")]
    got = infill.fill_in_middle(table(spark, rows)).withColumn("back", infill.restored()).collect()
    assert Counter(tuple(r) for r in got) == Counter(
        (doc_id, *expected_example(doc_id, text), text or "") for doc_id, text, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_other_markers_and_shares(spark):
    layout = infill.Layout(changed=100, suffix_first=100, seed=9, prefix="[pre|", suffix="(suf.", middle="{mid*")
    rows = [(i, f"text é number {i} (suf or <P>", "en") for i in range(20)]
    got = infill.fill_in_middle(table(spark, rows), layout).withColumn("back", infill.restored(layout=layout)).collect()
    assert all(r.form == "spm" and r.output.startswith("(suf.") and r.back == rows[r.doc_id][1] for r in got)


def test_character_and_byte_positions():
    text = "aé€😀b" * 3
    index = infill.ExceptionIndex(np.frombuffer(text.encode(), np.uint8))
    cuts = np.arange(len(text) + 1)
    at = np.array([len(text[:c].encode()) for c in cuts])
    assert index.to_bytes(cuts).tolist() == at.tolist()
    assert index.to_characters(at).tolist() == cuts.tolist()


def test_no_rows_give_no_examples(spark):
    assert infill.digests(infill.fill_in_middle(table(spark, []))).count() == 0


# ---------------------------------------------------------------- phrases
def expected_phrases(rows, least, top):
    counts, totals, result = {}, Counter(), []
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = Counter()
        for p, a in often.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i:i + n]] = max(inner[p[i:i + n]], a)
        scored = []
        for p, a in often.items():
            if inner[p] < a:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(result)


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_phrases_equal_a_direct_count(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(phrases, "PAIRS_PER_PART", 500)
    r = random.Random(4)
    vocabulary = ["a", "B", "é", "New", "york", "ÀB", "x-y", "\x1c", "the", "of"]
    texts = ["".join(r.choice(vocabulary) + r.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(r.randint(0, 60)))
             for _ in range(120)]
    texts += ["New York city hall " * 20, "a " * 100, None, "", " \t", "...", "one"] + ["copied five word phrase here"] * 9
    rows = [(i % 50, text, r.choice(["en", "fr", None])) for i, text in enumerate(texts)]
    got = phrases.collocations(table(spark, rows), least=5, top=40).collect()
    want = expected_phrases(rows, 5, 40)
    assert len(want) > 60
    assert sorted(map(tuple, got)) == want


def test_no_frequent_phrase_gives_no_rows(spark):
    assert phrases.collocations(table(spark, [])).count() == 0
    assert phrases.collocations(table(spark, [(1, "only once here", "en"), (2, None, None)])).count() == 0


# ---------------------------------------------------------------- quality by compression
def made_up_document(r: random.Random, good: bool) -> str:
    words = ["".join(r.choice(["ta", "lo", "mi", "re", "su"]) for _ in range(r.randint(1, 4))) for _ in range(r.randint(20, 200))]
    return " ".join(words) if good else " ".join(w + r.choice(["###", "$$"]) for w in words)


def test_classifier_tells_held_out_documents_apart(spark):
    r = random.Random(3)
    rows = [(i, made_up_document(r, i % 4 > 0), "en") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    extra = [(400, None, None), (401, "", None), (None, "no id", None), (1, rows[1][1], "en")]
    got = compression.classify(table(spark, rows + extra), labels).collect()
    assert len(got) == 404 and all(0 <= x.score <= 1 and x.predicted == int(x.score >= 0.5) for x in got)
    held = [x for x in got if x.held_out and x.doc_id < 400]
    assert len(held) > 80
    assert np.mean([x.predicted == int(x.doc_id % 4 > 0) for x in held]) > 0.97


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(1, 0), (1, 1)], [(1, None), (None, 1)], [(3, 0), (4, 1)]])
def test_documents_stay_good_where_labels_teach_nothing(spark, labels):
    rows = [(1, "some text", "en"), (2, "", None), (3, None, None), (4, "other text", None)]
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    assert [x.predicted for x in compression.classify(table(spark, rows), known).collect()] == [1] * 4
    assert compression.classify(table(spark, []), known).count() == 0


def test_a_shard_of_text_needs_little_memory():
    numbers = np.random.default_rng(0).integers(0, 50_000, phrases.SHARD_BYTES // 6)
    text = pa.array([" ".join(map(str, numbers))])
    tracemalloc.start()
    codes, _ = phrases.numbered_words(text)
    list(phrases.WordIndex(codes, phrases.LONGEST).phrases(phrases.LONGEST))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
