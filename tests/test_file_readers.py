"""Raw text inputs read back equal to the tables they were written from."""

import os
import tempfile
from pathlib import Path

from tests.compare import rows_of
from topiclens.plans import queries
from topiclens.sources import stoplist, tokens
from topiclens.sources.tables import read_table


def write_text_shards(rows, folder):
    """Write (shard, text) rows as one text file per shard, in the given order."""
    by_shard = {}
    for shard, text in rows:
        by_shard.setdefault(shard, []).append(text)
    for shard, texts in by_shard.items():
        path = Path(folder) / shard
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(texts) + "\n")


def test_token_files_round_trip(spark, data_root):
    table = read_table(spark, str(data_root / "odd"), "wlp_tokens").collect()
    folder = tempfile.mkdtemp(prefix="tokens-", dir=os.environ.get("TMPDIR", "/tmp"))
    fields = ("text_id", "seq", "word", "lemma", "pos")
    write_text_shards([(r.shard, "\t".join(str(r[f]) for f in fields if r[f] is not None)) for r in table], folder)
    got = tokens.read_token_files(spark, f"{folder}/wlp/*/*.txt")
    valid = tokens.valid_tokens(got, keep_shard=True)
    expected = [(r.text_id, r.seq, r.word, r.lemma, r.pos, r.shard) for r in table
                if r.word is not None and r.lemma is not None and r.pos is not None]
    assert rows_of([tuple(r) for r in valid.collect()]) == rows_of(expected)


def test_token_line_edge_cases(spark):
    folder = tempfile.mkdtemp(prefix="edge-", dir=os.environ.get("TMPDIR", "/tmp"))
    path = Path(folder) / "wlp" / "12-03-us" / "part-00000.txt"
    path.parent.mkdir(parents=True)
    # Made-up token lines: markup, a bare quote tag, a 64-bit position with an extra field, a short line.
    path.write_text("7\t1\t<p>\t\tnull\n7\t2\t\"\t\"\t\"\n7\t5000000000\truled\trule\tvvd\tx\n7\t10\tshort\n")
    got = tokens.read_token_files(spark, str(path))
    valid = [tuple(r) for r in tokens.valid_tokens(got).orderBy("seq").collect()]
    assert valid == [(7, 1, "<p>", "", "null"), (7, 2, '"', '"', '"'), (7, 5000000000, "ruled", "rule", "vvd")]
    assert tokens.malformed_tokens(got).count() == 1
    assert got.select("shard").distinct().first().shard == "wlp/12-03-us/part-00000.txt"


def test_stop_list_folder_keeps_blank_and_repeats(spark):
    folder = tempfile.mkdtemp(prefix="stop-", dir=os.environ.get("TMPDIR", "/tmp"))
    (Path(folder) / "part-00000").write_text("the\nbe\n")
    (Path(folder) / "part-00001").write_text("be\n\n")
    entries = sorted(r.lemma for r in stoplist.read_stop_list_files(spark, folder).collect())
    assert entries == ["", "be", "be", "the"]


def test_scan_by_shard_name(spark, data_root):
    root = str(data_root / "sf0.001")
    shards = {r.shard for r in queries.scan_corpus_shards(spark, root).select("shard").distinct().collect()}
    assert shards and all(s.split("/")[1].endswith("-us") for s in shards)
    one_month = tokens.scan_corpus_shards(read_table(spark, root, "wlp_tokens"), year="10", month="01", country=None)
    assert all(r.shard.split("/")[1].startswith("10-01-") for r in one_month.select("shard").distinct().collect())
