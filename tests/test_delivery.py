"""Corpus files named by year, month and country, imported into typed tables."""

import pytest
from topiclens.plans import jobs
from topiclens.sources import articles, tokens
from topiclens.sources.quarantine import malformed_rows


def _tokens(*rows):
    return "".join("\t".join(map(str, row)) + "\n" for row in rows)


@pytest.fixture
def files(tmp_path):
    """Made-up files: good lines, short ones, a blank one, an id that isn't a number, an extra field."""
    for kind in ("wlp", "text"):
        (tmp_path / "data" / "text" / kind).mkdir(parents=True)  # a folder above the corpus has a kind's name too
    root = tmp_path / "data" / "text"
    (root / "wlp" / "10-01-us.txt").write_text(_tokens(
        (1, 1, "Ships", "ship", "nn2"), (1, 2, "<p>", "", "null"), (1, 3, "short"), (2, 9, "a", "b", "c", "d")) + "\n")
    (root / "wlp" / "10-02-us.txt").write_text(_tokens((3, 4, "x", "y", "z"), ("x1", 5, "kept", "as", "is")))
    (root / "wlp" / "10-01-gb.txt").write_text(_tokens((4, 6, "q", "r", "s")))
    (root / "text" / "10-01-us.txt").write_text("@@1 Ships <p>\n@@2\nstray\n\n@@1 Ships <p>\n")
    (root / "text" / "10-01-gb.txt").write_text("@@4 q\n")
    return root


def test_readers_find_flat_files_by_country(spark, files):
    read = tokens.read_token_files(spark, f"{files}/wlp/*")
    assert {r.text_id for r in tokens.valid_tokens(tokens.scan_corpus_shards(read, country="us")).collect()} == {1, 2, 3}
    lines = articles.read_article_files(spark, f"{files}/text/*")
    assert {r.text_id for r in jobs.country_articles(lines, "GB").collect()} == {4}
