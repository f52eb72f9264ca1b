"""Fill-in-the-middle training examples: a text cut in three and put in a new order.

The cuts fall between tokens, which are counted in characters, while the text
is held as UTF-8.  A text is mostly ASCII, where a character's number is its
byte's number, so only the exceptions are recorded: where each multibyte
character lies, and how many bytes it and those before it have in excess of
one.  A binary search in that list converts a cut from bytes to characters or
back, whatever the text's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import slices, texts

SLICE_BYTES = 4 << 20

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


@dataclass(frozen=True)
class Layout:
    """How examples are drawn: shares in percent, the markers, and what the draw depends on besides the id."""
    changed: int = 90
    suffix_first: int = 20
    seed: int = 1
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class ExceptionIndex:
    """The multibyte characters of a UTF-8 text, to convert between its bytes and its characters."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes_at]
        excess = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.characters_at = self.bytes_at - self.excess[:-1]

    def to_characters(self, cut):
        """How many characters lie before a byte position (which must not fall inside a character)."""
        return cut - self.excess[np.searchsorted(self.bytes_at, cut)]

    def to_bytes(self, cut):
        """Where the character with this number starts."""
        return cut + self.excess[np.searchsorted(self.characters_at, cut)]


def token_starts(data: np.ndarray) -> np.ndarray:
    """The byte where each token starts; a token is a run of ASCII letters or any other single character."""
    letter = _LETTER[data]
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(starts)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 that depend on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """One training example for each row of ``docs``: doc_id, n, form, prefix_chars, middle_chars, output.

    ``n`` counts the text's tokens.  The prefix ends after a number of them
    drawn from 0 to n, the middle after another one that isn't smaller.
    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, the unchanged text, for which the lengths are null.  Texts that
    are empty or hold a marker themselves stay plain, so every output can be
    undone.

    A null text counts as empty.  Rows without an id share one draw, and rows
    that repeat an id get the same draw.  Other columns are ignored.
    """
    h = draws(F.col("doc_id"), layout.seed)
    drawn = texts(docs).select("doc_id", "text", h[0].alias("h1"), h[1].alias("h2"),
                               (h[2] % 100 < layout.changed).alias("change"),
                               (h[3] % 100 < layout.suffix_first).alias("suffix_first"))
    prefix, suffix, middle = (m.encode() for m in layout.markers)
    marked = re.compile("|".join(map(re.escape, layout.markers)).encode()).search

    def example(text: bytes, h1: int, h2: int, change: bool, suffix_first: bool) -> tuple:
        data = np.frombuffer(text, np.uint8)
        starts = token_starts(data)
        n = len(starts)
        if not change or not n or marked(text):
            return n, "plain", None, None, text
        ends = np.append(starts, len(data))
        first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
        a, b = int(ends[first]), int(ends[second])
        before, inside = ExceptionIndex(data).to_characters(np.array([a, b])).tolist()
        if suffix_first:
            output = b"".join([suffix, text[b:], prefix, text[:a], middle, text[a:b]])
        else:
            output = b"".join([prefix, text[:a], suffix, text[b:], middle, text[a:b]])
        return n, "spm" if suffix_first else "psm", before, inside - before, output

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows = zip(part.column("text").cast(pa.binary()).to_pylist(),
                           *(part.column(c).to_pylist() for c in ("h1", "h2", "change", "suffix_first")))
                n, form, before, inside, output = zip(*(example(*row) for row in rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(before, pa.int64()),
                     pa.array(inside, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return drawn.mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str = "output", form: Column | str = "form", layout: Layout = Layout()) -> Column:
    """The text that an example was made from.

    No text that was cut holds a marker, and none arises where parts meet, so
    splitting at the markers gives the three parts.
    """
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    quoted = [re.sub(r"([^0-9A-Za-z])", r"\\\1", m) for m in layout.markers]
    part = F.split(output, "|".join(quoted))
    return (F.when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2)))
            .when(form == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1)))
            .otherwise(output))


def digests(examples: DataFrame, layout: Layout = Layout()) -> DataFrame:
    """The examples with SHA-256 digests of the output and of the text restored from it, in place of the output."""
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(layout=layout), 256).alias("restored_sha256"))
