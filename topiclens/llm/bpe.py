"""Byte-pair encoding of long texts by fragments, and decoding.

A pair of neighbouring bytes that occurs inside no token of the vocabulary
marks a certain cut: no merge can ever cross it.  Of those cuts two kinds are
used, because the tokenizer's split pattern has a boundary there too, whatever
stands before or after: those in front of white space, and those between a
letter and a punctuation mark.  The fragments between the cuts are encoded
independently and their ids concatenated, which gives the ids of the whole
text.  Natural text repeats its fragments, so each task encodes a fragment once
and looks it up from then on.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from topiclens.llm.tables import WORD_BREAKS, texts

#: After so many fragments a worker starts a new cache and keeps the one before it to take from.
CACHED_FRAGMENTS = 750_000
#: Longer fragments hardly ever come again, and would take the cache's memory.
LONGEST_CACHED = 64
PRINTABLE = "".join(map(chr, range(33, 127)))
MARKS = "".join(c for c in PRINTABLE if not c.isalnum())
#: Letters up to the end of the extended Latin block that are one letter in lower case too.
LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha() and len(c.lower()) == 1)
ACCENTED = "".join(c for c in LETTERS if not c.isascii())


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves and the others for
    the code points from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def inner_pairs(tokens: list[bytes]) -> set[tuple[int, int]]:
    """Every pair of neighbouring bytes inside some token; all other pairs are certain cuts."""
    return {pair for token in tokens for pair in zip(token, token[1:])}


def certain_ends(tokens: list[bytes], candidates: str, following: str) -> str:
    """Those candidates behind which a cut before any of the ``following`` ASCII characters is certain."""
    unsure = {a for a, b in inner_pairs(tokens) if chr(b) in following}
    return "".join(c for c in candidates if c.encode()[-1] not in unsure)


class FragmentIds(dict):
    """Ids by fragment; a new fragment is taken from the older cache, or put together from its parts."""

    def __init__(self, encoder: FragmentEncoder, older: dict[str, bytes]):
        super().__init__()
        self.encoder, self.older = encoder, older

    def __missing__(self, fragment: str) -> bytes:
        ids = self.older.get(fragment)
        if ids is None:
            if self.encoder.single_word(fragment):
                ids = self.encoder.encode_word(fragment)
            else:
                parts = self.encoder.cut(fragment)
                ids = b"".join(map(self.__getitem__, parts)) if len(parts) > 1 else self.encoder.encode_whole(fragment)
        if len(fragment) <= LONGEST_CACHED:
            self[fragment] = ids
        return ids


class FragmentEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        symbols = byte_symbols()
        added = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.token_bytes = {i: added.get(i) or bytes(symbols[c] for c in token if c in symbols)
                            for token, i in spec["model"]["vocab"].items()} | added
        steps = (spec["normalizer"] or {}).get("normalizers", [])
        self.blanks_dropped = any(n.get("type") == "Replace" and n["pattern"].get("Regex") == r"\s+" for n in steps)
        word_end = spec["model"].get("end_of_word_suffix") or ""
        tokens = [bytes(symbols[c] for c in token.removesuffix(word_end) if c in symbols)
                  for token, i in spec["model"]["vocab"].items() if i not in added]
        if self.blanks_dropped:
            self.split = str.split
        else:
            blank, other = f"[{WORD_BREAKS}]", f"[^{WORD_BREAKS}]"
            ends = re.escape(certain_ends(tokens, PRINTABLE + ACCENTED, WORD_BREAKS))
            word = f"{blank}*{other}+"
            # A word goes on behind white space that no certain cut precedes.
            self.split = re.compile(f"{word}(?:(?<![{ends}]){blank}+{other}+)*|{blank}+" if ends else "(?s:.+)").findall
        letters = certain_ends(tokens, LETTERS, MARKS)
        self.cut = re.compile(f"(?<=[{letters}])(?=[{re.escape(MARKS)}])" if letters else "(?!)").split
        # Special tokens are found before anything is split, so a text that holds one is encoded whole.
        self.special = re.compile("|".join(re.escape(t.decode()) for t in added.values()) or "(?!)").search
        # Letters with at most one blank before them are a single word to the split pattern.
        self.single_word = re.compile(f" ?[{LETTERS}]+").fullmatch
        self.lowered = str.lower if any(n.get("type") == "Lowercase" for n in steps) else str
        self.symbols = {b: c for c, b in symbols.items()}
        self.known = FragmentIds(self, {})

    def encode(self, text: str) -> bytes:
        """The ids of one text, without special tokens added around it."""
        if self.special(text) or self.blanks_dropped and re.search("[\x1c-\x1f]", text):  # blank to Python alone
            return self.encode_whole(text)
        if len(self.known) > CACHED_FRAGMENTS:
            self.known = FragmentIds(self, dict(self.known))
        return b"".join(map(self.known.__getitem__, self.split(text)))

    def rest(self) -> None:
        """Free the memory at the end of a task; even a few fragments left would hold on to much of it."""
        self.known = FragmentIds(self, {})

    def encode_word(self, word: str) -> bytes:
        """The ids of a single word, which goes straight to the merges."""
        word = self.lowered(word)
        word = word.replace(" ", self.symbols[32]) if word.isascii() else word.encode().decode("latin-1").translate(self.symbols)
        return array("I", [token.id for token in self.merge(word)]).tobytes()

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; broken UTF-8 becomes replacement characters."""
        table = self.token_bytes
        return b"".join([table[i] for i in memoryview(ids).cast("I")]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> FragmentEncoder:
    """One encoder per worker process, kept from task to task without its fragments."""
    return FragmentEncoder(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every whole text and decode it again; one row per row of ``docs``.

    Returns doc_id, n_tokens and the SHA-256 of the ids and of the decoded
    text.  A null text counts as empty (0 tokens); a null doc_id stays null;
    repeated rows each give a row.  ``tokenizer_path`` must be readable on
    every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in batch.column("text"):
                ids = bpe.encode(text.as_py())
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        bpe.rest()

    return texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
