"""Deterministic stand-in topics, for exact checks of everything after LDA.

A lemma's stand-in topic is the first four hex digits of the MD5 of its
UTF-8 bytes, read as an integer, modulo the number of topics.  Mixtures,
term weights and clusters built from it are exact and reproducible, so the
analysis operators can be verified without a fitted model.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stand_in_topic(lemma: Column | str, k: int = 10) -> Column:
    column = F.col(lemma) if isinstance(lemma, str) else lemma
    return (F.conv(F.substring(F.md5(column), 1, 4), 16, 10).cast("int") % F.lit(k)).cast("int")


def stand_in_tone(lemma: Column | str) -> Column:
    """1, -1 or 0 from the fifth hex digit of the MD5: positive for 0 to 3, negative for c to f."""
    digit = F.substring(F.md5(F.col(lemma) if isinstance(lemma, str) else lemma), 5, 1)
    return F.when(digit <= "3", 1).when(digit >= "c", -1).otherwise(0)
