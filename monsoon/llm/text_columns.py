"""Columns that take texts apart inside Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as it separates words.
WHITE_SPACE = " \t\n\v\f\r"


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a missing text."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def plain_words(text: Column) -> Column:
    """Runs of letters and digits in lower case, so that punctuation doesn't matter; none for a missing text."""
    spaced = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    return F.when(F.length(spaced) > 0, F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))


def shingle_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words; none if there are fewer words."""
    count = F.greatest(F.size(words) - (size - 1), F.lit(0))
    runs = F.arrays_zip(*[F.slice(words, F.lit(k + 1), count) for k in range(size)])
    return F.transform(runs, lambda run: F.xxhash64(run))
