"""Column expressions over the words of a text, made of built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def shingle_hashes(tokens: Column, size: int) -> Column:
    """One 64-bit hash for every run of ``size`` neighbouring words; none if there are fewer."""

    def runs(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(hashes) - size),
            lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(size))),
        )

    none = F.array().cast("array<bigint>")
    return bind(tokens, lambda t: F.when(F.size(t) < size, none).otherwise(bind(F.transform(t, lambda w: F.xxhash64(w)), runs)))
