"""URL rules held in cascades of Bloom filters: exact membership without joins."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reviewlens.llm.text import UPPER

# Share of false positives among level keys from the second level on.
LEVEL_RATE = 0.5


class BloomLevel:
    """A Bloom filter over keys given as two 64-bit hashes each."""

    def __init__(self, hashes: np.ndarray, rate: float, level: int):
        self.level = np.uint64(level)
        self.bits = max(64, math.ceil(len(hashes) * -math.log(rate) / math.log(2) ** 2))
        self.probes = max(1, round(-math.log2(rate)))
        self.words = np.zeros(-(-self.bits // 8), np.uint8)
        for at in self._places(hashes):
            np.bitwise_or.at(self.words, at >> 3, (1 << (at & 7)).astype(np.uint8))

    def _places(self, hashes: np.ndarray):
        """Double hashing, mixed with the level so that levels err independently."""
        mixed = (hashes[:, 0] ^ (self.level * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(31)
        for probe in range(self.probes):
            at = mixed + np.uint64(probe) * (hashes[:, 1] | np.uint64(1))
            at = (at ^ (at >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            yield ((at >> np.uint64(11)) % np.uint64(self.bits)).astype(np.int64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for at in self._places(hashes):
            found &= (self.words[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found


class Cascade:
    """Levels that hold, in turn, listed keys and the level before's false positives.

    A key that misses level 0 is not listed.  Else the first level it misses decides:
    an odd one means listed, an even one not.  Exact for every key of the universe that
    the cascade was built over.
    """

    def __init__(self, first: BloomLevel, listed: np.ndarray, false_positives: np.ndarray):
        self.levels = [first]
        inside, outside = false_positives, listed
        while len(inside):
            level = BloomLevel(inside, LEVEL_RATE, len(self.levels))
            self.levels.append(level)
            inside, outside = outside[level.holds(outside)], inside

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        verdict, left = np.zeros(len(hashes), bool), np.arange(len(hashes))
        for n, level in enumerate(self.levels):
            hit = level.holds(hashes[left])
            verdict[left[~hit]] = n % 2 == 1
            left = left[hit]
        verdict[left] = len(self.levels) % 2 == 1
        return verdict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if null or without ``://``."""
    cut = F.locate("://", url)
    rest = F.when(cut > 0, F.substring(url, cut + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), path


def _hashes(key: Column) -> tuple[Column, Column]:
    return F.xxhash64(key), F.xxhash64(key, F.lit(1))


def _pairs(rows: list) -> np.ndarray:
    return np.array([tuple(row) for row in rows], np.int64).reshape(-1, 2).view(np.uint64)


def build_cascade(universe: DataFrame, listed: list[str]) -> Cascade:
    """Cascade over the ``key`` column of ``universe`` that holds exactly the ``listed`` keys.

    The corpus is read twice: to estimate its distinct keys, which sets the first
    level's size, and to find that level's false positives.  About as many of those come
    to the driver as there are listed keys, however large the corpus.
    """
    spark = universe.sparkSession
    keys = spark.createDataFrame([(key,) for key in set(listed)], "key string")
    own = _pairs(keys.select(*_hashes(F.col("key"))).collect())
    distinct = universe.agg(F.approx_count_distinct("key")).first()[0]
    rate = min(0.5, len(own) / (math.sqrt(2) * max(1, distinct)))
    first = BloomLevel(own, max(rate, 1e-9), 0)

    @pandas_udf("boolean")
    def passes(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(first.holds(np.column_stack([a, b]).astype(np.int64).view(np.uint64)))

    hashed = universe.select("key", *(h.alias(n) for h, n in zip(_hashes(F.col("key")), "ab", strict=True)))
    wrong = hashed.where(passes("a", "b")).distinct().join(F.broadcast(keys), "key", "left_anti")
    return Cascade(first, own, _pairs(wrong.select("a", "b").collect()))


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``pages``.

    A rule is a host and the start of a path, such as ``example.com/en/``; it fits that
    host and its subdomains if the page's path starts with the rule's.  The longest
    fitting rule decides, block before allow if it is in both lists; a page that no rule
    fits is in no list and so allowed.  Each page offers one candidate key for every
    combination of host labels and path length that occurs in the lists, and two Bloom
    cascades, exact over all candidates of all pages, tell which are rules.  The lists
    must fit on the driver.  Existing columns named like the new ones are replaced.
    """
    host, path = host_and_path(F.col(url))
    named = pages.withColumns({"host": host, "path": path})
    split = [rule.partition("/") for rule in {*allow, *block}]
    shapes = {(h.count(".") + 1, len(slash + rest)) for h, slash, rest in split}
    # Longest key first; among equally long keys the longer host.
    candidates = F.filter(
        F.array(
            *(
                F.when(
                    (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= length),
                    F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)),
                )
                for labels, length in sorted(shapes, reverse=True)
            )
        )
        if shapes
        else F.array().cast("array<string>"),
        lambda key: key.isNotNull(),
    )
    universe = named.select(F.explode(candidates).alias("key"))
    cascades = [build_cascade(universe, block), build_cascade(universe, allow)]

    @pandas_udf("array<int>")
    def lists(first: pd.Series, second: pd.Series) -> pd.Series:
        """Of each candidate, 1 if it is a block rule, 2 if an allow rule, else 0."""
        sizes = first.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series([np.zeros(0, np.int32)] * len(first))
        hashes = np.column_stack([np.concatenate(first.to_list()), np.concatenate(second.to_list())]).astype(np.int64).view(np.uint64)
        found = np.where(cascades[0].holds(hashes), 1, np.where(cascades[1].holds(hashes), 2, 0)).astype(np.int32)
        return pd.Series(np.split(found, np.cumsum(sizes)[:-1]))

    hashed = [F.transform(candidates, lambda key: _hashes(key)[0]), F.transform(candidates, lambda key: _hashes(key)[1])]
    found = F.arrays_zip(candidates.alias("rule"), lists(*hashed).alias("list"))
    fitting = F.filter(found, lambda x: x["list"] > 0)
    best = F.try_element_at(
        F.array_sort(fitting, lambda a, b: F.length(b["rule"]) - F.length(a["rule"])), F.lit(1)
    )
    return named.withColumn("_best", best).withColumns(
        {"rule": F.col("_best.rule"), "verdict": F.when(F.col("_best.list") == 1, "block").otherwise("allow")}
    ).drop("_best")
