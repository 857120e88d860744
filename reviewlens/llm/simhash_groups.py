"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.llm.components import connected_components
from reviewlens.llm.text import LOWER_ASCII, id_and_text, steps

WORDS = 3
RADIUS = 2
# Most fingerprints compared in one group; larger groups are dealt out as a grid of cells.
CELL = 4096
LANES = np.uint64(0x0101010101010101)


def simhash(shingle_hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of consecutive runs of hashes, ``counts[i]`` hashes each.

    A bit is set if over half of the run's hashes have it.  An empty run gives zero.
    The eight bits of a byte are counted in byte lanes, 255 hashes at a time.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    ends = np.cumsum(counts[full])
    parts = -(-counts[full] // 255)
    owner = np.repeat(np.arange(len(full)), parts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = (ends - counts[full])[owner] + 255 * step
    firsts = np.cumsum(parts) - parts
    for shift in range(8):
        lanes = np.add.reduceat((shingle_hashes >> np.uint64(shift)) & LANES, starts)
        sums = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), firsts, axis=0)
        for byte in range(8):
            over = (2 * sums[:, byte] > counts[full]).astype(np.uint64)
            out[full] |= over << np.uint64(8 * byte + shift)
    return out


def _shingles(text: bytes, words: int) -> list[bytes]:
    parts = text.translate(LOWER_ASCII).split()
    if len(parts) <= words:
        return [b" ".join(parts)] if parts else []
    line, at, starts = b" ".join(parts), 0, []
    for part in parts:
        starts.append(at)
        at += len(part) + 1
    ends = [*starts[words:], at]
    return [line[a : b - 1] for a, b in zip(starts, ends, strict=False)]


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    for batch, texts in steps(batches):
        hashes, counts = [], []
        for text in texts:
            found = np.fromiter(map(digest, _shingles(text, words)), np.uint64)
            hashes.append(found)
            counts.append(len(found))
        prints = simhash(np.concatenate(hashes), np.array(counts, np.int64))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(prints.view(np.int64))})


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``(doc_id, print)``: the SimHash of each whole text's word shingles, as a signed long.

    Words are runs of non-space characters with A-Z lower-cased; repeated shingles
    count each time.  A text of fewer words is one shingle, an empty one gives zero.
    """
    return id_and_text(docs).mapInArrow(partial(_fingerprint_batches, words=words), "doc_id bigint, print bigint")


def _planes(prints: np.ndarray) -> np.ndarray:
    """Vertical layout: 64 rows, one per bit, each packing that bit of all fingerprints."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view("<u8")


def within(prints: np.ndarray, radius: int, rows: int = 256) -> np.ndarray:
    """Packed adjacency: bit ``j`` of row ``i`` is set if both differ in ``radius`` bits or fewer.

    For a block of rows, each bit plane adds its differences to the distances of all
    lanes at once, in counters that are themselves bit planes.  Every eight planes the
    block is abandoned if no distance can end within the radius.
    """
    planes, full = _planes(prints), np.uint64(0xFFFFFFFFFFFFFFFF)
    width = max(1, radius.bit_length())
    out = np.zeros((len(prints), planes.shape[1]), np.uint64)
    for start in range(0, len(prints), rows):
        own = prints[start : start + rows]
        counters = [np.zeros((len(own), planes.shape[1]), np.uint64) for _ in range(width)]
        over = np.zeros_like(counters[0])
        for bit in range(64):
            carry = planes[bit] ^ (((own >> np.uint64(bit)) & np.uint64(1)) * full)[:, None]
            for counter in counters:
                both = counter & carry
                counter ^= carry
                carry = both
            over |= carry
            if bit % 8 == 7:
                # Over the radius: the first place, from the top, where the bits differ decides.
                more, same = over.copy(), np.full_like(over, full)
                for place in reversed(range(width)):
                    if radius >> place & 1:
                        same &= counters[place]
                    else:
                        more |= same & counters[place]
                        same &= ~counters[place]
                if (more == full).all():
                    break
        out[start : start + rows] = ~more
    return out


def local_roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the least one that it reaches by links inside this group."""
    near, n = within(prints, radius), len(prints)
    unpack = lambda words: np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little")[:n].astype(bool)
    roots, left = np.zeros(n, np.int64), np.ones(n, bool)
    signed = prints.view(np.int64)
    for first in range(n):
        if left[first]:
            new = np.array([first])
            member = np.zeros(n, bool)
            while len(new):
                member[new] = True
                left[new] = False
                new = np.flatnonzero(unpack(np.bitwise_or.reduce(near[new], axis=0)) & left)
            roots[member] = signed[member].min()
    return roots


def links(prints: DataFrame, radius: int = RADIUS, cell: int = CELL) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``radius`` bits.

    The 64 bits are cut into ``radius + 2`` blocks.  Two fingerprints within the radius
    agree on at least two whole blocks, so grouping by every pair of blocks finds each
    link.  Groups of over ``cell`` fingerprints are dealt out as a grid in which any two
    members meet in some cell, so no task holds an unbounded group.
    """

    def group_links(group: pa.Table) -> pa.Table:
        members = np.unique(group.column("print").to_numpy()).view(np.uint64)
        roots = local_roots(members, radius)
        linked = roots != members.view(np.int64)
        return pa.table({"a": members.view(np.int64)[linked], "b": roots[linked]})

    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    mask = lambda i: ((1 << edges[i + 1]) - (1 << edges[i])) if i < blocks else 0
    signed = lambda value: value - (1 << 64) if value >> 63 else value
    keys = F.array(
        *(
            F.struct(F.lit(n).alias("pair"), F.col("print").bitwiseAND(F.lit(signed(mask(i) | mask(j)))).alias("bits"))
            for n, (i, j) in enumerate(combinations(range(blocks), 2))
        )
    )
    keyed = prints.select("print", F.explode(keys).alias("key")).select("print", "key.pair", "key.bits")
    sizes = keyed.groupBy("pair", "bits").agg(F.ceil(2 * F.count("*") / cell).alias("parts"), F.count("*").alias("n"))
    met = keyed.join(sizes.where("n > 1").drop("n"), ["pair", "bits"])
    own = F.when(F.col("parts") > 2, F.pmod(F.xxhash64("print"), F.col("parts"))).otherwise(0)
    cells = F.when(
        F.col("parts") > 2,
        F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda i: F.struct(F.least(i, own).alias("x"), F.greatest(i, own).alias("y"))),
    ).otherwise(F.array(F.struct(F.lit(0).cast("bigint").alias("x"), F.lit(0).cast("bigint").alias("y"))))
    return (
        met.select("print", "pair", "bits", F.explode(cells).alias("cell"))
        .groupBy("pair", "bits", "cell")
        .applyInArrow(group_links, "a bigint, b bigint")
    )


def simhash_groups(spark: SparkSession, docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` of every document.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id`` is the
    least ``doc_id`` reachable over links, the document's own included.  Copies share a
    fingerprint and are compared once.  Documents without an id get the least id of
    their component, null if it has none; repeated ids keep all their rows.
    """
    folder = work_dir(spark, "simhash")
    fingerprints(docs, words).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("least"))
    roots = connected_components(spark, links(distinct.select("print"), radius)).withColumnRenamed("node", "print")
    known = distinct.join(roots, "print", "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    lowest = known.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = known.join(lowest, "root").select("print", "component_id")
    return prints.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
