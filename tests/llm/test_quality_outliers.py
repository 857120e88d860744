"""Outlier estimates and verdicts on made-up rows, against a plain search from many random starts."""

import numpy as np

from reviewlens.checkpoints import work_dir
from reviewlens.llm.quality_outliers import HALF_CORRECTION, SPREADS, judge_quality, least_determinants


def plain_estimate(rows, rng, starts=60, steps=12):
    """Least determinant over random starts: (log determinant, centre)."""
    ordinary = np.diag(np.square(list(SPREADS.values())))
    found = []
    for _ in range(starts):
        near = rows[rng.choice(len(rows), 6, replace=False)]
        for _ in range(steps):
            centre, covariance = near.mean(0), np.cov(near.T, bias=True) * HALF_CORRECTION + ordinary
            off = rows - centre
            distance = np.einsum("ni,ij,nj->n", off, np.linalg.inv(covariance), off)
            near = rows[np.argsort(distance)[: (len(rows) + 1) // 2]]
        found.append((np.linalg.slogdet(np.cov(near.T, bias=True) * HALF_CORRECTION + ordinary)[1], tuple(near.mean(0))))
    return min(found)


def test_least_determinant_matches_a_plain_search(spark):
    rng = np.random.default_rng(3)
    mix = rng.normal(0, 0.15, (5, 5))
    groups = {name: rng.normal(0, 1, (81, 5)) @ mix + shift for name, shift in (("a", 0), ("b", 2))}
    for rows in groups.values():
        rows[:25] += 3  # nearly a third of each group lies elsewhere
    made = [(name, *map(float, row)) for name, rows in groups.items() for row in rows]
    vectors = spark.createDataFrame(made, ["peers", *SPREADS])
    found = {row.peers: row for row in least_determinants(spark, vectors, work_dir(spark, "test")).collect()}
    for name, rows in groups.items():
        best, centre = plain_estimate(rows, rng)
        covariance = np.array([[found[name][f"c_{max(i, j)}_{min(i, j)}"] for j in range(5)] for i in range(5)])
        assert np.linalg.slogdet(covariance)[1] < best + 0.25
        assert np.allclose([found[name][f"m_{i}"] for i in range(5)], centre, atol=0.15)


def test_planted_outliers_go_in_large_and_rare_sources(spark):
    """Every twentieth text is junk; one source has three documents, one has a single one."""
    plain = lambda i: " ".join(f"word{'abcdefg'[(i * 7 + k * k) % 7]}{(i + k) % 89}" for k in range(60 + i % 40))
    junk = lambda i: " ".join(f"#$%&{k}|<>*{i}" for k in range(50))
    source = lambda i: {0: "single", 1: "rare", 2: "rare", 20: "rare"}.get(i, "large")
    rows = [(i, junk(i) if i % 20 == 0 else plain(i), None if i % 3 else "en", source(i)) for i in range(200)]
    found = judge_quality(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert {row.doc_id for row in found if not row.kept} == set(range(0, 200, 20))
    assert not any(row.base_failed for row in found) and all(row.distance is not None for row in found)
