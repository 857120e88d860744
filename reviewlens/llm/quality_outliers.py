"""Text quality rules: documents whose statistics are outliers among their peers.

Statistics, estimates and distances are built-in column expressions throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.checkpoints import work_dir
from reviewlens.llm.expressions import NOT_SPACE, bind, shingle_hashes, words
from reviewlens.llm.text import id_and_text

WINDOW = 5

# Rates are taken with this many ordinary words added, so that short texts vary less.
PRIOR_WORDS = 40
PRIOR_LETTERS = 6
# Per statistic, the spread that is ordinary even where half of the documents agree exactly.
SPREADS = {"word_length": 0.06, "symbols": 0.05, "capitals": 0.05, "dup_lines": 0.08, "repeats": 0.08}
DIMENSIONS = len(SPREADS)
# For five dimensions: median of the chi-square distribution, how much the covariance of the
# half nearest to the centre understates that of all, and the 0.9999 quantile.
HALF_CORRECTION = 1.92
CUTOFF = 25.74
# A group's estimates count as much as those of the next wider group when its nearest half
# has this many documents, and more the larger it is.
EVEN_SIZE = 25
STEPS = 6

# Centres and covariances (lower triangle) of the compared statistics, by place.
CELLS = [(i, j) for i in range(DIMENSIONS) for j in range(i + 1)]
ESTIMATES = [*(f"m_{i}" for i in range(DIMENSIONS)), *(f"c_{i}_{j}" for i, j in CELLS)]


def _repeated_words(tokens: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            hash_at = lambda j: F.get(pairs, j)["h"]
            repeated = lambda x, j: (x["h"] == hash_at(j - 1)) | (x["h"] == hash_at(j + 1))
            return F.array_sort(F.transform(F.filter(pairs, lambda x, j: F.coalesce(repeated(x, j), F.lit(False))), lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        add = lambda seen, i: F.struct((seen["n"] + F.least(F.lit(WINDOW), i - seen["last"])).alias("n"), i.alias("last"))
        return F.aggregate(bind(ordered, starts), start, add)["n"]

    windows = shingle_hashes(tokens, WINDOW)
    return bind(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def text_statistics(docs: DataFrame, *keep: Column) -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, capitals, repeats.

    Words are runs of non-space characters; a null text has none.
    """
    text = F.col("text")
    without = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    counts = bind(
        words(text),
        lambda tokens: F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            _repeated_words(tokens).cast("long").alias("n_repeat_words"),
        ),
    )
    texts = id_and_text(docs, *keep)
    return texts.select(
        *(name for name in texts.columns if name != "text"),
        counts.alias("counts"),
        without(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        without("[A-Z]").cast("long").alias("n_capitals"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "counts.*").drop("counts")


def _vector() -> dict[str, Column]:
    """The transformed statistics that are compared: rates, on scales where typical texts are alike."""
    count, letters = F.col("n_words") + PRIOR_WORDS, F.col("word_chars") + PRIOR_WORDS * PRIOR_LETTERS
    return {
        "word_length": F.log(letters / count),
        "symbols": F.sqrt(F.col("n_symbols") / letters),
        "capitals": F.sqrt(F.col("n_capitals") / letters),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / count),
        "repeats": F.col("n_repeat_words") / count,
    }


def _whitened(estimates: DataFrame) -> DataFrame:
    """Add the inverse ``w_i_j`` of the covariance's Cholesky factor, and the log determinant."""
    at = range(DIMENSIONS)
    given = estimates.columns
    for j in at:
        inner = sum((F.col(f"l_{j}_{k}") ** 2 for k in range(j)), F.lit(0.0))
        estimates = estimates.withColumn(f"l_{j}_{j}", F.sqrt(F.col(f"c_{j}_{j}") - inner))
        below = {
            f"l_{i}_{j}": (F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))) / F.col(f"l_{j}_{j}")
            for i in range(j + 1, DIMENSIONS)
        }
        estimates = estimates.withColumns(below) if below else estimates
    for i in at:
        row = {f"w_{i}_{j}": -sum(F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)) / F.col(f"l_{i}_{i}") for j in range(i)}
        estimates = estimates.withColumns(row | {f"w_{i}_{i}": 1 / F.col(f"l_{i}_{i}")})
    log_determinant = sum(2 * F.log(f"l_{i}_{i}") for i in at)
    return estimates.select(*given, *(f"w_{i}_{j}" for i, j in CELLS), log_determinant.alias("log_determinant"))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from its group's centre."""
    off = lambda i: sum(F.col(f"w_{i}_{j}") * (F.col(name) - F.col(f"m_{j}")) for j, name in enumerate(list(SPREADS)[: i + 1]))
    return sum(F.pow(off(i), 2) for i in range(DIMENSIONS))


def _moments(scale: float) -> list[Column]:
    """Mean and covariance of a group's rows, the latter times ``scale`` and with the ordinary spread."""
    names = list(SPREADS)
    ordinary = lambda i, j: SPREADS[names[i]] ** 2 if i == j else 0.0
    return [
        *(F.avg(name).alias(f"m_{i}") for i, name in enumerate(names)),
        *((F.covar_pop(names[i], names[j]) * scale + ordinary(i, j)).alias(f"c_{i}_{j}") for i, j in CELLS),
    ]


def _medians(vectors: DataFrame) -> DataFrame:
    """Medians and quartile ranges by group, without correlations."""
    quartiles = [F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(f"q_{i}") for i, name in enumerate(SPREADS)]
    width = lambda i: (F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349
    spreads = list(SPREADS.values())
    found = {f"m_{i}": F.col(f"q_{i}")[1] for i in range(DIMENSIONS)}
    found |= {f"c_{i}_{j}": F.pow(width(i), 2) + spreads[i] ** 2 if i == j else F.lit(0.0) for i, j in CELLS}
    return vectors.groupBy("peers").agg(*quartiles).withColumns(found).select("peers", *ESTIMATES)


def _directions(vectors: DataFrame, medians: DataFrame) -> DataFrame:
    """Medians again, with correlations to which every row adds its direction but not its distance."""
    names = list(SPREADS)
    near = vectors.join(medians, "peers").withColumn("d", _distance() + 1e-6)
    off = lambda i: F.col(names[i]) - F.col(f"m_{i}")
    spread = lambda i, j: F.avg(off(i) * off(j) / F.col("d")) + (SPREADS[names[i]] ** 2 / DIMENSIONS if i == j else 0.0)
    return near.groupBy("peers").agg(*(F.first(f"m_{i}").alias(f"m_{i}") for i in range(DIMENSIONS)), *(spread(i, j).alias(f"c_{i}_{j}") for i, j in CELLS))


def least_determinants(spark: SparkSession, vectors: DataFrame, folder: str, steps: int = STEPS) -> DataFrame:
    """Minimum-covariance-determinant estimates of every group (``peers``) of ``vectors``.

    Three starts are tried: medians with quartile ranges, medians with correlations of
    directions, and plain moments.  Each step takes mean and covariance from the half of the
    group that is nearest to the last centre, which never raises the determinant; the start
    that ends with the least one counts.  Groups are only ever aggregated, and each step's
    estimates are a stored table of one row per group and start, which Spark broadcasts
    while it is small.  ``size`` is the number of rows in the nearest half.
    """

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    medians = stored(_whitened(_medians(vectors)), "medians")
    starts = [medians.select("peers", *ESTIMATES), _directions(vectors, medians), vectors.groupBy("peers").agg(*_moments(1.0))]
    labelled = [start.select(F.lit(n).alias("start"), "peers", *ESTIMATES) for n, start in enumerate(starts)]
    estimates = stored(_whitened(labelled[0].unionByName(labelled[1]).unionByName(labelled[2])), "starts")
    for step in range(steps):
        near = vectors.join(estimates, "peers").select("start", "peers", *SPREADS, _distance().alias("d"))
        half = stored(near.groupBy("start", "peers").agg(F.percentile_approx("d", 0.5, 1000).alias("half")), f"half-{step}")
        nearest = near.join(half, ["start", "peers"]).where("d <= half").groupBy("start", "peers")
        estimates = stored(_whitened(nearest.agg(F.count("*").alias("size"), *_moments(HALF_CORRECTION))), f"estimates-{step}")
    best = F.min_by(F.struct("size", *ESTIMATES), F.struct("log_determinant", "start"))
    return estimates.groupBy("peers").agg(best.alias("best")).select("peers", "best.*")


def _blended(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Each group's estimates, drawn towards those of its language and of all documents if it is small."""
    at = lambda level: estimates.select(F.col("peers").alias(level), F.struct("size", *ESTIMATES).alias(f"of_{level}"))
    joined = groups.join(at("peers"), "peers").join(at("language"), "language").join(at("everyone"), "everyone")
    trust = lambda level: F.col(f"of_{level}.size") / (F.col(f"of_{level}.size") + EVEN_SIZE)

    def mixed(name: str) -> Column:
        wider = trust("language") * F.col(f"of_language.{name}") + (1 - trust("language")) * F.col(f"of_everyone.{name}")
        return trust("peers") * F.col(f"of_peers.{name}") + (1 - trust("peers")) * wider

    return _whitened(joined.select("peers", *(mixed(name).alias(name) for name in ESTIMATES)))


def judge_quality(spark: SparkSession, docs: DataFrame, steps: int = STEPS, cutoff: float = CUTOFF) -> DataFrame:
    """Counts and verdict of every document, compared with others of its language and source.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept`` and ``distance``.  ``base_failed``: under ten words, or over a
    fifth of them in repeated five-word windows.  The others are kept unless their squared
    Mahalanobis distance from the peers' centre exceeds ``cutoff``.

    Centre and covariance are minimum-covariance-determinant estimates, made for each pair
    of language and source, for each language and for all documents.  A pair's own are
    mixed with the wider ones by a weight that rises smoothly with its size, so documents
    of rare sources are judged too.  A null language or source is a value of its own, and
    documents without an id are judged like others.
    """
    folder = work_dir(spark, "quality")
    levels = (F.to_json(F.array("lang", "source")).alias("peers"), F.to_json(F.array("lang")).alias("language"), F.lit("").alias("everyone"))
    text_statistics(docs, *levels).withColumns(_vector()).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    vectors = rows.select(F.explode(F.array("peers", "language", "everyone")).alias("peers"), *SPREADS)
    groups = rows.select("peers", "language", "everyone").distinct()
    _blended(groups, least_determinants(spark, vectors, folder, steps)).write.parquet(f"{folder}/peers")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        rows.join(spark.read.parquet(f"{folder}/peers"), "peers")
        .select("*", failed.alias("base_failed"), _distance().alias("distance"))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.col("distance") <= cutoff)).alias("kept"),
            "distance",
        )
    )
