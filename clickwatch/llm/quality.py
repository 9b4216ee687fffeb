"""Quality rules for documents, with robust outliers per language and source.

Five counts describe a text. Two plain rules reject texts that are too short
or repeat themselves. Among the rest, each language and source gets a minimum
covariance determinant estimate of its usual counts: the mean and covariance of the three
quarters of its texts that lie closest together, found by concentration steps.
Texts that lie too far from it in Mahalanobis distance are rejected.

Everything is DataFrame expressions: texts are read once, and the estimates
are grouped aggregations over a narrow table, combined before any shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwatch.llm.tables import documents, stored

SYMBOLS = "#*$%&|<>"
GAP = r"[ \t-\r]+"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

CORE = 0.75
STEPS = 5
LEAST_TEXTS = 100
FALSE_ALARM = 5e-5

#: Prior words and characters per word that steady the mean word length of short texts.
STEADY_WORDS, STEADY_LENGTH = 20, 5.5

#: Smallest standard deviation of each statistic, so that a share that is nearly always zero may vary a little.
LEAST_SPREAD = (0.05, 0.5, 0.6, 0.6)


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang, source) with their counts instead of the text.

    n_words; word_chars (characters in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words
    (words inside five-word windows that the text has more than once). A null
    text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    keys = [F.col(c) for c in ("doc_id", "lang", "source")]
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    split = docs.select(
        *keys,
        F.array_remove(F.split(text, GAP), "").alias("words"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    windows = F.when(
        F.size("words") >= WINDOW,
        F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*[F.get("words", i + j) for j in range(WINDOW)])),
    ).otherwise(F.array().cast("array<bigint>"))
    hashed = split.select(
        *keys,
        "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    return hashed.select(*keys, *COUNTS[:4], F.when(repeats, _covered("windows")).otherwise(0).cast("long").alias("n_repeat_words"))


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered(windows: str) -> Column:
    """Words that lie in windows whose hash occurs more than once."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(s, i)["h"] == F.get(s, j)["h"], F.lit(False))
        kept = F.filter(s, lambda x, i: ((i > 0) & same(i, i - 1)) | same(i, i + 1))
        return F.array_sort(F.transform(kept, lambda x: x["i"]))

    start = F.struct(F.lit(0).alias("to"), F.lit(0).alias("n"))
    step = lambda a, i: F.struct((i + WINDOW).alias("to"), (a["n"] + i + WINDOW - F.greatest(i, a["to"])).alias("n"))
    return F.aggregate(_bind(placed, repeated), start, step, lambda a: a["n"])


def statistics() -> list[Column]:
    """Transformed statistics of a text, from its counts."""
    length = (F.col("word_chars") + STEADY_WORDS * STEADY_LENGTH) / (F.col("n_words") + STEADY_WORDS)
    share = lambda part, whole: F.log1p(100 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [F.log(length), share("n_symbols", "word_chars"), share("n_dup_lines", "n_words"), share("n_repeat_words", "n_words")]


def chi_square_share(x: float, freedom: int) -> float:
    """Probability that a chi-square variable with an even number of degrees of freedom is below x."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))


def chi_square_limit(share: float, freedom: int) -> float:
    """The value below which a chi-square variable lies with probability ``share``."""
    low, high = 0.0, 1000.0
    for _ in range(200):
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_share(mid, freedom) < share else (low, mid)
    return high


def robust_estimates(points: DataFrame, size: int) -> DataFrame:
    """Minimum covariance determinant estimate of each ``cell`` of ``points`` (cell, x0, x1, ...).

    Starts from medians and quartiles. Each concentration step keeps the
    ``CORE`` share of points closest to the current estimate and takes their
    mean and covariance, which never raises the determinant. Returns cell,
    centres m0.. and the lower Cholesky factor l0_0, l1_0, l1_1, ...
    """
    dims = range(size)
    quartiles = points.groupBy("cell").agg(*[F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in dims])
    scale = [F.greatest((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(LEAST_SPREAD[i])) for i in dims]
    estimate = quartiles.select(
        "cell", *[F.col(f"q{i}")[1].alias(f"m{i}") for i in dims],
        *[(scale[i] if i == j else F.lit(0.0)).alias(f"l{i}_{j}") for i in dims for j in range(i + 1)],
    )
    limit = chi_square_limit(CORE, size)
    widen = CORE / chi_square_share(limit, size + 2)
    for _ in range(STEPS):
        estimate = stored(estimate, "estimates")
        ranked = points.join(estimate, "cell").withColumn("far", squared_distance(size))
        border = ranked.groupBy("cell").agg(F.percentile_approx("far", CORE, 1000).alias("border"))
        core = ranked.join(stored(border, "core-borders"), "cell").where("far <= border")
        moments = core.groupBy("cell").agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in dims],
            *[(F.covar_pop(f"x{i}", f"x{j}") * widen).alias(f"c{i}_{j}") for i in dims for j in range(i + 1)],
        )
        estimate = _cholesky(moments, size)
    return stored(estimate, "estimates")


def _cholesky(moments: DataFrame, size: int) -> DataFrame:
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c{i}_{j}") - sum((F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}") for k in range(j)), F.lit(0.0))
            if i == j:
                least = LEAST_SPREAD[i] ** 2
                moments = moments.withColumn(f"l{i}_{i}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least))
            else:
                moments = moments.withColumn(f"l{i}_{j}", rest / F.col(f"l{j}_{j}"))
    return moments.select("cell", *[f"m{i}" for i in range(size)], *[f"l{i}_{j}" for i in range(size) for j in range(i + 1)])


def squared_distance(size: int) -> Column:
    """Squared Mahalanobis distance of x0.. from the estimate in the same row."""
    solved: list[Column] = []
    for i in range(size):
        rest = F.col(f"x{i}") - F.col(f"m{i}") - sum((F.col(f"l{i}_{k}") * z for k, z in enumerate(solved)), F.lit(0.0))
        solved.append(rest / F.col(f"l{i}_{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def quality_rules(docs: DataFrame, false_alarm: float = FALSE_ALARM) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the five counts, base_failed (under ten words, or over a
    fifth of them in repeated windows), distance and kept. ``distance`` is the
    Mahalanobis distance from the row's language and source; those with fewer
    than ``LEAST_TEXTS`` usable texts are judged together, and if that is
    still too few, distance is null and the plain rules decide. Null
    languages and sources are groups like any other. A normal text is
    rejected with probability ``false_alarm``.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = stored(text_counts(docs).withColumn("base_failed", failed), "text-counts")
    values = statistics()
    points = counts.withColumns({f"x{i}": v for i, v in enumerate(values)}).withColumn("cell", F.to_json(F.struct("lang", "source")))
    usable = points.where("NOT base_failed")
    large = usable.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS).select("cell", F.col("cell").alias("own"))
    large = stored(large, "large-cells")
    points = points.join(large, "cell", "left").withColumn("cell", F.coalesce("own", F.lit("others"))).drop("own")
    points = stored(points, "text-statistics")
    size = len(values)
    enough = points.where("NOT base_failed").groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    enough = stored(enough.select("cell"), "judged-cells")
    estimates = robust_estimates(points.where("NOT base_failed").join(enough, "cell", "left_semi"), size)
    limit = math.sqrt(chi_square_limit(1 - false_alarm, size))
    judged = points.join(estimates, "cell", "left").withColumn("distance", F.sqrt(squared_distance(size)))
    usual = F.coalesce(F.col("distance") <= limit, F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & usual).alias("kept"), "distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document: doc_id, counts, base_failed, kept, distance."""
    return quality_rules(documents(spark, data_dir))
