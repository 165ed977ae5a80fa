"""Find documents whose writing is unlike that of their language and source.

Each text becomes a vector of transformed statistics (word length, symbols, capitals, repetition, ...).
For every language and source, the minimum covariance determinant tells where the bulk of the
vectors lies: starting from medians, each concentration step keeps the share of rows nearest to the
current centre and takes their mean and covariance as the next one, which never enlarges the
determinant. Documents far from the centre, by Mahalanobis distance, are outliers. Neither a hot source nor junk
in up to a quarter of the rows moves the centre.

A step reads the narrow table of statistics once and sums moments by group and band of distance,
so tasks exchange a few sums however many rows a group has.
"""

from __future__ import annotations

import math
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tagstream.llm.tables import written

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals", "n_marks"]
SYMBOLS = "#*$%&|<>"
# Classes of characters.
OTHER, SPACE, SYMBOL, CAPITAL, MARK = range(5)


class Characters:
    """Classes of characters; those beyond the first 65,535 count as other ones."""

    def __init__(self):
        kinds = {"Lu": CAPITAL, "Lt": CAPITAL}
        names = [unicodedata.category(chr(i)) for i in range(0xFFFF)]
        self.table = np.array([MARK if n[0] in "PS" else kinds.get(n, OTHER) for n in names] + [OTHER], "uint8")
        self.table[[0x20, *range(0x09, 0x0E)]] = SPACE
        self.table[[ord(c) for c in SYMBOLS]] = SYMBOL

    def count(self, text: str) -> np.ndarray:
        total = np.zeros(5, "int64")
        for at in range(0, len(text), 1_000_000):
            codes = np.frombuffer(text[at:at + 1_000_000].encode("utf-32-le", "surrogatepass"), "uint32")
            total += np.bincount(self.table[np.minimum(codes, 0xFFFF)], minlength=5)
        return total


def repeated(words: list[bytes], width: int) -> tuple[int, int]:
    """(distinct words, words that stand in a run of `width` words found twice or more)."""
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), "int64", len(words))
    m = len(ids) - width + 1
    if m < 2:
        return len(number), 0
    run, size = ids[:m], len(number)
    for i in range(1, width):
        if size > 2**62 // len(number):  # number the runs so far anew, before they outgrow a long
            run = np.unique(run, return_inverse=True)[1]
            size = int(run.max()) + 1
        run, size = run * len(number) + ids[i:i + m], size * len(number)
    _, place, count = np.unique(run, return_inverse=True, return_counts=True)
    twice = count[place] > 1
    return len(number), int((np.convolve(twice, np.ones(width, "int64")) > 0).sum()) if twice.any() else 0


def describe(text: str | None, characters: Characters, width: int = 5) -> tuple[int, ...]:
    """The COUNTS of a text. Words are separated by ASCII white space, lines by newlines."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0,) * len(COUNTS)
    kinds = characters.count(text)
    lines = [line for line in data.split(b"\n") if line.strip()]
    distinct, repeats = repeated(words, width)
    return (len(words), len(text) - int(kinds[SPACE]), int(kinds[SYMBOL]), len(lines) - len(set(lines)), repeats,
            len(lines), distinct, int(kinds[CAPITAL]), int(kinds[MARK]))


def text_counts(docs: DataFrame, keys: list[str]) -> DataFrame:
    """(*keys, *COUNTS) of every document; a null text has no words."""
    def count(batches):
        characters = Characters()
        for batch in batches:
            rows = [describe(text.as_py(), characters) for text in batch.column(len(keys))]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keys)], *columns], [*keys, *COUNTS])

    types = ", ".join(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    return docs.select(*keys, "text").mapInArrow(count, types + "".join(f", {c} long" for c in COUNTS))


def features() -> dict[str, tuple[Column, float]]:
    """Transformed statistics and the least spread that each is taken to have, so that a group of
    equal values doesn't make every other value an outlier."""
    per_char = lambda c: F.sqrt(F.col(c) / F.col("word_chars"))
    return {
        "length": (F.log("n_words"), 0.5),
        "word_length": (F.log(F.col("word_chars") / F.col("n_words")), 0.1),
        "symbols": (per_char("n_symbols"), 0.05),
        "capitals": (per_char("n_capitals"), 0.05),
        "marks": (per_char("n_marks"), 0.05),
        "repeats": (F.col("n_repeat_words") / F.col("n_words"), 0.05),
        "distinct": (F.log("n_distinct") / F.log("n_words"), 0.03),
        "repeated_lines": (F.col("n_dup_lines") / F.col("n_lines"), 0.05),
    }


def chi_square(x: float, degrees: int) -> float:
    """Share of the chi-square distribution below x."""
    a, half = degrees / 2, x / 2
    term = total = 1 / a
    for i in range(1, 2000):
        term *= half / (a + i)
        total += term
    return total * math.exp(-half + a * math.log(half) - math.lgamma(a)) if half > 0 else 0.0


def chi_square_quantile(share: float, degrees: int) -> float:
    low, high = 0.0, 400.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle, degrees) < share else (low, middle)
    return high


def squared_distance(size: int) -> Column:
    """Squared Mahalanobis distance of `x` from `centre`, with `axes` the rows of a triangular inverse root."""
    return sum((c * c for c in coordinates(size)), F.lit(0.0))


def coordinates(size: int) -> list[Column]:
    off = [F.get("x", F.lit(i)) - F.get("centre", F.lit(i)) for i in range(size)]
    return [sum((F.get("axes", F.lit(i * size + j)) * off[j] for j in range(i + 1)), F.lit(0.0)) for i in range(size)]


def group_by_size(counts: DataFrame, by: list[str], least: int) -> DataFrame:
    """Adds `peers`, whose rows are judged together: those equal in all columns of `by`; where they are
    fewer than `least`, what is left over with equal first column, then all that is left over."""
    for depth in range(len(by), -1, -1):
        name = F.to_json(F.struct(F.lit(depth).alias("depth"), *by[:depth]))
        if depth == len(by):
            counts = counts.withColumn("peers", name)
            continue
        small = counts.groupBy("peers").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") < least).drop("size")
        counts = (counts.join(small.withColumn("small", F.lit(True)), "peers", "left")
                  .withColumn("peers", F.when(F.col("small"), name).otherwise(F.col("peers"))).drop("small"))
    return counts


def covariance_minimum(points: DataFrame, spread: list[float], share: float = 0.75, most_steps: int = 20) -> DataFrame:
    """(peers, centre, axes) of the minimum covariance determinant of each group of points (peers, x).

    `share` of a group's rows count, up to the next of many narrow bands of distance. Steps end when no
    determinant falls by more than a thousandth.
    """
    size = len(spread)
    least = np.diag(np.square(spread))
    # A normal distribution, cut to this share, has a covariance smaller by this factor.
    scale = share / chi_square(chi_square_quantile(share, size), size + 2)
    quartiles = points.groupBy("peers").agg(*[F.percentile_approx(F.get("x", F.lit(i)), [0.25, 0.5, 0.75]).alias(f"q{i}")
                                              for i in range(size)])
    start = [F.greatest((F.get(f"q{i}", F.lit(2)) - F.get(f"q{i}", F.lit(0))) / 1.349, F.lit(s)) for i, s in enumerate(spread)]
    model = quartiles.select("peers", F.array(*[F.get(f"q{i}", F.lit(1)) for i in range(size)]).alias("centre"),
                             F.array(*[1 / start[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)]).alias("axes"),
                             F.lit(math.inf).alias("volume"), F.lit(True).alias("moved"))
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]

    def next_model(bands: pd.DataFrame) -> pd.DataFrame:
        bands = bands.sort_values("band")
        whole = bands["n"].cumsum().to_numpy()
        kept = bands.iloc[:int(np.searchsorted(whole, share * whole[-1])) + 1]
        n, sums = kept["n"].sum(), np.stack(kept["sums"].to_numpy()).sum(axis=0)
        mean, square = sums[:size] / n, np.zeros((size, size))
        for (i, j), s in zip(pairs, sums[size:]):
            square[i, j] = square[j, i] = s / n
        root = np.linalg.inv(np.array(bands["axes"].iloc[0]).reshape(size, size))
        covariance = scale * root @ (square - np.outer(mean, mean)) @ root.T + least
        volume, before = np.linalg.slogdet(covariance)[1], bands.iloc[:1][["peers", "centre", "axes", "volume"]]
        if volume > before["volume"].iloc[0] - 1e-3:
            return before.assign(moved=False)
        return pd.DataFrame({"peers": before["peers"], "centre": [np.array(before["centre"].iloc[0]) + root @ mean],
                             "axes": [np.linalg.inv(np.linalg.cholesky(covariance)).ravel()], "volume": volume, "moved": True})

    model = written(model, "quality-model")
    for _ in range(most_steps):
        near = points.join(model, "peers").select("peers", F.array(*coordinates(size)).alias("z"))
        at = [F.get("z", F.lit(i)) for i in range(size)]
        band = F.floor(16 * F.log2(sum((c * c for c in at), F.lit(1e-9))))
        sums = near.groupBy("peers", band.alias("band")).agg(
            F.count(F.lit(1)).alias("n"), F.array(*[F.sum(c) for c in at], *[F.sum(at[i] * at[j]) for i, j in pairs]).alias("sums"))
        model = written(sums.join(model.drop("moved"), "peers").groupBy("peers").applyInPandas(next_model, model.schema), "quality-model")
        if not model.agg(F.max("moved")).first()[0]:
            break
    return model.select("peers", "centre", "axes")


def find_unusual(docs: DataFrame, key: str = "doc_id", by=("lang", "source"), least_words: int = 10, least_rows: int = 200,
                 confidence: float = 0.99999) -> DataFrame:
    """(key, *COUNTS, distance, unusual) of every document.

    A document is unusual if its distance would be exceeded by fewer than 1 - `confidence` of normally
    distributed vectors. Texts of fewer than `least_words` words are neither measured nor judged: their distance is null and
    they are not unusual. The same holds where fewer than `least_rows` rows are left over to be judged together. Null
    languages and sources form groups of their own; repeated rows come back as often as they occur.
    """
    parts = [F.col(c).alias(f"by{i}") for i, c in enumerate(by)]
    names = [f"by{i}" for i in range(len(by))]
    counts = written(text_counts(docs.select(F.col(key).alias("key"), *parts, "text"), ["key", *names]), "text-counts")
    columns = features()
    x = F.when(F.col("n_words") >= least_words, F.array(*[c.cast("double") for c, _ in columns.values()]))
    judged = group_by_size(counts.where(F.col("n_words") >= least_words), names, least_rows)
    points = written(judged.select("peers", *names, x.alias("x")), "text-features")
    large = points.groupBy("peers").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_rows).select("peers")
    model = covariance_minimum(points.select("peers", "x").join(large, "peers", "left_semi"), [s for _, s in columns.values()])
    groups = points.select("peers", *names).distinct().join(model, "peers")
    limit = chi_square_quantile(confidence, len(columns))
    same = [F.col(f"c.{n}").eqNullSafe(F.col(f"m.{n}")) for n in names]
    found = counts.withColumn("x", x).alias("c").join(groups.alias("m"), same, "left")
    distance = F.when(F.col("x").isNotNull(), F.sqrt(squared_distance(len(columns))))
    return (found.select(F.col("c.key").alias(key), *COUNTS, distance.alias("distance"))
            .withColumn("unusual", F.coalesce(F.col("distance") > math.sqrt(limit), F.lit(False))))
