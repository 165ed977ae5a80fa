"""Quality statistics against plain counting, and robust outliers against planted and labelled ones."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagstream.llm.jobs import documents_by_quality
from tagstream.llm.quality import Characters, chi_square, chi_square_quantile, covariance_minimum, describe, find_unusual
from tagstream.sources.tables import read_table

# Made-up texts with odd white space, repeats and characters beyond the first plane.
TEXTS = ["", " \n\t ", "one", "a b c d e a b c d e f", "x " * 30, "same line\n\nsame line\nsame line \n \nother", "A#b *c|\x0bd\x1fe f",
         "\U0001F600 \U0001F600 ok\r\nok", "a b c d e\nf a b c d e g a b c d", "\ud800 lone", "<p>|&%$</p>", "w1 w2 w3 w4 w5 w6 " * 3]


def plain(text):
    """The contractual counts, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(runs)
    inside = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(inside))


def test_counts_equal_plain_counting():
    characters = Characters()
    for text in [*TEXTS, None]:
        assert describe(text, characters)[:5] == plain(text), repr(text)


def test_runs_of_many_different_words_are_counted_exactly():
    words = [f"w{i}" for i in range(9000)]
    text = " ".join(words + words[100:108])
    assert describe(text, Characters())[:5] == (9008, *describe(text, Characters())[1:4], 16)


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_query_equals_plain_counting(spark, request, which):
    folder = request.getfixturevalue(which)
    found = {r.doc_id: r for r in documents_by_quality(spark, folder).collect()}
    docs = read_table(spark, folder, "documents").collect()
    assert len(docs) == len(found)
    for doc in docs:
        r, expected = found[doc.doc_id], plain(doc.text)
        assert r[1:6] == expected
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)


def test_chi_square_has_its_known_quantiles():
    for share, degrees, expected in ((0.95, 8, 15.507), (0.999, 8, 26.124), (0.5, 1, 0.4549), (0.99, 10, 23.209)):
        assert chi_square_quantile(share, degrees) == pytest.approx(expected, rel=1e-3)
        assert chi_square(expected, degrees) == pytest.approx(share, abs=1e-3)


def test_junk_in_a_fifth_of_a_group_does_not_move_its_centre(spark):
    """Two made-up groups of normal points, one with a far cluster that would bend a plain covariance."""
    draw = np.random.default_rng(5)
    root = np.array([[2.0, 0, 0], [1, 1, 0], [0.5, 0.2, 0.3]])
    rows = []
    for name, at, junk in (("a", [0, 0, 0], 800), ("b", [5, -3, 1], 0)):
        clean = draw.normal(size=(3200, 3)) @ root.T + at
        rows += [(name, p.tolist()) for p in np.vstack([clean, draw.normal(size=(junk, 3)) * 0.1 + [30, -30, 30]])]
    model = covariance_minimum(spark.createDataFrame(rows, "peers string, x array<double>"), [0.01] * 3)
    for name, centre, axes in model.collect():
        inverse = np.array(axes).reshape(3, 3)
        found = np.linalg.inv(inverse.T @ inverse)
        np.testing.assert_allclose(centre, [0, 0, 0] if name == "a" else [5, -3, 1], atol=0.2)
        np.testing.assert_allclose(found, root @ root.T, atol=0.8, rtol=0.35)


def test_labelled_junk_is_unusual_and_clean_documents_stay(spark, sf_medium):
    found = find_unusual(read_table(spark, sf_medium, "documents")).where("n_words >= 10")
    share = {r.quality: r.share for r in found.join(read_table(spark, sf_medium, "labels"), "doc_id")
             .groupBy("quality").agg(F.avg(F.col("unusual").cast("int")).alias("share")).collect()}
    assert share[0] > 0.9 and share[1] < 0.03


def test_odd_rows_have_defined_results(spark):
    """Made-up rows: nulls in any column, repeated rows, clashing column names, too few to judge, no rows."""
    schema = "doc_id string, text string, lang string, source string, x int, n_words int, peers string"
    text = "ten words are just enough to be measured and judged here"
    rows = [("a", text, None, None, 1, 1, ""), ("a", text, None, None, 1, 1, ""), (None, None, "en", None, None, None, None),
            ("b", "", "en", "s", 1, 1, "")]
    df = spark.createDataFrame(rows, schema)
    found = find_unusual(df)
    assert sorted((str(r.doc_id), r.n_words, r.distance, r.unusual) for r in found.collect()) == [
        ("None", 0, None, False), ("a", 11, None, False), ("a", 11, None, False), ("b", 0, None, False)]
    assert [r.distance is None for r in find_unusual(df, least_rows=2).where("n_words > 0").collect()] == [False, False]
    assert find_unusual(df.where("false")).collect() == []
