"""Fingerprints of documents by consistent weighted sampling, in built-in functions only.

Each distinct word weighs as often as it occurs. Its weight is dealt to many bins in numbered
units. In each bin every word draws a sample from gamma-distributed numbers that depend on the word and bin
alone: a level at or below its weight there, and a rank. The word with the least rank is picked with its level.
Two documents pick the same in a bin with the probability of their generalised Jaccard
similarity, the sum of the smaller weights over the sum of the larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

def units(word: Column, weight: Column) -> Column:
    """The units of a word's weight, numbered from 1: the bin in 7 bits, then 56 random bits of the word in that bin."""
    def of(i: Column) -> Column:
        place = F.shiftrightunsigned(F.xxhash64(word, i), 57)
        return F.shiftleft(place, 56) + F.shiftrightunsigned(F.xxhash64(word, place), 8)

    return F.transform(F.sequence(F.lit(1), weight), of)


def run_starts(array: str) -> Column:
    """Where each run of equal entries begins in a sorted array column."""
    return F.filter(F.transform(array, lambda x, i: F.when((i == 0) | (x != F.get(array, i - 1)), i)), lambda i: i.isNotNull())


def sampled(unit: Column, weight: Column) -> Column:
    """The sample of a word in a bin: the bin in 7 bits, the rank in 32, and the word with its level in 24."""
    def uniform(bits: Column, shift: int, n: int) -> Column:
        return (F.shiftrightunsigned(bits, shift).bitwiseAND((1 << n) - 1) + 0.5) / float(1 << n)

    # r and c follow the gamma distribution with shape 2, b is uniform.
    more = F.xxhash64(unit)
    r, c, b = -F.ln(uniform(unit, 38, 18) * uniform(unit, 20, 18)), -F.ln(uniform(more, 32, 32) * uniform(more, 0, 32)), uniform(unit, 0, 20)

    def pick(level: Column) -> Column:
        # The logarithm of the rank always lies between -128 and 128.
        rank = F.floor((F.ln(c) - r * (level - b + 1) + 128) * float(1 << 24))
        return (F.shiftleft(F.shiftright(unit, 56), 56) + F.shiftleft(rank, 24)
                + (unit.bitwiseXOR(level * 0x9E3779B1)).bitwiseAND((1 << 24) - 1))

    return F.when(weight == 1, pick(F.lit(0).cast("long"))).otherwise(pick(F.floor(F.ln(weight) / r + b)))


def with_fingerprint(df: DataFrame, text: str, into: str) -> DataFrame:
    """df with the column `into`: the picks of `text`, an array of (bin, pick) numbers by bin.

    Words are separated by blanks. A null or empty text has no picks; equal texts have equal picks.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")
    # Each step is a column of its own, so that the next can refer to it many times.
    codes, starts, dealt, runs, picks = (f"_{into}_{c}" for c in ("codes", "starts", "units", "runs", "picks"))

    def until_next(places: str, array: str, at: Column, i: Column) -> Column:
        return F.coalesce(F.get(places, i + 1), F.size(array)) - at

    return (df.withColumn(codes, F.sort_array(F.transform(words, lambda w: F.xxhash64(w))))
            .withColumn(starts, run_starts(codes))
            .withColumn(dealt, F.sort_array(F.flatten(F.transform(starts, lambda at, i: units(
                F.get(codes, at), until_next(starts, codes, at, i))))))
            .withColumn(runs, run_starts(dealt))
            .withColumn(picks, F.sort_array(F.transform(F.array_distinct(dealt), lambda unit, i: sampled(
                unit, until_next(runs, dealt, F.get(runs, i), i)))))
            .withColumn(into, F.transform(F.filter(picks, lambda p, i: (i == 0) | (
                F.shiftright(p, 56) != F.shiftright(F.get(picks, i - 1), 56))),
                lambda p: F.shiftleft(F.shiftright(p, 56), 24) + p.bitwiseAND((1 << 24) - 1)))
            .drop(codes, starts, dealt, runs, picks))


def likeness(a: Column, b: Column) -> Column:
    """Share of the bins used by either fingerprint in which both picked the same; 1 if both are empty."""
    same = F.size(F.array_intersect(a, b))
    bins = F.size(F.array_union(F.transform(a, lambda p: F.shiftright(p, 24)), F.transform(b, lambda p: F.shiftright(p, 24))))
    return F.when(bins == 0, F.lit(1.0)).otherwise(same / bins)


def as_text(fingerprint: Column) -> Column:
    """The picks in hexadecimal, joined."""
    return F.array_join(F.transform(fingerprint, lambda p: F.lower(F.hex(p))), "-")
