"""Tokenisers over post text, all built-in regular-expression functions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Runs of white space (space, tab, newline, carriage return, form feed, vertical tab).
WHITESPACE_REGEX = r"[ \t\n\x0B\f\r]+"
# Maximal runs of Unicode letters and decimal digits.
LETTER_DIGIT_REGEX = r"[\p{L}\p{Nd}]+"
# An account mention: '@' and a handle of ASCII letters, digits and underscores.
MENTION_REGEX = r"@([A-Za-z0-9_]+)"


def words(text: Column) -> Column:
    """Lower-cased words split on white space; punctuation stays part of a word."""
    return F.array_remove(F.split(F.lower(text), WHITESPACE_REGEX, -1), "")


def letter_digit_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of letters and digits, so '#ai' and 'AI!' both give 'ai'."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_DIGIT_REGEX), 0)


def mentions(text: Column) -> Column:
    """Mentioned handles, lower-cased, without the '@', one entry per occurrence.

    Handles are ASCII without spaces, so joining them with a space, lower-casing
    and splitting again is exact, and keeps the expression free of lambdas (which
    would stop whole-stage code generation).
    """
    joined = F.array_join(F.regexp_extract_all(text, F.lit(MENTION_REGEX), 1), " ")
    return F.array_remove(F.split(F.lower(joined), " ", -1), "")


def phrase_words(phrase: Column) -> Column:
    """Distinct lower-cased words of a tracking phrase."""
    return F.array_distinct(F.array_remove(F.split(F.lower(phrase), WHITESPACE_REGEX, -1), ""))
