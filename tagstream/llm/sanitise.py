"""Find personal data and the words that give it away, in built-in functions only.

Patterns find addresses and numbers. Where the corpus shows that a word stands mostly beside
one such value, the word itself discloses it: given the word, the value is far more
likely than before. Such words are found in every document and removed like the values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tagstream.llm.tables import written


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern and a cheap sign that a text may hold it.

    Repetitions are possessive: they match the same text as greedy ones here and need no
    stack for long runs. A match begins only where a run of its characters does, or where the last match
    ended, so that a long run is read once and not again from each of its characters.
    """

    name: str
    pattern: str
    sign: str


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    # Only runs of at least 13 digits can be card numbers.
    Kind("card", r"(?=(?:[0-9][\x20-]?){12}[0-9])[0-9]++(?:[\x20-][0-9]++)*+", ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
)
TERM = "term"
WORD = r"\p{L}+"
# Characters on either side of a value in which words count as standing beside it.
BESIDE = 80


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def located(text: Column, pattern: Column, kind: str) -> Column:
    """Every match as (kind, start, end, value), from the lengths of the matches and of what is between them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind: string, start: int, end: int, value: string>>")
                     .alias("found"))

    def step(done: Column, part: Column) -> Column:
        begin = done.at + F.length(part.before)
        end = begin + F.length(part.match)
        return F.struct(end.alias("at"), F.array_append(done.found, F.struct(
            F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), part.match.alias("value"))).alias("found"))

    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    return F.when(F.rlike(text, pattern), F.aggregate(F.zip_with(pieces, matches, lambda a, b: F.struct(
        a.alias("before"), b.alias("match"))), start, step, lambda done: done.found)).otherwise(start.found)


def personal_data(text: Column) -> Column:
    """The valid matches of all kinds, by kind in the order of KINDS and then by start."""
    def of(kind: Kind) -> Column:
        own = F.filter(located(text, F.lit(kind.pattern), kind.name), lambda s: is_valid(kind.name, s.value))
        return F.when(F.contains(text, F.lit(kind.sign)), own)

    return F.flatten(F.filter(F.array(*map(of, KINDS)), lambda own: own.isNotNull()))


def words_beside_values(found: DataFrame) -> DataFrame:
    """(term, value, n, beside, contexts): how often a word stands beside a value, and in how many different contexts.

    `n` counts each use of a word once for a value, and `beside` once for all values near it:
    its sum over the values is how many uses of the word stand beside any value.
    """
    def near(side: Column, cut: str) -> Column:
        # One character more than counts shows whether the word at the far end is cut; a cut word is no word.
        return F.when(F.length(side) > BESIDE, F.regexp_replace(side, cut, "")).otherwise(side)

    def words_near(s: Column) -> Column:
        def words(side: Column, at: Column) -> Column:
            return F.transform(located(side, F.lit(WORD), TERM), lambda w: F.struct(
                (at + w.start).alias("place"), s.value.alias("value"), F.xxhash64(s.left, s.right).alias("context"),
                w.value.alias("term")))

        return F.concat(words(s.left, s.start - F.length(s.left)), words(s.right, s.end))

    sides = found.select(F.transform("spans", lambda s: F.struct(
        s.value.alias("value"), s.start.alias("start"), s.end.alias("end"),
        near(F.substring("text", F.greatest(F.lit(1), s.start - BESIDE), F.least(F.lit(BESIDE + 1), s.start)),
             r"^\p{L}+").alias("left"),
        near(F.substring("text", s.end + 1, F.lit(BESIDE + 1)), r"\p{L}+$").alias("right"))).alias("sides"))
    uses = sides.select(F.sort_array(F.flatten(F.transform("sides", words_near))).alias("uses"))

    def counted(use: Column, i: Column) -> Column:
        before = F.get("uses", i - 1)
        other_place = (i == 0) | (use.place != before.place)
        return F.struct(use.term.alias("term"), use.value.alias("value"), use.context.alias("context"),
                        (other_place | (use.value != before.value)).cast("long").alias("n"),
                        other_place.cast("long").alias("beside"))

    return (uses.select(F.inline(F.transform("uses", counted)))
            .groupBy("term", "value", "context").agg(F.sum("n").alias("n"), F.sum("beside").alias("beside"))
            .groupBy("term", "value").agg(F.sum("n").alias("n"), F.sum("beside").alias("beside"),
                                          F.count(F.lit(1)).alias("contexts")))


def find_personal_data(docs: DataFrame, least_contexts: int = 3, disclosure: float = 0.5,
                       revealed: float = 0.5) -> DataFrame:
    """(doc_id, text, spans): personal data in each document, then the words that disclose it.

    A word discloses a value if it stands beside it in `least_contexts` different contexts, if at
    least the share `disclosure` of all its uses in the corpus do, and if it tells at least the share
    `revealed` of the value's own information. That information is the log of how seldom any word of the
    corpus stands beside the value; the word tells how much likelier the value is beside it.
    Spans are (kind, start, end, value) in code points. A null text counts as
    empty and has no spans; repeated rows come back as often as they occur.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.withColumn("spans", personal_data(F.col("text")))
    pairs = written(words_beside_values(found.where(F.size("spans") > 0)), "words-beside-values")
    # A word with too many uses beside other values is ruled out before the corpus is read for all its uses.
    beside = pairs.groupBy("term").agg(F.sum("beside").alias("beside"))
    candidates = written(pairs.drop("beside").where(F.col("contexts") >= least_contexts).join(beside, "term")
                         .where(F.col("n") >= disclosure * F.col("beside")).drop("beside"), "disclosing-candidates")
    # The written candidates have a known size, so a short list is broadcast and a long one is not.
    uses = written(text.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("term"))
                   .join(candidates.select("term").distinct(), "term")
                   .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("uses")), "candidate-uses")
    totals = uses.groupBy("term").agg(F.sum("uses").alias("uses"))
    values = pairs.groupBy("value").agg(F.sum("n").alias("value_n"))
    everything = text.agg(F.sum(F.size(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("all_n"))
    own_bits = F.log2(F.col("all_n") / F.col("value_n"))
    disclosing = (candidates.join(totals, "term").join(values, "value").crossJoin(F.broadcast(everything))
                  .where((F.col("n") >= disclosure * F.col("uses"))
                         & (own_bits + F.log2(F.col("n") / F.col("uses")) >= revealed * own_bits))
                  .select("term").distinct())
    own = written(uses.join(disclosing, "term").groupBy("doc_id").agg(F.concat(
        F.lit(r"(?<!\p{L})(?:"), F.array_join(F.array_sort(F.collect_set("term")), "|"), F.lit(r")(?!\p{L})"))
        .alias("pattern")), "disclosing-words")
    terms = F.when(F.col("pattern").isNotNull(), located(F.col("text"), F.col("pattern"), TERM))
    return found.join(own, "doc_id", "left").select(
        "doc_id", "text", F.when(terms.isNull(), F.col("spans")).otherwise(F.concat("spans", terms)).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans are replaced as one, named by the first."""
    # Of spans with the same start the longest comes first: an address before a name within it.
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), (-s.end).alias("before"), s.end.alias("end"), s.kind.alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        kept = F.concat(done.out, F.substring(text, done.at + 1, s.start - done.at), F.lit("["), s.kind, F.lit("]"))
        return F.when(s.start >= done.at, F.struct(s.end.alias("at"), kept.alias("out"))).otherwise(
            F.struct(F.greatest(done.at, s.end).alias("at"), done.out.alias("out")))

    return F.aggregate(ordered, start, step, lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))))
