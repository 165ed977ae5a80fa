"""Label the words of mixed-language text with a linear-chain conditional random field.

Each word gets scores from its affixes, letter trigrams and the word itself; learned
transitions tie neighbouring words. Forward-backward gives every word's language
probabilities, and their mean over a text tells its main language.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.tables import part_of

UNDETERMINED = "und"
# Features share this many weight rows, found by hashing.
ROW_BITS = 18
# Characters whose words are labelled together; a longer text is labelled on its own.
TOGETHER = 1 << 20


# Tables made once. A plain dictionary travels with the tasks, which a cached function does not.
MADE: dict[str, np.ndarray] = {}


def is_letter() -> np.ndarray:
    """Whether each code point is a letter by its Unicode category; numbers such as one half are none."""
    if "letters" not in MADE:
        MADE["letters"] = np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)
    return MADE["letters"]


def multipliers() -> np.ndarray:
    """Odd factors: one for each kind of feature, then one for each letter's place in a word."""
    if "factors" not in MADE:
        MADE["factors"] = np.random.default_rng(3).integers(1, 2**63, 4 + 64, dtype="uint64") | np.uint64(1)
    return MADE["factors"]


@dataclass
class Words:
    """The words of a text. Word i has the features rows[begins[i]:begins[i + 1]]."""

    rows: np.ndarray
    begins: np.ndarray
    starts: np.ndarray


def read_words(text: str) -> Words:
    """Each word's weight rows: its letter trigrams, its first and last three letters, and the word itself."""
    points = np.frombuffer(f"  {text}  ".encode("utf-32-le", "surrogatepass"), "<u4")
    inside = is_letter()[points]
    letters = np.where(inside, points, 0).astype("uint64")
    at = np.flatnonzero(inside)
    starts, ends = at[~inside[at - 1]], at[~inside[at + 1]]
    counts = ends - starts + 1
    firsts = np.cumsum(counts) - counts

    def code(one: np.ndarray, two: np.ndarray, three: np.ndarray) -> np.ndarray:
        return one | two << np.uint64(21) | three << np.uint64(42)

    second, last_but_one = letters[starts + 1], letters[ends - 1]
    factors = multipliers()
    place = np.arange(len(at)) - np.repeat(firsts, counts)
    whole = letters[at] * factors[4 + place % 64]
    kinds = [code(letters[starts], second, letters[starts + 2] * (second > 0)),
             code(letters[ends], last_but_one, letters[ends - 2] * (last_but_one > 0)),
             np.add.reduceat(whole, firsts) if len(at) else whole]
    begins = firsts + 3 * np.arange(len(starts))
    rows = np.empty(len(at) + 3 * len(starts), "int64")

    def row(codes: np.ndarray, kind: int) -> np.ndarray:
        mixed = (codes ^ codes >> np.uint64(32)) * factors[kind]
        return (mixed >> np.uint64(64 - ROW_BITS)).astype("int64")

    for kind, codes in enumerate(kinds):
        rows[begins + kind] = row(codes, kind)
    rows[np.repeat(begins + 3, counts) + place] = row(code(letters[at - 1], letters[at], letters[at + 1]), 3)
    return Words(rows, np.append(begins, len(rows)), starts - 2)


@dataclass
class LanguageModel:
    """Weights of a fitted field: a row for each hash of a feature, and one per pair of languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """One row of language scores per word, the sum of its features' weights."""
        return np.add.reduceat(self.weights[rows], begins[:-1], axis=0)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     pairs: np.ndarray | None = None) -> np.ndarray:
    """Language probabilities of every word of many sequences laid end to end.

    All sequences advance together, longest first, so one step handles the n-th word
    of each; these words lie side by side. `pairs`, if given, gathers the expected number
    of each transition.
    """
    order = np.argsort(-lengths, kind="stable")
    nth = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    active = np.bincount(nth) if len(nth) else nth
    cuts = np.concatenate([[0], np.cumsum(active)])
    place = cuts[nth] + np.repeat(rank, lengths)
    move = np.exp(transitions - transitions.max(initial=0))
    forward = np.empty((len(scores), len(move)))
    forward[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit, backward, each = forward.copy(), np.ones_like(forward), np.ones(len(move))
    steps = list(zip(cuts.tolist(), active.tolist()))
    for t, (at, n) in enumerate(steps):
        own = forward[at:at + n]
        if t:
            before = steps[t - 1][0]
            own *= forward[before:before + n] @ move
        own /= (own @ each)[:, None]
    for (at, _), (after, n) in zip(steps[-2::-1], steps[:0:-1]):
        ahead = emit[after:after + n] * backward[after:after + n]
        own = ahead @ move.T
        backward[at:at + n] = own / (own @ each)[:, None]
        if pairs is not None:
            total = (forward[at:at + n] * own) @ each
            pairs += move * ((forward[at:at + n] / total[:, None]).T @ ahead)
    forward *= backward
    forward /= (forward @ each)[:, None]
    return forward[place]


@dataclass
class Batch:
    """Training sequences with everything that stays the same from epoch to epoch."""

    labels: np.ndarray
    lengths: np.ndarray
    place: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    touched: np.ndarray
    row: np.ndarray
    moves: np.ndarray


def make_batch(sequences: list[tuple[np.ndarray, np.ndarray]], words: Words, size: int) -> Batch:
    """Each different word of the sequences, and each of their features, is handled once."""
    labels, numbers = (np.concatenate(c) for c in zip(*sequences))
    lengths = np.array([len(own) for own, _ in sequences])
    distinct, place = np.unique(numbers, return_inverse=True)
    counts = np.diff(words.begins)[distinct]
    begins = np.concatenate([[0], np.cumsum(counts)])
    rows = words.rows[np.repeat(words.begins[distinct] - begins[:-1], counts) + np.arange(begins[-1])]
    touched, row = np.unique(rows, return_inverse=True)
    to = np.setdiff1d(np.arange(1, len(labels)), np.cumsum(lengths))
    moves = np.zeros((size, size))
    np.add.at(moves, (labels[to - 1], labels[to]), 1)
    return Batch(labels, lengths, place, rows, begins, touched, row, moves)


def fit(texts: list[tuple[str, str]], epochs: int = 12, batch: int = 200, piece: int = 12,
        rate: float = 0.5, seed: int = 5, sequences_each: int = 6000) -> LanguageModel:
    """Fit the field to (text, language) pairs.

    At most `sequences_each` training sequences are drawn for each language, from all lines of its texts.
    They join pieces of up to `piece` words, three in four times from the same
    language, so that the transitions see both steady and switching text. Features of words that
    occur only once keep no weight.
    """
    draw = np.random.default_rng(seed)
    languages = sorted({language for _, language in texts})
    number = {language: i for i, language in enumerate(languages)}
    by_language: list[list[list[str]]] = [[] for _ in languages]
    for text, language in texts:
        for line in text.lower().split("\n"):
            words = "".join(c if c.isalpha() else " " for c in line).split()
            by_language[number[language]] += [words[i:i + piece] for i in range(0, len(words), piece)]
    sequences = []
    for first, own in enumerate(by_language):
        for i in draw.permutation(len(own))[:sequences_each].tolist():
            parts, language = [(first, own[i])], first
            for _ in range(2):
                if draw.random() < 0.25:
                    language = int(draw.integers(len(languages)))
                if by_language[language]:
                    some = by_language[language]
                    parts.append((language, some[int(draw.integers(len(some)))]))
            sequences.append(parts)
    uses = Counter(w for parts in sequences for _, own in parts for w in own)
    words, word_number = read_words(" ".join(uses)), {w: i for i, w in enumerate(uses)}
    seen = np.bincount(words.rows, np.repeat(list(uses.values()), np.diff(words.begins)), 1 << ROW_BITS)
    ready = [(np.array([y for y, own in parts for _ in own], "int64"),
              np.array([word_number[w] for _, own in parts for w in own], "int64")) for parts in sequences]
    shuffled = draw.permutation(len(ready)).tolist()
    batches = [make_batch([ready[i] for i in shuffled[at:at + batch]], words, len(languages))
               for at in range(0, len(ready), batch)]
    model = LanguageModel(languages, np.zeros((1 << ROW_BITS, len(languages))), np.zeros((len(languages),) * 2))
    squares, square_moves = np.full_like(model.weights, 1e-2), np.full_like(model.transitions, 1e-2)
    for _ in range(epochs):
        for i in draw.permutation(len(batches)).tolist():
            b, expected = batches[i], np.zeros_like(model.transitions)
            found = forward_backward(model.scores(b.rows, b.begins)[b.place], b.lengths, model.transitions, expected)
            error = np.eye(len(languages))[b.labels] - found
            of_word = [np.bincount(b.place, e, len(b.begins) - 1) for e in error.T]
            counts = np.diff(b.begins)
            slope = np.stack([np.bincount(b.row, np.repeat(e, counts), len(b.touched)) for e in of_word], axis=1)
            slope = (slope / batch - 1e-6 * model.weights[b.touched]) * (seen[b.touched] > 1)[:, None]
            squares[b.touched] += slope**2
            model.weights[b.touched] += rate * slope / np.sqrt(squares[b.touched])
            slope_moves = (b.moves - expected) / batch
            square_moves += slope_moves**2
            model.transitions += 0.1 * rate * slope_moves / np.sqrt(square_moves)
    model.weights = model.weights.astype("float32")
    return model


def fit_on_sample(docs: DataFrame, per_language: int = 600, example_chars: int = 4000) -> LanguageModel:
    """Fit on about `per_language` documents of each value of `lang`, drawn by a hash of doc_id.

    Of a longer text, `example_chars` characters from a drawn place are the example; predictions read whole texts. Rows without text or lang are no examples. The sample is bounded so that fitting takes the same
    time for any number of documents.
    """
    labelled = docs.where("text is not null and lang is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    sample = labelled.where(drawn).select("doc_id", part_of(F.col("text"), example_chars).alias("text"), "lang").collect()
    return fit([(r.text, r.lang) for r in sorted(sample, key=lambda r: (r.doc_id, r.text))])


class Labeller:
    """Applies a model to batches of texts."""

    def __init__(self, model: LanguageModel):
        self.model = model

    def label(self, texts: list[str | None]) -> Iterator[tuple[str, float, list[dict]]]:
        """Main language, its share, and runs of words in one language, per text."""
        together, size = [], 0
        for text in texts:
            if together and size + len(text or "") > TOGETHER:
                yield from self.label_together(together)
                together, size = [], 0
            together.append((text or "").lower())
            size += len(together[-1])
        yield from self.label_together(together)

    def label_together(self, texts: list[str]) -> Iterator[tuple[str, float, list[dict]]]:
        """As `label`, for lower-case texts; each line is a sequence of its own."""
        joined, languages = "\n".join(texts), self.model.languages
        words = read_words(joined)
        if not len(words.starts) or not languages:
            yield from ((UNDETERMINED, 0.0, []) for _ in texts)
            return
        lines = np.flatnonzero(np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4") == ord("\n"))
        lengths = np.diff(np.searchsorted(words.starts, lines), prepend=0, append=len(words.starts))
        found = forward_backward(self.model.scores(words.rows, words.begins), lengths[lengths > 0], self.model.transitions)
        best, total = found.argmax(axis=1), np.concatenate([np.zeros((1, len(languages))), found.cumsum(axis=0)])
        begin = 0
        for end in np.searchsorted(words.starts, np.cumsum([len(text) + 1 for text in texts])).tolist():
            if begin == end:
                yield UNDETERMINED, 0.0, []
                continue
            shares = (total[end] - total[begin]) / (end - begin)
            cuts = [0, *(np.flatnonzero(np.diff(best[begin:end])) + 1).tolist(), end - begin]
            runs = [{"lang": languages[best[begin + a]], "start": a, "end": b} for a, b in zip(cuts, cuts[1:])]
            top = int(shares.argmax())
            yield languages[top], float(min(1.0, max(0.0, shares[top]))), runs
            begin = end


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, runs): main language, mean probability, and runs of words by language.

    Runs are (lang, start, end) in word numbers. A null text or one without letters is
    `und` with score 0 and no runs. Other columns are never read; repeated rows come
    back as often as they occur.
    """
    runs = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    types, names = [pa.int64(), pa.string(), pa.float64(), runs], ["doc_id", "lang_pred", "score", "runs"]

    def label(batches):
        labeller = Labeller(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 400):
                doc_ids, texts = (batch.column(i).slice(at, 400).to_pylist() for i in (0, 1))
                columns = zip(*((doc_id, *found) for doc_id, found in zip(doc_ids, labeller.label(texts))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, lang_pred string, score double, runs array<struct<lang: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float = 0.3) -> DataFrame:
    """The documents whose language the model can tell, with all their columns."""
    at_text = docs.columns.index("text")

    def keep(batches):
        labeller = Labeller(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 400):
                part = batch.slice(at, 400)
                found = labeller.label(part.column(at_text).to_pylist())
                yield part.filter(pa.array([lang != UNDETERMINED and score >= least_score for lang, score, _ in found]))

    return docs.mapInArrow(keep, docs.schema)
