"""Align the tokens of two tokenizers over the same text and count which ids correspond.

Both token lists cover the same bytes. Where a token of either ends at the same byte, a group ends; ids whose
tokens share a group are linked. Most groups hold one token of each, so their ends run along a diagonal:
exponential probing compares growing slices of both lists of ends at the current shift and jumps over such a
stretch at once. Where the ends part, a short merge finds the next common one, which sets the new shift.

Links are then judged by the whole corpus: in how many documents a pair of ids is linked, and whether
that is the most for its first id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.tables import written

# Neither tokenizer joins a space to what stands before it, so text is cut there and each piece of text is tokenized once.
CUT = re.compile(r"(?<=\S) (?!\Z)")
KEPT_SPACE = re.compile(r"\s | \Z")
MOST_KEPT = 500_000
# How byte-level tokenizers split text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pairs of one group above which they are counted by distinct ids instead of one by one.
MANY_PAIRS = 1_000_000
PAIR_ROWS = 100_000
ROWS = 500


def split_text(text: str | None) -> list[str]:
    """The text between spaces that neither follow white space nor end the text; without text, nothing."""
    if not text:
        return []
    return CUT.split(text) if KEPT_SPACE.search(" " + text) else text.split(" ")


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """A byte-level tokenizer (a `tokenizers` file) and a piece tokenizer (a `sentencepiece` file), each task loads its own."""

    def __init__(self, byte_level: str, pieces: str):
        self.paths, self.kept = (byte_level, pieces), {}

    def __getstate__(self):
        return {"paths": self.paths, "kept": {}}

    @cached_property
    def first(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        found = Tokenizer.from_file(self.paths[0])
        found.encode_special_tokens = True
        return found

    @cached_property
    def fast(self):
        """The same encoder from the same vocabulary, in which ids follow the order of merges."""
        from tiktoken import Encoding

        of = byte_of_character()
        ranks = {bytes(map(of.__getitem__, entry)): i for entry, i in self.first.get_vocab(with_added_tokens=False).items()}
        return Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def second(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=self.paths[1])

    @cached_property
    def lengths(self) -> np.ndarray:
        """Bytes of each id of the byte-level tokenizer, whose entries have one character for every byte."""
        out = np.zeros(self.first.get_vocab_size(), "int64")
        for entry, number in self.first.get_vocab().items():
            out[number] = len(entry)
        return out

    @cached_property
    def pieces(self) -> list[bytes]:
        model = self.second
        return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode("utf-8")
                for i, piece in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]

    @cached_property
    def piece_lengths(self) -> np.ndarray:
        return np.array(list(map(len, self.pieces)), "int64")

    @cached_property
    def kinds(self) -> tuple[str, str]:
        """The smallest types that hold the ids of either tokenizer."""
        return tuple("<u2" if n <= 65536 else "<u4" for n in (len(self.lengths), len(self.pieces)))

    @cached_property
    def written_ids(self) -> list[str]:
        """Every id as text, followed by what comes after it: first ids by ',' or '|', then second ids by ',' or ';'."""
        return [f"{i}{mark}" for n, marks in ((len(self.lengths), ",|"), (len(self.pieces), ",;")) for mark in marks for i in range(n)]

    def encode_first(self, part: str) -> list[int]:
        # The fast encoder takes time by the square of a word's length.
        return self.fast.encode_ordinary(part) if len(part) < 1000 else self.first.encode(part, add_special_tokens=False).ids

    def learn(self, parts: list[str]) -> None:
        """Tokenize and align parts of texts; those whose bytes the piece tokenizer does not give back are kept as None."""
        self.kept.update(dict.fromkeys(parts))
        # The piece tokenizer puts the space before the text itself.
        found = [(part, two) for part, two in zip(parts, self.second.encode(parts, num_threads=1))
                 if b"".join(map(self.pieces.__getitem__, two)) == b" " + part.encode("utf-8")]
        if not found:
            return
        parts, two = zip(*found)
        # No group reaches beyond a part, so all are aligned as one text and cut where the parts end.
        both = [self.encode_first(" " + part) for part in parts], two
        ids = [np.fromiter(chain.from_iterable(x), kind) for x, kind in zip(both, self.kinds)]
        ends = common_ends(np.cumsum(self.lengths[ids[0]]).tolist(), np.cumsum(self.piece_lengths[ids[1]]).tolist())
        columns = []
        for own, x, common in zip(both, ids, ends):
            closes, cuts = np.zeros(len(x), "uint8"), [0, *accumulate(map(len, own))]
            closes[np.array(common) - 1] = 1
            for values in (x, closes):
                data, size = values.tobytes(), values.itemsize
                columns.append([data[size * i:size * j] for i, j in zip(cuts, cuts[1:])])
        self.kept.update(zip(parts, zip(*columns)))

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, bytes, bytes]]:
        """(a, b, closes) of each text: both token lists of a space and the text, and one bit for each token of a, then of b, that
        is set where it closes a group. All are empty if the pieces don't give back the text's bytes."""
        parts = [split_text(t) for t in texts]
        if len(self.kept) > MOST_KEPT:
            self.kept.clear()
        self.learn(list(set().union(*parts).difference(self.kept)))
        for own in parts:
            found = list(map(self.kept.__getitem__, own))
            if not found or None in found:
                yield b"", b"", b""
                continue
            a, closes_a, b, closes_b = map(b"".join, zip(*found))
            yield a, b, np.packbits(np.frombuffer(closes_a + closes_b, "uint8")).tobytes()


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where groups end: numbers of tokens of a and of b up to each common end of two rising lists with equal last end."""
    i = j = 0
    in_a, in_b = [], []
    while i < len(a):
        start, shift, step = i, j - i, 1
        while i < len(a) and a[i:i + step] == b[i + shift:i + shift + step]:
            i, step = i + step, 2 * step
        i = min(i, len(a))
        while step > 1:
            step //= 2
            if i + step <= len(a) and a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        in_a += range(start + 1, i + 1)
        in_b += range(start + shift + 1, i + shift + 1)
        if i == len(a):
            break
        # The ends part here: the next common one closes an irregular group and sets the new shift.
        j = i + shift
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
        in_a.append(i)
        in_b.append(j)
    return in_a, in_b


def linked_pairs(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(codes, times): each pair of ids that share a group, as id * width + id, and how often their tokens do."""
    n_a, n_b = np.diff(in_a, prepend=0), np.diff(in_b, prepend=0)
    pairs = n_a * n_b
    codes, times = [], []
    for g in np.flatnonzero(pairs > MANY_PAIRS).tolist():
        (own, n), (other, m) = (np.unique(x[end - size:end], return_counts=True)
                                for x, end, size in ((a, in_a[g], n_a[g]), (b, in_b[g], n_b[g])))
        codes.append((own[:, None] * width + other).ravel())
        times.append(np.outer(n, m).ravel())
        pairs[g] = 0
    group = np.repeat(np.arange(len(pairs)), pairs)
    within = np.arange(len(group)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    of_a, of_b = np.divmod(within, n_b[group])
    codes.append(a[(in_a - n_a)[group] + of_a] * width + b[(in_b - n_b)[group] + of_b])
    times.append(np.ones(len(group), "int64"))
    found, place = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(place, np.concatenate(times), len(found)).astype("int64")


class Alignment:
    """The aligned tokens of one text, as :meth:`Tokenizers.encode` gives them."""

    def __init__(self, tokenizers: Tokenizers, a: bytes, b: bytes, closes: bytes):
        self.tokenizers = tokenizers
        self.a, self.b = (np.frombuffer(x, kind).astype("int64") for x, kind in zip((a, b), tokenizers.kinds))
        bits = np.unpackbits(np.frombuffer(closes, "uint8"), count=len(self.a) + len(self.b))
        self.in_a, self.in_b = np.flatnonzero(bits[:len(self.a)]) + 1, np.flatnonzero(bits[len(self.a):]) + 1
        self.codes, self.times = linked_pairs(self.a, self.b, self.in_a, self.in_b, len(tokenizers.pieces))

    def text(self) -> str:
        """a1,a2|b1;a3|b2,b3: the ids of each group."""
        n_a, n_b = np.diff(self.in_a, prepend=0), np.diff(self.in_b, prepend=0)
        out = np.zeros(len(self.a) + len(self.b), "int64")
        # A group's tokens of a follow all tokens of b before it, its tokens of b all tokens of a up to it.
        place_a = np.arange(len(self.a)) + np.repeat(self.in_b - n_b, n_a)
        place_b = np.arange(len(self.b)) + np.repeat(self.in_a, n_b)
        size = len(self.tokenizers.lengths)
        out[place_a], out[place_b] = self.a, self.b + 2 * size
        out[place_a[self.in_a - 1]] += size
        out[place_b[self.in_b - 1]] += len(self.tokenizers.pieces)
        return "".join(map(self.tokenizers.written_ids.__getitem__, out.tolist()))[:-1]


def tokenized(docs: DataFrame, tokenizers: Tokenizers, key: str) -> DataFrame:
    """(block, key, a, b, closes): the aligned tokens of every text. A block is what one task has read."""
    def encode(batches):
        block = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                some = batch.slice(at, ROWS)
                found = [pa.array(c, pa.binary()) for c in zip(*tokenizers.encode(some.column(1).to_pylist()))]
                yield pa.RecordBatch.from_arrays([pa.array([block] * some.num_rows, pa.int32()), some.column(0), *found],
                                                 ["block", "key", "a", "b", "closes"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), "text").mapInArrow(encode, f"block int, key {kind}, a binary, b binary, closes binary")


def pair_counts(tokens: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """(block, a, b, n): in how many texts of a block the ids a and b are linked; some rows may share a pair."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return codes, np.bincount(place, np.concatenate([n for _, n in parts]), len(codes)).astype("int64")

    def count(batches) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, list] = {}
        waiting = 0
        for batch in batches:
            for block, *own in zip(*(c.to_pylist() for c in batch.columns)):
                codes = Alignment(tokenizers, *own).codes
                blocks.setdefault(block, []).append((codes, np.ones(len(codes), "int64")))
                waiting += len(codes)
                if waiting > 1_000_000:
                    blocks, waiting = {k: [merged(v)] for k, v in blocks.items()}, 0
        width = len(tokenizers.pieces)
        for block, parts in blocks.items():
            codes, n = merged(parts)
            for at in range(0, len(codes), PAIR_ROWS):
                some = codes[at:at + PAIR_ROWS]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block, "int32")), pa.array((some // width).astype("int32")),
                                                  pa.array((some % width).astype("int32")), pa.array(n[at:at + PAIR_ROWS])],
                                                 ["block", "a", "b", "n"])

    return tokens.select("block", "a", "b", "closes").mapInArrow(count, "block int, a int, b int, n long")


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every document.

    `n_links` counts the pairs of token occurrences that share a group, `count_sum` adds up for each of them how many
    documents link their ids, and `n_best` counts those whose ids are linked in most documents among all pairs of the first id.
    Null and empty texts, and those that the piece tokenizer changes, have no tokens: zeros and an empty string.
    Repeated rows count as documents of their own.

    A block of documents receives the corpus counts of the pairs that occur in it, and no others. So no task holds all
    pairs, and documents move once, without their links.
    """
    tokenizers = Tokenizers(byte_level, pieces)
    tokens = written(tokenized(docs, tokenizers, key), "tokens", codec="zstd")
    found = written(pair_counts(tokens, tokenizers), "linked-pairs")
    totals = written(found.groupBy("a", "b").agg(F.sum("n").alias("total")), "pair-totals")
    most = totals.groupBy("a").agg(F.max("total").alias("most"))
    known = (found.select("block", "a", "b").distinct().join(totals, ["a", "b"]).join(most, "a")
             .select("block", F.lit(False).alias("is_text"), F.struct("a", "b", "total", (F.col("total") == F.col("most")).alias("best"))
                     .alias("pair"), F.lit(None).cast(tokens.schema["key"].dataType).alias("key"),
                     *[F.lit(None).cast("binary").alias(c) for c in ("a", "b", "closes")]))
    # The counts of a block come before its texts.
    texts = tokens.select("block", F.lit(True).alias("is_text"), F.lit(None).cast(known.schema["pair"].dataType).alias("pair"), "key", "a", "b", "closes")
    rows = known.unionByName(texts).repartition("block").sortWithinPartitions("block", "is_text")
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def score(batches):
        width, block, parts, counts = len(tokenizers.pieces), None, [], None
        for batch in batches:
            numbers, is_text = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(numbers) | np.diff(is_text.astype("int8"))) + 1).tolist(), len(numbers)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                if numbers[begin] != block:
                    block, parts, counts = numbers[begin], [], None
                part = batch.slice(begin, end - begin)
                if not is_text[begin]:
                    a, b, total, best = (c.to_numpy(zero_copy_only=False).astype("int64") for c in part.column(2).flatten())
                    parts.append((a * width + b, total, best > 0))
                    continue
                if counts is None:
                    codes, totals, best = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, "int64"),) * 3
                    order = np.argsort(codes)
                    counts, parts = (codes[order], totals[order], best[order].astype(bool)), []
                for at in range(0, part.num_rows, ROWS):
                    some, out = part.slice(at, ROWS), []
                    for own in zip(*(some.column(i).to_pylist() for i in (4, 5, 6))):
                        one = Alignment(tokenizers, *own)
                        place = np.searchsorted(counts[0], one.codes)
                        out.append((len(one.a), len(one.b), len(one.in_a), int(one.times.sum()), int(one.times[counts[2][place]].sum()),
                                    int((one.times * counts[1][place]).sum()), one.text()))
                    *columns, groups = zip(*out)
                    yield pa.RecordBatch.from_arrays([some.column(3), *(pa.array(c, pa.int64()) for c in columns), pa.array(groups, pa.string())],
                                                     ["key", *names, "groups"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(score, f"key {kind}, " + "".join(f"{n} long, " for n in names) + "groups string").withColumnRenamed("key", key)
