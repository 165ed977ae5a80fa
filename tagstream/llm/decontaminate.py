"""Find and remove passages of benchmark items in training documents.

The benchmark's word windows form a hash set that is built once and sent to every task; documents are
scanned once, and every hash hit is verified on the words themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.tables import written

# Words are runs of digits, letters a-z (after lower-casing A-Z) and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
# Benchmark text that one scan holds in each task; a larger benchmark is scanned in several blocks.
BLOCK_CHARS = 16_000_000


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class Windows(NamedTuple):
    """The distinct windows of a block of benchmark items, as arrays that every task can share.

    `hashes` has, for each window length, the sorted hashes of the windows of that length; `firsts` says where
    in `ids` each of them begins. The items of a window are `owners` from its entry in `bounds` to the next.
    """

    vocabulary: dict[bytes, int]
    codes: np.ndarray
    ids: np.ndarray
    hashes: dict[int, np.ndarray]
    firsts: dict[int, np.ndarray]
    bounds: dict[int, np.ndarray]
    owners: dict[int, np.ndarray]
    item_ids: list[str]


FACTOR = np.uint64(6364136223846793005)


def run_hashes(codes: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(length, hash of each run of that many codes), one for every place where such a run can begin."""
    # Hashes of runs of 1, 2, 4, ... words combine into those of any length.
    lengths, powers, size = list(lengths), {1: codes}, 1
    while 2 * size <= max(lengths, default=0):
        h = powers[size]
        powers[2 * size] = h[:-size] * FACTOR**np.uint64(size) + h[size:] if len(h) > size else h[:0]
        size *= 2
    for length in lengths:
        n, at = max(0, len(codes) - length + 1), 0
        found = np.zeros(n, "uint64")
        for size in sorted(powers, reverse=True):
            if n and length & size:
                found = found * FACTOR**np.uint64(size) + powers[size][at:at + n]
                at += size
        yield length, found


def benchmark_windows(items: list[tuple[str, str | None]], window: int, seed: int = 7) -> Windows:
    """All windows of the items. No two different windows have the same hash."""
    vocabulary: dict[bytes, int] = {}
    split = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in words(text)] for _, text in items]
    n_words = np.array([len(own) for own in split], "int64")
    begins = np.cumsum(n_words) - n_words
    ids = np.fromiter((i for own in split for i in own), "int32", int(n_words.sum()))
    codes = np.random.default_rng(seed).integers(1, 2**63, len(vocabulary) + 1, dtype="uint64")
    item_ids = sorted({item_id for item_id, _ in items})
    number = {item_id: i for i, item_id in enumerate(item_ids)}
    item = np.array([number[item_id] for item_id, _ in items], "int32")
    of_length = np.minimum(n_words, window)
    hashes, firsts, bounds, owners = {}, {}, {}, {}
    for length, every in run_hashes(codes[ids], sorted(set(of_length.tolist()) - {0})):
        own = np.flatnonzero(of_length == length)
        n = n_words[own] - length + 1
        first = np.repeat(begins[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner, found = np.repeat(item[own], n), every[first]
        order = np.lexsort((owner, found))
        first, owner, found = first[order], owner[order], found[order]
        new = np.append(True, found[1:] != found[:-1])
        same = np.flatnonzero(~new)
        if any((ids[first[same] + i] != ids[first[same - 1] + i]).any() for i in range(length)):
            return benchmark_windows(items, window, seed + 1)
        once = new | np.append(True, owner[1:] != owner[:-1])
        hashes[length], firsts[length], owners[length] = found[new], first[new], owner[once]
        bounds[length] = np.append(np.flatnonzero(new[once]), once.sum())
    return Windows(vocabulary, codes, ids, hashes, firsts, bounds, owners, item_ids)


class WindowSet:
    """Looks up benchmark windows in texts by a rolling hash over word numbers."""

    def __init__(self, windows: Windows):
        self.windows = windows
        self.maybe = np.zeros(1 << 22, bool)
        for hashes in windows.hashes.values():
            self.maybe[hashes >> np.uint64(42)] = True

    def hits(self, ids: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(first word, length, items) of each benchmark window that occurs in a row of word numbers."""
        own, known = self.windows, ids > 0
        for length, found in run_hashes(own.codes[ids], own.hashes):
            n, hashes = len(found), own.hashes[length]
            near = np.flatnonzero(self.maybe[found >> np.uint64(42)] & known[:n] & known[len(ids) - n:])
            at = np.searchsorted(hashes, found[near]).clip(max=len(hashes) - 1)
            same = hashes[at] == found[near]
            near, at = near[same], at[same]
            for i in range(length):
                same = ids[near + i] == own.ids[own.firsts[length][at] + i]
                near, at = near[same], at[same]
            for first, w in zip(near.tolist(), at.tolist()):
                yield first, length, own.owners[length][own.bounds[length][w]:own.bounds[length][w + 1]]

    def scan(self, texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """Per text: its number of words, the maximal runs of words inside any window, the items."""
        split = [words(t) for t in texts]
        get, ends = self.windows.vocabulary.get, np.cumsum([0] + [len(w) + 1 for w in split])
        # One row for all texts; an unknown word stands between them.
        ids = np.fromiter((get(w, 0) for own in split for w in (*own, b" ")), "int64", int(ends[-1]))
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[int]] = {}
        if self.windows.hashes:
            for first, length, own in self.hits(ids):
                doc = int(np.searchsorted(ends, first, side="right")) - 1
                spans.setdefault(doc, []).append((first - int(ends[doc]), first - int(ends[doc]) + length))
                items.setdefault(doc, set()).update(own.tolist())
        for doc, own in enumerate(split):
            yield len(own), merged(spans.get(doc, [])), {self.windows.item_ids[i] for i in items.get(doc, ())}


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (start, end) spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def n_blocks(benchmark: DataFrame) -> int:
    total = benchmark.where("item_id is not null").agg(F.sum(F.length("text"))).first()[0] or 0
    return total // BLOCK_CHARS + 1


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[Broadcast[tuple]]:
    """The windows of the items in blocks of bounded text size, each built once and sent to all tasks."""
    rows = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    n = n_blocks(benchmark)
    for block in range(n):
        own = rows if n == 1 else rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block)
        windows = benchmark_windows([(r.item_id, r.text) for r in own.collect()], window)
        # A plain tuple, so that tasks can read it without this module.
        yield benchmark.sparkSession.sparkContext.broadcast(tuple(windows))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, n_words, spans, items): which words of each document lie in benchmark windows.

    A window is `window` consecutive words of an item; an item with fewer words is one
    window. `spans` are maximal runs of hit words as (start, end) word numbers, `items`
    the ids of items with a window in the document, sorted as strings. A null or
    wordless text has 0 words and no spans; items without words or id match nothing.
    Repeated document rows come back as often as they occur.
    """
    schema = "doc_id long, version long, n_words long, spans array<struct<start: int, end: int>>, items array<string>"
    types = [pa.int64()] * 3 + [pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
             pa.list_(pa.string())]
    names = ["doc_id", "version", "n_words", "spans", "items"]
    parts = []
    for block in benchmark_blocks(benchmark, window):
        def scan(batches, block=block):
            windows = WindowSet(Windows(*block.value))
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    doc_ids, versions, texts = (c.slice(at, 500).to_pylist() for c in batch.columns)
                    rows = [(doc_id, version, n, [{"start": a, "end": b} for a, b in spans], sorted(own))
                            for doc_id, version, (n, spans, own) in zip(doc_ids, versions, windows.scan(texts))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        parts.append(docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(scan, schema))
    if len(parts) == 1:
        return parts[0].drop("version")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)

    @F.udf("array<struct<start: int, end: int>>")
    def joined(spans):
        return merged((s.start, s.end) for s in spans)

    # Every block returns each row once, so a row that occurs twice comes back twice from each.
    return (every.groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("s"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.explode(F.array_repeat(F.lit(0), (F.count(F.lit(1)) / len(parts)).cast("int"))).alias("copy"))
            .select("doc_id", "n_words", joined("s").alias("spans"), "items"))


def is_contaminated(n_hit, n_words, share: int = 20):
    """At least one word in `share` lies in a benchmark window."""
    return (n_hit > 0) & (share * n_hit >= n_words)


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """docs without contaminated documents; shorter benchmark passages are cut from the others.

    All columns stay; a null text stays null. Only `text` changes, and only in documents
    with a benchmark passage. For a benchmark of several blocks, the passages of all
    blocks are found first; then each document is judged and cut once.
    """
    schema, at_text = docs.schema, docs.columns.index("text")

    def cleaned(part: pa.RecordBatch, found: Iterable[tuple[int, list[tuple[int, int]]]]) -> pa.RecordBatch:
        texts, keep = part.column(at_text).to_pylist(), []
        for i, (n, spans) in enumerate(found):
            n_hit = sum(b - a for a, b in spans)
            keep.append(not is_contaminated(n_hit, n, share) if n_hit else True)
            if n_hit and keep[-1]:
                texts[i] = without_words(texts[i], spans)
        columns = part.columns[:len(schema)]
        columns[at_text] = pa.array(texts, part.column(at_text).type)
        return pa.RecordBatch.from_arrays(columns, part.schema.names[:len(schema)]).filter(pa.array(keep, pa.bool_()))

    if n_blocks(benchmark) == 1:
        block = next(benchmark_blocks(benchmark, window))

        def clean(batches):
            windows = WindowSet(Windows(*block.value))
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    yield cleaned(part, ((n, spans) for n, spans, _ in windows.scan(part.column(at_text).to_pylist())))

        return docs.mapInArrow(clean, schema)

    # Repeated ids may have different texts, so a row is found again by both.
    row = F.xxhash64("doc_id", "text")
    overlap = benchmark_overlap(docs.select(row.alias("doc_id"), "text"), benchmark, window).where(F.size("spans") > 0)
    passages = written(overlap.select(F.col("doc_id").alias("_row"), F.struct("n_words", "spans").alias("_found")),
                       "benchmark-passages")

    def cut(batches):
        for batch in batches:
            found = batch.column(len(schema)).to_pylist()
            yield cleaned(batch, ((f["n_words"], [(s["start"], s["end"]) for s in f["spans"]]) if f else (0, []) for f in found))

    return (docs.withColumn("_row", row).join(passages, "_row", "left").select(*docs.columns, "_found")
            .mapInArrow(cut, schema))


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of each span and what stands between them."""
    at = [m.span() for m in WORD.finditer(text)]
    for first, end in reversed(spans):
        text = text[:at[first][0]] + text[at[end - 1][1]:]
    return text
