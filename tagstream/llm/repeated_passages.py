"""Remove passages that already occur earlier in the corpus, byte by byte.

Buckets of equal strings are refined as when a suffix array is built from bucket pointers: strings of
twice the length fall into one bucket if the bucket numbers of their first half and of the
half that follows, at a later offset, agree. Numbers found for one length are reused for the
next, up to the length sought. Only the bucket borders travel: neighbouring strings that share
their least q-gram form one stretch, and stretches are compared before single strings are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from tagstream.llm.decontaminate import merged
from tagstream.llm.tables import written

GRAM = 16
SLICE_BYTES = 3_000_000
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def refined(buckets: np.ndarray, later: int) -> np.ndarray:
    """Bucket numbers of longer strings from those at each offset and at a later one."""
    out = buckets[:-later] * ODD[0] + buckets[later:]
    out ^= out >> np.uint64(32)
    return out * ODD[1]


def buckets_of(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of the q-grams and of the strings of `length` bytes that start at each offset."""
    numbers = np.random.default_rng(1).integers(1, 2**63, 256, dtype="uint64")[data]
    size, grams = 1, numbers
    while 2 * size <= length:
        numbers, size = refined(numbers, size), 2 * size
        grams = numbers if size == GRAM else grams
    return grams, refined(numbers, length - size) if size < length else numbers


def stretches(data: np.ndarray, starts: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with the same least q-gram, in texts laid end to end.

    `starts` are the texts' first offsets. Gives for each run: its text, first offset there, number of strings,
    least q-gram, number of its whole content, and whether a string may repeat within the run.
    """
    span = length - GRAM + 1
    grams, strings = buckets_of(data, length)
    least, size = grams, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    n, ends = len(strings), np.append(starts[1:], len(data))
    first = np.zeros(n + 1, bool)
    first[0] = first[n] = True
    first[1:n] = least[1:] != least[:-1]
    inside = np.zeros(n + 1, "int32")
    for borders, step in ((starts, 1), (np.maximum(starts, ends - length + 1), -1)):
        np.add.at(inside, np.minimum(borders, n), step)
        first[np.minimum(borders, n)] = True
    begin = np.flatnonzero(first)
    begin, count = begin[:-1], np.diff(begin)
    valid = np.cumsum(inside)[begin] > 0
    begin, count = begin[valid], count[valid]
    # A periodic text gives long runs; they are cut so that two strings cover each part.
    parts = -(-count // span)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(begin, parts) + nth * span
    count = np.minimum(np.repeat(count, parts) - nth * span, span)
    last = begin + count - 1
    windows, own = np.lib.stride_tricks.sliding_window_view(grams, span), least[begin]
    at_first, at_last = (windows[i] == own[:, None] for i in (begin, last))
    repeats = (at_first.sum(axis=1) > 1) | (at_last.sum(axis=1) > 1) | (
        begin + at_first.argmax(axis=1) != last + at_last.argmax(axis=1))
    text = np.searchsorted(starts, begin, side="right") - 1
    content = (strings[begin] * ODD[0] ^ strings[last]) * ODD[1] + count.astype("uint64")
    return {"text": text, "pos": begin - starts[text], "n": count, "gram": own, "content": content, "repeats": repeats}


STRETCH = "doc_id long, pos int, n int, gram long, content long, state int"
# A stretch is new as far as one task can see, may repeat within itself, or has occurred earlier.
NEW, REPEATS, KNOWN = 0, 1, 2


def all_stretches(docs: DataFrame, length: int) -> DataFrame:
    """The stretches of every text; what repeats within a slice of rows is marked before the shuffle."""
    def scan(batches):
        for batch in batches:
            doc_ids, texts = batch.column(0).to_numpy(), [t.encode() for t in batch.column(1).to_pylist()]
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end]) <= SLICE_BYTES):
                    size, end = size + len(texts[end]), end + 1
                # Texts that are too short hold no string of this length.
                own = [i for i in range(at, end) if len(texts[i]) >= length]
                at = end
                if not own:
                    continue
                starts = np.cumsum([0] + [len(texts[i]) for i in own])[:-1]
                s = stretches(np.frombuffer(b"".join(texts[i] for i in own), "uint8"), starts, length)
                ids = doc_ids[np.array(own)][s["text"]]
                order = np.lexsort((s["pos"], ids, s["content"], s["gram"]))
                gram, content = s["gram"][order], s["content"][order]
                state = s["repeats"][order].astype("int32")
                state[1:][(gram[1:] == gram[:-1]) & (content[1:] == content[:-1])] = KNOWN
                # Marked stretches need no company; their own place spreads them over the tasks.
                spread = np.where(state == KNOWN, (ids[order].astype("uint64") + s["pos"][order].astype("uint64")) * ODD[0], gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[order]), pa.array(s["pos"][order].astype("int32")), pa.array(s["n"][order].astype("int32")),
                     pa.array(spread.view("int64")), pa.array(content.view("int64")), pa.array(state)],
                    ["doc_id", "pos", "n", "gram", "content", "state"])

    return docs.mapInArrow(scan, STRETCH)


def compare_stretches(found: DataFrame) -> DataFrame:
    """Stretches that occurred earlier (KNOWN), and those that share their q-gram with different ones (NEW)."""
    def compare(batches):
        before = None  # the last row so far
        opening = None  # the first row of its bucket, while nothing else is in it
        for batch in batches:
            known = batch.filter(pa.compute.equal(batch["state"], KNOWN))
            if known.num_rows:
                yield known
            rest = batch.filter(pa.compute.not_equal(batch["state"], KNOWN))
            if not rest.num_rows:
                continue
            gram, content, state = (rest[c].to_numpy() for c in ("gram", "content", "state"))
            last = before or (None, None)
            same_gram = np.append(gram[0] == last[0], gram[1:] == gram[:-1])
            again = same_gram & np.append(content[0] == last[1], content[1:] == content[:-1])
            opens = np.flatnonzero(~again)
            # Of the first rows of each content: is there another content before or after in the bucket?
            company = same_gram[opens].copy()
            if len(opens):
                company[:-1] |= same_gram[opens[1:]]
                if opening is not None and same_gram[opens[0]]:
                    yield opening
                opening = None if company[-1] else rest.slice(int(opens[-1]), 1)
                if opening is not None and state[opens[-1]] == REPEATS:
                    opening = None
            out = np.full(len(gram), -1, "int32")
            out[again] = KNOWN
            out[opens[company | (state[opens] == REPEATS)]] = NEW
            columns = [pa.array(out) if name == "state" else rest[name] for name in rest.schema.names]
            yield pa.RecordBatch.from_arrays(columns, rest.schema.names).filter(pa.array(out >= 0))
            before = gram[-1], content[-1]

    return (found.repartition("gram").sortWithinPartitions("gram", "content", "doc_id", "pos")
            .mapInArrow(compare, STRETCH))


def compare_strings(open_stretches: DataFrame, length: int) -> DataFrame:
    """(doc_id, start, end): runs of strings that occurred earlier, within stretches given as bytes."""
    def compare(batches):
        carried, seen = None, np.zeros(0, "uint64")
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                gram, ids, pos, data = (c.slice(at, 20_000) for c in batch.columns)
                gram, ids, pos = (c.to_numpy() for c in (gram, ids, pos))
                parts = data.to_pylist()
                sizes = np.array([len(p) for p in parts])
                starts = np.cumsum(sizes) - sizes
                strings = buckets_of(np.frombuffer(b"".join(parts), "uint8"), length)[1]
                counts = sizes - length + 1
                row = np.repeat(np.arange(len(parts)), counts)
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                codes, own = strings[starts[row] + nth], gram[row]
                # Rows are in order of document and place, so a stable sort keeps the earliest string first.
                order = np.lexsort((codes, own))
                again = np.zeros(len(codes), bool)
                again[order[1:]] = (codes[order][1:] == codes[order][:-1]) & (own[order][1:] == own[order][:-1])
                if carried is not None and gram[0] == carried:
                    again |= (own == carried) & np.isin(codes, seen)
                else:
                    seen = seen[:0]
                if gram[-1] != gram[0]:
                    seen = seen[:0]
                carried, seen = gram[-1], np.union1d(seen, codes[own == gram[-1]])
                edge = again & ~np.append(False, again[:-1] & (row[1:] == row[:-1]))
                close = again & ~np.append(again[1:] & (row[1:] == row[:-1]), False)
                first, last = np.flatnonzero(edge), np.flatnonzero(close)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[first]]), pa.array((pos[row[first]] + nth[first]).astype("int32")),
                     pa.array((pos[row[last]] + nth[last] + length).astype("int32"))], ["doc_id", "start", "end"])

    return (open_stretches.repartition("gram").sortWithinPartitions("gram", "doc_id", "pos")
            .mapInArrow(compare, "doc_id long, start int, end int"))


def packed(docs: DataFrame) -> DataFrame:
    """Texts compressed for their way through a shuffle."""
    def pack(batches):
        squeeze = zstandard.ZstdCompressor(3)
        for batch in batches:
            data = [squeeze.compress(t.encode()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["doc_id", "data"])

    return docs.mapInArrow(pack, "doc_id long, data binary")


def repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text without the bytes of strings that also start earlier.

    Strings are `length` UTF-8 bytes long and lie within one text; earlier means a smaller doc_id, or
    an earlier start in the same text. `spans` are the maximal removed runs as (start, end), `kept` the
    remaining bytes. A null text counts as empty. doc_id must be distinct and not null; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = written(compare_stretches(all_stretches(texts, length)), "stretches")
    unsure = found.where(F.col("state") == NEW).groupBy("doc_id").agg(F.collect_list(F.struct("gram", "pos", "n")).alias("s"))

    def cut(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, data, lists = (c.slice(at, 500).to_pylist() for c in batch.columns)
                rows = [(s["gram"], doc_id, s["pos"], text[s["pos"]:s["pos"] + s["n"] + length - 1])
                        for doc_id, text, own in zip(ids, map(zstandard.ZstdDecompressor().decompress, data), lists)
                        for s in own]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))], ["gram", "doc_id", "pos", "data"])

    parts = packed(texts).join(unsure, "doc_id").mapInArrow(cut, "gram long, doc_id long, pos int, data binary")
    spans = written(compare_strings(parts, length), "repeated-strings").unionByName(
        found.where(F.col("state") == KNOWN).select("doc_id", F.col("pos").alias("start"),
                                                    (F.col("pos") + F.col("n") + length - 1).alias("end")))
    removed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches):
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                ids, data, lists = (c.slice(at, 500).to_pylist() for c in batch.columns)
                rows = []
                for doc_id, text, own in zip(ids, map(zstandard.ZstdDecompressor().decompress, data), lists):
                    own, kept, done = merged((s["start"], s["end"]) for s in own or ()), [], 0
                    for start, end in own:
                        kept.append(text[done:start])
                        done = end
                    rows.append((doc_id, len(text), [{"start": a, "end": b} for a, b in own], b"".join(kept) + text[done:]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), (pa.int64(), pa.int64(), span, pa.binary()))], ["doc_id", "n_bytes", "spans", "kept"])

    return packed(texts).join(removed, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")
