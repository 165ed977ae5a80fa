"""Pack documents into training sequences of a fixed number of tokens.

Pieces of equal length are interchangeable, so the packing problem depends only on
how many pieces there are of each length. That histogram has at most one entry per
token of a sequence, however many documents there are; the plan is made on it, and
the pieces are then placed by their rank within their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from tagstream.llm.tables import written
from tagstream.llm.token_alignment import byte_of_character

# Chunks whose token ids a task remembers; beyond it the memory starts afresh.
REMEMBERED_CHUNKS = 500_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, block long, nth long"
RANK_BITS = 40
# How a word tokenizer must prepare text for its words to be encoded one by one.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
STEPS = {"normalizer": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
         "pre_tokenizer": [{"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Removed", "invert": True},
                           {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
# Letters that are composed already and have one small letter each: Latin and Cyrillic.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ňŊ-žЀ-ѿ"
PLAIN = re.compile(f"[!-~{LETTERS}]{{1,500}}")
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^0-9{LETTERS}]+")
# Ends a word in the fast encoder; no UTF-8 text has this byte.
END = b"\xff"


def word_encoder(tokenizer) -> tuple[Callable[[bytes], list[int]], list[bytes]] | None:
    """A faster encoder of single words from the same vocabulary, and the little-endian id for each of its numbers.

    The vocabulary must number its 256 bytes, then the same bytes at the end of a word, then all merges in
    order. A byte and the end of its word then merge first. None for tokenizers of another kind.
    """
    made = json.loads(tokenizer.to_str())
    model, merged = made["model"], 2 * 256
    if any((made[k] or {}).get("normalizers" if k == "normalizer" else "pretokenizers") != v for k, v in STEPS.items()) \
            or model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>" or made["post_processor"] \
            or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
        return None
    vocab, of = model["vocab"], byte_of_character()
    if any(vocab.get("".join(pair)) != merged + i for i, pair in enumerate(model["merges"])) \
            or len(vocab) != merged + len(model["merges"]):
        return None
    from tiktoken import Encoding

    ranks, ids = {}, [b""] * len(vocab)
    for entry, i in vocab.items():
        ends = entry.endswith("</w>") and i >= 256
        rank = i if i >= merged else (i + 256) % merged
        ranks[bytes(map(of.__getitem__, entry.removesuffix("</w>") if ends else entry)) + END * ends] = rank
        ids[rank] = i.to_bytes(4, "little")
    if len(ranks) != len(vocab):
        return None
    return Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe.encode_single_piece, ids


class ChunkTokenizer:
    """Token ids of texts, as little-endian 32-bit integers.

    The tokenizer never joins text across white space, so each distinct chunk
    between blanks is tokenized once and looked up afterwards. Chunks of plain
    letters and signs are cut into words here, and each distinct word is encoded once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.fast = word_encoder(self.tokenizer)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        chunks = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known = {}
        self.learn(list(set().union(*chunks).difference(self.known)))
        for own in chunks:
            yield b"".join(map(self.known.__getitem__, own))

    def learn(self, chunks: list[str]) -> None:
        """Tokenize plain chunks word by word, all others by the tokenizer itself."""
        if self.fast:
            plain, special, known = PLAIN.fullmatch, self.special.search, self.known
            encode, ids = self.fast
            others = []
            for chunk in chunks:
                if not plain(chunk) or special(chunk):
                    others.append(chunk)
                    continue
                own = WORD.findall(chunk.lower())
                for word in own:
                    if word not in known:
                        known[word] = b"".join([ids[i] for i in encode(word.encode() + END)])
                known[chunk] = known[own[0]] if len(own) == 1 else b"".join([known[w] for w in own])
            chunks = others
        self.learn_together(chunks)

    def learn_together(self, chunks: list[str]) -> None:
        """Tokenize many chunks in one call and cut the ids at the chunks' borders."""
        for at in range(0, len(chunks), 5000):
            part = chunks[at:at + 5000]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            begins = np.cumsum([0] + [len(c) + 1 for c in part])
            cuts = np.searchsorted([first for first, _ in found.offsets], begins).tolist()
            self.known.update((c, ids[4 * a:4 * b]) for c, a, b in zip(part, cuts, cuts[1:]))


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1,
                     keep_ids: bool = False) -> DataFrame:
    """Every document's token ids plus end_id, cut into pieces of at most `capacity` tokens.

    A null text counts as empty. `block` and `nth` number the pieces of each length
    within the task that made them. With keep_ids the ids are a column too.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, block = ChunkTokenizer(tokenizer_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, "int64")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                doc_ids = batch.column(0).slice(at, 500).to_pylist()
                texts = [t or "" for t in batch.column(1).slice(at, 500).to_pylist()]
                rows, ids = [], []
                for doc_id, own in zip(doc_ids, tokenizer.encode(texts)):
                    own += end
                    for piece, start in enumerate(range(0, len(own), 4 * capacity)):
                        part = own[start:start + 4 * capacity]
                        length = len(part) // 4
                        rows.append((doc_id, piece, start // 4, length, zlib.crc32(part), block, seen[length]))
                        seen[length] += 1
                        if keep_ids:
                            ids.append(np.frombuffer(part, "<i4"))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), TYPES)]
                yield pa.RecordBatch.from_arrays(columns + ([pa.array(ids, pa.list_(pa.int32()))] if keep_ids else []),
                                                 NAMES + ["ids"] * keep_ids)

    schema = PIECE_SCHEMA + (", ids array<int>" if keep_ids else "")
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth"]
TYPES = [pa.int64(), pa.int32()] + [pa.int64()] * 5


def fix_dominating_sets(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Martello-Toth reduction: sets that some optimal packing contains, removed from counts.

    For the longest remaining piece j, let k be the longest other piece that fits
    beside it. The set {j, k} dominates every other set with j if no further
    selection of pieces fits beside j and adds up to more than k: certain when j and k
    fill the sequence, when no two pieces fit beside j, or when at most two do and no
    such pair adds up to more than k. A piece beside which nothing fits stays alone.
    Returns (lengths, how many sequences); passes repeat until nothing more is certain.
    """
    fixed, lengths = [], sorted(n for n in counts if counts[n])

    def take(length: int, n: int) -> None:
        counts[length] -= n
        if not counts[length]:
            lengths.pop(bisect_left(lengths, length))

    def smallest(n: int, beside: int) -> list[int]:
        out: list[int] = []
        for length in lengths:
            out += [length] * min(n, counts[length] - (length == beside))
            if len(out) >= n:
                break
        return out[:n]

    def best_pair(room: int, beside: int) -> int:
        best, low, high = 0, 0, bisect_right(lengths, room) - 1
        while low <= high:
            pair = lengths[low] + lengths[high]
            enough = low != high or counts[lengths[low]] - (lengths[low] == beside) >= 2
            if pair <= room:
                best = max(best, pair if enough else 0)
                low += 1
            else:
                high -= 1
        return best

    again = True
    while again:
        again = False
        for j in sorted(lengths, reverse=True):
            while counts[j]:
                room = capacity - j
                at = bisect_right(lengths, room) - 1
                if at >= 0 and lengths[at] == j and counts[j] == 1:
                    at -= 1
                if at < 0:
                    fixed.append(((j,), counts[j]))
                    take(j, counts[j])
                    again = True
                    break
                k = lengths[at]
                if j + k < capacity:
                    few = smallest(3, j)
                    if sum(few[:2]) <= room and len(few) > 1:
                        if len(few) > 2 and sum(few) <= room or best_pair(room, j) > k:
                            break
                n = counts[j] // 2 if j == k else min(counts[j], counts[k])
                fixed.append(((j, k), n))
                take(j, n)
                take(k, n)
                again = True
    return fixed


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Placements (length, rank, n, sequence, offset): the n pieces of that length from
    that rank on go to as many consecutive sequences, each at the same offset.

    Dominating sets are fixed first; the rest is packed best-fit, longest pieces
    first, where sequences with equal room are handled together.
    """
    left, used, plan, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        plan.append((length, used[length], n, sequence, offset))
        used[length] += n

    for lengths, n in fix_dominating_sets(left, capacity):
        for at, length in enumerate(lengths):
            place(length, n, sequences, sum(lengths[:at]))
        sequences += n
    rooms: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}

    def add(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in runs:
                insort(rooms, room)
            runs.setdefault(room, []).append((first, n))

    for length in sorted((x for x in left if left[x]), reverse=True):
        n = left[length]
        while n and (at := bisect_left(rooms, length)) < len(rooms):
            room = rooms[at]
            first, free = runs[room].pop()
            if not runs[room]:
                del runs[room]
                rooms.pop(at)
            some = min(n, free)
            place(length, some, first, capacity - room)
            add(room, first + some, free - some)
            add(room - length, first, some)
            n -= some
        if n:
            each = capacity // length
            full, rest = divmod(n, each)
            for slot in range(each if full else rest):
                place(length, full + (slot < rest), sequences, slot * length)
            add(capacity - each * length, sequences, full)
            add(capacity - rest * length, sequences + full, 1 if rest else 0)
            sequences += full + (rest > 0)
    return pd.DataFrame(plan, columns=["length", "rank", "n", "sequence", "offset"], dtype="int64")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   keep_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset[, ids]), one row per piece.

    Documents of more than `capacity` tokens are cut; everything else stays whole. The
    pieces of a sequence follow each other without gaps. An empty or null text is the
    end token alone; repeated rows are packed as often as they occur; an empty table
    gives no rows; other columns are ignored.
    """
    pieces = written(tokenized_pieces(docs, tokenizer_path, capacity, end_id, keep_ids), "pieces")
    in_block = written(pieces.groupBy("length", "block").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # At most `capacity` rows, whatever the number of documents.
    counts = {r.length: r.n for r in in_block.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity).sort_values(["length", "rank"])
    keys = (plan["length"].to_numpy() << RANK_BITS) + plan["rank"].to_numpy()
    ranks, firsts, offsets = (plan[c].to_numpy() for c in ("rank", "sequence", "offset"))
    earlier = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = in_block.select("length", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << RANK_BITS) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": firsts[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    return (pieces.join(before, ["length", "block"])
            .withColumn("at", placed("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset",
                    *["ids"] * keep_ids))
