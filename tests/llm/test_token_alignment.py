"""Token alignment against the plain tokenizers and links counted one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagstream.llm.jobs import ALIGNED, aligned_tokens
from tagstream.llm.token_alignment import Tokenizers, align_tokens, common_ends, linked_pairs
from tagstream.sources.tables import read_table

# Made-up texts: odd spaces, names of special tokens, other scripts, characters that the pieces change.
TEXTS = ["plain words, and more", " a  b   c ", "tab\t and\n  lines \n", "<|endoftext|> <s> </s>", "\U0001F600 déjà vu 漢字かな", "trail ",
         " ", "\n", "a▁b", "x" * 300, "spaces   " * 5, "  nbsp \x1c  end", "1234567 3.14 <0x41>", "and more plain words"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED]


def plain_groups(paths, texts):
    """Groups of ids of each text, by the tokenizers alone."""
    one, two = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    entries = {i: e for e, i in one.get_vocab().items()}
    pieces = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(two.id_to_piece, range(two.get_piece_size())))]
    for text in texts:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        if not text or b"".join(pieces[i] for i in b) != (" " + text).encode():
            yield []
            continue
        groups, x, y, end_x, end_y = [([], [])], 0, 0, 0, 0
        while x < len(a) or y < len(b):
            if end_x <= end_y and x < len(a):
                groups[-1][0].append(a[x])
                end_x, x = end_x + len(entries[a[x]]), x + 1
            else:
                groups[-1][1].append(b[y])
                end_y, y = end_y + len(pieces[b[y]]), y + 1
            if end_x == end_y:
                groups.append(([], []))
        yield groups[:-1]


def expected_rows(paths, docs):
    all_groups = list(plain_groups(paths, [text for _, text in docs]))
    links = [Counter((a, b) for one, two in groups for a in one for b in two) for groups in all_groups]
    count = Counter(pair for own in links for pair in own)
    most = {}
    for (a, _), n in count.items():
        most[a] = max(n, most.get(a, 0))
    for (doc_id, _), groups, own in zip(docs, all_groups, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
               sum(n for p, n in own.items() if count[p] == most[p[0]]), sum(n * count[p] for p, n in own.items()),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_texts_tokenized_in_parts_equal_whole_texts(paths):
    tokenizers = Tokenizers(*paths)
    one, two = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    one.encode_special_tokens = True
    for text, (a, b, _), groups in zip(TEXTS, tokenizers.encode(TEXTS), plain_groups(paths, TEXTS)):
        if groups:
            assert np.frombuffer(a, "<u2").tolist() == one.encode(" " + text, add_special_tokens=False).ids, repr(text)
            assert np.frombuffer(b, "<u2").tolist() == two.encode(text), repr(text)
        else:
            assert a == b == b"", repr(text)


def test_common_ends_of_made_up_lists():
    draw = random.Random(4)
    for _ in range(500):
        size = draw.randint(1, 60)
        a, b = ([*sorted(draw.sample(range(1, size), int(draw.choice([0, 0.3, 0.9, 1]) * (size - 1)))), size] for _ in range(2))
        both = sorted(set(a) & set(b))
        assert common_ends(a, b) == ([a.index(e) + 1 for e in both], [b.index(e) + 1 for e in both])


def test_links_of_a_huge_group_are_counted_by_distinct_ids():
    a, b = np.arange(3000) % 7, np.arange(2000) % 5
    codes, times = linked_pairs(a, b, np.array([1, 3000]), np.array([1, 2000]), 10)
    expected = Counter({(0, 0): 1})
    for x, n in Counter(a[1:].tolist()).items():
        for y, m in Counter(b[1:].tolist()).items():
            expected[x, y] += n * m
    assert dict(zip(map(int, codes), map(int, times))) == {x * 10 + y: n for (x, y), n in expected.items()}


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_query_equals_counting_one_by_one(spark, request, paths, which):
    folder = request.getfixturevalue(which)
    docs = [(r.doc_id, r.text) for r in read_table(spark, folder, "documents").collect()]
    assert sorted(map(tuple, aligned_tokens(spark, folder).collect())) == sorted(expected_rows(paths, docs))


def test_odd_rows_have_defined_results(spark, paths):
    """Null keys and texts, repeated rows, clashing column names and no rows."""
    rows = [(text, text, 1) for text in TEXTS] + [(None, "plain words", 1), ("n", None, None), ("plain words", "plain words", 1)] * 2
    df = spark.createDataFrame(rows, "name string, text string, block int")
    found = align_tokens(df, *paths, key="name").drop("groups").collect()
    expected = [r[:-1] for r in expected_rows(paths, [(name, text) for name, text, _ in rows])]
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert align_tokens(df.where("false"), *paths, key="name").collect() == []
