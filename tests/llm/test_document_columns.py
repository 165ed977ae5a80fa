"""The columns that the document reports return, against plain Python over the odd tables."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tagstream.llm import decontaminate, jobs, language_crf, packing, sanitise, secret_scan, web_archive
from tagstream.session import run_dir


@pytest.fixture(scope="module")
def texts(odd):
    docs = pd.read_parquet(f"{odd}/documents.parquet", columns=["doc_id", "text"])
    return [(i, t if isinstance(t, str) else None) for i, t in zip(docs.doc_id, docs.text)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def base_secrets(text: str) -> list[tuple[int, int, str, int]]:
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_secret_columns(spark, odd, texts):
    expected = []
    for doc_id, text in texts:
        found = base_secrets(text or "")
        kinds = [kind for _, _, kind, _ in found]
        expected.append((doc_id, *(kinds.count(k) for k in ("assign", "access", "hex")),
                         sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in found))))
    assert rows(jobs.document_secrets(spark, odd), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(expected, key=repr)


def luhn(digits: str) -> bool:
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_personal_data(text: str) -> list[tuple[str, int, int]]:
    def digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and luhn(digits(v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, pattern, holds in kinds for m in re.finditer(pattern, text) if holds(m[0])]


def test_personal_data_columns(spark, odd, texts):
    expected = []
    for doc_id, text in texts:
        found = base_personal_data(text or "")
        kinds = [kind for kind, _, _ in found]
        expected.append((doc_id, *(kinds.count(k.name) for k in sanitise.KINDS), sha(",".join(f"{k}:{a}:{b}" for k, a, b in found))))
    got = rows(jobs.document_personal_data(spark, odd), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert got == sorted(expected, key=repr)


def test_personal_data_that_touches(spark):
    # Invented addresses that follow each other without a gap, and numbers with more parts than an address.
    lines = ["a@b.c_d@e.f", "a@b.c..x@y.z", "x@y@z.w", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "1.2.3.999 1.2.3.4", "é.a%@b.c-.d@e.f", "@@a@b.c"]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, text string")
    for r in df.withColumn("spans", sanitise.personal_data(df.text)).collect():
        assert [(s.kind, s.start, s.end) for s in r.spans] == base_personal_data(r.text)


def test_benchmark_columns(spark, odd, texts, monkeypatch):
    items = pd.read_parquet(f"{odd}/benchmark.parquet")
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), {}
    capitals = {c: c + 32 for c in range(65, 91)}
    for item_id, text in zip(items.item_id, items.text):
        own = word.findall(text.translate(capitals)) if isinstance(text, str) else []
        if own and not pd.isna(item_id):
            for a in range(max(1, len(own) - 12)):
                windows.setdefault(tuple(own[a:a + 13]), set()).add(str(item_id))
    lengths, expected = {len(w) for w in windows}, []
    for doc_id, text in texts:
        own, hit, names = word.findall((text or "").translate(capitals)), set(), set()
        for n in lengths:
            for a in range(len(own) - n + 1):
                if found := windows.get(tuple(own[a:a + n])):
                    hit |= set(range(a, a + n))
                    names |= found
        expected.append((doc_id, len(own), len(hit), len(names), sha(",".join(sorted(names))), bool(hit) and 20 * len(hit) >= len(own)))
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert rows(jobs.benchmark_contamination(spark, odd), *columns) == sorted(expected, key=repr)
    # Repeated documents and items give the same rows when the benchmark is scanned in several blocks.
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", int(items.text.str.len().sum()) // 3)
    assert rows(jobs.benchmark_contamination(spark, odd), *columns) == sorted(expected, key=repr)


def test_token_ids_equal_those_of_the_tokenizer(spark, odd, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    special = [(-1, "x<|startoftext|>y"), (-2, "a <|endoftext|> b<|endoftext|>"), (-3, "<|STARTOFTEXT|> é\t\n ½ <|endoftext|> z"),
               (-4, "<|endoftext|>"), (-5, "<|endof text|>")]

    def pieces(some):
        for doc_id, text in some:
            ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
            for piece, start in enumerate(range(0, len(ids), 4096)):
                part = ids[start:start + 4096]
                yield doc_id, piece, start, len(part), zlib.crc32(part.tobytes())

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert rows(jobs.packed_sequences(spark, odd), *columns) == sorted(pieces(texts), key=repr)
    found = packing.pack_documents(spark.createDataFrame(special, "doc_id long, text string"), path)
    assert rows(found, *columns) == sorted(pieces(special), key=repr)


def test_forward_backward_equals_all_label_sequences():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(5, 3)), draw.normal(size=(3, 3))
    total, expected = 0.0, np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        weight = np.exp(sum(scores[i, y] for i, y in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
        total += weight
        for i, y in enumerate(labels):
            expected[i, y] += weight
    found = language_crf.forward_backward(scores, np.array([5]), moves)
    assert np.allclose(found, expected / total, atol=1e-5)


def test_overlapping_scans_leave_one_row_per_document(spark):
    # Invented credentials; both runs find the ledger empty.
    docs = spark.createDataFrame([(1, "token = 'abcdefgh1234'"), (2, "plain")], "doc_id long, text string")
    first, second = run_dir(spark, "ledger-a"), run_dir(spark, "ledger-b")
    for ledger in (first, second):
        secret_scan.scan_new_texts(docs, ledger)
    rules = f"rules={secret_scan.rules_version(secret_scan.RULES)}"
    spark.read.parquet(f"{second}/{rules}").write.mode("append").parquet(f"{first}/{rules}")
    assert rows(secret_scan.find_secrets(docs, first), "doc_id") == [(1,), (2,)]
    assert secret_scan.redact_secrets(docs, first).count() == 2


@pytest.mark.parametrize("page", ["<title>" * 150_000, "<a " * 350_000, "<script " * 130_000, "<p " * 350_000, "<!-- " * 200_000,
                                  "<a href " * 130_000, "<a href=" + " " * 1_000_000])
def test_long_broken_pages_are_read_once(page, time_limit):
    with time_limit(10):
        web_archive.plain_text(page)
        web_archive.metadata_fields(page, "", None)


@pytest.mark.parametrize("text", ["eyJ" * 350_000, "eyJa.eyJ" * 130_000, "token " * 170_000, "token" + " " * 1_000_000, "secret=" * 150_000,
                                  "-----BEGIN PRIVATE " * 60_000, "0f" * 500_000])
def test_long_texts_are_scanned_for_secrets_once(text, time_limit):
    with time_limit(10):
        secret_scan.secret_spans(text, [(r, re.compile(r.pattern, re.ASCII)) for r in secret_scan.RULES])


def test_long_texts_are_searched_for_personal_data_once(spark, time_limit):
    texts = ["a" * 1_000_000 + " a@b.c", "a@" + "b" * 1_000_000, "1" * 1_000_000 + "@", "+1 " * 330_000, "1." * 3 + "1" * 1_000_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    with time_limit(60):
        found = df.select(sanitise.personal_data(df.text).alias("spans")).collect()
    assert [s.value for s in found[0].spans] == ["a@b.c"]
