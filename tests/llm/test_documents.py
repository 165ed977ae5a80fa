"""Document operators against brute force, on small rows made for the tests, odd ones included."""

from __future__ import annotations

import gzip
import os
import random
import re
import textwrap

import numpy as np
import pytest

from tagstream.llm import (decontaminate, fingerprints, language_crf, licences, near_duplicates, packing,
                           repeated_passages, sanitise, secret_scan, web_archive)
from tagstream.session import run_dir

# Made-up words; repeated rows, shared passages, copies and odd texts follow below.
DRAW = random.Random(4)
WORDS = ["".join(DRAW.choice("aeioubcdlmnrst") for _ in range(DRAW.randint(2, 8))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(DRAW.choice(WORDS) for _ in range(n))


PASSAGE, BASE = prose(40), prose(200)
TEXTS = [None, "", " \n", "One", "é" * 300, prose(5000), BASE, BASE, BASE.replace(" ", "  "), BASE + " end", PASSAGE, "x" * 500,
         prose(30) + " " + PASSAGE + " " + prose(30), prose(900) + "\n" + PASSAGE, *[prose(DRAW.randint(1, 300)) for _ in range(30)]]
SCHEMA = "doc_id long, text string, lang string, spans string, items int"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_benchmark_words_equal_brute_force(spark, docs, none):
    items = [(1, PASSAGE), (2, PASSAGE), (3, "one"), (4, None), (5, ""), (None, BASE), (10, prose(20))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.benchmark_overlap(docs, benchmark).collect()}
    for i, text in enumerate(TEXTS):
        own, hit, names = decontaminate.words(text), set(), set()
        for item, t in items:
            w = decontaminate.words(t)
            for a in range(max(1, len(w) - 12) if w and item else 0):
                part = w[a:a + 13]
                for b in range(len(own) - len(part) + 1):
                    if own[b:b + len(part)] == part:
                        hit |= set(range(b, b + len(part)))
                        names.add(str(item))
        assert found[i].n_words == len(own) and found[i]["items"] == sorted(names)
        assert {w for s in found[i].spans for w in range(s.start, s.end)} == hit
    kept = {r.doc_id: r.text for r in decontaminate.remove_benchmark(docs, benchmark).collect()}
    assert 10 not in kept and 12 not in kept and 3 not in kept
    assert PASSAGE not in kept[13] and kept[13].startswith(TEXTS[13][:100]) and kept[0] is None
    assert decontaminate.benchmark_overlap(none, benchmark).count() == 0
    assert decontaminate.benchmark_overlap(docs, benchmark.limit(0)).where("size(spans) > 0").count() == 0


def test_benchmark_blocks_are_judged_and_cut_together(spark, docs, monkeypatch):
    passages = [prose(15) for _ in range(4)]
    long = prose(30)
    items = spark.createDataFrame([(i, p) for i, p in enumerate([*passages, " ".join(long.split()[:20]), " ".join(long.split()[8:])])],
                                  "item_id long, text string")
    # Each passage has 2 % of the first text; those of the second overlap. Ids repeat with other texts.
    texts = [" ".join(f"{prose(170)} {p}" for p in passages), f"{prose(900)} {long} {prose(900)}"]
    every = docs.unionByName(spark.createDataFrame([(i, t, None, "s", 1) for i, t in enumerate(texts * 2)], docs.schema))
    whole = sorted(map(str, decontaminate.remove_benchmark(every, items).collect()))
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 150)
    assert decontaminate.n_blocks(items) > 2
    assert sorted(map(str, decontaminate.remove_benchmark(every, items).collect())) == whole
    assert len(whole) == docs.count() + 2 and not any(long.split(" ", 1)[1][-60:] in t for t in whole)


def test_packing_is_gapless_and_tight(docs, none):
    rows = packing.pack_documents(docs, tokenizer(), 256, keep_ids=True).toPandas()
    assert set(rows.doc_id) == set(range(len(TEXTS)))
    for _, own in rows.groupby("doc_id"):
        own = own.sort_values("piece")
        assert list(own.start) == [256 * i for i in range(len(own))] and own.ids.iloc[-1][-1] == 1
    rows = rows.sort_values(["sequence_id", "offset"])
    before = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
    assert (before == rows.offset).all() and rows.groupby("sequence_id")["length"].sum().max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows["length"].sum() // 256) + 1
    assert packing.pack_documents(none, tokenizer()).count() == 0


def test_plain_words_are_encoded_one_by_one(monkeypatch):
    found, others = packing.ChunkTokenizer(tokenizer()), []
    together = found.learn_together
    monkeypatch.setattr(found, "learn_together", lambda chunks: (others.extend(chunks), together(chunks)))
    plain = "It's 42 ÉCOLE's «no» don't!'s Straße, ŁÓDŹ Привет'll re-read... 'tis x'S"
    texts = [plain, "a<|endoftext|>b", "e\u0301 İx ½ 日本 Σας", "x" * 600, "", " \n \t"]
    for text, ids in zip(texts, found.encode(texts)):
        assert list(memoryview(ids).cast("I")) == found.tokenizer.encode(text, add_special_tokens=False).ids
    assert set(others) == {"", "«no»", "a<|endoftext|>b", "e\u0301", "İx", "½", "日本", "Σας", "x" * 600, "\t"}


def test_reduction_fixes_only_what_some_optimal_packing_holds():
    def fewest(sizes, rooms=()):
        if not sizes:
            return len(rooms)
        tries = {r: i for i, r in enumerate(rooms) if r >= sizes[0]}
        best = fewest(sizes[1:], (*rooms, 10 - sizes[0]))
        return min([best, *(fewest(sizes[1:], (*rooms[:i], r - sizes[0], *rooms[i + 1:])) for r, i in tries.items())])

    for seed in range(60):
        draw = random.Random(seed)
        sizes = sorted((draw.randint(1, 10) for _ in range(7)), reverse=True)
        left = {n: sizes.count(n) for n in set(sizes)}
        fixed = packing.fix_dominating_sets(left, 10)
        rest = sorted((n for n, c in left.items() for _ in range(c)), reverse=True)
        assert sum(n for _, n in fixed) + fewest(rest) == fewest(sizes)


def test_ledger_scans_each_text_once(spark, docs, none):
    # Invented credentials.
    more = spark.createDataFrame([(100, "é token = 'abcdefgh1234' x"), (101, "é token = 'abcdefgh1234' x"), (102, "secret: short"),
                                  (103, "AKIA" + "A1" * 8 + " " + "0f" * 16)], "doc_id long, text string")
    ledger = run_dir(spark, "ledger-test")
    first = secret_scan.find_secrets(docs, ledger)
    assert first.count() == len(TEXTS) and first.where("size(spans) > 0").count() == 0
    scanned = len({t or "" for t in TEXTS})
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(more, ledger).collect()}
    assert found == {100: [("assign", 2, 23)], 101: [("assign", 2, 23)], 102: [], 103: [("access", 0, 20), ("hex", 21, 53)]}
    assert secret_scan.scan_new_texts(more, ledger).count() == scanned + 3
    assert secret_scan.redact_secrets(more, ledger).where("doc_id = 100").first().text == "é [assign]' x"
    assert secret_scan.find_secrets(none, ledger).count() == 0


def test_repeated_bytes_equal_brute_force(docs, none):
    seen = set()
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(docs).collect()}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        gone = set()
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone.update(range(a, a + 100))
            seen.add(data[a:a + 100])
        assert bytes(found[i].kept) == bytes(b for a, b in enumerate(data) if a not in gone) and found[i].n_bytes == len(data)
    assert repeated_passages.repeated_passages(none).count() == 0


def test_near_duplicates_equal_brute_force(docs, none):
    sets = [set(near_duplicates.shingles(t, 5).tolist()) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for b in range(len(TEXTS)):
        for a in range(b):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_languages_of_mixed_text(docs, none):
    # Invented examples of two languages with different letters and endings.
    texts = [(" ".join(DRAW.choice(["kato", "milo", "sano", "rito"]) for _ in range(12)), "o") for _ in range(40)] \
        + [(" ".join(DRAW.choice(["bergen", "falten", "wirken"]) for _ in range(12)), "n") for _ in range(40)]
    model = language_crf.fit(texts)
    runs = next(language_crf.Labeller(model).label(["Kato milo rito sano bergen wirken falten bergen"]))[2]
    assert [(r["lang"], r["start"], r["end"]) for r in runs] == [("o", 0, 4), ("n", 4, 8)]
    found = {r.doc_id: r for r in language_crf.label_languages(docs, model).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (0, 1, 2))
    assert {r.doc_id for r in language_crf.keep_identified(docs, model).collect()} == set(range(3, len(TEXTS)))
    empty = language_crf.fit_on_sample(none)
    assert language_crf.label_languages(docs, empty).where("lang_pred != 'und'").count() == 0


def test_fingerprints_estimate_weighted_similarity(spark):
    pairs = [(" ".join(a := [DRAW.choice(WORDS) for _ in range(400)]), " ".join(a[:300] + [DRAW.choice(WORDS) for _ in range(100)]))
             for _ in range(30)] + [("", ""), (None, ""), ("a", "b")]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    got = [r[0] for r in df.select(fingerprints.likeness(df.fa, df.fb)).collect()]
    counts = [(np.array([(a or "").split().count(w) for w in WORDS]), np.array([b.split().count(w) for w in WORDS])) for a, b in pairs[:30]]
    true = [np.minimum(a, b).sum() / np.maximum(a, b).sum() for a, b in counts]
    assert abs(np.mean(got[:30]) - np.mean(true)) < 0.05 and got[30:] == [1.0, 1.0, 0.0]


def test_fingerprints_weigh_a_dominant_word(spark):
    # One word shared 1,000 or 100 times; the others differ.
    for times, true in ((1000, 1000 / 1400), (100, 100 / 500)):
        pairs = [(*(" ".join([f"hot{i}"] * times + [f"{side}{i}x{k}" for k in range(200)]) for side in "ab"),) for i in range(30)]
        df = spark.createDataFrame(pairs, "a string, b string")
        df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
        assert abs(np.mean([r[0] for r in df.select(fingerprints.likeness(df.fa, df.fb)).collect()]) - true) < 0.04


def test_fingerprints_weigh_words_that_differ_only_in_number(spark):
    # The same words in both texts, 900 against 300 and 20 against 60 times.
    pairs = [(" ".join([f"a{i}"] * 900 + [f"b{i}"] * 20), " ".join([f"a{i}"] * 300 + [f"b{i}"] * 60)) for i in range(40)]
    df = spark.createDataFrame(pairs, "a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    assert abs(np.mean([r[0] for r in df.select(fingerprints.likeness(df.fa, df.fb)).collect()]) - 320 / 960) < 0.03


def test_words_that_disclose_an_address_are_found(spark, none):
    # Invented people and addresses.
    rows = [(i, f"{prose(5)} Zebedee wrote {prose(3)} zed@example.org {prose(6)}") for i in range(6)] \
        + [(10 + i, f"{prose(9)} person{i}@example.com {prose(9)}") for i in range(600)] + [(900, "Zebedee left"), (901, None)]
    people = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in sanitise.find_personal_data(people).collect()}
    assert [(s.kind, s.start, s.end) for s in found[900].spans] == [("term", 0, 7)] and found[901].spans == []
    clean = spark.createDataFrame([found[0]], "doc_id long, text string, spans array<struct<kind:string,start:int,end:int,value:string>>")
    text = clean.select(sanitise.sanitised(clean.text, clean.spans)).first()[0]
    assert "[term] [term]" in text or "[term] wrote" in text
    assert "zed@" not in text and "[email]" in text
    assert sanitise.find_personal_data(none).count() == 0


def test_a_name_in_a_contact_block_discloses_each_value(spark):
    # Invented people, addresses and numbers; the card number is a well-known test number.
    rows = [(i, f"{prose(20)} Zebedee zed@example.org +44 20 7946 0958, 4111 1111 1111 1111 {prose(20)}") for i in range(6)] \
        + [(10 + i, f"{prose(9)} person{i}@example.com {prose(9)}") for i in range(600)] + [(900, "Zebedee left")]
    people = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in sanitise.find_personal_data(people).collect()}
    assert [(s.kind, s.start, s.end) for s in found[900].spans] == [("term", 0, 7)]
    # A use between two equal values counts once, also at the very start or end of a text.
    twice = spark.createDataFrame([("Zoe a@b.org Zebedee a@b.org Max",)], "text string")
    pairs = sanitise.words_beside_values(twice.withColumn("spans", sanitise.personal_data(twice.text))).collect()
    assert {(r.term, r.n, r.beside) for r in pairs if r.term == "Zebedee"} == {("Zebedee", 1, 1)}


def test_words_disclose_frequent_values_and_those_of_small_tables(spark):
    # Invented people and addresses; one address has a third of all mentions, then there is only one.
    hot = [(i, f"{prose(20)} Zebedee zed@example.org {prose(20)}") for i in range(20)] + [(900, "Zebedee left")]
    rest = [(100 + i, f"{prose(20)} person{i}@example.com {prose(20)}") for i in range(40)]
    for rows in (hot + rest, hot):
        found = {r.doc_id: r for r in sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert [(s.kind, s.start, s.end) for s in found[900].spans] == [("term", 0, 7)]


def test_short_names_disclose_an_address(spark):
    # Invented people and addresses.
    names = [("Kim", "kim@example.org"), ("王伟", "wang@example.org"), ("X", "x@example.org")]
    rows = [(10 * k + i, f"{prose(20)} {name} {address} {prose(20)}") for k, (name, address) in enumerate(names) for i in range(6)] \
        + [(100 + i, f"{prose(20)} person{i}@example.com {prose(20)}") for i in range(60)] + [(900, "Kim, 王伟, X"), (901, "Kim@example.org")]
    found = sanitise.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r for r in found.select("doc_id", "spans", sanitise.sanitised(found.text, found.spans).alias("clean")).collect()}
    assert [(s.kind, s.value) for s in texts[900].spans] == [("term", "Kim"), ("term", "王伟"), ("term", "X")]
    # The name is also the start of the address, which goes as a whole.
    assert "[term] [email]" in texts[0].clean and texts[901].clean == "[email]"


def test_licence_notices(spark, none):
    model = licences.fit([prose(12) for _ in range(200)])
    rows = [(0, f"{prose(20)}\nLicensed under the Apache License, Version 2.0.\n{prose(9)}"), (1, prose(50)), (2, None),
            (3, "This work is licensed under the GNU General Public License, version 3.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert {r.doc_id: [(n.line, n.family) for n in r.notices if n.confirmed] for r in found} == {
        0: [(1, "apache")], 1: [], 2: [], 3: [(0, "gpl")]}
    assert licences.find_licences(none, model).count() == 0


def test_licence_paragraphs_and_wrapped_notices(spark):
    model = licences.fit([prose(12) for _ in range(200)])
    apache = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
              "with the License. You may obtain a copy of the License at")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
           "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software")
    wrapped = f"{prose(20)}\nThis work is licensed under the GNU Lesser\nGeneral Public License, version 3.\n{prose(20)}"
    texts = [apache, textwrap.fill(apache, 60), mit, textwrap.fill(mit, 60), wrapped,
             f"{prose(9)}\n\nMIT License\nApache License 2.0\n{prose(9)}", "\n".join(prose(12) for _ in range(300))]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert {r.doc_id: [(n.line, n.family) for n in r.notices if n.confirmed] for r in found} == {
        0: [(0, "apache")], 1: [(0, "apache")], 2: [(0, "mit")], 3: [(0, "mit")], 4: [(1, "lgpl")],
        5: [(2, "mit"), (3, "apache")], 6: []}


def test_derived_records_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>no</script><p>One<b>two</b></p><a href='/x'>link</a><!-- gone -->"
    schema = "record_id string, target_uri string, date string, http_headers string, body string"
    responses = spark.createDataFrame([("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s", page),
                                       ("<urn:uuid:2>", None, None, None, None), (None, "u", "d", "h", "b")], schema)
    records = web_archive.derive_records(responses)
    rows = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(rows) == 4 and rows["<urn:uuid:1>", "conversion"].block == "A & B\nOnetwo\nlink"
    assert rows["<urn:uuid:1>", "metadata"].block == "title: A & B\r\nhttp-server: s\r\noutlink: /x\r\n"
    assert rows["<urn:uuid:2>", "conversion"].block == "" and rows["<urn:uuid:1>", "metadata"].payload_digest == web_archive.digest(page.encode())
    path = run_dir(spark, "archive-test")
    web_archive.write_archive(records, path)
    whole = b"".join(gzip.decompress(bytes(r.content)) for r in spark.read.format("binaryFile").load(path).collect()).decode()
    parts = re.findall(r"WARC/1\.1\r\n(.*?)\r\n\r\n", whole, re.S)
    assert len(parts) == 4 and all(f"Content-Length: {r.content_length}" in whole for r in rows.values())
