"""The corpus operators against brute-force versions on small made-up rows."""

import itertools
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm import (
    benchmark_decontamination,
    license_scan,
    line_dedup,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
    sharding,
    token_counts,
)
from telemetra.llm.tokens import vocabulary_path
from telemetra.session import checkpoint_root

# Columns that operators make themselves, to see that a caller's own don't disturb them.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "n_words string, kept string, shard string, n_dropped string, bits string, length string")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(400)]
    return " ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(400)], k=n))


def table(spark, rows):
    checkpoint_root(spark)
    return spark.createDataFrame([(i, t, lang, source, None, "x", "x", "x", "x", "x", "x") for i, t, lang, source in rows], SCHEMA)


ODD = [
    (1, prose(1, 80), "en", "a"), (1, prose(1, 80), "en", "a"), (2, None, "en", "a"), (3, "", None, None), (4, " \t\r\n\x0b", "en", "a"),
    (5, prose(5, 60_000), "de", "b"), (6, "Ünï côde 日本語 𝒳𝒴 \x85  x y", "en", "a"), (None, prose(7, 90), None, "a"), (None, None, None, None),
    (8, "word", "en", "b"), (9, "a b c a b c a b c\n\na b c\na b c", "en", "b"), (10, "#1 * $ % & | < > #", "en", "b"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, ODD).where("false")


def texts_of(rows):
    return sorted((t or "" for _, t, *_ in rows))


def test_text_counts(odd, empty):
    def counts(text):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    found = quality_rules.measure_texts(odd).select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, found)) == Counter(counts(t) for _, t, *_ in ODD)
    assert quality_rules.measure_texts(empty).count() == 0


def test_binomial_tail(spark):
    cases = [(n, k) for n in (1, 7, 300, 2000) for k in (0, 1, 3, 20) if k < n * 0.05]
    df = spark.createDataFrame(cases, "n long, k long").select("n", "k", quality_rules.binomial_tail(F.col("n"), F.col("k"), 0.05).alias("p"))
    for n, k, p in df.collect():
        assert p == pytest.approx(sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_quality_rules_keep_good_and_drop_bad(spark, odd, empty):
    good = [(i, prose(i, 120), "en" if i % 2 else "de", "a") for i in range(1200)]
    bad = [(i, prose(i, 80) + " #$%& ***|| <<>>" * 30, "en", "a") for i in range(2000, 2300)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 2000), 0) for i in [*range(0, 1200), *range(2000, 2200)]], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_rules.keep_good_documents(docs, labels).collect()}
    assert len(kept & set(range(1200))) >= 0.95 * 1200
    assert not kept & set(range(2000, 2300))
    # without labels only the fixed rules hold
    assert {r.doc_id for r in quality_rules.keep_good_documents(odd, labels.where("false")).collect()} == {1, 5, None}
    assert quality_rules.keep_good_documents(empty, labels).columns == empty.columns


def test_boilerplate_lines(spark, odd, empty):
    menu, rare = "Home | News | About", "seen twice"
    rows = [(i, f"{menu}\n{prose(i, 9)}\n\n" + (rare if i < 2 else "own") + str(i % 50), "en", "a") for i in range(100)]
    rows += [(i, f"{menu}\n{prose(i, 9)}", "en", "b" if i < 103 else None) for i in range(100, 106)]
    pages = Counter(s for *_, s in rows)
    holding = Counter((s, x.strip()) for _, t, _, s in rows for x in {x.strip() for x in t.split("\n")} if x.strip())

    def clean(text, source):
        return "\n".join(x for x in text.split("\n") if not (n := holding[source, x.strip()]) >= 5 or n <= 0.1 * pages[source])

    found = line_dedup.drop_boilerplate(table(spark, rows)).collect()
    assert {r.doc_id: r.text for r in found} == {i: clean(t, s) for i, t, _, s in rows}
    assert sum(r.n_dropped for r in found) == 100  # site b and the pages without one are too small
    assert sorted(r.text or "" for r in line_dedup.drop_boilerplate(odd).collect()) == texts_of(ODD)
    assert line_dedup.drop_boilerplate(empty).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    copied = f"{prose(1, 30)}\n{prose(2, 30)}"
    rows = [(i, f"menu\n{copied}" if i < 20 else f"menu\n{prose(i, 9)}", "en", "a") for i in range(60)]
    rows += [(i, copied + "\n" * (i % 3), "en", "b") for i in range(60, 80)]
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(table(spark, rows)).collect()}
    assert found == {i: t.removeprefix("menu\n") for i, t, *_ in rows}


def test_boilerplate_of_many_lines_is_joined(spark, monkeypatch):
    docs = table(spark, [(i, f"top\n{i}", "en", "a") for i in range(40)])
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", 0)
    assert {r.text for r in line_dedup.drop_boilerplate(docs).collect()} == {str(i) for i in range(40)}


def simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= 4:
            root[max(top(a), top(b))] = min(top(a), top(b))
    return {p: top(p) for p in prints}


def test_near_duplicate_groups(spark, odd, empty):
    rows = list(ODD)
    for i in range(100, 160):  # copies with a word changed, and copies of those
        words = prose(i % 12, 300).split()
        words[i] = "changed"
        rows.append((i, " ".join(words), "en", "a"))
    roots = components({simhash(t) for _, t, *_ in rows})
    least = {}
    for i, t, *_ in rows:
        if i is not None:
            least[roots[simhash(t)]] = min(i, least.get(roots[simhash(t)], i))
    found = near_duplicates.near_duplicate_groups(table(spark, rows)).collect()
    assert Counter((r.doc_id, r.bits % 2**64, r.component_id) for r in found) == Counter(
        (i, simhash(t), least.get(roots[simhash(t)])) for i, t, *_ in rows)
    assert Counter(r.doc_id for r in near_duplicates.keep_one_of_each(table(spark, rows)).collect()) == Counter(set(least.values())) + Counter([None, None])
    assert near_duplicates.keep_one_of_each(empty).columns == empty.columns


def test_every_close_pair_of_fingerprints_is_linked(spark):
    checkpoint_root(spark)
    rng = random.Random(0)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for p in list(prints):
        for bits in (1, 3, 4, 5):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = {p - (p >> 63 << 64) for p in prints}
    want = {(a, b) for a, b in itertools.combinations(sorted(signed), 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    found = near_duplicates.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_long_chains_are_one_component(spark):
    checkpoint_root(spark)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 140)]
    found = near_duplicates.connect(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 140)}


def test_benchmark_questions_with_other_values(spark, odd, empty):
    question = "On Monday the trader Marco sold 12 boxes of apples for 30 dollars and then Marco bought 12 more boxes. How much did each box cost?"
    benchmark = spark.createDataFrame([(1, question, "x"), (2, None, "x"), (3, "too short", "x")], "item_id long, text string, doc_id string")
    other = question.replace("Marco", "Elena").replace("12", "45").replace("30", "99")
    rows = [(1, f"{prose(1, 60)}. {question} {prose(2, 60)}", "en", "a"), (2, f"{prose(3, 5000)}. {other}", "en", "a"),
            (3, f"{prose(3, 60)}. {other.replace('45 more', '46 more')}", "en", "a"), (4, prose(4, 400), "en", "a"), (1, question, "en", "a")]
    docs = table(spark, rows)
    assert {(r.doc_id, r.item_id) for r in benchmark_decontamination.find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 1)}
    assert sorted(r.doc_id for r in benchmark_decontamination.drop_leaks(docs, benchmark).collect()) == [3, 4]
    assert benchmark_decontamination.drop_leaks(odd, benchmark).count() == len(ODD)
    assert benchmark_decontamination.drop_leaks(odd, benchmark.where("false")).count() == len(ODD)
    assert benchmark_decontamination.drop_leaks(empty, benchmark).count() == 0


def test_edited_and_short_benchmark_questions(spark):
    question = "On Monday the trader Marco sold 12 boxes of apples for 7 dollars and then he bought some more boxes. How much did each box cost?"
    short, sparse = "What is 12 plus 7?", "Add 12 and 7 and 3 and 9 and 15 and 4 and 8"
    benchmark = spark.createDataFrame([(1, question), (2, short), (3, sparse), (4, "12 of 7")], "item_id long, text string")
    found = {
        1: question.replace("dollars and", "dollars and only"), 2: question.replace(" 7 ", " 7.5 "), 3: question.replace(" 7 ", " 1,700 "),
        4: question.replace("12", "9").replace(" 7 ", " 9 "), 5: question.replace("Marco", "Elena Maria Bianchi"), 6: question.replace("dollars and then", "dollars then"),
    }
    others = {11: (short.replace("12", "40"), 2), 12: (sparse.replace("15", "2,5"), 3), 13: ("12 of 7", 4)}
    # where questions usually stand: behind a mark, in a line of their own, or in capitals
    others |= {30 + i: (lead + short.replace("12", "31"), 2) for i, lead in enumerate(["Q: ", "Question: ", "Problem 3\n", "Task\n\n", "1) "])}
    others |= {40: (short.upper(), 2), 41: ("QUESTION: " + question.upper().replace("MARCO", "Marco"), 1)}
    clean = {20: "3 of 5", 21: "What is 12 minus 7?", 22: sparse[:20], 23: "On Monday the trader Marco sold 12 boxes of pears"}
    rows = {**found, **{i: t for i, (t, _) in others.items()}, **clean}
    docs = table(spark, [(i, f"{prose(i, 60)}. {t} {prose(i + 50, 60)}", "en", "a") for i, t in rows.items()])
    assert {(r.doc_id, r.item_id) for r in benchmark_decontamination.find_leaks(docs, benchmark).collect()} == {(i, 1) for i in found} | {(i, q) for i, (_, q) in others.items()}


def test_benchmark_question_behind_endless_names(spark):
    question = "On Monday the trader Marco sold 12 boxes of apples for 7 dollars and then he bought some more boxes."
    docs = table(spark, [(1, f"the {'Anna Berg ' * 50_000}. {question}", "en", "a"), (2, f"the {'Anna Berg ' * 50_000}", "en", "a")])
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.first_word) for r in benchmark_decontamination.find_leaks(docs, benchmark).collect()] == [(1, 1, 2)]


def test_packed_pieces_hold_every_token_once(odd, empty):
    plain = Tokenizer.from_file(vocabulary_path())
    want = Counter((i, *plain.encode(t or "", add_special_tokens=False).ids, 0) for i, t, *_ in ODD)
    rows = packing.training_sequences(odd.where("doc_id is not null").dropDuplicates(["doc_id"])).orderBy("doc_id", "piece").collect()
    documents, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(documents.setdefault(r.doc_id, [])) and len(ids) == r.length
        documents[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {(i, *ids) for i, ids in documents.items()} == {x for x in want if x[0] is not None}
    for pieces in sequences.values():
        pieces.sort()
        assert [a for a, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 2048
    assert packing.training_sequences(odd).select("doc_id", "piece").where("piece = 0").count() == len(ODD)
    assert packing.training_sequences(empty).count() == 0


def test_ids_of_a_large_group_travel_in_two_bytes(spark):
    plain = Tokenizer.from_file(vocabulary_path())
    texts = {i: prose(i, 4) for i in range(packing.BATCH_PIECES * 2 + 5)}
    pieces = packing.token_pieces(table(spark, [(i, t, "en", "a") for i, t in texts.items()]))
    assert pieces.where("length(ids) <> 2 * length").count() == 0
    rows = packing.pack_pieces(pieces, 1).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: [*plain.encode(t).ids, 0] for i, t in texts.items()}
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(texts)


def fewest(lengths, size):
    """The least number of sequences, by trying every way to add each piece."""
    best = len(lengths)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[k]:
                left = list(rooms)
                left.remove(room)
                place(k + 1, [*left, room - lengths[k]])
        place(k + 1, [*rooms, size - lengths[k]])

    place(0, [])
    return best


def test_packing_is_close_to_the_best():
    rng, extra = random.Random(3), 0
    for _ in range(200):
        lengths = sorted((rng.randint(1, 100) for _ in range(rng.randint(1, 9))), reverse=True)
        number, offset = packing.pack_lengths(np.array(lengths), 100)
        for k in set(number.tolist()):
            own = sorted((offset[i], lengths[i]) for i in range(len(lengths)) if number[i] == k)
            assert all(a + n == b for (a, n), (b, _) in itertools.pairwise(own)) and own[-1][0] + own[-1][1] <= 100
        more = len(set(number.tolist())) - fewest(lengths, 100)
        assert more <= 1
        extra += more
    assert extra <= 6


def test_shards_are_even_and_gapless(spark, odd, empty):
    docs = spark.range(0, 20_003, 1, 7).withColumn("slot", F.lit("x"))
    rows = sharding.shuffle_into_shards(docs, 8).collect()
    assert sorted(r.id for r in rows) == list(range(20_003))
    for k in range(8):
        own = sorted((r.slot, r.id) for r in rows if r.shard == k)
        assert len(own) in (2500, 2501) and [s for s, _ in own] == list(range(len(own)))
        ids = np.array([i for _, i in own])
        assert abs(np.corrcoef(ids, np.arange(len(ids)))[0, 1]) < 0.1 and abs(ids.mean() - 10_001) < 600
    assert sharding.shuffle_into_shards(odd, 8).groupBy("shard").count().count() == 8
    assert sharding.shuffle_into_shards(empty, 8).count() == 0


def test_communication_matrix_follows_the_hypergeometric_law():
    draws = np.array([sharding.communication_matrix([30, 50, 20], 4, seed)[0] for seed in range(3000)])
    assert (draws.sum(axis=1) == 30).all()
    # 30 of 100 rows, 25 of which go to each shard
    assert np.allclose(draws.mean(axis=0), 7.5, atol=0.15)
    assert np.allclose(draws.var(axis=0), 30 * 0.25 * 0.75 * 70 / 99, rtol=0.12)


def test_shares_of_large_partitions_follow_the_hypergeometric_law():
    rng = np.random.default_rng(3)
    for wanted, other, draws in ((125, 875, 900), (10, 5, 12), (1, 999, 500), (3 * 10**9, 10**10, 12 * 10**9), (10**12, 10**12, 4 * 10**6), (7, 0, 5), (5, 6, 0)):
        found = np.array([sharding.draw_share(rng, wanted, other, draws) for _ in range(1500)], float)
        total, mean = wanted + other, draws * wanted / (wanted + other)
        variance = mean * other / total * (total - draws) / max(total - 1, 1)
        assert found.min() >= max(0, draws - other) and found.max() <= min(wanted, draws)
        assert abs(found.mean() - mean) <= 4 * (variance / 1500) ** 0.5 and found.var() == pytest.approx(variance, rel=0.15)


def test_license_notices(spark, odd, empty):
    mit = license_scan.NOTICES["MIT"][1]
    rows = [(1, f"{prose(1, 900)} {mit}, {prose(2, 30)}", "en", "a"), (2, mit.upper().replace(" ", "\n  * "), "en", "a"),
            (3, mit.replace("software", "program"), "en", "a"), (4, " ".join(mit.split()[:9]), "en", "a"), (5, prose(5, 3000), "en", "a")]
    found = {(r.doc_id, r.license): r for r in license_scan.scan_licenses(table(spark, rows)).collect()}
    assert {(1, "MIT"), (2, "MIT"), (3, "MIT")} <= set(found) and not {4, 5} & {i for i, _ in found}
    assert found[1, "MIT"].containment == 1 and found[1, "MIT"].first_word == 900
    for notices in license_scan.NOTICES.values():  # each is found at every place in a text
        for notice in notices:
            placed = table(spark, [(k, f"{prose(k, k)} {notice} {prose(k, 20)}", "en", "a") for k in range(1, 12)])
            assert {r.doc_id for r in license_scan.scan_licenses(placed).collect()} == set(range(1, 12)), notice
    assert license_scan.scan_licenses(odd).count() == license_scan.scan_licenses(empty).count() == 0


def test_each_notice_is_one_row(spark):
    free = """This program is free software: you can redistribute it and/or modify
        it under the terms of the GNU {} as published by
        the Free Software Foundation, either version {} of the License, or
        (at your option) any later version."""
    conditions = """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above notice."""
    texts = {
        "GPL-3.0": free.format("General Public License", 3), "AGPL-3.0": free.format("Affero General Public License", 3),
        "GPL-2.0": free.format("General Public License", 2).replace("software:", "software;"), "BSD-2-Clause": conditions,
        "BSD-3-Clause": conditions + """ 3. Neither the name of the copyright holder nor the names of its contributors may
            be used to endorse or promote products derived from this software without specific prior written permission.""",
        "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
            you may not use this file except in compliance with the License.""",
        "MPL-2.0": "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0. If a copy of the MPL was not distributed",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided",
        "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "all-rights-reserved": "© 2024 Example. All rights reserved.",
    }
    docs = table(spark, [(i, f"{prose(i, 30)} {t} {prose(i, 300)} {t}", "en", "a") for i, t in enumerate(texts.values())] + [(99, "all rights are reserved", "en", "a")])
    found = Counter((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect())
    assert found == {(i, name): 2 for i, name in enumerate(texts)}


# Credentials below are made up for the test.
def test_secret_spans(spark, odd, empty):
    rng = random.Random(2)
    key = lambda n, letters: "".join(rng.choices(letters, k=n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = list(ODD)
    for i in range(100, 400):
        secret = [f'PassWord = "{key(20, letters)}"', f"api_key:{key(24, letters)}", f"AKIA{key(16, letters[:26])}", key(40, "0123456789abcdef"),
                  "token=abc", "𝒳 secret: ab.cd=e/f"][i % 6]
        rows.append((i, f"{prose(i, 40)} {secret} {prose(i + 1, 10)} {'-'.join(prose(i, 5).split())} tokens: {i}", "en", "a"))

    def base(text):
        found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(
            r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.ASCII) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        return tuple((k, a, b) for a, _, b, k in sorted(found))

    docs = table(spark, rows)
    model = secret_scan.fit_on_corpus(docs)
    found = secret_scan.scan_texts(docs, model).collect()
    assert Counter((r.doc_id, tuple(tuple(s) for s in r.found if s.kind != "learned")) for r in found) == Counter((i, base(t)) for i, t, *_ in rows)
    assert secret_scan.scan_texts(odd, secret_scan.train_model([], np.empty(0))).count() == len(ODD)
    assert secret_scan.scan_texts(empty, secret_scan.fit_on_corpus(empty)).count() == 0


def test_network_finds_keys_that_no_pattern_announces(spark):
    rng = random.Random(8)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = lambda: "".join(rng.choices(letters, k=rng.randint(20, 40)))
    name = lambda n, joint="": joint.join(w for w in prose(rng.randint(0, 10**6), n * 3).split() if len(w) > 4)[:60]
    # training texts have the known forms only, and long words
    training = [(i, f"{prose(i, 20)} token = '{key()}' {prose(i, 5)} {name(6)} {name(5)}.", "en", "a") for i in range(600)]
    model = secret_scan.fit_on_corpus(table(spark, training))
    settings = ["{}", "client_key = {}", "/srv/data/config/{}", "https://host.test/v1/{}/end", '"{}"']
    hidden = [(i, f"{prose(i, 9)} {settings[i % 5].format(key())} {prose(i, 4)}", "en", "a") for i in range(1000)]
    clean = [(i, f"{prose(i, 9)} {name(4, '_-/'[i % 3])} {name(5)} /usr/{name(3, '/')} {prose(i, 4)}", "en", "a") for i in range(1000, 2000)]
    found = {r.doc_id: len(r.found) for r in secret_scan.scan_texts(table(spark, hidden + clean), model).collect()}
    for i in range(5):
        assert np.mean([found[k] > 0 for k in range(i, 1000, 5)]) >= 0.9, settings[i]
    assert np.mean([found[k] > 0 for k in range(1000, 2000)]) <= 0.03


def test_views_cover_long_candidates():
    text = "ab " + "".join(map(chr, range(200, 420))) + " cd"
    for start, end in ((3, 223), (3, 43), (3, 44), (0, 2), (222, 223)):
        seen = secret_scan.views(text, start, end)
        assert all(len(v) == secret_scan.INSIDE + 2 * secret_scan.AROUND for v in seen)
        assert set(text[start:end]) <= {c for v in seen for c in v[secret_scan.AROUND:-secret_scan.AROUND]}
        assert seen[-1].rstrip("\0").endswith(text[end:end + secret_scan.AROUND])


def test_token_files_are_counted_over_block_edges(spark):
    checkpoint_root(spark)
    rng, rows, want = random.Random(5), [], []
    for name in "abcd":
        ids = [] if name == "d" else [rng.choice([0, 1, 2, 3, 9]) if name != "b" else 7 for _ in range(500)]
        size = 14 if name != "c" else 100_000
        data = np.array(ids, "<u2").tobytes()
        rows += [(name, k, bytearray(data[a:a + size])) for k, a in enumerate(range(0, len(data), size))]
        start, number = 0, 0
        for i, x in enumerate(ids):
            if x == 0:
                want.append((name, number, start, i - start, True))
                start, number = i + 1, number + 1
        if start < len(ids):
            want.append((name, number, start, len(ids) - start, False))
    blocks = spark.createDataFrame(rows, "file string, block int, content binary")
    assert sorted(tuple(r) for r in token_counts.count_tokens(blocks).collect()) == sorted(want)
    assert token_counts.count_tokens(blocks.where("false")).count() == 0


