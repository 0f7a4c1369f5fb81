"""Searches over documents against brute force on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from boxpulse.llm import decontamination as D
from boxpulse.llm import licenses as L
from boxpulse.llm import long_repeats as R
from boxpulse.llm import simhash as H
from boxpulse.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def smallest_reachable(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def prose(rng, words):
    return " ".join(rng.choice(["red", "green", "blue", "stone", "river", "hill", "Über", "sky", "old", "new"]) + str(rng.randint(0, 40))
                    for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared = prose(rng, 30)
    out = [prose(rng, rng.randint(1, 60)) for _ in range(40)]
    out += [out[3], out[3], out[3].upper(), out[7] + " end", shared + out[8], out[9] + shared, None, "", "  ", "a" * 300, "a" * 120,
            prose(rng, 3000)]
    return dict(enumerate(out))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(7, 7), (300, 200), (200, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    expected = smallest_reachable(links, {n for link in links for n in link if link[0] != link[1]})
    assert got == expected


@pytest.mark.parametrize("tile_rows", [4, 2048])
def test_simhash_groups_equal_those_of_all_pairs(spark, texts, tile_rows):
    prints = {i: H.fingerprint((t or "").encode()) for i, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    rows = H.near_duplicates(spark.createDataFrame(list(texts.items()), SCHEMA), tile_rows=tile_rows).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == smallest_reachable(links, prints)
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints


def test_a_text_stays_if_another_with_its_id_is_a_duplicate(spark, texts):
    docs = [(1, texts[3]), (2, texts[3]), (2, texts[5]), (3, texts[3]), (None, texts[3])]
    kept = H.keep_first(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {tuple(r) for r in kept} == {docs[0], docs[1], docs[2], docs[4]}


def test_fingerprints_equal_a_count_of_bits():
    text = "One two  three\tfour FIVE six one two three four"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), seed=42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert H.fingerprint(text.encode()) == expected
    assert H.fingerprint(b"Two words") == xxhash.xxh64_intdigest("two words", seed=42) and H.fingerprint(b" ") == 0


def test_tile_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 30, dtype="u8")
    near = [s ^ np.uint64(1 << int(b)) ^ np.uint64(1 << int(c)) for s in seeds for b, c in rng.integers(0, 64, (20, 2))]
    prints = np.unique(np.concatenate([seeds, np.array(near, "u8")]))
    ids = np.arange(len(prints))
    got = smallest_reachable(zip(*(x.tolist() for x in H.tile_links(prints, ids, 4))), ids.tolist())
    close = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4).tolist()
    assert got == smallest_reachable(close, ids.tolist())


@pytest.mark.parametrize("batches", [1, 5])
def test_repeats_are_removed_as_by_a_scan_of_all_strings(spark, texts, batches):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        own = {data[p:p + 50]: None for p in range(len(data) - 49)}
        covered = {q for p in range(len(data) - 49) if data[p:p + 50] in seen for q in range(p, p + 50)}
        seen |= own.keys()
        spans = sum(q - 1 not in covered for q in covered)
        expected[i] = (len(data), len(covered), spans, bytes(b for q, b in enumerate(data) if q not in covered))
    rows = R.remove_repeats(spark.createDataFrame(list(texts.items()), SCHEMA), batches).collect()
    assert {r[0]: (*r[1:4], bytes(r[4])) for r in rows} == expected
    assert sum(e[1] for e in expected.values()) > 1000


ITEM = "A train leaves the station at 9 hours and covers 120 km before Anna meets the other train, which has gone 80 km by then."


def test_benchmark_items_are_found_with_other_numbers_and_names(spark):
    changed = ITEM.replace("120", "450").replace("80", "75").replace("Anna", "Boris")
    mixed = ITEM.replace("120 km", "80 km")  # one value now stands for two
    docs = [(1, "Some words first. " + ITEM), (2, "Before it. " + changed + " After it."), (3, "A train leaves the station and that is all."),
            (4, None), (5, ""), (6, "9 120 80 " * 50), (7, "Other text. " + mixed)]
    items = spark.createDataFrame([(10, ITEM), (11, None), (None, ITEM), (12, "too short")], "item_id long, text string")
    frame = spark.createDataFrame(docs, SCHEMA)
    found = {(r["doc_id"], r["item_id"]): r["matched_words"] for r in D.contaminated(frame, items).collect()}
    assert {(1, 10), (2, 10)} <= found.keys() <= {(1, 10), (2, 10), (7, 10)}
    assert found.get((7, 10), 0) < found[1, 10]
    assert {r["doc_id"] for r in D.contaminated(frame, items, block_bytes=20).collect()} == {d for d, _ in found}
    assert {r["doc_id"] for r in D.drop_contaminated(frame, items).collect()} == {d for d, _ in docs} - {d for d, _ in found}


def test_benchmark_items_are_found_when_the_subject_of_each_sentence_is_renamed():
    item = b"Tom has 3 red marbles. Tom buys 4 more marbles. Tom loses 2 marbles. How many marbles are left?"
    index = D.Items([(1, item)])
    whole = [{"item_id": 1, "matched_words": 19, "item_words": 19}]
    assert index.search(item) == index.search(b"Look: " + item.lower().replace(b"tom", b"Tom")) == whole
    assert index.search(item.lower()) == whole
    (found,) = index.search(b"A question.\n" + item.replace(b"Tom", b"Sam").replace(b"3", b"5"))
    assert found["matched_words"] >= 17
    assert not index.search(b"Sam has 3 red apples. Ann buys 4 more pears. Tim loses 2 plums. How many are left?")


def test_short_items_are_found_word_for_word():
    index = D.Items([(1, b"What is the capital of France?"), (2, b"Who wrote it?"), (3, ITEM.encode())])
    assert index.search(b"He asked: what is the capital of France? Paris.") == [{"item_id": 1, "matched_words": 6, "item_words": 6}]
    assert not index.search(b"What is the capital of Spain? Who wrote it?")
    assert [r["item_id"] for r in index.search(ITEM.encode() + b" What is the capital of France?")] == [1, 3]


def test_names_with_accents_are_placeholders():
    item = "José has 3 red marbles. José buys 4 more marbles. José loses 2 marbles. How many marbles are left?"
    for name in ("Sam", "Zoë", "Øystein", "Иван"):
        (found,) = D.Items([(1, item.encode())]).search(item.replace("José", name).encode())
        assert found["matched_words"] >= 17


def test_copied_passages_are_found_as_by_a_scan_of_all_windows():
    rng = random.Random(8)
    words = lambda n: [rng.choice("abcdefghij") + rng.choice("klmnopqrst") for _ in range(n)]
    items = {i: words(rng.randint(4, 40)) for i in range(60)}
    index = D.Items([(i, " ".join(w).encode()) for i, w in items.items()])
    hits = 0
    for _ in range(300):
        text = words(20)
        for item in rng.sample(list(items.values()), 2):
            start = rng.randint(0, len(item) // 2)
            text += item[start:start + rng.randint(4, 40)] + words(5)
        windows = {n: {tuple(text[p:p + n]) for p in range(len(text) - n + 1)} for n in range(4, 9)}
        expected = {}
        for i, item in items.items():
            size = min(D.WINDOW, len(item))
            covered = {q for p in range(len(item) - size + 1) if tuple(item[p:p + size]) in windows[size] for q in range(p, p + size)}
            run = max((b - a for a in covered for b in range(a + 1, len(item) + 1) if covered.issuperset(range(a, b))), default=0)
            if run >= D.MIN_RUN or covered and len(covered) >= D.MIN_SHARE * len(item):
                expected[i] = len(covered)
        assert {r["item_id"]: r["matched_words"] for r in index.search(" ".join(text).encode())} == expected
        hits += len(expected)
    assert hits > 100


def test_licences_have_the_dice_coefficient_of_all_pairs(spark):
    mit = next(t for n, t in L.TEMPLATES if n == "MIT")
    docs = {1: "Prose.\nReleased under the MIT License.\nMore prose.", 2: mit, 3: mit.replace(". ", ".\n"), 4: "the of and to", 5: None,
            6: "", 7: "Licensed under the Apache License, Version 2.0", 8: mit[:200]}
    got = {(r["doc_id"], r["license"]): r["dice"] for r in L.find_licenses(spark.createDataFrame(list(docs.items()), SCHEMA)).collect()}
    expected = {}
    for i, text in docs.items():
        for part in {text or "", *(text or "").split("\n")}:
            grams = set(L.template_bigrams(part))
            scores = [(-2 * len(grams & set(L.template_bigrams(t))) / (len(grams) + len(L.template_bigrams(t))), n) for n, t in L.TEMPLATES]
            best, name = min(scores)
            if -best >= L.MIN_DICE:
                expected[i, name] = max(-best, expected.get((i, name), 0))
    assert got == pytest.approx(expected) and {i for i, _ in got} == {1, 2, 3, 7}


def test_licences_are_found_inside_longer_texts(spark):
    text = {n: t for n, t in reversed(L.TEMPLATES)}
    around = "The people of the town know the river. " + prose(random.Random(3), 600) + ". "
    paragraphs = text["MIT"].replace("conditions: ", "conditions:\n\n").replace("Software. THE", "Software.\n\nTHE")
    clauses = text["BSD-3-Clause"].replace(" 1. ", "\n\n1. ").replace(" 2. ", "\n\n2. ").replace(" 3. ", "\n\n3. ")
    docs = [(1, f"{around}\n\n{paragraphs}\n\n{around}"), (2, f"{clauses}\nimport os\nprint(os.name)\n" + "x = call(y)\n" * 9 + around),
            (3, f"{around}This tool is released under the MIT License. {around}"), (4, around), (5, None), (6, "one")]
    rows = L.find_licenses(spark.createDataFrame(docs, SCHEMA)).collect()
    assert {(r["doc_id"], r["license"], r["n_passages"]) for r in rows} == {(1, "MIT", 1), (2, "BSD-3-Clause", 1), (3, "MIT", 1)}
    assert all(r["dice"] > 0.95 for r in rows)


def test_sibling_licences_are_told_apart(spark):
    gnu = ("Frob is free software; you can redistribute it and/or modify it under the terms of the GNU {0} Public License as published by the "
           "Free Software Foundation; either version {1} of the License, or (at your option) any later version.\n\nFrob is distributed in the "
           "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
           "PARTICULAR PURPOSE. See the GNU {0} Public License for more details.")
    creative = "This work is licensed under a Creative Commons Attribution{} International License."
    texts = {
        gnu.format("General", "2"): "GPL-2.0-or-later", gnu.format("General", "3"): "GPL-3.0-or-later",
        gnu.format("Lesser General", "2.1"): "LGPL-2.1-or-later", gnu.format("Affero General", "3"): "AGPL-3.0-or-later",
        creative.format(" 4.0"): "CC-BY-4.0", creative.format("-NonCommercial 4.0"): "CC-BY-NC-4.0",
        creative.format("-ShareAlike 4.0"): "CC-BY-SA-4.0", creative.format("-NoDerivatives 4.0"): "CC-BY-ND-4.0",
        creative.format("-NonCommercial-NoDerivatives 4.0"): "CC-BY-NC-ND-4.0", creative.format("-NonCommercial 3.0"): None,
        "This work is licensed under the GNU General Public License.": "GPL-1.0-or-later",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.": "MPL-1.1",
    }
    around = "The people of the town know the river. "
    docs = [(i, text) for i, text in enumerate(texts)] + [(100 + i, f"{around}{text} {around}") for i, text in enumerate(texts)]
    found = {(r["doc_id"] % 100, r["license"]) for r in L.find_licenses(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert found == {(i, name) for i, name in enumerate(texts.values()) if name}
    assert L.find_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
