"""Scores, counts, mixes and rewrites of documents."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import comb, log10

import numpy as np
import pytest
import sentencepiece

from boxpulse.llm import language_model as M
from boxpulse.llm import mixing as X
from boxpulse.llm import quality as Q
from boxpulse.llm import simhash, surrogates, toxicity
from boxpulse.llm.decontamination import drop_contaminated
from boxpulse.llm.token_counts import TokenCounter

SCHEMA = "doc_id long, text string"


def test_base_scores_are_word_frequencies_and_context_scores_generalise(spark):
    rng = random.Random(2)
    syllables = ["ba", "ko", "mi", "tu", "re", "la"]
    docs = [(i, " ".join("".join(rng.choices(syllables, k=3)) for _ in range(80))) for i in range(120)] + [(200, None), (201, "\t ")]
    counts = Counter()
    tokens = {i: [*M.words((t or "").encode()), M.END] for i, t in docs}
    for i, words in tokens.items():
        if not M.is_held_out(i):
            counts.update(words)
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in M.score_documents(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert rows.keys() == tokens.keys()
    for i, words in tokens.items():
        assert rows[i]["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
    noise = M.Trie(*M.count_pairs(iter([M.stream(w) for i, w in tokens.items() if not M.is_held_out(i)])))
    like, unlike = noise.score_streams([M.stream([b"bakomi", b"tutula"]), M.stream([b"qxzwvy", b"jjhhgg"])])
    assert like > unlike + 5


def test_probabilities_after_a_context_add_up_to_one():
    pairs, seen = M.count_pairs(iter([M.stream([b"banana", b"bandana", M.END])]))
    trie = M.Trie(pairs, seen)
    for context in (b" bana", b"zzzan", b"qqqqq"):
        after = (int.from_bytes(context) << 8) + np.arange(256, dtype="u8")
        assert (10 ** trie.score(after.astype("u8"))).sum() == pytest.approx(1)


def test_scores_use_every_context_of_a_rich_corpus(spark):
    rng = np.random.default_rng(9)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz0123456789,.;:  ", "u1")
    docs = [(i, rng.choice(letters, 20_000).tobytes().decode()) for i in range(400)]
    streams = {i: M.stream([*M.words(t.encode()), M.END]) for i, t in docs}
    pairs, seen = M.count_pairs(iter([s for i, s in streams.items() if not M.is_held_out(i)]))
    assert len(pairs) > 6_000_000
    some = list(streams)[:20]
    expected = M.Trie(pairs, seen).score_streams([streams[i] for i in some])
    found = {r["doc_id"]: r["score"] for r in M.score_documents(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert [found[i] for i in some] == pytest.approx(expected.tolist(), rel=1e-5)


def test_token_counts_equal_the_library_for_whole_and_chunked_texts():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    whole, chunked = sentencepiece.SentencePieceProcessor(model_proto=model), TokenCounter(model, chunk_chars=40, overlap_chars=6)
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "é", "漢字", "▁", "😀", "23", ". ", "<s>", "\x00", "ing", "tion", "\r\n", "\xa0"]
    for _ in range(1500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 80)))
        assert chunked.count(text) == len(whole.encode(text)), text


def test_sources_end_at_their_targets(spark):
    rng = random.Random(4)
    docs = [(i, " w" * rng.choice([0, 5, 40, 900]), rng.choice(["a", "b", "b", "b", "é", None])) for i in range(300)]
    docs += [(1000, "x " * 20, "tiny")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = [r.asDict() for r in X.mix(frame).collect()]
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(text.split())
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:  # share by weight until none is above three times its size
        level = (sum(sizes.values()) - sum(target.values())) / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] if above else level * weight[s] for s in above or free}
        free -= above or free
    taken = Counter()
    for r in rows:
        assert r["target"] == pytest.approx(target[r["source"]]) and r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 2 * X.PACKET_WORDS for s in names)
    assert sorted(map(str, rows)) == sorted(str(r.asDict()) for r in X.mix(frame).collect())
    words = sum(len(r["text"].split()) for r in X.mixed_documents(frame).collect())
    assert words == sum(taken.values())


def test_small_sources_end_at_their_targets(spark):
    docs = [(i, "w " * 100, f"s{i:03d}") for i in range(600)]
    for r in X.mix(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect():
        assert r["target"] == pytest.approx(50 * (1 + int(r["source"][1:]) % 3))
        assert abs(r["taken"] - r["target"]) <= 0.1 * r["target"]


def test_mix_keeps_every_row_without_or_with_the_same_id(spark):
    texts = [f"text {i}" for i in range(20)] + ["again and again"] * 5
    docs = spark.createDataFrame([(None if i % 2 else 7, t, "s", i) for i, t in enumerate(texts)], "doc_id long, text string, source string, row int")
    got = X.mixed_documents(docs).collect()
    assert sorted((r["row"], r["text"], r["copy"]) for r in got) == [(i, t, 1) for i, t in enumerate(texts)]
    assert X.mix(docs).count() == 25


def test_language_model_keeps_large_ids_beside_rows_without_one(spark):
    docs = spark.createDataFrame([(2**60 + 1, "a text"), (None, "a text"), (2, None)], SCHEMA)
    assert {r["doc_id"] for r in M.score_documents(docs).collect()} == {2**60 + 1, 2}


def test_surrogates_need_a_key_that_is_not_in_the_code(spark):
    assert surrogates.secret_key(spark) != surrogates.secret_key(spark)
    spark.conf.set("spark.boxpulse.surrogateKey", "made up for the test")
    try:
        assert surrogates.secret_key(spark) == "made up for the test"
    finally:
        spark.conf.unset("spark.boxpulse.surrogateKey")


def test_quality_metrics_and_exact_bounds():
    text = "one two three\none two three\n\n \nfour # five | one two three"
    words = text.split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
    assert Q.text_metrics(text.encode()) == (len(words), len("".join(words)), 2, 3, 1, len(again))
    assert Q.text_metrics("é ü".encode())[1] == 2 and Q.text_metrics(b"") == (0,) * 6
    for hits, trials, rate in ((0, 50, 0.1), (3, 80, 0.1), (20, 500, 0.06)):
        exact = sum(comb(trials, k) * rate**k * (1 - rate) ** (trials - k) for k in range(hits + 1))
        assert Q.at_most(hits, trials, rate) == pytest.approx(exact)


def test_quality_cutoffs_reject_noise_and_spare_good_documents(spark):
    rng = random.Random(6)
    prose = lambda: " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 5000)}" for _ in range(80))
    docs = [(i, prose(), "en", 1) for i in range(1500)]
    docs += [(i, " ".join(w + "###" for w in prose().split()), "en", 0) for i in range(1500, 1600)]
    docs += [(5000, None, None, 0), (5001, "", "xx", 1), (5002, " ".join(w + "###" for w in prose().split()), "xx", 0)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, quality int")
    kept = {r["doc_id"]: r["kept"] for r in Q.judge(frame, frame.select("doc_id", "quality")).collect()}
    assert sum(not kept[i] for i in range(1500)) <= 0.05 * 1500
    assert not any(kept[i] for i in range(1500, 1600))
    assert not kept[5000] and not kept[5001] and kept[5002]  # no labels, no cutoff


def test_surrogates_keep_format_distinctness_and_coreference(spark):
    # all personal data here is made up for the test
    text = ("Mr. Smith wrote to ann.lee@mail.example.com and bob.lee@mail.example.com. Mr. Smith called +1 (017) 555-7713 from "
            "192.0.2.17, paid with 4539578763621486 4485275742308327, token = \"0123456789abcdef0123456789abcdef\". 12 apples.")
    (new,) = (r["new"] for r in surrogates.with_surrogates(spark.createDataFrame([(1, text)], SCHEMA), "key", "new").collect())
    for original in ("Smith", "ann.lee", "bob.lee", "555-7713", "192.0.2.17", "4539578763621486", "4485275742308327", "0123456789abcdef"):
        assert original not in new["text"]
    assert re.fullmatch(r"Mr\. (\w+) wrote to (\S+)@\S+\.com and (\S+)@\S+\.com\. Mr\. \1 called \+1 \(\d{3}\) \d{3}-\d{4} from [\d.]+, "
                        r"paid with \d{16} \d{16}, token = \"[0-9a-f]{32}\"\. 12 apples\.", new["text"])
    cards = re.findall(r"\b\d{16}\b", new["text"])
    assert [surrogates.checksum(c) for c in cards] == [surrogates.checksum(c) for c in ("4539578763621486", "4485275742308327")]
    assert len({surrogates.encipher(b"k", "t", f"{i:04d}") for i in range(10_000)}) == 10_000


def test_people_of_one_document_keep_different_surrogates():
    # the names are made up for the test
    people = [f"{a}{b}{c}" for a in "BDFGHKLM" for b in ("ax", "ex", "ix", "ox", "ux") for c in ("ra", "ro", "ri", "ru", "re", "ka", "ko", "ki", "ku", "ke")]
    new = surrogates.Surrogates(b"key").rewrite(" and ".join(f"Mr {name}" for name in people))
    assert len(set(new.split(" and "))) == len(people) == 400
    given = surrogates.Surrogates(b"key").rewrite(" and ".join(f"Mrs {name} Smith" for name in people[:60]))
    assert len(set(given.split(" and "))) == 60


def test_every_mention_of_a_person_and_common_phone_formats_are_replaced():
    # the people and numbers are made up for the test
    text = ("Smith was early. Mr John Smith came. Smith said that SMITH's car, and Smiths, were late. Yesterday Peter Q. Miller met John. "
            "Miller left. The river rose on 01.02.2024 and 2024-01-02.")
    new = surrogates.Surrogates(b"key").rewrite(text)
    m = re.fullmatch(r"(\w+) was early\. Mr (\w+) \1 came\. \1 said that (\w+)'s car, and \1s, were late\. Yesterday (\w+) Q\. (\w+) met \2\. "
                     r"\5 left\. The river rose on 01\.02\.2024 and 2024-01-02\.", new)
    assert m and m[3] == m[1].upper() and not {"Smith", "John", "Peter", "Miller"} & set(m.groups())
    for phone in ("+49 30 12345678", "+4930123456", "01 23 45 67 89", "030/1234567", "91 234 56 78", "8 (495) 123-45-67", "+33 1 23 45 67 89"):
        found = surrogates.Surrogates(b"key")
        new = found.rewrite(f"Call {phone} now.")
        assert phone not in new and found.counts["phone"] == 1 and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"Call {phone} now.")


@pytest.mark.parametrize("text", [
    "83.200.000 people live here", "it cost 12 500 000 euros", "250 000 000 stars", "the seasons 2019 2020 2021 were wet",
    "sent at 1700000000000", "sent at 1700000000000000000", "ISBN 978-0-306-40615-7", "ISBN 0306406157", "bar code 9780306406157",
    "part AB12 3456 7890 1234"])
def test_ordinary_numbers_stay(text):
    assert surrogates.Surrogates(b"key").rewrite(text) == text


def test_months_stay_and_surrogates_keep_script_and_check_digits():
    # the people and the account are made up for the test
    m = re.fullmatch(r"Mr (\w+) came in May\. \w+ (\w+) left\.", surrogates.Surrogates(b"key").rewrite("Mr May came in May. John May left."))
    assert m and m[1] == m[2] != "May"
    m = re.fullmatch(r"Ms ([\u4e00-\u9fff]{2}) spoke\. 昨天(..)来了。", surrogates.Surrogates(b"key").rewrite("Ms 王芳 spoke. 昨天王芳来了。"))
    assert m and m[1] == m[2] != "王芳"
    for account in ("DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"):
        found = surrogates.Surrogates(b"key")
        new = found.rewrite(f"Pay to {account}, please.")[7:-9]
        assert new != account and new[:2] == account[:2] and surrogates.account_remainder(new) == 1 and found.counts["account"] == 1
        assert re.sub(r"\d", "0", re.sub("[A-Z]", "A", new)) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", account))


def test_toxicity_on_documents_kept_out_of_training(spark):
    rng = random.Random(7)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1200):
        bad = i % 6 == 0
        words = rng.choices(plain, k=60) + (rng.choices(["idiot", "worthless", "scum"], k=2) if bad else [])
        rows.append((i, " ".join(words), int(bad)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], SCHEMA)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 2 == 0 or r[0] % 3], "doc_id long, toxic int").filter("doc_id < 800")
    found = {r["doc_id"] for r in toxicity.toxic_documents(docs, labels).collect()}
    assert found == {r[0] for r in rows if r[2]}
    assert {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()} == {r["doc_id"] for r in docs.collect()} - found


def test_stages_keep_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, None, "x", 1), (1, None, None, "x", 1), (None, "some words", "s", None, None), (2, "", "", "y", 2), (3, "b " * 50_000, "s", "z", 3)]
    schema = "doc_id long, text string, source string, toxicity string, component_id int"
    for data in (rows, []):
        docs = spark.createDataFrame(data, schema)
        labels = spark.createDataFrame([], "doc_id long, toxic int")
        items = spark.createDataFrame([], "item_id long, text string")
        for out in (toxicity.drop_toxic(docs, labels), drop_contaminated(docs, items), surrogates.replace_personal_data(docs, "k")):
            assert out.columns == docs.columns and sorted(map(str, out.collect())) == sorted(map(str, docs.collect()))
        kept = simhash.keep_first(docs)
        assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} <= {1, 2, 3, None}
        X.mixed_documents(docs).collect()
        M.score_documents(docs.filter("doc_id > 1")).collect()
