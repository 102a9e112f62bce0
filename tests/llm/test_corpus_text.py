import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from corpus_rows import documents, invented, plain_words, spaced_words
from pyspark.sql import functions as F

from mortstat.llm import byte_bpe, chat_format, decontaminate, language_id, license_scan, recurrent_lm, sharding


def test_bpe_gives_the_ids_of_the_ranks(spark):
    ranks = byte_bpe.rank_file()
    known = {t: i for i, t in enumerate(byte_bpe.parse_ranks(ranks))}
    reference = tiktoken.Encoding("ranks", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    rnd = random.Random(1)
    signs = ["a", "Ab", "é", "日本", "😀", "'s", "'", " ", "  ", "\n", "\t", " ", "12", ".", "\x00", "<|endoftext|>"]
    texts = [None, "", " ", "a " * 5000, *("".join(rnd.choices(signs, k=rnd.randint(1, 30))) for _ in range(500))]
    rows = byte_bpe.encode_documents(documents(spark, texts), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == reference.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_chat_formatting_round_trip(spark):
    # Made-up turns that imitate the format's own control strings.
    texts = [None, "", "hi", "<|end|>", "<|turn|>user\nx<|end|>", "<\\|end|>", "<\\\\|x", "a<|", "\n", "</s>[INST] ok"]
    roles = ["user", "assistant", None, "us\ner", "<|n|>", "<\\|n|>"]
    rows = [(i % 7, i // 7, roles[i % 6], texts[i % 10]) for i in range(120)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_conversations(table)
    for row in formatted.collect():
        source = [(r or "", t or "") for c, _, r, t in rows if c == row["conv_id"]]
        assert [tuple(t) for t in row["turns"]] == source
        assert row["formatted"].count("<|end|>") == len(source)
    for row in chat_format.conversation_digests(formatted).collect():
        learned = "".join(t or "" for c, _, r, t in rows if c == row["conv_id"] and r == "assistant")
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_shards_are_even_and_stay_when_one_leaves(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.slot_owners(names, 4099), sharding.slot_owners(names[:-1], 4099)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if b != 9 and a != 9) < 0.15 * 4099
    table = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id bigint, shard string")
    rows = sharding.assign_shards(table, names, F.col("doc_id")).collect()
    assert len(rows) == 3 and {r["shard"] for r in rows} <= set(names)
    with pytest.raises(ValueError):
        sharding.slot_owners(names, 4098)


def test_contamination_matches_a_plain_search(spark):
    items = [invented(40, 1), invented(13, 2), invented(5, 3), ["the"] * 20, []]
    rnd = random.Random(5)
    texts = [None, "", "the the"]
    for i in range(60):
        words, item = invented(rnd.randint(0, 150), 100 + i), items[i % 4]
        a = rnd.randint(0, max(0, len(item) - 13))
        words[rnd.randint(0, len(words)) :] = item[a : a + rnd.randint(5, 30)] + words[:20]
        texts.append(", ".join(words).title())
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(0, " ".join(items[0])), (9, None)], "item_id bigint, text string")
    for per_pass in (7, 500_000):
        for row in decontaminate.contamination(documents(spark, texts), benchmark, per_pass=per_pass).collect():
            words, hit, ids = plain_words(texts[row["doc_id"]]), set(), set()
            for number, item in enumerate(items):
                for a in range(max(1, len(item) - 12) if item else 0):
                    window = item[a : a + 13]
                    for b in range(len(words) - len(window) + 1):
                        if words[b : b + len(window)] == window:
                            hit |= set(range(b, b + len(window)))
                            ids.add(str(number))
            assert tuple(row)[1:] == (len(words), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(words))


def test_proximity_matches_are_told_from_phrases(spark):
    item = invented(13, 8)
    texts = [" ".join(item), " ".join(item[:5] + item[5:][::-1]), " ".join(item[:6])]
    found = decontaminate.find_items(documents(spark, texts), spark.createDataFrame([(1, texts[0])], "item_id bigint, text string"))
    assert {(r["doc_id"], r["kind"]) for r in found.collect()} == {(0, "phrase"), (1, "proximity")}
    # An item that says some words twice is found in another order too.
    twice = [*item[:4], item[0], item[1], *item[4:8]]
    texts = [" ".join(sorted(twice)), " ".join(sorted(twice[1:4]))]
    found = decontaminate.find_items(documents(spark, texts), spark.createDataFrame([(1, " ".join(twice))], "item_id bigint, text string"))
    assert {(r["doc_id"], r["kind"]) for r in found.collect()} == {(0, "proximity")}


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with different letters, and texts in neither.
    def text(i):
        return " ".join(w.translate(str.maketrans("aeiou", "öäüyo")) if i % 2 else w for w in invented(30, i))

    rows = [(i, text(i), "ab"[i % 2]) for i in range(120)]
    model = language_id.train(spark.createDataFrame(rows[:80] + [(900, None, "a"), (901, "x", None)], "doc_id bigint, text string, lang string"), rows=60, landmarks=20)
    odd = [(200, None), (201, ""), (202, "12 + 3"), (203, "一二三" * 9000)]
    asked = spark.createDataFrame([(i, t) for i, t, _ in rows[80:]] + odd, "doc_id bigint, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.predict_languages(asked, model).collect()}
    assert sum(found[i][0] == lang for i, _, lang in rows[80:]) >= 38
    assert [found[i] for i in (200, 201, 202)] == [("und", 0.0)] * 3 and found[203][0] in "ab"
    nothing = language_id.train(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert {r["lang_pred"] for r in language_id.predict_languages(asked, nothing).collect()} == {"und"}


def test_language_model_counts_and_scores(spark):
    texts = [None, "", "A b", *(" ".join(random.Random(i).choices(["red", "Green", "blue", f"rare{i}"], k=40)) for i in range(60))]
    table = documents(spark, texts)
    rows = recurrent_lm.score_documents(table, table.where("doc_id % 5 <> 1"), known=3).collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in [*spaced_words(t), None])
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for row in rows:
        words = [*spaced_words(texts[row["doc_id"]]), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0


def test_language_model_gradient_and_normalisation():
    model = recurrent_lm.RecurrentModel(hidden=4, classes=3, size=2)
    state = np.random.default_rng(0).normal(size=(1, 4)).astype(np.float32)
    every = np.arange(model.rare + 1)
    assert np.exp(model.log_probs(np.repeat(state, len(every), 0), every)).sum() == pytest.approx(1, abs=1e-5)
    text = np.array([0, 1, 2, 3, 6] * 40)
    before = model.score(text, np.array([0, 100, 100, 200]))
    model.fit([text] * 5, lanes=2, epochs=30)
    after = model.score(text, np.array([0, 100, 100, 200]))
    assert after[1] == 0 and (after[[0, 2]] > before[[0, 2]] / 4).all()


def test_language_model_learns_from_every_training_document(spark):
    # Made-up texts: each of 3,200 documents has a pair of words that no other has.
    texts = [None, *(f"left{i} right{i}" for i in range(3200))]
    table = documents(spark, texts).repartition(4)
    total = 1 + 3 * 3200
    counts = recurrent_lm.token_counts(table)
    vocabulary = recurrent_lm._frequent(counts, 10_000, total, 6401)
    model = recurrent_lm.RecurrentModel(hidden=4, classes=101)
    before = model.weights["input"].copy()
    assert recurrent_lm.train(model, table, vocabulary, task_tokens=3000) == total
    moved = (model.weights["input"] != before).any(1)
    assert moved[vocabulary.ranks].sum() >= 6400
    assert recurrent_lm.class_count(40_000_000) > recurrent_lm.class_count(4_000_000) > recurrent_lm.class_count(400_000) > 32


def test_license_notices(spark):
    filler = " ".join(invented(40, 4))
    texts = [None, "", "MIT", f"{filler} Released under the MIT License. {filler}", "licensed under the gnu general public license, VERSION 2", f"{filler}\n" * 300 + "Licensed under CC BY-NC 4.0."]
    found = {(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert found == {(3, "MIT"), (4, "GPL-2.0"), (5, "CC-BY-NC-4.0")}


def test_license_scan_finds_nearly_all_contained_notices(spark):
    # Made-up notices of five words, the shortest that the scan promises to retrieve, each somewhere in a text of its own.
    notices = {f"L{i}": [" ".join(invented(5, 1000 + i))] for i in range(400)}
    rnd, texts = random.Random(6), []
    for i in range(400):
        filler = invented(60, 5000 + i)
        at = rnd.randint(0, 60)
        texts.append(" ".join([*filler[:at], notices[f"L{i}"][0], *filler[at:]]))
    found = {(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(documents(spark, texts), notices).collect()}
    contained = {(i, name) for i, t in enumerate(texts) for name, (notice,) in notices.items() if f" {notice} " in f" {t} "}
    assert found <= contained and len(found) >= 0.99 * len(contained) >= 390
