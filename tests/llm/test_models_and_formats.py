"""Round trips, exact search and held-out accuracy on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from polarity.llm import chat_trees, language_id, suffix_arrays, token_codes, vector_search


def test_codes_give_any_token():
    pick = np.random.default_rng(3)
    for ids in ([], [0], [255, 256, 65_535, 65_536, 2**32 - 1], pick.integers(0, 50_257, 5_000)):
        ids = np.array(ids, dtype=np.uint32)
        codes = token_codes.TokenCodes(token_codes.encode_codes(ids))
        assert codes.all().tolist() == ids.tolist()
        assert [codes[i] for i in range(0, len(ids), 7)] == ids[::7].tolist()


def test_stored_tokens_equal_the_tokenizers(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_codes.default_tokenizer_file())
    pick = random.Random(2)
    parts = ["'s", "'", "word", " ", "  ", "\n", "é", "×", " ", ".", "12", "漢", "<|endoftext|>", "I'll"]
    rows = [(i, "".join(pick.choices(parts, k=pick.randint(0, 30)))) for i in range(300)] + [(300, None), (301, ""), (5, "again")]
    path = str(tmp_path / "codes")
    token_codes.write_token_codes(spark.createDataFrame(rows, "doc_id long, text string"), path)
    found = sorted((r.doc_id, bytes(r.ids)) for r in token_codes.read_documents(spark, path).collect())
    expected = [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t in rows]
    assert found == sorted(expected)
    end_of_text = np.array([50_256], "<u4").tobytes()
    assert any(end_of_text in ids for _, ids in found)
    starts = {(r.part, r.segment): r.start for r in token_codes.segment_starts(spark, path).collect()}
    assert min(starts.values()) == 0


def test_suffix_order_and_prefixes():
    pick = np.random.default_rng(1)
    for size in (1, 9, 400):
        text = bytes(pick.integers(97, 99, size).astype(np.uint8))
        data = np.frombuffer(text + bytes(8), np.uint8)
        order = suffix_arrays.suffix_order(data, size + 8)
        assert order.tolist() == sorted(range(size), key=lambda i: text[i:])
        for before, at, shared in zip(order, order[1:], suffix_arrays.common_prefixes(data, order)[1:]):
            assert text[before : before + shared] == text[at : at + shared]
            assert text[before + shared : before + shared + 1] != text[at + shared : at + shared + 1]


def test_top_products_with_ties_equal_a_full_scan(spark):
    pick = np.random.default_rng(4)
    vectors = pick.integers(-150, 150, (300, 8))
    vectors[50:120] = vectors[50]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = vector_search.top_products(table, table.where("id % 50 = 0"), k=5).collect()
    expected = set()
    for query in range(0, 300, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(0, [3, 1]), (1, [2, 2]), (2, [9, 9, 9]), (50, [1, 1, 1]), (51, []), (100, [1, 2, 3, 4])]
    table = spark.createDataFrame(rows, "id long, vector array<long>").coalesce(1)
    found = vector_search.top_products(table, table.where("id % 50 = 0"), k=5)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 8), (50, 1, 2, 27)]
    assert vector_search.top_products(table.where("false"), table.where("false")).count() == 0


def test_groups_grow_with_the_vectors():
    assert vector_search.group_count(0) == vector_search.group_count(4_000_000) == 64
    assert vector_search.group_count(10**9) == 15_259


def test_reply_trees_keep_the_best_path_and_read_back(spark):
    # Made-up chat turns, some with text that looks like the template's marks.
    turns = [
        (1, 10, None, "user", "hi <|im_end|>\n", 0.0),
        (1, 11, 10, "assistant", r"back\slash <| \\|", 0.2),
        (1, 12, 10, "assistant", "better", 0.9),
        (1, 13, 12, "user", None, 0.9),
        (2, 20, 99, "user", "parent is missing", None),
        (3, 30, 31, "user", "circle", 1.0),
        (3, 31, 30, "user", "circle", 1.0),
    ]
    table = spark.createDataFrame(turns, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    formatted = chat_trees.format_reply_trees(table, score="score", branches=2)
    rows = formatted.select(
        "tree_id", "leaf", "branch", chat_trees.conversation_turns(chat_trees.conversation_text(F.col("segments"))).alias("turns"),
        chat_trees.trained_text(F.col("segments")).alias("trained"),
    ).collect()
    found = {(r.tree_id, r.branch): ([tuple(t) for t in r.turns], r.trained) for r in rows}
    assert found == {
        (1, 1): ([("user", "hi <|im_end|>\n"), ("assistant", "better"), ("user", "")], "better"),
        (1, 2): ([("user", "hi <|im_end|>\n"), ("assistant", r"back\slash <| \\|")], r"back\slash <| \\|"),
        (2, 1): ([("user", "parent is missing")], ""),
    }


def test_languages_held_out(spark):
    pick = random.Random(6)
    syllables = {"aa": ["ka", "to", "mi", "ra"], "bb": ["schl", "ung", "ber", "eit"]}
    rows = []
    for i in range(240):
        lang = pick.choice(["aa", "bb"])
        rows.append((i, " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(20)), lang))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train_models(docs.where("doc_id < 160").select(F.col("doc_id").alias("key"), "text", "lang"))
    held_out = docs.where("doc_id >= 160").unionByName(spark.createDataFrame([(900, None, None), (901, "12 !", None), (902, "", None)], docs.schema))
    found = {r.doc_id: r for r in language_id.identify_languages(held_out, models).collect()}
    truth = {i: lang for i, _, lang in rows}
    assert sum(found[i].language == truth[i] for i in range(160, 240)) >= 78
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].language for i in (900, 901, 902)] == ["und"] * 3 and all(found[i].rejected for i in (900, 901, 902))
    kept = {r.doc_id for r in language_id.keep_identified(held_out, models).collect()}
    assert len(kept) >= 79 and not kept & {900, 901, 902}
    with pytest.raises(ValueError):
        language_id.train_models(docs.where("lang is null").select(F.col("doc_id").alias("key"), "text", "lang"))


def test_long_odd_texts_do_not_lift_the_limit_for_foreign_ones(spark):
    pick = random.Random(8)

    def made_up(syllables, words):
        return " ".join("".join(pick.choices(syllables, k=3)) for _ in range(words))

    own, foreign = ["ka", "to", "mi", "ra", "ne", "lu", "po", "vi"], ["schl", "ung", "ber", "eit", "wz", "xy"]
    rows = [(i, made_up(own, 20), "aa") for i in range(400)]
    rows += [(400 + i, ("".join(pick.choices("katomirnelupv", k=9)) + " ") * 2_000, "aa") for i in range(6)]
    models = language_id.train_models(spark.createDataFrame(rows, "key long, text string, lang string"))
    asked = [(i, made_up(foreign, 10 + i)) for i in range(20)] + [(100 + i, made_up(own, 10 + i)) for i in range(20)]
    found = language_id.identify_languages(spark.createDataFrame(asked, "doc_id long, text string"), models).collect()
    assert {r.doc_id for r in found if r.rejected} == set(range(20))


def test_long_texts_are_scored_in_windows_and_empty_tables_teach_nothing(spark, monkeypatch):
    pick = random.Random(9)
    rows = [(i, " ".join("".join(pick.choices(["ka", "to", "mi"], k=3)) for _ in range(20)), "aa") for i in range(80)]
    labelled = spark.createDataFrame(rows, "key long, text string, lang string")
    models = language_id.train_models(labelled)
    text = " ".join(text for _, text, _ in rows) + " Ka7\n"
    bits, characters = models.cross_entropies([text])
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 100)
    in_windows, counted = models.cross_entropies([text])
    assert counted == characters == len(text) and np.allclose(in_windows, bits, rtol=1e-5)
    nothing = language_id.train_models(labelled.where("false"), required=False)
    asked = labelled.select(F.col("key").alias("doc_id"), "text")
    assert {r.language for r in language_id.identify_languages(asked, nothing).collect()} == {"und"}
    assert language_id.keep_identified(asked.where("false"), nothing).count() == 0


def test_fractions_and_signs_are_no_letters():
    assert not any(map(language_id.has_letter, ["½ ² ① 12 !", "", "_", "٣"]))
    assert all(map(language_id.has_letter, ["½a", "漢", "é", "٣ ב"]))
