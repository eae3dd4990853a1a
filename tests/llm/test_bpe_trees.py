"""Joined encodings against the tokenizer's own, on texts made to be hard to join."""

import random

import numpy as np
import pytest

from polarity.llm import bpe_trees

PARTS = ["'s", "'", "'re", "word", "seven", " ", "  ", "\n", "\t", "é", "×", " ", "\x1c", ".", "?", "12", "漢字", "😀", "<|endoftext|>", "<|endof", "text|>", "I'll", "aaaa", "A"]


@pytest.fixture(scope="module")
def coder():
    return bpe_trees.BytePairCoder(bpe_trees.default_tokenizer_file())


@pytest.mark.parametrize("alphabet", [PARTS, "ab", "a", " \n", ["'", "s", "e", "?", " "], ["<|endoftext|>", "<", "|", "endoftext"], "xyzé漢", ["word", " naïve", "e\u0301", "слово", "ª", "µ", "×", "²", "7", "_", "'ll", ".", " ", "\x1c", "\xa0", "\r\n"]])
def test_joined_halves_equal_the_whole_text(coder, alphabet):
    pick = random.Random(3)
    for _ in range(400):
        text = "".join(pick.choices(alphabet, k=pick.randint(0, 160)))
        expected = coder.encode_whole(text).tolist()
        assert coder.encode(text).tolist() == expected
        parts = [coder.encode(part) for part in bpe_trees.halves(text, pick.choice([7, 20, 60]))]
        assert coder.join_all(parts).tolist() == expected
        assert coder.decode(np.array(expected)) == text


def test_a_word_is_encoded_once_whatever_signs_follow(monkeypatch):
    coder, asked = bpe_trees.BytePairCoder(bpe_trees.default_tokenizer_file()), []
    encode = coder.encode_whole
    monkeypatch.setattr(coder, "encode_whole", lambda piece: asked.append(piece) or encode(piece))
    text = "a harbour, a harbour. (A harbour) is the harbour's harbour; harbour"
    assert coder.encode(text).tolist() == encode(text).tolist()
    assert " harbour" in coder.known and not any("harbour" in piece for piece in asked)


def test_added_tokens_that_are_words_keep_their_ids(tmp_path):
    own = bpe_trees.BytePairCoder(bpe_trees.default_tokenizer_file()).tokenizer
    own.add_tokens(["harbour", "x.y"])
    own.save(str(tmp_path / "added.json"))
    coder = bpe_trees.BytePairCoder(str(tmp_path / "added.json"))
    for text in ["a harbour, harbours", "a harb our", "x.y and x .y", "ax.yb", "plain words", ""]:
        assert coder.encode(text).tolist() == coder.encode_whole(text).tolist()


def test_windows_stay_small_in_unsplit_text(coder, monkeypatch):
    text = "".join(random.Random(5).choices("acgt", k=20_000))
    parts, sizes = [coder.encode_whole(part) for part in bpe_trees.halves(text, 2_000)], []
    whole = coder.encode_whole(text).tolist()
    encode = coder.encode_whole
    monkeypatch.setattr(coder, "encode_whole", lambda window: sizes.append(len(window)) or encode(window))
    assert coder.join_all(parts).tolist() == whole
    assert max(sizes) < 500


def test_stored_rows(spark):
    pick = random.Random(4)
    texts = ["".join(pick.choices(PARTS, k=pick.choice([5, 40, 400]))) for _ in range(60)] + [None, "", "x" * 3_000]
    rows = [(i if i % 9 else None, text, "mine", 1) for i, text in enumerate(texts)] + [(1, texts[1], "mine", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, row int").repartition(3)
    encoded = bpe_trees.encode_texts(docs, part_chars=50)
    found = bpe_trees.decode_ids(encoded).collect()
    own = bpe_trees.BytePairCoder(bpe_trees.default_tokenizer_file())
    assert sorted(((r.doc_id, bytes(r.ids), r.text) for r in found), key=str) == sorted(
        ((i, own.encode_whole(text or "").tobytes(), text or "") for i, text, *_ in rows), key=str
    )
    assert bpe_trees.encode_texts(docs.where("false")).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe_trees.BytePairCoder(bpe_trees.default_tokenizer_file().replace("byte_bpe_50k", "word_bpe_49k"))
