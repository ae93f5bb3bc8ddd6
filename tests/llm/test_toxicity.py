"""Toxicity scores on made-up texts with planted insults; the insults are invented words."""

import random
import zlib

import pytest

from segwatch.llm import toxicity
from segwatch.llm.toxicity import Lexicon, folded_text

INSULTS = ["blurgface", "snorkwit", "grubling"]


def made_up_documents(n=600, seed=4):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices(["ta", "ri", "on", "mel", "so"], k=rnd.randint(1, 3))) for _ in range(80)]
    texts, toxic = [], []
    for i in range(n):
        text = rnd.choices(words, k=rnd.randint(3, 60))
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            text.insert(rnd.randrange(len(text) + 1), rnd.choice(INSULTS) + rnd.choice(["", "s"]))
        texts.append(" ".join(text))
    return texts, toxic


@pytest.fixture()
def labelled(spark, corpus):
    def write(rows, labels):
        folder = corpus(rows)
        spark.createDataFrame([(i, 1, y) for i, y in labels], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return write


def test_held_out_texts(spark, labelled):
    texts, toxic = made_up_documents()
    odd = [None, "", " ", "13 455 0", "BLURGFACE!", "blurgfаcе x", "5n0rkw1t", "ta ri " * 20_000 + "grubling", "ta ri " * 20_000]
    rows = [*texts, *odd, (0, texts[0])]
    got = toxicity.score_documents(spark, labelled(rows, [*enumerate(toxic), (1, None), (10**6, 1)])).collect()
    assert len(got) == len(rows)
    known = {row.doc_id: row for row in got}
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in got)
    assert all(row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in got)
    held_out = [k for k in range(len(toxic)) if known[k].held_out]
    assert sum(known[k].predicted == toxic[k] for k in held_out) >= 0.97 * len(held_out)
    first = len(texts)
    assert [known[first + k].predicted for k in range(7)] == [0, 0, 0, 0, 1, 1, 1]
    assert known[first].score == known[first + 1].score
    assert known[first + 7].score > known[first + 8].score


@pytest.mark.parametrize("labels", [[], [(0, 1), (3, 1), (5, None)]])
def test_without_both_classes(spark, labelled, labels):
    rows = toxicity.score_documents(spark, labelled(["blurgface", "x", None], labels)).collect()
    assert [(row.score, row.predicted) for row in rows] == [(0.5, 0)] * 3


def test_phrases_that_make_a_word_harmless(spark):
    # "grub" is an insult here unless a screw follows.
    texts = [("you grub", 1)] * 40 + [("a grub screw", 0)] * 10 + [("ta ri on", 0)] * 400
    lexicon = toxicity.learned(spark.createDataFrame(texts, "text string, toxic int"))
    assert " grub screw " in lexicon.exceptions
    weights = [lexicon.measures(text)[0] for text in ("you grub", "that grub screw", "that grub screw, grub")]
    assert weights[0] > 0 and weights[1] == 0 and weights[2] == weights[0] or weights[2] > 0


def test_folding_keeps_positions():
    text = "Іdiöt İ ﬁ 日本 1d10t"
    assert len(folded_text(text)) == len(text) + 2
    assert folded_text("Іdiöt 1d10t") == " idiot idiot "


def test_matches():
    lexicon = Lexicon({" grub ": 2.0, " snork": 3.0}, frozenset({" grub screw "}))

    def found(text):
        return [weight for _, _, weight in lexicon.matches(folded_text(text), text)]

    assert found("grub snorkel, Grub-screw 6rub") == [2.0, 3.0]
    assert found("grubs xsnork") == []
    assert Lexicon({" ass": 1.0}).matches(folded_text("455 a55"), "455 a55") == [(4, 8, 1.0)]
