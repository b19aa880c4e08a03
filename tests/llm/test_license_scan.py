"""Licence wording against plain Python. All texts are made up for the tests."""

import random

import pytest

from streamtally.llm.license_scan import license_spans
from streamtally.llm.license_templates import NOTICES, PHRASES
from tests.llm.brute import ascii_words

MIT = next(text for label, text, _ in NOTICES if label == "mit")
SCHEMA = "doc_id long, text string, votes string, at string"


@pytest.fixture(scope="module")
def found(spark):
    pick = random.Random(2)
    prose = lambda n: " ".join("".join(pick.choice("abcdeé") for _ in range(4)) for _ in range(n))
    changed = MIT.split(" ")
    changed[5:6] = ["really", "and", "entirely"]
    del changed[20]
    texts = {
        0: prose(50) + "\nReleased under the MIT License. " + prose(20) + " Under-the-MIT License",
        1: "CC BY NC cc by nc", 2: None, 3: "", 4: "under the", 5: prose(30) + " " + " ".join(changed) + " " + prose(30),
        6: " ".join(MIT.split(" ")[:12]), 7: "Apache License, Version 2.0", 8: "apache licence version 2",
        9: prose(400_000) + " under the mit license", 10: (MIT + " ") * 3, 11: "cc by " * 500 + "nc", 12: "éunder the mit license"}
    rows = [(i, t, "x", "y") for i, t in texts.items()] + [(0, texts[0], "x", "y"), (0, "cc by nc", "x", "y"), (None, texts[7], "x", "y")]
    spans = license_spans(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    return rows, [(r.doc_id, r.n_words, [tuple(s) for s in r.spans]) for r in spans]


def test_every_place_of_a_phrase(found):
    def places(text):
        words = ascii_words(text or "")
        return len(words), sorted((label, i) for label, phrase, _ in PHRASES for i in range(len(words))
                                  if words[i:i + len(phrase.split())] == phrase.split())

    rows, spans = found
    got = [(i, n, sorted((s[0], s[2]) for s in own if s[1] < len(PHRASES))) for i, n, own in spans]
    assert sorted(got, key=str) == sorted(((i, *places(t)) for i, t, *_ in rows), key=str)


def test_reworded_notice(found):
    notices = {i: [s for s in own if s[1] >= len(PHRASES)] for i, _, own in found[1] if i in (5, 6, 10)}
    size = len(ascii_words(MIT))
    (label, _, start, end, share), = notices[5]
    assert (label, start, end) == ("mit", 30, 30 + size + 1) and share == pytest.approx((size - 2) / size)
    assert notices[6] == []
    assert [s[2] for s in notices[10]] == [0, size, 2 * size]


def test_no_documents(spark):
    assert license_spans(spark.createDataFrame([], SCHEMA)).count() == 0


def test_templates_need_a_run_of_words(spark):
    with pytest.raises(ValueError, match="two words"):
        license_spans(spark.createDataFrame([], SCHEMA), [("x", "two words", 1.0)])
