"""Near copies among texts made from one template, which share rare n-grams without all matching."""

import random

import pytest
from pyspark.sql import functions as F

from streamtally.llm import ngram_join
from tests.llm import brute


def family(seed: int, size: int, edits: tuple[int, ...], words: int = 60) -> dict[int, str]:
    """Made-up variants of one text; each has some words replaced, at times by a word that others use, too."""
    pick = random.Random(seed)
    out = {}
    for i in range(size):
        text = [f"w{j}" for j in range(words)]
        for _ in range(pick.choice(edits)):
            text[pick.randrange(words)] = f"x{pick.choice([pick.randrange(3), pick.randrange(10**9)])}"
        out[i] = " ".join(text + [f"end{i}"] * pick.choice((0, 0, 3)))
    return out


@pytest.mark.parametrize("seed, edits, n, percent", [(1, (1,), 3, 90), (2, (0, 1, 2, 4), 5, 80), (3, (1, 2, 3), 3, 90)])
def test_crowds_keep_every_link(spark, monkeypatch, seed, edits, n, percent):
    monkeypatch.setattr(ngram_join, "CROWD", 3)
    texts = family(seed, 45, edits)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_groups(docs, n, percent).collect()}
    assert found == brute.groups(texts, n, percent)


def test_compared_pairs_grow_with_the_texts(spark, monkeypatch):
    compared, real = [], ngram_join.linked

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return real(pairs, *rest)

    monkeypatch.setattr(ngram_join, "linked", counted)
    rows = list(family(4, 1000, (1,)).items())
    groups = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert groups.agg(F.countDistinct("component_id")).first()[0] > 1
    assert sum(compared) < 10 * len(rows)
