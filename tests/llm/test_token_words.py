"""Words are encoded on their own, with the same ids as in the whole text."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from streamtally.llm import token_files

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_are_those_of_whole_texts(spark):
    # Made-up texts of characters that models treat in special ways.
    pick = random.Random(3)
    parts = [*"abstREV019'''\".,;=<>|_` \t\n\r\x0b\x1c\x00\x85\xa0éÉß×ªº½̸́KİΣς日한ﬁ😀—", "'s", "'LL", "it's ",
             "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(pick.choices(parts[:pick.choice([30, len(parts)])], k=pick.choice([1, 5, 50]))) for _ in range(2000)] + ["", None]
    with open(MODEL, encoding="utf-8") as file:
        model = file.read()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: np.frombuffer(ids, "<u4").tolist() for i, ids in token_files.tokenised(docs, model).collect()}
    own = Tokenizer.from_str(model)
    assert found == {i: [*own.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_signs_and_numbers_make_no_new_words():
    texts = [f"Word{sign}{n} (word{sign}) {n}word\t" for sign in ("", ".", "%%", "'") for n in range(300)]
    with open(MODEL, encoding="utf-8") as file:
        own = Tokenizer.from_str(file.read())
    words, sizes = token_files.split_words(pa.array(texts), token_files.word_ends(own), [])
    assert sum(sizes) == len(words) and "".join(words.to_pylist()) == "".join(texts).lower().replace("\t", " ")
    assert len({w.strip() for w in words.to_pylist()}) < 25
