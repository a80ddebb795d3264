from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from strata.llm.bpe import BytePairCoder, encode_documents, tokenizer_file
from tests.llm.rows import SCHEMA, documents

TEXTS = [None, "", " ", "Hello world, it's   fine.\n\n\tx", "a<|endoftext|>b <|endoftext|>", "naïve café 😀👩‍🚀 中文字符",
         "x" * 3000, "ab" * 2000 + "!" * 500, " " * 1000 + "end", "I'LL i'll 12345 ½ ²", "\x00\x1c\x85\xa0  odd", "\r\n \r\n"]


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_text_match_the_tokenizers_library(spark, plain):
    rows = encode_documents(documents(spark, TEXTS), tokenizer_file()).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = plain.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert list(r.ids) == want
        assert r.decoded == plain.decode(want, skip_special_tokens=False)
    assert encode_documents(spark.createDataFrame([], SCHEMA), tokenizer_file()).count() == 0


def test_random_texts_and_cuts(plain):
    import json

    coder = BytePairCoder(json.loads(tokenizer_file()))
    draw = random.Random(5)
    letters = "aeiounrst  \n'.,;-é世😀0129ABC<|>" + "́‍\x0b"
    for _ in range(2000):
        text = "".join(draw.choices(letters, k=draw.randrange(1, 60)))
        assert coder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text
    cut = list(coder.fragments("thexqzq"))
    assert "".join(cut) == "thexqzq" and len(cut) > 1
