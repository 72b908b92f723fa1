"""Token files: exact round trips and the ids of the vocabulary file, on made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import token_files, tokens

# Made-up texts with odd spacing, characters beyond Latin letters and a special token's name.
TEXTS = [None, "", " ", "one", "Two  spaces, three   spaces. ", "a\n \nb \n c\n\n  d\te's don't I'LL",
         "x\r\n y\n", "Ünïcode «naïve» café's 12ab34 __ --", "漢字 İstanbul 　 \x85 𝄞 <|endoftext|> z",
         "word " * 20_000, "²³ ª º × ÷ a×b"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("top", [1, 255, 256, 70_000, 2 ** 32 - 1])
def test_numbers_of_every_size_come_back(top):
    for count in (0, 1, 3, 4, 5, 1000):
        numbers = np.random.default_rng(count).integers(0, top, count, endpoint=True).astype("<u4")
        record = token_files.coded(numbers)
        assert token_files.decoded(record, count).tolist() == numbers.tolist()
    assert len(token_files.coded(np.arange(256, dtype="<u4"))) == 64 + 256


def test_encoder_gives_the_ids_of_the_vocabulary_file(vocabulary):
    draw = random.Random(4)
    odd = ["".join(draw.choices("ab Z9.\n\t'sé", k=40)) for _ in range(500)]
    texts = [text for text in TEXTS if text is not None] + odd
    full = Tokenizer.from_file(vocabulary)
    for text, ids in zip(texts, token_files.ByteBpe(vocabulary, 50).encode_all(texts), strict=True):
        assert ids.tolist() == full.encode(text, add_special_tokens=False).ids, text


def test_files_hold_all_documents_in_order(spark, vocabulary):
    rows = [(10 * n, text, "x", 1) for n, text in enumerate(TEXTS)]
    rows += [(None, "no id", "x", 1), rows[3], rows[3]]
    random.Random(1).shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, file string, start int")
    index = token_files.write_token_files(documents.repartition(4), vocabulary, 2, file_ids=500)
    found = sorted(token_files.read_token_files(index).collect(), key=lambda row: row.start)
    full = Tokenizer.from_file(vocabulary)
    ids = lambda text: full.encode(text or "", add_special_tokens=False).ids + [2]
    texts = {doc_id: text for doc_id, text, *_ in rows}
    assert [row.doc_id for row in found] == sorted(
        (row[0] for row in rows), key=lambda doc_id: -1 if doc_id is None else doc_id)
    start = 0
    for row in found:
        assert row.start == start
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids(texts[row.doc_id])
        start += len(row.tokens) // 4
    some = token_files.read_token_files(index.where("doc_id in (40, 90)")).collect()
    assert {row.doc_id: len(row.tokens) // 4 for row in some} == {
        40: len(ids(TEXTS[4])), 90: len(ids(TEXTS[9]))}


def test_no_documents_give_an_empty_index(spark, vocabulary):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    index = token_files.write_token_files(nothing, vocabulary, 2)
    assert index.count() == 0 and token_files.read_token_files(index).count() == 0


def test_memory_does_not_grow_with_the_words_met():
    met = []
    known = tokens.Known(lambda piece: met.append(piece) or piece.encode(), 10)
    for n in range(1000):
        assert known["often"] == b"often" and known[str(n)] == str(n).encode()
        assert len(known) + len(known.older) <= 10
    assert met.count("often") == 1
