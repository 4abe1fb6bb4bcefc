"""Piece ids equal those of the library on whole texts."""

import os
import random

from sentencepiece import SentencePieceProcessor

from ordercraft.llm.tokenize import encode_documents

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  ", "a", " a  b ", "a\n\n b\tc ", "x▁y ▁", "<s> </s> <0x0A> <unk>", "é ﬁ x　y\x00z",
         "日本語 テキスト 🙂🙂", "word " * 3000, "z" * 5000]


def test_ids_and_text_equal_the_library(spark):
    seeded = random.Random(1)
    texts = TEXTS + ["".join(seeded.choices("ab c▁\nü<>. ", k=80)) for _ in range(200)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    library = SentencePieceProcessor(model_file=MODEL)
    out = encode_documents(docs, MODEL).collect()
    assert len(out) == len(texts)
    for row in out:
        expected = library.encode(texts[row["doc_id"]] or "")
        assert row["token_ids"] == expected
        assert row["decoded_text"] == (library.decode(expected) if expected else "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs, MODEL).count() == 0
