"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece turns every space into a marker and, for models whose pieces never
continue past the start of a marked word, segments each marked word on its own.
Natural text repeats its words, so a task keeps a table from marked word to
piece ids, segments a word the first time it meets it, and joins the ids back in
word order. The table lives in the task (rows never leave their partition) and is
emptied when it reaches ``TABLE_WORDS`` entries, which bounds its memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
TABLE_WORDS = 200_000
_MARKED_WORD = re.compile(" +[^ ]*")


class MarkedWords(dict):
    """Piece ids of each marked word (its leading spaces, then the word)."""

    def __init__(self, processor):
        super().__init__()
        self.processor = processor
        self.space = processor.piece_to_id(MARK)

    def __missing__(self, word: str) -> tuple[int, ...]:
        # The library puts one marker before the text it is given.
        ids = tuple(self.processor.encode(word[1:])) if len(word) > 1 else (self.space,)
        if len(self) >= TABLE_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        words = _MARKED_WORD.findall(" " + text.replace(MARK, " "))
        return list(chain.from_iterable(map(self.__getitem__, words)))


def load_processor(model: bytes):
    """The model, if words can be segmented apart.

    Raises ``ValueError`` for a model with a piece that continues past a marker or
    with a normaliser that changes spaces or does not mark the start of the text.
    """
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    crossing = re.compile(f"[^{MARK}]{MARK}")
    if any(crossing.search(processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError("a piece of this model crosses a word marker")
    if processor.encode("a  a ") != [*processor.encode("a"), *processor.encode(" a"),
                                     processor.piece_to_id(MARK)]:
        raise ValueError("this model's normaliser changes spaces")
    return processor


def encode_documents(docs: DataFrame, model_file: str, text: str = "text", ids: str = "token_ids",
                     decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with the piece ids of ``text`` and the text those ids decode to.

    The ids equal those of the library on the whole text, without begin or end
    ids. A null text counts as empty and gets an empty list; columns named like
    the two results are replaced, all others stay. ``model_file`` is read on the
    driver and travels with the tasks (a vocabulary file, about half a megabyte).
    """
    with open(model_file, "rb") as f:
        model = f.read()
    load_processor(model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = load_processor(model)
        table = MarkedWords(processor)
        for batch in batches:
            found, texts = [np.array([], np.int32)], []
            for x in batch:
                own = table.encode(x.as_py() or "")
                found.append(np.array(own, np.int32))
                texts.append(processor.decode(own) if own else "")
            ends = np.cumsum([len(x) for x in found], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
            yield pa.StructArray.from_arrays([lists, pa.array(texts, pa.string())], ["ids", "decoded"])

    udf = F.arrow_udf(encode, "ids array<int>, decoded string")
    both = "_encoded"
    while both in docs.columns:
        both += "_"
    return (docs.withColumn(both, udf(F.col(text)))
            .withColumns({ids: F.col(both)["ids"], decoded: F.col(both)["decoded"]}).drop(both))
