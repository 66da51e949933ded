"""Token ids of whole texts, by a byte-level BPE tokenizer file that drops white space."""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Words whose ids a worker remembers, about 200 bytes each; beyond that it starts afresh.
REMEMBERED = 400_000
ROWS_AT_ONCE = 500


class _Letters(dict):
    """Code point -> the letters that stand for its bytes in the vocabulary."""

    def __init__(self, tokenizer: Tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = self.split(chr(code))[0][0]
        return self[code]


def _is_latin(text: str) -> bool:
    """Whether all characters have one byte in Latin-1, so lower case maps one to one."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Word between blanks -> its ids as little-endian unsigned 32-bit integers.

    No token spans a blank, so a text's ids are those of its words in a row.
    Words recur, which makes looking them up several times as fast as encoding
    each text anew. Marks after a word are tokens of their own and looked up
    apart, so that each word is remembered once.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.model._resize_cache(0)
        self.letters = _Letters(self.tokenizer)

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(string.punctuation)
        if not body.isalpha() or not _is_latin(body):
            ids = self._encoded(word)
        elif len(body) < len(word):
            return self[body] + self[word[len(body):]]
        else:
            ids = _packed([t.id for t in self.model.tokenize(word.lower().translate(self.letters))])
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def of(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._encoded(text)
        if _is_latin(text):
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _word_ids(tokenizer_json: str) -> WordIds:
    """Kept by a worker from task to task."""
    return WordIds(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_file: str, length: int, end_id: int = 0,
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Cut each document's ids, with ``end_id`` after them, into pieces of at most ``length``.

    Returns the columns in ``keep``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (binary, little-endian unsigned 32-bit).
    A null or empty text has the end id alone. Texts are encoded whole, and
    repeated rows each give their pieces.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(tokenizer_json)
        end = struct.pack("<I", end_id)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at:at + ROWS_AT_ONCE]
                rows = []
                for *kept, text in zip(*[part[c].astype(object) for c in keep], part["text"]):
                    ids = words.of(text or "") + end
                    for piece, start in enumerate(range(0, len(ids) // 4, length)):
                        own = ids[start * 4:(start + length) * 4]
                        rows.append((*kept, piece, start, len(own) // 4, own))
                yield pd.DataFrame(rows, columns=[*keep, "piece", "start", "length", "ids"])

    kept = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*keep, "text").mapInPandas(cut, f"{kept}piece int, start long, length long, ids binary")
