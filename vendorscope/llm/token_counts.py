"""Counting the tokens of texts without encoding most of their words.

If no entry of a tokenizer's vocabulary holds a blank behind another
character, no token reaches over the start of a word, so a text has as many
tokens as its words have.  Words that are known to be a single token count as
one at sight; only the others are encoded, each distinct one once per batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: How the vocabulary writes a blank.
BLANK = "\u2581"
#: The blank that begins a word: the first one behind another character.
WORD_START = (rf"([^ {BLANK}]) ", "\\1\0")


def keeps_text(tool: SentencePieceProcessor) -> bool:
    """Whether the tokenizer changes no character before it encodes, but for a blank put in front."""
    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, sys.maxunicode + 1)]))
    return tool.normalize(every) == (BLANK + every).replace(" ", BLANK) and tool.normalize("a  b ") == "▁a▁▁b▁"


def whole_tokens(tool: SentencePieceProcessor) -> frozenset[str] | None:
    """The words, without the blank before them, that encode as one token; None if words can't be counted one by one."""
    pieces = [tool.id_to_piece(i) for i in range(tool.get_piece_size())]
    if not keeps_text(tool) or any(BLANK in p.lstrip(BLANK) for p in pieces):
        return None
    words = [p[1:] for p in pieces if p[:1] == BLANK and p[1:] and BLANK not in p[1:]]
    return frozenset(w for w, ids in zip(words, tool.encode(words, num_threads=1), strict=True) if len(ids) == 1)


class TokenCounter:
    """Counts tokens; remembers the counts of words that are several, up to a bounded number of words."""

    limit = 200_000

    def __init__(self, model: bytes, whole: frozenset[str] | None):
        self.tool, self.whole, self.seen = SentencePieceProcessor(model_proto=model), whole, {}
        self.last_blank = len(self.tool.encode("a ")) - len(self.tool.encode("a"))

    def encoded(self, texts: list[str]) -> np.ndarray:
        return np.fromiter(map(len, self.tool.encode(texts, num_threads=1)), np.int64, len(texts))

    def words(self, words: list[str]) -> np.ndarray:
        """The tokens of each of the distinct ``words``; an empty one is the blank at a text's end."""
        if len(self.seen) > self.limit:
            self.seen.clear()
        rest = [w for w in words if w not in self.whole and w not in self.seen]
        self.seen.update(zip(rest, self.encoded(rest).tolist(), strict=True))
        return np.fromiter((self.last_blank if not w else 1 if w in self.whole else self.seen[w] for w in words), np.int64, len(words))

    def count(self, texts: list[str]) -> np.ndarray:
        if self.whole is None:
            return self.encoded(texts)
        column = pa.array(texts, pa.string())
        uncut = pc.match_substring(column, "\0").to_numpy(zero_copy_only=False)
        lists = pc.split_pattern(pc.replace_substring_regex(column, *WORD_START), "\0")
        found = lists.flatten().dictionary_encode()
        upto = np.append(0, np.cumsum(self.words(found.dictionary.to_pylist())[found.indices.to_numpy()]))
        ends = np.cumsum(lists.value_lengths().to_numpy())
        out = upto[ends] - upto[np.append(0, ends[:-1])] if len(texts) else np.zeros(0, np.int64)
        for i in np.flatnonzero(uncut):
            out[i] = self.encoded([texts[i]])[0]
        out[[not t for t in texts]] = 0
        return out


@lru_cache(maxsize=1)
def _counter(model: bytes, whole: frozenset[str] | None) -> TokenCounter:
    """Kept between the batches and tasks of a worker process."""
    return TokenCounter(model, whole)


def count_tokens(text: Column, model: bytes, batch_chars: int = 2_000_000) -> Column:
    """The number of tokens of each whole text, for the sentencepiece model whose file holds ``model``.

    No begin, end or other special token is added; their names inside a text
    are plain text.  Null counts as empty, and empty texts have no token.  For
    a model whose tokens may reach over blanks, or that changes texts before
    it encodes them, whole texts are encoded instead.
    """
    whole = whole_tokens(SentencePieceProcessor(model_proto=model))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(model, whole)
        for texts in batches:
            texts = ["" if t is None else t for t in texts]
            turn = np.cumsum([len(t) for t in texts]) // batch_chars
            parts = [counter.count([texts[i] for i in np.flatnonzero(turn == k)]) for k in np.unique(turn)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return counted(text)
