"""Encode whole columns of text with a tokenizer file, each distinct word once.

Byte-pair merges never cross the start of a run of white space or the place
where a letter meets a full stop or comma, so the ids of a text are the ids of
its words put together.  The name of an added token, such as <|endoftext|>, is
never cut.  A corpus repeats its words far more often than it
brings new ones, and the merges are the expensive part.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
#: Words that are remembered with their ids, about 40 bytes each.
CACHED_WORDS = 600_000
#: Marks that end a word; the apostrophe is missing because contractions are tokens of their own.
_MARKS = np.zeros(256, bool)
_MARKS[list(b".,;:!?|")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[list(range(65, 91)) + list(range(97, 123))] = True


def word_starts(data: np.ndarray) -> np.ndarray:
    """Positions where UTF-8 bytes can be cut without changing their tokens."""
    if len(data) < 2:
        return np.zeros(0, np.int64)
    before, now = data[:-1], data[1:]
    before2 = np.concatenate([[0], data[:-2]]).astype(np.uint8)
    before3 = np.concatenate([[0, 0], data[:-3]]).astype(np.uint8)[: len(now)]
    # White space beyond ASCII starts with the bytes C2, E1, E2 or E3: after such a character no cut is made.
    wide = (before >= 0x80) & ((before2 == 0xC2) | ((before3 >= 0xE1) & (before3 <= 0xE3)))
    gap = ((now == 32) | (now == 10)) & (before > 32) & ~wide
    # Latin-1 letters are C3 80 to C3 BF but for the signs × and ÷.
    latin = (before2 == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    return np.flatnonzero(gap | (_MARKS[now] & (_LETTERS[before] | latin))) + 1


def as_strings(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """The column as one array of strings, nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    return column.cast(pa.large_string()).fill_null("")


def text_bytes(column: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (from 0, one more than there are texts) and bytes of an array without nulls."""
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return at - at[0], data[at[0] : at[-1]]


def slices(column: pa.LargeStringArray, size: int = SLICE_BYTES) -> Iterator[pa.LargeStringArray]:
    """Runs of whole texts of about ``size`` bytes together; a longer text comes alone."""
    at, _ = text_bytes(column)
    start = 0
    while start < len(column):
        end = max(start + 1, int(np.searchsorted(at, at[start] + size, side="right")) - 1)
        yield column.slice(start, end - start)
        start = end


class WordEncoder:
    """A tokenizer with a bounded memory of the words that it has met."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        names = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: The tokenizer finds these names in a text before it looks at words.
        self.names = re.compile(b"|".join(sorted(names, key=len, reverse=True)), re.IGNORECASE) if names else None
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: pa.LargeStringArray) -> np.ndarray:
        """The place of each of the distinct words in the memory."""
        if len(self.known) + len(words) > CACHED_WORDS:
            self._forget()
        place = pc.index_in(words, value_set=self.known)
        new = words.filter(place.is_null())
        place = place.fill_null(-1).to_numpy().astype(np.int64)
        if len(new):
            place[place < 0] = len(self.known) + np.arange(len(new))
            lengths, flat = array("q"), array("I")
            for i in range(0, len(new), 5000):  # the tokenizer needs a kilobyte for each word at a time
                for coded in self.tokenizer.encode_batch_fast(new.slice(i, 5000).to_pylist(), add_special_tokens=False):
                    ids = coded.ids
                    lengths.append(len(ids))
                    flat.extend(ids)
            self.known = pa.concat_arrays([self.known, new])
            self.ids = np.concatenate([self.ids, np.frombuffer(flat, np.uint32)])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.frombuffer(lengths, np.int64))])
        return place

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the offsets of the texts in them."""
        at, data = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[word_starts(data)] = True
        raw = data.tobytes()
        for name in self.names.finditer(raw) if self.names else ():
            cut[name.start() + 1 : name.end()] = False
        cut[at] = True
        cuts = np.flatnonzero(cut)
        if len(cuts) < 2:
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(raw))
        coded = words.dictionary_encode()
        place = self._learn(coded.dictionary)[coded.indices.to_numpy()]
        lengths = self.starts[place + 1] - self.starts[place]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[place] - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, ends[np.searchsorted(cuts, at)]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this process: tasks that follow each other in one Python worker share what it remembers."""
    return WordEncoder(tokenizer_file)


def forget_encoders() -> None:
    """Free what the encoders of this process hold, some 100 MB each, before other work that needs the memory."""
    if word_encoder.cache_info().currsize:
        word_encoder.cache_clear()
        pa.default_memory_pool().release_unused()
