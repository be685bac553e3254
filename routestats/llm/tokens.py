"""Token ids of whole texts from a tokenizer file, with each distinct word encoded once.

Only for tokenizers that fold case, treat white space as a boundary and nothing
else, and split a letter from any ASCII mark behind it but an apostrophe. A
text's ids are then those of its words and marks, one after another.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from routestats.llm.hashing import FOLD, text_buffer


#: Pieces remembered between batches; the memory is dropped and begun anew beyond it.
REMEMBERED_PIECES = 150_000
#: Words encoded in one call, with a space between them.
JOINED_WORDS = 1000


def read_tokenizer(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The definition in a tokenizer file; by default the file ``name`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] : starts[i] + lengths[i]``, one after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _strings(column: pa.Array) -> list[str]:
    """The strings of a column without NULLs; several times as fast as ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


class WordEncoder:
    """Encodes columns of texts and remembers their words."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def _encoded(self, pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _add(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self._place.update(zip(pieces, range(len(self._place), len(self._place) + len(pieces))))
        self._ids = np.concatenate([self._ids, ids])
        self._offsets = np.concatenate([self._offsets, self._offsets[-1] + np.cumsum(lengths)])

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces: plain words many at a time, where the tokens that end a word tell them apart."""
        words = pc.match_substring_regex(pieces, r"^\p{L}+$")
        plain, others = _strings(pieces.filter(words)), _strings(pieces.filter(pc.invert(words)))
        ids = self._encoded([" ".join(plain[i:i + JOINED_WORDS]) for i in range(0, len(plain), JOINED_WORDS)])
        ids = np.concatenate([np.zeros(0, np.uint32), *ids])
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(ends) == len(plain):
            self._add(plain, ids, np.diff(np.concatenate([[0], ends])))
        else:
            others = plain + others
        for i in range(0, len(others), JOINED_WORDS):
            part = others[i:i + JOINED_WORDS]
            found = self._encoded(part)
            self._add(part, np.concatenate(found), np.array([len(f) for f in found]))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and the offsets of each text's ids. NULL has none."""
        data, offsets = text_buffer(texts)
        special = b"<|" in data.tobytes()
        texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data if special else FOLD[data]))
        if not special:  # the names of special tokens stay as they are written
            texts = pc.replace_substring_regex(texts, r"(\p{L})([!-&(-/:-@\[-`{-~])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten().dictionary_encode()
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        distinct = _strings(pieces.dictionary)
        if len(self._place) > REMEMBERED_PIECES:
            self._forget()
        known = np.fromiter(map(self._place.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(known < 0)
        if len(new):
            self._learn(pieces.dictionary.take(pa.array(new)))
            known[new] = [self._place[distinct[i]] for i in new]
        place = known[pieces.indices.to_numpy()]
        starts, lengths = self._offsets[place], self._offsets[place + 1] - self._offsets[place]
        before = np.concatenate([[0], np.cumsum(lengths)])
        words = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        return self._ids[ragged(starts, lengths)], before[words]


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python process, which later tasks find with its words.

    It keeps to its task's core: words are short, and threads for them cost more than they save.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)
