"""Public tokenizers inside tasks: loaded once per worker, with a cache of what they gave."""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np

from batchgate.llm.words import Block

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already take all cores

CACHED = 400_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the one TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def load(definition: str):
    """A tokenizer from its file's text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class Encoded(dict):
    """What ``value`` makes of each string's ids; forgets everything when it grows too large."""

    def __init__(self, tokenizer, value):
        super().__init__()
        self.tokenizer, self.value = tokenizer, value

    def learn(self, strings: set[str]) -> None:
        """Encode the strings not known yet, all in one call."""
        new = [s for s in strings if s not in self]
        if len(self) + len(new) > CACHED:
            self.clear()
            new = list(strings)
        for s, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self[s] = self.value(e.ids)


_TAIL = np.isin(np.arange(256), list(b".,;:!?"))
_ALNUM = np.isin(np.arange(256), list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch


class WordIds:
    """Token ids of whole blocks of text, for a tokenizer that drops white space and never merges across it.

    The ids of a text are those of its words one after another, and the punctuation behind a
    letter or digit is a word of its own. Each distinct word is encoded once per worker
    and found again by a 64-bit hash.
    """

    def __init__(self, definition: str):
        self.tokenizer = load(definition)
        words = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.closes = np.array([w.endswith("</w>") for w in words])
        self.clear()

    def clear(self) -> None:
        self.row: dict[int, int] = {}
        self.at, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        plain = [i for i, w in enumerate(words) if _LATIN(w)]
        other = [i for i, w in enumerate(words) if not _LATIN(w)]
        found = [np.asarray(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)]
        sizes = [np.fromiter(map(len, found), np.int64, len(found))]
        if plain:  # one list of words in one call; a word of letters ends with its only closing token
            ids = np.asarray(self.tokenizer.encode_batch_fast([[words[i] for i in plain]], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint32)
            sizes.append(np.diff(np.flatnonzero(self.closes[ids]), prepend=-1))
            found.append(ids)
        self.row.update((hashes[i], len(self.at) - 1 + k) for k, i in enumerate([*other, *plain]))
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block one after another, and where each text begins (and the last ends)."""
        data, start, end = block.data, block.start, block.end
        tail = end.copy()
        for _ in range(3):
            tail -= (tail > start) & _TAIL[data[tail - 1]]
        last, before = data[tail - 1], data[np.maximum(tail - 2, 0)]
        letter = _ALNUM[last] | ((before == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7) & (tail - 2 >= start))
        cut = (tail < end) & (tail > start) & letter
        first = np.concatenate([[0], np.cumsum(1 + cut)])  # each word's first part
        begin, stop = np.repeat(start, 1 + cut), np.repeat(end, 1 + cut)
        stop[first[:-1][cut]] = begin[first[:-1][cut] + 1] = tail[cut]
        hashes, example, part = np.unique(block.range_hashes(begin, stop, lower=True), return_index=True, return_inverse=True)
        if len(self.row) + len(hashes) > 3 * CACHED:
            self.clear()
        known = hashes.tolist()
        new = [i for i, h in enumerate(known) if h not in self.row]
        if new:
            text = data.tobytes()
            ranges = zip(begin[example[new]].tolist(), stop[example[new]].tolist(), strict=True)
            self._learn([known[i] for i in new], [text[a:b].decode() for a, b in ranges])
        row = np.fromiter(map(self.row.__getitem__, known), np.int64, len(known))[part]
        size = self.at[row + 1] - self.at[row]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.at[row] - total[:-1], size) + np.arange(total[-1])]
        return ids, total[first[block.first]]


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The worker's own WordIds."""
    return WordIds(definition)
