"""Token ids of whole texts, tokenizing every distinct word once per worker.

For a tokenizer that drops white space and lower-cases, a text's ids are the
ids of its words in order, so most of a corpus is a lookup.  A byte-level
tokenizer keeps white space, but no token of it goes from other characters on
into white space.  There a text is cut where white space begins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shopflow.llm.words import WHITE_SPACE, Alphabet, Words, find_words, runs, span_hashes, utf8_buffer

_SLOTS = 1 << 21
_POOL = 12_000_000
_MARK = "\0"
_BREAK = "\r"
_TOGETHER = 32


def _kinds() -> np.ndarray:
    """Letters, digits and other ASCII characters; none for apostrophes, which join contractions."""
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[0x21:0x7F] = 3
    kinds[0x30:0x3A] = 2
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
    kinds[0x27] = 0
    return kinds


_WORDS = Alphabet.build(WHITE_SPACE, fold_case=True, kinds=_kinds())
_PROBE = "It's A,b (c1) 22 don't... X-y #z!? D'Accord 'Re end"


#: What a byte is for cutting before white space: 1 white space, 2 a control character that some count as such,
#: 4 and 8 the last two bytes of white space beyond ASCII (and of some other characters).
_SPACES = np.zeros(256, dtype=np.uint8)
_SPACES[list(WHITE_SPACE)] = 1
_SPACES[0x1C:0x20] = 2
_SPACES[[0xC2, 0x9A, 0x80, 0x81]] = 4
_SPACES[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] |= 8


def find_pieces(texts: pa.Array) -> Words:
    """Cut whole texts before each run of white space and between kinds of ASCII characters, leaving nothing out."""
    data, at = utf8_buffer(texts)
    kind = _SPACES[data]
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = (kind[1:] & 1 > 0) & (kind[:-1] & 3 == 0)
    cut[2:] &= (kind[1:-1] & 8 == 0) | (kind[:-2] & 4 == 0)
    of_word = _WORDS.kinds[data]
    cut[1:] |= (of_word[1:] != of_word[:-1]) & (of_word[1:] > 0) & (of_word[:-1] > 0)
    cut[at[at < len(data)]] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    return Words(data, span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, at))


class WordCache:
    """Ids of words by hash, in two-choice slots of fixed number; it starts anew when its pool is full."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_word = self._is_by_word()
        self._clear()

    def _is_by_word(self) -> bool:
        mark = self._encode([_MARK])[0]
        self.mark = mark[0] if len(mark) else 0
        return len(mark) == 1 and self._adds_up(str.lower)

    def _adds_up(self, change) -> bool:
        """Whether the probe's ids are those of its parts."""
        words = self._split(pa.array([_PROBE]))
        parts = [change(words.data[a:b].tobytes().decode()) for a, b in zip(words.starts, words.ends)]
        return np.array_equal(self._encode([_PROBE])[0], np.concatenate(self._encode(parts)))

    def _split(self, texts: pa.Array) -> Words:
        return find_words(texts, _WORDS)

    def _clear(self) -> None:
        self.keys = np.zeros(_SLOTS, dtype=np.uint64)
        self.at = np.zeros(_SLOTS, dtype=np.int32)
        self.size = np.zeros(_SLOTS, dtype=np.int32)
        self.pool = np.zeros(_POOL + _POOL // 2, dtype=np.uint32)
        self.used = 0

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # A few texts at a time: what the tokenizer returns is many times larger than the ids.
        return [np.array(e.ids, dtype=np.uint32) for k in range(0, len(texts), _TOGETHER)
                for e in self.tokenizer.encode_batch_fast(texts[k:k + _TOGETHER], add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words, and how many each word has."""
        plain = [_MARK not in w for w in words]
        if all(plain):
            ids = np.concatenate(self._encode([f" {_MARK} ".join([*words[k:k + 500], ""]) for k in range(0, len(words), 500)]))
            ends = np.flatnonzero(ids == self.mark)
            return ids[ids != self.mark], np.diff(ends, prepend=-1) - 1
        parts = self._encode(words)
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each text has; null counts as empty."""
        whole = [i for i, t in enumerate(texts.to_pylist()) if t and (not self.by_word or any(s in t for s in self.special))]
        apart = dict(zip(whole, self._encode([texts[i].as_py() for i in whole])))
        if self.used > _POOL:
            self._clear()
        words = self._split(texts)
        slots = [(words.hashes >> np.uint64(shift)).astype(np.int64) % _SLOTS for shift in (0, 32)]
        slot = np.where(self.keys[slots[0]] == words.hashes, slots[0], slots[1])
        at, size = self.at[slot].astype(np.int64), self.size[slot].astype(np.int64)
        new = np.flatnonzero(self.keys[slot] != words.hashes)
        pool = self.pool
        if len(new):
            hashes, first, inverse = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            data, starts, ends = words.data.tobytes(), words.starts[new[first]].tolist(), words.ends[new[first]].tolist()
            ids, sizes = self._encode_words([data[a:b].decode() for a, b in zip(starts, ends)])
            begins = np.cumsum(sizes) - sizes + self.used
            if self.used + len(ids) > len(pool):  # a slice of new words only; serve it without keeping it
                pool = np.concatenate((pool[:self.used], ids))
                self.used = _POOL + 1
            else:
                pool[self.used:self.used + len(ids)] = ids
                self.used += len(ids)
                homes = [s[new[first]] for s in slots]
                home = np.where(self.keys[homes[0]] == 0, homes[0], homes[1])
                home, last = np.unique(home[::-1], return_index=True)
                last = len(hashes) - 1 - last
                self.keys[home], self.at[home], self.size[home] = hashes[last], begins[last], sizes[last]
            at[new], size[new] = begins[inverse], sizes[inverse]
        ids = pool[runs(at, size)]
        ends = np.concatenate(([0], np.cumsum(size)))[words.first]
        counts = np.diff(ends)
        if apart:
            parts = [apart.get(i, ids[ends[i]:ends[i + 1]]) for i in range(len(counts))]
            ids, counts = np.concatenate(parts), np.array([len(p) for p in parts])
        return ids, counts


class PieceCache(WordCache):
    """The same for byte-level tokenizers, by pieces that begin with their white space."""

    def _is_by_word(self) -> bool:
        return self._adds_up(str)

    def _split(self, texts: pa.Array) -> Words:
        return find_pieces(texts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Words that begin with one space go into long texts, which is faster, with a line end after each.

        That line end is a token of its own, as the next word's space cannot join it and more white space is kept out.
        """
        plain = np.array([w[0] == " " and len(w) > 1 and _BREAK not in w and not (w[1].isspace() or w[-1].isspace())
                          for w in words])
        joined = [w + _BREAK for w, p in zip(words, plain) if p]
        long = self._encode(["".join(joined[k:k + 500]) for k in range(0, len(joined), 500)])
        parts = self._encode([w for w, p in zip(words, plain) if not p])
        mark = self._encode([_BREAK])[0][0]
        ids = np.concatenate([np.empty(0, dtype=np.uint32), *long])
        sizes = np.empty(len(words), dtype=np.int64)
        sizes[plain] = np.diff(np.flatnonzero(ids == mark), prepend=-1) - 1
        sizes[~plain] = [len(p) for p in parts]
        ids = np.concatenate([ids[ids != mark], *parts])
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        starts = np.empty(len(words), dtype=np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return ids[runs(starts, sizes)], sizes


_caches: dict[str, WordCache] = {}


def token_cache(path: str) -> WordCache:
    """The worker's cache for a tokenizer file."""
    if path not in _caches:
        cache = WordCache(path)
        _caches[path] = cache if cache.by_word else PieceCache(path)
    return _caches[path]
