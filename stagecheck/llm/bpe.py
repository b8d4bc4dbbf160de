"""Byte-pair merging of many words at once, in arrays."""

from __future__ import annotations

import numpy as np

NEVER = np.iinfo(np.int64).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class MergeTable:
    """The merges of a byte-level BPE vocabulary, applied to all words in step.

    Words are held as one ragged array of symbols. In every step each word
    applies its own lowest-ranked pair wherever it stands, all words at once,
    until no neighbours can merge. That equals merging one pair at a time as long
    as every token is made by one merge only, which is checked.
    """

    def __init__(self, model: dict):
        if model["type"] != "BPE":
            raise ValueError("the vocabulary is not one of byte pairs")
        vocab, pairs = model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        if len({a + b for a, b in pairs}) < len(pairs):
            raise ValueError("the vocabulary makes one token by several merges")
        ending = model["end_of_word_suffix"] or ""
        self.symbol = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.last = np.array([vocab[c + ending] for c in byte_symbols()], np.int64)  # for a word's last byte
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank[at], NEVER)

    def tokens(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of words, given as all their bytes and each one's length.

        Returns the tokens, each word's together and in order but the words in
        any order, and with every token the number of its word.
        """
        owner = np.repeat(np.arange(len(lengths)), lengths)
        symbols = self.symbol[raw]
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.last[raw[ends]]
        rank = np.full(len(symbols), NEVER)  # of each symbol with the next one of its word
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        done = [(symbols[:0], owner[:0])]
        while len(symbols):
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.r_[begins, len(owner)]))
            stays = best < NEVER
            done.append((symbols[~stays], owner[~stays]))
            hit = np.flatnonzero((rank == best) & stays)
            # In a run like "aaaa" pairs overlap: from the left, every other one merges.
            order = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, order, 0))
            hit = hit[(order - run) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            changed = np.zeros(len(symbols), bool)
            changed[hit] = True
            stays[hit + 1] = False
            symbols, owner, rank, changed = symbols[stays], owner[stays], rank[stays], np.flatnonzero(changed[stays])
            near = np.zeros(len(symbols), bool)  # a changed symbol's pairs: with its next and its previous one
            near[changed] = near[changed - (changed > 0)] = True
            again = np.flatnonzero(near)
            rank[again] = NEVER
            again = again[again + 1 < len(owner)]
            again = again[owner[again] == owner[again + 1]]
            rank[again] = self.ranks(symbols[again], symbols[again + 1])
        return np.concatenate([s for s, _ in done]), np.concatenate([o for _, o in done])
