"""Words of many texts as arrays, and tries that find phrases at all of their positions at once.

A phrase is held as bytes, each word followed by one blank. All words of a batch
of texts lie in one array of bytes, so a phrase is a slice of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that are worked on at once; a longer text is taken whole.
SLICE_BYTES = 1 << 20
# What ends a word, and what ends a piece of text that phrases lie in.
BLANKS, BREAKS = b" \t", b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes(32 if b in BLANKS + BREAKS else ord(chr(b).lower()) if b < 128 else b for b in range(256))
_PLAIN = np.frombuffer(_PLAIN, np.uint8)
_ENDS_WORD, _ENDS_PIECE = np.zeros(256, bool), np.zeros(256, bool)
_ENDS_WORD[list(BLANKS + BREAKS)] = _ENDS_PIECE[list(BREAKS)] = True
# An odd factor, and what undoes it among 64-bit numbers.
_FACTOR = 0x9E3779B97F4A7C15
_UNDO = pow(_FACTOR, -1, 1 << 64)


@lru_cache(maxsize=8)
def _powers(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)

_BASE = (1 << 32) - 1
CODE_BYTES = 3
NO_CODE = (1 << 8 * CODE_BYTES) - 1


class Words:
    """The words of some texts: ``data`` from ``start[i]`` to ``start[i + 1]`` is word i and a blank, or its code.

    ``doc`` is each word's text and ``end`` where its piece of text ends in ``data``.
    """

    def __init__(self, texts: pa.Array):
        joined = pc.binary_join_element_wise(texts, "", "\n")  # a break after every text
        offsets = np.frombuffer(joined.buffers()[1], np.int32)[joined.offset:joined.offset + len(joined) + 1]
        raw = np.frombuffer(joined.buffers()[2], np.uint8)[offsets[0]:offsets[-1]] if len(joined) else np.zeros(0, np.uint8)
        word = ~_ENDS_WORD[raw]
        after = np.concatenate([[False], word[:-1]])  # behind a byte of a word
        begin = np.flatnonzero(word & ~after)
        self.data = _PLAIN[raw[word | after]]
        self.start = np.concatenate([[0], np.cumsum(np.flatnonzero(after & ~word) - begin + 1)])
        self.doc = np.searchsorted(offsets - offsets[0], begin, "right") - 1
        piece = np.cumsum(_ENDS_PIECE[raw], dtype=np.int32)[begin]
        last = np.append(np.flatnonzero(np.diff(piece)) + 1, len(begin)) if len(begin) else np.zeros(0, np.int64)
        self.end = np.repeat(self.start[last], np.diff(last, prepend=0))

    def __len__(self) -> int:
        return len(self.doc)

    def hashes(self, size: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every word, a 64-bit hash of the ``size`` words from it, and whether they lie in one piece.

        ``seeds`` has one number per text; equal phrases of equal seeds have equal hashes.
        """
        inside = np.zeros(len(self), bool)
        if len(self) < size:
            return np.zeros(len(self), np.uint64), inside
        room = 1 << max(20, len(self.data).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_powers(_FACTOR, room)[:len(self.data)] * (self.data + np.uint64(1)))])
        at, till = self.start[:-size], self.start[size:]
        inside[:len(at)] = till <= self.end[:len(at)]
        out = np.zeros(len(self), np.uint64)
        out[:len(at)] = (sums[till] - sums[at]) * _powers(_UNDO, room)[at] + seeds[self.doc[:len(at)]]
        out ^= out >> np.uint64(31)
        out *= np.uint64(0xD6E8FEB86659FD93)
        return out ^ out >> np.uint64(32), inside

    def phrases(self, first: np.ndarray, size: np.ndarray) -> pa.Array:
        """The phrases of ``size`` words that begin at the words ``first``."""
        at, length = self.start[first], self.start[first + size] - self.start[first]
        offsets = np.concatenate([[0], np.cumsum(length)])
        data = self.data[np.repeat(at - offsets[:-1], length) + np.arange(offsets[-1])]
        return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])

    def coded(self, codes: dict[bytes, int]) -> Words:
        """The same words as codes of CODE_BYTES bytes; a word without a code gets the last one."""
        found = pa.Array.from_buffers(pa.large_binary(), len(self), [None, pa.py_buffer(self.start), pa.py_buffer(self.data)]) \
            .dictionary_encode()
        code = np.array([codes.get(w, NO_CODE) for w in found.dictionary.to_pylist()], ">u4")[found.indices.to_numpy()]
        return Words.of_codes(code.view(np.uint8).reshape(-1, 4)[:, 4 - CODE_BYTES:].ravel(), self.doc,
                              np.searchsorted(self.start, self.end) * CODE_BYTES)

    @classmethod
    def of_codes(cls, data: np.ndarray, doc: np.ndarray, end: np.ndarray) -> Words:
        """Words whose codes are ``data``."""
        out = cls.__new__(cls)
        out.data, out.start, out.doc, out.end = data, np.arange(len(doc) + 1) * CODE_BYTES, doc, end
        return out

    def codes(self) -> np.ndarray:
        """The codes of coded words as numbers."""
        wide = np.zeros((len(self), 4), np.uint8)
        wide[:, 4 - CODE_BYTES:] = self.data.reshape(-1, CODE_BYTES)
        return wide.view(">u4").ravel().astype(np.int32)


def in_slices(batches, text: int = 0, kind: int = 1) -> Iterator[tuple[Words, list[str]]]:
    """The words of successive groups of texts, with the value of column ``kind`` of each text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            if b > a:
                yield Words(batch.column(text).slice(a, b - a)), batch.column(kind).slice(a, b - a).to_pylist()


def seeds(kinds: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(k) for k in kinds], np.uint64)


class Trie:
    """A double-array trie of phrases: the child of state s by byte b is base(s) + b if check there is s.

    Its letters are the bytes of word codes, so that no state has more than 256
    children. ``cells`` has each state's check in the upper half and its base in the
    lower, so that a step reads one place. ``found`` has the number of the phrase
    that ends in a state, or -1. The root is state 0.
    """

    def __init__(self, data: np.ndarray, length: np.ndarray, numbers: np.ndarray):
        """``data`` has the codes of different phrases in order, ``length`` their bytes, and ``numbers`` their numbers."""
        offset = np.cumsum(length) - length
        # nodes level by level; the edges of a node follow each other
        node, active = np.zeros(len(length), np.int32), np.arange(len(length), dtype=np.int32)
        parents, labels, nodes, ends = [], [], 1, np.zeros(len(length), np.int32)
        depth = 0
        while len(active):
            label = data[offset[active] + depth]
            new = np.ones(len(active), bool)
            new[1:] = (node[1:] != node[:-1]) | (label[1:] != label[:-1])
            parents.append(node[new])
            labels.append(label[new])
            node = nodes + np.cumsum(new, dtype=np.int32) - 1
            nodes += int(new.sum())
            depth += 1
            done = length[active] == depth
            ends[active[done]] = node[done]
            node, active = node[~done], active[~done]
        parent = np.concatenate(parents) if parents else np.zeros(0, np.int32)
        label = np.concatenate(labels) if labels else np.zeros(0, np.uint8)
        del parents, labels
        self._place(parent, label, nodes, ends, numbers)

    def _place(self, parent: np.ndarray, label: np.ndarray, nodes: int, ends: np.ndarray, numbers: np.ndarray) -> None:
        fan = np.bincount(parent, minlength=nodes).astype(np.int32)
        first = np.cumsum(fan, dtype=np.int32) - fan
        room = len(parent) * 5 // 4 + 2_048
        used, claimed = np.zeros(room, bool), np.zeros(room, np.int32)
        used[:256] = True  # keeps every base above zero
        base, random = np.zeros(nodes, np.int32), np.random.default_rng(7)
        for size in sorted(set(fan[fan > 1].tolist()), reverse=True):
            waiting = np.flatnonzero(fan == size)
            below = label[first[waiting][:, None] + np.arange(size)]
            while len(waiting):
                # try a place for each; of nodes that want the same one, one gets it
                at = random.integers(0, room - 256, len(waiting))
                want = at[:, None] + below
                free = ~used[want].any(1)
                number = np.flatnonzero(free)
                claimed[want[free]] = number[:, None]
                free[free] = (claimed[want[free]] == number[:, None]).all(1)
                base[waiting[free]] = at[free]
                used[want[free]] = True
                waiting, below = waiting[~free], below[~free]
        single = np.flatnonzero(fan == 1)
        base[single] = np.flatnonzero(~used)[:len(single)] - label[first[single]]
        del used, claimed, fan, first, single
        state = np.zeros(nodes, np.int32)
        state[1:] = base[parent] + label  # node i + 1 is the end of edge i
        self.cells, self.found = np.full(room, -1 << 32), np.full(room, -1, np.int32)
        self.cells[state[1:]] = state[parent].astype(np.int64) << 32
        self.cells[state] += base
        self.found[state[ends]] = numbers

    def after(self, prefix: bytes) -> int:
        """The state after ``prefix``, or -1."""
        state = 0
        for byte in prefix:
            child = int(self.cells[state] & _BASE) + byte
            if self.cells[child] >> 32 != state:
                return -1
            state = child
        return state

    def count(self, words: Words, begin: np.ndarray, counts: np.ndarray) -> None:
        """Add to ``counts`` how often each phrase follows ``begin``, a state per text, at the positions of coded words."""
        state = begin[words.doc]
        going = state >= 0
        state, at, end = state[going], words.start[:-1][going], words.end[going]
        base, level = self.cells[state] & _BASE, 0
        while len(state):
            child = base + words.data[at]
            cell = self.cells[child]
            going = cell >> 32 == state
            level += 1
            if level % CODE_BYTES == 0:
                found = self.found[child[going]]
                counts += np.bincount(found[found >= 0], minlength=len(counts))
            at += 1
            going = np.flatnonzero(going & (at < end))
            state, base, at, end = child[going], cell[going] & _BASE, at[going], end[going]


class Block:
    """Some texts with the phrases that are to be counted in them.

    Texts are held as word codes, in their order, and each phrase once, as a row
    of codes: its language, its words, and -1 behind them.
    """

    def __init__(self):
        self.codes: dict[bytes, int] = {}
        self.langs: dict[str, int] = {}
        self.texts: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.phrases: list[np.ndarray] = []
        self.prints = np.zeros(0, np.uint64)

    def __len__(self) -> int:
        return len(self.prints)

    def add(self, words: Words, langs: list[str], first: np.ndarray, size: np.ndarray, prints: np.ndarray) -> None:
        """Add ``words``, and the phrases of ``size`` words that begin at the words ``first`` and have the hashes ``prints``.

        The words of a phrase must be among the phrases themselves.
        """
        order = np.argsort(prints)
        prints = prints[order]
        new = np.append(True, prints[1:] != prints[:-1])[:len(prints)]
        if len(self):
            new &= self.prints[np.minimum(np.searchsorted(self.prints, prints), len(self) - 1)] != prints
        self.prints, order = np.sort(np.concatenate([self.prints, prints[new]]), kind="stable"), order[new]
        first, size = first[order], size[order]
        for word in words.phrases(first[size == 1], size[size == 1]).cast(pa.large_binary()).to_pylist():
            self.codes.setdefault(word, len(self.codes))
        coded = words.coded(self.codes)
        code = coded.codes()
        lang = np.array([self.langs.setdefault(x, len(self.langs)) for x in langs], np.int32)
        rows = np.full((len(first), size.max(initial=1) + 1), -1, np.int32)
        rows[:, 0] = lang[words.doc[first]]
        for i in range(1, rows.shape[1]):
            rows[size >= i, i] = code[first[size >= i] + i - 1]
        self.phrases.append(rows)
        self.texts.append((coded.data, coded.doc.astype(np.int32), coded.end.astype(np.int32), lang))

    def counted(self) -> pa.RecordBatch:
        """``lang``, ``phrase`` (a blank after each word) and ``f``, how often it occurs in the texts."""
        rows = np.full((len(self), max(part.shape[1] for part in self.phrases)), -1, np.int32)
        at = 0
        for part in self.phrases:
            rows[at:at + len(part), :part.shape[1]] = part
            at += len(part)
        rows = rows[np.lexsort(rows.T[::-1])]
        letters = rows[rows >= 0].astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - CODE_BYTES:].ravel()
        trie, counts = Trie(letters, (rows >= 0).sum(1) * CODE_BYTES, np.arange(len(rows))), np.zeros(len(rows), np.int64)
        begin = np.array([trie.after(i.to_bytes(CODE_BYTES)) for i in range(len(self.langs))])
        for data, doc, end, lang in self.texts:
            trie.count(Words.of_codes(data, doc, end), begin[lang], counts)
        words = pa.array(list(self.codes), pa.large_binary())
        parts = [words.take(pa.array(column, mask=column < 0)) for column in rows[:, 1:].T]
        phrases = pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()), null_handling="replace", null_replacement=b"")
        return pa.RecordBatch.from_arrays([pa.array(list(self.langs), pa.string()).take(pa.array(rows[:, 0])),
                                           phrases.cast(pa.large_string()).cast(pa.string()), pa.array(counts)], ["lang", "phrase", "f"])
