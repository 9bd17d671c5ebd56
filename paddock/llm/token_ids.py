"""Token ids of whole texts, with caches of words and stems.

Byte-level vocabularies never merge across the start of a word, so a text's ids
are those of its words in a row. Words are looked up in a cache; a new word of
Latin letters and closing punctuation goes to the vocabulary's merge model in
these two parts, any other through the whole tokenizer. This makes the same ids
several times faster than running the tokenizer over every text.
"""

from __future__ import annotations

import os
import re

import numpy as np

# Entries per cache and process, about 200 bytes each; a full cache starts anew.
CACHED_WORDS, CACHED_STEMS = 600_000, 100_000

# Latin letters that lower-case to one letter, then ASCII punctuation without
# the apostrophe, which starts contractions.
_STEM = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!#$%&()*+,\\-./:;=?@|~]*)")
# Byte-level vocabularies write bytes as characters: printable Latin-1 ones as
# themselves, the others as the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}
_SPACE, _LINE_END = chr(_BYTES[ord(" ")]), chr(_BYTES[ord("\n")])

_loaded: dict[str, "TokenIds"] = {}


class Cache(dict):
    """Values of ``make(key)``, made at first use; starts anew at ``limit`` entries."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


class TokenIds:
    """Encodes UTF-8 texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # a vocabulary with a normalizer lower-cases and drops white space;
        # otherwise a space belongs to the word after it
        self.folds = self.tokenizer.normalizer is not None
        self.coded = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.words = Cache(self._word, CACHED_WORDS)
        self.stems = Cache(self._stem, CACHED_STEMS)

    @classmethod
    def load(cls, path: str) -> TokenIds:
        """The encoder for a vocabulary file, one per process."""
        if path not in _loaded:
            _loaded[path] = cls(path)
        return _loaded[path]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _stem(self, stem: str) -> bytes:
        """Ids of one unit of the merge model, which may start with a space."""
        if stem.isascii():  # letters and punctuation stand for themselves
            written = stem.replace(" ", _SPACE).replace("\n", _LINE_END)
        else:
            written = stem.encode().decode("latin-1").translate(_BYTES)
        return b"".join([self.coded[token.id] for token in self.model.tokenize(written)])

    def _word(self, encoded: bytes) -> bytes | None:
        """Ids of a word and the space before it; None if white space makes it depend on its neighbours.

        A word with capitals or punctuation is put together from the entry of its stem.
        """
        lead = "" if self.folds else " "
        if encoded.isalpha():  # ASCII letters only
            plain = encoded.lower() if self.folds else encoded
            return self._stem(lead + plain.decode()) if plain == encoded else self.words[plain]
        word = encoded.decode()
        if not self.folds and (not word or word[0].isspace()):
            return None
        ids = b""
        # without folding, a line end between two words is a unit
        for n, line in enumerate([word] if self.folds else word.split("\n")):
            if not (m := _STEM.fullmatch(line)):
                return self._whole(lead + word)
            stem = m[1].lower() if self.folds else m[1]
            if stem == word:
                return self._stem(lead + stem)
            ids += self.stems["\n"] + self.stems[stem] if n else self.words[stem.encode()]
            ids += self.stems[m[2]]
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """The ids of one text; none for NULL."""
        if not text:
            return b""
        if self.folds:
            words, first = text.split(), b""
        else:
            start, *words = text.split(b" ")
            first = self._whole(start.decode())
        try:
            return first + b"".join(map(self.words.__getitem__, words))
        except TypeError:
            return self._whole(text.decode())


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
