"""Token ids of whole texts, fast: each distinct word is encoded once per worker."""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

# Texts of these characters alone are cut into words by WORDS just as the tokenizer cuts them.
PLAIN = re.compile(r"[^\t-\r\x20-\x7eÀ-ÖØ-öø-ÿœŒ]|<\|")
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


class _Ids(dict):
    """Ids of words as little-endian 32-bit integers, computed when first asked for."""

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__()
        self.model, self.most = tokenizer.model, most
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        self.letters = {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            for rare in list(islice(self, self.most // 2, None)):  # frequent words came early and stay
                del self[rare]
        spelled = word.encode().decode("latin-1").translate(self.letters)
        ids = self[word] = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        return ids


class WordTokenizer:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``.

    For byte-level BPE tokenizers that put texts in lower case and encode word
    by word, such as ``word_bpe_49k.json``. ``most_words`` bounds the memory
    for known words, about 400 bytes each, which a worker keeps between tasks;
    beyond it the later half is forgotten. Texts with unusual characters go
    through the tokenizer as a whole.
    """

    def __init__(self, path: str, most_words: int = 150_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.ids = _Ids(self.tokenizer, most_words)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if PLAIN.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.ids.__getitem__, WORDS.findall(text.lower())))


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of ``path``, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
