"""Token ids of whole texts, word by word.

For a tokenizer that drops white space and never joins characters across it, a text's ids are those of
its words in order. Each distinct word is encoded once and kept, which saves most of the work on natural
text. Frequent words come early and stay; once enough are kept, further ones are encoded for the texts at hand
and dropped again. Words of common Latin characters go straight to the tokenizer's model; any other word takes the
tokenizer's full path.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cartelera.llm.texts import encode_words, split_words

#: Words whose normal form is their lower case, and their parts by the tokenizer's split pattern.
_PLAIN = re.compile(r"[!-~À-įı-ɏ]+")
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts to ids and keeps the ids of up to ``keep`` distinct words."""

    def __init__(self, path: str, keep: int = 250_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        self.keep = keep
        self.number: dict[str, int] = {}
        self.parts: dict[str, list[int]] = {}
        self.ids, self.starts, self.used = np.empty(1 << 16, np.uint32), [0], 0

    def _part(self, part: str) -> list[int]:
        found = self.parts.get(part)
        if found is None:
            mapped = part if part.isascii() else self._bytes(part)
            found = [t.id for t in self.tokenizer.model.tokenize(mapped)]
            if len(self.parts) < self.keep:
                self.parts[part] = found
        return found

    def _bytes(self, part: str) -> str:
        """The byte-level spelling of a part, as the model's vocabulary has it."""
        return _byte_level().pre_tokenize_str(part)[0][0]

    def word_ids(self, word: str) -> list[int]:
        if _PLAIN.fullmatch(word) and not self.special.search(word):
            return [i for part in _PARTS.findall(word.lower()) for i in self._part(part)]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _add(self, word: str) -> int:
        ids = self.word_ids(word)
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(end, len(self.ids)), np.uint32)])
        self.ids[self.used : end] = ids
        self.used = end
        self.starts.append(end)
        number = self.number[word] = len(self.number)
        return number

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Texts with the same ids but fewer distinct words: ASCII in lower case, punctuation apart from the word before it."""
        if any(pc.any(pc.match_substring(texts, token, ignore_case=True)).as_py() for token in self.added):
            return texts
        return pc.ascii_lower(pc.replace_substring_regex(texts, r"([A-Za-z])([,.;:!?])", r"\1 \2"))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids of all texts in order, number of ids of each text)``; null texts have none."""
        numbers, rows = self.number_words(texts)
        starts = np.array(self.starts)
        first, size = starts[numbers], np.diff(starts)[numbers]
        before = np.cumsum(size) - size
        ids = self.ids[np.repeat(first - before, size) + np.arange(size.sum())]
        return ids, np.bincount(rows, size, len(texts)).astype(np.int64)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        numbers, rows = self.number_words(texts)
        return np.bincount(rows, np.diff(self.starts)[numbers], len(texts)).astype(np.int64)

    def number_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, good until the next call, and its text's row."""
        while len(self.number) > self.keep:
            self.number.popitem()
        del self.starts[len(self.number) + 1 :]
        self.used = self.starts[-1]
        words, rows = split_words(self._simplified(texts))
        codes, distinct = encode_words(words)
        numbers = [self.number[w] if w in self.number else self._add(w) for w in distinct.to_pylist()]
        return np.array(numbers, np.int64)[codes], rows


@cache
def _byte_level():
    from tokenizers.pre_tokenizers import ByteLevel

    return ByteLevel(add_prefix_space=False, use_regex=False)


@cache
def shared_encoder(path: str) -> WordEncoder:
    """One encoder per Python process and vocabulary, so that tasks share the kept words."""
    return WordEncoder(path)
