"""Token ids of many texts with a word-level BPE tokenizer, each distinct word encoded once."""

from __future__ import annotations

import os
import re

import numpy as np

#: Python's split() takes these for white space, the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: White space as the tokenizer's own splitting pattern has it.
BLANKS = re.compile("[\t-\r \x85\xa0  -     　]+")
#: A word of letters and the punctuation after it: the tokenizer takes each of the two as one unit.
PLAIN = re.compile(r"([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+)([!-/:-@\[-`{-~]*)")
#: Distinct words whose ids are held at a time; bounds a task's memory.
HELD = 600_000
#: Words encoded as one text.
LINE = 10_000


def word_tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition: ``path``, or ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def spans(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places ``begin[i] .. begin[i] + size[i] - 1`` of all spans, one after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


class WordEncoder(dict):
    """Encodes texts to the ids that the tokenizer gives without added special tokens.

    The tokenizer drops white space and joins nothing across it, so a text's ids are those of its
    words. As a dictionary it maps a word to its number.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_unit = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_unit[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids = np.empty(0, np.uint32)
        self.begin = self.size = np.empty(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_new(self) -> None:
        """Encode the new words. Plain ones go as lines of one text, which costs less than a text each."""
        found = [PLAIN.fullmatch(word) for word in self.new]
        plain = np.array([x is not None for x in found], bool)
        units = np.array([2 if x[2] else 1 for x in found if x], np.int64)
        words = [x[0] for x in found if x]
        lines = self._encoded([" ".join(words[i:i + LINE]) for i in range(0, len(words), LINE)])
        others = self._encoded([word for word, x in zip(self.new, found) if not x])
        ids = np.concatenate([np.empty(0, np.uint32), *lines])
        end = np.flatnonzero(self.ends_unit[ids])[np.cumsum(units) - 1] + 1
        size = np.empty(len(plain), np.int64)
        begin = np.empty(len(plain), np.int64)
        size[plain], size[~plain] = np.diff(end, prepend=0), [len(x) for x in others]
        begin[plain], begin[~plain] = end - size[plain], len(ids) + np.cumsum(size[~plain]) - size[~plain]
        self.begin = np.append(self.begin, begin + len(self.ids))
        self.size = np.append(self.size, size)
        self.ids = np.concatenate([self.ids, ids, *others])
        self.new = []

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text; none for NULL."""
        if len(self) > HELD:
            self._forget()
        numbers, words = [np.empty(0, np.int64)], [0]
        for text in texts:
            text = text or ""
            odd = any(x in text for x in SEPARATORS)
            own = [x for x in BLANKS.split(text) if x] if odd else text.split()
            numbers.append(np.fromiter(map(self.__getitem__, own), np.int64, len(own)))
            words.append(len(own))
        if self.new:
            self._encode_new()
        found = np.concatenate(numbers)
        sizes = self.size[found]
        total = np.append(0, np.cumsum(sizes))[np.cumsum(words)]
        return self.ids[spans(self.begin[found], sizes)], np.diff(total)
