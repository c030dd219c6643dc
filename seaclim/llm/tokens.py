"""Token ids of many texts with a byte-level BPE tokenizer, each distinct word encoded once."""

from __future__ import annotations

import os
import re
from itertools import batched, groupby

import numpy as np

#: Unicode white space, as the tokenizer's own splitting pattern has it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the blank before it, without the full stop or comma after it, or a run of blanks.
#: Tokens never reach across these.
UNIT = re.compile(fr" ?[^\W_]+(?=[.,{BLANK}]|$)| ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
#: Distinct units whose ids are held at a time; bounds a task's memory.
HELD = 1_000_000
#: Distinct words encoded at a time.
LINES = 10_000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition: ``path``, or ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder(dict):
    """Encodes texts to the tokenizer's ids without adding special tokens.

    The string of a special token within a text is ordinary text, or with ``special`` that token.
    """

    def __init__(self, definition: str, special: bool = False):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        self.line_end = self._ids("\n")[0]
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids = np.empty(0, np.uint32)
        self.begin = np.zeros(1, np.int64)

    def __missing__(self, unit: str) -> int:
        self[unit] = number = len(self)
        self.new.append(unit)
        return number

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _with_special(self, text: str) -> np.ndarray:
        """Ids of a text that holds special tokens; it is encoded whole, since they part it in their own way."""
        self.tokenizer.encode_special_tokens = False
        ids = self._ids(text)
        self.tokenizer.encode_special_tokens = True
        return ids

    def _encode_new(self) -> None:
        """Encode the new units: words as lines of one text, which costs less than a text each, and blanks alone."""
        ids, sizes = [self.ids], []
        for blank, units in groupby(self.new, str.isspace):
            if blank:
                own = [self._ids(unit) for unit in units]
                ids += own
                sizes += map(len, own)
                continue
            for words in batched(units, LINES):
                lines = self._ids("\n".join([*words, ""]))
                end = lines == self.line_end
                ids.append(lines[~end])
                sizes += (np.diff(np.flatnonzero(end), prepend=-1) - 1).tolist()
        self.ids = np.concatenate(ids)
        self.begin = np.append(self.begin, self.begin[-1] + np.cumsum(sizes))
        self.new = []

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text; none for NULL."""
        if len(self) > HELD:
            self._forget()
        found, whole = [], {}
        for i, text in enumerate(texts):
            if text and any(x in text for x in self.special):
                whole[i], text = self._with_special(text), None
            units = UNIT.findall(text or "")
            found.append(np.fromiter(map(self.__getitem__, units), np.int64, len(units)))
        if self.new:
            self._encode_new()
        out = []
        for units in found:
            n = self.begin[units + 1] - self.begin[units]
            at = np.repeat(self.begin[units] - np.cumsum(n) + n, n) + np.arange(n.sum())
            out.append(self.ids[at])
        for i, ids in whole.items():
            out[i] = ids
        return out


def token_bytes(definition: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for.

    The vocabulary spells printable bytes as themselves and the others as the characters from 256 on.
    """
    from tokenizers import Tokenizer

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = sorted(Tokenizer.from_str(definition).get_vocab().items(), key=lambda x: x[1])
    return [bytes(byte[c] for c in token) for token, _ in vocabulary]
