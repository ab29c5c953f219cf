"""Token ids of whole texts, with the pieces between white space encoded once.

Encoding a corpus with a byte-pair tokenizer spends most of its time on words
it has met before. The pre-tokenizers of the tokenizer files used here start a
new piece wherever white space follows something else and wherever ASCII
punctuation follows a letter or digit, so a text's ids are the ids of the parts
between those places in a row. Each part is encoded with the tokenizer once per
process while it is remembered; the result equals encoding the text in one go.
A tokenizer's own special tokens in a text have one id each, as the tokenizer
reads them by default, so texts are cut at them first.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

#: Characters with Unicode's White_Space property, the ones the tokenizers' patterns split at.
SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A letter that a tokenizer may lower to a letter and a mark, and marks join the punctuation behind them.
DOTTED_I = "\u0130"
PUNCTUATION = r"!-/:-@\[-`{-~"
PARTS = re.compile(rf"[{SPACES}]*(?:[^\W_]++(?<!{DOTTED_I})(?![^{SPACES}{PUNCTUATION}])|[^{SPACES}]+)|[{SPACES}]+")

#: Parts that one process remembers, and the longest part worth remembering.
MOST_PARTS = 1_000_000
LONGEST_PART = 48


class KnownParts(dict):
    """Ids by part; parts asked for in vain are noted in ``new``."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, part: str) -> bytes:
        self.new.append(part)
        return b""


class TextEncoder:
    """Encodes texts with one tokenizer file; ids come as the bytes of unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = sorted((t.content for t in self._tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(map(re.escape, special)) or '(?!)'})")
        self._ids = KnownParts()
        self.size = self._tokenizer.get_vocab_size()

    def parts(self, text: str) -> list[str]:
        """The text in pieces that are encoded alone; every second piece between cuts is a special token."""
        pieces = self._special.split(text)
        parts = PARTS.findall(pieces[0])
        for token, piece in zip(pieces[1::2], pieces[2::2]):
            parts += [token, *PARTS.findall(piece)]
        return parts

    def encode_all(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each whole text, without special tokens; null and empty texts have none."""
        known = self._ids
        for text in texts:
            if len(known) > MOST_PARTS:
                known.clear()
            parts = self.parts(text or "")
            known.new = []
            ids = b"".join(map(known.__getitem__, parts))
            if known.new:
                new = list(set(known.new))
                codes = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
                known.update((part, array("I", code.ids).tobytes()) for part, code in zip(new, codes))
                ids = b"".join(map(known.__getitem__, parts))
                for part in new:
                    if len(part) > LONGEST_PART:
                        del known[part]
            yield ids


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for a tokenizer file."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in the folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
