"""Token ids of a lower-casing word tokenizer stored in the ``tokenizers`` JSON format.

Gives the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives,
but merges each distinct word once instead of every word of every text.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cached_property

import numpy as np
import regex
from tokenizers import Tokenizer

from riskweave.llm.bpe import ChunkEncoder, is_word_and_mark, merge_table
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)


def byte_letters() -> list[str]:
    """The letter that stands for each byte value: itself if printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordTokenizer:
    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"])
        pairs = [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(merges)]
        letters = byte_letters()
        table = merge_table(pairs, [vocab[c] for c in letters], [vocab[c + end] for c in letters])
        split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall

        def pieces_of(chunk: str) -> list[str]:
            return [chunk[:-1], chunk[-1]] if is_word_and_mark(chunk) else split(chunk)

        self.encoder = ChunkEncoder(table, self._chunks, pieces_of)
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.definition = definition

    @cached_property
    def library(self) -> Tokenizer:
        """The tokenizer itself, for the rare texts that spell out a special token."""
        return Tokenizer.from_str(self.definition)

    @staticmethod
    def _chunks(text: str) -> list[str]:
        # One letter at a time, as the tokenizer lower-cases: a capital sigma has the same small one everywhere.
        text = unicodedata.normalize("NFC", text).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        return text.lower().replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        marked = {i for i, text in enumerate(texts) if any(s in text for s in self.special)}
        out = self.encoder.encode(["" if i in marked else text for i, text in enumerate(texts)])
        for i in marked:
            out[i] = np.array(self.library.encode(texts[i], add_special_tokens=False).ids, "<u4").tobytes()
        return out
