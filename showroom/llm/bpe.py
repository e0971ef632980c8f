"""Byte-level BPE encoding with a memory of words already encoded."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np

from showroom.llm.common import worker_cache

# A space with white space on neither side always starts a new pre-token, so
# the text between two such spaces is encoded the same wherever it stands.
_SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACES = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
# Letters, then marks, then perhaps a line end and the same again.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)(?:\n([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*))?\Z")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a visible character: those
    that are visible in Latin-1 stand for themselves, the others follow from
    U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts exactly as the tokenizers library does.

    Texts are cut at single spaces; each distinct word, with its leading
    space, is encoded by the library once and remembered. Plain words go
    straight to the library's BPE model, everything else through its whole
    pipeline. The memory is bounded by ``most_words``; words met after it is
    full are encoded again for each call.
    """

    def __init__(self, path: str, most_words: int = 400_000, longest: int = 40):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.most_words, self.longest = most_words, longest
        self.known = _Words({"": b""})
        self.letters = _byte_letters()
        self.tails: dict[str, bytes] = {"": b""}

    def encode_whole(self, parts: list[str]) -> list[bytes]:
        """Ids of each text from the library's whole pipeline."""
        found = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [np.array(x.ids, dtype=self.dtype).tobytes() for x in found]

    def spell(self, text: str) -> str:
        """The text's bytes as the vocabulary writes them."""
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.letters)
        return text.replace(" ", self.letters[32])

    def _tail(self, mark: str) -> bytes:
        if mark not in self.tails:
            self.tails[mark] = self.encode_whole([mark])[0]
        return self.tails[mark]

    def _new_words(self, words: list[str]) -> dict[str, bytes]:
        """Codes of words, each with a space before it."""
        tokenize, kind = self.tokenizer.model.tokenize, self.dtype.char
        cores, codes, rest = {}, {}, []

        def letters_code(core: str) -> bytes:
            code = cores.get(core)
            if code is None:
                code = cores[core] = array(kind, [t.id for t in tokenize(self.spell(core))]).tobytes()
            return code

        for word in words:
            plain = _PLAIN.match(word)
            if not plain:
                rest.append(word)
                continue
            core, marks, below, after = plain.groups()
            code = self.known.get(core) or letters_code(" " + core)
            if marks:
                code += self._tail(marks)
            if below:
                code += self._tail("\n") + letters_code(below) + self._tail(after)
            codes[word] = code
        codes.update(zip(rest, self.encode_whole([" " + word for word in rest])))
        return codes

    def cut(self, text: str) -> list[str]:
        """The text's words, without the space that starts each but the first."""
        if ("  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " "
                or any(c in text for c in _OTHER_SPACES)):
            return _SAFE_SPACE.split(text)
        return text.split(" ")

    def _codes(self, texts: list[str]) -> Iterator[list[bytes]]:
        """Codes of each text's words, as cut."""
        known, cuts, firsts, missing = self.known, [], [], set()
        for text in texts:
            words = self.cut(text)
            firsts.append(words[0])
            words[0] = ""
            cuts.append(words)
            missing.update(words)
        missing.difference_update(known)
        if missing:
            fresh = self._new_words(list(missing))
            room = self.most_words - len(known)
            if room >= len(fresh):
                known.update((w, c) for w, c in fresh.items() if len(w) <= self.longest)
            known.missed = fresh
        for first, words in zip(self.encode_whole(firsts), cuts):
            codes = list(map(known.__getitem__, words))
            codes[0] = first
            yield codes

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian bytes of ``self.dtype``."""
        return list(map(b"".join, self._codes(texts)))


class _Words(dict):
    """Codes of remembered words; others are looked up among the newest."""

    missed: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.missed[word]


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file."""
    return worker_cache(f"encoder:{path}", lambda: WordEncoder(path))
