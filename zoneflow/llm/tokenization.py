"""Subword ids of texts, with the ids of each word remembered per worker.

Words repeat far more often than texts do.  Where a tokenizer treats the text
between blanks on its own, a text's ids are those of its words in order, so a
worker asks the tokenizer library once per word it has not met lately.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import numpy as np

# Words whose ids a worker keeps in each of two generations: about 100 MB.
CACHE_WORDS = 500_000
# Letters below this code point have one lower-case form that is a letter too
# (but for the one named), so a word of them is one run of letters throughout.
LATIN_END = "\u0250"
DOTTED_CAPITAL_I = "\u0130"


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies spell each byte as a printable letter: printable
    Latin-1 bytes as themselves, the others from U+0100 upwards in order.
    Returns the spelling of each Latin character's UTF-8 bytes."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    spelled = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    return {c: "".join(spelled[b] for b in chr(c).encode()) for c in range(0x80, ord(LATIN_END))}


def in_latin_1(text: str) -> bool:
    """Whether lower case changes each character of ``text`` on its own."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class TextEncoder:
    """Token ids of whole texts, equal to the tokenizer library's own.

    Null texts count as empty.  No begin, end or padding tokens are added, and
    nothing is truncated.
    """

    def __init__(self, path: str):
        self.is_piece_model = path.endswith(".model")
        self.fresh: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        if self.is_piece_model:
            import sentencepiece

            self.library = sentencepiece.SentencePieceProcessor(model_file=path)
            self.by_word = False
            return
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.by_word = self._treats_words_alone()
        self.model, self.spelling = self.library.model, byte_letters()
        self.lowers = self._whole(["ABC \u00c9"]) == self._whole(["abc \u00e9"])

    def _treats_words_alone(self) -> bool:
        """Whether blanks and line breaks only separate words: a split pattern
        without white space, whose gaps are dropped."""
        rules = json.loads(self.library.to_str())
        steps = (rules.get("pre_tokenizer") or {}).get("pretokenizers", [])
        split = steps[0] if steps else {}
        drops = split.get("type") == "Split" and split.get("behavior") == "Removed" and split.get("invert")
        return bool(drops) and self._whole(["x \n y"]) == [self._whole(["x"])[0] + self._whole(["y"])[0]]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        if self.is_piece_model:
            return self.library.encode(texts, num_threads=1)
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """Ids of a text without blanks.  One run of Latin letters needs only
        lower case and the vocabulary's merges; anything else takes every
        step of the library."""
        small = word.lower()
        # Some of these letters have their lower-case form far outside the range.
        if word.isalpha() and max(word) < LATIN_END and max(small) < LATIN_END and DOTTED_CAPITAL_I not in word:
            word = small
            if not word.isascii():
                word = word.translate(self.spelling)
            ids = [token.id for token in self.model.tokenize(word)]
        else:
            ids = self._whole([word])[0]
        return array("I", ids).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Put the ids of words not met lately into the fresh generation.

        A final full stop or comma after a letter is a token run of its own,
        so such a word shares the ids of the word without it.
        """
        fresh, old = self.fresh, self.old
        if len(fresh) > CACHE_WORDS:
            self.old, self.fresh = fresh, {}
            fresh, old = self.fresh, self.old
        for word in set(words).difference(fresh):
            ids = old.get(word)
            if ids is None and len(word) > 1 and word[-1] in ".," and word[-2].isalpha():
                stem, end = word[:-1], word[-1]
                for part in (stem, end):
                    if part not in fresh:
                        fresh[part] = old.get(part) or self._word(part)
                ids = fresh[stem] + fresh[end]
            fresh[word] = self._word(word) if ids is None else ids

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if not text:
            return b""
        if not self.by_word:
            return np.array(self._whole([text])[0], dtype="<u4").tobytes()
        if self.lowers and "<|" not in text and in_latin_1(text):
            text = text.lower()
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.fresh.__getitem__, words))
        except KeyError:
            self._learn(words)
            return b"".join(map(self.fresh.__getitem__, words))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of the tokenizer file at ``path``, loaded once per worker."""
    return TextEncoder(path)
