"""Token ids of whole texts, with the ids of words met before taken from memory."""

from __future__ import annotations

import codecs
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words whose ids a Python worker keeps; beyond half of them, those not met lately are dropped.
WORDS_KEPT = 1_500_000
#: Marks that are tokens apart from a letter or digit before them, unless a special token holds them.
_MARKS = ".,;:!?\"#$%&()*+/<=>@[]^{|}~-"
#: White space beyond ASCII, as the number that its last three bytes in UTF-8 make; two-byte ones follow any byte.
_WIDE_SPACES = np.array(
    [int.from_bytes(chr(c).encode()) for c in (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
)
_SHORT_SPACES = np.array([int.from_bytes(c.encode()) for c in "\x85\xa0"])
#: A word that byte-level tokenizers never split: letters of the Latin, Greek or Russian alphabets, perhaps after a space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωА-я]+")


def _byte_characters() -> str:
    """The characters that stand for the 256 bytes in byte-level vocabularies."""
    shown, others = {*range(33, 127), *range(161, 173), *range(174, 256)}, iter(range(256, 512))
    return "".join(chr(b if b in shown else next(others)) for b in range(256))


_BYTE_CHARACTERS = _byte_characters()


def _after_letters() -> np.ndarray:
    """By the number that two bytes make: whether they end with a letter or digit of one or two bytes."""
    found = np.zeros(1 << 16, bool)
    found.reshape(256, 256)[:, [c for c in range(128) if chr(c).isalnum()]] = True
    found[[int.from_bytes(chr(c).encode()) for c in range(128, 2048) if chr(c).isalnum()]] = True
    return found


_LETTERS = _after_letters()


class TextEncoder:
    """Encodes texts as a tokenizer of the tokenizers library does, without special tokens.

    Texts are cut before white space and before marks that follow a letter or digit, and every distinct
    word is encoded once.  That gives the ids of the whole text for tokenizers that split texts there
    first (byte-level BPE, BPE with word ends).  A run of white space stays whole, with the word after it.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        tokens = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        in_tokens = set("".join(tokens))
        split = self.tokenizer.pre_tokenizer
        byte_level = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space
        byte_level = byte_level and self.tokenizer.normalizer is None and not any(map(_PLAIN_WORD.fullmatch, tokens))
        #: encodes plain words, written in byte characters, without looking for places to split them
        self.unsplit = Tokenizer(self.tokenizer.model) if byte_level else None
        self.cuts = np.zeros(256, bool)
        self.cuts[[ord(c) for c in " \n" + _MARKS if c not in in_tokens]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        whole = pa.array(texts, pa.large_string())
        _, ends, data = whole.buffers()
        bounds = np.frombuffer(ends, np.int64, len(texts) + 1)
        starts = self._starts(np.frombuffer(data, np.uint8, bounds[-1]), bounds)
        if len(starts) == 0:
            return [b""] * len(texts)
        word_ends = pa.py_buffer(np.append(starts, bounds[-1]))
        words = pa.LargeStringArray.from_buffers(len(starts), word_ends, data).dictionary_encode()
        ids = pa.array(self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary())
        _, ends, found = ids.take(words.indices).buffers()
        at = np.frombuffer(ends, np.int64)[np.searchsorted(starts, bounds)].tolist()
        return [found[start:end].to_pybytes() for start, end in zip(at, at[1:])]

    def _starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Where words start in the UTF-8 bytes of texts that lie between ``bounds``."""
        at = np.flatnonzero(self.cuts[data])
        at = at[at > 2]
        last = data[at - 1]
        two = data[at - 2].astype(np.int32) << 8 | last
        gap = data[at] <= 32
        cut = np.where(gap, last > 32, _LETTERS[two])
        wide = np.flatnonzero(gap & (last > 127))
        three = data[at[wide] - 3].astype(np.int32) << 16 | two[wide]
        cut[wide] = ~(np.isin(three, _WIDE_SPACES) | np.isin(two[wide], _SHORT_SPACES))
        first = np.zeros(len(data) + 1, bool)
        first[at[cut]] = True
        first[bounds] = True
        return np.flatnonzero(first[:-1])

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words."""
        if len(self.known) > WORDS_KEPT // 2:
            self.older, self.known = self.known, {}
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = self.older.get(words[i])
            if found[i] is None:
                new.append(i)
        plain = [i for i in new if _PLAIN_WORD.fullmatch(words[i])] if self.unsplit else []
        if plain:
            written = codecs.charmap_decode("\n".join([words[i] for i in plain]).encode(), "strict", _BYTE_CHARACTERS)[0]
            for i, ids in zip(plain, _encode_words(self.unsplit, written.split(_BYTE_CHARACTERS[10]))):
                found[i] = ids
            new = [i for i in new if found[i] is None]
        if new:
            for i, ids in zip(new, _encode_words(self.tokenizer, [words[i] for i in new])):
                found[i] = ids
        self.known.update((words[i], found[i]) for i in missing)
        return found


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    found = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    ids = np.array(found.ids, "<u4").tobytes()
    ends = [0, *(np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)).cumsum() * 4).tolist()]
    return [ids[start:end] for start, end in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by each Python worker from task to task."""
    return TextEncoder(path)
