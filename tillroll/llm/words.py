"""Hashes of the words and word shingles of many texts at once, with numpy.

Words are runs of anything but ASCII white space.  The texts of a batch are laid end to end and hashed
together, so the cost of a text doesn't depend on Python code per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
#: Bytes of text that are hashed together.
BATCH_BYTES = 1 << 21


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BATCH_BYTES), _powers(_INVERSE, BATCH_BYTES)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def batches(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of UTF-8 texts of about ``BATCH_BYTES``, each with the number of its first text."""
    first, held, size = 0, [], 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass")
        if held and size + len(raw) > BATCH_BYTES:
            yield first, held
            first, held, size = first + len(held), [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, held


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, and per text the number of words before it (with the total at the end)."""
    hashes, first = beginning_hashes(texts, ())
    return hashes[0], first


def beginning_hashes(texts: list[bytes], lengths: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words, then of their first bytes for each of ``lengths`` (0 if a word is shorter).

    The second result is as in ``word_hashes``.
    """
    global _UP, _DOWN
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    if len(raw) >= len(_UP):
        _UP, _DOWN = _powers(_BASE, 2 * len(raw)), _powers(_INVERSE, 2 * len(raw))
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    change = np.flatnonzero(np.diff(gap, prepend=True))
    starts, ends = change[::2], change[1::2]
    # sum of byte * base^place up to each place; a word is a difference of two, moved to place 0
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _UP[: len(raw)], out=sums[1:])
    hashes = [mixed((sums[ends] - sums[starts]) * _DOWN[starts] + (ends - starts).astype(np.uint64))]
    for n in lengths:
        cut = np.minimum(starts + n, ends)
        part = mixed((sums[cut] - sums[starts]) * _DOWN[starts] + np.uint64(n << 32))
        hashes.append(np.where(cut - starts == n, part, np.uint64(0)))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)])


def shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per run of ``width`` words, and per text the number of runs before it.

    A text of fewer words has one run of all of them, a text without words one that all such texts share.
    """
    words, first = word_hashes(texts)
    n = np.diff(first)
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(words)) - first[text]
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(width, len(words))):
        with_next = words[k:] * _UP[k + 1]
        with_next[text[k:] != text[: len(words) - k]] = 0
        runs[: len(words) - k] += with_next
    whole = (place == 0) | (place + width <= n[text])
    runs, text = mixed(runs[whole]), text[whole]
    if len(empty := np.flatnonzero(n == 0)):
        at = np.searchsorted(text, empty)
        runs, text = np.insert(runs, at, np.uint64(0)), np.insert(text, at, empty)
    return runs, np.searchsorted(text, np.arange(len(texts) + 1))
