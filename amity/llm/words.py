"""Words of many texts at once, as arrays of hashes (numpy over one shared buffer)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPACE = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def separators(is_word) -> bytes:
    """A translation table: A-Z in lower case, bytes outside ``is_word`` become a space."""
    low = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return bytes(b if is_word(b) else 32 for b in low)


#: Words are runs of anything but white space.
BY_SPACE = separators(lambda b: b not in SPACE)
#: Words are runs of ASCII letters, ASCII digits and everything beyond ASCII.
BY_LETTERS = separators(lambda b: 97 <= b <= 122 or 48 <= b <= 57 or b >= 128)


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words(NamedTuple):
    text: bytes          #: all texts, translated, with spaces between them
    starts: np.ndarray   #: byte offset of each word in ``text``
    ends: np.ndarray
    hashes: np.ndarray   #: 64-bit hash of each word
    first: np.ndarray    #: first word of each text, and the number of words at the end
    sums: np.ndarray     #: running hash of ``text``, from which any span's hash follows

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to its end; equal bytes have equal hashes."""
        return mixed((self.sums[ends - 1] - self.sums[starts - 1]) * _power(len(self.text))[1][starts])

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: list[bytes | None], table: bytes) -> Words:
    joined = b" " + b"".join(part for x in texts for part in (x or b"", b" ")) + b" "
    text = joined.translate(table)
    data = np.frombuffer(text, np.uint8)
    edge = np.diff((data == 32).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1) + 1, np.flatnonzero(edge == 1) + 1
    power, _ = _power(len(data))
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power, dtype=np.uint64)
    offsets = np.cumsum([1, *(len(x or b"") + 1 for x in texts)])
    first = np.searchsorted(starts, offsets)
    words = Words(text, starts, ends, np.empty(0, np.uint64), first, sums)
    return words._replace(hashes=words.span_hash(starts, ends))


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` consecutive words; the last ``k - 1`` words start none."""
    n = max(0, len(hashes) - k + 1)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out = out * np.uint64(_BASE) + hashes[j:j + n]
    return mixed(out)
