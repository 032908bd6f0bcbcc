"""Token ids of many texts, encoding each distinct piece once per task.

Both kinds of vocabulary used here split a text into words and marks before
anything else.  So a text's ids are the ids of its pieces in a row, if it is only
cut where the vocabularies also cut, and a task remembers the pieces it has met.
"""

from __future__ import annotations

import functools
import itertools
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from amity.llm.tables import ranges

#: Pieces that a task remembers before it starts afresh, to bound its memory.
MEMORY = 1_000_000
#: Bytes of text to encode at once: the more, the fewer pieces to look up for each.
AT_ONCE = 4_000_000
#: White space of any script, as vocabularies see it; the pattern syntax used here has only ASCII in ``\s``.
_SPACE = r"[\s\x0b\x{85}\pZ]"
#: Where a full stop or comma may not stand by itself, or white space belongs together.
_JOINED = rf"{_SPACE}{_SPACE}|[^\pL\pN][.,]|[.,][^\pL\pN\s]"
#: A space that belongs to the white space before it, not to a word after it.
_INNER_SPACE = rf"{_SPACE} (?:{_SPACE}|\z)"
_CUT = "\x1f"
#: One word, as far as it is sure that a vocabulary leaves it whole; the second kind lower-cases.
_WORD, _LOWER_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$", "^ ?[a-zß-öø-ÿ]+$"


def _spelling() -> np.ndarray:
    """The character by which byte-level vocabularies write each byte: itself if it is visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    out = np.full(256, -1)
    out[visible] = visible
    out[out < 0] = 0x100 + np.arange(256 - len(visible))
    return out.astype("<u4")


_SPELLING = _spelling()


def _spell(words: list[str]) -> list[str]:
    """``words`` as byte-level vocabularies write them."""
    text = np.frombuffer(_CUT.join(words).encode(), np.uint8)
    return _SPELLING[text].tobytes().decode("utf-32-le").split(chr(_SPELLING[ord(_CUT)]))


@functools.cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class Encoder:
    """Encodes the texts of one task by the vocabulary file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = _tokenizer(path)
        normalizer = self.tokenizer.normalizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = [x.lower() if self.lower else x for x in names]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}  # the number of each piece
        self.ids, self.starts, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _remember(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(found), np.uint32), np.array([len(x) for x in found], np.int64)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encode``, for single words: they go straight to the vocabulary's merges, which is much faster."""
        if self.lower:  # such vocabularies drop white space
            words = [w.lstrip(" ") for w in words]
        merge, ids, sizes = self.tokenizer.model.tokenize, array("I"), array("q")
        for word in _spell(words) if words else []:
            tokens = merge(word)
            sizes.append(len(tokens))
            ids.extend([t.id for t in tokens])
        return np.array(ids, np.uint32), np.array(sizes, np.int64)

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """The number of each of the distinct ``pieces``; new ones are encoded."""
        if len(self.known) > MEMORY:
            self._forget()
        known = self.known.get
        numbers = np.array([known(p, -1) for p in pieces.to_numpy(zero_copy_only=False)], np.int64)
        new = np.flatnonzero(numbers < 0)
        texts = pieces.take(pa.array(new))
        single = pc.match_substring_regex(texts, _LOWER_WORD if self.lower else _WORD).to_numpy(zero_copy_only=False)
        for which, encode in ((single, self._encode_words), (~single, self._encode)):
            some = texts.filter(pa.array(which)).to_pylist()
            numbers[new[which]] = len(self.known) + np.arange(len(some))
            self._remember(some, *encode(some))
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text; null is empty."""
        texts = original = pc.fill_null(texts, "")
        if self.lower:  # fewer pieces to remember
            texts = pc.ascii_lower(texts)
        cut = pc.replace_substring(texts, " ", _CUT + " ")
        marks = pc.replace_substring(pc.replace_substring(cut, ",", _CUT + ","), ".", _CUT + ".")
        marks = pc.replace_substring(marks, "\n", _CUT + "\n" + _CUT)
        cut = pc.if_else(pc.match_substring_regex(texts, _JOINED), cut, marks)
        # A run of spaces belongs together, and special tokens are found before anything else, so such texts are encoded whole.
        uncut = pc.or_(pc.match_substring_regex(texts, _INNER_SPACE), pc.match_substring(texts, "  "))
        for part in (_CUT, *self.special):
            uncut = pc.or_(uncut, pc.match_substring(texts, part))
        whole = np.flatnonzero(uncut.to_numpy(zero_copy_only=False))
        lists = pc.split_pattern(pc.if_else(uncut, "", cut), _CUT)
        first = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        codes = self._numbers(words.dictionary)[words.indices.to_numpy()]
        ids, starts, sizes = self.ids, self.starts, self.sizes
        if len(whole):
            more, counts = self._encode(original.take(pa.array(whole)).to_pylist())
            codes[first[whole]] = len(starts) + np.arange(len(whole))
            starts = np.concatenate([starts, len(ids) + np.cumsum(counts) - counts])
            ids, sizes = np.concatenate([ids, more]), np.concatenate([sizes, counts])
        lengths = sizes[codes]
        counts = np.add.reduceat(lengths, first) if len(first) else np.empty(0, np.int64)
        return ids[ranges(starts[codes], lengths)], counts


def with_end(ids: np.ndarray, counts: np.ndarray, end: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with the id ``end`` after each text."""
    return np.insert(ids, np.cumsum(counts), np.uint32(end)), counts + 1
