"""Token ids of whole Arrow text columns, each different word encoded once.

The tokenizers used here never merge across a single space or line break that stands
between two words: they split there first, or have no piece with one inside. So a text's ids are
those of its words, one after the other. Real texts repeat most words, which makes
this many times faster than encoding every text as a whole.

Some tokenizers also ignore case and split words into letters, digits and other characters.
Words can then be cut into these parts, of which there are far fewer different ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; a longer text is handled alone.
CHUNK_BYTES = 1 << 21

#: Different words whose ids are remembered between chunks.
KNOWN_WORDS = 500_000

#: Bytes of visible ASCII characters, and first bytes of two-byte characters, none of which is white space.
_VISIBLE = np.array([0x21 <= b <= 0x7E or 0xC3 <= b <= 0xDF for b in range(256)])
_LEAD = np.array([0xC3 <= b <= 0xDF for b in range(256)])

#: Kinds of visible ASCII characters; everything else has kind 0.
_LETTER, _DIGIT, _SIGN, _APOSTROPHE = 1, 2, 3, 4
_KIND = np.array([0 if not 0x21 <= b <= 0x7E else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit() else _APOSTROPHE if b == 39 else _SIGN for b in range(256)], np.uint8)

#: Whether a part ends between two kinds. What follows an apostrophe may belong to it ('s, 'll).
_ENDS = np.zeros((5, 5), bool)
_ENDS[1:, _DIGIT] = _ENDS[_DIGIT, 1:] = True
_ENDS[_LETTER, [_SIGN, _APOSTROPHE]] = _ENDS[_SIGN, _LETTER] = True

#: Bytes in lower case, with a space for a line break.
_PLAIN = np.array([32 if b == 10 else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _parts(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``data`` without upper-case ASCII letters, and where parts start inside the words at ``starts``.

    Words with ``<|`` may hold the string of a special token and stay as they are. So do
    letters before a character that may combine with them.
    """
    kind = _KIND[data]
    lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC9))
    # Letters of two bytes, but for the signs of multiplication and division; a dotted capital I ends with a mark once in lower case.
    first, second = data[lead], data[lead + 1]
    letter = (first != 0xC3) | ((second != 0x97) & (second != 0xB7))
    kind[lead] = np.where(letter, _LETTER, 0)
    kind[lead + 1] = np.where(letter & ((first != 0xC4) | (second != 0xB0)), _LETTER, 0)
    inner = np.zeros(len(data) + 1, bool)
    inner[1:-1] = _ENDS.ravel()[kind[:-1] * np.uint8(5) + kind[1:]]
    alone = np.ones(len(data), bool)
    alone[:-1] = (data[1:] < 0x80) | ((data[1:] >= 0xC3) & (data[1:] <= 0xC9))
    special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    if len(special):
        cuts = np.flatnonzero(starts)
        held = np.zeros(len(cuts) - 1, bool)
        held[np.searchsorted(cuts, special, "right") - 1] = True
        held = np.repeat(held, np.diff(cuts))
        inner[:-1] &= ~held
        alone &= ~held
    return np.where(alone, _PLAIN[data], data), inner


def _words(texts: pa.Array, parts: bool) -> tuple[pa.Array, np.ndarray]:
    """Words with the space or line break before them, and the number of the first word of each text and the end.

    ``texts`` start with a space. Other white space, and spaces next to it or to rare characters, stay inside a word.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    visible = _VISIBLE[data]
    visible[1:] |= _LEAD[data[:-1]]
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-2] = ((data[1:-1] == 32) | (data[1:-1] == 10)) & visible[:-2] & visible[2:]
    starts[offsets] = True
    if parts:
        data, inner = _parts(data, starts)
        starts |= inner
    cuts = np.flatnonzero(starts)
    words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
    return words, np.searchsorted(cuts, offsets)


class Vocabulary:
    """Ids of words under one tokenizer, remembered while they recur."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def ids_of(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words`` one after the other, and how many each word has."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        places = np.fromiter(map(self.known.get, different, repeat(-1)), np.int64, len(different))
        at_new = np.flatnonzero(places < 0)
        if len(at_new):
            new = [different[i] for i in at_new.tolist()]
            found = self.encode(new)
            places[at_new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])
        at = places[words.indices.to_numpy()]
        sizes = np.diff(self.ends)[at]
        first = np.cumsum(sizes) - sizes
        return self.ids[np.repeat(self.ends[at] - first, sizes) + np.arange(sizes.sum())], sizes


def encode(column: pa.Array, *vocabularies: Vocabulary, parts: bool = False) -> Iterator[tuple[int, pa.Array, list[tuple[np.ndarray, np.ndarray]]]]:
    """For consecutive rows: the first row, their texts with a space before each, and for each
    vocabulary their ids, one text after the other, with where each text's ids start and the end.

    Null counts as an empty text. ``parts`` says that all tokenizers ignore the case of letters, and
    split words where letters, single digits and other characters meet.
    """
    texts = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), pc.fill_null(column.cast(pa.large_string()), ""), pa.scalar(" ", pa.large_string()))
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + CHUNK_BYTES, "right")))
        own = texts.slice(first, last - first)
        words, rows = _words(own, parts)
        words = words.dictionary_encode()
        found = []
        for vocabulary in vocabularies:
            ids, sizes = vocabulary.ids_of(words)
            found.append((ids, np.concatenate([[0], np.cumsum(sizes)])[rows]))
        yield first, own, found
        first = last
