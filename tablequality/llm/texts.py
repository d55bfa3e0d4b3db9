"""Words, lines and their 64-bit hashes, read straight from Arrow string buffers.

Python string objects cost far more than the work done on them here, so a batch
of texts stays one byte buffer and numpy finds all word boundaries at once. Two
pieces are taken as equal when their 64-bit hashes are; for a text of a million
pieces the chance of one false match is about 3 in 100 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
_WORD = np.ones(256, bool)
_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LETTER = np.zeros(256, bool)
_LETTER[ord("a"): ord("z") + 1] = _LETTER[ord("A"): ord("Z") + 1] = _LETTER[128:] = True
_LETTER_OR_DIGIT = _LETTER.copy()
_LETTER_OR_DIGIT[ord("0"): ord("9") + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C13
_WINDOW = [np.uint64(x) for x in (0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        take = min(done, n - done)
        out[done: done + take] = out[:take] * np.uint64(pow(base, done, 2**64))
        done += take
    return out


_tables = {"up": _powers(_BASE, 1), "down": _powers(_BASE, 1)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _tables.update(up=_powers(_BASE, size), down=_powers(pow(_BASE, -1, 2**64), size))
    return _tables["up"], _tables["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; of the whole sequence when it is shorter; nothing for no words."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total += _WINDOW[i % 4] ** np.uint64(1 + i // 4) * words[i: len(words) - width + 1 + i] + np.uint64(i)
    return mix(total + np.uint64(width))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of exactly ``width`` words, at the same cost for any width."""
    if len(words) < width:
        return words[:0]
    up, down = _power_tables(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])])
    return mix((sums[width:] - sums[:-width]) * down[: len(words) - width + 1])


def sequence_hashes(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Hash of each run of words, in order; a run reaches from its begin to the next one."""
    if len(begins) == 0:
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(words) + 1)
    return mix(np.add.reduceat(words * up[: len(words)], begins) * down[begins])


class Texts:
    """Some consecutive texts of a batch: ``data`` holds their bytes, text ``i`` is ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, rows: np.ndarray) -> Texts:
        """The texts at ``rows`` only."""
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        index = np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return Texts(self.data[index], bounds)

    def count(self, byte_class: np.ndarray) -> np.ndarray:
        """Per text, how many bytes are in a class given as 256 flags."""
        seen = np.concatenate([[0], np.cumsum(byte_class[self.data])])
        return seen[self.bounds[1:]] - seen[self.bounds[:-1]]

    def spans(self, byte_class: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of a byte class, never crossing texts, and each text's first run."""
        inside = byte_class[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate([[False], inside])
        starts = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
        after = np.concatenate([inside[1:], [False]]) if len(inside) else inside
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """Hash of each byte span; with ``lower``, A-Z count as a-z."""
        sums = self._lower_sums if lower else self._sums
        return mix((sums[ends] - sums[starts]) * _power_tables(len(self.data) + 1)[1][starts] + np.uint64(1))

    def _running(self, data: np.ndarray) -> np.ndarray:
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _power_tables(len(data) + 1)[0][: len(data)], out=out[1:])
        return out

    @cached_property
    def _sums(self) -> np.ndarray:
        return self._running(self.data)

    @cached_property
    def _lower_sums(self) -> np.ndarray:
        return self._running(_LOWER[self.data])

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of the words: what stands between spaces and the control characters tab to carriage return."""
        return self.spans(_WORD)

    @cached_property
    def letters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Spans of letters, where every character beyond ASCII counts as one."""
        return self.spans(_LETTER)

    def plain_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of letters and digits.

        Characters from U+0800 on count as a word each, since most scripts there write no spaces. General punctuation and
        the signs of U+2000 to U+303F are none.
        """
        lead = np.flatnonzero(self.data >= 0xE0)
        if len(lead) == 0:
            return self.spans(_LETTER_OR_DIGIT)[:2]
        follows = np.append(self.data, np.uint8(0))[lead + 1]
        sign = (self.data[lead] == 0xE2) | (self.data[lead] == 0xE3) & (follows == 0x80)
        size = np.where(self.data[lead] >= 0xF0, 4, 3)
        # Take these characters out of the runs, then add them one by one.
        plain = self.data.copy()
        for i in range(4):
            plain[(lead + i)[i < size]] = ord(" ")
        starts, ends, _ = Texts(plain, self.bounds).spans(_LETTER_OR_DIGIT)
        starts, ends = np.append(starts, lead[~sign]), np.append(ends, (lead + size)[~sign])
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order]

    def plain_words_by_line(self) -> tuple[np.ndarray, ...]:
        """Hashes of the plain words, A-Z as a-z, and for each line that has any:

        its first such word, its text and its number in the text.
        """
        starts, ends = self.plain_words()
        breaks = np.flatnonzero(self.data == ord("\n"))
        text = np.searchsorted(self.bounds, starts, "right") - 1
        number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, self.bounds[:-1])[text]
        new = np.ones(len(starts), bool)
        new[1:] = (text[1:] != text[:-1]) | (number[1:] != number[:-1])
        begins = np.flatnonzero(new)
        return self.hashes(starts, ends, lower=True), begins, text[begins], number[begins]

    def symbol_lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A hash, the text and the number in it of each line that has signs but no letter or digit."""
        breaks = np.flatnonzero(self.data == ord("\n"))
        begins = np.union1d(self.bounds[:-1], breaks + 1)
        begins = begins[begins < len(self.data)]
        seen = lambda flags: np.add.reduceat(flags[self.data].astype(np.int64), begins) if len(begins) else begins
        begins = begins[(seen(_WORD) > 0) & (seen(_LETTER_OR_DIGIT) == 0)]
        if len(begins) == 0:
            return np.zeros(0, np.uint64), begins, begins
        text = np.searchsorted(self.bounds, begins, "right") - 1
        number = np.searchsorted(breaks, begins) - np.searchsorted(breaks, self.bounds[:-1])[text]
        starts, ends, _ = self.spans(_WORD)
        line = np.searchsorted(begins, starts, "right") - 1
        stop = np.minimum(np.append(breaks, len(self.data))[np.searchsorted(breaks, begins)], self.bounds[text + 1])
        inside = (line >= 0) & (starts < stop[line]) if len(begins) else np.zeros(len(starts), bool)
        firsts = np.flatnonzero(np.diff(line[inside], prepend=-1))
        return sequence_hashes(self.hashes(starts[inside], ends[inside]), firsts), text, number

    @property
    def word_counts(self) -> np.ndarray:
        return np.diff(self.words[2])


def byte_class(characters: str) -> np.ndarray:
    """Flags of the given ASCII characters, for :meth:`Texts.count`."""
    flags = np.zeros(256, bool)
    flags[list(characters.encode("ascii"))] = True
    return flags


#: Bytes that begin a character, so counting them counts code points.
FIRST_BYTES = ~_CONTINUATION
WORD_FIRST_BYTES = FIRST_BYTES & _WORD


def read_texts(column: pa.Array) -> Iterator[tuple[int, Texts]]:
    """Row number and texts of successive parts of about 256 KB; a longer text forms a part of its own.

    A null counts as an empty text. Memory is about 60 bytes for each byte of a part.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, Texts(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last
