"""Remove passages that stand in earlier documents, at the level of runs of words.

A window is a run of words of one document. A window also found in a document with a
smaller id is a repeat, and every word that a repeat covers goes. Most windows stand
only once, so a count-min sketch rules them out before anything is shuffled:

* Every task counts in a sketch of its own, and the sketches are merged. A sketch can
  only count too much, so no repeated window is lost.
* Only windows counted twice or more are grouped exactly, by their hashes.

A window is counted by its anchor, the smallest hash among the shorter runs in it. Equal
windows have equal anchors, and neighbours mostly share one, which leaves a quarter of
the keys to count. The sketch has a fixed size. A corpus too large for it has more
windows to group, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.llm.texts import Texts, mix, read_texts, run_hashes

#: Cells of the sketch, half of them in each of two rows. A cell takes a bit of what is broadcast.
CELLS = 1 << 28
#: Cells merged as one table row.
BLOCK = 1 << 20
#: Words in the runs that anchors are chosen from.
ANCHOR = 7
_ROWS = np.array([0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93], np.uint64)


class Windows:
    """All windows of ``width`` words in some texts: their text, first word, hash and anchor."""

    def __init__(self, texts: Texts, width: int):
        starts, ends, first = texts.words
        words = texts.hashes(starts, ends)
        text_of = np.repeat(np.arange(len(texts)), np.diff(first))
        begin = np.arange(max(len(words) - width + 1, 0))
        begin = begin[begin + width <= first[text_of[begin] + 1]]
        self.text, self.begin = text_of[begin], begin
        self.hash = run_hashes(words, width)[begin]
        short = min(ANCHOR, width)
        self.anchor = _least_of(run_hashes(words, short), width - short + 1)[begin] if len(begin) else self.hash

    def distinct(self, values: np.ndarray, among: np.ndarray | None = None) -> np.ndarray:
        """Places of the first window of each text with each value, of all windows or those in ``among``."""
        places = np.arange(len(values)) if among is None else np.flatnonzero(among)
        places = places[np.lexsort((values[places], self.text[places]))]
        new = np.ones(len(places), bool)
        new[1:] = (values[places][1:] != values[places][:-1]) | (self.text[places][1:] != self.text[places][:-1])
        return places[new]


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def cells_of(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each anchor in either row of a sketch; the second row follows the first."""
    half = np.uint64(cells // 2)
    return [mix(anchors ^ seed) % half + half * np.uint64(row) for row, seed in enumerate(_ROWS)]


class Sketch:
    """Counts of anchors up to two, as two bits for each cell: counted, and counted again."""

    def __init__(self, cells: int):
        self.once, self.again = np.zeros(cells // 8, np.uint8), np.zeros(cells // 8, np.uint8)

    def add(self, anchors: np.ndarray) -> None:
        for cells in cells_of(anchors, 8 * len(self.once)):
            cells, count = np.unique(cells, return_counts=True)
            at, bit = (cells >> np.uint64(3)).astype(np.int64), np.uint8(1) << (cells & np.uint64(7)).astype(np.uint8)
            twice = (count > 1) | (self.once[at] & bit > 0)
            for bits, chosen in ((self.once, slice(None)), (self.again, twice)):
                if len(at[chosen]):
                    begins = np.flatnonzero(np.diff(at[chosen], prepend=-1))
                    bits[at[chosen][begins]] |= np.bitwise_or.reduceat(bit[chosen], begins)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """The parts with any count, compressed."""
        size = min(BLOCK // 8, len(self.once))
        for block in range(len(self.once) // size):
            part = slice(block * size, (block + 1) * size)
            if self.once[part].any():
                packed = pa.compress(np.concatenate([self.once[part], self.again[part]]).tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([packed], pa.binary())], ["block", "bits"])


def repeated_keys(texts: DataFrame, keys_of: Callable[[Texts], np.ndarray], cells: int) -> np.ndarray:
    """One bit for each cell of a sketch of all keys in ``id, text``: whether it was counted twice or more."""
    size = min(BLOCK // 8, cells // 8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, waiting, held = Sketch(cells), [], 0
        for batch in batches:
            for _, part in read_texts(batch.column(1)):
                waiting.append(keys_of(part))
                held += len(waiting[-1])
                if held > BLOCK:
                    sketch.add(np.concatenate(waiting))
                    waiting, held = [], 0
        if waiting:
            sketch.add(np.concatenate(waiting))
        yield from sketch.blocks()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, bits in zip(batch.column(0).to_pylist(), batch.column(1)):
                once, again = np.frombuffer(pa.decompress(bits.as_buffer(), 2 * size, "zstd"), np.uint8).reshape(2, size)
                sums = merged.setdefault(block, np.zeros((2, size), np.uint8))
                sums[1] |= again | sums[0] & once
                sums[0] |= once
        blocks = [block for block, sums in merged.items() if sums[1].any()]
        bits = pa.array([merged[block][1].tobytes() for block in blocks], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int64()), bits], ["block", "bits"])

    out = np.zeros(cells // 8, np.uint8)
    counted = texts.mapInArrow(count, "block long, bits binary").repartition("block")
    for block, bits in counted.mapInArrow(merge, "block long, bits binary").toLocalIterator():
        out[block * size: (block + 1) * size] = np.frombuffer(bits, np.uint8)
    return out


def maybe_repeated(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each key was counted twice or more in the sketch that ``bits`` come from; never false for one that was."""
    found = np.ones(len(keys), bool)
    for cell in cells_of(keys, 8 * len(bits)):
        found &= (bits[(cell >> np.uint64(3)).astype(np.int64)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def repeated_windows(texts: DataFrame, width: int, cells: int) -> DataFrame:
    """``id, windows``: for each document of ``id, text``, the hashes of its windows that stand under a smaller id."""

    def anchors(part: Texts) -> np.ndarray:
        windows = Windows(part, width)
        return windows.anchor[windows.distinct(windows.anchor)]

    shared = texts.sparkSession.sparkContext.broadcast(repeated_keys(texts, anchors, cells))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in read_texts(batch.column(1)):
                windows = Windows(part, width)
                chosen = windows.distinct(windows.hash, maybe_repeated(windows.anchor, shared.value))
                ids = batch.column(0).take(pa.array(at + windows.text[chosen]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(windows.hash[chosen].view(np.int64))], ["id", "hash"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(choose, f"id {kind}, hash long")
    first = found.groupBy("hash").agg(F.min("id").alias("first"))
    # A window that very many documents share meets one row here, so adaptive execution can split its rows.
    repeats = found.join(first, "hash").where("id > first")
    return repeats.groupBy("id").agg(F.collect_set("hash").alias("windows"))


def _without(width: int):
    """A function of a text and the hashes of its windows to cut: the words left, their number before and how many went."""

    @F.arrow_udf("struct<text: string, words: bigint, removed: bigint>")
    def cut(text: pa.Array, windows: pa.Array) -> pa.Array:
        texts, words, removed = [], [], []
        for at, part in read_texts(text):
            starts, ends, first = part.words
            found = Windows(part, width)
            change = np.zeros(len(starts) + 1, np.int64)
            lists = windows.slice(at, len(part))
            for i in np.flatnonzero(lists.is_valid()):
                here = slice(*np.searchsorted(found.text, [i, i + 1]))
                begins = found.begin[here][np.isin(found.hash[here].view(np.int64), lists[int(i)].values.to_numpy())]
                change[begins] += 1
                change[begins + width] -= 1
            keep = change.cumsum()[:-1] == 0
            text_of = np.repeat(np.arange(len(part)), np.diff(first))[keep]
            texts.append(join_words(part, starts[keep], ends[keep], text_of))
            words.append(np.diff(first))
            removed.append(np.diff(first) - np.bincount(text_of, minlength=len(part)))
        counts = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in (words, removed)]
        names = ["text", "words", "removed"]
        return pa.StructArray.from_arrays([pa.concat_arrays(texts) if texts else pa.array([], pa.string()), *counts], names)

    return cut


def join_words(texts: Texts, starts: np.ndarray, ends: np.ndarray, text_of: np.ndarray) -> pa.Array:
    """The given words of each text with one space between them."""
    sizes = ends - starts + 1
    stops = np.cumsum(sizes)
    index = np.repeat(starts - (stops - sizes), sizes) + np.arange(sizes.sum())
    data = np.append(texts.data, np.uint8(0))[index]
    data[stops - 1] = ord(" ")
    last = np.ones(len(stops), bool)
    last[:-1] = text_of[1:] != text_of[:-1]
    data = np.delete(data, stops[last] - 1)
    length = np.bincount(text_of, weights=sizes, minlength=len(texts)).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(length - 1, 0))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(data))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 13, cells: int = CELLS
) -> DataFrame:
    """``docs`` without the words that a window of ``width`` words standing under a smaller id covers.

    Words stand between white space and count as they are. What is left of a text is joined by single spaces. All
    windows are judged on the table as it is given, not on what is left. ``n_words`` counts the words of the text and
    ``n_removed`` those cut; columns of these names are replaced, and all others pass through.

    A null text has no words and becomes empty, as do blank texts. A text shorter than a window loses nothing. Documents
    with one id are not compared with each other. Those without an id lose nothing, and others lose nothing to them.

    ``cells`` is a power of two and sets the size of the sketch: 32 MB at the default. It suits some 3 GB of compressed
    text; above that, ever more windows that stand once are grouped as well.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    repeats = repeated_windows(texts.where("id is not null"), width, cells)
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").alias("id"))
    text = F.coalesce(F.col(f"row.`{text_col}`").cast("string"), F.lit(""))
    cut = rows.join(repeats, "id", "left").select("row", _without(width)(text, "windows").alias("cut"))
    new = {text_col: "text", "n_words": "words", "n_removed": "removed"}
    kept = [F.col(f"cut.{new[c]}" if c in new else f"row.`{c}`").alias(c) for c in docs.columns]
    return cut.select(*kept, *[F.col(f"cut.{new[c]}").alias(c) for c in ("n_words", "n_removed") if c not in docs.columns])
