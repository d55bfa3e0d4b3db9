"""Group spelling variants: words one letter apart, each pointing to a much more frequent form.

Only words that differ in one letter of an otherwise equal text can be variants. So a
word is cut into three parts, and two words meet where they agree in two of the parts.
Within such a group, a bit-sliced index holds one bit for each word and every pair of a
position and a letter. A query word is matched with all words of the index at once: one
bit set follows those that have agreed so far, and three more follow those with a letter
replaced, inserted or left out, by reading the index at the same position, the next one
or the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablequality.llm.texts import FIRST_BYTES, Texts, byte_class, read_texts
from tablequality.sources.store import materialize

_ASCII_LETTERS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
_CAPITALS = byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
#: The first byte of U+00C0 to U+00FF in UTF-8.
_LATIN = 0xC3
#: Words matched with each other at once.
BLOCK = 1024


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and each text's first one of the runs of A-Z, a-z and U+00C0 to U+00FF."""
    latin = texts.data == _LATIN
    inside = _ASCII_LETTERS[texts.data] | latin
    inside[1:] |= latin[:-1]
    flags = np.zeros(256, bool)
    flags[1] = True
    return Texts(inside.view(np.uint8), texts.bounds).spans(flags)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return data + (_CAPITALS[data] * np.uint8(32))


def count_words(docs: DataFrame, text_col: str = "text", min_chars: int = 6) -> DataFrame:
    """``word, n``: the runs of letters of at least ``min_chars`` characters, A-Z as a-z, and how often they occur.

    Letters are A-Z, a-z and U+00C0 to U+00FF. Null and empty texts have none.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in read_texts(batch.column(0)):
                starts, ends, _ = letter_runs(part)
                first_bytes = np.concatenate([[0], np.cumsum(FIRST_BYTES[part.data])])
                long = first_bytes[ends] - first_bytes[starts] >= min_chars
                starts, ends = starts[long], ends[long]
                _, first, counts = np.unique(part.hashes(starts, ends, lower=True), return_index=True, return_counts=True)
                sizes = (ends - starts)[first]
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                letters = part.data[np.repeat(starts[first] - bounds[:-1], sizes) + np.arange(bounds[-1])]
                buffers = pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(lower_ascii(letters))
                yield pa.RecordBatch.from_arrays([pa.StringArray.from_buffers(len(first), *buffers), pa.array(counts)], ["word", "n"])

    texts = docs.select(F.col(f"`{text_col}`").cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _meeting_places(word: Column, size: Column) -> Column:
    """Where a word meets those one letter away: ``least, place, left, right`` for each two of its three parts.

    ``least`` is the length of the shorter word of a pair. ``left`` and ``right`` name the first two and the last two
    parts, which tell whether a pair has met at an earlier place already.
    """
    places = []
    for longer in (0, 1):
        least = size - longer
        part = F.floor(least / 3).cast("int")
        begin, end = F.substring(word, F.lit(1), least - part), F.substring(word, size - (least - part) + 1, least - part)
        sides = F.concat(F.substring(word, F.lit(1), part), F.lit(" "), F.substring(word, size - part + 1, part))
        left, right = F.xxhash64(begin), F.xxhash64(end)
        for kind, key in enumerate((left, right, F.xxhash64(sides))):
            places.append(F.struct(least.alias("least"), F.xxhash64(F.lit(kind), least, key).alias("place"),
                                   F.lit(kind).alias("kind"), left.alias("left"), right.alias("right")))
    return F.array(*places)


def one_letter_apart(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a row of ``queries`` and a row of ``words`` that differ by one letter inserted, left out or replaced.

    A row holds a word's code points, followed by at least one 0.
    """
    size, lengths = (queries > 0).sum(1), (words > 0).sum(1)
    bits = lambda flags: np.packbits(np.pad(flags, [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]), axis=-1).view(np.uint64)
    of_length = lambda n: bits(lengths == np.reshape(n, (-1, 1)))
    letters = np.unique(np.concatenate([queries, words], axis=None))
    queries = np.searchsorted(letters, queries)

    def index(position: int) -> np.ndarray:
        """For each letter, the words that have it there."""
        if not 0 <= position < words.shape[1]:
            return bits(np.zeros((len(letters), len(words)), bool))
        return bits(words[:, position] == letters[:, None])

    equal = np.broadcast_to(bits(np.ones(len(words), bool)), (len(queries), -(-len(words) // 64))).copy()
    replaced, inserted, left_out = (np.zeros_like(equal) for _ in range(3))
    near = np.zeros_like(equal)
    before, here, after = index(-1), index(0), index(1)
    for position in range(size.max(initial=0)):
        letter = queries[:, position]
        same = here[letter]
        replaced = replaced & same | equal & ~same
        inserted = (inserted | equal) & after[letter]
        left_out = left_out & before[letter] | equal
        equal &= same
        ends = np.flatnonzero(size == position + 1)
        if len(ends):
            n = position + 1
            near[ends] = (replaced[ends] & of_length(n)) | ((inserted[ends] | equal[ends]) & of_length(n + 1)) | (left_out[ends] & of_length(n - 1))
        before, here, after = here, after, index(position + 2)
    return np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=len(words)))


def _code_points(words: pa.Array) -> np.ndarray:
    texts = words.to_pylist()
    out = np.zeros((len(texts), max(map(len, texts), default=0) + 1), np.uint32)
    for row, text in zip(out, texts):
        row[: len(text)] = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return out


def _blocks(place: np.ndarray, least: np.ndarray) -> list[np.ndarray]:
    """Rows to match at once: whole places of words of like length, or parts of a place with more than a block."""
    cuts, at = [0], 0
    for end in np.append(np.flatnonzero(np.diff(place)) + 1, len(place)):
        if least[at] != least[cuts[-1]]:
            cuts.append(at)
        while end - cuts[-1] > BLOCK:
            cuts.append(at if at > cuts[-1] else cuts[-1] + BLOCK)
        at = end
    return [np.arange(a, b) for a, b in zip(cuts, [*cuts[1:], len(place)])]


def _pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """``word, near, n`` for the pairs within each place; ``rows`` holds whole places, in order."""
    least, size, place, kind, left, right = (rows.column(c).to_numpy() for c in ("least", "size", "place", "kind", "left", "right"))
    words, n = (rows.column(c).combine_chunks() for c in ("word", "n"))
    blocks = _blocks(place, least)
    for i, block in enumerate(blocks):
        queries = _code_points(words.take(pa.array(block)))
        for other in blocks[i:]:
            if other is not block and place[other[0]] != place[block[-1]]:
                break
            a, b = one_letter_apart(queries, _code_points(words.take(pa.array(other))))
            a, b = block[a], other[b]
            new = (place[a] == place[b]) & (np.minimum(size[a], size[b]) == least[a])
            new &= ((kind[a] < 1) | (left[a] != left[b])) & ((kind[a] < 2) | (right[a] != right[b]))
            a, b = pa.array(a[new]), pa.array(b[new])
            yield pa.RecordBatch.from_arrays([words.take(a), words.take(b), n.take(b)], ["word", "near", "n"])
            if other is not block:
                yield pa.RecordBatch.from_arrays([words.take(b), words.take(a), n.take(a)], ["word", "near", "n"])


def near_words(counted: DataFrame) -> DataFrame:
    """``word, near, n``: every ordered pair of words in ``word, n`` that are one letter apart, with the count of ``near``.

    Words need at least three letters.
    """
    sized = counted.select("word", "n", F.length("word").alias("size"))
    rows = sized.withColumn("at", F.explode(_meeting_places(F.col("word"), F.col("size")))).select("word", "n", "size", "at.*")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            place = batch.column("place").to_numpy()
            last = int(np.flatnonzero(np.diff(place, prepend=~place[0]))[-1])
            if last or waiting and waiting[0].column("place")[0] != batch.column("place")[0]:
                yield from _pairs(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from _pairs(pa.Table.from_batches(waiting))

    return rows.repartition("place").sortWithinPartitions("least", "place").mapInArrow(match, "word string, near string, n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from each ``word`` ends. Chains must not run in circles.

    Every round doubles the steps taken.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        if moved.where("next is not null").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def group_spellings(
    docs: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of a corpus.

    Words are those of :func:`count_words` with at least ``min_count`` occurrences ``n``. Two words are near if they
    differ by one letter inserted, left out or replaced, and ``n_near`` counts a word's near words. Its ``form`` is the
    most frequent of them (ties: the first by code point) if that one occurs at least ``times`` as often, else null;
    ``form_n`` is the form's count. ``root`` is the word reached by following forms, or the word itself. Only the text
    column is read. Null texts have no words, and an empty table gives no rows. ``min_chars`` is 3 or more and ``times``
    2 or more.
    """
    counted = materialize(count_words(docs, text_col, min_chars).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("n")).alias("less"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.when(-F.col("best.less") >= F.lit(times) * F.col("n"), F.col("best.near"))
    found = counted.join(near, "word", "left").select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                      F.when(form.isNotNull(), -F.col("best.less")).alias("form_n"))
    found = materialize(found, "spellings")
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
