"""Pack tokenised documents into sequences of a fixed length, leaving as little room as possible.

A document longer than a sequence gives full pieces, which need no packing, and one
shorter rest. Rests and short documents are dealt by hash into groups of bounded
size. Each group is packed best-fit and then improved by local search: pieces are
moved and exchanged between sequences with room left, always increasing the sum of
squared fills, until whole sequences run empty. The emptiest sequences of all groups, with at most
an eighth of the pieces, then meet in another pass, so that no group is left with a
half-empty sequence of its own.
"""

from __future__ import annotations

import base64
import math
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.sources.store import materialize

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, split: str = SPLIT) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


#: Long runs of what the splitter takes as white space.
LONG_WHITE = re.compile(r"[^\S\x1c-\x1f]{1000,}")


def encode(ranks: bytes, text: str) -> list[int]:
    """The ids of a text of any kind.

    The splitter gives up on hundreds of thousands of white characters in a row. Such a run is then taken out as the one
    piece that it is, but for its last character, which may belong to the word after it.
    """
    split = lambda part: _encoding(ranks).encode(part, allowed_special="all")
    try:
        return split(text)
    except ValueError:
        ids, done = [], 0
        for run in LONG_WHITE.finditer(text):
            at_end = run.end() == len(text) or text.startswith(END_OF_TEXT, run.end())
            end = run.end() - (not at_end)
            ids += split(text[done: run.start()]) + _encoding(ranks, r"(?s:.+)").encode(text[run.start(): end])
            done = end
        return ids + split(text[done:])


def _cut(ids: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Start and length of each piece: only the first may be shorter than ``size`` when there are several."""
    first = len(ids) % size or min(size, len(ids))
    return [(0, first), *((s, size) for s in range(first, len(ids), size))]


def token_pieces(docs: DataFrame, ranks: bytes, end_id: int, size: int, id_col: str, text_col: str) -> DataFrame:
    """Token pieces of every document with a checksum of their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows: list[tuple] = []
                part = batch.slice(at, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.array([*encode(ranks, text or ""), end_id], "<u4")
                    rows += [(doc_id, i, s, n, zlib.crc32(ids[s: s + n])) for i, (s, n) in enumerate(_cut(ids, size))]
                columns = zip(*rows)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _PIECES_NAMES)

    slim = docs.select(F.col(f"`{id_col}`").cast("long"), F.col(f"`{text_col}`").cast("string"))
    return slim.mapInArrow(cut, _PIECES)


_PIECES_NAMES = [c.split()[0] for c in _PIECES.split(", ")]


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Pack items, longest first, each into the fullest bin that can take it; bins hold item numbers."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (lengths[item], -1))
        if at < len(room):
            left, b = room.pop(at)
            bins[b].append(item)
        else:
            left, b = size, len(bins)
            bins.append([item])
        if left > lengths[item]:
            insort(room, (left - lengths[item], b))
    return bins


def _better(a: list[int], b: list[int], lengths: list[int], size: int) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    """The exchange that fills ``a``, the fuller bin, most from ``b``: items to give and to take, or None.

    Tries to move one item, to exchange one for one, and two for one. Growing the fuller bin grows the sum of squares.
    """
    room = size - sum(lengths[i] for i in a)
    taken = sorted((lengths[j], j) for j in b)
    best, choice = 0, None
    gives = [(), *((i,) for i in a), *((a[x], a[y]) for x in range(len(a)) for y in range(x))]
    for give in gives:
        out = sum(lengths[i] for i in give)
        at = bisect_left(taken, (room + out + 1, -1)) - 1
        if at >= 0 and taken[at][0] - out > best:
            best, choice = taken[at][0] - out, (give, (taken[at][1],))
    for give in gives[: len(a) + 1]:
        out = sum(lengths[i] for i in give)
        for x, (n, j) in enumerate(taken):
            at = bisect_left(taken, (room + out - n + 1, -1), 0, x) - 1
            if at >= 0 and n + taken[at][0] - out > best:
                best, choice = n + taken[at][0] - out, (give, (j, taken[at][1]))
    return choice


def local_search(bins: list[list[int]], lengths: list[int], size: int, donors: int = 8) -> list[list[int]]:
    """Exchange items between bins with room left until no exchange fills a fuller bin further.

    Every bin draws from the ``donors`` emptiest ones, which are the first to run empty. The search also ends when no
    packing could need fewer bins.
    """
    fewest = -(-sum(lengths) // size)
    fill = lambda b: sum(lengths[i] for i in b)
    full, loose = [b for b in bins if fill(b) == size], [b for b in bins if fill(b) < size]
    improved = True
    while improved and len(full) + len(loose) > fewest:
        improved = False
        loose.sort(key=fill, reverse=True)
        for at, a in enumerate(loose):
            for b in reversed(loose[max(at + 1, len(loose) - donors):]):
                if b and fill(a) >= fill(b) and fill(a) < size and (found := _better(a, b, lengths, size)):
                    give, take = found
                    a[:] = [i for i in a if i not in give] + list(take)
                    b[:] = [i for i in b if i not in take] + list(give)
                    improved = True
        full += [b for b in loose if b and fill(b) == size]
        loose = [b for b in loose if b and fill(b) < size]
    return full + loose


def _group_packer(size: int, level: int, last: bool):
    """Packs one group; all sequences but the emptiest are ``settled``, and in the ``last`` pass all of them."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        lengths = rows["length"].tolist()
        bins = local_search(best_fit(lengths, size), lengths, size)
        bins.sort(key=lambda b: sum(lengths[i] for i in b), reverse=True)
        out = rows.iloc[[i for b in bins for i in b]].drop(columns="part")
        number = np.repeat(np.arange(1, len(bins) + 1), [len(b) for b in bins])
        out["sequence_id"] = -((level << 56) + (int(key[0]) << 24) + number)
        fills = out.groupby("sequence_id", sort=False)["length"]
        out["offset"] = fills.cumsum() - out["length"]
        from_the_end = len(out) - np.cumsum([0] + [len(b) for b in bins[:-1]])
        settled = np.array([last or sum(lengths[i] for i in b) == size for b in bins]) | (from_the_end > len(out) // 8)
        out["settled"] = np.repeat(settled, [len(b) for b in bins])
        return out

    return pack


def pack_documents(
    docs: DataFrame,
    ranks_file: bytes,
    size: int = 1024,
    end_id: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_pieces: int = 8192,
) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    ``ranks_file`` is the content of a .tiktoken vocabulary. A null or empty text is the end token alone. Repeated
    rows are packed as rows of their own, a null id stays null, and other columns are not read. Sequences are filled
    without gaps from offset 0; their ids are unique but have no order.
    """
    pieces = materialize(token_pieces(docs, ranks_file, end_id, size, id_col, text_col), "pieces")
    full = pieces.where(F.col("length") == size).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    done, open_pieces, level = [full], pieces.where(F.col("length") < size), 0
    n_open = open_pieces.count()
    while n_open:
        level += 1
        groups = math.ceil(n_open / group_pieces)
        parted = open_pieces.withColumn("part", F.pmod(F.xxhash64(F.lit(level), "doc_id", "piece", "ids_crc32"), F.lit(groups)))
        packed = materialize(
            parted.groupBy("part").applyInPandas(
                _group_packer(size, level, groups == 1), f"{_PIECES}, sequence_id long, offset long, settled boolean"
            ),
            "packed",
        )
        done.append(packed.where("settled").drop("settled"))
        open_pieces = packed.where("not settled").drop("settled", "sequence_id", "offset")
        n_open = open_pieces.count()
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
