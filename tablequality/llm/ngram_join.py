"""Link documents whose sets of word n-grams are similar, by PartEnum signatures.

Two sets with a Jaccard similarity of at least ``s`` differ in at most
``k = (1 - s) / (1 + s)`` of their summed sizes. The n-gram domain is cut by hash
into more than ``k`` partitions, so similar sets agree on several partitions, and
the content of one partition (of two, for small sets) is a signature that they
share. Sizes fall into bands, each with its own number of partitions; a set near
the top of its band also signs for the next one. No similar pair is missed:

* A band has at least three partitions more than differences. An empty partition
  gives no signature of its own, unless a set has so many that it could agree with
  a similar one on empty partitions only. It then signs for three of them at a
  time, and in bands of many partitions for each. Those bands have partitions to
  spare, so that this hardly ever happens there.
* All pairs that share a signature are compared, except inside groups that are
  already known to be connected.

Very similar groups may hold a large part of all rows, so their pairs are never
listed. Large buckets are first dealt into blocks, at random for every signature, and
each block proposes only the fewest links that would join its sets. Then all pairs that
are still apart are compared: a set outside the largest component of its bucket meets the
others, and no set of that component meets another one. Parity sketches rule out nearly
all pairs before any n-grams are fetched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.llm.bit_filter import FILTER_BITS, bit_filter
from tablequality.llm.graph import connected_components
from tablequality.llm.texts import Texts, mix, read_texts, window_hashes
from tablequality.sources.store import materialize

_PART = np.uint64(0x9FB21C651E98DF25)
_SCHEME = 0xC2B2AE3D27D4EB4F
_SECOND = np.uint64(0x165667B19E3779F9)
SKETCH_WORDS = 64
SMALL_BUCKET = 32
#: The most partitions of a band whose empty ones are signed by threes, whose number grows with the cube.
THREES = 64
BLOCK = 1024


def gram_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    starts, ends, first = texts.words
    words = texts.hashes(starts, ends, lower=True)
    for begin, end in zip(first[:-1], first[1:]):
        yield np.unique(window_hashes(words[begin:end], width))


def set_key(grams: np.ndarray) -> np.int64:
    """A 64-bit name of a set; equal sets have equal names."""
    return mix(np.array([mix(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0]


class Bands:
    """Numbers of partitions for each size of set, for links at ``percent`` per cent similarity."""

    def __init__(self, percent: int):
        self.percent = percent
        # Three times the share of partitions that are empty in the smallest set that is similar to one with as many differences.
        self.spare = max(1 / 64, 3 * math.exp(-percent * (100 + percent) / (200 * max(100 - percent, 1))))
        self.parts = [4]
        while self.parts[-1] < 1 << 28:
            self.parts.append(int(self.parts[-1] * 1.4) + 1)

    def differences(self, size: int) -> int:
        """The most elements in which two similar sets differ, the larger having ``size``."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def of(self, size: int) -> int:
        """The band in which a set of ``size`` meets similar sets that are not larger."""
        k = self.differences(size)
        return int(np.searchsorted(self.parts, k + 3 + int(k * self.spare)))

    def signatures(self, grams: np.ndarray) -> np.ndarray:
        """All signatures of a set. A set too small to differ from a similar one has none: its key finds its equals."""
        out = []
        largest = len(grams) * 100 // self.percent
        if self.differences(largest) == 0:
            return np.zeros(0, np.uint64)
        for band in range(self.of(len(grams)), self.of(largest) + 1):
            n = self.parts[band]
            part = ((grams >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
            begins = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            filled = part[begins]
            scheme = np.uint64(band * _SCHEME % 2**64)
            content = np.add.reduceat(mix(grams), begins) + filled * _PART + scheme
            empty = np.setdiff1d(np.arange(n, dtype=np.uint64), filled)
            if n <= 9:
                sums = np.concatenate([content, empty * _PART + np.uint64(1)])
                sums = sums[np.argsort(np.concatenate([filled, empty]))]
                i, j = np.triu_indices(n, 1)
                some = np.isin(i, filled) | np.isin(j, filled)
                out.append(mix(mix(sums[i[some]]) * _SECOND + mix(sums[j[some]]) + np.uint64(band)))
            else:
                out.append(mix(content))
            # Similar sets that meet here agree on all other partitions.
            differences = min(self.differences(largest), int((n - 2) / (1 + self.spare)))
            if len(empty) < n - differences:
                continue
            if n <= THREES:
                triples = np.array(list(combinations(empty, 3)), np.uint64).reshape(-1, 3)
                out.append(mix(mix(mix(triples[:, 0] + scheme) + triples[:, 1]) + triples[:, 2]))
            else:
                out.append(mix(mix(empty + scheme)))
        return np.concatenate(out)


def sketch(grams: np.ndarray) -> np.ndarray:
    """Parities of the set's elements over 4096 cells; two sets differ at least in as many elements as cells."""
    cells = np.bincount((mix(grams) >> np.uint64(52)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(cells.astype(np.uint8)).view(np.int64)


def _text_of(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))


def _sets(texts: DataFrame, width: int) -> DataFrame:
    """``id, key, size`` of every document."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in read_texts(batch.column(1)):
                sets = [(set_key(g), len(g)) for g in gram_sets(part, width)]
                keys, sizes = zip(*sets)
                columns = [batch.column(0).slice(at, len(part)), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "key", "size"])

    return texts.mapInArrow(name, "id long, key long, size long")


def _buckets(texts: DataFrame, width: int, bands: Bands) -> DataFrame:
    """``signature, leader, key``: every set that shares a signature, with the first of its bucket.

    A task signs equal texts once. Members arrive in sorted order and pass in a stream, so a bucket of any size needs
    no memory. Within a bucket, keys are masked by the signature, which gives every bucket another leader.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for _, part in read_texts(batch.column(1)):
                signatures, masked = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
                for grams in gram_sets(part, width):
                    key = set_key(grams)
                    if len(grams) and key not in seen:
                        seen.add(key)
                        signatures.append(bands.signatures(grams))
                        masked.append(mix(signatures[-1]) ^ key.view(np.uint64))
                columns = [np.concatenate(c).view(np.int64) for c in (signatures, masked)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "masked"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = leader = (None, None)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            signature, masked = (c.to_numpy() for c in batch.columns)
            new = np.concatenate([[signature[0] != last[0]], signature[1:] != signature[:-1]])
            same = np.concatenate([[not new[0] and masked[0] == last[1]], ~new[1:] & (masked[1:] == masked[:-1])])
            begin = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first = np.where(begin < 0, np.int64(leader[1] or 0), masked[begin])
            last, leader = (signature[-1], masked[-1]), (signature[-1], first[-1])
            keep = ~new & ~same
            mask = mix(signature[keep].view(np.uint64)).view(np.int64)
            columns = [signature[keep], first[keep] ^ mask, masked[keep] ^ mask]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["signature", "leader", "key"])

    signed = texts.mapInArrow(sign, "signature long, masked long").repartition("signature")
    ordered = signed.sortWithinPartitions("signature", "masked")
    return ordered.mapInArrow(meet, "signature long, leader long, key long")


def _selected(texts: DataFrame, sets: DataFrame, keys: DataFrame, width: int, value) -> DataFrame:
    """``key, size, value`` for the sets named in ``keys``, from one document of each (more where ids repeat).

    ``value`` makes an array of longs of a set.

    The texts are read again, and a filter of fixed size (4 MB) drops nearly all others before any work or shuffle.
    """
    wanted = materialize(sets.join(keys.distinct(), "key").groupBy("key").agg(F.min("id").alias("id")), "wanted")
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = bit_filter(wanted.select(bit.alias("bit")))
    shared = texts.sparkSession.sparkContext.broadcast(bits)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            chosen = batch.filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool)))
            for _, part in read_texts(chosen.column(1)):
                found = list(gram_sets(part, width))
                lists = lambda arrays: pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays).view(np.int64)
                )
                names, sizes = pa.array([set_key(g) for g in found], pa.int64()), pa.array(map(len, found), pa.int64())
                yield pa.RecordBatch.from_arrays([names, sizes, lists([value(g) for g in found])], ["key", "size", "value"])

    rows = texts.withColumn("bit", bit).mapInArrow(read, "key long, size long, value array<long>")
    return rows.join(wanted, "key", "left_semi")


def _with_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """``pairs`` with ``x, size_x`` of ``a`` and ``y, size_y`` of ``b``."""
    return pairs.join(values.select("key", "value", "size").toDF("a", "x", "size_x"), "a").join(
        values.select("key", "value", "size").toDF("b", "y", "size_y"), "b"
    )


def _near(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches and sizes allow them to be similar."""
    apart = F.aggregate(F.zip_with("x", "y", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, n: s + n)
    allowed = F.lit(100 + percent) * apart <= F.lit(100 - percent) * (F.col("size_x") + F.col("size_y"))
    return _with_values(pairs, sketches).where(allowed).select("a", "b")


def _propose(members: DataFrame, percent: int, every: bool) -> DataFrame:
    """Pairs of large buckets that may be similar and are in different components.

    With ``every``, all such pairs are given. Else each bucket is cut into blocks, and each block gives as many as would
    join its components, the closest first.
    """
    size_of = lambda n: F.ceil(F.col(n) / BLOCK)
    if every:
        # Blocks of the sets outside the largest component come first; each meets all blocks, and those after them only these.
        outside, blocks = F.col("component") != F.col("largest"), F.col("outside_blocks") + F.col("inside_blocks")
        placed = members.withColumn("outside_blocks", size_of("outside")).withColumn("inside_blocks", size_of("inside"))
        part = lambda n: F.pmod(F.xxhash64("key"), F.greatest(n, F.lit(1)))
        placed = placed.withColumn("own", F.when(outside, part("outside_blocks")).otherwise(F.col("outside_blocks") + part("inside_blocks")))
        placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.when(outside, blocks).otherwise(F.col("outside_blocks")) - 1)))
    else:
        own = F.pmod(F.xxhash64("signature", "key"), size_of("n"))
        placed = members.withColumn("own", own).withColumn("other", F.col("own"))
    placed = placed.select("signature", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "key", "component", "size", "value")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.array(group["value"].tolist(), np.int64).view(np.uint64)
        keys, sizes = group["key"].to_numpy(), group["size"].to_numpy()
        label = np.unique(group["component"].to_numpy(), return_inverse=True)[1]
        apart = np.zeros((len(keys), len(keys)), np.int32)
        for word in bits.T:
            apart += np.bitwise_count(word[:, None] ^ word)
        never = np.iinfo(np.int32).max
        apart[(100 + percent) * apart > (100 - percent) * (sizes[:, None] + sizes)] = never
        apart[label[:, None] == label] = never
        if every:
            i, j = np.nonzero(np.triu(apart < never))
        else:
            i, j = _joining_pairs(apart, label, never)
        return pd.DataFrame({"a": np.minimum(keys[i], keys[j]), "b": np.maximum(keys[i], keys[j])})

    return placed.groupBy("signature", "p", "q").applyInPandas(compare, "a long, b long").distinct()


def _joining_pairs(apart: np.ndarray, label: np.ndarray, never: int) -> tuple[np.ndarray, np.ndarray]:
    """A pair for each merge of labels, each label taking its closest partner in every round."""
    found_i, found_j = [], []
    while True:
        partner = apart.argmin(1)
        distance = apart[np.arange(len(label)), partner]
        rows = np.flatnonzero(distance < never)
        if len(rows) == 0:
            return np.array(found_i, int), np.array(found_j, int)
        rows = rows[np.lexsort((distance[rows], label[rows]))]
        rows = rows[np.unique(label[rows], return_index=True)[1]]
        for i, j in zip(rows, partner[rows]):
            if label[i] != label[j]:
                found_i.append(i)
                found_j.append(j)
                label[label == label[i]] = label[j]
        apart[label[:, None] == label] = never


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough, by their n-grams."""
    pairs = materialize(pairs, "pairs")
    grams = materialize(_selected(texts, sets, pairs.select(F.explode(F.array("a", "b")).alias("key")), width, lambda g: g), "grams")
    shared = F.size(F.array_intersect("x", "y"))
    similar = F.lit(100 + percent) * shared >= F.lit(percent) * (F.col("size_x") + F.col("size_y"))
    return materialize(_with_values(pairs, grams).where(similar).select("a", "b"), "links")


def link_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, percent: int = 85
) -> DataFrame:
    """``id, n_shingles, component_id`` for every row of ``docs``.

    A text's set holds its distinct runs of ``width`` words, with A-Z as a-z, or all its words as one run when it has
    fewer. Texts whose sets have at least ``percent`` per cent of their union in common are linked, and a component is
    named by its smallest id. Null and empty texts have an empty set and are linked with nothing. Rows without an id
    count for no component; repeated rows each get a row. Other columns are not read.
    """
    texts, bands = _text_of(docs, id_col, text_col), Bands(percent)
    sets = materialize(_sets(texts, width), "sets")
    buckets = materialize(_buckets(texts, width, bands), "buckets")

    candidates = buckets.select("key").union(buckets.select("leader"))
    sketches = materialize(_selected(texts, sets, candidates, width, sketch), "sketches")

    members = buckets.select("signature", "key").union(buckets.select("signature", "leader").distinct())
    links = None
    for every in (False, True):
        known = members.withColumn("component", F.col("key"))
        if links is not None:
            components = connected_components(links).toDF("key", "component")
            known = members.join(components, "key", "left").withColumn("component", F.coalesce("component", "key"))
        apart = known.groupBy("signature").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        still = materialize(known.join(apart.where("low != high").select("signature", "n"), "signature"), "members")
        large = still.where(F.col("n") > SMALL_BUCKET)
        if every:
            parts = large.groupBy("signature", "n", "component").agg(F.count("*").alias("inside"))
            most = parts.groupBy("signature", "n").agg(F.max(F.struct("inside", "component")).alias("most"))
            large = large.join(most.select("signature", "most.inside", (F.col("n") - F.col("most.inside")).alias("outside"),
                                           F.col("most.component").alias("largest")), "signature")
        pairs = _propose(large.join(sketches, "key"), percent, every)
        if every:
            few = still.where(F.col("n") <= SMALL_BUCKET).select("signature", "key", "component")
            listed = few.toDF("signature", "a", "c").join(few.toDF("signature", "b", "d"), "signature").where("a < b and c != d")
            pairs = pairs.union(_near(listed.select("a", "b").distinct(), sketches, percent)).distinct()
        found = _verified(pairs, texts, sets, width, percent)
        links = found if links is None else links.union(found)

    smallest = sets.where("size > 0").groupBy("key").agg(F.min("id").alias("first"))
    groups = connected_components(links).withColumnRenamed("node", "key").join(smallest, "key")
    named = groups.join(groups.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("key", "component_id")
    classes = smallest.join(named, "key", "left").select("key", F.coalesce("component_id", "first").alias("component_id"))
    result = sets.join(classes, "key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )
    return result
