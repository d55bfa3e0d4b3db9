"""Packed ids against the vocabulary's own tokenizer, gapless sequences, and the local search on awkward lengths."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tablequality.llm.jobs import read_ranks
from tablequality.llm.packing import best_fit, encode, local_search, pack_documents
from tests.llm.odd_texts import ODD_TEXTS

TEXTS = ODD_TEXTS[:21] + ["a  b   c\n \n d \t e ", "it's we'll <|endoftext|> x", "x\x1c \x85 y", "１２ ½ 3,5", "tail  "]


def check(rows, docs, size):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in docs}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        own = np.array(ids[r["doc_id"]][r["start"]: r["start"] + r["length"]], "<u4")
        assert len(own) == r["length"] and zlib.crc32(own) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(ids)
    for i, found in pieces.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(len(found)))
        assert [s for _, s, _ in found] == [sum(n for _, _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, _, n in found) == len(ids[i]) and all(n == size for _, _, n in found[1:])
    for found in places.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, n in found) <= size
    return len(places), sum(map(len, ids.values()))


def test_pieces_are_the_tokenizers_ids_without_gaps(spark):
    docs = list(enumerate(TEXTS))
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as length", "2 as sequence_id")
    check(pack_documents(frame, read_ranks(), 64).collect(), docs, 64)


def test_nearly_no_room_is_left_over_many_groups(spark, sf001):
    frame = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = [(r["doc_id"], r["text"]) for r in frame.select("doc_id", "text").collect()]
    sequences, tokens = check(pack_documents(frame, read_ranks()).collect(), docs, 1024)
    assert sequences <= 1.005 * tokens / 1024
    sequences, _ = check(pack_documents(frame, read_ranks(), group_pieces=100).collect(), docs, 1024)
    assert sequences <= 1.01 * tokens / 1024 + 1


def test_empty_table_and_null_ids(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), read_ranks()).count() == 0
    twins = spark.createDataFrame([(None, None), (None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    rows = pack_documents(twins, read_ranks()).collect()
    assert sorted(r["offset"] for r in rows)[0] == 0 and len(rows) == 4 and len({r["sequence_id"] for r in rows}) == 1


def test_local_search_empties_bins_that_best_fit_leaves():
    random.seed(5)
    saved = 0
    for _ in range(60):
        lengths = [random.randint(20, 60) for _ in range(40)]
        first = best_fit(lengths, 100)
        after = local_search([list(b) for b in first], lengths, 100)
        assert sorted(i for b in after for i in b) == list(range(40))
        assert max(sum(lengths[i] for i in b) for b in after) <= 100
        assert len(after) <= len(first)
        saved += len(first) - len(after)
    assert saved > 0


def test_very_long_white_space():
    ranks = read_ranks()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for n in (1000, 1_000_000):
        for text in (f"a{' ' * n}b", " " * n, f"x\n{' ' * n}\n y{chr(0xA0) * n}", f"{' ' * n}<|endoftext|>{chr(9) * n}z"):
            assert encode(ranks, text) == tokenizer.encode(text, add_special_tokens=False).ids
