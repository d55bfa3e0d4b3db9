"""Find secrets in text: known credential formats, and novel strings in a sensitive context.

Formats are regular expressions. Beyond them, a long string that stands after a
word such as "password" or "auth" is a candidate. Its novelty is the number of
bytes that it adds when zstandard compresses it after a dictionary made of common
identifiers and the text around it. A variable name or a path costs little; a
random key costs nearly as much as any random string of its length and alphabet
and is reported, also where it stands several times.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Credential formats in the order in which spans at one place are listed, with the group and length that count.
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words after which a long string may be a credential, and what such a string looks like.
SENSITIVE = re.compile(r"(?:auth|bearer|credential|key|passphrase|passwd|password|private|pwd|secret|signature|token)", re.I | re.A)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: What keys are written in, smallest first.
ALPHABETS = (
    string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_uppercase + "234567", string.ascii_lowercase + "234567",
    string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase, string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/", string.digits + string.ascii_letters + "-_",
    string.digits + string.ascii_letters + "+/-_=",
)
#: Characters on each side of a candidate that count as the text around it.
AROUND = 2000

#: Identifiers and idioms that code and configuration share; they prime the compressor.
IDENTIFIERS = """
access_token refresh_token client_id client_secret username password passphrase secret_key private_key public_key
authorization bearer basic credentials session_id request response connection database hostname localhost
configuration environment application service endpoint example placeholder changeme your_api_key_here undefined
https://www.example.com/api/v1/users/ /usr/local/share/ /home/user/.config/ aws_access_key_id aws_secret_access_key
getElementById addEventListener setAttribute toString valueOf hasOwnProperty NullPointerException IllegalArgumentException
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 01234567890123456789 0000000000000000 xxxxxxxxxxxxxxxx
import export function return const static public private protected string integer boolean double object array value
""".encode()


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the known formats, leftmost first and non-overlapping within a kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def marginal_bytes(candidate: str, around: str) -> int:
    """Bytes that ``candidate`` adds to a compressed text primed with identifiers and the text around it."""
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=primer, write_content_size=False, write_checksum=False)
    return len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))


@lru_cache(maxsize=4096)
def _random_bytes(length: int, alphabet: str) -> int:
    return marginal_bytes("".join(random.Random(length).choices(alphabet, k=length)), "")


def full_bytes(candidate: str) -> float:
    """Bytes that a random string of the candidate's length and alphabet adds; at most its length.

    The compressor packs long strings by alphabet, so upper-case hex costs little more than half its length.
    """
    used = set(candidate.rstrip("="))
    alphabet = next(a for a in ALPHABETS if used <= set(a))
    length = min(len(candidate), 4096)
    return min(_random_bytes(length, alphabet) / length, 1) * len(candidate)


def text_around(text: str, start: int, end: int) -> str:
    """The text on both sides of a candidate, with blanks for further copies of it."""
    value, far = text[start:end], AROUND + end - start
    before, after = (part.replace(value, " " * len(value)) for part in (text[max(0, start - far): start], text[end: end + far]))
    return before[-AROUND:] + after[:AROUND]


def novel_spans(text: str, known: list[tuple[int, int, int]], min_share: float, reach: int) -> list[tuple[int, int, int]]:
    """Candidates within ``reach`` characters after a sensitive word whose marginal bytes reach ``min_share`` of a random string's."""
    found = []
    starts, furthest = [s for s, _, _ in known], [0, *accumulate((e for _, _, e in known), max)]
    for m in CANDIDATE.finditer(text):
        value, start, end = m[0], m.start(), m.end()
        mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
        if not mixed or furthest[bisect_left(starts, end)] > start:
            continue
        if SENSITIVE.search(text, max(0, start - reach), start):
            if marginal_bytes(value, text_around(text, start, end)) >= min_share * full_bytes(value):
                found.append((start, 3, end))
    return found


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_share: float = 0.9, reach: int = 40
) -> DataFrame:
    """Per row: spans of each known format, a digest of them, and all spans with the novel strings.

    Spans are ``kind:start:end`` in code points, the end exclusive, in order of start. A null text counts as empty and
    has none; the digest is then that of an empty string. Repeated rows each get their own result, a null id stays
    null, and other columns of ``docs`` are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_spans(text)
                every = sorted(known + novel_spans(text, known, min_share, reach))
                kinds = [k for _, k, _ in known]
                digest = hashlib.sha256(_join(known).encode()).hexdigest()
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), digest, _join(every)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)] if rows else [pa.array([], t) for t in _TYPES]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *_NAMES])

    slim = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return slim.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


_NAMES = ("n_assign", "n_access", "n_hex", "base_sha256", "spans")
_TYPES = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
