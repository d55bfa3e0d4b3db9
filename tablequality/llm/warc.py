"""Write web pages as WARC archives and read chosen records back by byte range.

Writing yields an index first of all: archive, offset, length, address and payload
digest of every record. Reading starts from rows of that index, so a selection
never scans the archives. Selected records are sorted by archive and offset, and
ranges that lie close together are fetched with one read.

Archives hold one gzip member per record, as crawlers write them, and lie in a
folder that every executor reaches. A task that is run again writes archives under
new names, and the index names only those of the attempt that finished.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablequality.sources.store import materialize, new_run_id, shared_root

_INDEX = "page_id long, url string, payload_digest string, archive string, offset long, length long"
_INDEX_NAMES = [c.split()[0] for c in _INDEX.split(", ")]
_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary"
)
_RECORD_NAMES = [c.split()[0] for c in _RECORDS.split(", ")]
ARCHIVE_BYTES = 256 << 20


def _file_system(folder: str) -> tuple[FileSystem, str]:
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    return FileSystem.from_uri(folder)


def record_bytes(page_id, url, digest: str, size: int, refers_to, payload: bytes) -> bytes:
    """One WARC/1.1 record. With ``refers_to`` it is a revisit of that page and carries no payload."""
    revisit = refers_to is not None
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Payload-Length: {size}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {0 if revisit else size}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if revisit:
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        fields.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + (b"" if revisit else payload) + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields and payload of a record that :func:`record_bytes` made."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(s) if (s := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(fields["X-Payload-Length"]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": rest[: int(fields["Content-Length"])],
    }


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_bytes: int = 0,
) -> DataFrame:
    """Write every row of ``pages`` as a record and return the index, itself stored as a table.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest id becomes a response
    and the others revisits of it. Repeated rows of that page are all responses. A null payload counts as empty, a
    null id as larger than every other, a null address is left out of the record, and other columns are not read.
    """
    folder = folder or f"{shared_root(pages.sparkSession)}/tablequality/warc/{new_run_id()}"
    html = F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit("")).cast("binary")
    slim = pages.select(
        F.col(f"`{id_col}`").cast("long").alias("page_id"), F.col(f"`{url_col}`").cast("string").alias("url"), html.alias("payload")
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    firsts = slim.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    refers = F.when((F.octet_length("payload") >= revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    records = slim.join(firsts, "digest", "left").select("page_id", "url", "digest", refers.alias("refers_to"), "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, digest, refers_to, payload in zip(*(c for c in batch.columns)):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{name}", compression=None)
                    sha1, body = base64.b32encode(digest.as_py()).decode(), payload.as_py()
                    data = _gzip(record_bytes(page_id.as_py(), url.as_py(), sha1, len(body), refers_to.as_py(), body))
                    out.write(data)
                    rows.append((page_id.as_py(), url.as_py(), sha1, name, offset, len(data)))
                    offset += len(data)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _INDEX_TYPES)], _INDEX_NAMES)
        finally:
            if out is not None:
                out.close()

    index = materialize(records.mapInArrow(write, _INDEX), "warc-index")
    return index.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


_INDEX_TYPES = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
_RECORD_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())


def read_records(selected: DataFrame, gap: int = 64 << 10, most: int = 8 << 20) -> DataFrame:
    """The records that rows of an index point to.

    Ranges of one archive are joined while at most ``gap`` bytes lie between them and a read stays under ``most``
    bytes. An index row that occurs twice gives its record twice.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            at = 0
            while at < len(places):
                archive, begin, length = places[at]
                end, stop = begin + length, at + 1
                while stop < len(places) and places[stop][0] == archive and places[stop][1] <= end + gap:
                    if places[stop][1] + places[stop][2] - begin > most:
                        break
                    end, stop = max(end, places[stop][1] + places[stop][2]), stop + 1
                files, path = _file_system(archive)
                with files.open_input_file(path) as source:
                    data = source.read_at(end - begin, begin)
                rows = [parse_record(zlib.decompress(data[o - begin: o - begin + n], 31)) for _, o, n in places[at:stop]]
                columns = [pa.array([r[c] for r in rows], t) for c, t in zip(_RECORD_NAMES, _RECORD_TYPES)]
                yield pa.RecordBatch.from_arrays(columns, _RECORD_NAMES)
                at = stop

    by_place = selected.select("archive", "offset", "length").repartitionByRange("archive", "offset")
    return by_place.sortWithinPartitions("archive", "offset").mapInArrow(read, _RECORDS)
