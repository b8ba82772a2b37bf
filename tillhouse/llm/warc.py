"""WARC archives: writing pages as compressed records, and reading archives in splits.

The reader hands archives to Spark's text source with the gzip magic as line separator. Each task then scans its own
byte range for the magic, wherever the range was cut, and owns the members that start inside it. The magic can also
occur inside a member's header or data: a piece counts as the start of a member only if it decodes to a WARC record, and
what a task can't complete from its own range is put together afterwards, by file and position.

Names must not end in ``.gz``, or Spark would unpack whole files in one task before this code sees them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
REVISIT_BYTES = 1000
LEVEL = 2
_HEAD = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff"
_START = b"WARC/"
_EMPTY_MEMBER = _HEAD + zlib.compress(b"", wbits=-15) + bytes(8)
_PLAIN = "".join(map(chr, range(0x21, 0x7F)))  # a url keeps all printable ASCII as it is
_FIELDS = {
    "record_id": "string", "record_type": "string", "refers_to": "string", "target_uri": "string",
    "payload_digest": "string", "payload_length": "long", "payload": "binary",
}
_LOOSE = {"file": "string", "block": "long", "place": "long", "piece": "binary"}
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def first_copies(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """For every payload of at least ``least_bytes`` that occurs more than once: digest and the id of its response.

    Only digests are shuffled, summed up before that, so a page with any number of copies is no burden.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    return (
        pages.select("page_id", F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
        .where(F.col("size") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "response")
    )


def _member(record: bytes) -> bytes:
    """A record as a gzip member whose last byte is zero, as the writer's line end is."""
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    size = len(record) & 0xFFFFFFFF
    member = _HEAD + body + zlib.crc32(record).to_bytes(4, "little") + size.to_bytes(4, "little")
    return member if member[-1] == 0 else member + _EMPTY_MEMBER  # from 16 MB on the size fills its last byte


def _record(key: int, url: str | None, digest: str, response: int | None, html: str | None) -> bytes:
    payload = (html or "").encode()
    revisit = response is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{key}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url or '', safe=_PLAIN)}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Payload-Length: {len(payload)}",
    ]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{response}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = REVISIT_BYTES) -> None:
    """Writes a record for each row of ``pages`` (page_id, url, html) to archives under ``path``.

    Of equal payloads of at least ``least_bytes`` the one with the largest page_id is a response, the others revisit it
    and store no payload; of rows that share that id too, each is a response. A null html counts as empty.
    """
    # Stored first: Spark then knows its size, and can split a payload that very many pages share.
    stored = scratch_path(pages.sparkSession, "copies")
    first_copies(pages, least_bytes).write.parquet(stored)
    copies = pages.sparkSession.read.parquet(stored)
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest")).join(copies, "digest", "left")
    response = F.when(F.col("response") != F.col("page_id"), F.col("response"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 500).columns))
                members = [_member(_record(*row))[:-1] for row in rows]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    members = rows.select("page_id", "url", "digest", response.alias("response"), "html").mapInArrow(pack, "member binary")
    members.select(F.col("member").cast("string")).write.option("lineSep", "\x00").text(path)


def _parse(record: bytes) -> dict | None:
    """The fields of a record; null for what isn't a whole record."""
    head, found, rest = record.partition(b"\r\n\r\n")
    if not record.startswith(_START) or not found:
        return None
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    payload = rest[: int(fields.get("Content-Length", len(rest)))]
    whole = fields.get("WARC-Type") != "revisit"
    return {
        "record_id": fields.get("WARC-Record-ID"),
        "record_type": fields.get("WARC-Type"),
        "refers_to": fields.get("WARC-Refers-To"),
        "target_uri": fields.get("WARC-Target-URI"),
        "payload_digest": hashlib.sha1(payload).hexdigest() if whole else fields.get("WARC-Payload-Digest", "").removeprefix("sha1:"),
        "payload_length": len(payload) if whole else int(fields.get("WARC-Payload-Length", 0)),
        "payload": payload if whole else None,
    }


class _Members:
    """Puts gzip members together from the pieces that follow each magic."""

    def __init__(self):
        self.unpacker, self.text, self.pieces = None, b"", []

    def add(self, piece: bytes, place: int = 0) -> tuple[dict | None, list[tuple[int, bytes]]]:
        """A record, if the piece completes one, and the places and pieces that turn out to belong to no member begun here.

        A magic can also occur by chance in a member's header or data. So a piece that decodes to nothing yet is kept until more
        of its text shows whether a record begins with it.
        """
        refused = []
        if self.unpacker is None or not self._take(piece, place):
            if not self.text.startswith(_START):
                refused = self.pieces
            self.unpacker, self.text, self.pieces = zlib.decompressobj(31), b"", []
            if not self._take(piece, place):
                self.unpacker = None
                return None, [*refused, (place, piece)]
        if not self.unpacker.eof:
            return None, refused
        text, self.unpacker, self.text, self.pieces = self.text, None, b"", []
        return _parse(text), refused

    def _take(self, piece: bytes, place: int) -> bool:
        try:
            text = self.text + self.unpacker.decompress(MAGIC + piece)
        except zlib.error:
            return False
        if not text.startswith(_START) and not _START.startswith(text):
            return False
        self.text = text
        self.pieces.append((place, piece))
        return True


def _rows(rows: list[dict], fields: dict[str, str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([(k, _ARROW[v]) for k, v in fields.items()]))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives under ``path``, with ``payload`` unless ``payloads`` is off.

    Returns record_id, record_type, refers_to, target_uri, payload_digest (hexadecimal SHA-1), payload_length and payload;
    the digest and length of a response are taken from its payload, those of a revisit from its header. Members that
    are damaged or cut off are left out. The records are stored in the session's shared folder.
    """
    fields = {k: v for k, v in _FIELDS.items() if payloads or k != "payload"}
    both = fields | _LOOSE
    schema = ", ".join(f"{k} {v}" for k, v in both.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, at, out = _Members(), None, []

        def unplaced(pieces: list[tuple[int, bytes]]) -> None:
            out.extend({"file": at[0], "block": at[1], "place": i, "piece": p} for i, p in pieces)

        place = 0
        for batch in batches:
            for i in range(batch.num_rows):
                file, block, piece = (c[i].as_py() for c in batch.columns)
                if (file, block) != at:
                    if members.unpacker:
                        unplaced(members.pieces)
                    members, at, place = _Members(), (file, block), 0
                place += 1
                if block == 0 and place == 1:  # what comes before a file's first magic
                    continue
                record, refused = members.add(piece, place)
                unplaced(refused)
                if record:
                    out.append({k: record[k] for k in fields})
                if len(out) >= 1000:
                    yield _rows(out, both)
                    out.clear()
        if members.unpacker:
            unplaced(members.pieces)
        yield _rows(out, both)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, last = _Members(), None
        for batch in batches:
            for i in range(batch.num_rows):
                file, piece = batch["file"][i].as_py(), batch["piece"][i].as_py()
                members, last = (members if file == last else _Members()), file
                if record := members.add(piece)[0]:
                    yield _rows([{k: record[k] for k in fields}], fields)

    lines = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
    pieces = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    stored = scratch_path(spark, "records")
    pieces.mapInArrow(scan, schema).write.parquet(stored)
    found = spark.read.parquet(stored)
    loose = found.where("piece is not null").select(*_LOOSE).repartition("file").sortWithinPartitions("file", "block", "place")
    joined = loose.mapInArrow(join, ", ".join(f"{k} {v}" for k, v in fields.items()))
    return found.where("piece is null").select(*fields).union(joined)
