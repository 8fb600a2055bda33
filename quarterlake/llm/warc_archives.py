"""Web pages in WARC archives that can be read record by record.

An archive is a series of independent Zstandard frames, each with a group of records, and a
seek table in a skippable frame at its end. An index maps record identifiers to archive,
frame and place inside the frame, so that a record costs the decompression of one frame.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarterlake.session import new_run_dir

#: Decompressed bytes after which a frame is closed, and compressed ones after which an archive is.
FRAME_BYTES, ARCHIVE_BYTES = 1 << 20, 128 << 20
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_INDEX = "record_id string, archive string, frame int, start long, length long"


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The seekable format's last frame for frames of (compressed, decompressed) sizes."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, _SEEKABLE)
    return struct.pack("<II", _SKIPPABLE, len(body)) + body


def read_seek_table(file) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame of an open archive."""
    size = file.size()
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != _SEEKABLE:
        raise ValueError("the archive has no seek table")
    file.seek(size - 9 - 8 * count)
    sizes = [s[0] for s in struct.iter_unpack("<II", file.read(8 * count))]
    return [(sum_before, s) for sum_before, s in zip(_running_sums(sizes), sizes)]


def _running_sums(sizes: list[int]) -> Iterator[int]:
    total = 0
    for s in sizes:
        yield total
        total += s


def _record_id(page_id: int | None, digest: str) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}"


def warc_record(page: dict) -> bytes:
    """A response record, or for a page that repeats another's payload a revisit record without it."""
    payload = b"" if page["payload"] is None else page["payload"].encode()
    revisit = page["is_revisit"]
    head = [("WARC-Type", "revisit" if revisit else "response"),
            ("WARC-Record-ID", f"<{_record_id(page['page_id'], page['payload_digest'])}>"),
            ("WARC-Target-URI", (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")),
            ("WARC-Payload-Digest", f"sha256:{page['payload_digest']}"),
            ("X-Page-ID", "" if page["page_id"] is None else page["page_id"]),
            ("X-Payload-Length", page["payload_bytes"])]
    if revisit:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", f"<{_record_id(page['refers_to'], page['payload_digest'])}>"),
                 ("X-Refers-To-Page", page["refers_to"])]
    block = b"" if revisit else b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload (null for a revisit) of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else block.partition(b"\r\n\r\n")[2]
    number = lambda name: int(fields[name]) if fields.get(name) else None
    return {"page_id": number("X-Page-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "payload": payload, "payload_bytes": number("X-Payload-Length"), "refers_to": number("X-Refers-To-Page"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:")}


def mark_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages with payload, its size and SHA-256, and the page that holds the same payload first.

    Of pages with equal payloads of at least ``least_bytes`` the one with the smallest id is
    the first; rows that repeat that id are firsts too. Only digests are compared, and only
    those that occur again are joined back.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    described = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"),
                             F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"))
    firsts = (described.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return (described.join(firsts, "payload_digest", "left").withColumn("is_revisit", revisit)
            .withColumn("refers_to", F.when(F.col("is_revisit"), F.col("first"))).drop("first")
            .withColumn("payload", F.when(~F.col("is_revisit"), F.col("payload"))))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives in ``folder``; returns the index of their records.

    Null html is an empty payload. Each task writes archives of its own under unique names,
    and only those of tasks that succeeded are in the index, so repeated tasks do no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs
        store, root = fs.FileSystem.from_uri(f"{folder}/archives")
        compressor = zstandard.ZstdCompressor(level=3)
        file, name, frames, frame, held, rows = None, "", [], [], 0, []

        def close_frame():
            nonlocal frame, held
            if frame:
                data = b"".join(frame)
                packed = compressor.compress(data)
                file.write(packed)
                frames.append((len(packed), len(data)))
                frame, held = [], 0

        def close_archive() -> pa.RecordBatch:
            nonlocal file, frames, rows
            close_frame()
            file.write(seek_table(frames))
            file.close()
            out = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["record_id", "archive", "frame", "start", "length"])
            file, frames, rows = None, [], []
            return out.cast(pa.schema([("record_id", pa.string()), ("archive", pa.string()), ("frame", pa.int32()),
                                       ("start", pa.int64()), ("length", pa.int64())]))

        for batch in batches:
            for page in (p for i in range(0, len(batch), 100) for p in batch.slice(i, 100).to_pylist()):
                if file is None:
                    store.create_dir(root, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    file = store.open_output_stream(f"{root}/{name}", compression=None)
                record = warc_record(page)
                rows.append((_record_id(page["page_id"], page["payload_digest"]), name, len(frames), held, len(record)))
                frame.append(record)
                held += len(record)
                if held >= FRAME_BYTES:
                    close_frame()
                    if sum(f[0] for f in frames) >= ARCHIVE_BYTES:
                        yield close_archive()
        if file is not None:
            yield close_archive()

    mark_revisits(pages).mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, from the archives in ``folder``.

    Every frame is decompressed once. A response whose payload does not match its digest
    is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs
        store, root = fs.FileSystem.from_uri(f"{folder}/archives")
        file, opened, frames, at, data = None, None, [], None, b""
        for batch in batches:
            for first in range(0, len(batch), 500):
                out = []
                for row in batch.slice(first, 500).to_pylist():
                    if opened != row["archive"]:
                        if file:
                            file.close()
                        file, opened, at = store.open_input_file(f"{root}/{row['archive']}"), row["archive"], None
                        frames = read_seek_table(file)
                    if at != row["frame"]:
                        at = row["frame"]
                        file.seek(frames[at][0])
                        data = zstandard.ZstdDecompressor().decompress(file.read(frames[at][1]))
                    record = parse_record(data[row["start"]:row["start"] + row["length"]])
                    payload = record["payload"]
                    if payload is not None and hashlib.sha256(payload).hexdigest() != record["payload_digest"]:
                        raise ValueError(f"record {row['record_id']} is damaged")
                    out.append(record | {"record_id": row["record_id"]})
                yield pa.RecordBatch.from_pylist(out, schema)
        if file:
            file.close()

    schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    placed = index.repartition("archive").sortWithinPartitions("archive", "frame", "start")
    return placed.mapInArrow(read, "record_id string, page_id long, url string, record_type string, payload binary, "
                                   "payload_bytes long, payload_digest string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared folder and read every record back."""
    folder = new_run_dir(pages.sparkSession, "warc_archives")
    return read_records(write_archives(pages, folder), folder)
