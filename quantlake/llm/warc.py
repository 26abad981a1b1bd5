"""Write web pages to WARC archives with a shared Zstandard dictionary, and read them back.

An archive begins with a skippable frame that holds the dictionary. Each
record follows in a frame of its own, so a record can be read without those
before it. A page whose content another page already has becomes a revisit
record that refers to it.

Archives are written by Spark's own text writer, hence to any file system and
with its protection against stopped tasks. That writer ends each row with a
separator. Rows therefore end with the header of an empty skippable frame, all
but its last byte, and the separator is this byte.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quantlake.llm.tables import materialised, new_folder, read_table, utf8
from quantlake.operators.joins import broadcast_if_small

#: Pages with fewer bytes are always stored in full.
LEAST_REVISIT_BYTES = 1000
#: Content that one archive holds, about, before compression.
ARCHIVE_BYTES = 32 << 20
#: Records that the dictionary is built from, at most, and the size up to which a page may be one of them.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES = 400, 64 << 10
DICTIONARY_BYTES = 64 << 10

_READ_BYTES = 4 << 10
_DICTIONARY_FRAME = 0x184D2A5D
_EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)

RECORD = "id string, refers_to string, kind string, url string, digest string, payload_bytes long, payload binary"


def record_bytes(id: str, url: str | None, digest: str, size: int, refers_to: str | None, payload: bytes) -> bytes:
    """A WARC record: a response with its payload, or a revisit of ``refers_to`` with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}",
    ]
    if target:
        header.append(f"WARC-Target-URI: {target}")
    if refers_to:
        header += [f"WARC-Refers-To: <{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of :data:`RECORD` of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    return {
        "id": fields["WARC-Record-ID"].strip("<>"), "refers_to": fields.get("WARC-Refers-To", "").strip("<>") or None,
        "kind": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "payload_bytes": size,
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def read_archive(content: bytes) -> Iterator[bytes]:
    """The records of an archive, one after another; its dictionary may be missing."""
    decompressor, at, view = zstandard.ZstdDecompressor(), 0, memoryview(content)
    while at < len(content):
        magic, size = struct.unpack_from("<II", content, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == _DICTIONARY_FRAME:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        # What follows the record is handed back, so only a small part of the archive is given at a time.
        reader, parts = decompressor.decompressobj(), []
        while not reader.eof and at < len(content):
            parts.append(reader.decompress(view[at : at + _READ_BYTES]))
            at += _READ_BYTES
        at = min(at, len(content)) - len(reader.unused_data)
        yield b"".join(parts)


def build_dictionary(records: list[bytes], size: int = DICTIONARY_BYTES) -> bytes | None:
    """A dictionary for records like these; None if they are too few or too small to build one."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return None


def _record_name(page_id: str) -> Column:
    return F.concat(F.lit("urn:page:"), F.col(page_id).cast("string"))


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, digest, payload_bytes) that repeat the content of a page with a larger id,
    as (page_id, digest, refers_to). Rows that repeat that largest id are no revisits."""
    groups = pages.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
    return pages.join(groups.filter("n > 1").drop("n"), "digest").filter("page_id < refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) to archives in the new ``folder``, a record for each row.

    A missing html is an empty page. Ids must not be missing. An empty table
    gives an archive without records, or none.
    """
    hashed = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("digest", F.sha1("payload"))
    hashed = hashed.withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    known = hashed.select("page_id", "digest", "payload_bytes")
    total = known.agg(F.coalesce(F.sum("payload_bytes"), F.lit(0))).first()[0]
    archives = total // ARCHIVE_BYTES + 1
    older = broadcast_if_small(materialised(revisits(known)))
    # Record names are made here as text: pandas would turn large ids beside missing ones into rounded numbers.
    records = hashed.join(older, ["page_id", "digest"], "left").select(
        _record_name("page_id").alias("id"), _record_name("refers_to").alias("refers_to"), "url", "digest", "payload_bytes",
        F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
    )
    # The pages themselves are read for the chosen ids only.
    usable = known.filter(F.col("payload_bytes") <= DICTIONARY_PAGE_BYTES)
    chosen = [row[0] for row in usable.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(DICTIONARY_PAGES).collect()]
    samples = hashed.filter(F.col("page_id").isin(chosen) & (F.col("payload_bytes") <= DICTIONARY_PAGE_BYTES)).limit(DICTIONARY_PAGES)
    dictionary = build_dictionary([
        record_bytes(f"urn:page:{r.page_id}", r.url, r.digest, r.payload_bytes, None, bytes(r.payload)) for r in samples.collect()
    ])

    def compress(batches):
        begun = False
        data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=data)
        for batch in batches:
            rows = []
            if dictionary and not begun:
                rows.append(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary + _EMPTY_FRAME[:-1])
                begun = True
            for r in batch.itertuples():
                record = record_bytes(r.id, r.url, r.digest, r.payload_bytes, r.refers_to, r.payload)
                rows.append(compressor.compress(record) + _EMPTY_FRAME[:-1])
            yield pd.DataFrame({"frame": rows})

    dealt = records.repartition(archives, F.xxhash64("id", "digest"))
    frames = dealt.mapInPandas(compress, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", "\0").option("compression", "none").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, as :data:`RECORD`."""

    def parse(batches):
        for batch in batches:
            for content in batch["content"]:
                held, size = [], 0
                for record in read_archive(content):
                    held.append(parse_record(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pd.DataFrame(held)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read the archives back: one row per record."""
    folder = new_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)

    def page(urn):
        return F.element_at(F.split(urn, ":"), -1).cast("long")

    return read_archives(spark, folder).select(
        page("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"),
    )
