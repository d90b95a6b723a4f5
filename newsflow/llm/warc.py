"""WARC archives as a table of record chunks.

Payloads become rows of (record id, chunk number, chunk).  A record's chunks
follow each other in one task, which carries an incremental digest over them,
so no Python worker ever holds a whole payload.  A payload longer than a chunk
is written as a record and its continuations, as the WARC format has it, and
read back the same way.  Records with equal payloads are stored once: the
others are ``revisit`` records.

Archives are gzip text files written and read by Spark, so they can be in any
storage that Spark reaches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsflow.session import saved, ship_package, work_dir

CHUNK_BYTES = 1 << 20
END = "\r\n"


def chunks(pages: DataFrame, payload: str = "payload") -> DataFrame:
    """One row per chunk of each binary payload, in order: the other columns,
    ``number`` from 1 to ``chunks``, and ``chunk``.  An empty payload has one."""
    count = F.greatest(F.lit(1), F.ceil(F.octet_length(payload) / CHUNK_BYTES)).cast("int")
    numbered = pages.withColumn("chunks", count).withColumn("number", F.explode(F.sequence(F.lit(1), "chunks")))
    return numbered.withColumn("chunk", F.substring(payload, (F.col("number") - 1) * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))).drop(payload)


def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, seal, bytes, digest) of each record from its chunks in order."""
    digest, size = hashlib.sha1(), 0
    for batch in batches:
        sizes, digests = [], []
        last = pa.compute.equal(batch["number"], batch["chunks"])
        for chunk, ends in zip(batch["chunk"], last.to_pylist()):
            digest.update(chunk.as_buffer())
            size += len(chunk.as_buffer())
            if ends:
                sizes.append(size)
                digests.append(base64.b32encode(digest.digest()).decode())
                digest, size = hashlib.sha1(), 0
        ended = batch.select(["id", "seal"]).filter(last)
        yield pa.RecordBatch.from_arrays([*ended.columns, pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], ["id", "seal", "bytes", "digest"])


def plan(pages: DataFrame, least_bytes: int) -> DataFrame:
    """(id, seal, bytes, digest, refers_to): of equal payloads of at least
    ``least_bytes``, all but the largest id refer to that one."""
    kind = pages.schema["id"].dataType.simpleString()
    pieces = chunks(pages.select("id", "seal", "payload"))
    known = saved(pieces.mapInArrow(digested, f"id {kind}, seal long, bytes long, digest string"), "payload-digests")
    originals = known.where(F.col("bytes") >= least_bytes).groupBy("digest", "bytes").agg(F.max("id").alias("first"))
    joined = known.join(originals, ["digest", "bytes"], "left")
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to")
    return joined.select("id", "seal", "bytes", "digest", refers_to).dropDuplicates(["id", "seal"])


def _name(id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(id).cast("string"), F.lit("")), F.lit(">"))


def records(pieces: DataFrame, date: str) -> DataFrame:
    """(value): the text of the WARC record that holds each chunk."""
    revisit, first, split = F.col("refers_to").isNotNull(), F.col("number") == 1, F.col("chunks") > 1
    segment = F.concat(F.lit("<urn:segment:"), "number", F.lit(":"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))
    lines = {
        "WARC-Type": F.when(revisit, "revisit").when(first, "response").otherwise("continuation"),
        "WARC-Record-ID": F.when(first, _name("id")).otherwise(segment),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, _name("refers_to")),
        "X-Payload-Length": F.when(revisit, F.col("bytes")),
        "WARC-Segment-Number": F.when(split, F.col("number")),
        "WARC-Segment-Origin-ID": F.when(~first, _name("id")),
        "WARC-Segment-Total-Length": F.when(split & (F.col("number") == F.col("chunks")), F.col("bytes")),
        "Content-Length": F.octet_length("chunk"),
    }
    head = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in lines.items()]  # null lines are left out
    return pieces.select(F.concat_ws(END, F.lit("WARC/1.1"), *head, F.lit(""), F.col("chunk").cast("string"), F.lit("")).alias("value"))


def parsed(lines: Iterator[bytes]) -> Iterator[dict]:
    """Records of an archive's lines: headers, length and payload digest.

    Segments follow each other, so a digest is carried on while the record's id
    stays the same."""
    record, size, digest = None, 0, None
    for line in lines:
        if line.rstrip() != b"WARC/1.1":
            continue  # the empty lines between records
        head = {}
        while line := next(lines).rstrip():
            name, _, value = line.partition(b": ")
            head[name.decode()] = value.decode()
        if head["WARC-Type"] != "continuation":
            if record:
                yield record | {"bytes": size, "sha1": digest.digest()}
            record, size, digest = head, 0, hashlib.sha1()
        left = int(head["Content-Length"])
        while left > 0:
            line = next(lines) + b"\n"
            digest.update(line[:left])
            size += min(left, len(line))
            left -= len(line)
    if record:
        yield record | {"bytes": size, "sha1": digest.digest()}


def write(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> None:
    """Write one record for each row; a null payload is empty.

    Rows may repeat an id.  Those that also repeat the payload are alike: all
    are responses or all refer to the same one.  A null id is never referred to.
    """
    ship_package(pages.sparkSession)
    body = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.select(
        F.col(id).alias("id"), F.regexp_replace(url, r"[\r\n]", "").alias("url"), F.xxhash64(body).alias("seal"), body.cast("binary").alias("payload")
    )
    wanted = plan(pages, least_bytes).withColumnsRenamed({"id": "planned", "seal": "planned_seal"})
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.join(wanted, (F.col("seal") == F.col("planned_seal")) & F.col("id").eqNullSafe(F.col("planned")))
    stored = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    records(chunks(stored), date).write.option("compression", "gzip").option("lineSep", END).text(folder)


def read(spark, folder: str) -> DataFrame:
    """(id, payload_bytes, payload_digest, record_type, refers_to) of all records."""
    ship_package(spark)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).cast(pa.large_binary()).to_pylist())
        page = lambda name: name[len("<urn:page:") : -1] or None
        block = []
        for r in parsed(lines):
            revisit = r["WARC-Type"] == "revisit"
            digest = r["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(r["sha1"]).decode()
            block.append((page(r["WARC-Record-ID"]), int(r["X-Payload-Length"]) if revisit else r["bytes"], digest, r["WARC-Type"], page(r["WARC-Refers-To"]) if revisit else None))
            if len(block) >= 5000:
                yield _batch(block)
                block = []
        yield _batch(block)

    columns = "id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return spark.read.option("lineSep", "\n").text(folder).mapInArrow(entries, columns)


def _batch(records: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in records], t) for i, t in enumerate(types)], names)


def archive_folder(spark) -> str:
    return work_dir(spark, "warc")
