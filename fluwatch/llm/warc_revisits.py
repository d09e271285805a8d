"""Web archives without repeated payloads.

Records are written as WARC 1.1 with fresh headers.  Of records with equal payloads
of some size, one stays a response; the others become revisit records that name it.
Only headers (id, digest, size) are grouped by digest, combined before the shuffle;
a payload moves once.

Archives are gzipped Spark text files, one for each task: a record's text ends with the two line breaks that
WARC puts between records.  Reading goes by each header's Content-Length, so
payloads may hold anything, record headers included.

A null payload is an empty one.  Rows with a null id are written but never referred
to.  Rows that share an id and payload are one page captured twice: each gets its
own record, and both stay responses if theirs is the id kept.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
RECORDS = "record_id long, url string, record_type string, payload_digest string, refers_to long, payload_bytes long, payload binary"
SPREAD = 32
ID_URI = "urn:record:"


def resolve_revisits(records: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    ``records`` has ``record_id``, ``url`` and ``payload`` (binary).  A record that
    already is a revisit has no payload but a ``payload_digest``, and gets the size of
    the response with that digest; the greatest id with a payload is that response.
    """
    known = "payload_digest" in records.columns
    payload = F.coalesce("payload", F.lit(b""))
    own = F.sha1(payload)
    marked = records.withColumns({
        "_has": F.col("payload").isNotNull() | F.col("payload_digest").isNull() if known else F.lit(True),
        "payload_digest": F.when(F.col("payload").isNull(), F.coalesce("payload_digest", own)).otherwise(own) if known else own,
        "payload_bytes": F.octet_length(payload).cast("long"),
    })
    originals = marked.filter("_has AND record_id IS NOT NULL").groupBy("payload_digest").agg(
        F.max("record_id").alias("_original"), F.max("payload_bytes").alias("_bytes"), F.count("*").alias("_n"))
    if not known:
        originals = originals.filter((F.col("_n") > 1) & (F.col("_bytes") >= min_bytes))
    # A payload may be that of a third of all records: its few originals are copied to
    # SPREAD keys, over which the records are dealt.
    spread = originals.drop("_n").withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    parts = marked.withColumn("_part", F.pmod(F.xxhash64("record_id", "url"), F.lit(SPREAD)).cast("int"))
    joined = parts.join(spread, ["payload_digest", "_part"], "left")
    revisit = F.col("_original").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("_original")) & (
        ~F.col("_has") | (F.col("_bytes") >= min_bytes))
    return joined.withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("_original")),
        "payload_bytes": F.when(F.col("_has"), F.col("payload_bytes")).otherwise(F.coalesce("_bytes", F.lit(0))),
    }).drop("_part", "_original", "_bytes", "_has")


def write_archive(records: DataFrame, path: str, date: str) -> None:
    """Write resolved records with fresh headers under the new folder ``path``; ``date`` is their WARC-Date."""
    line = F.lit("\r\n")
    response = F.col("record_type") == "response"
    http = F.concat(F.lit(HTTP), F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(response, F.coalesce("payload", F.lit(b""))).otherwise(F.lit(b""))
    length = F.octet_length(http) + F.octet_length(body)
    address = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.col("record_type"), line,
        F.lit(f"WARC-Record-ID: <{ID_URI}"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">\r\n"),
        F.lit(f"WARC-Date: {date}\r\nWARC-Target-URI: "), address, line,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest"), line,
        F.when(response, "").otherwise(F.concat(
            F.lit(f"WARC-Refers-To: <{ID_URI}"), F.col("refers_to").cast("string"),
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), length.cast("string"), F.lit("\r\n\r\n"),
    )
    text = F.concat(F.encode(F.concat(header, http), "utf-8"), body).cast("string")
    records.select(text.alias("value")).write.option("lineSep", "\r\n\r\n").text(path, compression="gzip")


def parse_archive(data: bytes) -> Iterator[tuple]:
    """Records of one archive file, as in RECORDS."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        header = dict(line.split(": ", 1) for line in lines)
        body = end + 4
        at = body + int(header["Content-Length"])
        payload = data.index(b"\r\n\r\n", body) + 4
        size = int(data[body:payload].rsplit(b"Content-Length: ", 1)[1])
        revisit = header["WARC-Type"] == "revisit"
        ids = [header.get(k, "").removeprefix(f"<{ID_URI}").removesuffix(">") for k in ("WARC-Record-ID", "WARC-Refers-To")]
        record, original = (int(x) if x else None for x in ids)
        yield (record, header["WARC-Target-URI"], header["WARC-Type"], header["WARC-Payload-Digest"].removeprefix("sha1:"),
               original, size, None if revisit else data[payload:at])
        at += 4


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records (RECORDS) of all archive files in ``path``; without ``payloads`` that column is null."""
    columns = [c.split()[0] for c in RECORDS.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["content"]:
                rows = pd.DataFrame(list(parse_archive(gzip.decompress(data))), columns=columns, dtype=object)
                for c in ("record_id", "refers_to", "payload_bytes"):
                    rows[c] = rows[c].astype("Int64")
                yield rows if payloads else rows.assign(payload=None)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(parse, RECORDS)
