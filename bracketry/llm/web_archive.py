"""Content-addressed web archive: each payload is stored once, each record's header on its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.session import run_folder

#: Payloads of fewer bytes are always stored as a response of their own.
LEAST_SHARED_BYTES = 0
RECORD_DATE = "2026-01-01T00:00:00Z"


def base32_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32 without a label, as archive headers carry it. Each five
    hexadecimal digits are four of base 32."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * k + 1, 5), 16, 32), 4, "0")
             for k in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in a value are percent-encoded."""
    clean = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", least_shared: int = LEAST_SHARED_BYTES,
                  date: str = RECORD_DATE) -> None:
    """Write one record per row below the new folder ``path``.

    ``payloads`` holds (address, payload), each payload once under its SHA-256; ``headers`` holds
    (page_id, address, header), the header's text as it stands in the record. Of equal payloads
    the row with the largest id is the response and the others are revisits that refer to it. A
    null payload counts as empty; rows with a null id are responses with an unnamed record.
    Payloads below ``least_shared`` bytes are all responses."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"),
                        F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    address = F.sha2("payload", 256)
    (rows.select(address.alias("address"), "payload").groupBy("address")
     .agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads"))

    facts = rows.select("page_id", "url", address.alias("address"),
                        F.octet_length("payload").cast("long").alias("size"),
                        base32_digest(F.col("payload")).alias("digest"))
    newest = facts.groupBy("address").agg(F.max("page_id").alias("newest"))
    revisit = F.coalesce((F.col("page_id") != F.col("newest")) & (F.col("size") >= least_shared),
                         F.lit(False))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("newest")))),
        _field("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    (facts.join(newest, "address").select("page_id", "address", header.alias("header"))
     .write.parquet(f"{path}/headers"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records as (page_id, record binary): header, payload, two line ends."""
    headers = spark.read.parquet(f"{path}/headers")
    return headers.join(spark.read.parquet(f"{path}/payloads"), "address").select(
        "page_id", F.concat(F.col("header").cast("binary"), F.col("payload"),
                            F.lit(b"\r\n\r\n")).alias("record"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What the stored records say, as (page_id, payload_bytes, payload_digest, record_type,
    refers_to, intact). Size and digest are taken anew from the stored payload; intact tells
    whether they agree with the header and with the payload's address."""
    stored = spark.read.parquet(f"{path}/payloads").select(
        "address", F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_digest(F.col("payload")).alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("address")).alias("true_address"))

    def said(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)

    def page(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: <urn:page:(-?\d+)>\r\n",
                                1).try_cast("long")

    return spark.read.parquet(f"{path}/headers").join(stored, "address").select(
        page("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        said("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        (F.col("true_address") & (said("Content-Length").try_cast("long") == F.col("payload_bytes"))
         & (said("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), "payload_digest")))
        .alias("intact"))


def web_archive_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages table in a new folder and list the records read back from it."""
    path = run_folder(spark, "web-archive")
    write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), path)
    return read_index(spark, path)
