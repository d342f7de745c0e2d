"""Web archives (WARC 1.1): writing pages, and reading records by verified boundaries.

Archives are split and read in parallel, so a task meets a record's opening
line without knowing whether it opens a record or stands inside a payload.
Every such place is a candidate; its header names a length, and so the place of
its successor.  Only candidates that a chain of successors reaches from the
start of the file are records.

Chains are followed by pointer jumping.  Candidates that follow each other
without a gap are first joined into runs, so only blocks of a file and openings
inside payloads leave anything to jump over.  All of this works on offsets;
payloads are not shuffled unless an opening line cuts one into parts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinesift.session import output_root, store

OPENING = "WARC/1.1\r\n"
#: Smaller payloads are always stored, as a reference would save nothing.
REVISIT_BYTES = 100

_GAP = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _GAP
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, refers_to)`` of pages whose payload is stored with a smaller page id."""
    sized = pages.where(F.octet_length("payload") >= REVISIT_BYTES)
    digests = sized.select("page_id", F.sha2(F.col("payload").cast("binary"), 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    again = digests.join(first.where("n > 1"), "digest").where("page_id > refers_to")
    return again.select("page_id", "refers_to").distinct()


def write(pages: DataFrame, folder: str | None = None) -> str:
    """Write one record for each (page_id, url, payload) row and return the archives' folder.

    Payloads are text in UTF-8 or bytes; a null is empty.  Rows without a page id
    are written but can't be told apart; repeated rows give a record each.  Without
    ``folder``, a new one under the output root is used.
    """
    folder = folder or f"{output_root(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    pages = pages.select("page_id", "url", "payload")
    joined = pages.join(store(revisits(pages)), "page_id", "left")
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    again = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(_HTTP), F.when(again, F.lit("")).otherwise(payload))
    now = F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = {
        "WARC-Type": F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        "WARC-Record-ID": _page_uri(F.col("page_id")),
        "WARC-Date": now,
        "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]+", " "),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.sha2(payload.cast("binary"), 256)),
        "WARC-Refers-To": _page_uri(F.col("refers_to")),
        "WARC-Profile": F.when(again, F.lit(_SAME_PAYLOAD)),
        "Payload-Length": F.octet_length(payload).cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]  # null if absent
    head = F.concat(F.lit(OPENING), F.concat_ws("\r\n", *lines), F.lit(_GAP))
    # The writer ends each row with the second half of the gap between records.
    record = F.concat(head, block, F.lit("\r\n"))
    joined.select(record.alias("value")).write.option("lineSep", "\r\n").text(folder)
    return folder


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """What follows each opening line up to the next, with its place in the file.

    The rows are stored once, since a later scan may split the files at other places.
    """
    rows = spark.read.option("lineSep", OPENING).text(folder)
    return store(
        rows.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value"),
        ),
        compression="gzip",  # payloads are most of the archives
    )


def _head(value: Column) -> Column:
    return F.substring_index(value, _GAP, 1)


def _field(head: Column, name: str, value: str = r"([^\r\n]*)") -> Column:
    found = F.regexp_extract(head, rf"(?i)(?:^|\n){name}:[ \t]*{value}", 1)
    return F.when(found != "", found)


def candidates(chunks: DataFrame) -> DataFrame:
    """``offset`` of every opening line, ``end`` of the text after it and ``next``, its successor.

    ``next`` is null where no length is named.
    """
    head = _head(F.col("value"))
    size = F.octet_length("value") + len(OPENING)
    length = _field(head, "Content-Length", r"(\d{1,15})[ \t]*(?:\r|$)").cast("long")
    taken = F.octet_length(head) + length + len(OPENING) + 2 * len(_GAP)
    rows = store(chunks.select("file", "part", "place", size.alias("size"), taken.alias("taken")))
    before = F.coalesce(F.sum("size").over(_before("place", "file", "part")), F.lit(0))
    parts = rows.groupBy("file", "part").agg(F.sum("size").alias("size"))
    starts = parts.select(
        "file", "part", F.coalesce(F.sum("size").over(_before("part", "file")), F.lit(0)).alias("start")
    )
    # The first text of a file stands before any opening line and is no candidate.
    offset = F.col("start") + F.col("before") - len(OPENING)
    return (
        rows.withColumn("before", before)
        .join(starts, ["file", "part"])
        .withColumn("offset", offset)
        .where("offset >= 0")
        .select(
            "file", "part", "place", "offset",
            (F.col("offset") + F.col("size")).alias("end"),
            (F.col("offset") + F.col("taken")).alias("next"),
        )
    )


def _before(order: str, *keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def reachable(nodes: DataFrame) -> DataFrame:
    """The candidates with ``valid``: whether a chain of successors leads there from offset 0."""
    within = Window.partitionBy("file", "part").orderBy("offset")
    # A jump that skips candidates may land inside a run, which then has to start there.
    landings = nodes.where("next > end").select("file", F.col("next").alias("offset"), F.lit(True).alias("landing"))
    marked = nodes.join(landings.distinct(), ["file", "offset"], "left")
    follows = F.lag("next").over(within) == F.col("offset")
    head = F.when(F.col("landing").isNotNull() | ~F.coalesce(follows, F.lit(False)), F.col("offset"))
    runs = store(
        marked.withColumn("head", head)
        .withColumn("run", F.last("head", ignorenulls=True).over(within))
        .drop("head", "landing")
    )
    jumps = store(runs.groupBy("file", "run").agg(F.max_by("next", "offset").alias("next")))
    reached = store(jumps.where("run = 0").select("file", "run"))
    count = reached.count()
    while True:
        landed = reached.join(jumps, ["file", "run"]).select("file", F.col("next").alias("run"))
        known = jumps.select("file", "run")
        reached = store(reached.unionByName(landed.join(known, ["file", "run"])).distinct())
        if (now := reached.count()) == count:
            break
        count = now
        further = jumps.select("file", F.col("run").alias("next"), F.col("next").alias("far"))
        jumps = store(
            jumps.join(further, ["file", "next"], "left").select(
                "file", "run", F.coalesce("far", "next").alias("next")
            )
        )
    return runs.join(reached.withColumn("valid", F.lit(True)), ["file", "run"], "left").withColumn(
        "valid", F.coalesce("valid", F.lit(False))
    )


def read(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, one row each, payload included.

    For a revisit the payload is null, while its size and digest are those of
    the full payload it refers to.  A file is read up to the first broken header.
    """
    chunks = _chunks(spark, folder)
    nodes = store(reachable(candidates(chunks)))
    # Texts that are not one whole record: parts of cut payloads, and what follows a broken header.
    odd = nodes.where(~F.col("valid") | F.col("next").isNull() | (F.col("next") != F.col("end")))
    order = Window.partitionBy("file").orderBy("offset")
    owner = F.last(F.when(F.col("valid"), F.struct("offset", "next")), ignorenulls=True).over(order)
    owned = store(odd.withColumn("owner", owner).select("file", "part", "place", "offset", "next", "owner"))
    keys = ["file", "part", "place"]
    whole = chunks.join(owned.select(*keys), keys, "left_anti").where("value != ''").select("value")
    inside = owned.where("offset < owner.next")
    pieces = F.array_sort(F.collect_list(F.struct("offset", "value")))
    cut = (
        chunks.join(inside, keys)
        .groupBy("file", "owner")
        .agg(F.array_join(pieces["value"], OPENING).alias("value"))
        .select("value")
    )
    return whole.unionByName(cut).select(*_record(F.col("value")))


def _record(value: Column) -> list[Column]:
    head = _head(value)
    block = F.octet_length(head) + len(_GAP)
    # The HTTP header ends with the record's second gap.
    http = F.octet_length(F.substring_index(value, _GAP, 2)) - block
    start = block + http + len(_GAP)
    size = _field(head, "Content-Length").cast("long") - http - len(_GAP)
    kind = _field(head, "WARC-Type")
    payload = F.when(kind != "revisit", F.substring(value.cast("binary"), start + 1, size.cast("int")))
    page = r"<urn:page:(-?\d+)>"
    return [
        _field(head, "WARC-Record-ID", page).cast("long").alias("page_id"),
        _field(head, "WARC-Target-URI").alias("url"),
        kind.alias("record_type"),
        _field(head, "WARC-Refers-To", page).cast("long").alias("refers_to"),
        F.coalesce(F.octet_length(payload), _field(head, "Payload-Length")).cast("long").alias("payload_bytes"),
        F.coalesce(
            F.sha2(payload, 256), _field(head, "WARC-Payload-Digest", r"sha256:([0-9a-f]+)")
        ).alias("payload_digest"),
        payload.alias("payload"),
    ]
