"""Writes web pages as WARC archives, and reads archives in parallel with verified record boundaries.

Both use Spark's text source, which works on any store that Spark reaches. A
reader can enter an archive anywhere, where the version line that starts each
record may also stand inside a page. So each task lists the places that look
like records with the place that each one's length points to, and only records
on the chain that begins at the start of the file are taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tsfleet.llm.common import read_documents, written
from tsfleet.session import run_folder, ship_package

VERSION = "WARC/1.1\r\n"
PAGE_ID = "urn:page:"
#: Shorter payloads are stored each time, since a revisit record would save nothing.
LEAST_REVISIT = 100


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload a page with a smaller id has too."""
    digests = pages.where(F.octet_length("html") >= least_bytes).select("page_id", F.sha2("html", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return digests.join(first, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_warc(pages: DataFrame, path: str, least_bytes: int = LEAST_REVISIT, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the new folder ``path``.

    The page with the smallest id of those with one payload is the response and
    the others revisit it. Null html is an empty payload, and null ids or urls
    leave their header line out. ``date`` is the time of capture.
    """
    html = F.coalesce("html", F.lit(""))
    # The table of revisits is written first, so its size decides whether pages need a shuffle to meet it.
    again = written(revisits(pages, least_bytes), "revisits")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest")).join(again, ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    url = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))
    record = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{PAGE_ID}"), F.col("page_id").cast("string"), F.lit(">"))),
        line("WARC-Refers-To", F.concat(F.lit(f"<{PAGE_ID}"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Target-URI", url),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"),
        http,
        body,
        F.lit("\r\n\r"),  # the text sink ends each row with the last line feed
    )
    rows.select(record.alias("value")).write.option("lineSep", "\n").text(path)


RECORD = "size long, type string, record_id string, refers_to string, target_uri string, payload_bytes long, payload_digest string"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from what follows a version line; a null size means that it is no record.

    ``size`` is the distance to the next version line. A revisit's payload size
    and digest are those of the page it refers to.
    """
    head, found, block = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip().decode("utf-8", "replace") for k, _, v in (x.partition(b":") for x in head.split(b"\r\n"))}
    length = fields.get(b"content-length", "")
    if not found or not length.isdecimal():
        return (None,) * 7
    block = block[: int(length)]
    if fields.get(b"content-type", "").startswith("application/http"):
        http, _, block = block.partition(b"\r\n\r\n")
    digest, n_bytes = hashlib.sha256(block).hexdigest(), len(block)
    if fields.get(b"warc-type") == "revisit":
        digest = fields.get(b"warc-payload-digest", "").removeprefix("sha256:") or None
        lengths = [x.partition(b":")[2] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")] if fields.get(b"content-type", "").startswith("application/http") else []
        n_bytes = int(lengths[0]) if lengths else None
    size = len(VERSION) + len(head) + 4 + int(length) + 4
    return size, fields.get(b"warc-type"), fields.get(b"warc-record-id"), fields.get(b"warc-refers-to"), fields.get(b"warc-target-uri"), n_bytes, digest


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between version lines, in the order of the files."""
    text = spark.read.option("lineSep", VERSION).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("value"))


PLACE = "file string, part long, at long, length long"


def _placed(rows: Iterator[pd.DataFrame]) -> Iterator[tuple[str, int, int, bytes]]:
    """File, part, place of the version line before the piece (counted from the part's first piece), and piece."""
    now, at = None, 0
    for frame in rows:
        for file, part, value in zip(frame["file"], frame["part"], frame["value"], strict=True):
            if (file, part) != now:
                now, at = (file, part), 0
            yield file, part, at - len(VERSION), value
            at += len(value) + len(VERSION)


def _candidates(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every piece as if it were a record, with the place where its chain leaves this part of the file."""
    names = [x.split()[0] for x in f"{PLACE}, leaves long, {RECORD}".split(", ")]

    def done(held: list[tuple]) -> pd.DataFrame:
        leaves: dict[int, int | None] = {}
        for r in reversed(held):
            to = None if r[4] is None else r[2] + r[4]
            leaves[r[2]] = leaves.get(to, to)
        frame = pd.DataFrame([(*r[:4], leaves[r[2]], *r[4:]) for r in held], columns=names)
        return frame.astype({"leaves": "Int64", "size": "Int64", "payload_bytes": "Int64"})

    held: list[tuple] = []
    for file, part, at, value in _placed(rows):
        if held and held[-1][:2] != (file, part):
            yield done(held)
            held = []
        held.append((file, part, at, len(value), *parse_record(bytes(value))))
    if held:
        yield done(held)


def _entries(found: DataFrame) -> DataFrame:
    """``file`` and ``at`` of the records where the chain from the start of each file enters its parts.

    Pointer jumping: every round adds what the known entries point to and
    doubles the parts that a pointer crosses, so a file of n parts takes about
    log2(n) rounds over a few rows per part.
    """
    targets = found.where("leaves is not null").select("file", F.col("leaves").alias("at")).distinct()
    start = found.select("file", F.lit(0).cast("long").alias("at")).distinct()
    jumps = written(found.select("file", "at", F.col("leaves").alias("to")).join(targets.union(start).distinct(), ["file", "at"]), "jumps")
    known, n, before = written(start, "entries"), 0, -1
    while n != before:
        step = known.join(jumps, ["file", "at"]).where("to is not null").select("file", F.col("to").alias("at"))
        known = written(known.union(step).distinct(), "entries")
        second = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = written(jumps.join(second, ["file", "to"], "left").select("file", "at", F.col("further").alias("to")), "jumps")
        before, n = n, known.count()
    return known


def _walk(frame: pd.DataFrame) -> pd.DataFrame:
    """The records of one part that its entries lead to, each with the number of pieces that it spans."""
    frame = frame.sort_values("at", kind="stable").reset_index(drop=True)
    row = {at: i for i, at in enumerate(frame["at"].tolist())}
    sizes, taken = frame["size"].tolist(), []
    for at in frame.loc[frame["entry"], "at"].tolist():
        while at in row and not pd.isna(sizes[row[at]]):
            taken.append(row[at])
            at += int(sizes[row[at]])
    return frame.iloc[sorted(set(taken))].drop(columns="entry")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the uncompressed archives in ``path``: ``file``, ``offset`` and the fields of ``RECORD``.

    A record whose payload holds version lines arrives in pieces, which are put
    together again. What follows a broken length in a file isn't read.
    """
    ship_package(spark)
    fields = [x.split()[0] for x in RECORD.split(", ")]
    local = written(_pieces(spark, path).mapInPandas(_candidates, f"{PLACE}, leaves long, {RECORD}"), "warc-places")
    # Places count from the start of a part until the sizes of the parts before it are known.
    ends = local.groupBy("file", "part").agg(F.max(F.col("at") + F.col("length") + 2 * len(VERSION)).alias("span"))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = written(ends.select("file", "part", F.coalesce(F.sum("span").over(before), F.lit(0)).alias("base")), "warc-parts")
    found = local.join(base, ["file", "part"]).withColumns({"at": F.col("at") + F.col("base"), "leaves": F.col("leaves") + F.col("base")}).drop("base")
    entries = _entries(found).withColumn("entry", F.lit(True))
    marked = found.drop("leaves").join(entries, ["file", "at"], "left").fillna(False, ["entry"])
    records = written(marked.groupBy("file", "part").applyInPandas(_walk, f"{PLACE}, {RECORD}"), "warc-records")
    whole = F.col("size") == F.col("length") + len(VERSION)
    complete = records.where(whole).select("file", F.col("at").alias("offset"), *fields)
    if records.where(~whole).isEmpty():
        return complete
    # Each piece belongs to the last record that starts at or before it.
    owner = F.last(F.when(F.col("size").isNotNull(), F.struct("at", "size", whole.alias("whole"))), True).over(Window.partitionBy("file").orderBy("at"))
    owned = found.select("file", "at").join(records.select("file", "at", "length", "size"), ["file", "at"], "left").withColumn("owner", owner)
    parts = owned.where("not owner.whole and at < owner.at + owner.size").select("file", "at", F.col("owner.at").alias("offset"))
    return complete.unionByName(_joined(spark, path, base, written(parts, "warc-pieces"), fields))


def _joined(spark: SparkSession, path: str, base: DataFrame, owned: DataFrame, fields: list[str]) -> DataFrame:
    """Records that arrived in several pieces, read again and parsed as a whole."""

    def pieces(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for r in _placed(rows):
            yield pd.DataFrame([r], columns=["file", "part", "at", "value"])

    @F.pandas_udf(RECORD)
    def parsed(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse_record(bytes(v)) for v in values], columns=fields).astype({"size": "Int64", "payload_bytes": "Int64"})

    again = _pieces(spark, path).mapInPandas(pieces, "file string, part long, at long, value binary").join(base, ["file", "part"])
    inside = again.select("file", (F.col("at") + F.col("base")).alias("at"), "value").join(owned, ["file", "at"])
    parts = inside.groupBy("file", "offset").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
    value = F.array_join(F.transform("parts", lambda p: p["value"].cast("string")), VERSION).cast("binary")
    return parts.select("file", "offset", parsed(value).alias("r")).select("file", "offset", "r.*")


def page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, f"<{PAGE_ID}(-?[0-9]+)>", 1).cast("long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write the pages as archives in the shared folder and return what reading them finds of each page."""
    path = run_folder(spark, "warc")
    write_warc(read_documents(spark, root, "pages"), path)
    return read_warc(spark, path).select(
        page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page_id(F.col("refers_to")).alias("refers_to")
    )
