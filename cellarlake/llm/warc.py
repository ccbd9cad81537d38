"""Web archives (WARC): pages written as records, and archives read back in parallel.

A record starts with a version line, but a payload may hold the same bytes, so
finding them proves nothing.  Every occurrence is a candidate that names its
successor: its own offset plus the lengths its header states.  What can be
reached from a file's start by following successors is a record, everything
else is payload.  Inside a block of a file the pointers are followed by
doubling; from block to block Spark doubles them again, so no task sees a whole
file and the number of steps grows with the logarithm of a file's blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarlake.session import reliable_checkpoint, scratch_path
from cellarlake.sources.pieces import read_pieces, total_before

MAGIC = "WARC/1."
_BREAK = "\r\n"
_END = _BREAK * 2
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACE = ["source_file", "block"]


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: eight groups of 20 bits."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(fields: dict[str, Column | str]) -> Column:
    """Header lines; a field whose value is NULL is left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v, F.lit(_BREAK)), F.lit(""))
             for name, v in fields.items()]
    return F.concat(*lines, F.lit(_BREAK))


def write_archives(
    pages: DataFrame, folder: str, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> None:
    """Write one record per page to WARC files in ``folder``, which must not exist yet.

    Of pages with equal contents of ``least_bytes`` or more, the one of
    smallest id is a response and the others revisit it without repeating the
    content.  Rows that share this smallest id as well are all responses.  A
    NULL page is empty; one without an id has a record without one and comes
    last among equals.  Ids name the records, so a repeated id gives several
    records one name.  White space and control characters in a URL are
    percent-encoded.  Other columns are ignored.
    """
    html = F.coalesce(F.col(html_column), F.lit("")).cast("string")
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"))
    rows = rows.withColumns({"digest": payload_digest(F.col("html").cast("binary")), "size": F.octet_length("html")})
    narrow = rows.where(F.col("size") >= least_bytes).select("id", "digest")
    firsts = narrow.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only repeated pages are looked up, so without many of them no page is shuffled.
    later = F.col("id").isNull() | (F.col("id") > F.col("first"))
    revisits = reliable_checkpoint(
        narrow.join(firsts, "digest").where(later & F.col("first").isNotNull()).select("id", "digest", "first").distinct(), "revisits")
    marked = rows.alias("p").join(
        revisits.alias("r"), F.col("p.id").eqNullSafe(F.col("r.id")) & (F.col("p.digest") == F.col("r.digest")), "left"
    ).select("p.*", "first")
    is_first = F.col("first").isNull()
    name = lambda id_: F.concat(F.lit("<urn:page:"), id_.cast("string"), F.lit(">"))
    url = F.regexp_replace(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), r"\A\z", "about:blank")
    content = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}"), _header({
        "Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size").cast("string")}), F.when(is_first, F.col("html")).otherwise(""))
    record = marked.withColumn("content", content).select(F.concat(F.lit(f"{MAGIC}1{_BREAK}"), _header({
        "WARC-Type": F.when(is_first, "response").otherwise("revisit"),
        "WARC-Record-ID": name(F.col("id")),
        "WARC-Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Refers-To": name(F.col("first")),
        "WARC-Profile": F.when(~is_first, _PROFILE),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.octet_length("content").cast("string"),
    }), "content"))
    record.write.option("lineSep", _END).text(folder)


def _parsed(text: Column) -> dict[str, Column]:
    """Fields of a record from the text behind ``MAGIC``; ``length`` is NULL if that is no record.

    ``whole`` says whether all of the record's content is there.
    """
    head = F.substring_index(text, _END, 1)
    field = lambda name, value=r"[^\r\n]*": F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*({value})[ \t]*(?:\r\n|\z)", 1), F.lit(""))
    stated = F.when(head.rlike(r"\A[0-9]\r\n") & (F.octet_length(head) < F.octet_length(text)), field("Content-Length", "[0-9]{1,18}").cast("bigint"))
    start = F.octet_length(head) + 4
    content = F.substring(text.cast("binary"), start + 1, F.least(stated, F.lit(2**31 - 1)).cast("int"))
    is_http = field("Content-Type").startswith("application/http")
    http_head = F.when(is_http, F.substring_index(content.cast("string"), _END, 1)).otherwise("")
    payload = F.when(is_http, F.substring(content, F.octet_length(http_head) + 5, 2**31 - 1)).otherwise(content)
    revisit = F.lower(field("WARC-Type")) == "revisit"
    http_length = F.regexp_extract(http_head, r"(?i)\r\nContent-Length:[ \t]*([0-9]{1,18})", 1).try_cast("bigint")
    return {
        "length": start + stated + len(_END), "whole": F.octet_length(text) >= start + stated,
        "record_id": field("WARC-Record-ID"), "record_type": F.lower(field("WARC-Type")), "url": field("WARC-Target-URI"),
        "refers_to": field("WARC-Refers-To"),
        "payload_bytes": F.when(revisit, http_length).otherwise(F.octet_length(payload)).cast("bigint"),
        "payload_digest": F.when(revisit, F.regexp_replace(field("WARC-Payload-Digest"), r"\A\w+:", "")).otherwise(payload_digest(payload)),
        "payload": payload,
    }


_FIELDS = ("record_id", "record_type", "url", "refers_to", "payload_bytes", "payload_digest")


def _chain(candidates: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """Candidates of a block by offset, and each one's successor: its row, or their number if it lies elsewhere."""
    candidates = candidates.sort_values("at")
    at, successor = candidates["at"].to_numpy(), candidates["successor"].to_numpy()
    row = np.searchsorted(at, successor)
    return candidates, np.where(np.append(at, -1)[row] == successor, row, len(at))


def _exits(candidates: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a block, the first offset of its chain that is no candidate of the block."""
    candidates, following = _chain(candidates)
    row = np.arange(len(following))
    last = np.where(following < len(row), following, row)  # the last candidate of the chain so far
    while (last[last] != last).any():
        last = last[last]
    return candidates[["source_file", "at"]].assign(leaves=candidates["successor"].to_numpy()[last])


def _reached(candidates: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a block on the chain of those marked ``entered``."""
    candidates, following = _chain(candidates)
    nowhere = len(following)
    jump = np.append(following, nowhere)
    reached = np.append(candidates["entered"].to_numpy(), False)
    while (jump < nowhere).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    return candidates[reached[:-1]][["source_file", "at"]]


def _records_reached(candidates: DataFrame) -> DataFrame:
    """``source_file, at`` of the candidates that a file's start reaches."""
    offsets = "source_file string, at bigint"
    linked = candidates.select(*_PLACE, "at", "successor")
    jumps = reliable_checkpoint(linked.groupBy(*_PLACE).applyInPandas(_exits, f"{offsets}, leaves bigint"), "archive_jumps")
    entries = jumps.where("at = 0").select("source_file", "at")
    while True:
        steps = jumps.select("source_file", "at", "leaves")
        more = entries.join(steps, ["source_file", "at"]).select("source_file", F.col("leaves").alias("at"))
        known = entries.count()
        entries = reliable_checkpoint(entries.unionByName(more.join(jumps, ["source_file", "at"], "left_semi")).distinct(), "archive_entries")
        if entries.count() == known:
            break
        onward = jumps.select("source_file", F.col("at").alias("leaves"), F.col("leaves").alias("_next"))
        jumps = reliable_checkpoint(steps.join(onward, ["source_file", "leaves"], "left").select(
            "source_file", "at", F.coalesce("_next", "leaves").alias("leaves")), "archive_jumps")
    entered = linked.join(entries.withColumn("entered", F.lit(True)), ["source_file", "at"], "left").fillna(False, ["entered"])
    return entered.groupBy(*_PLACE).applyInPandas(_reached, offsets)


def read_archives(spark: SparkSession, paths: list[str] | str, payloads: bool = False) -> DataFrame:
    """The records of WARC files: where each starts, its header's fields, and size and digest of its payload.

    Returns ``source_file, at, record_id, record_type, url, refers_to,
    payload_bytes, payload_digest`` and, if asked for, ``payload``.  The
    payload of HTTP records is their body; of a revisit, size and digest are
    those stated in its headers.  Digests are computed from the bytes read.
    Files must be uncompressed.  A file that does not start with a record
    gives none, and reading stops where a record is not followed by another.
    """
    fields = (*_FIELDS, "payload") if payloads else _FIELDS
    pieces = read_pieces(spark, paths, MAGIC)
    parsed = _parsed(F.col("piece"))
    wanted = {"size": F.octet_length("piece") + len(MAGIC), "piece_digest": F.sha1(F.col("piece").cast("binary"))}
    wanted |= {name: parsed[name] for name in ("length", "whole", *fields)}
    sized = reliable_checkpoint(pieces.select(*_PLACE, "seq", *[c.alias(n) for n, c in wanted.items()]), "archive_pieces")
    # A piece lies between two version lines, so the one it belongs to starts just before it.
    placed = total_before(sized.select(*_PLACE, "seq", "size", "piece_digest", "length", "whole"), "size", "_text").withColumn(
        "at", F.col("_text") - len(MAGIC))
    placed = reliable_checkpoint(placed.where("at >= 0"), "archive_offsets")
    candidates = placed.where("length IS NOT NULL").withColumn("successor", F.col("at") + len(MAGIC) + F.col("length"))
    records = reliable_checkpoint(_records_reached(candidates), "archive_records")
    found = placed.join(records, ["source_file", "at"])
    whole = found.where("whole").select(*_PLACE, "seq", "at").join(sized, [*_PLACE, "seq"]).select("source_file", "at", *fields)
    torn = found.where("NOT whole").select("source_file", "at", "length")
    if torn.isEmpty():
        return whole
    return whole.unionByName(_rejoined(pieces, placed, records, torn).select("source_file", "at", *fields))


def _rejoined(pieces: DataFrame, placed: DataFrame, records: DataFrame, torn: DataFrame) -> DataFrame:
    """Records whose payload holds version lines, put together from all of their pieces.

    Each piece belongs to the last record that starts at or before it.  Texts are fetched by their digests,
    since another reading of the files may cut them into other blocks.
    """
    marked = placed.join(records.withColumn("_own", F.col("at")), ["source_file", "at"], "left")
    owned = _last_before(marked).join(torn.select("source_file", F.col("at").alias("owner")), ["source_file", "owner"])
    owned = reliable_checkpoint(owned.select("source_file", "owner", "at", "piece_digest"), "torn_pieces")
    texts = pieces.select(F.sha1(F.col("piece").cast("binary")).alias("piece_digest"), "piece").join(
        owned.select("piece_digest").distinct(), "piece_digest", "left_semi").dropDuplicates(["piece_digest"])
    parts = F.array_sort(F.collect_list(F.struct("at", "piece")))
    joined = owned.join(texts, "piece_digest").groupBy("source_file", F.col("owner").alias("at")).agg(
        F.array_join(parts["piece"], MAGIC).alias("piece"))
    return joined.select("source_file", "at", *[c.alias(n) for n, c in _parsed(F.col("piece")).items()]).where("whole")


def _last_before(marked: DataFrame) -> DataFrame:
    """``marked`` with ``owner``, the last ``_own`` up to each row, carried from block to block."""
    in_file = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    in_block = Window.partitionBy(*_PLACE).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    blocks = marked.groupBy(*_PLACE).agg(F.max("_own").alias("_last")).select(*_PLACE, F.max("_last").over(in_file).alias("_before"))
    return marked.join(blocks, _PLACE).withColumn("owner", F.coalesce(F.max("_own").over(in_block), "_before"))


def archive_round_trip(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as an archive and read it back: one row per page, as the archive states it."""
    spark = pages.sparkSession
    folder = folder or scratch_path(spark, "archives")
    write_archives(pages, folder)
    number = lambda name: F.regexp_extract(name, r"\A<urn:page:(.*)>\z", 1)
    id_type = pages.schema["page_id"].dataType
    return read_archives(spark, f"{folder}/part-*").select(
        F.nullif(number("record_id"), F.lit("")).cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.nullif(number("refers_to"), F.lit("")).cast(id_type).alias("refers_to"),
    )
