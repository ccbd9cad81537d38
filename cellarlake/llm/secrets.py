"""Secrets in texts: credential patterns and high-entropy strings.

Three patterns find assigned credentials, access keys and long hexadecimal
strings.  Beside them, runs of key-like characters are searched with a
sliding window: for each character class (hexadecimal, then any key
character) the Shannon entropy of the window is kept up to date from the
counts of the characters that enter and leave, and windows that are both
mixed and random enough are merged into one finding.  What an earlier finding
covers and the parts of a run that an allow-list pattern matches are left out;
the rest of the run is searched all the same.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of findings, in the order in which findings of equal start are listed.
KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20
#: Character classes and the bits per character from which a window of theirs counts as random.
CLASSES = ((re.compile(r"[0-9A-Fa-f]{20,}"), 3.0), (re.compile(r"[A-Za-z0-9+/_=-]{20,}"), 3.8))
#: Key-like strings that are no secrets: UUIDs, time stamps, keys of manuals, alphabets and examples.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"\d{4}-\d{2}-\d{2}[T_-][0-9TZ_-]+",
    r"[A-Za-z0-9+/]{30}EXAMPLEKEY",
    r"(?i)[a-z0-9]*(example|0123456789|abcdefghij|placeholder)[a-z0-9]*",
)
#: The parts of a run that allow-list patterns are held against, from the whole run to its words.
_PARTS = tuple(map(re.compile, (r".+", r"[^=]+", r"[^=/_]+", r"[A-Za-z0-9]+")))

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_LONG_HEX = re.compile(r"[0-9a-f]{32,}")
#: A text without any match of this has no finding of any kind.
_ANY = r"(?i)(password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]{12}|[A-Za-z0-9+/_=-]{20}"
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")

SPAN = T.StructType(
    [T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]
)


def random_windows(run: str, least_bits: float, window: int = WINDOW) -> tuple[int, int] | None:
    """First start and last end of the windows of ``run`` that mix letters and digits at ``least_bits`` or more."""
    counts: dict[str, int] = {}
    total = digits = letters = 0.0  # total: sum of count * log2(count)
    found = None
    for i, entering in enumerate(run):
        changes = ((entering, 1),) if i < window else ((entering, 1), (run[i - window], -1))
        for char, change in changes:
            old = counts.get(char, 0)
            counts[char] = new = old + change
            total += (new * math.log2(new) if new else 0.0) - (old * math.log2(old) if old else 0.0)
            digits += change * char.isdigit()
            letters += change * char.isalpha()
        if i >= window - 1 and digits and letters and math.log2(window) - total / window >= least_bits:
            found = (found[0] if found else i - window + 1, i + 1)
    return found


def allowed_parts(run: str, allowed: tuple[str, ...]) -> list[tuple[int, int]]:
    """Spans of the parts of ``run`` that a pattern of ``allowed`` matches from end to end."""
    return [m.span() for parts in _PARTS for m in parts.finditer(run) if any(re.fullmatch(p, m[0]) for p in allowed)]


def outside(start: int, end: int, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What the spans ``taken``, which may overlap, leave of the span from ``start`` to ``end``."""
    for a, b in sorted(span for span in taken if span[0] < end and start < span[1]):
        if start < a:
            yield start, a
        start = max(start, b)
    if start < end:
        yield start, end


def find_secrets(text: str, allowed: tuple[str, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """Findings of one text as ``(kind, start, end)`` in characters, ordered by start, then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if _LONG_HEX.search(text):
        found += [("hex", *m.span()) for m in _HEX.finditer(text) if len(m[0]) >= 32]
    taken = [(start, end) for _, start, end in found]
    for characters, least_bits in CLASSES:
        for run in characters.finditer(text):
            if not _MIXED.match(run[0]):
                continue
            spared = [(run.start() + a, run.start() + b) for a, b in allowed_parts(run[0], allowed)]
            for start, end in outside(*run.span(), taken + spared):
                if span := random_windows(text[start:end], least_bits):
                    found.append(("entropy", start + span[0], start + span[1]))
                    taken.append(found[-1][1:])
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _findings(texts: pa.Array, allowed: tuple[str, ...]) -> Iterator[tuple[int, str, list[tuple[str, int, int]]]]:
    """Row number, text and findings of the texts that have any."""
    suspicious = pc.indices_nonzero(pc.fill_null(pc.match_substring_regex(texts, _ANY), False))
    for row in suspicious.to_pylist():
        text = texts[row].as_py()
        if found := find_secrets(text, allowed):
            yield row, text, found


def scan_secrets(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", allowed: tuple[str, ...] = ALLOWED
) -> DataFrame:
    """One row per row of ``docs``: its id and ``findings``, an array of ``kind, start, end``.

    Positions count characters (code points), the end excluded.  NULL and
    empty texts have no findings; repeated and NULL ids keep a row each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for row, _, found in _findings(batch.column(1), allowed):
                rows[row] = [{"kind": k, "start": a, "end": b} for k, a, b in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=[id_column, "findings"])

    narrow = docs.select(F.col(id_column), F.col(text_column))
    return narrow.mapInArrow(scan, T.StructType([narrow.schema[0], T.StructField("findings", T.ArrayType(SPAN))]))


def redact_secrets(
    docs: DataFrame, text_column: str = "text", mark: str = "[secret]", allowed: tuple[str, ...] = ALLOWED
) -> DataFrame:
    """``docs`` with every finding in its texts replaced by ``mark``; findings that overlap become one mark.

    All rows and columns stay; NULL texts stay NULL.
    """
    at = docs.columns.index(text_column)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changed: dict[int, str] = {}
            for row, text, found in _findings(batch.column(at), allowed):
                parts, end = [], 0
                for _, start, stop in found:
                    if start >= end:
                        parts += [text[end:start], mark]
                    end = max(end, stop)
                changed[row] = "".join([*parts, text[end:]])
            if changed:
                texts = batch.column(at)
                mask = pa.array([row in changed for row in range(len(texts))])
                new = pc.replace_with_mask(texts, mask, pa.array([changed[r] for r in sorted(changed)], texts.type))
                batch = batch.set_column(at, batch.schema.field(at), new)
            yield batch

    return docs.mapInArrow(redact, docs.schema)
