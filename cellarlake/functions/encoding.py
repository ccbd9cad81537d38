"""Byte-level checks and the Windows-1252 character mapping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Windows-1252 differs from ISO-8859-1 only in bytes 0x80-0x9F.  The first
# string lists those 32 code points as ISO-8859-1 decodes them (U+0080..U+009F);
# the second gives the Windows-1252 character for each, in the same order.
# The five bytes Windows-1252 leaves undefined (0x81, 0x8D, 0x8F, 0x90, 0x9D)
# keep their own code point.
_C1_CONTROLS = "".join(chr(b) for b in range(0x80, 0xA0))
_CP1252_C1 = (
    "€\u0081‚ƒ„…†‡"
    "ˆ‰Š‹Œ\u008dŽ\u008f"
    "\u0090‘’“”•–—"
    "˜™š›œ\u009džŸ"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latin1_text(raw: Column | str) -> Column:
    """Bytes as text, one code point per byte."""
    return F.decode(_col(raw), "ISO-8859-1")


def cp1252_from_latin1(text: Column | str) -> Column:
    """Map text decoded as ISO-8859-1 to what Windows-1252 decoding gives."""
    return F.translate(_col(text), _C1_CONTROLS, _CP1252_C1)


def cp1252_text(raw: Column | str) -> Column:
    """Bytes decoded as Windows-1252."""
    return cp1252_from_latin1(latin1_text(raw))


def count_chars_in_range(text: Column | str, low: int, high: int) -> Column:
    """How many characters of ``text`` lie between two code points, inclusive."""
    text = _col(text)
    pattern = f"[\\x{{{low:04X}}}-\\x{{{high:04X}}}]"
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
