"""Text column expressions for cleaning, standardizing, repairing and splitting.

Everything that Java regular expressions can express stays JVM-side; only
HTML character-reference decoding and Unicode normalization, which Spark has
no built-in for, run in Python on Arrow batches, a few texts at a time.
"""

from __future__ import annotations

import html
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Corpus markup rules, applied in this order as literal substring replacements
# (entity patterns deliberately lack the leading '&').
MARKUP_REPLACEMENTS = [
    ("#39;", "'"),
    ("amp;", "&"),
    ("#146;", "'"),
    ("nbsp;", " "),
    ("#36;", "$"),
    ("\\n", "\n"),
    ("quot;", "'"),
    ("<br />", "\n"),
    ('\\"', '"'),
    ("<unk>", "u_n"),
    (" @.@ ", "."),
    (" @-@ ", "-"),
]

# Mis-decoded UTF-8 sequences and their intended characters, in this order.
MOJIBAKE_REPLACEMENTS = [
    ("â€™", "’"),
    ("â€˜", "‘"),
    ("â€œ", "“"),
    ("â€”", "—"),
    ("â€“", "–"),
    ("Ã©", "é"),
]

# Runs of one character that the causal transformer's tokenizer pads with spaces.
PAD_RUN_PATTERN = r"""(([\-~!";?+,)(\\/*\[\]}{|_])\2*)"""

# A token: a run of letters, marks and numbers, or one other non-space char.
TOKEN_PATTERN = r"(?U)[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]"

# A sentence boundary: white space right after '.', '!' or '?'.
SENTENCE_BREAK = r"(?U)(?<=[.!?])\s+"

CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F]"


def _replace(c: Column, search: str, repl: str) -> Column:
    return F.replace(c, F.lit(search), F.lit(repl))


def map_slices(batches: Iterator[pa.Array], convert, rows: int = 500) -> Iterator[pa.Array]:
    """``convert`` applied to up to ``rows`` values at a time; each result is handed on before the next is made."""
    for values in batches:
        for start in range(0, len(values), rows):
            yield convert(values.slice(start, rows))


@F.arrow_udf(T.StringType())
def html_unescape(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decode HTML5 character references (named, decimal and hex)."""
    def one(t):
        return t if t is None or "&" not in t else html.unescape(t)
    return map_slices(batches, lambda some: pa.array([one(t) for t in some.to_pylist()], pa.string()))


@F.arrow_udf(T.StringType())
def nfc(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Unicode NFC normalization."""
    def one(t):
        if t is None or t.isascii() or unicodedata.is_normalized("NFC", t):
            return t
        return unicodedata.normalize("NFC", t)
    return map_slices(batches, lambda some: pa.array([one(t) for t in some.to_pylist()], pa.string()))


def replace_markup(c: Column) -> Column:
    """The literal corpus markup rules, in order, then spaces around backslashes."""
    for search, repl in MARKUP_REPLACEMENTS:
        c = _replace(c, search, repl)
    return _replace(c, "\\", " \\ ")


def collapse_spaces(c: Column) -> Column:
    return F.regexp_replace(c, " {2,}", " ")


def clean_markup(c: Column) -> Column:
    """The corpus markup rules, HTML decoding, then one space for space runs."""
    return collapse_spaces(html_unescape(replace_markup(c)))


def standardize(c: Column) -> Column:
    """Fold dashes, pad punctuation runs and normalize white space."""
    c = F.translate(c, "—–―", "---")
    c = _replace(c, "…", "...")
    c = _replace(c, "´", "'")
    c = _replace(c, "<br /><br />", "")
    c = F.regexp_replace(c, PAD_RUN_PATTERN, " $1 ")
    c = F.regexp_replace(c, r"(?U)\s*\n\s*", "\n")
    c = F.regexp_replace(c, r"(?U)[^\S\n]+", " ")
    c = _replace(c, "\n", " \n ")
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def repair_pre_nfc(c: Column) -> Column:
    for search, repl in MOJIBAKE_REPLACEMENTS:
        c = _replace(c, search, repl)
    c = F.translate(c, "‘’“”", "''\"\"")
    c = _replace(c, "\r\n", "\n")
    c = _replace(c, "\r", "\n")
    return F.regexp_replace(c, CONTROL_CHARS, "")


def repair(c: Column) -> Column:
    """Mojibake, curly quotes, line ends, control characters, then NFC."""
    return nfc(repair_pre_nfc(c))


def tokens(c: Column) -> Column:
    """Lower-cased word and punctuation tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 0)


def trim_unicode(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def sentences(c: Column, newline_as_space: bool = True) -> Column:
    """Trimmed, non-empty sentences of a text, in order."""
    text = _replace(c, "\n", " " if newline_as_space else "")
    parts = F.split(text, SENTENCE_BREAK, -1)
    trimmed = F.transform(parts, trim_unicode)
    return F.filter(trimmed, lambda s: F.length(s) > 0)


def has_visible(c: Column) -> Column:
    """True when a text holds any non-white-space character."""
    return c.rlike(r"(?U)\S")
