"""Column expressions for tokens, keyword matching and the text layouts.

Everything here but the consuming counts is built from Spark's own
expressions, so the work stays inside the JVM and, where Spark allows it,
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens: space, tab, LF, CR and FF.
# Vertical tab, no-break space and other Unicode spaces are token characters.
TOKEN_DELIMITERS = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Unicode White_Space, used to reject keywords that can never match a token.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def last_segment(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def is_hidden_path(path: Column) -> Column:
    """True when the file name starts with '_' or '.', as Hadoop and Spark skip them."""
    return last_segment(path).rlike(r"^[_.]")


def folder_of(path: Column) -> Column:
    """The path up to, not including, its last '/'."""
    return F.regexp_extract(path, r"(?s)^(.*)/[^/]*\z", 1)


def lower_text(text: Column) -> Column:
    """Locale-independent Unicode full lower-case mapping ('İ' becomes 'i' + U+0307)."""
    return F.lower(text)


def tokens(text: Column) -> Column:
    """array<string> of the maximal runs of non-delimiter characters, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def contains_literal(text: Column, keyword: str | Column) -> Column:
    """Literal substring test; regex characters in the keyword have no meaning."""
    kw = F.lit(keyword) if isinstance(keyword, str) else keyword
    return F.instr(text, kw) > 0


# Beyond so many keywords a test for each costs more than it spares the keyword finder.
TESTED_KEYWORDS = 200


def may_hold_any(text: Column, keywords: Sequence[str]) -> Column:
    """False only where the text holds none of the keywords, as far as generated code can tell cheaply."""
    return contains_any(text, keywords) if len(keywords) <= TESTED_KEYWORDS else text.isNotNull()


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """True when the text contains at least one of the keywords literally."""
    cond = F.lit(False)
    for kw in keywords:
        cond = cond | contains_literal(text, kw)
    return cond


def plain_count(text: Column, keyword: str) -> Column:
    """Non-overlapping occurrences found scanning left to right.

    ``replace`` removes exactly those occurrences, so the lost length divided
    by the keyword's length is the count.  Null text counts 0.
    """
    k = len(keyword)
    lost = F.length(text) - F.length(F.replace(text, F.lit(keyword), F.lit("")))
    return F.coalesce(F.floor(lost / F.lit(k)).cast("long"), F.lit(0).cast("long"))


def line_plain_counts(lower_line: Column, keywords: Sequence[str]) -> Column:
    """array<bigint> of independent (non-consuming) hits per keyword in one line."""
    return F.array(*[plain_count(lower_line, k) for k in keywords])


def literal_regex(text: str) -> str:
    """A Java regex matching ``text`` literally: every non-alphanumeric is a code-point escape."""
    return "".join(c if c.isascii() and c.isalnum() else "\\x{%x}" % ord(c) for c in text)


def strip_one_cr(line: Column) -> Column:
    """Drops one trailing CR, as text files with CRLF ends leave it."""
    return F.regexp_replace(line, r"\r\z", "")


def split_first_tab(line: Column) -> tuple[Column, Column]:
    """(key, value): the text before the first tab, and everything after it or null."""
    has_tab = F.instr(line, "\t") > 0
    key = F.when(has_tab, F.substring_index(line, "\t", 1)).otherwise(line)
    value = F.when(has_tab, _after_first(line, "\t"))
    return key, value


def _after_first(text: Column, sep: str) -> Column:
    return F.substring(text, F.instr(text, sep) + len(sep), F.lit(2**31 - 1))


def split_last(text: Column, sep: str) -> tuple[Column, Column]:
    """(head, tail) around the last ``sep``; head is null when there is no ``sep``."""
    pattern = "(?s)^(.*)" + literal_regex(sep) + "(.*)\\z"
    has = F.instr(text, sep) > 0
    head = F.when(has, F.regexp_extract(text, pattern, 1))
    tail = F.when(has, F.regexp_extract(text, pattern, 2)).otherwise(text)
    return head, tail


def format_count_key(doc_id: Column, keyword: Column) -> Column:
    """'<doc_id>/<keyword>', nothing escaped."""
    return F.concat(doc_id, F.lit("/"), keyword)


def format_count_label(keyword: Column, n: Column) -> Column:
    """'<keyword>-<n>' with n in plain decimal."""
    return F.concat(keyword, F.lit("-"), n.cast("string"))


def ascii_digits(text: Column) -> Column:
    return text.rlike(r"^[0-9]+\z")


def parse_long(text: Column) -> Column:
    """Decimal digits to bigint, null when empty, not digits or beyond 64 bits."""
    return F.when(ascii_digits(text), text.try_cast("long"))
