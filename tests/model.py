"""Plain-Python models of the counting rules, used to check the Spark plans."""

from __future__ import annotations

import re
from collections import defaultdict

_TOKEN = re.compile(r"[^ \t\n\r\f]+")


def consume_token(token: str, keywords: list[str]) -> list[int]:
    """For each keyword in order: count and delete the leftmost occurrence while one remains."""
    out = []
    for kw in keywords:
        n = 0
        while True:
            i = token.find(kw)
            if i < 0:
                break
            token = token[:i] + token[i + len(kw):]
            n += 1
        out.append(n)
    return out


def plain_line(line: str, keywords: list[str]) -> list[int]:
    return [line.count(kw) for kw in keywords]


def hidden(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return name.startswith("_") or name.startswith(".")


def distinct_lines(rows):
    """rows of (file_path, byte_offset, line) -> {(doc, off): line} for non-hidden files."""
    out = {}
    for fp, off, line in rows:
        if hidden(fp):
            continue
        out[(fp, off)] = line
    return out


def document_counts(rows, keywords: list[str], consuming: bool = True) -> dict[tuple[str, str], int]:
    totals: dict[tuple[str, str], int] = defaultdict(int)
    for (doc, _), line in distinct_lines(rows).items():
        if line is None:
            continue
        low = line.lower()
        if consuming:
            for tok in _TOKEN.findall(low):
                for kw, n in zip(keywords, consume_token(tok, keywords)):
                    if n:
                        totals[(doc, kw)] += n
        else:
            for kw, n in zip(keywords, plain_line(low, keywords)):
                if n:
                    totals[(doc, kw)] += n
    return dict(totals)
