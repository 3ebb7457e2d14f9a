"""Finding all keywords of a list in a text in one pass, however long the list is."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick


class KeywordFinder:
    """An Aho-Corasick automaton over a keyword list."""

    def __init__(self, keywords: tuple[str, ...]):
        self.keywords = keywords
        self.encoded = [k.encode() for k in keywords]
        self.width = max(map(len, self.encoded), default=1)
        self.automaton = ahocorasick.Automaton()
        for i, keyword in enumerate(keywords):
            self.automaton.add_word(keyword, (i, len(keyword)))
        self.automaton.make_automaton()

    def present(self, text: str) -> set[int]:
        """The places in the list of all keywords that stand in the text."""
        return {i for _, (i, _) in self.automaton.iter(text)}

    def hits(self, text: str) -> dict[int, list[int]]:
        """For each keyword in the text, by its place in the list: where its occurrences start.

        A keyword's occurrences don't overlap each other and are taken from
        the left; those of different keywords may overlap.
        """
        found: dict[int, list[int]] = {}
        for end, (i, size) in self.automaton.iter(text):
            starts = found.setdefault(i, [])
            if not starts or end - size >= starts[-1] + size - 1:
                starts.append(end - size + 1)
        return found


@lru_cache(maxsize=8)
def keyword_finder(keywords: tuple[str, ...]) -> KeywordFinder:
    """One finder for each list in a Python process."""
    return KeywordFinder(keywords)
