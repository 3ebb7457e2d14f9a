"""Token ids of whole texts with a public tokenizer file.

``TextEncoder`` serves any BPE tokenizer that never merges across white space;
``ByteEncoder`` serves byte-level BPE files, faster and without a cache.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain, islice
from string import punctuation

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPACE = "\t-\r \x85\xa0  -     　"
"""The characters with Unicode's White_Space property, as the tokenizers' patterns see them."""

WORDS = re.compile(f"[^{SPACE}]+")
SPACED_WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-\u012f\u0131-\u024f]+").fullmatch
"""Matches words of composed Latin letters, which only need lower-casing before their merges are looked up."""

CACHED_WORDS = 400_000
SLICE_CHARS = 1_000_000
LATIN = frozenset(map(chr, (*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100))))
"""Digits and letters after which closing punctuation is cut off."""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Places(dict):
    """Numbers keys from 0 in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


def byte_characters() -> dict[int, str]:
    """The character by which byte-level files write each byte: visible Latin-1 ones as themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = sorted(set(range(256)) - set(visible))
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(other)}


class PlainWords:
    """The merges of a lower-casing tokenizer whose words end with a suffix, for many plain words in one call.

    The file's normalizer and splitter take most of the time for short words
    and have nothing to do here but to lower-case and to write bytes as characters.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        suffix = settings["model"].get("end_of_word_suffix")
        steps = [x["type"] for x in (settings["normalizer"] or {}).get("normalizers", [])]
        self.usable = bool(suffix) and steps == ["NFC", "Replace", "Lowercase"]
        if self.usable:
            settings |= {"normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "added_tokens": []}
            self.tokenizer = Tokenizer.from_str(json.dumps(settings))
            vocabulary = settings["model"]["vocab"]
            self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.closes[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self.written = {b: c for b, c in byte_characters().items() if b > 0x7F}

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, one word after the other, and each word's number of ids."""
        text = " ".join(words).lower()
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self.written)
        ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
        return ids, np.diff(np.flatnonzero(self.closes[ids]), prepend=-1)


class TextEncoder:
    """Encodes whole texts with a BPE tokenizer that never merges across white space.

    Such a tokenizer gives a text the ids of its words, one after the other,
    so each word is encoded once while it stays in the cache. Words carry the
    single space before them if the tokenizer keeps spaces. The tokenizers also
    never merge a letter or digit with punctuation, so a word's closing
    punctuation is a part by itself, and a word already met with other
    punctuation is not encoded again. A text that holds the string of a special
    token is encoded whole, as the tokenizer reads it. Memory is bounded: beyond ``CACHED_WORDS`` words the cache
    keeps the first three quarters, as frequent words come early, and forgets the rest.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        drops_space = not self.tokenizer.encode(" ", add_special_tokens=False).ids
        self.find = (WORDS if drops_space else SPACED_WORDS).findall
        self.end_id = end_id
        self.plain = PlainWords(path)
        # No word is empty, so "" stands for a document's end; part 1 has no ids and closes words without closing punctuation.
        self.words, self.parts = Places({"": 0}), Places({"": 0, None: 1})
        self.parts_of = np.array([[0, 1]], dtype=np.int32)
        self.ids, self.ends = np.array([self.end_id], dtype="<u4"), np.array([1, 1], dtype=np.int64)

    def _forget(self) -> None:
        """Cuts the cache to the words met first; parts and ids were added in the same order."""
        self.parts_of = self.parts_of[: 3 * CACHED_WORDS // 4].copy()
        n_parts = int(self.parts_of.max()) + 1
        self.words = Places(islice(self.words.items(), len(self.parts_of)))
        self.parts = Places(islice(self.parts.items(), n_parts))
        self.ends = self.ends[:n_parts].copy()
        self.ids = self.ids[: self.ends[-1]].copy()

    def _learn(self, words: list[str]) -> None:
        """Adds words, in the order of their places, and encodes those parts that are new."""
        known, part, pairs = len(self.parts), self.parts.__getitem__, []
        for w in words:
            stem = w.rstrip(punctuation)
            if len(stem) == len(w) or stem[-1:] not in LATIN:
                pairs.append((part(w), 1))
            else:
                pairs.append((part(stem), part(w[len(stem) :])))
        self.parts_of = np.concatenate([self.parts_of, np.array(pairs, dtype=np.int32)])
        # Plain parts come first, so that those encoded in one call lie side by side.
        new = list(islice(self.parts, known, None))
        is_plain = np.array([self.plain.usable and PLAIN(x) is not None for x in new], dtype=bool)
        sizes = np.zeros(len(new), dtype=np.int64)
        ids = [np.empty(0, dtype="<u4")]
        if is_plain.any():
            found, sizes[is_plain] = self.plain.encode([x for x, p in zip(new, is_plain) if p])
            ids.append(found)
        if not is_plain.all():
            others = self.tokenizer.encode_batch_fast([x for x, p in zip(new, is_plain) if not p], add_special_tokens=False)
            others = [x.ids for x in others]
            sizes[~is_plain] = [*map(len, others)]
            ids.append(np.fromiter(chain.from_iterable(others), dtype="<u4"))
        # Back to the order of the parts: a stable sort of the ids by their part's place.
        owners = np.repeat(np.concatenate([np.flatnonzero(is_plain), np.flatnonzero(~is_plain)]), np.concatenate([sizes[is_plain], sizes[~is_plain]]))
        self.ids = np.concatenate([self.ids, np.concatenate(ids)[np.argsort(owners, kind="stable")]])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids with the end id after them, as unsigned 32-bit numbers; null counts as empty."""
        whole = {k: t for k, t in enumerate(texts) if t and self.special.search(t)}
        out = self._by_words(["" if k in whole else t for k, t in enumerate(texts)])
        for k, t in whole.items():
            out[k] = np.array([*self.tokenizer.encode(t, add_special_tokens=False).ids, self.end_id], dtype="<u4")
        return out

    def _by_words(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.words) > CACHED_WORDS:
            self._forget()
        known, place = len(self.words), self.words.__getitem__
        found = [np.fromiter(map(place, [*self.find(t or ""), ""]), dtype=np.int32) for t in texts]
        if len(self.words) > known:
            self._learn(list(islice(self.words, known, None)))
        parts = self.parts_of[np.concatenate(found)].ravel()
        ends = self.ends[parts]
        sizes = ends - np.where(parts > 0, self.ends[parts - 1], 0)
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(ends - after, sizes) + np.arange(after[-1])]
        return np.split(ids, after[2 * np.cumsum([*map(len, found)]) - 1][:-1])


class ByteEncoder:
    """Encodes whole texts with a byte-level BPE file whose ids are the ranks of its merges.

    The ids are those that the ``tokenizers`` library gives for the same file.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str, end_id: int):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        byte = {c: b for b, c in byte_characters().items()}
        special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.end_id = end_id

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text's ids with the end id after them, as unsigned 32-bit numbers; null counts as empty."""
        find = self.encoding.encode_to_numpy
        return [np.append(find(t or "", allowed_special="all"), self.end_id).astype("<u4") for t in texts]


@lru_cache(maxsize=1)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """One encoder for each Python process, so that tasks in turn share its cache."""
    return TextEncoder(path, end_id)


@lru_cache(maxsize=1)
def byte_encoder(path: str, end_id: int) -> ByteEncoder:
    """One encoder for each Python process."""
    return ByteEncoder(path, end_id)


def encoded(batches, encoder: TextEncoder | ByteEncoder, slice_chars: int = SLICE_CHARS):
    """``(doc_id, ids)`` lists for Arrow batches of ``doc_id, text``, a bounded number of characters at a time."""
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        start = size = 0
        taken: list[str | None] = []
        for i in range(len(texts)):
            taken.append(texts[i].as_py())
            size += len(taken[-1] or "")
            if size >= slice_chars or i + 1 == len(texts):
                yield keys[start : i + 1], encoder.encode(taken)
                start, size, taken = i + 1, 0, []
