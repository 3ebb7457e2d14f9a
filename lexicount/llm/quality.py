"""Quality rules for documents, run as a cascade that stops at the first rule a document fails.

Each rule's running time and share of rejected documents are measured on a
sample. The rules then run in the order of rejections per second, so that most
bad documents are gone before the dear rules come. The order changes the work,
never the verdict: a document is kept if it passes all rules.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lexicount.llm.common import documents

SYMBOLS = "#*$%&|<>"
SAMPLE_FRACTION = 0.02
SAMPLE_ROWS = 500


class TextFacts:
    """What the rules ask about one text; each fact is worked out once, when first asked for. Null has no words."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        # bytes.split() splits at the six ASCII white-space characters and no others.
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, " \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [x for x in self.text.split("\n") if x.strip(" \t\v\f\r")]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of three that stands in the text twice or more."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        seen = Counter(windows)
        if len(seen) == len(windows):
            return 0
        covered, end = 0, 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                covered += at + 3 - max(at, end)
                end = at + 3
        return covered


@dataclass(frozen=True)
class Rule:
    """``fails`` tells whether a text breaks the rule."""

    name: str
    fails: Callable[[TextFacts], bool]


BASE_RULES = (
    Rule("short", lambda t: t.n_words < 50),
    Rule("repeats", lambda t: 100 * t.n_repeat_words > 50 * t.n_words),
)
RULES = (
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("dup_lines", lambda t: 2 * t.n_dup_lines > t.text.count("\n") + 1),
)


def plan_cascade(docs: DataFrame, rules: tuple[Rule, ...], fraction=SAMPLE_FRACTION, rows=SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second, measured on at most ``rows`` documents drawn with ``fraction``.

    Every rule is timed on fresh facts, so its cost holds all that it needs.
    Without sampled documents the order stays as given.
    """

    def measure(batches):
        for batch in batches:
            for k, rule in enumerate(rules):
                began, failed = time.thread_time(), 0
                for text in batch.column(0).to_pylist():
                    failed += bool(rule.fails(TextFacts(text)))
                yield pa.RecordBatch.from_pydict({"rule": [k], "s": [time.thread_time() - began], "failed": [failed]})

    sample = docs.select("text").sample(fraction, seed=11).limit(rows)
    sums = sample.mapInArrow(measure, "rule bigint, s double, failed bigint").groupBy("rule").sum("s", "failed")
    gain = {r[0]: r[2] / max(r[1], 1e-9) for r in sums.collect()}  # one row for each rule
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0)))


def passes(facts: TextFacts, cascade: tuple[Rule, ...]) -> bool:
    return not any(rule.fails(facts) for rule in cascade)


def quality_report(docs: DataFrame, base=BASE_RULES, rules=RULES) -> DataFrame:
    """Every document's facts and verdict: ``base_failed`` by the base rules, ``kept`` by all.

    Rows are read as they are: repeated rows are reported as often as they
    come, and null texts have no words and fail.
    """
    cascade = plan_cascade(docs, rules)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def report(batches):
        for batch in batches:
            facts = [TextFacts(t) for t in batch.column(1).to_pylist()]
            out: dict = {"doc_id": batch.column(0)}
            out |= {c: pa.array([getattr(t, c) for t in facts], pa.int64()) for c in counts}
            failed = [not passes(t, base) for t in facts]
            out["base_failed"] = pa.array(failed, pa.bool_())
            out["kept"] = pa.array([not f and passes(t, cascade) for f, t in zip(failed, facts)], pa.bool_())
            yield pa.RecordBatch.from_pydict(out)

    columns = ", ".join(f"{c} bigint" for c in ("doc_id", *counts))
    return docs.select("doc_id", "text").mapInArrow(report, f"{columns}, base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, rules=BASE_RULES + RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns."""
    cascade = plan_cascade(docs, rules)

    def keep(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).to_pylist()
            yield batch.filter(pa.array([passes(TextFacts(t), cascade) for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is fit for training."""
    return quality_report(documents(spark, tables_dir))
