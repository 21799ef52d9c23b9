"""Find licenses named or quoted in texts, by an ordered list of signature patterns.

Texts are reduced to lower-case words joined by single spaces.  Each rule of
license_rules.txt has a keyword; its pattern is tried only on texts that hold
the keyword, so most texts cost a few substring searches.  Where detections
overlap, one that lies inside a detection of an earlier rule is dropped: a
license text quoted in full is not reported again by its name, nor "GPL 3.0" as
plain "GPL".

Four plain phrases are looked up beside the rules, and their labels always
stay, so that the places counted do not depend on the rules.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from pkgutil import get_data

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.common import small_batches

#: Labels of the phrases that are counted by place.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Lower-cases A to Z and turns all other ASCII characters but digits and letters into spaces.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def stored_rules() -> list[tuple[str, str, str]]:
    """(label, keyword, pattern) of every rule, highest priority first."""
    lines = get_data(__package__, "license_rules.txt").decode().splitlines()
    return [tuple(line.split("  ", 2)) for line in lines if line and not line.startswith("#")]


def _whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rb"(?<![^ ])(?:%s)(?![^ ])" % pattern.encode())


@cache
def _compiled(rules: tuple[tuple[str, str, str], ...]) -> tuple[list, list, list[bytes]]:
    tried = [(label, keyword.encode(), _whole_words(pattern)) for label, keyword, pattern in rules]
    phrases = [(label, _whole_words(phrase)) for phrase, label in PHRASES.items()]
    # Every phrase contains one of the last two, whatever the rules are.
    return tried, phrases, sorted({keyword for _, keyword, _ in tried} | {b"licen", b"cc"})


def outermost(found: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """The (start, end, priority) detections that lie inside no detection of a smaller priority number.

    Only detections that reach the current place are compared, so the time grows with the number found.
    """
    reaching: list[tuple[int, int, int]] = []
    for start, end, priority in sorted(found, key=lambda d: (d[0], -d[1], d[2])):
        reaching = [d for d in reaching if d[1] > start]
        if not any(d[1] >= end and d[2] < priority for d in reaching):
            yield start, end, priority
        reaching.append((start, end, priority))


def scan(text: bytes, rules: tuple[tuple[str, str, str], ...]) -> tuple[int, list[int], set[str], set[str], float]:
    """Of a UTF-8 text: words, the phrases' places, their labels, all labels, and the certainty."""
    tried, phrases, keywords = _compiled(rules)
    text = text.translate(_WORDS)
    words = text.split()
    present = {keyword for keyword in keywords if keyword in text}
    if not present:
        return len(words), [], set(), set(), 0.0
    text = b" ".join(words)
    starts = sorted((match.start(), label) for label, phrase in phrases for match in phrase.finditer(text))
    places, at, word = [], 0, 0
    for start, _ in starts:
        word += text.count(b" ", at, start)
        at = start
        places.append(word)
    found = [
        (match.start(), match.end(), priority)
        for priority, (_, keyword, pattern) in enumerate(tried)
        if keyword in present
        for match in pattern.finditer(text)
    ]
    kept = [*outermost(found)]
    longest = max((text.count(b" ", start, end) + 1 for start, end, _ in kept), default=0)
    base = {label for _, label in starts}
    return len(words), places, base, base | {tried[priority][0] for _, _, priority in kept}, longest / (longest + 1)


def license_report(docs: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """Licenses found in each document's whole text.

    n_words counts words of ASCII letters, digits and other characters beyond
    ASCII; n_base the places of the phrases in PHRASES, whose first and last
    start are first_word and last_word (null without any); base_labels and
    labels are sorted and joined by commas.  score is n / (n + 1) for a longest
    detection of n words, and 0 without one.  Null and empty texts have no words.  One row comes
    back per input row, repeated rows included; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    ordered = tuple(stored_rules() if rules is None else rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scan(text or b"", ordered) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for n, *_ in found], pa.int64()),
                    pa.array([len(places) for _, places, *_ in found], pa.int64()),
                    pa.array([places[0] if places else None for _, places, *_ in found], pa.int64()),
                    pa.array([places[-1] if places else None for _, places, *_ in found], pa.int64()),
                    pa.array([",".join(sorted(base)) for _, _, base, _, _ in found]),
                    pa.array([",".join(sorted(labels)) for _, _, _, labels, _ in found]),
                    pa.array([score for *_, score in found], pa.float64()),
                ],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
