"""Detect license statements using ordered signature rules.

Texts are tokenized into words: runs of digits, letters and non-ASCII characters, with A to Z lowercased. One lookup
per word finds the keywords in a text, and only the regular expressions for those keywords are evaluated. Overlapping
detections are resolved by priority and containment: "Lesser General Public License" does not also count as "General
Public License", and "not licensed under the MIT license" does not count as a license.

The scan is a single pass with no shuffle. Signatures are defined in ``license_rules.txt``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartferry.llm.blocks import ALPHANUMERIC, TextBlock, lengths_to_offsets
from cartferry.llm.columns import sanitize_text
from cartferry.llm.kernels import with_kernel_columns

# Label for signatures that are only used to suppress other matches.
NO_LICENSE = "none"

_SCHEMA = (
    "n_words long, detections array<struct<first_word long, end_word long, rule int, kind string, label string, "
    "confidence double, suppressed boolean>>"
)


class Signature(NamedTuple):
    """A license detection rule.

    ``pattern`` matches whole words joined by single spaces, and every match must contain the word ``keyword``.
    """

    kind: str
    priority: int
    confidence: float
    label: str
    keyword: str
    pattern: str


class Match(NamedTuple):
    first_word: int
    end_word: int
    rule: int


def parse_signatures(text: str) -> list[Signature]:
    """Parse signatures in the format documented in ``license_rules.txt``."""
    signatures = []
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            kind, priority, confidence = line.strip("[]").split()
        elif line and not line.startswith("#"):
            signatures.append(
                Signature(
                    kind, int(priority), float(confidence), *line.split(maxsplit=2)
                )
            )
    return signatures


def load_default_signatures() -> list[Signature]:
    return parse_signatures(
        (resources.files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
    )


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``licenses`` (sorted labels) and ``score`` (their highest confidence).

    Detections are in text order and span the zero-based word range ``[first_word, end_word)``. Suppressed detections
    are included but do not contribute to ``licenses`` or ``score``. A null or empty text has no detections and a
    score of 0. Texts are never truncated.
    """
    scanner = LicenseScanner(
        load_default_signatures() if signatures is None else signatures
    )
    scanned_df = with_kernel_columns(docs, sanitize_text(text_column), scanner, _SCHEMA)
    accepted = F.filter(
        "detections",
        lambda match: ~match["suppressed"] & (match["label"] != NO_LICENSE),
    )
    score = F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0))
    return scanned_df.withColumns(
        {"licenses": F.array_sort(F.array_distinct(accepted["label"])), "score": score}
    )


class LicenseScanner:
    """Kernel that matches compiled signatures, using a keyword index to select the rules to evaluate."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = list(signatures)
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )".encode())
            for signature in signatures
        ]
        index: dict[bytes, list[int]] = {}
        for rule_id, signature in enumerate(signatures):
            index.setdefault(signature.keyword.encode(), []).append(rule_id)
        self._keywords = pa.array(list(index), pa.large_binary())
        self._rules_of_keyword = list(index.values())

    def __call__(self, texts: pa.Array) -> dict:
        words = TextBlock.of(texts).lower().words(ALPHANUMERIC)
        kw_ids = pc.index_in(words.strings, self._keywords).fill_null(-1).to_numpy()
        rules_by_text: dict[int, set[int]] = {}
        for text_idx, kw_id in set(
            zip(words.owners()[kw_ids >= 0].tolist(), kw_ids[kw_ids >= 0].tolist())
        ):
            rules_by_text.setdefault(text_idx, set()).update(
                self._rules_of_keyword[kw_id]
            )
        detections: list[list[tuple]] = [[] for _ in range(len(texts))]
        for text_idx, rule_ids in rules_by_text.items():
            detections[text_idx] = self._resolved(
                list(self._matches(words.of_text(text_idx), rule_ids))
            )
        return {"n_words": words.per_text(), "detections": detections}

    def _matches(self, words: list[bytes], rule_ids: set[int]) -> Iterator[Match]:
        padded_text = b" ".join([b"", *words, b""])
        space_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        for rule_id in rule_ids:
            for match in self._patterns[rule_id].finditer(padded_text):
                yield Match(
                    *np.searchsorted(space_offsets, match.span()).tolist(), rule_id
                )

    def _resolved(self, matches: list[Match]) -> list[tuple]:
        accepted = resolve_overlapping_matches(
            matches, [signature.priority for signature in self._signatures]
        )
        match_rules = (
            (match, self._signatures[match.rule]) for match in sorted(matches)
        )
        return [
            (*match, rule.kind, rule.label, rule.confidence, match not in accepted)
            for match, rule in match_rules
        ]


def resolve_overlapping_matches(
    matches: Sequence[Match], priorities: Sequence[int]
) -> set[Match]:
    """Select non-overlapping matches, given the priority of each rule.

    A match contained in a longer one is discarded regardless of priority. The rest are selected greedily by priority,
    then length, then rule order, skipping any that overlap an already accepted match.
    """
    outermost, enclosing_span = [], (0, 0)
    for match in sorted(matches, key=lambda match: (match.first_word, -match.end_word)):
        if match.end_word > enclosing_span[1]:
            enclosing_span = match[:2]
        if match[:2] == enclosing_span:
            outermost.append(match)

    def sort_key(match: Match) -> tuple[int, ...]:
        return (
            -priorities[match.rule],
            match.first_word - match.end_word,
            match.rule,
            match.first_word,
        )

    accepted, covered_positions = set(), set()
    for match in sorted(outermost, key=sort_key):
        if covered_positions.isdisjoint(
            positions := range(match.first_word, match.end_word)
        ):
            accepted.add(match)
            covered_positions.update(positions)
    return accepted
