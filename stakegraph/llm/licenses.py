"""Detects licence statements using prioritised regex rules and an Aho-Corasick keyword prefilter."""

from __future__ import annotations

import bisect
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegraph.llm.corpus import Columns, add_computed_columns
from stakegraph.llm.license_rules import RULES, Rule
from stakegraph.llm.texts import Texts

DETECTION_SCHEMA = "struct<label: string, start: bigint, end: bigint, confidence: double, base: boolean>"


class Match(NamedTuple):
    """A match over the word range ``[start, end)``. ``rule`` is the rule index; lower indices take priority."""

    start: int
    end: int
    rule: int


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``n_words``, the ``detections`` in text order, their sorted distinct ``labels``, and a ``score``.

    Each detection has a ``label``, the word offsets ``start`` and ``end``, the rule's ``confidence`` and a flag
    for ``base`` rules. Words are runs of digits, letters and non-ASCII characters. The score is the maximum
    confidence. Null or empty text has no words, no detections and a score of 0. Each row is scanned in full
    and independently, so ids and duplicate rows do not affect the result.
    """
    broadcast_scanner = documents.sparkSession.sparkContext.broadcast(
        LicenseScanner(rules)
    )
    schema = f"n_words bigint, detections array<{DETECTION_SCHEMA}>"
    scanned_df = add_computed_columns(
        documents, lambda texts: broadcast_scanner.value.scan(texts), schema
    )
    score = F.coalesce(F.array_max("detections.confidence"), F.lit(0.0))
    return scanned_df.withColumns(
        {"labels": distinct_labels(F.col("detections")), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    return F.sort_array(F.array_distinct(detections["label"]))


def suppress_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Drop matches nested inside another, then those that overlap a retained match of higher priority."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rule)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    selected, covered_words = [], set()
    for match in sorted(outermost, key=lambda match: match.rule):
        if covered_words.isdisjoint(word_range := range(match.start, match.end)):
            covered_words.update(word_range)
            selected.append(match)
    return selected


class LicenseScanner:
    """Applies licence rules on the executors, compiling them lazily on first use."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = tuple(rules)

    def scan(self, texts: Texts) -> Columns:
        texts = texts.lower()
        words, spans = texts.words(_word_byte_mask(texts))
        content = words.data.tobytes()
        row_offsets = words.offsets[spans.offsets].tolist()
        candidate_rules = defaultdict(set)
        # Latin-1 maps each byte to one character, and the leading space lets a keyword match at the first word.
        for end_index, rule_indices in self._keywords.iter(
            " " + content.decode("latin-1")
        ):
            candidate_rules[bisect.bisect_right(row_offsets, end_index - 1) - 1].update(
                rule_indices
            )
        detections = [[] for _ in range(len(texts))]
        for row, rule_indices in candidate_rules.items():
            detections[row] = self._detect(
                content[row_offsets[row] : row_offsets[row + 1]].decode(
                    errors="replace"
                ),
                rule_indices,
            )
        return {"n_words": spans.counts, "detections": detections}

    def _detect(self, text: str, rule_indices: Iterable[int]) -> list[tuple]:
        char_spans = [
            (*match.span(match.lastindex or 0), rule_index)
            for rule_index in rule_indices
            for match in self._patterns[rule_index].finditer(text)
        ]
        space_offsets = (
            np.flatnonzero(
                np.frombuffer(text.encode("utf-32-le"), "<u4") == ord(" ")
            ).tolist()
            if char_spans
            else []
        )
        matches = [
            Match(
                bisect.bisect_left(space_offsets, start),
                bisect.bisect_left(space_offsets, end) + 1,
                rule_index,
            )
            for start, end, rule_index in char_spans
        ]
        base_matches = [match for match in matches if self._rules[match.rule].base]
        non_base_matches = suppress_overlaps(
            match for match in matches if not self._rules[match.rule].base
        )
        selected = [
            (self._rules[rule_index], start, end)
            for start, end, rule_index in sorted(base_matches + non_base_matches)
        ]
        return [
            (rule.label, start, end, rule.confidence, rule.base)
            for rule, start, end in selected
        ]

    @cached_property
    def _keywords(self) -> ahocorasick.Automaton:
        """Automaton that finds all keywords in a single pass and maps each one to its rule indices."""
        automaton = ahocorasick.Automaton()
        for rule_index, rule in enumerate(self._rules):
            keyword = " " + rule.keyword.encode().decode("latin-1")
            automaton.add_word(keyword, (*automaton.get(keyword, ()), rule_index))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _patterns(self) -> list[re.Pattern]:
        return [
            re.compile(f"(?<![^ ])(?:{rule.pattern})(?=[+]? )") for rule in self._rules
        ]


def _word_byte_mask(texts: Texts) -> np.ndarray:
    """Return a mask of the word bytes in lowercased text, including a ``+`` that follows a digit and ends a word."""
    is_digit = texts.between("0", "9")
    in_word = np.append(
        texts.between("a", "z") | is_digit | (texts.data >= 0x80), False
    )
    plus_offsets = np.setdiff1d(np.flatnonzero(texts.data == ord("+")), texts.offsets)
    in_word[plus_offsets] = is_digit[plus_offsets - 1] & (
        ~in_word[plus_offsets + 1] | np.isin(plus_offsets + 1, texts.offsets)
    )
    return in_word[:-1]
