"""Per-document statistics used by the quality rules. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stakegraph.llm.corpus import PORTION_BYTES, Columns, add_computed_columns
from stakegraph.llm.texts import (
    Spans,
    Texts,
    coverage_mask,
    lengths_to_offsets,
    segment_sums,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters that are among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in windows of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_capitals": "letters A to Z",
    "n_non_letters": "ASCII digits, punctuation and controls in words",
    "n_letterless_words": "words made of those alone",
    "n_stutters": "words that equal the word before them",
}


def add_rule_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over each full text. All are 0 for a null or empty text."""
    return add_computed_columns(
        documents, _count, ", ".join(f"{name} bigint" for name in STATISTICS)
    )


def _count(texts: Texts) -> Columns:
    """Compute the statistics, processing long texts in chunks and keeping only word ids to detect repetition."""
    totals, word_chunks = Counter(), []
    for chunk, in_word in texts.pieces(~texts.is_space(), 2 * PORTION_BYTES):
        words, spans = chunk.words(in_word)
        totals.update(_count_characters(chunk, in_word, spans))
        word_chunks.append(words.to_arrow())
    offsets = lengths_to_offsets(totals["n_words"])
    word_ids = _factorize_per_text(word_chunks, totals["n_words"])
    del word_chunks
    n_lines, n_distinct_lines = _count_lines(texts)
    return dict(totals) | {
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": segment_sums(
            _repeated_ngram_mask(word_ids, offsets), offsets
        ),
        "n_lines": n_lines,
        "n_stutters": segment_sums(np.diff(word_ids, prepend=-1) == 0, offsets),
    }


def _count_characters(texts: Texts, in_word: np.ndarray, words: Spans) -> Columns:
    non_letter_positions = np.flatnonzero(
        in_word & ~texts.lower().between("a", "z") & (texts.data < 0x80)
    )
    non_letters_by_word = np.bincount(
        np.searchsorted(words.ends, non_letter_positions, "right"), minlength=len(words)
    )
    return {
        "n_words": words.counts,
        "word_chars": segment_sums(words.lengths, words.offsets)
        - texts.count(~texts.starts_character()),
        "n_symbols": texts.count(
            reduce(np.logical_or, (texts.data == symbol for symbol in SYMBOLS))
        ),
        "n_capitals": texts.count(texts.between("A", "Z")),
        "n_non_letters": segment_sums(non_letters_by_word, words.offsets),
        "n_letterless_words": segment_sums(
            non_letters_by_word == words.lengths, words.offsets
        ),
    }


def _factorize_per_text(strings: list[pa.Array], counts: np.ndarray) -> np.ndarray:
    """Encode each distinct (text, string) pair as a 0-based id. ``counts`` is the number of strings per text."""
    encoded = pa.chunked_array(strings).dictionary_encode().chunks
    composite_keys = np.repeat(np.arange(len(counts)) << 32, counts)
    composite_keys += np.concatenate(
        [np.empty(0, np.int32), *(chunk.indices.to_numpy() for chunk in encoded)]
    )
    return pa.array(composite_keys).dictionary_encode().indices.to_numpy()


def _count_lines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    lines, spans = texts.words(texts.data != ord("\n"))
    has_word = np.logical_or.reduceat(~lines.is_space(), lines.offsets[:-1])
    is_first = np.zeros(len(spans), bool)
    is_first[
        np.unique(
            _factorize_per_text([lines.to_arrow()], spans.counts), return_index=True
        )[1]
    ] = True
    return segment_sums(has_word, spans.offsets), segment_sums(
        has_word & is_first, spans.offsets
    )


def _repeated_ngram_mask(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in repeated n-grams. N-grams are extended word by word and pruned once unique."""
    is_repeated = (np.bincount(word_ids) > 1)[word_ids]
    can_start = coverage_mask(
        len(word_ids),
        offsets[:-1],
        np.maximum(offsets[1:] - REPEAT_WINDOW + 1, offsets[:-1]),
    )
    for shift in range(min(REPEAT_WINDOW, len(word_ids))):
        can_start[: len(word_ids) - shift] &= is_repeated[shift:]
    starts = np.flatnonzero(can_start).astype(np.int32)
    ngram_ids = word_ids[starts]
    for shift in range(1, REPEAT_WINDOW):
        extended_keys = ngram_ids.astype(np.int64) << 32 | word_ids[starts + shift]
        starts = starts[np.argsort(extended_keys)]
        extended_keys.sort()
        is_boundary = np.ones(len(extended_keys) + 1, bool)
        is_boundary[1:-1] = extended_keys[1:] != extended_keys[:-1]
        is_duplicate = ~(is_boundary[:-1] & is_boundary[1:])
        starts = starts[is_duplicate]
        ngram_ids = np.cumsum(is_boundary[:-1], dtype=np.int32)[is_duplicate]
    return coverage_mask(len(word_ids), starts, starts + REPEAT_WINDOW)
