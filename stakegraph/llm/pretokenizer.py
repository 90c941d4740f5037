"""Pre-tokenizes texts for byte-level BPE, using a parallel prefix scan instead of a regex.

BPE merges only within a piece. A piece is an English contraction; a run of letters, numbers or other
characters, including a leading space; or a run of whitespace, excluding its last character if anything follows.
A finite automaton finds the boundaries. Each character maps to a state transition function, and function
composition is associative, so a vectorized prefix scan computes the states at all positions.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stakegraph.llm.texts import Spans, Texts

# Input symbols of the automaton: four character classes, and four refinements that depend on lookahead.
SYMBOLS = (
    LETTER,
    NUMBER,
    OTHER,
    BLANK,
    LEADING_SPACE,
    LAST_BLANK,
    SHORT_CONTRACTION,
    LONG_CONTRACTION,
) = range(8)
# States of the automaton. Each of the first four means "inside a run" of the character class with the same value.
STATES = (
    IN_LETTERS,
    IN_NUMBER,
    IN_OTHER,
    IN_BLANKS,
    AFTER_SPACE,
    ONE_TO_GO,
    TWO_TO_GO,
    BETWEEN,
) = range(8)

CONTRACTIONS = {
    SHORT_CONTRACTION: ("s", "t", "m", "d"),
    LONG_CONTRACTION: ("re", "ve", "ll"),
}
# The code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680]
WHITE_SPACE += [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SURROGATES = range(0xD800, 0xE000)


def split_pieces(texts: Texts) -> Spans:
    """Return the byte ranges of all pieces. The ranges fully cover every text, even if it is not valid UTF-8."""
    is_first_byte = texts.starts_character()
    is_first_byte[texts.offsets[:-1][texts.lengths > 0]] = True
    positions = np.flatnonzero(is_first_byte)
    is_text_start = np.zeros(len(positions) + 1, bool)
    is_text_start[np.searchsorted(positions, texts.offsets)] = True
    symbols = _classify_code_points(
        _decode_code_points(texts.data, positions), is_text_start
    )
    bounds = np.append(
        positions[_build_automaton().boundaries(symbols, is_text_start[:-1])],
        len(texts.data),
    )
    return Spans(bounds[:-1], bounds[1:], np.searchsorted(bounds, texts.offsets))


def _transition(state: int, symbol: int) -> tuple[int, bool]:
    """Return the state after a character, and whether the character starts a piece."""
    if symbol == LETTER and state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if symbol in CONTRACTIONS:
        if state in (IN_OTHER, AFTER_SPACE):
            return IN_OTHER, False
        return (ONE_TO_GO if symbol == SHORT_CONTRACTION else TWO_TO_GO), True
    if symbol in (LEADING_SPACE, LAST_BLANK):
        return (AFTER_SPACE if symbol == LEADING_SPACE else BETWEEN), True
    return symbol, state not in (symbol, AFTER_SPACE)


@dataclass(frozen=True)
class _Automaton:
    """Lookup tables over the transition functions that strings can produce. Function id ``s`` is the constant ``s``.

    The two flattened tables are indexed by ``256 * first + second``.
    """

    function_of_symbol: np.ndarray
    composition: np.ndarray
    starts_piece: np.ndarray

    def boundaries(self, symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        prefixes = self.function_of_symbol.take(symbols)
        prefixes[is_text_start] = _lookup_pair(
            self.composition, np.uint8(BETWEEN), prefixes[is_text_start]
        )
        # A constant function does not depend on earlier input, so the scan can stop once all prefixes are constant.
        stride = 1
        while prefixes.max(initial=0) >= len(STATES):
            prefixes[stride:] = _lookup_pair(
                self.composition, prefixes[:-stride], prefixes[stride:]
            )
            stride *= 2
        return is_text_start | _lookup_pair(
            self.starts_piece, np.roll(prefixes, 1), symbols
        )


def _lookup_pair(
    table: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    return table.take(first.astype(np.uint16) << 8 | second)


@cache
def _build_automaton() -> _Automaton:
    generators = [
        tuple(_transition(state, symbol)[0] for state in STATES) for symbol in SYMBOLS
    ]
    functions = list(
        dict.fromkeys([*((state,) * len(STATES) for state in STATES), *generators])
    )
    for function in functions:
        functions.extend(
            {
                tuple(generator[state] for state in function)
                for generator in generators
            }.difference(functions)
        )
    composition = np.zeros((256, 256), np.uint8)
    starts_piece = np.zeros((256, 256), bool)
    for row, first in enumerate(functions):
        for column, second in enumerate(functions):
            composition[row, column] = functions.index(
                tuple(second[state] for state in first)
            )
    starts_piece[: len(STATES), : len(SYMBOLS)] = [
        [_transition(state, symbol)[1] for symbol in SYMBOLS] for state in STATES
    ]
    generator_ids = np.array(
        [functions.index(generator) for generator in generators], np.uint8
    )
    return _Automaton(generator_ids, composition.ravel(), starts_piece.ravel())


def _decode_code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Decode the UTF-8 characters at ``positions``. A malformed sequence yields an arbitrary valid code point."""
    code_points = data[positions].astype(np.uint32)
    multibyte = np.flatnonzero(code_points >= 0xC0)
    lead_bytes = code_points[multibyte]
    n_trailing = 1 + (lead_bytes >= 0xE0).astype(np.uint32) + (lead_bytes >= 0xF0)
    decoded = lead_bytes & (0x3F >> n_trailing)
    for offset in (1, 2, 3):
        decoded = (
            decoded << 6 | data.take(positions[multibyte] + offset, mode="clip") & 0x3F
        )
    code_points[multibyte] = np.minimum(decoded >> 6 * (3 - n_trailing), sys.maxunicode)
    return code_points


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    """Map code points to input symbols. Lookahead from whitespace and apostrophes never crosses into the next text."""
    symbols = _build_char_class_table().take(code_points)
    last_blanks = np.flatnonzero(
        (symbols[:-1] == BLANK) & (symbols[1:] != BLANK) & ~is_text_start[1:-1]
    )
    symbols[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), LEADING_SPACE, LAST_BLANK
    )
    apostrophes = np.flatnonzero(code_points == ord("'"))
    for symbol, suffixes in CONTRACTIONS.items():
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = symbol
    return symbols


@cache
def _build_char_class_table() -> np.ndarray:
    """Return the character class of every code point, using Arrow's Unicode tables, which are newer than Python's."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    code_points = np.delete(np.arange(len(classes), dtype="<u4"), SURROGATES)
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = (
        Texts(data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data)))
        .to_arrow()
        .cast(pa.string())
    )
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[WHITE_SPACE] = BLANK
    return classes
