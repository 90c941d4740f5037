"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its inverse, using in-place rotations.

Each text is split into a prefix, a middle and a suffix, and a sentinel is inserted before each, which gives
``<P>prefix<M>middle<S>suffix``. A single rotation then moves the suffix forward:

- ``psm`` moves it before the middle, giving ``<P>prefix<S>suffix<M>middle``;
- ``spm`` moves it before the prefix, giving ``<S>suffix<P>prefix<M>middle``.

The rotation is implemented as three in-place reversals, which avoids a second copy of the text.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakegraph.llm.corpus import (
    Columns,
    add_computed_columns,
    seeded_digest,
    unique_column_name,
)
from stakegraph.llm.texts import Texts

PLAIN, PSM, SPM = "plain", "psm", "spm"
RESULT_SCHEMA = "text string, form string, n_tokens bigint, prefix_chars bigint, middle_chars bigint"
# Maximum number of bytes swapped from each end in one step of an in-place reversal.
SWAP_BYTES = 1 << 16


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to ``percent`` of the documents, using the suffix-first form for ``spm_percent`` of those.

    The split points and the form depend only on ``seed`` and ``doc_id``, so they are deterministic across runs.
    Splits fall on token boundaries. A token is a word with its leading whitespace, or the text's trailing whitespace.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    prefix_sentinel: str = "<P>"
    suffix_sentinel: str = "<S>"
    middle_sentinel: str = "<M>"

    def __post_init__(self) -> None:
        sentinels = self._sentinels
        has_nested = any(
            inner in outer for inner, outer in itertools.permutations(sentinels, 2)
        )
        proper_suffixes = {
            sentinel[start:]
            for sentinel in sentinels
            for start in range(1, len(sentinel))
        }
        if has_nested or any(
            sentinel.startswith(tuple(proper_suffixes)) for sentinel in sentinels
        ):
            raise ValueError(
                "no sentinel may contain or overlap one of the three, or texts could not be restored"
            )

    def transform(self, documents: DataFrame) -> DataFrame:
        """Apply FIM to ``text`` and add the ``form``, ``n_tokens``, ``prefix_chars`` and ``middle_chars`` columns.

        A text stays ``plain``, with null lengths, if it is not sampled, is empty or already contains a sentinel. A
        null text is treated as empty and stays null. Rows with a null id all share the same random values.
        """
        return _rewrite_text(documents, self._transform, RESULT_SCHEMA, self._draws())

    def restore(self, documents: DataFrame) -> DataFrame:
        """Restore the original ``text`` of each row based on its ``form``.

        The result is null if the form is unknown, or the text does not contain that form's sentinels exactly once each.
        """
        return _rewrite_text(documents, self._restore, "text string", F.col("form"))

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Apply FIM and, in the same pass, add a ``restored`` column rebuilt from the output text and its form."""

        def transform_and_restore(texts: Texts, digests: pa.Array) -> Columns:
            result = self._transform(texts, digests)
            return {
                **result,
                "restored": self._restore(
                    Texts.of(result["text"]), pa.array(result["form"])
                )["text"],
            }

        transformed_df = _rewrite_text(
            documents,
            transform_and_restore,
            f"{RESULT_SCHEMA}, restored string",
            self._draws(),
        )
        return transformed_df.withColumn(
            "restored", F.when(F.col("text").isNotNull(), F.col("restored"))
        )

    def rearrange(
        self, buffer: bytearray, prefix_end: int, middle_end: int, form: str
    ) -> None:
        """Convert ``buffer`` to ``psm`` or ``spm`` form in place, splitting it at the two given byte offsets."""
        prefix, suffix, middle = self._sentinels
        buffer[middle_end:middle_end] = suffix
        buffer[prefix_end:prefix_end] = middle
        buffer[:0] = prefix
        rotate_in_place(
            buffer,
            len(prefix) + prefix_end if form == PSM else 0,
            len(prefix) + len(middle) + middle_end,
        )

    def undo(self, buffer: bytearray, form: str | None) -> bool:
        """Invert ``rearrange`` in place. Return False and leave the buffer unchanged if it does not match ``form``."""
        if form not in (PSM, SPM) or any(
            buffer.count(sentinel) != 1 for sentinel in self._sentinels
        ):
            return form == PLAIN
        prefix, suffix, middle = self._sentinels
        prefix_pos, suffix_pos, middle_pos = map(buffer.find, self._sentinels)
        first_pos, second_pos = (
            (prefix_pos, suffix_pos) if form == PSM else (suffix_pos, prefix_pos)
        )
        if not 0 == first_pos < second_pos < middle_pos:
            return False
        suffix_end = middle_pos if form == PSM else prefix_pos
        rotate_in_place(buffer, suffix_pos, suffix_end)
        shift = suffix_end - suffix_pos
        for start, sentinel in (
            (len(buffer) - shift, suffix),
            (middle_pos - shift, middle),
            (0, prefix),
        ):
            del buffer[start : start + len(sentinel)]
        return True

    @property
    def _sentinels(self) -> tuple[bytes, bytes, bytes]:
        return (
            self.prefix_sentinel.encode(),
            self.suffix_sentinel.encode(),
            self.middle_sentinel.encode(),
        )

    def _draws(self) -> Column:
        return F.unhex(seeded_digest(self.seed))

    def _transform(self, texts: Texts, digests: pa.Array) -> Columns:
        rand_a, rand_b, rand_sample, rand_form = (
            Texts.of(digests)
            .data.view(">u4")
            .reshape(len(texts), -1)
            .T[:4]
            .astype(np.int64)
        )
        n_tokens, prefix_ends, middle_ends = _find_split_offsets(texts, rand_a, rand_b)
        fim_forms = np.where(rand_form % 100 < self.spm_percent, SPM, PSM)
        forms = np.where(
            (n_tokens > 0) & (rand_sample % 100 < self.percent), fim_forms, PLAIN
        ).tolist()
        buffers = _to_buffers(texts)
        sentinels = self._sentinels
        for row, (buffer, split_offsets) in enumerate(
            zip(buffers, zip(prefix_ends.tolist(), middle_ends.tolist()))
        ):
            if forms[row] == PLAIN or any(sentinel in buffer for sentinel in sentinels):
                forms[row] = PLAIN
            else:
                self.rearrange(buffer, *split_offsets, forms[row])
        # The character count of a span is its byte count minus its UTF-8 continuation bytes.
        bounds = texts.offsets[:-1] + np.stack(
            [np.zeros_like(prefix_ends), prefix_ends, middle_ends]
        )
        continuation_offsets = np.flatnonzero(~texts.starts_character())
        prefix_chars, middle_chars = np.diff(
            bounds - np.searchsorted(continuation_offsets, bounds), axis=0
        )
        is_plain = np.array(forms) == PLAIN
        return {
            "text": _to_string_array(buffers),
            "form": forms,
            "n_tokens": n_tokens,
            "prefix_chars": pa.array(prefix_chars, mask=is_plain),
            "middle_chars": pa.array(middle_chars, mask=is_plain),
        }

    def _restore(self, texts: Texts, forms: pa.Array) -> Columns:
        rows = zip(_to_buffers(texts), forms.to_pylist())
        return {
            "text": _to_string_array(
                [buffer if self.undo(buffer, form) else None for buffer, form in rows]
            )
        }


def rotate_in_place(buffer: bytearray, start: int, split: int) -> None:
    """Rotate ``buffer[start:]`` in place so that ``buffer[split:]`` comes before ``buffer[start:split]``."""
    reverse_in_place(buffer, start, split)
    reverse_in_place(buffer, split, len(buffer))
    reverse_in_place(buffer, start, len(buffer))


def reverse_in_place(buffer: bytearray, start: int, end: int) -> None:
    """Reverse ``buffer[start:end]`` in place by swapping chunks from both ends."""
    while chunk_size := min((end - start) // 2, SWAP_BYTES):
        left = slice(start, start + chunk_size)
        right = slice(end - chunk_size, end)
        buffer[left], buffer[right] = buffer[right][::-1], buffer[left][::-1]
        start, end = start + chunk_size, end - chunk_size


def _rewrite_text(
    documents: DataFrame,
    compute: Callable[..., Columns],
    schema: str,
    input_col: Column,
) -> DataFrame:
    """Add the computed columns, overwriting ``text`` but preserving its nulls."""
    has_text_col = unique_column_name(documents, "has_text")
    rewritten_df = add_computed_columns(
        documents.withColumn(has_text_col, F.col("text").isNotNull()),
        compute,
        schema,
        input_col,
    )
    return rewritten_df.withColumn(
        "text", F.when(F.col(has_text_col), F.col("text"))
    ).drop(has_text_col)


def _find_split_offsets(
    texts: Texts, rand_a: np.ndarray, rand_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's token count and its prefix and middle end byte offsets, chosen by two random values."""
    is_space = texts.is_space()
    is_boundary = np.zeros(len(is_space) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_offsets = np.searchsorted(boundaries, texts.offsets)
    n_tokens = np.diff(token_offsets)
    split_indices = np.sort(np.stack([rand_a, rand_b]) % (n_tokens + 1), axis=0)
    return n_tokens, *(
        boundaries[token_offsets[:-1] + split_indices] - texts.offsets[:-1]
    )


def _to_buffers(texts: Texts) -> list[bytearray]:
    content = memoryview(texts.data)
    return [
        bytearray(content[start:end])
        for start, end in itertools.pairwise(texts.offsets.tolist())
    ]


def _to_string_array(buffers: list[bytearray | None]) -> pa.Array:
    """Build an Arrow string array without validating the bytes, so that invalid UTF-8 also round-trips."""
    return pa.array(buffers, pa.binary()).view(pa.string())
