"""Document fingerprints from closed syncmers (Edgar, 2021), built from native Spark SQL expressions without UDFs.

Each text is split into tokens. A k-mer of tokens is a closed syncmer if its s-mer with the smallest hash is
its first or its last. Selection depends only on the k-mer, so a passage yields the same anchors at any
position. Every k - s consecutive k-mers contain a syncmer, so any shared passage of 2k - s - 1 tokens is
detected. With the defaults, ``anchor_similarity`` is guaranteed to detect a shared passage of 5 tokens.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a word in an alphabetic script (split up if very long), or a single character in any other script.
TOKEN_PATTERN = r"[\x21-߿]{1,32}|[^\x20\x09-\x0D]"
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


def fingerprint_documents(documents: DataFrame, k: int = 4, s: int = 2) -> DataFrame:
    """Add the columns ``anchors`` (see ``syncmer_anchors``) and ``fingerprint`` (16 hex digits per anchor).

    A fingerprint depends only on the full text of its own row, so equal texts have equal fingerprints.
    """
    hex_anchors = F.transform("anchors", lambda anchor: F.lpad(F.hex(anchor), 16, "0"))
    anchored_df = documents.withColumn("anchors", syncmer_anchors(F.col("text"), k, s))
    return anchored_df.withColumn("fingerprint", F.array_join(hex_anchors, ""))


def syncmer_anchors(text: Column, k: int = 4, s: int = 2) -> Column:
    """Return a text's closed syncmers in order, each a bigint of 32 k-mer hash bits followed by the position.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. A text with no syncmer, such as a
    short, empty or null one, falls back to a single anchor for the whole text.
    """
    if not 0 < s < k:
        raise ValueError("s must lie between 0 and k")

    def build_anchors(tokens: Column) -> Column:
        def hash_at(start: Column, width: int) -> Column:
            return F.xxhash64(*_window(tokens, start, width))

        def window_starts(width: int) -> Column:
            return F.sequence(F.lit(0), F.size(tokens) - width)

        def find_syncmers(smer_hashes: Column) -> Column:
            return F.filter(
                window_starts(k),
                lambda start: _has_minimum_at_edge(
                    _window(smer_hashes, start, k - s + 1)
                ),
            )

        syncmer_starts = F.when(
            F.size(tokens) >= k,
            _bind_once(
                F.transform(window_starts(s), lambda start: hash_at(start, s)),
                find_syncmers,
            ),
        )
        anchors = F.transform(
            syncmer_starts, lambda start: _pack_anchor(hash_at(start, k), start)
        )
        fallback = F.array(_pack_anchor(F.xxhash64(tokens), F.lit(0)))
        return _bind_once(
            anchors, lambda arr: F.when(F.size(arr) > 0, arr).otherwise(fallback)
        )

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)
    return _bind_once(F.transform(words, lambda word: F.xxhash64(word)), build_anchors)


def anchor_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient, from 0 to 1, of two texts' anchors, compared by content and position.

    Each anchor contributes a content feature and a position feature. Position is the distance to the previous
    anchor, so moving a passage does not change it; it matches for two consecutive anchors with the same
    spacing, or for the same first anchor. Features are deduplicated within each text.

    One shared anchor is enough, so texts that share 2k - s - 1 consecutive tokens always score above 0. A
    shorter passage may be missed.
    """

    def dice_coefficient(features: Column) -> Column:
        return (
            2
            * F.size(F.array_intersect(features[0], features[1]))
            / (F.size(features[0]) + F.size(features[1]))
        )

    return _bind_once(
        F.array(
            _bind_once(left, _anchor_features), _bind_once(right, _anchor_features)
        ),
        dice_coefficient,
    )


def _anchor_features(anchors: Column) -> Column:
    """Return each anchor's content hash, plus a hash combining it with the previous anchor and their distance."""

    def hash_with_previous(anchor: Column, index: Column) -> Column:
        previous = F.get(anchors, index - 1)
        distance = anchor.bitwiseAND(POSITION_MASK) - previous.bitwiseAND(POSITION_MASK)
        return F.xxhash64(
            F.shiftright(anchor, POSITION_BITS),
            F.shiftright(previous, POSITION_BITS),
            distance,
        )

    content_hashes = F.transform(
        anchors, lambda anchor: F.shiftright(anchor, POSITION_BITS)
    )
    return F.array_union(content_hashes, F.transform(anchors, hash_with_previous))


def _window(values: Column, start: Column, width: int) -> list[Column]:
    return [values[start], *(values[start + offset] for offset in range(1, width))]


def _has_minimum_at_edge(hashes: list[Column]) -> Column:
    return F.least(hashes[0], hashes[-1]) == F.least(*hashes)


def _pack_anchor(content_hash: Column, position: Column) -> Column:
    return content_hash.bitwiseAND(~POSITION_MASK).bitwiseOR(position.cast("bigint"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), func)[0]
