"""Line-level deduplication: keeps boilerplate lines, such as menus and footers, in only one document."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakegraph.llm.corpus import (
    KEY,
    NULL_ID_SENTINEL,
    join_by_document_key,
    document_key,
    unique_column_name,
    text_or_empty,
)
from stakegraph.plans.joins import SALT_COLUMN, HotKeys
from stakegraph.plans.sized import Sized, save


def drop_common_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A to Z. A line is common if it has at
    least ``min_chars`` code points and occurs under at least ``min_documents`` distinct ids. It is retained
    only in the document with the largest of those ids.

    Null or empty text counts as one empty line and is unchanged; text with every line removed becomes empty.
    Rows with the same id count as one document, as do all rows with a null id, which never retain a common line.
    """
    runs_col = unique_column_name(documents, "keep_runs")
    lines_col = unique_column_name(documents, "lines")
    bitmaps_df = compute_keep_bitmaps(
        documents, min_chars, min_documents
    ).withColumnRenamed("keep_runs", runs_col)
    joined_df = join_by_document_key(documents, bitmaps_df).withColumn(
        lines_col, F.split(text_or_empty(), "\n")
    )
    keep_mask = F.flatten(
        F.transform(
            runs_col,
            lambda run_length, run_index: F.array_repeat(
                run_index % 2 == 0, run_length
            ),
        )
    )
    retained_lines = F.zip_with(
        lines_col,
        keep_mask,
        lambda line, keep: F.when(F.coalesce(keep, F.lit(True)), line),
    )
    output_columns = {
        "text": F.when(F.col(runs_col).isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.coalesce("n_dropped", F.lit(0)).cast("bigint"),
    }
    return joined_df.withColumns(output_columns).drop(runs_col, lines_col)


def compute_keep_bitmaps(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``keep_runs`` and ``n_dropped`` by document key, for documents with at least one line to drop.

    ``keep_runs`` is a run-length encoded bitmap that alternates between counts of kept and dropped lines,
    starting with kept. Lines after the last run are kept. It is computed without shuffling any text.
    """
    duplicates_df = _find_duplicate_lines(
        save(_hash_lines(documents, min_chars)), min_documents
    )
    positions = F.col("positions")
    next_positions = F.transform("positions", lambda position: position + 1)
    run_boundaries = F.sort_array(
        F.concat(
            F.array_except(positions, next_positions),
            F.array_except(next_positions, positions),
        )
    )
    run_lengths = F.transform(
        "flips",
        lambda boundary, index: boundary
        - F.coalesce(F.get("flips", index - 1), F.lit(0)),
    )
    return (
        duplicates_df.groupBy(*KEY)
        .agg(F.collect_set("position").alias("positions"))
        .withColumn("flips", run_boundaries)
        .select(
            *KEY, run_lengths.alias("keep_runs"), F.size(positions).alias("n_dropped")
        )
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per normalised line of at least ``min_chars``, with its SHA-256 truncated to 128 bits."""
    lines_df = documents.select(*document_key(), "text").select(
        *KEY, F.posexplode(F.split("text", "\n"))
    )
    trimmed = F.btrim("col", F.lit(string.whitespace))
    normalised = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    line_hash = F.unhex(F.substring(F.sha2(normalised, 256), 1, 32))
    long_lines_df = lines_df.where(F.length(trimmed) >= min_chars)
    return long_lines_df.select(
        line_hash.alias("line"), *KEY, F.col("pos").alias("position")
    )


def _find_duplicate_lines(line_hashes: Sized, min_documents: int) -> DataFrame:
    """Return the occurrences of each common line outside the document that retains it.

    Hashes are range-partitioned and sorted by descending id and then position, so a single pass over each partition
    reads the retaining document first. Repeats within a document share a dense rank, so the maximum rank is the document
    count. Hot keys are salted across partitions, and get their retained id and count from a separate aggregation.
    """
    hot_keys = HotKeys.of(line_hashes, ["line"])
    id_desc = F.desc_nulls_last("known_id")
    line_window = Window.partitionBy("line", SALT_COLUMN).orderBy(id_desc)
    unbounded_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = (
        hot_keys.spread(line_hashes.df)
        .repartitionByRange("line", SALT_COLUMN)
        .withColumn("known_id", _restore_null_id())
        .sortWithinPartitions("line", SALT_COLUMN, id_desc, "position")
        .withColumns(
            {
                "keeper": F.first("id").over(line_window),
                "rank": F.dense_rank().over(line_window),
            }
        )
        .withColumn("holders", F.max("rank").over(unbounded_window))
    )
    retained_id = F.col("keeper")
    document_count = F.col("holders")
    if hot_keys:
        hot_key_stats = line_hashes.df.where(hot_keys.matches).groupBy("line")
        hot_key_stats = hot_key_stats.agg(
            F.max(_restore_null_id()).alias("hot_keeper"),
            F.count_distinct("id").alias("hot_holders"),
        )
        # Safe to broadcast: there is one row per hot key, and the number of hot keys is capped.
        ranked_df = ranked_df.join(F.broadcast(hot_key_stats), "line", "left")
        retained_id = F.coalesce("hot_keeper", retained_id)
        document_count = F.coalesce("hot_holders", document_count)
    return ranked_df.where(
        (document_count >= min_documents) & (F.col("id") != retained_id)
    )


def _restore_null_id() -> Column:
    return F.nullif(F.col("id"), F.lit(NULL_ID_SENTINEL))
