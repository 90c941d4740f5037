"""Compares each document's fingerprint with those of the next document and of its own revision, in pure Spark SQL.

Documents are ordered by descending id, wrapping around at the end. They are partitioned by id range, so each task
sorts only its own ranges. The first document of each range is replicated into the previous range as a boundary row,
so that the last document there also has a neighbour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakegraph.llm.corpus import document_key, text_or_empty
from stakegraph.llm.syncmers import fingerprint_documents, anchor_similarity
from stakegraph.plans.joins import get_shuffle_partitions

RANGES_PER_PARTITION = 8
SAMPLES_PER_RANGE = 8


def compare_with_neighbours(
    documents: DataFrame, revise: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with its ``revision``, computed as ``revise(text, next_text)``.

    Both texts are fingerprinted. ``near_revision`` and ``near_next`` are the text's ``anchor_similarity`` to its
    revision and to the next document. Null text is treated as empty, and a single document is its own neighbour.
    Null ids sort first, rows with the same id are adjacent, and all other input columns are dropped.
    """
    keyed_df = documents.select(
        "doc_id", *document_key(), text_or_empty().alias("text")
    )
    range_window = Window.partitionBy("range").orderBy(
        "is_guest", F.desc("id"), "digest"
    )
    revised_df = _partition_by_id_range(keyed_df).withColumn(
        "revision", revise(F.col("text"), F.lead("text").over(range_window))
    )

    column_renames = {
        "text": "own_text",
        "anchors": "own_anchors",
        "fingerprint": "own_fingerprint",
    }
    original_df = fingerprint_documents(revised_df).withColumnsRenamed(column_renames)
    fingerprinted_df = fingerprint_documents(
        original_df.withColumnRenamed("revision", "text")
    )
    compared_df = fingerprinted_df.withColumn(
        "near_revision", anchor_similarity(F.col("own_anchors"), F.col("anchors"))
    )
    paired_df = compared_df.withColumn(
        "next_anchors", F.lead("own_anchors").over(range_window)
    ).where(~F.col("is_guest"))
    return paired_df.select(
        "doc_id",
        F.col("own_text").alias("text"),
        F.col("text").alias("revision"),
        F.col("own_fingerprint").alias("fingerprint"),
        F.col("fingerprint").alias("revision_fingerprint"),
        "near_revision",
        anchor_similarity(F.col("own_anchors"), F.col("next_anchors")).alias(
            "near_next"
        ),
    )


def _partition_by_id_range(documents: DataFrame) -> DataFrame:
    """Assign each row an id ``range``, replicating each range's first id into the previous one as ``is_guest`` rows."""
    target_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(
        documents.sparkSession
    )
    max_id, row_count = documents.agg(
        F.coalesce(F.max("id"), F.lit(0)), F.count("*")
    ).first()
    # Hash-based sampling collects less than twice the target sample size, regardless of task and row counts.
    sample_modulus = max(row_count // (target_ranges * SAMPLES_PER_RANGE), 1)
    sampled_rows = (
        documents.select("id")
        .where(F.xxhash64("id") % sample_modulus == 0)
        .distinct()
        .collect()
    )
    boundary_ids = sorted(
        {max_id, *sorted(row.id for row in sampled_rows)[::SAMPLES_PER_RANGE]},
        reverse=True,
    )
    bounds = F.split(F.lit(",".join(map(str, boundary_ids))), ",").cast("array<bigint>")
    search_steps = F.lit(
        [1 << bit for bit in reversed(range(len(boundary_ids).bit_length()))]
    )
    range_index = F.aggregate(
        search_steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(bounds, low + step) >= F.col("id"), low + step
        ).otherwise(low),
    )
    replica_flags = F.when(
        bounds[F.col("own")] == F.col("id"), F.lit([False, True])
    ).otherwise(F.lit([False]))
    replicated_df = documents.withColumn("own", range_index).withColumn(
        "is_guest", F.explode(replica_flags)
    )
    assigned_range = F.pmod(
        F.col("own") - F.col("is_guest").cast("int"), F.lit(len(boundary_ids))
    )
    return replicated_df.withColumn("range", assigned_range).drop("own")
