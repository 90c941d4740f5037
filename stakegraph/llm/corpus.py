"""Shared operator utilities: reading input tables, building document keys, and adding columns by join or UDF."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stakegraph.llm.texts import Texts, chunk_slices
from stakegraph.plans.shipping import ship_package
from stakegraph.sources.files import FileSystem, literal_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
KEY = ["id", "digest"]
NULL_ID_SENTINEL = 2**63 - 1
# Tasks process text in chunks of this size, which keeps their arrays small regardless of Spark's batch size.
PORTION_BYTES = 1 << 20
# Spark's default minimum file split size.
SPLIT_BYTES = 4 << 20

Columns = Mapping[str, pa.Array | np.ndarray | list]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{literal_path(data_dir)}/{name}.parquet")


def ensure_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition the input if its files are too few and too small for the scan to use every core."""
    spark = documents.sparkSession
    paths = list(map(unquote, documents.inputFiles()))
    cores = spark.sparkContext.defaultParallelism
    if (
        len(paths) < cores
        and sum(FileSystem(spark, path).size_and_time(path)[0] for path in paths)
        < cores * SPLIT_BYTES
    ):
        return documents.repartition(cores)
    return documents


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key(*extra_columns: str) -> list[Column]:
    """Return the non-null ``KEY`` columns, which identify a row by its id, text and ``extra_columns``."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return [
        doc_id.alias("id"),
        F.xxhash64(doc_id, text_or_empty(), *extra_columns).alias("digest"),
    ]


def seeded_digest(seed: int) -> Column:
    """Return the hex SHA-256 of ``seed:doc_id`` for deterministic per-document randomness; a null id is left empty."""
    return F.sha2(
        F.concat_ws(
            "", F.lit(f"{seed}:"), F.col("doc_id").cast("bigint").cast("string")
        ),
        256,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_document_key(
    documents: DataFrame,
    results: DataFrame,
    how: str = "left",
    key: list[Column] | None = None,
) -> DataFrame:
    """Join ``results``, a narrow DataFrame with the ``KEY`` columns, back to the source documents.

    ``results`` is the build side of a shuffle hash join, which avoids sorting the text. The join key covers id and
    text, so only duplicate rows can cause skew, and adaptive query execution splits their partition.
    """
    key_names = [unique_column_name(documents, f"key_{name}") for name in KEY]
    keyed_documents = documents.withColumns(dict(zip(key_names, key or document_key())))
    keyed_results = results.withColumnsRenamed(dict(zip(KEY, key_names))).hint(
        "shuffle_hash"
    )
    return (
        keyed_documents.drop(*set(results.columns).difference(KEY))
        .join(keyed_results, key_names, how)
        .drop(*key_names)
    )


def add_computed_columns(
    documents: DataFrame, compute: Callable[..., Columns], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each chunk's ``Texts`` and any extra ``inputs``.

    The other columns never leave the JVM, and no shuffle is needed.
    """
    ship_package(documents.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts, *extra_inputs = batch.flatten()
            for row_slice in chunk_slices(Texts.of(texts).lengths, PORTION_BYTES):
                outputs = compute(
                    Texts.of(texts[row_slice]),
                    *(column[row_slice] for column in extra_inputs),
                )
                arrays = [
                    pa.array(outputs[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic, or Spark would inline it into downstream filters and evaluate it twice.
    compute_udf = F.arrow_udf(compute_batches, output_schema).asNondeterministic()
    struct_name = unique_column_name(documents, "annotation")
    annotated = documents.withColumn(
        struct_name, compute_udf(F.struct(text_bytes(), *inputs))
    )
    return (
        annotated.drop(*output_schema.names)
        .select("*", f"{struct_name}.*")
        .drop(struct_name)
    )


def chunk_text_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``chunk_bytes`` bytes in their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(Texts.of(batch["text"]).lengths, chunk_bytes):
            yield batch[row_slice]
