"""Pipeline from raw documents to a tokenised training mixture, in five ``stakegraph.llm`` stages.

Each stage reads the full output of the previous one. All but the last return only the columns of
``documents``. See each operator for how it handles nulls, duplicates and empty tables.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegraph.llm.byte_bpe import BytePairTokenizer
from stakegraph.llm.corpus import DOCUMENT_COLUMNS, ensure_parallelism, read_table
from stakegraph.llm.line_dedup import drop_common_lines
from stakegraph.llm.mixing import mix_sources
from stakegraph.llm.quality import fails_base_rules, score_quality
from stakegraph.llm.rule_statistics import add_rule_statistics
from stakegraph.llm.simhash import drop_near_duplicates
from stakegraph.plans.joins import get_shuffle_partitions
from stakegraph.plans.workspace import StepFolder, scratch

# Matches a line that is long enough to be eligible for line deduplication.
DEDUP_LINE_PATTERN = r"\S[^\n]{38,}\S"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are calibrated on the ``labels`` table in ``sf_dir``."""
    scored_df = score_quality(_prepare_input(docs), read_table(spark, sf_dir, "labels"))
    return scored_df.where("kept").select(*DOCUMENT_COLUMNS)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in many documents and update ``n_chars``.

    Duplicate documents lose all their long lines here, so the next stage could no longer detect them as duplicates.
    A modified document is therefore dropped if its remaining text fails the base quality rules, or is less than
    half the original length and has only short lines. Unmodified documents are always kept.
    """
    stripped_df = drop_common_lines(
        _prepare_input(docs).withColumn("chars_before", F.length("text"))
    )
    is_modified = F.col("n_dropped") > 0
    stats_df = add_rule_statistics(
        stripped_df.withColumns(
            {"rest": F.col("text"), "text": F.when(is_modified, F.col("text"))}
        )
    )
    is_fragment = (2 * F.length("text") < F.col("chars_before")) & ~F.col("text").rlike(
        DEDUP_LINE_PATTERN
    )
    filtered_df = stats_df.where(~(is_modified & (fails_base_rules() | is_fragment)))
    n_chars = F.when(is_modified, F.length("rest")).otherwise(F.col("n_chars"))
    return filtered_df.withColumns({"text": F.col("rest"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each near-duplicate cluster."""
    return drop_near_duplicates(_prepare_input(docs), shingle_words=3, max_distance=3)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    Rows are sorted by mixture position, which interleaves the sources and keeps copies of a document far apart.
    """
    num_partitions = get_shuffle_partitions(spark)
    mixture_df = mix_sources(_prepare_input(docs)).select(*DOCUMENT_COLUMNS, "position")
    sorted_df = mixture_df.repartitionById(
        num_partitions, (F.col("position") * num_partitions).cast("int")
    ).sortWithinPartitions("position")
    return sorted_df.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as byte-level BPE token ids.

    ``part`` and ``row`` distinguish copies of a document, and sorting by them restores the write order.
    """
    encoded_df = BytePairTokenizer.load(spark).encode(
        ensure_parallelism(docs.select(*DOCUMENT_COLUMNS, *_file_order_columns(docs)))
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "part", "row"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", balance_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        folder = StepFolder(spark)
        with scratch():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(folder.path)
        previous_folder = folder
    return docs


def _prepare_input(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(docs.select(*DOCUMENT_COLUMNS))


def _file_order_columns(docs: DataFrame) -> list[Column]:
    """Return part-file number and row index columns, falling back to partition order without file metadata."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
        part_col, row_col = (
            F.regexp_extract(
                file_metadata["file_name"], r"^part-(\d{1,9})", 1
            ).try_cast("int"),
            file_metadata["row_index"],
        )
    except AnalysisException:
        part_col, row_col = F.spark_partition_id(), F.monotonically_increasing_id()
    return [part_col.alias("part"), row_col.alias("row")]
