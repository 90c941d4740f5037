"""Predefined queries: each runs one operator over all ``documents`` in a data folder and summarizes its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakegraph.llm.byte_bpe import BytePairTokenizer
from stakegraph.llm.corpus import ensure_parallelism, read_table, text_bytes
from stakegraph.llm.fill_in_middle import FillInMiddle
from stakegraph.llm.jaccard import jaccard_join
from stakegraph.llm.licenses import distinct_labels, scan_licenses
from stakegraph.llm.line_dedup import drop_common_lines
from stakegraph.llm.mixing import mix_sources
from stakegraph.llm.passage_dedup import remove_repeated_passages
from stakegraph.llm.pseudo_likelihood import MaskedLanguageModel
from stakegraph.llm.quality import score_quality
from stakegraph.llm.resampling import ImportanceModel, resample
from stakegraph.llm.sharding import write_shards
from stakegraph.llm.simhash import near_duplicate_groups
from stakegraph.plans.workspace import resolve_output_folder

SHARDS = 24
# Size of the id that each shard record stores in addition to its text.
ID_BYTES = 8


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus, and score every document with it."""
    scored_df = MaskedLanguageModel.fit_and_score(_read_documents(spark, data_dir))
    return scored_df.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return hashes of the token ids and the decoded bytes."""
    tokenizer = BytePairTokenizer.load(spark, ranks_path)
    return tokenizer.round_trip(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture in which the sources have nearly equal weight."""
    mixture_df = mix_sources(_read_documents(spark, data_dir))
    return mixture_df.select(
        "doc_id", "source", "n_tokens", "epoch", "position", "weight", "exponent"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and quality filter result, calibrated on the ``labels`` table."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document, and hash the remaining text."""
    n_bytes = F.length(text_bytes()).cast("bigint")
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines that appear in five or more documents, and hash the remaining text."""
    cleaned_df = drop_common_lines(_read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(text_bytes(), 256).alias("kept_sha256")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it mentions, and report the positions of base phrase matches."""
    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    return scanned_df.withColumn(
        "base", F.filter("detections", lambda detection: detection["base"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(distinct_labels(F.col("base")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as shuffled shards with equal row counts, and return a manifest of the written records."""
    shards_df = write_shards(
        read_table(spark, data_dir, "documents"),
        resolve_output_folder(spark, output),
        SHARDS,
    )
    return shards_df.select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + ID_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have Jaccard similarity >= 0.9, labelling each group by its lowest id."""
    join_result = jaccard_join(
        _read_documents(spark, data_dir), shingle_words=3, similarity=0.9
    )
    return join_result.groups().select("doc_id", "n_shingles", "component_id")


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the ``benchmark`` table, then sample and rank a quarter of them."""
    documents = _read_documents(spark, data_dir)
    model = ImportanceModel.fit(documents, read_table(spark, data_dir, "benchmark"))
    return resample(documents, model).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def fill_in_middle_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fill-in-the-middle transform to half of the documents, invert it, and return hashes of both texts."""
    return (
        FillInMiddle()
        .round_trip(_read_documents(spark, data_dir))
        .select(
            "doc_id",
            F.col("n_tokens").alias("n"),
            "form",
            "prefix_chars",
            "middle_chars",
            F.sha2(text_bytes(), 256).alias("output_sha256"),
            F.sha2(F.coalesce("restored", F.lit("")), 256).alias("restored_sha256"),
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"))
