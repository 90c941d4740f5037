"""Small test corpora and helpers. All text defined here is synthetic."""

import base64
import os
import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from stakegraph.llm.byte_bpe import DEFAULT_RANKS, TOKENIZER_DIR

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = "ba be di do fu ga ki lo mu ne ño pa ré si tu vä".split()


def prose(seed, words=80):
    """Generate deterministic text from pseudo-words, with one sentence of up to twelve words per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two words",
    "\x00 null\x00byte \x1c\x85\xa0  ÀÉ İß",
    "中文没有空格也要处理。" * 9,
    "😀👍🏽 é́ " * 20,
    "a" * 3000,
    "la " * 400,
    prose("long", 40_000),
]


def make_documents_table(rows):
    """Build an Arrow documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded_rows = ((*row, None)[:3] for row in rows)
    records = [
        (doc_id, text, None, source, len(text) if text else None)
        for doc_id, text, source in padded_rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in records], SCHEMA
    )


def documents(spark, rows):
    return spark.createDataFrame(make_documents_table(rows))


def labels(spark, rows):
    columns = {
        "doc_id": [doc_id for doc_id, _ in rows],
        "quality": [quality for _, quality in rows],
    }
    return spark.createDataFrame(
        pa.table(columns, pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}))
    )


def write_data_folder(data_dir, rows, benchmark=()):
    """Write the documents, the benchmark texts and an empty labels table to ``data_dir`` as Parquet."""
    pq.write_table(
        pa.table({"text": pa.array(benchmark, pa.string())}),
        data_dir / "benchmark.parquet",
    )
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def run_reference_sql(data_dir, query):
    """Run a reference query in DuckDB against the tables in ``data_dir`` and return the sorted rows."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return sorted(connection.sql(query).fetchall())


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))


def load_sample_rows(data_root, scale="sf0.001"):
    table = pq.read_table(data_root / scale / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def with_edge_case_texts(rows):
    return [*rows, *enumerate(EDGE_CASE_TEXTS, -len(EDGE_CASE_TEXTS))]


def load_bpe_ranks():
    lines = Path(os.environ[TOKENIZER_DIR], DEFAULT_RANKS).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def collect_by_id(df, *columns):
    """Map each ``doc_id`` to its column value, or to a tuple for multiple columns. Assert that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
