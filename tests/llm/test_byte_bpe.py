import hashlib
import random
import struct
import sys
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stakegraph.llm import byte_bpe, queries
from stakegraph.llm.byte_bpe import BytePairTokenizer, merge_pairs
from stakegraph.llm.pretokenizer import SURROGATES, split_pieces
from stakegraph.llm.texts import Texts
from tests.llm import samples

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return samples.load_bpe_ranks()


@pytest.fixture(scope="module")
def expected(ranks):
    return tiktoken.Encoding(
        "expected",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def pretokenize_texts(texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    spans = split_pieces(batch)
    content = batch.data.tobytes()
    pieces = [
        content[start:end].decode() for start, end in zip(spans.starts, spans.ends)
    ]
    return [pieces[start:end] for start, end in zip(spans.offsets, spans.offsets[1:])]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("'strevlmdS1².é中😀 \n\t\xa0　", max_size=14), max_size=8))
def test_pretokenizer_matches_reference_regex(texts):
    assert pretokenize_texts(texts) == [
        regex.findall(PRETOKENIZER_PATTERN, text) for text in texts
    ]


def test_character_classes_match_tiktoken_for_all_code_points():
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in SURROGATES
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    for pattern in (r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"):
        class_encoding = tiktoken.Encoding(
            "class", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched_chars = bytes(class_encoding.encode_ordinary(text)).decode()
        assert len(split_pieces(Texts.of(pa.array([matched_chars])))) == 1


def test_very_long_piece_is_merged_in_reasonable_time(ranks):
    assert merge_pairs(b"a" * 200_000, ranks) == [ranks[b"aaaa"]] * 50_000


def test_long_piece_matches_tiktoken_with_bounded_memory_per_byte(ranks, expected):
    piece = "".join(
        random.Random(0).choices(["in", "the", "a", "aa", "ß", "qu", "e"], k=30_000)
    )
    tracemalloc.start()
    ids = merge_pairs(piece.encode(), ranks)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert ids == expected.encode_ordinary(piece) and peak < 30 * len(piece.encode())


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.text("ab", min_size=2, max_size=30),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
)
def test_heap_and_long_piece_merges_agree_for_arbitrary_ranks(piece, tokens):
    arbitrary_ranks = {
        token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])
    }
    heap_ids = merge_pairs(piece.encode(), arbitrary_ranks)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "LONG_PIECE", 0)
        assert merge_pairs(piece.encode(), arbitrary_ranks) == heap_ids


def test_chunked_encoding_matches_tiktoken(monkeypatch, ranks, expected):
    monkeypatch.setattr(byte_bpe, "PORTION_BYTES", 3)
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices([" ", " ", "\n", "'s", "ab", "1", ".", "é", "\xa0"], k=size)
        )
        for size in range(60)
    ]
    ids, offsets = byte_bpe._Codec(ranks).encode(Texts.of(pa.array(texts)))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected.encode_ordinary_batch(texts)


def test_report_matches_tiktoken_and_round_trips(spark, data_root, tmp_path, expected):
    edge_case_row = (999, "I'll say 'we've' <|endoftext|>  12,5%\n\n x")
    rows = samples.with_edge_case_texts(
        [*samples.load_sample_rows(data_root), edge_case_row]
    )
    report_df = queries.byte_bpe_round_trip(
        spark, samples.write_data_folder(tmp_path, rows)
    )
    actual = samples.collect_by_id(
        report_df, "n_tokens", "ids_sha256", "decoded_sha256"
    )
    for doc_id, text in rows:
        ids = expected.encode_ordinary(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        assert actual[doc_id] == (
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_token_offsets_are_start_byte_positions(spark, expected):
    rows = [(1, "Grüße, world 😀"), (2, None), (3, samples.prose(0))]
    for row in (
        BytePairTokenizer.load(spark)
        .encode(samples.documents(spark, rows).coalesce(1))
        .collect()
    ):
        assert row.token_ids == expected.encode_ordinary(row.text or "")
        lengths = map(len, expected.decode_tokens_bytes(row.token_ids))
        assert row.token_offsets == list(accumulate(lengths, initial=0))[:-1]


def test_invalid_utf8_round_trips_and_unknown_ids_are_rejected(spark):
    tokenizer = BytePairTokenizer.load(spark)
    # These bytes are intentionally invalid UTF-8.
    encoded_df = tokenizer.encode(spark.sql("SELECT string(X'80FF61E220F0C3') AS text"))
    assert encoded_df.select(tokenizer.decode("token_ids")).first()[0] == bytes.fromhex(
        "80FF61E220F0C3"
    )
    with pytest.raises(PythonException):
        spark.sql("SELECT array(60000) AS ids").select(
            tokenizer.decode("ids")
        ).collect()
    with pytest.raises(ValueError, match="every single byte"):
        BytePairTokenizer(spark, {b"a": 0})
