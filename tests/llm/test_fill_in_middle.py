import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stakegraph.llm import fill_in_middle, queries, sql
from stakegraph.llm.fill_in_middle import FillInMiddle, rotate_in_place
from tests.llm import samples

# Partial sentinels, whitespace variants, and multibyte characters (two to four bytes).
FRAGMENTS = [
    "<",
    "P>",
    "<S",
    ">",
    "<M",
    " ",
    "  ",
    "\n",
    "\t\r",
    "\xa0",
    "é",
    "中",
    "😀",
    "word",
]


def make_edge_case_rows():
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))))
        for doc_id in range(1000, 1600)
    ]
    return samples.with_edge_case_texts(
        rows + [(2000 + i, f"a <{'PSM'[i % 3]}> b") for i in range(12)]
    )


def compute_expected(
    doc_id, text, seed=42, percent=50, spm_percent=80, sentinels=("<P>", "<S>", "<M>")
):
    tokens = re.findall(
        r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or ""
    )
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_a, split_b, sample_draw, form_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or sample_draw % 100 >= percent
    ):
        return text, "plain", len(tokens), None, None
    low, high = sorted(draw % (len(tokens) + 1) for draw in (split_a, split_b))
    parts = "".join(tokens[:low]), "".join(tokens[high:]), "".join(tokens[low:high])
    prefix, suffix, middle = (
        sentinel + part for sentinel, part in zip(sentinels, parts)
    )
    output, form = (
        (suffix + prefix + middle, "spm")
        if form_draw % 100 < spm_percent
        else (prefix + suffix + middle, "psm")
    )
    return output, form, len(tokens), len(parts[0]), len(parts[2])


def test_report_matches_reference_sql(spark, data_root, tmp_path):
    folder = samples.write_data_folder(
        tmp_path, samples.load_sample_rows(data_root) + make_edge_case_rows()
    )
    actual = samples.collect_sorted(queries.fill_in_middle_round_trip(spark, folder))
    assert actual == samples.run_reference_sql(folder, sql.FILL_IN_MIDDLE_ROUND_TRIP)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


def test_custom_settings_match_reference_and_round_trip(spark):
    sentinels = ("<|prefix|>", "«S»", "[middle]")
    fim = FillInMiddle(5, 90, 50, *sentinels)
    rows = [*make_edge_case_rows(), (None, "a text without an id")]
    transformed = fim.transform(samples.documents(spark, rows))
    actual = samples.collect_by_id(
        transformed, "text", "form", "n_tokens", "prefix_chars", "middle_chars"
    )
    assert actual == {
        doc_id: compute_expected(doc_id, text, 5, 90, 50, sentinels)
        for doc_id, text in rows
    }
    restored = fim.restore(transformed.select("doc_id", "text", "form"))
    assert samples.collect_by_id(restored, "text") == dict(rows)


def test_multi_megabyte_text_round_trips(spark):
    text = "größer als jeder Block\n" * 200_000
    row = (
        FillInMiddle(percent=100)
        .round_trip(samples.documents(spark, [(1, text)]))
        .first()
    )
    assert (row.text, row.restored) == (compute_expected(1, text, percent=100)[0], text)


def test_invalid_utf8_round_trips(spark):
    # The bytes are corrupted on purpose.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'80FF2061E220F0C3') AS text")
    assert (
        FillInMiddle(percent=100)
        .round_trip(invalid_df)
        .selectExpr("hex(restored)")
        .first()[0]
        == "80FF2061E220F0C3"
    )


def test_restore_returns_null_for_malformed_text(spark):
    # Synthetic outputs; all but the last two are deliberately malformed.
    cases = [
        ("<P>a<S>c", "psm"),
        ("<S>c<P>a<M>b", "psm"),
        ("x<S>c<P>a<M>b", "spm"),
        ("<P><P><S><M>", "psm"),
    ]
    cases += [
        ("abc", "other"),
        ("abc", None),
        (None, "spm"),
        ("<P>a<S>c<M>b", "psm"),
        ("", "plain"),
    ]
    outputs = spark.createDataFrame(cases, "text string, form string")
    assert [row.text for row in FillInMiddle().restore(outputs).collect()] == [
        None
    ] * 7 + ["abc", ""]


@given(st.binary(max_size=40), st.integers(0, 40), st.integers(0, 40))
def test_rotate_in_place_swaps_adjacent_slices(content, offset_a, offset_b):
    start, split = sorted(min(offset, len(content)) for offset in (offset_a, offset_b))
    buffer = bytearray(content)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fill_in_middle, "SWAP_BYTES", 3)
        rotate_in_place(buffer, start, split)
    assert buffer == content[:start] + content[split:] + content[start:split]


@pytest.mark.parametrize(
    "sentinels",
    [("<P>", "<P>", "<M>"), ("", "<S>", "<M>"), ("ab", "bc", "d"), ("|P|", "S", "M")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    with pytest.raises(ValueError, match="sentinel"):
        FillInMiddle(42, 50, 80, *sentinels)
