"""Helpers for inspecting Spark query plans and shuffle statistics."""

import contextlib
import io
import re


def get_query_plan(df, mode=None):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total row count across its shuffle stages."""
    df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)",
        get_query_plan(df, "formatted"),
    )
    return sum(map(float, row_counts))


def track_shuffled_rows(monkeypatch, module):
    """Patch ``module.save`` and return a list that records the shuffled row count of each subsequent call."""
    counts, original_save = [], module.save

    def tracking_save(df, *args, **kwargs):
        counts.append(count_shuffled_rows(df))
        return original_save(df, *args, **kwargs)

    monkeypatch.setattr(module, "save", tracking_save)
    return counts
