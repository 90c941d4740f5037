"""The text form of a lot in a site file: ``src,dst,share,kind``, with nothing trimmed or unquoted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakegraph.functions.grouping import summarize
from stakegraph.functions.shares import LOT_SCHEMA, SHARE_TYPE, cast_share, format_share

# Lot kinds: N = both companies are local, V = the held company is remote, I = the holder is remote.
IS_VALID_KIND = "kind IN ('N', 'V', 'I')"

SITE_ROW_SCHEMA = f"site string, {LOT_SCHEMA}, kind string"
QUARANTINE_SCHEMA = "site string, line string, reason string, copies bigint"

# Possessive quantifiers prevent backtracking, so matching takes linear time on very long fields.
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse rows of ``site`` and ``line``, adding ``src``, ``dst``, ``share``, ``kind`` and ``reason``.

    ``reason`` is null for a valid line and otherwise names the first failed check: ``fields``, ``id``,
    ``share``, ``range`` or ``kind``. Shares are rounded half up to nine decimal places, so 0.5000000001 is
    not a majority. Only the first character of the kind is used.
    """
    fields_df = lines_df.selectExpr("site", "line", "split(line, ',', 5) AS fields")
    typed_df = fields_df.selectExpr(
        "site",
        "line",
        # Use a generator (inline) so that downstream filters do not re-parse the line for every predicate.
        f"""inline(array(struct(
            size(fields) AS field_count,
            {_parse_company_id('get(fields, 0)')} AS src,
            {_parse_company_id('get(fields, 1)')} AS dst,
            get(fields, 2) RLIKE r'{NUMBER_PATTERN}' AS is_number,
            {_parse_share('get(fields, 2)')} AS share,
            left(get(fields, 3), 1) AS kind)))""",
    )
    reason_expr = f"""
        CASE WHEN field_count <> 4 THEN 'fields'
             WHEN src IS NULL OR dst IS NULL THEN 'id'
             WHEN NOT is_number THEN 'share'
             WHEN share IS NULL OR share < 0 OR share > 1 THEN 'range'
             WHEN NOT {IS_VALID_KIND} THEN 'kind' END"""
    return typed_df.selectExpr(
        "site", "line", "src", "dst", "share", "kind", f"{reason_expr} AS reason"
    )


def parse_lines_for_storage(lines_df: DataFrame) -> DataFrame:
    """Parse lines, keeping the raw text only for invalid ones to reduce storage."""
    return parse_lines(lines_df).withColumn(
        "line", F.expr("if(reason IS NULL, NULL, line)")
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row per valid line."""
    return parsed_df.where("reason IS NULL").select(
        "site", "src", "dst", "share", "kind"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return each site's distinct invalid lines verbatim, with their rejection reason and occurrence count."""
    return summarize(
        parsed_df.where("reason IS NOT NULL"),
        ["site", "line", "reason"],
        copies="count(*)",
    )


def format_lines(site_rows: DataFrame) -> DataFrame:
    """Serialize typed rows to the line format that ``parse_lines`` reads."""
    return site_rows.selectExpr(
        "site", f"concat_ws(',', src, dst, {format_share('share')}, kind) AS line"
    )


def _parse_company_id(field_expr: str) -> str:
    return f"if({field_expr} RLIKE r'{INTEGER_PATTERN}', try_cast({field_expr} AS bigint), NULL)"


def _parse_share(field_expr: str) -> str:
    """Return SQL that parses a share, checking it as a double first to avoid costly decimal casts of extreme exponents."""
    magnitude = f"abs(try_cast({field_expr} AS double))"
    return f"CASE WHEN {magnitude} < 1e-10 THEN {cast_share(0)} WHEN {magnitude} < 2 THEN try_cast({field_expr} AS {SHARE_TYPE}) END"
