"""Materialized intermediate results with size statistics.

Iterative algorithms save their state once per step, which truncates the lineage and tolerates executor loss.
The write job also collects metrics, so convergence checks and broadcast decisions need no extra pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from stakegraph.functions.grouping import summarize
from stakegraph.plans.workspace import StepFolder, get_checkpoint_folder, scratch
from stakegraph.session import default_settings

# Checkpoints have the lower fixed cost and Parquet the lower cost per row; this is the break-even point.
CHECKPOINT_ROWS = 500_000
# Fewer rows than this do not justify the overhead of a task, unless the rows are wide.
ROWS_PER_TASK = 10_000
BYTES_PER_TASK = 1 << 20
# Applied while saving a step, unless the session overrides them: keep steps of a few megabytes
# parallel, reuse generated code across steps, and skip planning work that is redundant in a loop.
STEP_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "96k",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.lightweightPlanChangeValidation": "false",
    "spark.sql.ui.explainMode": "simple",
}
# Intermediate data is mostly ids and shares that vary in only a few bytes, which Snappy compresses poorly.
STEP_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its size.

    ``totals`` holds all collected metrics, and a saved step has either ``folder`` or ``checkpoint`` set.
    Transformations return lazy views that preserve the bounds.
    """

    df: DataFrame
    rows: int
    widest_row: int
    total_bytes: int
    totals: Mapping[str, Any] = field(default_factory=dict)
    folder: StepFolder | None = None
    checkpoint: DataFrame | None = None

    @property
    def bytes(self) -> int:
        return min(self.rows * self.widest_row, self.total_bytes)

    def narrowed(self, df: DataFrame) -> Sized:
        """Wrap ``df`` with these size bounds. It must have at most one row of similar width per row of this frame."""
        return replace(self, df=df, folder=None, checkpoint=None)

    def borrowed(self) -> Sized:
        """Return a non-owning view, so a loop can discard its initial state without deleting the caller's table."""
        return self.narrowed(self.df)

    def reshaped(self, *expressions: str) -> Sized:
        """Like ``select``, but the result takes ownership of the saved table and can discard it."""
        return replace(self.select(*expressions), folder=self.folder)

    def select(self, *expressions: str) -> Sized:
        return self.narrowed(self.df.selectExpr(*expressions))

    def where(self, condition: Column | str) -> Sized:
        return self.narrowed(self.df.where(condition))

    def distinct(self, *expressions: str) -> Sized:
        return self.narrowed(self.df.selectExpr(*expressions).distinct())

    def summarize(self, keys: Sequence[str], /, **aggregates: str) -> Sized:
        return self.narrowed(summarize(self.df, keys, **aggregates))

    def only(self, flag: str) -> Sized:
        """Filter on the boolean column ``flag``, using its count in ``totals`` as the new row count."""
        return replace(self.where(flag), rows=self.totals[flag])

    def discard(self) -> None:
        """Delete the folder that ``save`` wrote; call only once nothing reads it. No-op for non-owning views."""
        if self.folder is not None:
            self.folder.remove()


FrameLike = DataFrame | Sized


def save(
    df: DataFrame,
    after: Sized | None = None,
    *,
    flags: Sequence[str] = (),
    **totals: str,
) -> Sized:
    """Materialize ``df`` in the checkpoint folder and collect its size metrics in the same job.

    ``after`` is the saved step that ``df`` derives from, if any. True values of the boolean columns in ``flags``
    are counted and the SQL aggregates in ``totals`` are evaluated; both are stored in ``Sized.totals``.
    """
    spark = df.sparkSession
    observation = Observation()
    observed_df = df.observe(
        observation, *map(F.expr, _build_metric_exprs(df, flags, totals))
    )
    is_small_step = after is not None and after.rows <= CHECKPOINT_ROWS
    with default_settings(spark, STEP_SPARK_CONF):
        if is_small_step:
            get_checkpoint_folder(spark)
            checkpoint, folder = observed_df.checkpoint(), None
            saved_df = _read_checkpoints([checkpoint])
        else:
            checkpoint, folder = None, StepFolder(spark)
            observed_df.write.options(**STEP_WRITE_OPTIONS).parquet(folder.path)
            saved_df = spark.read.schema(df.schema).parquet(folder.path)
    return _coalesce_by_size(
        replace(_sized(saved_df, observation.get), folder=folder, checkpoint=checkpoint)
    )


def save_and_release_intermediates(
    build_df: Callable[[], DataFrame], after: Sized | None = None, **metrics: Any
) -> Sized:
    """Save the result of ``build_df`` and delete the intermediate tables it saved, such as a lookup table's copy."""
    with scratch() as keep:
        step = save(build_df(), after, **metrics)
        keep(step.folder)
    return step


def measure(df: DataFrame, **totals: str) -> Sized:
    """Collect size metrics for a DataFrame that is cheap to re-read, such as an input table, without saving it."""
    return _sized(
        df, df.selectExpr(*_build_metric_exprs(df, (), totals)).first().asDict()
    )


def ensure_saved(rows: FrameLike) -> Sized:
    """Save ``rows`` unless it is already a ``Sized``."""
    return rows if isinstance(rows, Sized) else save(rows)


def as_dataframe(rows: FrameLike) -> DataFrame:
    return rows.df if isinstance(rows, Sized) else rows


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill``, missing columns are filled with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill), dfs)


def union_sized(tables: Sequence[Sized]) -> Sized:
    """Return the union of ``tables`` as a non-owning view with combined size bounds."""
    if len(tables) == 1:
        return tables[0].borrowed()
    dfs = [table.df for table in tables if table.checkpoint is None]
    if checkpoints := [
        table.checkpoint for table in tables if table.checkpoint is not None
    ]:
        dfs.append(_read_checkpoints(checkpoints))
    row_count = sum(table.rows for table in tables)
    total_bytes = sum(table.bytes for table in tables)
    return _coalesce_by_size(
        Sized(
            union_all(dfs),
            row_count,
            max(table.widest_row for table in tables),
            total_bytes,
        )
    )


def build_row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression for a row's in-memory size: eight bytes per field plus any variable-length data."""
    variable_sizes = (
        _build_variable_size_sql(
            f"{prefix}`{column.name.replace('`', '``')}`", column.dataType
        )
        for column in schema
    )
    return " + ".join([f"{8 * (len(schema) + 1)}L", *filter(None, variable_sizes)])


class UnionBuffer:
    """Accumulates the output of each iteration, saving it in batches to keep the query plan small."""

    PARTS_PER_SAVE = 48

    def __init__(self) -> None:
        self._saved: list[DataFrame] = []
        self._recent: list[DataFrame] = []

    def add(self, df: DataFrame) -> None:
        self._recent.append(df)
        if len(self._recent) == self.PARTS_PER_SAVE:
            self._saved.append(save(union_all(self._recent).hint("rebalance")).df)
            self._recent = []

    def all(self) -> DataFrame:
        return union_all(self._saved + self._recent)


def _read_checkpoints(checkpoints: Sequence[DataFrame]) -> DataFrame:
    """Read checkpoints with one scan per schema, which keeps the plan small regardless of the number of steps.

    This also drops the size estimate that a checkpoint inherits from its plan, which every join in a loop
    would multiply until planning stalls. The data stays in the JVM.
    """
    spark = checkpoints[0].sparkSession
    jdfs_by_schema = defaultdict(list)
    for checkpoint in checkpoints:
        jdfs_by_schema[checkpoint.schema.simpleString()].append(checkpoint._jdf)

    def build_scan(jdfs: list[Any]) -> DataFrame:
        rdd = reduce(
            lambda left, right: left.union(right),
            (jdf.logicalPlan().rdd() for jdf in jdfs),
        )
        schema = jdfs[0].schema().asNullable()
        return DataFrame(
            spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
        )

    return union_all(map(build_scan, jdfs_by_schema.values()))


def _coalesce_by_size(table: Sized) -> Sized:
    if table.rows > CHECKPOINT_ROWS:
        return table
    return replace(
        table,
        df=table.df.coalesce(
            max(table.rows // ROWS_PER_TASK, table.bytes // BYTES_PER_TASK) + 1
        ),
    )


def _build_metric_exprs(
    df: DataFrame, flags: Sequence[str], totals: Mapping[str, str]
) -> list[str]:
    row_size_sql = build_row_size_sql(df.schema)
    return [
        "count(*) AS row_count",
        f"nvl(max({row_size_sql}), 0) AS widest_row",
        f"nvl(sum({row_size_sql}), 0) AS total_bytes",
        *(f"count_if({flag}) AS {flag}" for flag in flags),
        *(f"{aggregate} AS {name}" for name, aggregate in totals.items()),
    ]


def _build_variable_size_sql(value: str, kind: DataType) -> str | None:
    if isinstance(kind, (StringType, BinaryType)):
        return f"nvl(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return build_row_size_sql(kind, f"{value}.")
    if isinstance(kind, MapType):
        element_types = {"map_keys": kind.keyType, "map_values": kind.valueType}
        return " + ".join(
            _build_variable_size_sql(f"{accessor}({value})", ArrayType(element_type))
            for accessor, element_type in element_types.items()
        )
    if not isinstance(kind, ArrayType):
        return None
    if element_size_sql := _build_variable_size_sql("element", kind.elementType):
        return f"nvl(aggregate({value}, 0L, (bytes, element) -> bytes + 8 + {element_size_sql}), 0)"
    return f"8L * greatest(size({value}), 0)"


def _sized(df: DataFrame, measured: Mapping[str, Any]) -> Sized:
    return Sized(
        df,
        measured["row_count"],
        measured["widest_row"],
        measured["total_bytes"],
        measured,
    )
