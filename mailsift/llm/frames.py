"""Shared plumbing of the text operators: Arrow column passes and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.session import new_run_dir, ship_package

_ARROW = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
          "array<bigint>": pa.list_(pa.int64())}
_MADE = "__made_from_text"
_ROWS = 1_000   # rows whose Python objects a worker holds at a time


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that a worker's memory follows a few texts and not Spark's batch size."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            yield batch.slice(at, _ROWS)


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` that do not clash with ``names`` (Spark compares names without case)."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def column(name: str):
    """A column by its literal name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def append_columns(df: DataFrame, text: str, fields: dict[str, str],
                   make: Callable[[], Callable[[list], list[list]]], keep_text: bool = True) -> DataFrame:
    """Add columns computed from the strings of one column, Arrow batch by Arrow batch.

    ``make`` runs once per task and returns a function from a list of strings
    (NULL as None) to one list per field.  Only that column travels to Python and only the new ones travel back.
    A new column replaces an input column of the same name; ``keep_text=False`` drops the text column.
    """
    ship_package(df.sparkSession)
    kinds = [_ARROW[kind] for kind in fields.values()]

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = make()
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                made = compute(batch.slice(at, _ROWS).to_pylist())
                yield pa.StructArray.from_arrays([pa.array(v, type=k) for v, k in zip(made, kinds, strict=True)], names=list(fields))

    # Marked as not deterministic, so that filters on the new columns and several uses of them share one pass.
    computed = F.arrow_udf(run, ", ".join(f"{name} {kind}" for name, kind in fields.items())).asNondeterministic()
    kept = [column(c) for c in without(df, [*fields, *([] if keep_text else [text])])]
    return (df.select(*kept, computed(column(text).cast("string")).alias(_MADE))
            .select(*kept, *[column(_MADE)[name].alias(name) for name in fields]))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared folder, read back.

    Cuts the lineage: what follows starts from files that outlive any executor.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
