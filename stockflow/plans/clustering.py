"""A table laid out so that a filter on either of two columns reads few of its files.

Each column's values are cut into ranges that hold about equally many rows.  The
range numbers of both columns, their bits interleaved, give every row a place on
one curve; neighbours on it are close in both columns.  Files take consecutive
pieces of the curve, so each holds a narrow range of both columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bits of a range number: each column is cut into 2**BITS ranges.
BITS = 4


def interleaved(first: Column, second: Column, bits: int = BITS) -> Column:
    """One number from the bits of two, the first one's leading."""
    parts = [F.shiftleft(F.shiftright(number, i).bitwiseAND(1), 2 * i + lead)
             for i in range(bits) for number, lead in ((first, 1), (second, 0))]
    return reduce(lambda a, b: a.bitwiseOR(b), parts)


def value_ranges(df: DataFrame, column: str) -> DataFrame:
    """Every value of ``column`` with the number of its range, null included.

    It orders the different values, a row each: the stores or SKUs of the chain,
    not the rows of ``df``.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("n"))
    in_order = Window.orderBy(F.asc_nulls_first(column))
    before = F.sum("n").over(in_order) - F.col("n")
    total = F.sum("n").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return counts.select(F.col(column).alias("value"),
                         F.floor(before * (1 << BITS) / total).cast("int").alias("range"))


def write_clustered(df: DataFrame, path: str, columns: tuple[str, str], files: int) -> None:
    """Write all rows of ``df`` as up to ``files`` Parquet files along the curve of ``columns``.

    Rows of one place on the curve are split by the columns themselves, so a store or
    SKU that holds much of the table fills several files.
    """
    placed = df
    for column in columns:
        ranges = value_ranges(df, column).withColumnsRenamed(
            {"value": f"__{column}", "range": f"__{column}_range"})
        placed = placed.join(ranges, F.col(column).eqNullSafe(F.col(f"__{column}")), "left")
    curve = interleaved(*[F.col(f"__{c}_range") for c in columns])
    (placed.withColumn("__curve", curve).repartitionByRange(files, "__curve", *columns)
     .sortWithinPartitions("__curve", *columns).select(*df.columns)
     .write.mode("errorifexists").parquet(path))


def files_to_read(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """For each value of ``columns``: its rows, all files, and those whose range holds the value.

    ``table`` is read from files.  That is what a reader with the files' smallest and
    largest values at hand has to open for a filter on the value.
    """
    table = table.select(*columns, F.col("_metadata.file_path").alias("file"))
    bounds = table.groupBy("file").agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns
                                         for f in (F.min, F.max)])
    total = bounds.agg(F.count("*").alias("file_count"))
    found = []
    for c in columns:
        values = table.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(
            F.count("*").alias("row_count"))
        hit = F.col("value").between(F.col(f"min_{c}"), F.col(f"max_{c}"))
        found.append(values.join(bounds, hit).groupBy("value", "row_count")
                     .agg(F.count("*").alias("files_to_read"))
                     .select(F.lit(c).alias("column_name"), "value", "row_count", "files_to_read"))
    return reduce(DataFrame.unionByName, found).crossJoin(total).select(
        "column_name", "value", "row_count", "file_count", "files_to_read")
