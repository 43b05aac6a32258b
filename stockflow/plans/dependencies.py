"""Which columns of a table are determined by one or two others."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows, about, whose groups rule out most candidates.
FIRST_LOOK = 100_000

FOUND = "table_name string, determinant string, determined_column string, repeated_rows long"


def column_dependencies(df: DataFrame, table_name: str) -> DataFrame:
    """Determinants of one or two columns, the column each determines, and the evidence.

    A determinant splits the rows into groups; it determines a column that has a single
    value in every group.  Groups with a null in the determinant don't count, while a null
    in the determined column is a value.  repeated_rows counts the rows in groups of
    several rows.  Columns with one value throughout are left out, as are pairs of which
    one column is enough.

    Single columns come first, as pairs need testing only for what neither column
    determines.  One contradicting group rules out a candidate.  So a first look at a share
    of each determinant's groups rules out most, and only what is left is tested on all
    rows.  Values are compared by their hashes, and only the verdicts, one per
    determinant, reach the driver.
    """
    columns = sorted(df.columns)
    seen = df.select([F.xxhash64(c).alias(c) for c in columns]).agg(
        F.count("*").alias("__n"), *[(F.min(c) != F.max(c)).alias(c) for c in columns]).first()
    varied = {c for c in columns if seen[c]}
    parts = -(-seen["__n"] // FIRST_LOOK)
    held, found = {}, []
    for n in (1, 2):
        candidates = {d: varied.difference(d, *[held.get((c,), ()) for c in d])
                      for d in combinations(columns, n)}
        if parts > 1:
            candidates = {d: left for d, (left, _) in _test(df, candidates, parts).items()}
        for determinant, (determined, repeated) in _test(df, candidates).items():
            held[determinant] = determined
            found += [(table_name, ",".join(determinant), c, repeated) for c in sorted(determined)]
    return df.sparkSession.createDataFrame(found, FOUND)


def _test(df: DataFrame, candidates: dict[tuple[str, ...], set[str]], parts: int = 1) -> dict:
    """For each determinant the columns that it determines, and its repeated rows.

    With several ``parts``, one in so many groups of each determinant is looked at.
    """
    candidates = {d: held for d, held in candidates.items() if held}
    if not candidates:
        return {}
    determined = sorted(set().union(*candidates.values()))
    keys = []
    for number, determinant in enumerate(candidates):
        key, counts = F.xxhash64(*determinant), reduce(and_, [F.col(c).isNotNull() for c in determinant])
        if parts > 1:
            counts &= F.pmod(key, F.lit(parts)) == 0
        # Two hashes, as one of 64 bits could be the same for different values of a long table.
        keys.append(F.when(counts, F.struct(F.lit(number).alias("number"), key.alias("key"),
                                            F.hash(*determinant).alias("more"))))
    rows = df.select(F.array_compact(F.array(*keys)).alias("__keys"),
                     *[F.xxhash64(c).alias(c) for c in determined])
    groups = (rows.select(F.explode("__keys").alias("__key"), *determined)
              .groupBy("__key.number", "__key.key", "__key.more")
              .agg(F.count("*").alias("__n"), *[(F.min(c) == F.max(c)).alias(f"__{c}") for c in determined]))
    verdicts = groups.groupBy("number").agg(
        F.sum(F.when(F.col("__n") > 1, F.col("__n")).otherwise(0)).alias("__n"),
        *[F.bool_and(f"__{c}").alias(f"__{c}") for c in determined])
    result, tested = {d: (held, 0) for d, held in candidates.items()}, list(candidates)
    for row in verdicts.collect():
        determinant = tested[row["number"]]
        result[determinant] = ({c for c in candidates[determinant] if row[f"__{c}"]}, row["__n"])
    return result
