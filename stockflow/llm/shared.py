"""Helpers the corpus operators have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.session import shared_dir

#: A run of characters between ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Stands for a missing doc_id in Python, where null would turn long ids into rounded floats.
NO_ID = -(1 << 63)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    A lost executor loses nothing: later reads take the rows from that folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()
