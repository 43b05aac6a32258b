"""Finding store sites that were registered again under another id.

Registrations are typed by hand, so name and street of one site vary by a few
letters.  Two texts at most two edits apart, cut into three parts, still have one
part in common, moved by no more places than there are edits.  So texts are joined
on such parts, and only the pairs found that way are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.groups import linked_groups

#: Insertions, deletions or replacements of letters that a site's texts may differ by.
MOST_EDITS = 2


def plain_text(text: Column) -> Column:
    """Lower-case letters and digits of any script, with single spaces for all between them."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))


def link_store_records(registrations: DataFrame) -> DataFrame:
    """The store each registration belongs to: registration_id, store_group, group_size.

    Registrations match when cities are equal, name and address together hold the
    same digits in the same order, and at most MOST_EDITS edits turn one text into the
    other.  Groups are transitive and named after their smallest id.  Rows of one id
    belong together; rows without name, address or city match nothing else, and rows
    without an id are ignored.
    """
    text = plain_text(F.concat_ws(" ", "store_name", "address"))
    rows = registrations.where("registration_id IS NOT NULL").select(
        "registration_id", plain_text(F.col("city")).alias("city"),
        F.when(F.col("store_name").isNotNull() & F.col("address").isNotNull(), text).alias("text"))
    # One node per different text, named after its smallest id.
    named = rows.dropna().distinct()
    texts = named.groupBy("city", "text").agg(F.min("registration_id").alias("first"))
    same = (named.join(texts, ["city", "text"]).where("registration_id <> first")
            .select("registration_id", "first"))
    groups = linked_groups(same.union(close_texts(texts)))

    ids = rows.select("registration_id").distinct()
    found = ids.join(groups.withColumnRenamed("node", "registration_id"), "registration_id", "left").select(
        "registration_id", F.coalesce("label", "registration_id").alias("store_group"))
    sizes = found.groupBy("store_group").agg(F.count("*").alias("group_size"))
    return found.join(sizes, "store_group").select("registration_id", "store_group", "group_size")


def close_texts(texts: DataFrame) -> DataFrame:
    """Pairs of ``first`` whose texts are within MOST_EDITS edits, of one city and with equal digits."""
    texts = texts.select("first", "text", F.length("text").alias("size"),
                         F.xxhash64("city", F.regexp_replace("text", r"[^\p{Nd}]", "")).alias("site"))
    # The other text is as long or longer; it looks where equal parts can have moved to.
    kept, sought = (texts.select("first", "text", F.explode(F.array_distinct(F.array_compact(F.array(*places))))
                                 .alias("place"))
                    for places in (_places(0, moved=False),
                                   [p for longer in range(MOST_EDITS + 1) for p in _places(longer)]))
    pairs = kept.join(sought.select(F.col("first").alias("second"), F.col("text").alias("other"), "place"),
                      "place")
    return (pairs.where(F.col("first") != F.col("second"))
            .where(F.levenshtein("text", "other", MOST_EDITS) >= 0)
            .select("first", "second").distinct())


def _places(longer: int, moved: bool = True) -> list[Column]:
    """Hashes of site, size and part of a text, as found in a row's text that is ``longer`` than it.

    With more edits before a part than there are parts before it, fewer edits than parts
    are left behind it, so that a later part is equal, and the same holds from the end.  So
    some equal part has moved by no more places than there are parts before it, and from
    the end by no more than there are behind it.
    """
    size = F.col("size") - longer
    width, found = F.floor(size / (MOST_EDITS + 1)).cast("int"), []
    for part in range(MOST_EDITS + 1):
        start = width * part
        length = width if part < MOST_EDITS else size - start
        moves = [m for m in range(-part, part + 1) if abs(longer - m) <= MOST_EDITS - part]
        for move in moves if moved else [0]:
            fits = (start + move >= 0) & (start + move + length <= F.col("size")) & (size >= 0)
            found.append(F.when(fits, F.xxhash64("site", size, F.lit(part),
                                                 F.substr("text", start + move + 1, length))))
    return found
