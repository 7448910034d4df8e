"""Bringing decisions about texts back to the rows they were made for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rows_of(documents: DataFrame, decisions: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``documents`` that ``decisions`` name by (_id, _hash), with its other columns.

    ``_hash`` is the xxhash64 of the text, since an id may repeat with other
    texts.  Of rows that agree in both, one is returned where ``_once`` is
    true, else all.  Only such repeated rows are shuffled for this.
    """
    same = F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(F.col(text)) == F.col("_hash"))
    plain = documents.join(decisions.where("not _once"), same)
    single = documents.join(decisions.where("_once"), same)
    single = single.withColumn("_place", F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_id"))).where("_place = 1")
    return plain.unionByName(single.drop("_place")).drop("_id", "_hash", "_once")
