"""A bounded, repeatable sample of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(documents: DataFrame, labels: DataFrame, limit: int, id_col: str, text_col: str, label_col: str) -> list[tuple[str, int]]:
    """(text, label) of at most ``limit`` documents, those with the smallest hashes of their ids.

    ``labels`` has ``id_col`` and ``label_col``; rows with a null in either are left out,
    and an id with several labels takes the largest.  Null texts count as empty.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
        .groupBy("id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(limit)
    )
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = texts.join(chosen, "id").select("id", "text", "label").collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: r["id"])]
