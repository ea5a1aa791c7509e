"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept, judges them whole, and returns
those that stay; the last one returns their token pieces placed in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpanel.llm.decontaminate import find_contamination
from bankpanel.llm.packing import pack_documents
from bankpanel.llm.passage_dedup import remove_shared_passages
from bankpanel.llm.quality import fit_quality, quality_score
from bankpanel.llm.queries import GOOD_FROM, held_out, table
from bankpanel.llm.simhash import near_duplicates
from bankpanel.session import checkpoint_dir, new_run_id


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(docs, table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality_score(model, F.col("text")) >= GOOD_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    copies = near_duplicates(docs, words_per_shingle=3, max_distance=2).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def fresh_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 bytes that earlier ones hold; those with nothing left go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    found = remove_shared_passages(docs, passage=50, whole_characters=True, carried=others)
    left = found.withColumn("text", F.col("kept").cast("string")).where("n_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    found = find_contamination(docs, table(spark, sf_dir, "benchmark"), window=10).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return pack_documents(docs, capacity=4096)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("suffix-array dedup", fresh_text),
    ("benchmark decontamination", uncontaminated_documents),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each one keeps is written to the checkpoint folder."""
    docs, folder = table(spark, sf_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{new_run_id()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
