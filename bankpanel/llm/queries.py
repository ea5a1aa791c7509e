"""The operators applied to a folder of tables, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankpanel.llm.bit_sliced import top_k
from bankpanel.llm.decontaminate import find_contamination
from bankpanel.llm.language_model import score_texts
from bankpanel.llm.main_text import extract_main_text
from bankpanel.llm.packing import pack_documents
from bankpanel.llm.passage_dedup import remove_shared_passages
from bankpanel.llm.quality import fit_quality, score_quality
from bankpanel.llm.repeat_dedup import remove_repeated_passages
from bankpanel.llm.simhash import near_duplicates
from bankpanel.llm.token_alignment import align_tokenizers
from bankpanel.llm.toxicity import fit_toxicity, score_toxicity
from bankpanel.llm.url_rules import judge_urls
from bankpanel.llm.whitening import whiten
from bankpanel.sources.parquet import table_path

# The address rules in force: verdict, host, path.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


# Documents are rejected below the first score and count as toxic from the second on.
GOOD_FROM = 0.5
TOXIC_FROM = 0.7


def held_out(id_col: str = "doc_id", parts: int = 3, part: int = 1):
    """Whether a document is kept from training, to measure the models on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path, the address rule that decides on it, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return judge_urls(table(spark, tables_dir, "pages"), rules)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near-duplicates."""
    return near_duplicates(table(spark, tables_dir, "documents"), words_per_shingle=3, max_distance=2)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    found = find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, from a model trained on labelled documents that are not held out."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_quality(documents, labels.where(~held_out()))
    return score_quality(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity and its worst sentence, trained like ``quality_scores``."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    model = fit_toxicity(documents, labels.where(~held_out()))
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "sentence"
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, by quantised inner product."""
    vectors = table(spark, tables_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), capacity=4096)


def deduplicated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte passages of earlier ones."""
    found = remove_shared_passages(table(spark, tables_dir, "documents"), passage=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur anywhere else."""
    found = remove_repeated_passages(table(spark, tables_dir, "documents"), passage=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens of two tokenizers line up, and how common their links are."""
    return align_tokenizers(table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the four directions of largest variance, each scaled to variance one."""
    return whiten(table(spark, tables_dir, "embeddings"), components=4)


def text_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by a model, both from documents that are not held out."""
    kept = held_out(parts=7, part=2)
    found = score_texts(table(spark, tables_dir, "documents"), ~kept)
    return found.select("doc_id", kept.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
