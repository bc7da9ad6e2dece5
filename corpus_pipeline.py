"""From raw documents to token ids for training, in five stages.

Each stage reads what the one before it has kept and returns a table that is
written before the next one starts, so a lost executor never costs more than
a stage.  The folder given to run holds the tables documents and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm import decontamination, language, repeats, simhash, tokens
from tollgauge.llm.components import small_batches
from tollgauge.sources.warehouse import default_root, read_back, write_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents whose text is in no known language, and fills in languages that aren't stated."""
    small_batches(spark)
    model = language.train(docs)
    found = docs.withColumn("_found", language.predict(F.col("text"), model)).where("not _found.rejected")
    return found.withColumn("lang", F.coalesce("lang", "_found.language")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies: that with the smallest doc_id."""
    small_batches(spark)
    row = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.withColumn("_row", row)
    found = simhash.near_duplicates(keyed, id_column="_row", shingle_words=3, max_bits=3)
    first = found.where("_row = component_id").select("_row").distinct()
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def passages_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves each passage of 50 or more words in one document, and drops documents that were nothing else."""
    small_batches(spark)
    found = repeats.keep_one_copy(docs, min_words=50)
    return found.withColumn("n_chars", F.length("text").cast("long")).where(F.col("text").rlike(r"\S")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a benchmark item."""
    small_batches(spark)
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    leaks = F.size(decontamination.leaks(F.col("text"), benchmark))
    return docs.where(leaks == 0)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, packed as little-endian unsigned 32-bit integers."""
    small_batches(spark)
    return tokens.tokenize(docs, tokens.default_ranks()).select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", passages_once),
    ("benchmark_leaks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in folder; their tables stay in a new folder below the checkpoint folder."""
    root = default_root(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        write_table(stage(spark, docs, folder), root, name)
        docs = read_back(spark, root, name)
    return docs
