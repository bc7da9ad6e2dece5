"""Named jobs over the text tables: each takes a session and the folder of the tables.

They read documents, pages, labels, embeddings and benchmark below that folder
and return one row for each input row unless their description says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.llm import centroids, decontamination, language, main_text, neighbours, quality, repeats, sharding, simhash, tokens, url_filters, vectors

from tollgauge.llm.components import small_batches, stored

#: Web addresses to keep or leave out: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, as 16 hex digits, and the smallest doc_id of its near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the rule of URL_RULES that fits best, and whether to allow or block it."""
    pages = _table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filters.judge(pages.select("page_id", "url"), rules, url_filters.page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, with digests of the token ids and of the bytes decoded from them."""
    ranks = tokens.default_ranks()
    encoded = tokens.tokenize(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = tokens.decode_column(F.col("ids"), tokens.read_ranks(ranks))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 24 shards with nearly equal bytes."""
    placed = sharding.balanced_shards(_table(spark, folder, "documents"), shards=24)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def _fold(folds: int, held: int) -> Column:
    """Whether a document belongs to the part that no training sees, by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents and held against the rest."""
    documents = _table(spark, folder, "documents").withColumn("held_out", _fold(5, 0))
    model = language.train(documents.where("not held_out"))
    found = documents.select("doc_id", "held_out", language.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labels and held against the rest."""
    documents = quality.described(_table(spark, folder, "documents")).withColumn("held_out", _fold(4, 2))
    documents = stored(documents.select("doc_id", "held_out", "statistics"))
    labels = _table(spark, folder, "labels").select("doc_id", "quality")
    model = quality.train(documents.where("not held_out").join(labels, "doc_id"))
    scored = quality.score(documents, model).select("doc_id", "held_out", "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    pages = _table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text.main_text(F.col("html"), main_text.train(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each place where a document holds a benchmark item: doc_id, item_id, begin, end and edits."""
    found = decontamination.leaks(F.col("text"), _table(spark, folder, "benchmark"))
    places = _table(spark, folder, "documents").select("doc_id", F.inline(found))
    return places.withColumnRenamed("passage", "item_id")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near copies at a cosine of 0.95 or more, and the smallest vec_id of its group."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"), least=0.95)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each passage of 50 or more words that a document shares with another: doc_id, begin and end in words, and whether it is the copy to keep."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    places = F.expr("array(struct(key, begin, end, false as kept), struct(other as key, other_begin as begin, other_end as end, true as kept))")
    found = repeats.shared_passages(documents, min_words=50).select(F.inline(places)).distinct()
    keys = documents.select("doc_id", repeats.document_key("doc_id", "text").alias("key")).distinct()
    return found.join(keys, "key").select("doc_id", "begin", "end", "kept")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster of 8, its squared distance to the centroid, the sums of these distances, and a digest of the centroid."""
    members, centres = centroids.cluster(_table(spark, folder, "embeddings"), size=64, scale=1024, clusters=8, rounds=10, seed=3)
    total = centres.agg(F.sum("inertia").alias("inertia"))
    digest = F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    known = centres.select("cluster", F.col("inertia").alias("cluster_inertia"), digest).crossJoin(F.broadcast(total))
    return members.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 vectors nearest to each one whose vec_id is divisible by 100."""
    embeddings = _table(spark, folder, "embeddings")
    return neighbours.nearest(embeddings, embeddings.where(F.col("vec_id") % 100 == 0), k=10)
