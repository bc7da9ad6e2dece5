"""The open-data catalog: flatten its documents and choose one file per year.

A catalog document lists the portal's resources in order.  Each collection is
one row of the catalog table; the latest collection drives file selection.
Catalog tables hold tens of rows, yet everything here stays a DataFrame so the
selection can be joined to the (large) traffic lines without a driver round
trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import extract_year, file_slug, fold_ascii, resource_kind
from tollgauge.sources.landing import landed_in

MIN_YEAR = 2016


def latest_snapshot(catalog: DataFrame) -> DataFrame:
    """The catalog row with the latest collected_at (snapshot_id breaks ties)."""
    w = Window.orderBy(F.col("collected_at").desc(), F.col("snapshot_id").desc())
    return catalog.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def flatten_resources(catalog: DataFrame) -> DataFrame:
    """One row per listed resource of every collection, with its 0-based pos."""
    return catalog.select(
        "snapshot_id",
        "collected_at",
        F.posexplode("result.resources").alias("pos", "res"),
    ).select(
        "snapshot_id",
        "collected_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("res.name").alias("name"),
        F.col("res.format").alias("format"),
        F.col("res.url").alias("url"),
    )


def catalog_resources(catalog: DataFrame) -> DataFrame:
    """The latest catalog's resources as stored, in listed order."""
    return (
        flatten_resources(latest_snapshot(catalog))
        .select("pos", "name", "format", "url")
        .orderBy("pos")
    )


def resource_log(catalog: DataFrame) -> DataFrame:
    """Every resource of every collection with its folded name and collection time."""
    return flatten_resources(catalog).select(
        F.col("snapshot_id"),
        F.col("pos"),
        F.col("name").alias("nome_original"),
        fold_ascii(F.col("name")).alias("nome_normalizado"),
        F.col("format").alias("formato"),
        F.col("url"),
        F.col("collected_at").cast("timestamp_ntz").alias("data_coleta"),
    )


def dated_csv(resources: DataFrame) -> DataFrame:
    """The CSV resources whose folded name carries a 20xx year, with the columns folded and ano."""
    folded = resources.withColumn("folded", fold_ascii("name"))
    return folded.where(F.lower("format") == "csv").withColumn("ano", extract_year(F.col("folded"))).where(F.col("ano").isNotNull())


def csv_candidates(catalog: DataFrame) -> DataFrame:
    """The dated CSV resources of the latest catalog."""
    return dated_csv(flatten_resources(latest_snapshot(catalog)))


def csv_candidates_by_year(catalog: DataFrame) -> DataFrame:
    """Per year, the candidate names in catalog order (repeats kept)."""
    return (
        csv_candidates(catalog)
        .groupBy("ano")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "name"))).alias("c"))
        .select(
            "ano",
            F.transform("c", lambda s: s["name"]).alias("candidatos"),
            F.size("c").cast("int").alias("n"),
        )
        .orderBy("ano")
    )


def chosen_files(resources: DataFrame, catalog_key: str, min_year: int = MIN_YEAR) -> DataFrame:
    """The files that each catalog would have loaded: per year the first consolidated one, else the first plain one.

    resources may hold many catalogs, told apart by the column catalog_key;
    each is judged by itself.  Years before min_year or with daily files only
    have no row.
    """
    cand = (
        dated_csv(resources)
        .where(F.col("ano") >= min_year)
        .withColumn("tipo", resource_kind(F.col("folded")))
        .where(F.col("tipo") != "diario")
    )
    priority = F.when(F.col("tipo") == "consolidado", 0).otherwise(1)
    w = Window.partitionBy(catalog_key, "ano").orderBy(priority, F.col("pos"))
    return (
        cand.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .select(
            catalog_key,
            "ano",
            "pos",
            F.col("name").alias("nome_original"),
            "tipo",
            "url",
            file_slug(F.col("folded")).alias("arquivo_origem"),
        )
    )


def file_manifest(catalog: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """The chosen file of each year from min_year in the latest catalog."""
    return chosen_files(flatten_resources(latest_snapshot(catalog)), "snapshot_id", min_year).drop("snapshot_id").orderBy("ano")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(documento, valido, pos, name, format, url): the resources listed by the JSON catalog documents in folder.

    A document is one JSON object with a list at result.resources.  One that is
    empty or cut short, goes on after the object or lacks the list gives a single row
    with valido false; an empty list gives none.  Fields that a resource lacks
    are null, and further ones don't matter.
    """
    texts = spark.read.text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("documento"), "value")
    texts = landed_in(spark, folder).select(F.col("file_name").alias("documento")).join(texts, "documento", "left")
    # in brackets, anything but white space after the object is an error too
    parsed = texts.select("documento", F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))).alias("document"))
    alone = F.size(F.try_variant_get("document", "$", "array<variant>")) == 1
    listed = F.try_variant_get("document", "$[0].result.resources", "array<struct<name: string, format: string, url: string>>")
    found = parsed.select("documento", F.when(alone, listed).alias("resources"))
    whole = found.where("resources is not null").select("documento", F.lit(True).alias("valido"), F.posexplode("resources").alias("pos", "resource"))
    broken = found.where("resources is null").select("documento", F.lit(False).alias("valido"))
    return whole.select("documento", "valido", "pos", "resource.*").unionByName(broken, allowMissingColumns=True)


def document_intake(resources: DataFrame) -> DataFrame:
    """The resources of read_documents with their folded names, and escolhido for those that the document alone would have loaded."""
    picked = chosen_files(resources.where("valido"), "documento").select("documento", "pos", F.lit(True).alias("picked"))
    found = resources.join(picked, ["documento", "pos"], "left")
    return found.select(
        "documento",
        "valido",
        "pos",
        F.col("name").alias("nome_original"),
        fold_ascii("name").alias("nome_normalizado"),
        F.col("format").alias("formato"),
        "url",
        F.when(F.col("valido"), F.coalesce("picked", F.lit(False))).alias("escolhido"),
    )


def pending_files(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Manifest files with no landed file of the same name."""
    return (
        manifest.join(landed, manifest["arquivo_origem"] == landed["file_name"], "left_anti")
        .select("ano", "arquivo_origem", "url")
        .orderBy("ano")
    )


def catalog_changes(catalog: DataFrame) -> DataFrame:
    """Resources (name, format) added or removed between consecutive collections."""
    order = Window.orderBy("collected_at", "snapshot_id")
    snaps = catalog.select("snapshot_id", "collected_at").withColumn("seq", F.row_number().over(order))
    ids = (
        flatten_resources(catalog)
        .join(snaps.select("snapshot_id", "seq"), "snapshot_id")
        .select("seq", "name", "format")
        .dropDuplicates()
    )
    nxt = ids.withColumn("seq", F.col("seq") + 1)
    same = ["name", "format"]

    def keyed(df, alias):
        return df.alias(alias)

    cur, prev = keyed(ids, "c"), keyed(nxt, "p")
    cond = (
        (F.col("c.seq") == F.col("p.seq"))
        & F.col("c.name").eqNullSafe(F.col("p.name"))
        & F.col("c.format").eqNullSafe(F.col("p.format"))
    )
    added = cur.join(prev, cond, "left_anti").where("seq > 1").select("seq", *same, F.lit("novo").alias("mudanca"))
    removed = (
        prev.join(cur, cond, "left_anti")
        .join(snaps.select("seq"), "seq")
        .select("seq", *same, F.lit("removido").alias("mudanca"))
    )
    return (
        added.unionByName(removed)
        .join(snaps.select("seq", "snapshot_id"), "seq")
        .select("snapshot_id", "name", "format", "mudanca")
    )
