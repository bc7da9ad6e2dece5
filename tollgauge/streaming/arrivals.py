"""Bronze and monthly totals from traffic lines that arrive as a stream of files.

Each job takes in what has arrived since its last run and ends.  Its checkpoint
and its rows lie below one output root: called again with that root, it goes on
where it stopped, and no line is lost or counted twice.  Rows are only ever
added, so a batch costs what its own lines cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.columns import RAW_FIELDS, SILVER_KEY, date_key
from tollgauge.operators import bronze as bronze_ops
from tollgauge.operators import silver as silver_ops
from tollgauge.operators.gold import NOT_INFORMED
from tollgauge.sources.warehouse import read_back, table_path, write_table

LINES = "file_name string, line_no bigint, line string"
FILES_PER_BATCH = 1000


def arriving_lines(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The lines in a folder's Parquet files (file_name, line_no, line), oldest files first, as a stream."""
    return spark.readStream.schema(LINES).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _take_in(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Add the rows that have arrived to a table, each exactly once; returns all rows of the table."""
    path = table_path(root, name)
    query = rows.writeStream.format("parquet").option("checkpointLocation", f"{path}_checkpoint").trigger(availableNow=True).start(path)
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bronze_from_stream(lines: DataFrame, accepted: DataFrame, root: str) -> DataFrame:
    """Bronze of all lines that have arrived so far, as stored.

    accepted has one row per loadable file (ano, file_name, arquivo_original).
    Lines of other files are left out when they arrive, and rows of a file that
    is no longer accepted when Bronze is written; a file that is accepted only
    later has to arrive again.  The rows of all batches are deduplicated
    together, with repeated ones combined before they are shuffled.
    """
    parsed = bronze_ops.header_free_rows(lines, accepted).select(*RAW_FIELDS, "arquivo_origem", "ano")
    rows = _take_in(parsed, root, "bronze_rows")
    chosen = F.broadcast(accepted.select(F.col("file_name").alias("arquivo_origem"), "ano"))
    write_table(bronze_ops.deduplicate(rows.join(chosen, ["arquivo_origem", "ano"], "left_semi"), accepted), root, "bronze")
    return read_back(lines.sparkSession, root, "bronze")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that run in here keep their state on the executors' disks; afterwards the session is as it was."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def totals_from_stream(lines: DataFrame, accepted: DataFrame, root: str) -> DataFrame:
    """(id_tempo, id_praca, volume_total): each plaza's volume in each month, from all lines that have arrived so far.

    The stream's state is the largest volume of each Silver key, so a revised
    line takes the place of the one before.  A batch stores the keys that it
    touches, and then new totals for their plazas and months only, from the
    volumes of these months.  A batch that is repeated after a stop stores the
    same again, which changes nothing.
    """
    spark = lines.sparkSession
    typed = silver_ops.standardize(bronze_ops.header_free_rows(lines, accepted))
    largest = typed.groupBy(*SILVER_KEY).agg(F.max(silver_ops.valid_volume()).alias("volume_total"))
    volumes, totals = table_path(root, "volumes"), table_path(root, "totals")
    plaza = F.coalesce("praca", F.lit(NOT_INFORMED)).alias("id_praca")

    def store(touched: DataFrame, batch: int) -> None:
        dated = touched.where("volume_total is not null").withColumn("batch", F.lit(batch).cast("long"))
        dated.repartition("mes_ano").write.mode("append").partitionBy("batch", "mes_ano").parquet(volumes)
        stored = touched.sparkSession.read.schema(dated.schema).parquet(volumes)
        changed = stored.where(F.col("batch") == batch).select("mes_ano", plaza).distinct()
        # one row for each plaza and month of the batch; months are folders, so others aren't read
        keys = stored.withColumn("id_praca", plaza).join(changed, ["mes_ano", "id_praca"], "left_semi")
        best = keys.groupBy("id_praca", *SILVER_KEY).agg(F.max("volume_total").alias("volume_total"))
        sums = best.groupBy("mes_ano", "id_praca").agg(F.sum("volume_total").cast("decimal(18,2)").alias("volume_total"))
        sums.select(date_key(F.col("mes_ano")).alias("id_tempo"), "id_praca", "volume_total", F.lit(batch).cast("long").alias("batch")).write.mode("append").parquet(totals)

    with _state_on_disk(spark):
        writer = largest.writeStream.outputMode("update").option("checkpointLocation", f"{volumes}_checkpoint").trigger(availableNow=True)
        writer.foreachBatch(store).start().awaitTermination()
    none = spark.createDataFrame([], "id_tempo string, id_praca string, volume_total decimal(18,2), batch long")
    none.write.mode("append").parquet(totals)  # so that the table is there before anything has arrived
    return spark.read.schema(none.schema).parquet(totals).groupBy("id_tempo", "id_praca").agg(F.max_by("volume_total", "batch").alias("volume_total"))
