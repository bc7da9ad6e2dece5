"""The batch jobs: catalog selection, Bronze, Silver, Gold and a full refresh.

Each job reads its input DataFrames, writes its tables below an output root
and returns what it wrote, read back from storage.  Reading the written table
back cuts the lineage, so the next layer (and a restarted run) starts from
stored data instead of recomputing from raw lines, and a lost executor costs
at most the stage it was running.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tollgauge.functions.columns import RAW_FIELDS, SILVER_KEY, date_key
from tollgauge.functions.joins import per_year
from tollgauge.operators import bronze as bronze_ops
from tollgauge.operators import gold as gold_ops
from tollgauge.operators import quality
from tollgauge.operators import silver as silver_ops
from tollgauge.sources.catalog import file_manifest, resource_log
from tollgauge.sources.landing import BLANK, HEADER, accepted, file_verdicts, landed_in, read_landed_files, read_table, rejected
from tollgauge.sources.warehouse import default_root, read_back, settled, table_exists, table_path, write_report, write_table

DUPLICATE_REPORT_ROWS = 1000
LINE_ORDER = ["arquivo_origem", "line_no"]


class TrafficSources:
    """The three input tables of a run, with the file selection resolved once.

    The manifest and the accepted files hold one row per year; they are
    computed once per run into small in-memory tables, so that the plans that
    read them (loading, quarantine, audit) do not each recompute the catalog
    selection and the per-file checks.
    """

    def __init__(self, catalog: DataFrame, landed: DataFrame, lines: DataFrame):
        self.catalog = catalog
        self.landed = landed
        self.lines = lines

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> TrafficSources:
        """Read portal_catalog, landed_files and traffic_lines below root."""
        return cls(
            read_table(spark, root, "portal_catalog"),
            read_table(spark, root, "landed_files"),
            read_table(spark, root, "traffic_lines"),
        )

    @classmethod
    def from_landing_folder(cls, catalog: DataFrame, folder: str) -> TrafficSources:
        """The landed Latin-1 files themselves as the source, instead of tables about them; only chosen files are read."""
        spark = catalog.sparkSession
        manifest, landed = per_year(file_manifest(catalog)), landed_in(spark, folder)
        chosen = landed.join(F.broadcast(manifest), F.col("file_name") == F.col("arquivo_origem"), "left_semi")
        return cls(catalog, landed, read_landed_files(spark, folder, sorted(row["file_name"] for row in chosen.collect())))

    @cached_property
    def _manifest(self) -> DataFrame:
        return per_year(file_manifest(self.catalog))

    @cached_property
    def _verdicts(self) -> DataFrame:
        return per_year(file_verdicts(self._manifest, self.landed, self.lines))

    def manifest(self) -> DataFrame:
        """The chosen file of each year."""
        return self._manifest

    def accepted(self) -> DataFrame:
        """Loadable chosen files: ano, file_name, arquivo_original."""
        return accepted(self._verdicts)

    def quarantine(self) -> DataFrame:
        """Chosen files that cannot be loaded, with the reason."""
        return rejected(self._verdicts)

    def header_free(self) -> DataFrame:
        return bronze_ops.header_free_rows(self.lines, self.accepted())

    def bronze(self) -> DataFrame:
        return bronze_ops.bronze(self.lines, self.accepted())


def _observed_write(df: DataFrame, counts: dict[str, Column], finish: Callable[[DataFrame], DataFrame], root: str, name: str) -> dict[str, int]:
    """Store finish(df) as a table; returns counts over the rows of df, taken while they are written.

    df must come straight from an aggregate.  Its rows are then counted by the
    tasks that write, each of which counts once, even if a lost executor makes
    Spark repeat earlier ones.
    """
    metrics = Observation()
    write_table(finish(df.observe(metrics, *[F.coalesce(count, F.lit(0)).alias(key) for key, count in counts.items()])), root, name)
    return {key: metrics.get.get(key, 0) for key in counts}


def _write_steps(spark: SparkSession, steps: list[tuple], root: str, name: str) -> None:
    write_table(spark.createDataFrame(steps, "ordem int, etapa string, rows_in long, rows_out long"), root, f"{name}_steps")


def write_bronze(spark: SparkSession, src: TrafficSources, root: str) -> DataFrame:
    """Write Bronze in one pass over the lines, with the row counts of its steps; returns it as stored.

    The stored table also has linha_origem, the line that a row comes from,
    copias, how often it stands in the accepted files, and ultima_copia, where
    it does so last.
    """
    copies, kind = F.col("copias"), F.col("sem_dados")
    counts = {
        "read": F.sum(copies),
        "blank": F.sum(F.when(kind == BLANK, copies)),
        "headers": F.sum(F.when(kind == HEADER, copies)),
        "distinct": F.count_if(kind.isNull()),
    }
    tuples = bronze_ops.counted_tuples(src.lines, src.accepted())
    n = _observed_write(tuples, counts, lambda df: bronze_ops.with_first_copy(df, src.accepted()), root, "bronze")
    filled = n["read"] - n["blank"]
    steps = [(1, "leitura", n["read"], filled), (2, "cabecalhos", None, filled - n["headers"]), (3, "deduplicacao", None, n["distinct"])]
    _write_steps(spark, steps, root, "bronze")
    return read_back(spark, root, "bronze")


def bronze_layer(spark: SparkSession, src: TrafficSources, root: str) -> DataFrame:
    """Select files, load, drop headers, deduplicate; write Bronze and its reports.

    Writes: resource_log and file_quarantine (text), bronze (Parquet), then
    bronze_null_profile and the first copies of bronze_duplicate_rows (text).
    Returns Bronze as stored.
    """
    write_report(resource_log(src.catalog), root, "resource_log")
    write_report(src.quarantine(), root, "file_quarantine")
    stored = write_bronze(spark, src, root)
    bronze = stored.select(*bronze_ops.BRONZE_COLUMNS)
    write_report(quality.null_profile(bronze), root, "bronze_null_profile")
    copies = duplicate_rows(src, stored, DUPLICATE_REPORT_ROWS)
    write_report(quality.first_rows(copies, LINE_ORDER, DUPLICATE_REPORT_ROWS), root, "bronze_duplicate_rows")
    return bronze


def duplicate_rows(src: TrafficSources, bronze: DataFrame, first: int | None = None) -> DataFrame:
    """Second and later copies of raw rows, from Bronze as write_bronze stores it.

    Bronze tells where the last copy of a row is, so only rows with more than
    two copies are looked up among the lines.  If just the first rows by file
    and line are wanted, that many last copies bound the lines to look at;
    what is returned then has those rows, and may lack later ones.
    """
    last, lines = bronze_ops.last_copies(bronze, src.accepted()), src.header_free()
    end = last.orderBy(*LINE_ORDER).offset(first - 1).first() if first else None
    if end is not None:
        file, line = F.col("arquivo_origem"), F.col("line_no")
        lines = lines.where((file < end["arquivo_origem"]) | ((file == end["arquivo_origem"]) & (line <= end["line_no"])))
    repeated = settled(bronze.where("copias > 2").select(*RAW_FIELDS, "arquivo_origem", "linha_origem"), "repeated_rows")
    return last.where("copias = 2").drop("copias").union(bronze_ops.duplicate_rows(lines, repeated))


def write_silver(bronze: DataFrame, root: str, keep_unknown_axles: bool = False, name: str = "silver") -> DataFrame:
    """Write Silver and its conflict report in one pass over Bronze, with the row counts of its steps; returns Silver as stored.

    What the pass finds out about each key is stored first, and both tables are taken from that.
    """
    spark, has_volume = bronze.sparkSession, F.col("volume_total").isNotNull()
    counts = {"valid": F.sum("linhas"), "keys": F.count_if(F.col("linhas") > 0), "rows": F.count_if(has_volume)}
    keys = silver_ops.stated_keys(silver_ops.standardize(bronze, keep_unknown_axles))
    n = _observed_write(keys, counts, lambda df: df.where(has_volume), root, f"{name}_chaves")
    stated = read_back(spark, root, f"{name}_chaves")
    write_table(silver_ops.conflicts(stated), root, f"{name}_conflitos")
    write_table(stated.select(*silver_ops.SILVER_COLUMNS), root, name)
    _write_steps(spark, [(4, "chaves_nulas", None, n["valid"]), (5, "consolidacao", None, n["keys"]), (6, "invalidos", None, n["rows"])], root, name)
    return read_back(spark, root, name)


def stage_audit(spark: SparkSession, root: str, silver: str = "silver") -> DataFrame:
    """The row counts of each step, as noted when Bronze and Silver below root were written."""
    return quality.stage_audit(read_back(spark, root, "bronze_steps").union(read_back(spark, root, f"{silver}_steps")))


def _require_unique_keys(silver: DataFrame, name: str) -> None:
    """Raise an error if rows repeat a seven-column key.

    Keys with different checksums differ, so the keys themselves are compared
    only if a checksum comes twice.
    """
    sums = silver.groupBy(F.xxhash64(*SILVER_KEY)).agg(F.count("*").alias("_rows"))
    if (sums.agg(F.max("_rows")).first()[0] or 0) > 1:
        repeated = silver_ops.key_check(silver).first()["duplicados"]
        if repeated:
            raise ValueError(f"{name}: {repeated} rows repeat a seven-column key")


def silver_layer(
    spark: SparkSession, bronze: DataFrame, root: str, keep_unknown_axles: bool = False, name: str = "silver"
) -> DataFrame:
    """Standardise and consolidate Bronze; write Silver and its conflict report.

    The stored table is checked for a unique seven-column key before it is
    returned; a duplicate raises instead of flowing into Gold.
    """
    stored = write_silver(bronze, root, keep_unknown_axles, name)
    _require_unique_keys(stored, name)
    return stored


def gold_layer(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Write the two facts, then the six dimensions derived from the stored facts.

    Returns one row per table with its row count, counted on the stored tables.
    """
    write_table(gold_ops.traffic_fact(silver), root, "fato_trafego")
    write_table(gold_ops.operational_fact(silver), root, "fato_operacional")
    traffic = read_back(spark, root, "fato_trafego")
    operational = read_back(spark, root, "fato_operacional")
    for name, dim in gold_ops.dimensions(traffic, operational).items():
        write_table(dim, root, name)
    return table_counts(spark, root, gold_ops.GOLD_TABLES)


def read_gold(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_back(spark, root, name) for name in gold_ops.GOLD_TABLES}


def table_counts(spark: SparkSession, root: str, names: list[str], layer: str | None = None) -> DataFrame:
    """(tabela, linhas) for stored tables, optionally with their layer name."""
    out = None
    for name in names:
        part = read_back(spark, root, name).agg(F.count("*").cast("long").alias("linhas"))
        cols = [F.lit(name).alias("tabela"), "linhas"]
        if layer is not None:
            cols.insert(0, F.lit(layer).alias("camada"))
        part = part.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def _layer_run(spark: SparkSession, root: str, layer: str, source: str, build: Callable[[], object]) -> str:
    """Build a layer unless it was built from this source to the end; returns the id of the run that built it.

    The record of a run is cleared before the layer is written and stored after
    everything that belongs to it, so a run that stopped part-way leaves none.
    """
    name = f"runs/{layer}"
    if table_exists(spark, root, name):
        last = read_back(spark, root, name).first()
        if last["source"] == source:
            return last["run"]
    run = uuid.uuid4().hex

    def record(state: str) -> None:
        write_table(spark.createDataFrame([(state, run)], "source string, run string"), root, name)

    record("unfinished")
    build()
    record(source)
    return run


def landed_state(src: TrafficSources) -> str:
    """What Bronze is loaded from: the chosen files with their verdicts' outcome and when they landed."""
    landed = {row["file_name"]: str(row["landed_at"]) for row in src.landed.join(F.broadcast(src.manifest()), F.col("file_name") == F.col("arquivo_origem"), "left_semi").collect()}
    accepted = {row["file_name"] for row in src.accepted().collect()}
    chosen = sorted(row["arquivo_origem"] for row in src.manifest().collect())
    return json.dumps([[name, landed.get(name), name in accepted] for name in chosen])


def full_refresh(spark: SparkSession, src: TrafficSources, root: str) -> DataFrame:
    """Catalog selection, Bronze, Silver and Gold in order, each read back from storage.

    Can be called again with the same root.  A layer is kept only if its last
    run ended and its input is the same: for Bronze the chosen files and when
    they landed, for the others the run of the layer before.  After a stop or
    with new files the tables are therefore those of a run from the beginning.
    Also writes stage_audit.
    """

    def silver() -> None:
        silver_layer(spark, read_back(spark, root, "bronze"), root)
        write_table(stage_audit(spark, root), root, "stage_audit")

    run = _layer_run(spark, root, "bronze", landed_state(src), lambda: bronze_layer(spark, src, root))
    run = _layer_run(spark, root, "silver", run, silver)
    _layer_run(spark, root, "gold", run, lambda: gold_layer(spark, read_back(spark, root, "silver"), root))
    return (
        table_counts(spark, root, ["bronze"], "bronze")
        .unionByName(table_counts(spark, root, ["silver"], "silver"))
        .unionByName(table_counts(spark, root, gold_ops.GOLD_TABLES, "gold"))
    )


def stored_silver(spark: SparkSession, src: TrafficSources, keep_unknown_axles: bool = False) -> DataFrame:
    """Silver from the raw lines, written to a new folder and read back."""
    root = default_root(spark, "silver")
    write_table(silver_ops.silver(src.header_free(), keep_unknown_axles), root, "silver")
    return read_back(spark, root, "silver")


def gold_from_sources(spark: SparkSession, src: TrafficSources, keep_unknown_axles: bool = False) -> dict[str, DataFrame]:
    """The eight Gold tables as lazy plans over a Silver table that is written for them.

    Reports join facts and dimensions, which all come from Silver: with that
    stored, the raw lines are read and parsed once however many of them a
    report uses.  A pipeline that serves many reports writes all layers with
    full_refresh and reads them back instead.
    """
    return gold_ops.gold_tables(stored_silver(spark, src, keep_unknown_axles))


def bronze_append(spark: SparkSession, src: TrafficSources, root: str, name: str = "bronze") -> DataFrame:
    """Load only the accepted files that the stored Bronze under root lacks.

    Without a stored Bronze this is a full load.  Otherwise the pending files
    are the accepted ones whose name is not among Bronze's arquivo_origem;
    only their lines are parsed, and their rows are merged into the stored
    table.  With nothing pending the stored table is returned untouched, so
    a rerun after a stop reloads nothing.

    A stored file that is no longer accepted, as when a year's plain file is
    replaced by a consolidated one, also means a full load: its rows go, but
    Bronze doesn't tell which of them stand in other files too.
    """
    if table_exists(spark, root, name):
        stored = read_back(spark, root, name)
        loaded = bronze_ops.loaded_files(stored)
        if loaded.join(F.broadcast(src.accepted()), "file_name", "left_anti").isEmpty():
            pending = per_year(src.accepted().join(loaded, "file_name", "left_anti"))
            if pending.isEmpty():
                return stored
            new_rows = bronze_ops.header_free_rows(src.lines, pending)
            write_table(bronze_ops.merge_new_rows(stored, new_rows, src.accepted()), root, name)
            return read_back(spark, root, name)
    write_table(src.bronze(), root, name)
    return read_back(spark, root, name)


def silver_upsert_layer(
    spark: SparkSession, new_bronze: DataFrame, root: str, keep_unknown_axles: bool = False, name: str = "silver"
) -> DataFrame:
    """Merge new Bronze rows into the stored Silver under root and replace it.

    Without a stored Silver the new rows form it.  The merged table's
    seven-column key is checked.
    """
    if not table_exists(spark, root, name):
        return silver_layer(spark, new_bronze, root, keep_unknown_axles, name)
    stored = read_back(spark, root, name)
    write_table(silver_ops.upsert(stored, new_bronze, keep_unknown_axles), root, name)
    result = read_back(spark, root, name)
    _require_unique_keys(result, name)
    return result


def refresh_gold_months(spark: SparkSession, silver: DataFrame, root: str) -> dict[str, DataFrame]:
    """Bring Gold up to date with Silver by computing only the months that changed; returns all eight tables.

    gold_months records for each month what its Silver rows were and which run
    computed its facts.  A run adds the facts of new and changed months beside
    the old ones and then stores the new record, which decides what is read.
    Files of other months are left alone, months that Silver no longer has
    disappear, and a run that stops half-way changes nothing.
    """
    run = f"run-{uuid.uuid4().hex}"
    months = gold_ops.month_states(silver)
    if table_exists(spark, root, "gold_months"):
        months = months.join(F.broadcast(read_back(spark, root, "gold_months")), gold_ops.MONTH_STATE, "left")
    else:
        months = months.withColumn("run", F.lit(None).cast("string"))
    # at most one row for each month of the years 1677 to 2262
    months = spark.createDataFrame(months.fillna(run, "run").collect(), months.schema)
    changed = silver.join(F.broadcast(months.where(F.col("run") == run)), "mes_ano", "left_semi")

    facts = {}
    for name, fact in {"fato_trafego": gold_ops.traffic_fact, "fato_operacional": gold_ops.operational_fact}.items():
        rows, path = fact(changed).withColumn("run", F.lit(run)), table_path(root, f"{name}_by_run")
        rows.write.mode("append").partitionBy("run").parquet(path)
        current = months.select(date_key(F.col("mes_ano")).alias("id_tempo"), "run")
        stored = spark.read.schema(rows.schema).parquet(path)
        facts[name] = stored.join(F.broadcast(current), ["id_tempo", "run"], "left_semi").drop("run")
    write_table(months, root, "gold_months")
    for name, dimension in gold_ops.dimensions(facts["fato_trafego"], facts["fato_operacional"]).items():
        write_table(dimension, root, name)
        facts[name] = read_back(spark, root, name)
    return facts
