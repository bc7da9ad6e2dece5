"""Named reports: each takes a SparkSession and the folder of input tables.

Every report reads portal_catalog, landed_files and traffic_lines from
``root`` and derives what it needs with Spark: catalog reports read only the
catalog, Bronze and Silver reports run those layers as a lazy plan, and the
indicators run the whole plan up to Gold.  Jobs that write layers (and so
need an output folder) take it from the session's checkpoint folder, a fresh
sub-folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgauge.operators import analytics, backfill, daily, older_layout, provenance
from tollgauge.operators import bronze as bronze_ops
from tollgauge.operators import gold as gold_ops
from tollgauge.operators import measures as M
from tollgauge.operators import quality
from tollgauge.operators import silver as silver_ops
from tollgauge.plans import layers, marts
from tollgauge.plans.layers import TrafficSources
from tollgauge.sources import catalog as cat
from tollgauge.sources import landing
from tollgauge.sources.warehouse import default_root, read_back, settled, write_report, write_table

# Selection of the single operator-year report.
SELECTED_OPERATOR = "ROTA QUARTZO"
SELECTED_YEAR = 2025


def _src(spark: SparkSession, root: str) -> TrafficSources:
    return TrafficSources.load(spark, root)


def _bronze(spark, root) -> DataFrame:
    return _src(spark, root).bronze()


def _stored_bronze(spark, root) -> DataFrame:
    """Bronze written first, for reports whose filters on typed values would otherwise parse each raw line again."""
    return layers.write_bronze(spark, _src(spark, root), default_root(spark, "bronze")).select(*bronze_ops.BRONZE_COLUMNS)


def _silver(spark, root, keep_unknown_axles=False) -> DataFrame:
    return silver_ops.silver(_bronze(spark, root), keep_unknown_axles)


def _gold(spark, root) -> dict[str, DataFrame]:
    return layers.gold_from_sources(spark, _src(spark, root))


# --- catalog and landing --------------------------------------------------


def catalog_resources(spark, root):
    return cat.catalog_resources(landing.read_table(spark, root, "portal_catalog"))


def resource_log(spark, root):
    """The log of all resources, also written as comma-separated text."""
    log = cat.resource_log(landing.read_table(spark, root, "portal_catalog"))
    write_report(log, default_root(spark, "resource_log"), "resource_log")
    return log


def csv_candidates_by_year(spark, root):
    return cat.csv_candidates_by_year(landing.read_table(spark, root, "portal_catalog"))


def file_manifest(spark, root):
    return cat.file_manifest(landing.read_table(spark, root, "portal_catalog"))


def pending_files(spark, root):
    s = _src(spark, root)
    return cat.pending_files(s.manifest(), s.landed)


def file_quarantine(spark, root):
    return _src(spark, root).quarantine()


def catalog_changes(spark, root):
    return cat.catalog_changes(landing.read_table(spark, root, "portal_catalog"))


def landed_file_profile(spark, root):
    s = _src(spark, root)
    return landing.landed_file_profile(s.landed, s.lines)


def catalog_document_intake(spark, folder):
    """What the JSON catalog documents in folder list, with broken ones marked and the files that each would have loaded."""
    return cat.document_intake(settled(cat.read_documents(spark, folder), "catalog_documents"))


# --- layers ---------------------------------------------------------------


def bronze_layer(spark, root):
    return layers.bronze_layer(spark, _src(spark, root), default_root(spark, "bronze"))


def landed_files_bronze(catalog, folder):
    """Bronze, with its reports, from the landed Latin-1 files in folder."""
    spark = catalog.sparkSession
    return layers.bronze_layer(spark, TrafficSources.from_landing_folder(catalog, folder), default_root(spark, "bronze"))


def catalog_backfill(spark, root):
    """Silver by month as every collection of the catalog would have given it, beside the collection before."""
    s = _src(spark, root)
    files = settled(backfill.files_by_collection(s.catalog, s.landed, s.lines), "collected_files")
    volumes = settled(backfill.file_volumes(s.lines, files), "file_volumes")
    return backfill.monthly_history(files, volumes)


def silver_layer(spark, root):
    out = default_root(spark, "silver")
    bronze = layers.bronze_layer(spark, _src(spark, root), out)
    return layers.silver_layer(spark, bronze, out)


def older_layout_recovery(spark, root):
    """Silver with the years whose files lack the payment type, written as one table."""
    s, out = _src(spark, root), default_root(spark, "older_layout")
    silver = layers.stored_silver(spark, s)
    files = older_layout.older_files(s.manifest(), s.quarantine(), s.lines)
    write_table(silver.unionByName(older_layout.recovered(s.lines, files, silver)), out, "silver")
    return read_back(spark, out, "silver")


def silver_source_trace(spark, root):
    """Every Silver volume with the file and line that first stated it."""
    s = _src(spark, root)
    return settled(provenance.source_trace(s.header_free(), s.accepted()), "source_trace")


def silver_layer_keep_unknown_axles(spark, root):
    out = default_root(spark, "silver")
    bronze = layers.bronze_layer(spark, _src(spark, root), out)
    return layers.silver_layer(spark, bronze, out, keep_unknown_axles=True)


def gold_layer(spark, root):
    out = default_root(spark, "gold")
    bronze = layers.bronze_layer(spark, _src(spark, root), out)
    silver = layers.silver_layer(spark, bronze, out)
    return layers.gold_layer(spark, silver, out)


def gold_from_supplied_silver(silver):
    """The traffic fact of a Gold that is written from a Silver table made elsewhere."""
    spark = silver.sparkSession
    out = default_root(spark, "gold")
    layers.gold_layer(spark, silver_ops.conformed(silver), out)
    return read_back(spark, out, "fato_trafego")


def operator_gold_marts(spark, root):
    """A Gold for every operator; returns their operational facts with shares of the operator's year."""
    out = default_root(spark, "marts")
    marts.write_marts(layers.stored_silver(spark, _src(spark, root)), out)
    return marts.operator_payments(spark, out)


def full_refresh(spark, root):
    return layers.full_refresh(spark, _src(spark, root), default_root(spark, "full_refresh"))


def criticality_report_run(spark, root):
    """Bronze, Silver and Gold written in turn, then the criticality table written and returned."""
    out = default_root(spark, "criticality")
    layers.full_refresh(spark, _src(spark, root), out)
    table = M.criticality_table(layers.read_gold(spark, out))
    write_table(table, out, "criticality_table")
    return read_back(spark, out, "criticality_table").orderBy(F.col("ordem_gargalo").asc_nulls_last(), "rank_indice", "id_praca")


# --- star tables ----------------------------------------------------------


def fato_trafego(spark, root):
    return settled(_gold(spark, root)["fato_trafego"], "fato_trafego")


def fato_operacional(spark, root):
    return settled(_gold(spark, root)["fato_operacional"], "fato_operacional")


def dim_tempo(spark, root):
    return settled(_gold(spark, root)["dim_tempo"], "dim_tempo")


def dim_praca(spark, root):
    return _gold(spark, root)["dim_praca"]


def dim_concessionaria(spark, root):
    return _gold(spark, root)["dim_concessionaria"]


def dim_cobranca(spark, root):
    return _gold(spark, root)["dim_cobranca"]


def dim_sentido(spark, root):
    return _gold(spark, root)["dim_sentido"]


def dim_veiculo(spark, root):
    return settled(_gold(spark, root)["dim_veiculo"], "dim_veiculo")


def plaza_share_of_month(spark, root):
    return gold_ops.plaza_share_of_month(_gold(spark, root)["fato_trafego"])


def star_orphan_keys(spark, root):
    return quality.orphan_keys(_gold(spark, root), gold_ops.FACT_KEYS)


def traffic_star_wide(spark, root):
    star = M.traffic_star(_gold(spark, root))
    return star.select(
        "id_tempo", "id_praca", "id_concessionaria", "id_veiculo", "volume_total", "dias_mes",
        "categoria_eixo", "fator_desgaste", "ano", "mes", "mes_nome", "mes_ano_ordem",
        "tipo_de_veiculo", "tipo_peso",
    )


# --- indicators -----------------------------------------------------------


def total_volume(spark, root):
    return M.total_volume(_gold(spark, root))


def volume_share_by_vehicle(spark, root):
    return M.volume_share_by_vehicle(_gold(spark, root))


def plaza_flow_share(spark, root):
    return M.plaza_flow_share(_gold(spark, root))


def payment_share(spark, root):
    return M.payment_share(_gold(spark, root))


def average_daily_volume(spark, root):
    return M.average_daily_volume(_gold(spark, root))


def heavy_volume(spark, root):
    return M.heavy_volume(_gold(spark, root))


def heavy_share(spark, root):
    return M.heavy_share(_gold(spark, root))


def commercial_share(spark, root):
    return M.commercial_share(_gold(spark, root))


def total_wear(spark, root):
    return M.total_wear(_gold(spark, root))


def heavy_wear(spark, root):
    return M.heavy_wear(_gold(spark, root))


def wear_share_by_vehicle(spark, root):
    return M.wear_share_by_vehicle(_gold(spark, root))


def plaza_wear_share(spark, root):
    return M.plaza_wear_share(_gold(spark, root))


def weighted_mean_axles(spark, root):
    return M.weighted_mean_axles(_gold(spark, root))


def bottleneck_index(spark, root):
    return M.bottleneck_index(_gold(spark, root))


def bottleneck_normalized(spark, root):
    return M.bottleneck_normalized(_gold(spark, root))


def bottleneck_category(spark, root):
    return M.bottleneck_category(_gold(spark, root))


def bottleneck_order(spark, root):
    return M.bottleneck_order(_gold(spark, root))


def volume_vs_wear(spark, root):
    return M.volume_vs_wear(_gold(spark, root))


def commercial_insight(spark, root):
    return M.commercial_insight(_gold(spark, root))


def kpi_summary(spark, root):
    return M.kpi_summary(_gold(spark, root))


def vmd_series(spark, root):
    return M.vmd_series(_gold(spark, root))


def vmd_series_by_plaza(spark, root):
    return M.vmd_series_by_plaza(_gold(spark, root))


def volume_by_plaza(spark, root):
    return M.volume_by_plaza(_gold(spark, root))


def criticality_table(spark, root):
    return M.criticality_table(_gold(spark, root))


def selected_operator_year(spark, root):
    selection = {"id_concessionaria": SELECTED_OPERATOR, "ano": SELECTED_YEAR}
    return M.criticality_table(_gold(spark, root), selection)


def criticality_by_operator_year(spark, root):
    return M.criticality_by_operator_year(_gold(spark, root))


def hidden_bottlenecks(spark, root):
    return M.hidden_bottlenecks(_gold(spark, root))


def operator_scorecard(spark, root):
    return M.operator_scorecard(_gold(spark, root))


def vehicle_mix_by_plaza(spark, root):
    return M.vehicle_mix_by_plaza(_gold(spark, root))


def wear_by_axle_category(spark, root):
    return M.wear_by_axle_category(_gold(spark, root))


def payment_mix_by_month(spark, root):
    return M.payment_mix_by_month(_gold(spark, root))


def direction_share_by_plaza(spark, root):
    return M.direction_share_by_plaza(_gold(spark, root))


def heavy_share_monitor(spark, root):
    return M.heavy_share_monitor(_gold(spark, root))


def emerging_bottlenecks(spark, root):
    return M.emerging_bottlenecks(_gold(spark, root))


def automatic_payment_gaps(spark, root):
    return M.automatic_payment_gaps(_gold(spark, root))


def yearly_growth_by_operator(spark, root):
    return M.yearly_growth_by_operator(_gold(spark, root))


def top_wear_plazas(spark, root):
    return M.top_wear_plazas(_gold(spark, root))


def month_coverage_gaps(spark, root):
    return analytics.month_coverage_gaps(_gold(spark, root)["fato_trafego"])


def operator_plaza_collisions(spark, root):
    return analytics.operator_plaza_collisions(_silver(spark, root))


def criticality_clusters(spark, root):
    return analytics.criticality_clusters(M.bottleneck_normalized(_gold(spark, root)))


def plaza_volume_quantiles(spark, root):
    return analytics.plaza_volume_quantiles(_gold(spark, root)["fato_trafego"])


def monthly_volume_anomalies(spark, root):
    return analytics.monthly_volume_anomalies(_gold(spark, root)["fato_trafego"])


def vmd_forecast(spark, root):
    return analytics.vmd_forecast(_gold(spark, root)["fato_trafego"])


# --- quality --------------------------------------------------------------


def bronze_null_profile(spark, root):
    """Nulls of each Bronze column, also written as comma-separated text."""
    profile = quality.null_profile(_bronze(spark, root))
    write_report(profile, default_root(spark, "null_profile"), "bronze_null_profile")
    return profile


def bronze_duplicate_rows(spark, root):
    """Second and later copies of raw rows; the first 1,000 are also written as comma-separated text."""
    s = _src(spark, root)
    copies = settled(layers.duplicate_rows(s, layers.write_bronze(spark, s, default_root(spark, "bronze"))), "duplicate_rows")
    first = quality.first_rows(copies, ["arquivo_origem", "line_no"], layers.DUPLICATE_REPORT_ROWS)
    write_report(first, default_root(spark, "duplicate_rows"), "bronze_duplicate_rows")
    return copies


def mixed_type_profile(spark, root):
    return quality.mixed_type_profile(_bronze(spark, root))


def value_sample(spark, root):
    return quality.value_sample(_bronze(spark, root))


def raw_value_cardinality(spark, root):
    return quality.raw_value_cardinality(_bronze(spark, root))


def label_spelling_groups(spark, root):
    return quality.label_spelling_groups(layers.stored_silver(spark, _src(spark, root)))


def daily_monthly_reconciliation(spark, root):
    s = _src(spark, root)
    counts = settled(daily.daily_volumes(s.landed, s.lines), "daily_volumes")
    return daily.daily_monthly_reconciliation(counts, layers.stored_silver(spark, s))


def weekday_peaks(spark, root):
    s = _src(spark, root)
    return daily.weekday_peaks(settled(daily.daily_volumes(s.landed, s.lines), "daily_volumes"))


def daily_count_correction(spark, root):
    """Criticality after months reported day by day are added up, from a corrected Silver that is written first."""
    out = default_root(spark, "corrected")
    write_table(daily.with_days_added_up(_src(spark, root).header_free()), out, "silver")
    corrected = read_back(spark, out, "silver")
    stated = corrected.withColumn("volume_total", F.col("volume_silver"))
    return M.criticality_beside(gold_ops.gold_tables(corrected), gold_ops.gold_tables(stated))


def field_format_drift(spark, root):
    s = _src(spark, root)
    return provenance.format_drift(s.header_free(), s.accepted())


def conflict_groups(spark, root):
    return silver_ops.conflict_groups(_bronze(spark, root))


def silver_key_check(spark, root):
    return silver_ops.key_check(_silver(spark, root))


def stage_audit(spark, root):
    """Row counts of each step, taken while Bronze and Silver are written."""
    out = default_root(spark, "audit")
    layers.write_silver(layers.write_bronze(spark, _src(spark, root), out), out)
    return layers.stage_audit(spark, out)


def rejected_rows_quarantine(spark, root):
    out = default_root(spark, "quarantine")
    write_table(silver_ops.rejected_rows(_stored_bronze(spark, root)), out, "rejected_rows")
    return read_back(spark, out, "rejected_rows")


def cross_file_duplicates(spark, root):
    return bronze_ops.cross_file_duplicates(_src(spark, root).header_free())


def late_restatements(spark, root):
    return silver_ops.late_restatements(_stored_bronze(spark, root), _src(spark, root).manifest())
