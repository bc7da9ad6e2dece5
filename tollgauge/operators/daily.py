"""Daily counts: those of landed files that the monthly pipeline leaves unused, and those inside monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import SILVER_KEY, date_from_iso, day_iso_text, ratio, strip_edges
from tollgauge.operators.bronze import header_free_rows
from tollgauge.operators.gold import fill_labels
from tollgauge.operators.silver import SILVER_COLUMNS, consolidate, standardize, valid_volume
from tollgauge.sources.landing import loadable

PLAZA_MONTH = ["concessionaria", "praca", "mes_ano"]


def daily_files(landed: DataFrame) -> DataFrame:
    """The landed files with daily counts, whether or not the catalog lists them."""
    return landed.where(F.col("file_name").contains("diario") & ~F.col("file_name").contains("consolidado")).select("file_name").distinct()


def daily_volumes(landed: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per date and the six other key columns of Silver, with the largest volume; mes_ano is the date.

    Files that can't be loaded are left out, and so are rows without a date that
    names its day, an axle category or a volume.
    """
    files = loadable(lines, daily_files(landed)).select("file_name", F.lit(None).cast("string").alias("arquivo_original"), F.lit(None).cast("int").alias("ano"))
    return consolidate(standardize(header_free_rows(lines, files), days=True))


def daily_monthly_reconciliation(daily: DataFrame, silver: DataFrame) -> DataFrame:
    """Per operator, plaza and month of the daily counts: their sum beside Silver's volume, and the difference.

    Both are added up by month before they are joined.  volume_mensal and
    diferenca are null where Silver has no rows.
    """
    by_date = fill_labels(daily).groupBy("concessionaria", "praca", "mes_ano").agg(F.sum("volume_total").alias("volume"))
    sums = by_date.groupBy("concessionaria", "praca", F.trunc("mes_ano", "month").alias("mes_ano")).agg(
        F.count("*").cast("int").alias("dias_informados"), F.sum("volume").cast("decimal(38,2)").alias("volume_diario")
    )
    monthly = fill_labels(silver).groupBy(*PLAZA_MONTH).agg(F.sum("volume_total").cast("decimal(38,2)").alias("volume_mensal"))
    difference = (F.col("volume_mensal") - F.col("volume_diario")).cast("decimal(38,2)")
    return sums.join(monthly, PLAZA_MONTH, "left").withColumn("diferenca", difference)


def weekday_peaks(daily: DataFrame) -> DataFrame:
    """Per operator, plaza and weekday (1 is Monday): days counted, mean and largest day, and the share of heavy vehicles.

    fator_dia is the weekday's mean over the mean of all the plaza's days.  Dates
    without rows count nowhere.  Of equal largest days the earliest is named.
    """
    heavy = F.when(F.col("tipo_de_veiculo") == "COMERCIAL", F.col("volume_total")).otherwise(0)
    plaza = ["concessionaria", "praca"]
    days = fill_labels(daily).groupBy(*plaza, "mes_ano").agg(F.sum("volume_total").cast("decimal(38,2)").alias("volume"), F.sum(heavy).alias("pesado"))
    peak = F.max(F.struct("volume", (-F.unix_date("mes_ano")).alias("before")))
    weekdays = days.groupBy(*plaza, (F.weekday("mes_ano") + 1).alias("dia_semana")).agg(
        F.count("*").cast("int").alias("dias"), F.sum("volume").alias("_volume"), F.sum("pesado").alias("_heavy"), peak.alias("_peak")
    )
    week = Window.partitionBy(*plaza)  # seven rows at most
    mean, overall = ratio(F.col("_volume"), F.col("dias")), ratio(F.sum("_volume").over(week), F.sum("dias").over(week))
    return weekdays.select(
        *plaza, "dia_semana", "dias", mean.alias("volume_medio"), ratio(mean, overall).alias("fator_dia"), ratio(F.col("_heavy"), F.col("_volume")).alias("pct_pesados"),
        F.col("_peak.volume").alias("volume_pico"), F.date_from_unix_date(-F.col("_peak.before")).alias("data_pico"),
    )


def with_days_added_up(rows: DataFrame) -> DataFrame:
    """Silver from header-free rows, where months reported day by day are added up; volume_silver is what Silver has.

    Silver keeps the largest volume of a key, which for daily reports is only the
    busiest day.  Here the largest volumes of all dates after the 1st are added
    up.  The 1st is ambiguous, as monthly reports bear that date too: a volume
    below half that sum is taken as the day's count, any other as a total of the
    month.  The larger of the total and the days' sum counts.
    """
    date = date_from_iso(day_iso_text(strip_edges(F.col("mes_ano"))))
    typed = standardize(rows.withColumn("_day", F.dayofmonth(date)), keep=["_day"])
    # volumes of the 1st are told apart, those of other days reduced to the largest
    first = F.when(F.col("_day") == 1, valid_volume()).alias("_first")
    days = typed.groupBy(*SILVER_KEY, "_day", first).agg(F.max(valid_volume()).alias("_volume")).where(F.col("_volume").isNotNull())
    later = F.sum(F.when(F.col("_day") > 1, F.col("_volume"))).over(Window.partitionBy(*SILVER_KEY))
    is_count = (F.col("_day") == 1) & (F.col("_volume") * 2 < F.col("_later"))
    is_total = F.coalesce(F.col("_day") == 1, F.lit(True)) & ~F.coalesce(is_count, F.lit(False))
    keys = days.withColumn("_later", later).groupBy(*SILVER_KEY).agg(
        F.max("_volume").alias("volume_silver"),
        F.max("_later").alias("_later"),
        F.max(F.when(is_count, F.col("_volume"))).alias("_count"),
        F.max(F.when(is_total, F.col("_volume"))).alias("_total"),
    )
    added = F.greatest("_total", F.col("_later") + F.coalesce("_count", F.lit(0)))
    volume = F.when(F.col("_later").isNull(), F.col("volume_silver")).otherwise(added).cast("decimal(18,2)")
    return keys.withColumn("volume_total", volume).select(*SILVER_COLUMNS, "volume_silver")
