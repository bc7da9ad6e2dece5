"""Indicators over the Gold star schema.

Every measure works on ``gold``, a mapping from Gold table name to
DataFrame.  The traffic fact is joined to the two dimensions the measures
need (vehicle and time).  Both hold one row per distinct value; adaptive
execution measures them when they are materialised and broadcasts them, so
the fact is not shuffled for the join, while a dimension that turned out
large would be joined by shuffle instead.  A measure then groups the joined
rows once; totals and maxima of all groups are one row that is joined back.

A *selection* restricts the fact before aggregation, so shares and maxima
are relative to what is selected.  It is a mapping from a column of the
joined star (``id_concessionaria``, ``ano``, ``id_praca``...) to a value or
list of values.

Definitions:
  V   volume: sum of volume_total
  Wr  wear: sum of volume_total * fator_desgaste
  days: sum of dias_mes over the distinct months in a group
Ratios are null when their denominator is 0.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import fold_ascii, ratio
from tollgauge.functions.joins import with_rank, with_shares
from tollgauge.sources.warehouse import settled

HIGH_PRESSURE = 0.7
WATCH = 0.4
CATEGORY_ORDER = {"Alta Pressão": 1, "Atenção": 2, "Baixa Pressão": 3}

HEAVY = "PESADO"
COMMERCIAL = "COMERCIAL"

_V = "volume_total"
_SUM = "decimal(38,2)"


def traffic_star(gold: Mapping[str, DataFrame], selection: Mapping | None = None) -> DataFrame:
    """fato_trafego with vehicle type, weight class and calendar parts attached."""
    vehicles = gold["dim_veiculo"].select("id_veiculo", "tipo_de_veiculo", "tipo_peso")
    months = gold["dim_tempo"].select("id_tempo", "ano", "mes", "mes_nome", "mes_ano_ordem")
    star = gold["fato_trafego"].join(vehicles, "id_veiculo").join(months, "id_tempo")
    return select_rows(star, selection)


def select_rows(df: DataFrame, selection: Mapping | None) -> DataFrame:
    """Rows matching every (column, value or values) pair of selection."""
    for column, value in (selection or {}).items():
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        df = df.where(F.col(column).isin(values))
    return df


def volume() -> Column:
    return F.sum(_V).cast(_SUM)


def wear() -> Column:
    return F.sum(F.col(_V) * F.col("fator_desgaste")).cast(_SUM)


def heavy_volume_sum() -> Column:
    return F.coalesce(F.sum(F.when(F.col("tipo_peso") == HEAVY, F.col(_V))), F.lit(0)).cast(_SUM)


def heavy_wear_sum() -> Column:
    w = F.col(_V) * F.col("fator_desgaste")
    return F.coalesce(F.sum(F.when(F.col("tipo_peso") == HEAVY, w)), F.lit(0)).cast(_SUM)


def share_of_total(value: str, within: list[str]) -> Column:
    """value over its sum across rows that share the within columns."""
    return ratio(F.col(value), F.sum(value).over(Window.partitionBy(*within)))


def with_days(star: DataFrame, by: list[str]) -> DataFrame:
    """Group by `by`, adding V and days (each month's days counted once).

    Month-level partial sums are formed first; a month's dias_mes is the same
    on all of its rows, so its max is that month's day count.
    """
    monthly = star.groupBy(*by, "id_tempo").agg(
        F.sum(_V).alias("_v"),
        F.max("dias_mes").alias("_d"),
    )
    return monthly.groupBy(*by).agg(
        F.sum("_v").cast(_SUM).alias(_V),
        F.sum("_d").cast("long").alias("dias"),
    )


# --- volume ---------------------------------------------------------------


def total_volume(gold, by=("id_concessionaria", "ano"), selection=None) -> DataFrame:
    return traffic_star(gold, selection).groupBy(*by).agg(volume().alias(_V))


def volume_share_by_vehicle(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("tipo_de_veiculo").agg(volume().alias(_V))
    return with_shares(agg, {"pct_volume": _V})


def plaza_flow_share(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("id_praca").agg(volume().alias(_V))
    return with_shares(agg, {"pct_fluxo": _V})


def payment_share(gold) -> DataFrame:
    agg = gold["fato_operacional"].groupBy("id_cobranca").agg(volume().alias(_V))
    return with_shares(agg, {"pct_cobranca": _V})


def average_daily_volume(gold, by=("id_praca",), selection=None) -> DataFrame:
    """VMD: volume over the days of the distinct months in each group."""
    agg = with_days(traffic_star(gold, selection), list(by))
    return agg.select(*by, _V, "dias", ratio(F.col(_V), F.col("dias")).alias("vmd"))


def heavy_volume(gold, selection=None) -> DataFrame:
    return traffic_star(gold, selection).groupBy("id_concessionaria").agg(heavy_volume_sum().alias("volume_pesado"))


def heavy_share(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("id_concessionaria").agg(
        volume().alias(_V), heavy_volume_sum().alias("volume_pesado")
    )
    return agg.select(
        "id_concessionaria", _V, "volume_pesado", ratio(F.col("volume_pesado"), F.col(_V)).alias("pct_pesados")
    )


def commercial_share(gold, selection=None) -> DataFrame:
    commercial = F.sum(F.when(F.col("tipo_de_veiculo") == COMMERCIAL, F.col(_V)))
    agg = traffic_star(gold, selection).groupBy("id_concessionaria").agg(
        volume().alias(_V), F.coalesce(commercial, F.lit(0)).alias("_c")
    )
    return agg.select("id_concessionaria", ratio(F.col("_c"), F.col(_V)).alias("pct_comercial"))


# --- wear -----------------------------------------------------------------


def total_wear(gold, selection=None) -> DataFrame:
    return traffic_star(gold, selection).groupBy("id_praca").agg(wear().alias("desgaste_total"))


def heavy_wear(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("id_concessionaria").agg(
        wear().alias("desgaste_total"), heavy_wear_sum().alias("desgaste_pesado")
    )
    return agg.select(
        "id_concessionaria",
        "desgaste_total",
        "desgaste_pesado",
        ratio(F.col("desgaste_pesado"), F.col("desgaste_total")).alias("pct_desgaste_pesado"),
    )


def wear_share_by_vehicle(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("tipo_de_veiculo").agg(wear().alias("desgaste_total"))
    return with_shares(agg, {"pct_desgaste": "desgaste_total"})


def plaza_wear_share(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("id_praca").agg(wear().alias("desgaste_total"))
    return with_shares(agg, {"pct_desgaste_praca": "desgaste_total"})


def weighted_mean_axles(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("id_praca").agg(
        volume().alias(_V), F.sum(F.col("categoria_eixo") * F.col(_V)).alias("_ax")
    )
    return agg.select("id_praca", ratio(F.col("_ax"), F.col(_V)).alias("eixo_medio"))


def volume_vs_wear(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("tipo_de_veiculo").agg(volume().alias(_V), wear().alias("_w"))
    return with_shares(agg, {"pct_volume": _V, "pct_desgaste": "_w"}).drop(_V, "_w")


def wear_by_axle_category(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("categoria_eixo").agg(
        F.max("fator_desgaste").alias("fator_desgaste"), volume().alias(_V), wear().alias("desgaste_total")
    )
    return with_shares(agg, {"pct_volume": _V, "pct_desgaste": "desgaste_total"})


# --- bottleneck -----------------------------------------------------------


def category(normalized: Column, high: float = HIGH_PRESSURE, watch: float = WATCH) -> Column:
    """Criticality class from the normalised index; null stays null."""
    return (
        F.when(normalized >= high, "Alta Pressão")
        .when(normalized >= watch, "Atenção")
        .when(normalized.isNotNull(), "Baixa Pressão")
    )


def category_order(cat: Column) -> Column:
    expr = F.lit(None).cast("int")
    for name, order in reversed(CATEGORY_ORDER.items()):
        expr = F.when(cat == name, F.lit(order)).otherwise(expr)
    return expr


def plaza_pressure(star: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Per plaza (inside each `within` group): V, Wr, the bottleneck index and its normalisation.

    indice_gargalo = V * (Wr / V) * (V / V_all) = Wr * V / V_all, null when V
    is 0; indice_normalizado is the index over the largest index of the group.
    """
    within = within or []
    v = F.col(_V).cast("double")
    agg = star.groupBy(*within, "id_praca").agg(volume().alias(_V), wear().alias("_w"))
    # The largest index is that of the largest V * Wr, since V_all is the same
    # for all plazas of a group: one aggregate gives both, with no plaza moved.
    force = F.when(F.col(_V) != 0, F.col("_w").cast("double") * v)
    groups = agg.groupBy(*within).agg(F.sum(v).alias("_all"), F.max(force).alias("_most"))
    joined = agg.join(groups, within) if within else agg.join(F.broadcast(groups))
    with_index = joined.withColumn("indice_gargalo", F.try_divide(force, F.col("_all")))
    largest = F.try_divide(F.col("_most"), F.col("_all"))
    return with_index.withColumn("indice_normalizado", F.try_divide(F.col("indice_gargalo"), largest)).drop("_all", "_most")


def bottleneck_index(gold, selection=None) -> DataFrame:
    return plaza_pressure(traffic_star(gold, selection)).select("id_praca", "indice_gargalo")


def bottleneck_normalized(gold, selection=None) -> DataFrame:
    return plaza_pressure(traffic_star(gold, selection)).select("id_praca", "indice_gargalo", "indice_normalizado")


def bottleneck_category(gold, selection=None, high=HIGH_PRESSURE, watch=WATCH) -> DataFrame:
    p = plaza_pressure(traffic_star(gold, selection))
    return p.select("id_praca", "indice_normalizado", category(F.col("indice_normalizado"), high, watch).alias("categoria_gargalo"))


def bottleneck_order(gold, selection=None, high=HIGH_PRESSURE, watch=WATCH) -> DataFrame:
    cat = category(F.col("indice_normalizado"), high, watch)
    p = plaza_pressure(traffic_star(gold, selection)).select("id_praca", cat.alias("categoria_gargalo"))
    return p.select("id_praca", "categoria_gargalo", category_order(F.col("categoria_gargalo")).alias("ordem_gargalo"))


def criticality_table(gold, selection=None, high=HIGH_PRESSURE, watch=WATCH) -> DataFrame:
    """Plazas with normalised index, class, and ranks by volume and by index.

    A plaza ranked higher by index than by volume is a hidden bottleneck:
    little traffic, but heavy vehicles.  Rows are ordered by class, then by
    index, largest first.
    """
    cat = category(F.col("indice_normalizado"), high, watch)
    plazas = settled(
        plaza_pressure(traffic_star(gold, selection)).select(
            "id_praca",
            _V,
            "indice_gargalo",
            "indice_normalizado",
            cat.alias("categoria_gargalo"),
            category_order(cat).alias("ordem_gargalo"),
        ),
        "plazas",
    )
    ranked = with_rank(with_rank(plazas, "rank_volume", _V), "rank_indice", "indice_gargalo")
    return ranked.orderBy(F.col("ordem_gargalo").asc_nulls_last(), F.col("indice_gargalo").desc_nulls_last(), "id_praca")


def hidden_bottlenecks(gold, selection=None) -> DataFrame:
    t = criticality_table(gold, selection)
    return t.where(F.col("rank_indice") < F.col("rank_volume")).select(
        "id_praca", "rank_volume", "rank_indice", (F.col("rank_volume") - F.col("rank_indice")).alias("ganho")
    )


def criticality_by_operator_year(gold, high=HIGH_PRESSURE, watch=WATCH) -> DataFrame:
    """The criticality of every plaza within each operator-year, as if that were the selection."""
    p = plaza_pressure(traffic_star(gold), ["id_concessionaria", "ano"])
    return p.select(
        "id_concessionaria",
        "ano",
        "id_praca",
        "indice_gargalo",
        "indice_normalizado",
        category(F.col("indice_normalizado"), high, watch).alias("categoria_gargalo"),
    )


def criticality_by_year(gold, high=HIGH_PRESSURE, watch=WATCH) -> DataFrame:
    """The index and class of every plaza within each year, as if that were the selection."""
    p = plaza_pressure(traffic_star(gold), ["ano"])
    return p.select("ano", "id_praca", "indice_normalizado", category(F.col("indice_normalizado"), high, watch).alias("categoria_gargalo"))


def criticality_beside(gold, silver_gold, high=HIGH_PRESSURE, watch=WATCH) -> DataFrame:
    """The volume, index and class of every plaza from corrected volumes, beside volume and class from Silver's own."""
    new, old = (plaza_pressure(traffic_star(tables)).withColumn("_class", category(F.col("indice_normalizado"), high, watch)) for tables in (gold, silver_gold))
    before = old.select("id_praca", F.col(_V).alias("volume_silver"), F.col("_class").alias("categoria_silver"))
    after = new.select("id_praca", _V, "indice_normalizado", F.col("_class").alias("categoria_gargalo"))
    return after.join(before, "id_praca").select("id_praca", _V, "volume_silver", "indice_normalizado", "categoria_gargalo", "categoria_silver")


def emerging_bottlenecks(gold, high=HIGH_PRESSURE, watch=WATCH) -> DataFrame:
    """Plazas whose class is more critical than in the year before, with both years' index and class."""
    now = criticality_by_year(gold, high, watch).where(F.col("indice_normalizado").isNotNull())
    years = Window.partitionBy("id_praca").orderBy("ano")
    before = {name: F.lag(name).over(years) for name in ("ano", "indice_normalizado", "categoria_gargalo")}
    compared = now.select(
        "id_praca", "ano", before["ano"].alias("_year"), before["indice_normalizado"].alias("indice_anterior"), "indice_normalizado",
        before["categoria_gargalo"].alias("categoria_anterior"), "categoria_gargalo",
    )
    worse = category_order(F.col("categoria_gargalo")) < category_order(F.col("categoria_anterior"))
    return compared.where((F.col("_year") == F.col("ano") - 1) & worse).drop("_year")


def automatic_payment_gaps(gold, high=HIGH_PRESSURE, watch=WATCH) -> DataFrame:
    """Per plaza and year, the share of automatic payment beside the plaza's criticality in that year."""
    automatic = fold_ascii("id_cobranca") == "automatica"
    payments = gold["fato_operacional"].join(gold["dim_tempo"].select("id_tempo", "ano"), "id_tempo").groupBy("ano", "id_praca").agg(
        volume().alias(_V), F.coalesce(F.sum(F.when(automatic, F.col(_V))), F.lit(0)).cast(_SUM).alias("volume_automatico")
    )
    return payments.withColumn("pct_automatico", ratio(F.col("volume_automatico"), F.col(_V))).join(criticality_by_year(gold, high, watch), ["ano", "id_praca"], "left")


def heavy_share_monitor(gold) -> DataFrame:
    """Per plaza and month, the heavy share of the twelve months up to it, and of the twelve before those.

    The windows are ranges of calendar months, so a month without rows adds
    nothing and doesn't lengthen them.  A window without volume has no share.
    """
    monthly = traffic_star(gold).groupBy("id_praca", "id_tempo").agg(volume().alias("_v"), heavy_volume_sum().alias("_h"))
    month = F.year(F.to_date("id_tempo")) * 12 + F.month(F.to_date("id_tempo"))
    months = Window.partitionBy("id_praca").orderBy("_month")
    last, previous = months.rangeBetween(-11, 0), months.rangeBetween(-23, -12)
    sums = monthly.withColumn("_month", month).select(
        "id_praca",
        "id_tempo",
        F.sum("_v").over(last).cast(_SUM).alias("volume_12m"),
        F.sum("_h").over(last).cast(_SUM).alias("volume_pesado_12m"),
        ratio(F.sum("_h").over(previous), F.sum("_v").over(previous)).alias("pct_pesados_anterior"),
    )
    share = ratio(F.col("volume_pesado_12m"), F.col("volume_12m"))
    return sums.select("id_praca", "id_tempo", "volume_12m", "volume_pesado_12m", share.alias("pct_pesados_12m"), "pct_pesados_anterior")


# --- report tables --------------------------------------------------------


def commercial_insight(gold, selection=None) -> DataFrame:
    """One row: commercial vehicles' share of volume and of wear, and a sentence saying so."""
    commercial = F.col("tipo_de_veiculo") == COMMERCIAL
    w = F.col(_V) * F.col("fator_desgaste")
    agg = traffic_star(gold, selection).agg(
        ratio(F.sum(F.when(commercial, F.col(_V)).otherwise(0)), F.sum(_V)).alias("pct_volume"),
        ratio(F.sum(F.when(commercial, w).otherwise(0)), F.sum(w)).alias("pct_desgaste"),
    )

    def percent(c: str) -> Column:
        return F.format_number(F.round((F.col(c) * 100).cast("decimal(38,10)"), 2), 2)

    text = F.format_string(
        "Veículos comerciais respondem por %s%% do volume e por %s%% do desgaste do pavimento.",
        percent("pct_volume"),
        percent("pct_desgaste"),
    )
    return agg.select("pct_volume", "pct_desgaste", text.alias("texto"))


def kpi_summary(gold, selection=None) -> DataFrame:
    """One row: volume, daily average, heavy share of volume and of wear."""
    star = traffic_star(gold, selection)
    w = F.col(_V) * F.col("fator_desgaste")
    heavy = F.col("tipo_peso") == HEAVY
    monthly = star.groupBy("id_tempo").agg(
        F.sum(_V).alias("_v"),
        F.max("dias_mes").alias("_d"),
        F.sum(F.when(heavy, F.col(_V))).alias("_hv"),
        F.sum(w).alias("_w"),
        F.sum(F.when(heavy, w)).alias("_hw"),
    )
    return monthly.agg(
        F.sum("_v").cast(_SUM).alias(_V),
        ratio(F.sum("_v"), F.sum("_d")).alias("vmd"),
        ratio(F.coalesce(F.sum("_hv"), F.lit(0)), F.sum("_v")).alias("pct_pesados"),
        ratio(F.coalesce(F.sum("_hw"), F.lit(0)), F.sum("_w")).alias("pct_desgaste_pesado"),
    )


def vmd_series(gold, selection=None) -> DataFrame:
    star = traffic_star(gold, selection)
    agg = star.groupBy("id_tempo", "mes_ano_ordem").agg(volume().alias(_V), F.max("dias_mes").alias("_d"))
    return agg.select("id_tempo", "mes_ano_ordem", _V, ratio(F.col(_V), F.col("_d")).alias("vmd")).orderBy(
        "mes_ano_ordem"
    )


def vmd_series_by_plaza(gold, selection=None) -> DataFrame:
    star = traffic_star(gold, selection)
    agg = star.groupBy("id_praca", "id_tempo", "mes_ano_ordem").agg(volume().alias(_V), F.max("dias_mes").alias("_d"))
    return agg.select("id_praca", "id_tempo", "mes_ano_ordem", _V, ratio(F.col(_V), F.col("_d")).alias("vmd"))


def volume_by_plaza(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("id_praca").agg(volume().alias(_V))
    return agg.orderBy(F.col(_V).desc(), "id_praca")


def operator_scorecard(gold, selection=None) -> DataFrame:
    """Per operator and year: volume, daily average, heavy shares, wear and mean axles."""
    star = traffic_star(gold, selection)
    w = F.col(_V) * F.col("fator_desgaste")
    heavy = F.col("tipo_peso") == HEAVY
    by = ["id_concessionaria", "ano"]
    monthly = star.groupBy(*by, "id_tempo").agg(
        F.sum(_V).alias("_v"),
        F.max("dias_mes").alias("_d"),
        F.sum(F.when(heavy, F.col(_V))).alias("_hv"),
        F.sum(w).alias("_w"),
        F.sum(F.when(heavy, w)).alias("_hw"),
        F.sum(F.col("categoria_eixo") * F.col(_V)).alias("_ax"),
    )
    agg = monthly.groupBy(*by).agg(
        F.sum("_v").cast(_SUM).alias(_V),
        F.sum("_d").alias("_d"),
        F.coalesce(F.sum("_hv"), F.lit(0)).alias("_hv"),
        F.sum("_w").cast(_SUM).alias("desgaste_total"),
        F.coalesce(F.sum("_hw"), F.lit(0)).alias("_hw"),
        F.sum("_ax").alias("_ax"),
    )
    return agg.select(
        *by,
        _V,
        ratio(F.col(_V), F.col("_d")).alias("vmd"),
        ratio(F.col("_hv"), F.col(_V)).alias("pct_pesados"),
        "desgaste_total",
        ratio(F.col("_hw"), F.col("desgaste_total")).alias("pct_desgaste_pesado"),
        ratio(F.col("_ax"), F.col(_V)).alias("eixo_medio"),
    )


def vehicle_mix_by_plaza(gold, selection=None) -> DataFrame:
    agg = traffic_star(gold, selection).groupBy("id_praca", "tipo_de_veiculo").agg(volume().alias(_V))
    return agg.select("id_praca", "tipo_de_veiculo", _V, share_of_total(_V, ["id_praca"]).alias("pct_volume"))


def payment_mix_by_month(gold) -> DataFrame:
    agg = gold["fato_operacional"].groupBy("id_tempo", "id_cobranca").agg(volume().alias(_V))
    return agg.select("id_tempo", "id_cobranca", _V, share_of_total(_V, ["id_tempo"]).alias("pct_cobranca"))


def direction_share_by_plaza(gold) -> DataFrame:
    agg = gold["fato_operacional"].groupBy("id_praca", "id_sentido").agg(volume().alias(_V))
    return agg.select("id_praca", "id_sentido", _V, share_of_total(_V, ["id_praca"]).alias("pct_sentido"))


def yearly_growth_by_operator(gold, selection=None) -> DataFrame:
    """Each operator-year's volume beside the same operator's volume of the year before."""
    agg = traffic_star(gold, selection).groupBy("id_concessionaria", "ano").agg(volume().alias(_V))
    prev = agg.select(
        "id_concessionaria", (F.col("ano") + 1).alias("ano"), F.col(_V).alias("volume_anterior")
    )
    return agg.join(prev, ["id_concessionaria", "ano"], "left").select(
        "id_concessionaria",
        "ano",
        _V,
        "volume_anterior",
        (ratio(F.col(_V), F.col("volume_anterior")) - 1).alias("variacao"),
    )


def top_wear_plazas(gold, n: int = 10, selection=None) -> DataFrame:
    """The n plazas with the largest wear, ties at the n-th place included."""
    agg = traffic_star(gold, selection).groupBy("id_praca").agg(wear().alias("desgaste_total"))
    plazas = settled(with_shares(agg, {"pct_desgaste_praca": "desgaste_total"}), "plazas")
    ranked = with_rank(plazas, "posicao", "desgaste_total").where(F.col("posicao") <= n)
    return ranked.select("posicao", "id_praca", "desgaste_total", "pct_desgaste_praca").orderBy("posicao", "id_praca")
