"""Further analyses over Silver and the traffic fact.

All of these group by plaza or operator first, so the work is split across
plazas; the per-plaza series they then handle are monthly (a few hundred
values at most per plaza), whatever the size of the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgauge.functions.columns import ratio
from tollgauge.operators.gold import fill_labels
from tollgauge.sources.warehouse import settled

# Starting centres of the three criticality clusters on the normalised index.
CLUSTER_START = (0.0, 0.5, 1.0)

ANOMALY_THRESHOLD = 5.0
QUANTILE_ACCURACY = 10_000
FORECAST_MONTHS = 3


def monthly_plaza_volume(traffic: DataFrame) -> DataFrame:
    """Volume per plaza and month from fato_trafego."""
    return traffic.groupBy("id_praca", "id_tempo").agg(F.sum("volume_total").cast("decimal(38,2)").alias("volume_total"))


def month_coverage_gaps(traffic: DataFrame) -> DataFrame:
    """Months with no traffic strictly between a plaza's first and last month."""
    present = traffic.select("id_praca", F.to_date("id_tempo").alias("m")).distinct()
    span = present.groupBy("id_praca").agg(F.min("m").alias("first"), F.max("m").alias("last"))
    every = span.select(
        "id_praca", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("m")
    )
    return every.join(present, ["id_praca", "m"], "left_anti").select(
        "id_praca", F.date_format("m", "yyyy-MM-01").alias("id_tempo")
    )


def operator_plaza_collisions(silver: DataFrame) -> DataFrame:
    """Plaza names reported by two or more operators, which merge in the star schema."""
    ops = fill_labels(silver).select("praca", "concessionaria").distinct()
    return (
        ops.groupBy("praca")
        .agg(F.sort_array(F.collect_list("concessionaria")).alias("operadores"))
        .where(F.size("operadores") >= 2)
        .select("praca", "operadores", F.size("operadores").cast("int").alias("n_operadores"))
    )


def _assign(points: DataFrame, centres: list[float]) -> DataFrame:
    """Index of the nearest centre for each point; ties go to the lower centre."""
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    x = F.col("indice_normalizado")
    best_i, best_d = F.lit(order[0]), F.abs(x - F.lit(centres[order[0]]))
    for i in order[1:]:
        d = F.abs(x - F.lit(centres[i]))
        closer = d < best_d
        best_i = F.when(closer, F.lit(i)).otherwise(best_i)
        best_d = F.when(closer, d).otherwise(best_d)
    return points.withColumn("_k", best_i)


def criticality_clusters(normalized: DataFrame, start: tuple[float, ...] = CLUSTER_START) -> DataFrame:
    """One-dimensional k-means of plazas on their normalised bottleneck index.

    Each round assigns plazas to the nearest centre and moves each centre to
    its members' mean (an empty cluster keeps its centre) until no plaza
    moves.  A round is one distributed aggregation; only the k centres travel
    to the driver.  grupo 1 is the highest centre.
    """
    points = normalized.where(F.col("indice_normalizado").isNotNull()).select("id_praca", "indice_normalizado")
    # The rounds re-read the points many times: store them once, as a table
    # in the session's checkpoint folder, instead of recomputing the plan
    # that produced them in every round.
    points = settled(points, "points")
    centres = list(start)
    # Means are summed as decimals, so that a round gives the same centres
    # whatever the order of the partial sums, and "no plaza moved" is
    # detected as centres that stay exactly the same.
    exact = F.col("indice_normalizado").cast("decimal(38,18)")
    while True:
        means = {
            r["_k"]: float(r["m"])
            for r in _assign(points, centres).groupBy("_k").agg(F.avg(exact).alias("m")).collect()
        }
        moved = [means.get(i, c) for i, c in enumerate(centres)]
        if moved == centres:
            break
        centres = moved
    rank = {i: g for g, i in enumerate(sorted(range(len(centres)), key=lambda i: -centres[i]), start=1)}
    group = F.element_at(F.array(*[F.lit(rank[i]) for i in range(len(centres))]), F.col("_k") + 1)
    centre = F.element_at(F.array(*[F.lit(float(c)) for c in centres]), F.col("_k") + 1)
    return _assign(points, centres).select(
        "id_praca", "indice_normalizado", group.cast("int").alias("grupo"), centre.alias("centro")
    )


def plaza_volume_quantiles(traffic: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per operator: approximate quartiles and 95th percentile of monthly plaza volume.

    Uses Spark's mergeable quantile sketch, so an operator with a third of
    all rows is summarised map-side rather than sorted in one task.
    """
    values = traffic.groupBy("id_concessionaria", "id_praca", "id_tempo").agg(F.sum("volume_total").alias("v"))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.95], accuracy)
    return values.groupBy("id_concessionaria").agg(q.alias("q")).select(
        "id_concessionaria",
        *[F.col("q")[i].cast("decimal(38,2)").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
    )


def monthly_volume_anomalies(traffic: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Plaza-months far from the plaza's median month, in units of the median absolute deviation."""
    monthly = monthly_plaza_volume(traffic)
    per_plaza = Window.partitionBy("id_praca")
    v = F.col("volume_total").cast("double")
    with_median = monthly.withColumn("mediana", F.median(v).over(per_plaza))
    with_mad = with_median.withColumn("mad", F.median(F.abs(v - F.col("mediana"))).over(per_plaza))
    dev = v - F.col("mediana")
    return with_mad.where((F.col("mad") > 0) & (F.abs(dev) > threshold * F.col("mad"))).select(
        "id_praca", "id_tempo", "volume_total", "mediana", (dev / F.col("mad")).alias("desvio")
    )


def vmd_forecast(traffic: DataFrame, months: int = FORECAST_MONTHS) -> DataFrame:
    """Next months' average daily volume per plaza from a linear trend.

    For each plaza the monthly VMD of all its months is fitted by least squares
    against the month number (Spark's regr_slope and
    regr_intercept), and the line is extended `months` months past the last
    observed month.  A plaza with one month repeats that month's VMD.
    """
    monthly = traffic.groupBy("id_praca", "id_tempo").agg(
        F.sum("volume_total").alias("v"), F.max("dias_mes").alias("d")
    )
    m = F.to_date("id_tempo")
    t = (F.year(m) * 12 + F.month(m) - 1).alias("t")
    series = monthly.select("id_praca", t, ratio(F.col("v"), F.col("d")).alias("vmd"))
    fit = series.groupBy("id_praca").agg(
        F.coalesce(F.regr_slope("vmd", "t"), F.lit(0.0)).alias("a"),
        F.regr_intercept("vmd", "t").alias("b"),
        F.avg("vmd").alias("mean"),
        F.max("t").alias("last"),
        F.count("*").alias("n"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("h"))
    future = F.col("last") + F.col("h")
    month = F.make_date((future / 12).cast("int"), (future % 12 + 1).cast("int"), F.lit(1))
    value = F.coalesce(F.col("b") + F.col("a") * future, F.col("mean"))
    return ahead.select(
        "id_praca",
        F.date_format(month, "yyyy-MM-dd").alias("id_tempo"),
        F.col("h").cast("int").alias("horizonte"),
        F.greatest(value, F.lit(0.0)).alias("vmd_prevista"),
        F.col("n").cast("int").alias("meses_usados"),
    )
