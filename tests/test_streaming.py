"""Traffic lines that arrive in several runs give what a single load gives; the lines are made up for the test."""

from __future__ import annotations

from tollgauge.sources.warehouse import default_root
from tollgauge.streaming import arrivals

HEADER = "concessionaria;mes_ano;sentido;praca;tipo_cobranca;categoria_eixo;tipo_de_veiculo;volume_total"
SHARED = "Rota;01/03/2021;Norte;P1;Manual;2;Passeio;10"
REVISED = "Rota;03/2021;Norte;P1;Manual;2;Passeio;12,5"


def arrive(spark, folder, name, *lines):
    rows = [(name, i, line) for i, line in enumerate([HEADER, *lines])]
    spark.createDataFrame(rows, arrivals.LINES).coalesce(1).write.mode("append").parquet(folder)


def test_runs_over_one_stream_add_up(spark):
    accepted = spark.createDataFrame([(2020, "a.csv", "A"), (2021, "b.csv", "B")], "ano int, file_name string, arquivo_original string")
    folder, root = default_root(spark, "arrivals"), default_root(spark, "stream")

    def run():
        lines = arrivals.arriving_lines(spark, folder, files_per_batch=1)
        bronze = {(r.praca, r.volume_total, r.arquivo_origem) for r in arrivals.bronze_from_stream(lines, accepted, root).collect()}
        totals = {(r.id_tempo, r.id_praca): float(r.volume_total) for r in arrivals.totals_from_stream(lines, accepted, root).collect()}
        return bronze, totals

    arrive(spark, folder, "b.csv", SHARED, SHARED, "", "Rota;01/03/2021;Sul;P1;Manual;2;Passeio;5")
    arrive(spark, folder, "other.csv", "Rota;01/03/2021;Norte;P9;Manual;2;Passeio;99")
    first = {("P1", "10", "b.csv"), ("P1", "5", "b.csv")}, {("2021-03-01", "P1"): 15.0}
    assert run() == first
    assert run() == first  # nothing new

    # an earlier year's file takes over the shared row, and a revised volume the place of the one before
    arrive(spark, folder, "a.csv", SHARED, REVISED, "Rota;sem data;Sul;P2;Manual;2;Passeio;7", "Rota;04/2021;;P2;Manual;2;Moto;8")
    assert run() == (
        {("P1", "10", "a.csv"), ("P1", "12,5", "a.csv"), ("P1", "5", "b.csv"), ("P2", "7", "a.csv"), ("P2", "8", "a.csv")},
        {("2021-03-01", "P1"): 17.5, ("2021-04-01", "P2"): 8.0},
    )
