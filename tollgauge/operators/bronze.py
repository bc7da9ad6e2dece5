"""Bronze: raw traffic rows of the chosen files, deduplicated, with lineage.

The heavy input is the table of raw lines.  Lines are split in place (the
per-year manifest is broadcast after a size check, so the lines are never
shuffled to be tagged); the only shuffle is the deduplication, written as a
grouped ``min`` so Spark combines repeated rows map-side before the exchange.
A raw tuple repeated in a third of all lines is collapsed inside each map task
and cannot overload one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgauge.functions.columns import RAW_FIELDS, row_fingerprint
from tollgauge.sources.landing import data_lines, not_data, parse_lines

LINEAGE = ["arquivo_origem", "arquivo_original"]
BRONZE_COLUMNS = RAW_FIELDS + LINEAGE + ["linha_hash"]


def null_safe_equal(left: str, right: str, cols: list[str]):
    """Join condition between two aliased sides on cols, where null equals null."""
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def header_free_rows(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rows of the accepted files after header removal, before deduplication.

    accepted has one row per loadable file (ano, file_name, arquivo_original).
    Columns: the eight raw fields, arquivo_origem, arquivo_original, ano, line_no.
    """
    return parse_lines(data_lines(lines), accepted)


def line_place() -> Column:
    """A line's year and number packed into one number, which Spark combines map-side: a year from 2000 on above 56 bits."""
    return F.shiftleft(F.col("ano").cast("long") - 2000, 56) + F.col("line_no")


def with_place(df: DataFrame, accepted: DataFrame) -> DataFrame:
    """df with the file and line that its column _place stands for: arquivo_origem, arquivo_original and linha_origem."""
    files = F.broadcast(accepted.select((F.col("ano") - 2000).cast("long").alias("_year"), F.col("file_name").alias("arquivo_origem"), "arquivo_original"))
    # every year has its file; a left join keeps df, and what is counted on it, in the plan when there are none
    placed = df.withColumn("_year", F.shiftright("_place", 56)).join(files, "_year", "left")
    return placed.withColumn("linha_origem", F.col("_place").bitwiseAND(F.lit((1 << 56) - 1)))


def counted_tuples(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per distinct eight-field tuple of the accepted files' lines, with the number of its copies and its first one.

    sem_dados is null for these.  One more row each counts the blank lines and
    the headers, so that a single pass over the lines accounts for all of them.
    The first copy is the one with the lowest line in the lowest year, the last
    copy that with the highest line in the highest year.
    """
    kind = not_data(F.col("line"))
    marked = lines.select("file_name", "line_no", kind.alias("sem_dados"), F.when(kind.isNull(), F.col("line")).alias("line"))
    rows = parse_lines(marked, accepted, ["sem_dados"])
    return rows.groupBy("sem_dados", *RAW_FIELDS).agg(F.min(line_place()).alias("_place"), F.max(line_place()).alias("_last"), F.count("*").alias("copias"))


def with_first_copy(tuples: DataFrame, accepted: DataFrame) -> DataFrame:
    """Bronze from counted_tuples, with linha_origem, the line of arquivo_origem that it comes from, and copias.

    ultima_copia is the last copy as line_place gives it, null if that is the first one.
    """
    placed = with_place(tuples.where("sem_dados is null"), accepted)
    last = F.when(F.col("_last") > F.col("_place"), F.col("_last")).alias("ultima_copia")
    return placed.select(*RAW_FIELDS, *LINEAGE, row_fingerprint(RAW_FIELDS).alias("linha_hash"), "linha_origem", "copias", last)


def last_copies(bronze: DataFrame, accepted: DataFrame) -> DataFrame:
    """The last copy of each repeated tuple, from Bronze as with_first_copy gives it: raw fields, arquivo_origem, line_no, copias."""
    last = bronze.where("ultima_copia is not null").select(*RAW_FIELDS, "copias", F.col("ultima_copia").alias("_place"))
    return with_place(last, accepted).select(*RAW_FIELDS, "arquivo_origem", F.col("linha_origem").alias("line_no"), "copias")


def deduplicate(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per distinct eight-field tuple, with the lineage of its lowest-ano file.

    Each year has one accepted file, so the file is known from the year: the
    aggregation keeps only min(ano), a fixed-width value that Spark's hash
    aggregate combines map-side, and the file names come from a broadcast
    join with the accepted files (one row per year).
    """
    files = F.broadcast(
        accepted.select(
            F.col("ano").alias("_ano"), F.col("file_name").alias("arquivo_origem"), "arquivo_original"
        )
    )
    return (
        rows.groupBy(*RAW_FIELDS)
        .agg(F.min("ano").alias("_ano"))
        .join(files, "_ano")
        .select(*RAW_FIELDS, "arquivo_origem", "arquivo_original", row_fingerprint(RAW_FIELDS).alias("linha_hash"))
    )


def bronze(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """The Bronze table: eight raw text fields, two lineage columns and linha_hash."""
    return deduplicate(header_free_rows(lines, accepted), accepted)


def duplicate_rows(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Second and later copies of a raw tuple, by (ano, line_no) order.

    rows are header_free_rows, repeated the rows of with_first_copy that have
    more than one copy.  If those are few, as a stored table shows, they are
    broadcast and the rows stay where they are.  Else a tuple repeated millions
    of times is split across tasks by adaptive skew-join handling.
    """
    first = (F.col("r.arquivo_origem") == F.col("f.arquivo_origem")) & (F.col("r.line_no") == F.col("f.linha_origem"))
    joined = rows.alias("r").join(repeated.alias("f"), null_safe_equal("r", "f", RAW_FIELDS))
    return joined.where(~first).select("r.*").select(*RAW_FIELDS, "arquivo_origem", "line_no")


def cross_file_duplicates(rows: DataFrame) -> DataFrame:
    """Raw tuples delivered in two or more files, with the sorted file names."""
    return (
        rows.groupBy(*RAW_FIELDS)
        .agg(F.collect_set("arquivo_origem").alias("_files"))
        .where(F.size("_files") >= 2)
        .select(
            row_fingerprint(RAW_FIELDS).alias("linha_hash"),
            F.sort_array("_files").alias("arquivos"),
            F.size("_files").cast("int").alias("n_arquivos"),
        )
    )


def loaded_files(existing: DataFrame) -> DataFrame:
    """The files a stored Bronze already holds rows of (one row per file)."""
    return existing.select(F.col("arquivo_origem").alias("file_name")).distinct()


def merge_new_rows(existing: DataFrame, new_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """A stored Bronze merged with the header-free rows of newly loaded files.

    The stored rows get their file's year back from the accepted files (one
    row per year, broadcast), and the union is deduplicated exactly as a full
    load is: each eight-field tuple once, with the lineage of its lowest-year
    file.  A new file of an earlier year therefore takes over the lineage of
    tuples it shares with the stored rows, and the result equals a full load
    of all files.  Only the new files' lines are parsed.
    """
    years = F.broadcast(accepted.select(F.col("file_name").alias("arquivo_origem"), "ano"))
    stored = existing.join(years, "arquivo_origem").select(*RAW_FIELDS, "ano")
    return deduplicate(stored.unionByName(new_rows.select(*RAW_FIELDS, "ano")), accepted)
