"""Column expressions used across the layers.

Everything here returns a ``Column`` built from Spark's built-in functions so
that it stays inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace that Python's str.strip() removes: Unicode White_Space plus the
# ASCII information separators \x1c-\x1f.
EDGE_SPACE = "".join(chr(point) for point in range(sys.maxunicode + 1) if chr(point).isspace())

# Tokens that the source files use for "no value" in a whole field.
NULL_TOKENS = [
    "", "N/A", "NA", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "NaN", "-NaN", "nan", "-nan", "None", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
]

# Portuguese month abbreviations, January to December.
MONTH_NAMES_PT = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]

# The eight positional fields of a traffic line, in file order.
RAW_FIELDS = [
    "concessionaria", "mes_ano", "sentido", "praca", "tipo_cobranca",
    "categoria_eixo", "tipo_de_veiculo", "volume_total",
]

# Labels that Silver standardises.
LABEL_FIELDS = ["concessionaria", "sentido", "praca", "tipo_cobranca", "tipo_de_veiculo"]

# The Silver key.
SILVER_KEY = [
    "concessionaria", "mes_ano", "praca", "tipo_de_veiculo", "categoria_eixo",
    "sentido", "tipo_cobranca",
]

# Vehicle-type spellings that mean a passenger car.
PASSENGER_SYNONYMS = {"VEÍCULO PEQUENO": "PASSEIO", "VEICULO PEQUENO": "PASSEIO"}

# A field with the ';' before it.  Only a quote that opens the field protects
# a ';' in it, and only if another one closes the field.
_FIELD = ';("(?:[^"]|"")*+"(?=;|$)|[^;]*)'


@cache
def _ascii_letters() -> tuple[str, str, dict[str, str]]:
    """Characters outside ASCII that decompose (NFKD) into one ASCII character, those characters, and what others give."""
    found = {}
    for point in range(0x80, sys.maxunicode + 1):
        folded = unicodedata.normalize("NFKD", chr(point)).encode("ascii", "ignore").decode()
        if folded and not 0xD800 <= point < 0xE000:
            found[chr(point)] = folded
    single = {letter: folded for letter, folded in found.items() if len(folded) == 1}
    return "".join(single), "".join(single.values()), {letter: folded for letter, folded in found.items() if len(folded) > 1}


def fold_ascii(c: Column | str) -> Column:
    """NFKD-decompose, drop characters outside ASCII, lower-case; null stays null.

    Nearly all texts take one translation, from a table made of Python's
    Unicode data.  Only those with a character that gives several, such as a
    ligature, are looked up character by character first.  Those texts are
    found by a translation too, as its cost doesn't depend on how many
    characters are searched for.
    """
    text = F.col(c) if isinstance(c, str) else c
    letters, folded, several = _ascii_letters()
    table = F.map_from_arrays(F.lit(list(several)), F.lit(list(several.values())))
    spelt = F.array_join(F.transform(F.split(text, ""), lambda letter: F.coalesce(table[letter], letter)), "")
    whole = F.when(F.translate(text, "".join(several), "") != text, spelt).otherwise(text)
    return F.lower(F.regexp_replace(F.translate(whole, letters, folded), r"[^\x00-\x7F]", ""))


def _no_space(c: Column) -> Column:
    """Whether a text starts with a character below U+1680 that isn't white space; texts compare by code points."""
    return c.between("!", "\x7f") | c.between("\xa1", "\u167f")


def strip_edges(c: Column) -> Column:
    """Remove outer Unicode white space, tabs and non-breaking spaces included.

    Nearly all texts have none, which their first and last characters tell.
    Only the others are searched for each kind of white space.
    """
    clean = _no_space(c) & _no_space(F.substring(c, -1, 1))
    return F.when(clean, c).otherwise(F.trim(c, F.lit(EDGE_SPACE)))


def split_fields(line: Column) -> Column:
    """Split a line on ';' outside fields in double quotes; keeps empty trailing fields.

    Lines without a double quote, nearly all of them, take a plain split.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ";", -1))


def first_field(line: Column) -> Column:
    """The first field as it stands in the line."""
    return F.when(line.startswith('"'), F.get(split_fields(line), 0)).otherwise(F.substring_index(line, ";", 1))


def field_count(line: Column) -> Column:
    """Number of ';'-separated fields of a line, quotes respected."""
    return F.size(split_fields(line))


def unquote(field: Column) -> Column:
    """Strip enclosing double quotes from a field and undouble inner quotes."""
    quoted = field.rlike('^".*"$') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2**31 - 1), '"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def unquoted_fields(line: Column) -> Column:
    """The fields of split_fields without their quotes, which only lines with a double quote are searched for."""
    return F.when(line.contains('"'), F.transform(split_fields(line), unquote)).otherwise(F.split(line, ";", -1))


def null_token(field: Column) -> Column:
    """Null for a whole field that is one of NULL_TOKENS; nothing is trimmed."""
    return F.when(field.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(field)


def raw_field(fields: Column, index: int) -> Column:
    """The index-th (0-based) field of unquoted_fields, null-tokenised."""
    return null_token(F.get(fields, index))


def row_fingerprint(cols: list[str]) -> Column:
    """Fields joined by '|' with null written 'nan' (not a hash, despite its name)."""
    return F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("nan")) for c in cols])


def extract_year(name: Column) -> Column:
    """First '20' followed by two digits in a (folded) name, as an int."""
    found = F.regexp_extract(name, r"(20\d{2})", 1)
    return F.when(found != "", found.cast("int"))


def resource_kind(folded: Column) -> Column:
    """consolidado beats diario; anything else is a plain ('normal') file."""
    return (
        F.when(folded.contains("consolidado"), "consolidado")
        .when(folded.contains("diario"), "diario")
        .otherwise("normal")
    )


def file_slug(folded: Column) -> Column:
    """File name on disk: folded name, spaces as '_', plus '.csv'."""
    return F.concat(F.regexp_replace(folded, " ", "_"), F.lit(".csv"))


def standardize_label(c: Column) -> Column:
    """Outer white space removed then upper-cased; accents and inner spaces kept."""
    return F.upper(strip_edges(c))


def map_synonyms(c: Column, mapping: dict[str, str]) -> Column:
    """Whole-value replacement of a label."""
    return reduce(lambda acc, kv: F.when(c == kv[0], kv[1]).otherwise(acc), mapping.items(), c)


def br_number_text(c: Column) -> Column:
    """A Brazilian number rewritten with '.' as decimal mark: every '.' deleted, ',' -> '.'."""
    return strip_edges(F.translate(c, ",.", "."))


def number_from_text(text: Column) -> Column:
    """Optional sign, digits and at most one '.', rounded to 2 decimals; anything else null."""
    valid = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    return F.round(F.when(valid, text).try_cast("decimal(38,18)"), 2).try_cast("decimal(18,2)")


def parse_br_number(c: Column) -> Column:
    """Brazilian number: every '.' deleted, ',' read as decimal mark, 2 decimals.

    Only an optional sign, digits and at most one decimal mark are accepted
    (outer spaces allowed); anything else, NaN and infinity included, is null.
    """
    return number_from_text(br_number_text(c))


def first_digits(c: Column) -> Column:
    """The first run of ASCII digits as text; '' when there is none."""
    return F.regexp_extract(c, r"(\d+)", 1)


def int_from_digits(digits: Column) -> Column:
    return F.when(digits != "", digits.try_cast("int"))


def extract_int(c: Column) -> Column:
    """First run of ASCII digits as an int, else null."""
    return int_from_digits(first_digits(c))


_DMY = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
_MY = r"^(\d{1,2})/(\d{4})$"


def month_iso_text(text: Column) -> Column:
    """Trimmed d/M/yyyy or M/yyyy text rewritten as yyyy-M-d (day 1 for M/yyyy); else null."""
    return (
        F.when(text.rlike(_DMY), F.regexp_replace(text, _DMY, "$3-$2-$1"))
        .when(text.rlike(_MY), F.regexp_replace(text, _MY, "$2-$1-1"))
    )


def day_iso_text(text: Column) -> Column:
    """Trimmed d/M/yyyy text rewritten as yyyy-M-d; else null, so also for a text without a day."""
    return F.when(text.rlike(_DMY), F.regexp_replace(text, _DMY, "$3-$2-$1"))


def date_from_iso(iso: Column) -> Column:
    """The date of a yyyy-M-d text; null for impossible dates or years outside 1677..2262."""
    year = F.substring(iso, 1, 4).cast("int")
    return F.when(year.between(1677, 2262), iso.try_cast("date"))


def month_from_iso(iso: Column) -> Column:
    """First day of the month of a yyyy-M-d text; null where date_from_iso is."""
    return F.trunc(date_from_iso(iso), "month")


def parse_month(c: Column) -> Column:
    """Trimmed d/M/yyyy, else M/yyyy, to the first day of its month; else null.

    Day and month take one or two digits, the year four, the date must exist
    and the year lie in 1677..2262.  The text is rewritten to year-month-day
    by one regular expression and parsed strictly, which rejects impossible
    days and months.
    """
    return month_from_iso(month_iso_text(strip_edges(c)))


def days_in_month(month: Column) -> Column:
    return F.dayofmonth(F.last_day(month))


def wear_factor(axles: Column) -> Column:
    """Axle category to the fourth power, 0 read as 1; null where that is more than a long holds."""
    a = F.when(axles == 0, F.lit(1)).otherwise(axles).cast("long")
    square = F.try_multiply(a, a)
    return F.try_multiply(square, square)


def date_key(month: Column) -> Column:
    return F.date_format(month, "yyyy-MM-dd")


def month_name_pt(month: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_PT]), F.month(month))


def vehicle_key(kind: Column, axles: Column) -> Column:
    return F.concat(kind, F.lit("_"), axles.cast("string"))


def weight_class(kind: Column) -> Column:
    """PESADO for exactly COMERCIAL, otherwise LEVE; axles play no part."""
    return F.when(kind == "COMERCIAL", "PESADO").otherwise("LEVE")


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
