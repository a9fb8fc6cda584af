"""Parsing the raw pipe-delimited bulk files by fixed schemas.

The three datasets (individual contributions 'indiv', committee master 'cm', candidate
master 'cn') are headerless text with '|' between fields, matched to their schema by
position. Parsing is permissive, as the bulk files are dirty: an empty field is NULL, missing
trailing fields are NULL, extra fields are ignored, a field that is not a number in a numeric
column is NULL on its own, and header lines in the middle of a file are read as data. A field
that opens with a double quote runs to the next double quote (both removed) or, if there is
none, to the end of the line.

Everything is built-in string functions over a DataFrame of lines, so parsing runs inside
whole-stage code generation on every executor; `malformed_lines` reports what the permissive
parse let through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlens import schemas
from donorlens.functions.money import money_sum

DATASET_FIELDS = {
    "indiv": schemas.CONTRIBUTION_FIELDS,
    "cm": schemas.COMMITTEE_FIELDS,
    "cn": schemas.CANDIDATE_FIELDS,
}

# One field: either a quoted field (to the closing quote and up to the next delimiter, or to
# the end of the line when the quote never closes), or plain text up to the next delimiter.
# Each match starts with its delimiter, so a '|' is put in front of the line first; that keeps
# every match non-empty and empty fields in place.
_FIELD = r'\|("[^"]*(?:"[^|]*)?|[^|]*)'
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def strip_line(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column, quoted: bool = True) -> Column:
    """Split of a stripped line into an array of raw field texts (NULL where empty).

    With `quoted`, a field opening with a double quote runs to the closing quote (or the end
    of the line) and loses its quotes; without it, every '|' separates fields and quotes are
    ordinary characters.
    """
    if quoted:
        raw = F.regexp_extract_all(F.concat(F.lit("|"), line), F.lit(_FIELD), 1)
        raw = F.transform(
            raw, lambda f: F.when(f.startswith('"'), F.regexp_replace(f, r'^"([^"]*)"?', "$1")).otherwise(f)
        )
    else:
        raw = F.split(line, r"\|", -1)
    return F.transform(raw, lambda f: F.when(f != "", f))


def typed_field(field: Column, dtype: T.DataType) -> Column:
    """A raw field converted to `dtype`; a non-number in a numeric column gives NULL."""
    if isinstance(dtype, T.StringType):
        return field
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(field.rlike(_INTEGER), field.try_cast(dtype))
    return F.when(field.rlike(_NUMBER), field.try_cast(dtype))


def cycle_from_file_name(file_name: Column) -> Column:
    """The cycle year written in a master file's name, e.g. committees_2022.txt gives 2022."""
    return F.regexp_extract(F.regexp_extract(file_name, r"[^/]*$", 0), r"([0-9]{4})", 1).try_cast("int")


def parse_dataset(
    lines: DataFrame, dataset: str, line_col: str = "line", file_col: str = "file_name", quoted: bool = True
) -> DataFrame:
    """Typed rows of one dataset from a DataFrame of its raw lines.

    Blank lines (after dropping a trailing carriage return) give no row; every other line,
    repeats included, gives one. Committee and candidate rows also get `cycle` from the file
    name.
    """
    fields = DATASET_FIELDS[dataset]
    stripped = lines.select(strip_line(F.col(line_col)).alias("_line"), F.col(file_col).alias("_file")).where(
        F.col("_line") != ""
    )
    parts = stripped.select(split_fields(F.col("_line"), quoted).alias("_f"), "_file")
    cols = [typed_field(F.try_element_at("_f", F.lit(i + 1)), t).alias(n) for i, (n, t) in enumerate(fields)]
    if dataset != "indiv":
        cols.append(cycle_from_file_name(F.col("_file")).alias("cycle"))
    return parts.select(*cols)


def parse_bulk_lines(bulk_lines: DataFrame, quoted: bool = True) -> dict[str, DataFrame]:
    """The contribution, committee and candidate tables parsed from `bulk_lines`."""
    return {
        name: parse_dataset(bulk_lines.where(F.col("dataset") == ds), ds, quoted=quoted)
        for name, ds in (("contributions", "indiv"), ("committee_master", "cm"), ("candidate_master", "cn"))
    }


def malformed_reason() -> Column:
    """Why a row of `bulk_lines` does not fit its dataset's schema: the first reason that applies, or NULL.

    Fields are split on every '|' (quotes are ordinary characters here). Reasons, in order:
    blank, header, short, long, quote, bad_number.
    """
    line = strip_line(F.col("line"))
    fields = F.split(line, r"\|", -1)
    n = F.size(fields)
    ds = F.col("dataset")
    expected = F.when(ds == "indiv", 21).otherwise(15)
    first_name = F.when(ds == "cn", F.lit("CAND_ID")).otherwise(F.lit("CMTE_ID"))

    def bad(i: int) -> Column:
        f = F.try_element_at(fields, F.lit(i))
        return (f != "") & ~f.rlike(_DECIMAL)

    bad_number = F.when(ds == "indiv", bad(15) | bad(18) | bad(21)).when(ds == "cn", bad(4)).otherwise(F.lit(False))
    return (
        F.when(line == "", "blank")
        .when(F.upper(F.try_element_at(fields, F.lit(1))) == first_name, "header")
        .when(n < expected, "short")
        .when(n > expected, "long")
        .when(F.exists(fields, lambda f: f.startswith('"')), "quote")
        .when(F.coalesce(bad_number, F.lit(False)), "bad_number")
    )


def malformed_lines(bulk_lines: DataFrame) -> DataFrame:
    """Lines that do not fit their dataset's schema, with the reason and their number of fields."""
    n = F.size(F.split(strip_line(F.col("line")), r"\|", -1))
    return bulk_lines.select(
        "line_no", "dataset", "file_name", malformed_reason().alias("reason"), n.cast("int").alias("field_count")
    ).where(F.col("reason").isNotNull())


def reconcile_files(bulk_lines: DataFrame) -> DataFrame:
    """Per file: its lines, loaded and malformed rows, and what quote handling changes.

    Each line is parsed both ways side by side, so that no join is needed: with quoted fields, and
    with quotes as ordinary characters. NULL equals NULL and NaN equals NaN in the comparison.
    """
    parts = []
    for dataset, fields in DATASET_FIELDS.items():
        line = strip_line(F.col("line"))
        both = bulk_lines.where(F.col("dataset") == dataset).select(
            "dataset", "file_name", (line != "").alias("_loaded"), malformed_reason().alias("_reason"),
            split_fields(line, True).alias("_q"), split_fields(line, False).alias("_l"),
        )

        def value(reading: str, i: int, dtype: T.DataType) -> Column:
            return typed_field(F.try_element_at(reading, F.lit(i + 1)), dtype)

        same = F.lit(True)
        for i, (_, dtype) in enumerate(fields):
            same = same & value("_q", i, dtype).eqNullSafe(value("_l", i, dtype))
        amount = next((i for i, (name, _) in enumerate(fields) if name == "transaction_amt"), None)
        amounts = [
            (F.lit(None).cast("double") if amount is None else F.when(F.col("_loaded"), value(r, amount, T.DoubleType())))
            for r in ("_q", "_l")
        ]
        parts.append(both.select(
            "dataset", "file_name", "_loaded", "_reason", (~same).alias("_changed"),
            amounts[0].alias("_default"), amounts[1].alias("_literal"),
        ))
    rows = reduce(DataFrame.unionAll, parts)

    def total(amount: str) -> Column:
        return F.when(F.col("dataset") == "indiv", F.coalesce(money_sum(amount), F.lit(0.0)))

    return rows.groupBy("dataset", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("_loaded").alias("loaded_rows"),
        F.count("_reason").alias("malformed_lines"),
        F.count_if(F.col("_loaded") & F.col("_changed")).alias("quote_changed_rows"),
        total("_default").alias("amount_default"),
        total("_literal").alias("amount_literal"),
    )


def read_bulk_text(spark, paths: list[str] | str, dataset: str) -> DataFrame:
    """The lines of one dataset's raw text files: dataset, file_name, line_no, line.

    `paths` may list many files or folders (for example one per cycle); they are read as one
    multi-path scan, so the files are united without any per-file job. Lines are split on
    '\\n' only, so a trailing carriage return reaches the parser, which drops it. `line_no` is
    unique and grows within a file, but does not count its lines.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.lit(dataset).alias("dataset"), F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"),
    )


def read_bulk_files(spark, paths: list[str] | str, dataset: str, quoted: bool = True) -> DataFrame:
    """Typed rows of one dataset read straight from its raw text files.

    Committee and candidate rows get `cycle` from their own file's name. The public bulk files do
    not quote fields: read them without `quoted`, or a stray quote swallows what follows it.
    """
    return parse_dataset(read_bulk_text(spark, paths, dataset), dataset, quoted=quoted)
