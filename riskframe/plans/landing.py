"""Landing the raw sources as typed tables, with a quarantine of values and records that cannot be read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.dates import is_bad_date_text, parse_date_text
from riskframe.plans.features import source_tag
from riskframe.plans.storage import write_and_read, write_table
from riskframe.sources import DATE_COLUMNS, SCHEMAS, SOURCES, read_table
from riskframe.sources.tables import BROKEN, csv_texts, value_of


def _bad_dates(name: str, df: DataFrame) -> DataFrame | None:
    """(source, column, row_key, raw) of every bad date text of one source, distinct."""
    cols = DATE_COLUMNS.get(name, ())
    if not cols:
        return None
    key = SCHEMAS[name].fields[0].name
    # One row per (input row, date column): stack the date columns, keep the bad texts.
    stacked = df.select(
        F.col(key).cast("string").alias("row_key"),
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")) for c in cols])
        ).alias("d"),
    ).select("row_key", "d.column", "d.raw")
    return stacked.where(is_bad_date_text("raw")).select(
        F.lit(name).alias("source"), "column", "row_key", "raw"
    )


def date_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every present date text that is not a valid yyyy-MM-dd date, per source, column and row key."""
    parts = [
        _bad_dates(name, read_table(spark, source_dir, name))
        for name in SOURCES
        if name in DATE_COLUMNS
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def _date_quarantine_sql() -> str:
    from riskframe.plans.sql_parts import valid_date

    arms = []
    for name, cols in DATE_COLUMNS.items():
        key = SCHEMAS[name].fields[0].name
        for c in cols:
            arms.append(
                f"SELECT DISTINCT '{name}' AS source, '{c}' AS column, CAST({key} AS VARCHAR) AS row_key, "
                f"{c} AS raw FROM {name} WHERE {c} IS NOT NULL AND {valid_date(c)} IS NULL"
            )
    return " UNION ".join(arms)


DATE_QUARANTINE_SQL = _date_quarantine_sql()


def typed(name: str, df: DataFrame) -> DataFrame:
    """The source with its date-text columns converted to dates (bad or null text -> null)."""
    cols = DATE_COLUMNS.get(name, ())
    return df.select(*[parse_date_text(f.name).alias(f.name) if f.name in cols else F.col(f.name)
                       for f in df.schema.fields])


def load_raw_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """Land every source as a typed Parquet table and report rows, bad dates and null keys per source.

    Each source is written once as a typed table and once as its quarantine of bad date
    texts (one row per bad text). The report is read back from those two stored tables:
    the row count comes from Parquet footers, the null-key count scans one column, and the
    bad-date count is the quarantine size, so no source is scanned a second time. (Observed
    metrics would avoid the read-back, but they attach state to the session that Spark ML
    4.1 models with a training summary can no longer serialize.)
    """
    reports = []
    for name in SOURCES:
        raw = read_table(spark, source_dir, name, fmt)
        key = SCHEMAS[name].fields[0].name
        landed = spark.read.parquet(write_table(spark, typed(name, raw), "landing", name))
        # Global aggregates: exactly one row per source, also when the source is empty.
        counts = landed.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(key).isNull()).alias("null_first"),
        ).select(F.lit(name).alias("source"), "*")
        if name in DATE_COLUMNS:
            path = write_table(spark, _bad_dates(name, raw), "landing_quarantine", name)
            bad = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("bad_dates")).select(
                F.lit(name).alias("source"), "*"
            )
            # Both sides hold exactly one row with the same source name.
            counts = counts.join(bad, "source", "left")
        else:
            counts = counts.withColumn("bad_dates", F.lit(0))
        reports.append(counts.select(
            "source",
            F.col("rows").cast("long").alias("rows"),
            F.coalesce(F.col("bad_dates"), F.lit(0)).cast("long").alias("bad_dates"),
            F.col("null_first").cast("long").alias("null_first"),
        ))
    return reduce(DataFrame.unionByName, reports)


def land_csv_export(spark: SparkSession, source_dir: str, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(typed table, unreadable values, broken records) of one gzip CSV export, all stored.

    The file is read once, as gzip cannot be split. Dates become dates and numbers numbers; a value that does not
    fit is null in the table and stands in the quarantine as it came. Empty fields are null.
    """
    fields = SCHEMAS[name].fields
    texts = write_and_read(spark, csv_texts(spark, source_dir, name), "landing_texts", name)
    broken = texts.where(F.col(BROKEN).isNotNull()).select(F.lit(name).alias("source"), F.col(BROKEN).alias("record"))
    whole = texts.where(F.col(BROKEN).isNull()).select(*(F.nullif(f.name, F.lit("")).alias(f.name) for f in fields))
    dates = DATE_COLUMNS.get(name, ())
    values = {f.name: parse_date_text(f.name) if f.name in dates else value_of(f) for f in fields}
    checked = [f.name for f in fields if f.name in dates or f.dataType != T.StringType()]
    bad = F.array(
        *(F.when(F.col(c).isNotNull() & values[c].isNull(), F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"))) for c in checked)
    ) if checked else F.array().cast("array<struct<column:string,raw:string>>")
    unreadable = whole.select(F.explode(F.array_compact(bad)).alias("bad")).select(F.lit(name).alias("source"), "bad.column", "bad.raw")
    return (
        write_and_read(spark, whole.select(*(value.alias(c) for c, value in values.items())), "landing", name),
        write_and_read(spark, unreadable, "landing_quarantine", name),
        write_and_read(spark, broken, "landing_broken_records", name),
    )


def load_csv_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the ten gzip CSV exports as typed tables and report what each column holds.

    One row per source and column: records read, values that fit the column's type, values that do not, and
    how many different ones fit. Records with too few or too many fields are counted in the stored table
    ``reports/csv_records`` and kept as text beside the typed tables.
    """
    reports, records = [], []
    for name in SOURCES:
        table, unreadable, broken = land_csv_export(spark, source_dir, name)
        # different values are counted by digest, as texts may be long
        cells = F.array(*(F.struct(F.lit(c).alias("column"), F.md5(F.col(c).cast("string")).alias("value")) for c in table.columns))
        filled = table.select(F.explode(cells).alias("cell")).select("cell.*").groupBy("column", "value").agg(F.count("*").alias("n"))
        by_column = filled.groupBy("column").agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("filled"), F.count("value").alias("distinct_values")
        )
        bad = unreadable.groupBy("column").agg(F.count("*").alias("unreadable"))
        columns = spark.createDataFrame([(c,) for c in table.columns], "column string")
        counted = columns.join(by_column, "column", "left").join(bad, "column", "left").crossJoin(table.agg(F.count("*").alias("rows")))
        zero = {c: F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled", "unreadable", "distinct_values")}
        reports.append(counted.select(F.lit(name).alias("source"), "column", "rows", *zero.values()))
        records.append(broken.agg(F.count("*").alias("broken_records")).select(F.lit(name).alias("source"), "broken_records"))
    write_table(spark, reduce(DataFrame.unionByName, records), "reports", "csv_records", source_tag(source_dir))
    return reduce(DataFrame.unionByName, reports)


def _load_raw_sources_sql() -> str:
    from riskframe.plans.sql_parts import valid_date

    arms = []
    for name in SOURCES:
        key = SCHEMAS[name].fields[0].name
        cols = DATE_COLUMNS.get(name, ())
        bad = " + ".join(
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {valid_date(c)} IS NULL)" for c in cols
        ) or "0"
        arms.append(
            f"SELECT '{name}' AS source, count(*) AS rows, CAST({bad} AS BIGINT) AS bad_dates, "
            f"count(*) FILTER (WHERE {key} IS NULL) AS null_first FROM {name}"
        )
    return " UNION ALL ".join(arms)


LOAD_RAW_SOURCES_SQL = _load_raw_sources_sql()
