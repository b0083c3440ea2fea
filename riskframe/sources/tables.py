"""Explicit schemas of the ten raw sources and a reader that enforces them.

Dates arrive as ``yyyy-MM-dd`` text, as in the CSV exports; they stay text here and are
parsed by :mod:`riskframe.functions.dates` where a job needs them, so that a string
range filter on the raw column can still be pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType, str]) -> T.StructType:
    return T.StructType(
        [T.StructField(name, dtype, True, {"comment": comment}) for name, dtype, comment in fields]
    )


SCHEMAS: dict[str, T.StructType] = {
    "officer_profiles": _schema(
        ("UID", L, "officer id"),
        ("first_name", S, ""),
        ("last_name", S, ""),
        ("middle_initial", S, ""),
        ("gender", S, "MALE / FEMALE"),
        ("race", S, ""),
        ("birth_year", D, ""),
        ("appointed_date", S, "date text"),
        ("start_date", S, "date text"),
        ("resignation_date", S, "date text, null while serving"),
        ("current_rank", S, "raw rank text"),
        ("cleaned_rank", S, ""),
        ("current_unit", S, ""),
        ("current_status", I, "1 active, 0 left"),
        ("profile_count", I, ""),
    ),
    "complaints": _schema(
        ("cr_id", S, "complaint id"),
        ("cv", I, "source version"),
        ("incident_date", S, "date text"),
        ("complaint_date", S, "date text"),
        ("closed_date", S, "date text, null while open"),
        ("beat", S, ""),
        ("location", S, ""),
        ("add1", S, ""),
        ("add2", S, ""),
        ("city", S, ""),
        ("full_address", S, ""),
    ),
    "complaints_accused": _schema(
        ("cr_id", S, "complaint id"),
        ("UID", L, "accused officer, null when unidentified"),
        ("cv", I, ""),
        ("complaint_code", S, ""),
        ("complaint_category", S, "upper-case category text"),
        ("recc_finding", S, ""),
        ("recc_outcome", S, ""),
        ("final_finding", S, ""),
        ("final_outcome", S, "e.g. No Action Taken, 5 Day Suspension"),
    ),
    "complaints_victims": _schema(
        ("cr_id", S, "complaint id"),
        ("gender", S, ""),
        ("race", S, ""),
        ("age", I, ""),
    ),
    "officer_filed_complaints": _schema(("cr_id", S, "complaint filed by an officer"),),
    "settlements": _schema(
        ("case_id", S, ""),
        ("UID", L, "officer named"),
        ("plaintiff", S, ""),
        ("incident_date", S, "date text"),
        ("location", S, ""),
        ("complaint", S, "free text"),
        ("settlement", S, "money text such as $37,305"),
    ),
    "trr_main": _schema(
        ("trr_id", L, "use-of-force report id"),
        ("trr_date", S, "date text"),
        ("trr_time", S, "HHMM"),
        ("beat", S, ""),
        ("block", S, ""),
        ("street", S, ""),
        ("location", S, ""),
        ("indoor_or_outdoor", S, ""),
        ("lighting_condition", S, ""),
        ("weather_condition", S, ""),
        ("firearm_used", I, "0/1"),
        ("taser", I, "0/1"),
        ("party_fired_first", S, ""),
    ),
    "trr_officers": _schema(
        ("trr_id", L, ""),
        ("UID", L, ""),
        ("rank", S, ""),
        ("unit", S, ""),
        ("injured", S, ""),
        ("duty_status", S, ""),
        ("in_uniform", S, ""),
    ),
    "trr_actions": _schema(
        ("trr_id", L, ""),
        ("person", S, "Member Action / Subject Action"),
        ("resistance_type", S, ""),
        ("action", S, ""),
        ("force_type", S, "member rows only"),
        ("action_category", I, ""),
        ("action_sub_category", S, ""),
        ("other_description", S, ""),
    ),
    "salary_ranks": _schema(
        ("UID", L, ""),
        ("year", I, ""),
        ("rank", S, ""),
        ("pay_grade", S, ""),
        ("salary", D, ""),
        ("spp_date", S, "date text"),
    ),
}

SOURCES: tuple[str, ...] = tuple(SCHEMAS)

# Date-text columns of each source.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "officer_profiles": ("appointed_date", "start_date", "resignation_date"),
    "complaints": ("incident_date", "complaint_date", "closed_date"),
    "settlements": ("incident_date",),
    "trr_main": ("trr_date",),
    "salary_ranks": ("spp_date",),
}


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv.gz"}[fmt]
    return f"{source_dir.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source with its explicit schema (no inference).

    ``fmt="csv"`` reads gzip CSV exports with a header row and a line feed after each record. Quoted fields
    may hold commas, line breaks and doubled quotes; whole numbers may be written like ``123.0``. A header or
    record that does not fit the schema, or a number that cannot be read, is an error and never becomes null.
    Gzip is not splittable, so land large exports once as Parquet with
    :func:`riskframe.plans.landing.load_raw_sources`.
    """
    schema = SCHEMAS[name]
    if fmt == "csv":
        return csv_texts(spark, source_dir, name, "FAILFAST").select(*map(_typed, schema))
    return spark.read.schema(schema).parquet(source_path(source_dir, name, fmt))


#: Column that holds the raw text of a CSV record with too few or too many fields.
BROKEN = "_broken_record"


def csv_texts(spark: SparkSession, source_dir: str, name: str, mode: str = "PERMISSIVE") -> DataFrame:
    """A CSV export with every field as the text it is, and broken records in the column BROKEN."""
    texts = T.StructType([T.StructField(f.name, S) for f in SCHEMAS[name]] + [T.StructField(BROKEN, S)] * (mode == "PERMISSIVE"))
    options = {"header": True, "enforceSchema": False, "multiLine": True, "lineSep": "\n", "escape": '"', "maxCharsPerColumn": -1}
    reader = spark.read.schema(texts).options(mode=mode, columnNameOfCorruptRecord=BROKEN, **options)
    return reader.csv(source_path(source_dir, name, "csv"))


def value_of(field: T.StructField) -> Column:
    """A text column as its type, null where it does not fit. Whole numbers may be written like ``123.0``."""
    text = F.col(field.name)
    if field.dataType == S:
        return text
    plain = text if field.dataType == D else F.regexp_replace(text, r"^(-?[0-9]+)\.0*$", "$1")
    return plain.try_cast(field.dataType)


def _typed(field: T.StructField) -> Column:
    """A text column as its type; a text that does not fit stops the job."""
    if field.dataType == S:
        return F.col(field.name)
    text, value = F.col(field.name), value_of(field)
    unreadable = F.raise_error(F.concat(F.lit(f"{field.name} holds no number: "), text)).cast(field.dataType)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(unreadable).alias(field.name)


class Sources:
    """Lazy access to the raw tables below one folder: ``Sources(spark, dir).complaints``."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.source_dir = source_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name, self.fmt)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
