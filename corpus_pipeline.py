"""From raw documents to packed token sequences, in stages that are each stored and read again.

Low-quality documents go first, then all but one of similar documents, then those that hold benchmark
questions. Personal data in what remains is masked, and the texts are packed into sequences of token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.benchmark_leaks import drop_leaks
from riskframe.llm.near_text import drop_similar
from riskframe.llm.packing import TOKENIZER, pack
from riskframe.llm.personal_data import mask_personal_data
from riskframe.llm.quality import drop_bad
from riskframe.llm.tables import read_table, stored
from riskframe.llm.tokens import tokenizer_text


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_bad(docs, read_table(spark, folder, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_similar(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_leaks(docs, read_table(spark, folder, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mask_personal_data(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack(docs, tokenizer_text(TOKENIZER))


#: Each stage takes (spark, docs, folder of the tables) and returns what the next one gets as docs.
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", keep_unleaked),
    ("personal data", mask_people),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder`` that pass every stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
