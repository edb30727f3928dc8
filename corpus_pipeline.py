"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, folder). All but the last return the columns of
``docs``; each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apsight.llm.decontamination import drop_contaminated
from apsight.llm.language import keep_identified, train_language_model
from apsight.llm.packing import pack_documents
from apsight.llm.personal_data import sanitise
from apsight.llm.queries import tokenizer_file
from apsight.llm.simhash import drop_near_duplicates
from apsight.llm.text import saved


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language, or between two."""
    return keep_identified(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the folder's benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts."""
    return sanitise(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the texts and place them in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("identify languages", identify),
    ("drop near duplicates", deduplicate),
    ("drop benchmark items", decontaminate),
    ("remove personal data", remove_personal_data),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
