"""Turns raw documents into token ids for training, stage by stage.

Each stage is a function of the session, the documents that the stage before left and the folder
of the input tables.  ``run`` writes every stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.llm.byte_pairs import encode
from tabrisk.llm.components import written
from tabrisk.llm.languages import identify_languages
from tabrisk.llm.mixing import mix
from tabrisk.llm.near_duplicates import drop_near_duplicates
from tabrisk.llm.private_data import redact
from tabrisk.llm.subwords import fit
from tabrisk.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those whose language the classifier can't tell."""
    found = identify_languages(docs, fit(read_table(spark, folder, "documents"), "lang"))
    return found.filter("accepted").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return drop_near_duplicates(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of identifier in the place of each e-mail or IP address, card or phone number."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of scarce sources until their shares reach the targets; all stay at least once."""
    return mix(docs, docs, "source")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids and offsets in the place of the texts."""
    return encode(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("personal data", mask_private_data),
    ("mixing to target weights", mix_sources),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
