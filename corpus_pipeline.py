"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table that is written
as Parquet and read again as the next stage's documents. All stages but the last
return the columns of the documents they got.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/out/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.files import free_name, stored
from fieldbook.llm.language import UNDETERMINED, identify, is_held_out, train
from fieldbook.llm.mixing import mix_documents
from fieldbook.llm.neardup import drop_near_duplicates
from fieldbook.llm.packing import pack_documents
from fieldbook.llm.privacy import replace_entities, surrogate_key
from fieldbook.llm.tokens import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told because they hold no letter.

    Without labelled documents to learn from, all documents with a letter stay.
    """
    model = train(docs.where(~is_held_out()))
    if not model.families:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    language, sure = free_name(docs, "language"), free_name(docs, "sure")
    return identify(docs, model, (language, sure)).where(F.col(language) != UNDETERMINED).drop(language, sure)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(spark, docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return replace_entities(spark, docs, surrogate_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target shares."""
    return mix_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill sequences of 1024 tokens."""
    return pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
