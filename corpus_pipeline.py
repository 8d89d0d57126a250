"""From raw documents to packed training sequences.

Each stage takes the documents that the one before has kept and decides on all
of them: texts in no known language go, then all but one of equal texts, then
all but one of near duplicates.  What is left is mixed by source, so documents may
repeat, and packed into sequences.  ``run`` writes every stage's result as Parquet
in the shared checkpoint folder, from where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.llm.common import fresh_name, staged
from ordersmith.llm.exact_dedup import drop_exact_duplicates
from ordersmith.llm.jobs import tokenizer_json
from ordersmith.llm.languages import UNKNOWN, detect_language, fit_language_model
from ordersmith.llm.mixing import take_mix
from ordersmith.llm.packing import pack_documents
from ordersmith.llm.simhash import drop_near_duplicates
from ordersmith.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no known language, and note the language found where ``lang`` is null.

    Null texts and texts without a letter are in no language; every other text is in the known one that is
    likeliest.  If no document's language is known, the letters alone decide.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = fresh_name(docs, "language")
    judged = docs.withColumn(found, detect_language(docs, model)["language"]).where(F.col(found) != UNKNOWN)
    return judged.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; a null text counts as empty, and null ids go first."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by fingerprints at most two bits apart.

    A document with a null id stays only where the group has no other.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for; documents without a source are one more source."""
    return take_mix(docs, weights=(1, 2, 3), most_repeats=3.0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and lay out every document in training sequences; repeated documents are packed each."""
    return pack_documents(docs, tokenizer_json()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
