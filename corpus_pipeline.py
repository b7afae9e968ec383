"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it keeps,
with the same columns; the last returns the packed pieces.  Every stage's result is
written to the session's shared work folder before the next one reads it.

NULL and empty texts have no recognisable language, so they go in the first stage; stages called on their own keep
them.  Rows without an id can't be linked to others and stay.  Of rows that share an id one stays, the first by its
other columns.  Empty tables give empty results.  Columns besides those of the table pass through every stage but the
last, which returns the pieces' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import decontaminate, language, ngram_join, packing, secret_scan
from claimlens.llm.queries import tokenizer_file
from claimlens.session import new_work_dir
from claimlens.sources.tables import read_table

#: below this probability a text is in none of the known languages
LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in ``lang`` where it is missing."""
    network = language.fit_languages(docs.where(F.col("lang").isNotNull()))
    found = language.predict_languages(docs, network)
    return (found.where((F.col("lang_pred") != "und") & (F.col("score") >= LANGUAGE_SCORE))
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def one_row_an_id(docs: DataFrame) -> DataFrame:
    """The first of all rows that share an id; rows without one stay.  Only those that share theirs are moved."""
    shared = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    others = [c for c in docs.columns if c != "doc_id"]
    first = docs.join(shared, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*others)).alias("first"))
    return docs.join(shared, "doc_id", "left_anti").select(*docs.columns).unionByName(
        first.select("doc_id", "first.*").select(*docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word sequences."""
    parts = ngram_join.similar_components(docs, n=5, percent=80)
    later = parts.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return one_row_an_id(docs.join(later, "doc_id", "left_anti").select(*docs.columns))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages; drop documents that consist mostly of them."""
    clean = decontaminate.remove_benchmark_text(docs, read_table(spark, folder, "benchmark"))
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_join", keep_one_of_similar),
    ("benchmark_decontamination", remove_benchmark_text),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
