"""The corpus queries: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm import (conversation_repair, decontaminate, language, line_dedup, ngram_join, packing, personal_data,
                            quality, secret_scan, url_rules, vector_dedup, warc, whitening)
from claimlens.llm.sampling import remainder_of_id
from claimlens.session import new_work_dir
from claimlens.sources.tables import read_table


def joined_digest(items: Column) -> Column:
    """sha256 of texts joined with commas."""
    return F.sha2(F.array_join(items, ",").cast("binary"), 256)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels of two thirds of the ids."""
    held = remainder_of_id("doc_id", 3) == 1
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held.alias("held_out"))
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held))
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the ids."""
    docs = read_table(spark, folder, "documents")
    held = remainder_of_id("doc_id", 4) == 2
    network = language.fit_languages(docs.where(~held & F.col("lang").isNotNull()))
    return language.predict_languages(docs.select("doc_id", "text", held.alias("held_out")), network).select(
        "doc_id", "held_out", "lang_pred", "score")


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return decontaminate.benchmark_hits(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        joined_digest(F.col("hit_items")).alias("items_sha256"), (hit > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sharing nine tenths of their three-word sequences."""
    return ngram_join.similar_components(read_table(spark, folder, "documents"), n=3, percent=90)


#: host and beginning of the path, and what happens to addresses under it
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address allowed or blocked."""
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without passages of 25 words or more that an earlier document has."""
    return line_dedup.remove_repeats(read_table(spark, folder, "documents"), min_words=25)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors linked by a cosine of 0.98 or more within their label."""
    return vector_dedup.vector_links(read_table(spark, folder, "embeddings"), 0.98).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def listed_spans(spans: Column, kinds: tuple[str, ...]) -> Column:
    """``kind:start:stop`` of each span, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["stop"].cast("string"))), ",")


def count_of_kind(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted by kind and listed."""
    kinds = secret_scan.KINDS
    found = secret_scan.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda x: x["kind"] < 3)
    return found.select(
        "doc_id", *[count_of_kind("secrets", k).alias(f"n_{kinds[k]}") for k in range(3)],
        F.sha2(listed_spans(base, kinds).cast("binary"), 256).alias("base_sha256"),
        listed_spans(F.col("secrets"), kinds).alias("spans"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted by kind and listed."""
    kinds = personal_data.KINDS
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs)).withColumn(
        "base", F.filter("findings", lambda x: ~x["added"]))
    return found.select(
        "doc_id", *[count_of_kind("base", k).alias(f"n_{name}") for k, name in enumerate(kinds)],
        F.sha2(listed_spans(F.col("base"), kinds).cast("binary"), 256).alias("base_sha256"),
        listed_spans(F.col("findings"), kinds).alias("spans"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector turned to the eight leading directions of the table, one row for each."""
    rows, fitted = whitening.whiten_table(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    error = whitening.identity_error(rows, len(fitted.explained))
    explained = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return (rows.select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.rows).cast("long").alias("n"),
                    "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives, and each record as the archives have it."""
    archives = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cheapest repair and the repaired turns' digest."""
    figures, repaired = conversation_repair.repair_conversations(turns)
    digests = conversation_repair.conversation_digests(repaired).withColumnRenamed("conv_id", "_id")
    return figures.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
