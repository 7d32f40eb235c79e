"""Clean a corpus for training in five stages, from the raw documents to token ids.

Each stage takes what the one before it kept, written as Parquet and read again,
and works on all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import bpe, decontaminate, line_dedup, near_copies, quality
from chainlens.llm.jobs import labelled_texts, read
from chainlens.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that look more like those labelled bad than like those labelled good."""
    model = quality.train(docs, labelled_texts(docs, read(spark, tables, "labels")))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove lines that a large part of a source's documents share."""
    return line_dedup.drop_boilerplate(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that near copies link, keep one: the one with the smallest id, null first.

    A document is told by its id and its text, so rows whose ids repeat are judged one by one. Those without words stay.
    """
    name = F.struct("doc_id", F.xxhash64("text").alias("text_id"))
    linked = materialize(near_copies.link_near_copies(docs.select(name.alias("name"), "text"), row_id="name").where("n_shingles > 0"), "linked")
    copies = linked.where("name != component_id").select("name.*").distinct()
    repeated = linked.where("name = component_id").groupBy("name").count().where("count > 1").select("name.*")

    def rows_among(rows: DataFrame, names: DataFrame, how: str) -> DataFrame:
        names = names.toDF("of_id", "of_text")
        return rows.join(names, F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.xxhash64("text") == F.col("of_text")), how)

    single = rows_among(docs, copies.union(repeated), "left_anti")
    return single.union(rows_among(docs, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read(spark, tables, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids, their number, and whether they decode to the very text."""
    columns = bpe.BytePairColumns(spark)
    encoded = docs.withColumn("token_ids", columns.encode(F.col("text")))
    return encoded.withColumns({
        "n_tokens": F.size("token_ids"),
        "decodes": columns.decode(F.col("token_ids")) == F.encode(F.coalesce("text", F.lit("")), "UTF-8")})


STAGES = [
    ("quality", keep_good_texts),
    ("lines", drop_boilerplate),
    ("near_copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_texts),
    ("tokens", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), f"corpus-{name}")
    return docs
