"""Jobs over a folder of tables: each reads whole tables, applies one operator and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (bpe, code_search, decontaminate, fingerprints, language_id, line_dedup, markov, near_copies, quality,
                           token_alignment, url_rules, warc)
from chainlens.session import new_run_dir

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(row_id: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id's decimal digits modulo ``folds``."""
    return F.crc32(F.col(row_id).cast("string").cast("binary")) % folds


def sha256_list(values: Column) -> Column:
    """The SHA-256 of an array's values, joined by commas."""
    return F.sha2(F.array_join(values.cast("array<string>"), ",").cast("binary"), 256)


def encode_texts(spark: SparkSession, tables: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts of all documents, with digests of the token ids and of the bytes decoded from them."""
    columns = bpe.BytePairColumns(spark, ranks_path)
    encoded = read(spark, tables, "documents").select("doc_id", columns.encode(F.col("text")).alias("token_ids"))
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          sha256_list(F.col("token_ids")).alias("ids_sha256"),
                          F.sha2(columns.decode(F.col("token_ids")), 256).alias("decoded_sha256"))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    docs = read(spark, tables, "documents")
    held_out = fold("doc_id", 4) == 2
    model = language_id.train(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def archive_pages(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Write all pages to a new WARC archive, read it back, and describe each page's record."""
    folder = folder or new_run_dir(spark, "warc")
    warc.write_warc(read(spark, tables, "pages"), folder)
    return warc.read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The k nearest embeddings, by signs, of each embedding whose id is a multiple of 100."""
    vectors = read(spark, tables, "embeddings")
    return code_search.nearest_codes(vectors, vectors.where(F.col("vec_id") % 100 == 0), k)


def clean_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that a large part of their source's documents share."""
    return line_dedup.drop_boilerplate(read(spark, tables, "documents"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    hits = decontaminate.benchmark_hits(F.col("text"), read(spark, tables, "benchmark"))
    found = read(spark, tables, "documents").select("doc_id", hits.alias("hits"))
    n_hit = F.aggregate("hits.ranges", F.lit(0).cast("long"), lambda total, r: total + r["last"] - r["first"] + 1)
    return found.select("doc_id", "hits.n_words", n_hit.alias("n_hit"),
                        F.size("hits.item_ids").cast("long").alias("n_items"),
                        sha256_list(F.array_sort(F.col("hits.item_ids").cast("array<string>"))).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def document_of(url: Column) -> Column:
    """The id of the document that a page shows: the number that ends its URL's path, null if there is none."""
    return F.regexp_extract(url_rules.path_of(url), r"/(\d+)(?:\.[A-Za-z]+)?/?$", 1).try_cast("long")


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block the URL of every page: by fixed rules, else by rules mined from pages whose documents are labelled bad."""
    labels = read(spark, tables, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    pages = read(spark, tables, "pages").select("page_id", "url", document_of(F.col("url")).alias("doc_id"))
    return url_rules.judge_urls(pages, labels, URL_RULES, labelled_by="doc_id")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of all documents, learned from two thirds of the labelled ones."""
    docs, held_out = read(spark, tables, "documents"), fold("doc_id", 3) == 1
    model = quality.train(docs, labelled_texts(docs.where(~held_out), read(spark, tables, "labels")))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts that ``labels`` rates, as the quality model takes them; only ids and hashes are joined."""
    texts = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_id"))
    rated = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    return texts.join(rated, "doc_id").select("text_id", "label")


def score_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The probability of all documents under a language model learned from nine tenths of them."""
    held_out = fold("doc_id", 10) == 0
    scored = markov.score_texts(read(spark, tables, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def link_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents whose sets of four successive words are at least 85 % the same."""
    return near_copies.link_near_copies(read(spark, tables, "documents"), percent=85, words=4)


def align_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers line up in all documents, with a digest of the groups they form."""
    digest = token_alignment.align_tokenizers(read(spark, tables, "documents"), groups=lambda told: F.when(
        told == "", "").otherwise(F.sha2(told.cast("binary"), 256)))
    return digest.withColumnRenamed("groups", "groups_sha256")


def link_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprints of all documents by their runs of three words, and the groups that differences of up to 3 bits form."""
    return fingerprints.link_fingerprints(read(spark, tables, "documents"), words=3, differ=3)
