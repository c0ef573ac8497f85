"""Jobs on the corpus tables in a data folder, with the settings meant for production.

Each reads `<data_dir>/<table>.parquet` as a whole. Token ids come from a vocabulary file in the folder
that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.embedding_dedup import link_embeddings
from turnstile.llm.html_text import extract_text
from turnstile.llm.jaccard_join import jaccard_components
from turnstile.llm.language import fit_languages, identify_language
from turnstile.llm.line_dedup import drop_repeated_lines
from turnstile.llm.mixing import mix_sources
from turnstile.llm.packing import pack_texts
from turnstile.llm.resampling import resample
from turnstile.llm.secret_scan import BASE, find_secrets, span_text
from turnstile.llm.sharding import assign_shards
from turnstile.llm.token_files import read_token_files, write_token_files
from turnstile.llm.vector_search import top_matches
from turnstile.sources.scratch import Scratch

SEQUENCE = 2048
SHARDS = [f"shard-{k:03d}" for k in range(128)]


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 tokens, with a checksum of its ids."""
    return pack_texts(_table(spark, data_dir, "documents"), word_tokenizer(), SEQUENCE, ids=F.crc32("ids").alias("ids_crc32"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are similar to 85 % or more."""
    return jaccard_components(_table(spark, data_dir, "documents"), words=4, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them; held_out marks the rest."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    model = fit_languages(docs.where("not held_out"))
    return identify_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, out of 128, that stores each document."""
    return assign_shards(_table(spark, data_dir, "documents").select("doc_id"), SHARDS)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from each document."""
    return mix_sources(_table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more, and the one that each group keeps."""
    return link_embeddings(_table(spark, data_dir, "embeddings"), 0.95)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, over components in 64ths."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = _table(spark, data_dir, "embeddings").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    return top_matches(vectors.select("vec_id", whole.alias("embedding")), F.col("vec_id") % 20 == 0, 20)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files, read them back, and say where each document lies in them."""
    scratch = Scratch(spark, "token-files")
    folder = f"{scratch.root}/files"
    write_token_files(_table(spark, data_dir, "documents"), folder, word_tokenizer(), end_id=2)
    rows = scratch.keep(read_token_files(spark, folder).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "rows")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first")).selectExpr(
        "file", "sum(n) over (order by first) - n as before")  # one row a file
    return rows.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that stand in an earlier place."""
    return drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents with 20 words or more, drawn by their likeness to the benchmark's texts."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, how many have a known shape, and a digest of the places of those."""
    known = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *(F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in BASE),
        F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
