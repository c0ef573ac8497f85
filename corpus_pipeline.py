"""From raw documents to packed training sequences, in five stages.

Each stage gets all rows that the one before kept, as a table, and all but the last return the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.jaccard_join import jaccard_components
from turnstile.llm.language import UNKNOWN, fit_languages, identify_language
from turnstile.llm.line_dedup import drop_repeated_lines
from turnstile.llm.mixing import mix_sources
from turnstile.llm.packing import pack_texts
from turnstile.llm.queries import SEQUENCE, word_tokenizer
from turnstile.sources.scratch import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language (null texts, or texts without letters); fill in missing languages.

    Without any labelled text to learn from, the others stay and their language is `und`.
    """
    model = fit_languages(docs)
    kept = F.col("lang_pred") != UNKNOWN if model.languages else F.col("text").rlike(r"\p{L}")
    found = identify_language(docs, model).where(kept)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier place, and drop documents that had nothing else."""
    left = drop_repeated_lines(docs).where("windows_removed = 0 or trim(text) != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates (five words, 80 %)."""
    first = jaccard_components(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' shares of all words come near their weights."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids cut into pieces, each with its place in a training sequence of 2048 tokens."""
    return pack_texts(docs, word_tokenizer(), SEQUENCE)


STAGES = [
    ("identify languages", keep_known_languages),
    ("drop repeated passages", drop_repeated_passages),
    ("join similar documents", keep_one_of_similar),
    ("mix sources", mix_by_source),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"stage-{k}")
    return docs
