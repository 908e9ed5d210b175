"""Corpus jobs: each applies one operator to a whole input table of a folder.

Every job is a function of (spark, input folder) and returns a DataFrame.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.decontaminate import benchmark_matches
from edgewise.llm.learning import labelled_sample
from edgewise.llm.mixing import plan_mix, word_count
from edgewise.llm.ngram_join import join_similar
from edgewise.llm.page_text import page_texts
from edgewise.llm.quality import fit_quality, quality_score
from edgewise.llm.sketch_search import ranked_search
from edgewise.llm.substring_dedup import remove_repeated_windows
from edgewise.llm.suffix_dedup import remove_repeated_strings
from edgewise.llm.token_files import read_tokens, write_tokens
from edgewise.llm.toxicity import fit_toxicity, toxicity
from edgewise.llm.url_rules import ALLOW, BLOCK, judge_pages
from edgewise.session import fresh_path, shared_root

QUALITY_KEPT = 0.7
TOXIC_FROM = 0.3
TOKENIZER = "byte_bpe_50k.json"
URL_RULES = [(ALLOW, "com", "/"), (BLOCK, "example.com", "/en/"), (ALLOW, "www.example.com", "/en/"),
             (BLOCK, "net", "/es/"), (BLOCK, "net", "/fr/")]


def read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """Columns of an input table; also names the shared folder where jobs cut their lineage."""
    shared_root(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def held_out() -> Column:
    """Whether a document's labels are kept from training, to measure a model on them."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_rows(spark: SparkSession, folder: str, label: str) -> tuple[pa.Array, np.ndarray]:
    """A bounded sample of the labelled documents that are not held out."""
    labels = read(spark, folder, "labels", "doc_id", label).where(~held_out())
    return labelled_sample(read(spark, folder, "documents", "doc_id", "text"), labels, label)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    model = fit_quality(*training_rows(spark, folder, "quality"))
    scored = read(spark, folder, "documents", "doc_id", "text").select(
        "doc_id", held_out().alias("held_out"), quality_score("text", model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_KEPT).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, its verdict and the offending character spans."""
    model = fit_toxicity(*training_rows(spark, folder, "toxic"))
    scored = read(spark, folder, "documents", "doc_id", "text").select(
        "doc_id", held_out().alias("held_out"), toxicity("text", model, spark).alias("toxicity"))
    return scored.select("doc_id", "held_out", "toxicity.score",
                         (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxicity.spans")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the 20-word windows that occur earlier in the corpus, as a digest of the kept words."""
    cleaned = remove_repeated_windows(read(spark, folder, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "removed")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the 400-byte strings that occur more than once, as a digest of the kept bytes."""
    cleaned = remove_repeated_strings(read(spark, folder, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"), "removed")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: 85% of four-word shingles in common, links chained."""
    return join_similar(read(spark, folder, "documents", "doc_id", "text"), n=4, percent=85)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the URL rules and the decisions on its aliases."""
    return judge_pages(read(spark, folder, "pages", "page_id", "url", "html"), URL_RULES).select(
        "page.page_id", "host", "path", "rule", "verdict")


def tokenizer_definition(name: str = TOKENIZER) -> str:
    """A tokenizer file of the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """What a token file of all documents holds of each: its place, its length and a checksum of its ids."""
    write_tokens(read(spark, folder, "documents", "doc_id", "text"), tokenizer_definition(), path := fresh_path(spark, "tokens"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without the parts that its site repeats around it."""
    found = page_texts(read(spark, folder, "pages", "page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and the bytes that hold it; clean documents have no row."""
    matches = benchmark_matches("text", read(spark, folder, "benchmark", "item_id", "text"))
    found = read(spark, folder, "documents", "doc_id", "text").select("doc_id", F.explode(matches).alias("match"))
    return found.select("doc_id", F.col("match.item").alias("item_id"), "match.edits", "match.start", "match.end")


def benchmark_item_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search(read(spark, folder, "documents", "doc_id", "text"), read(spark, folder, "benchmark", "item_id", "text"))


def mixed_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes, repeats counted."""
    sized = read(spark, folder, "documents", "doc_id", "source", word_count("text").alias("words"))
    return plan_mix(sized, "words").select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
