"""The corpus pipeline: from raw documents to a token file.

Poor documents go, one document of each group of near copies stays, documents that
hold benchmark items go, sources are mixed to their target weights, and what is left
is written as token ids. Each stage's result is written before the next one reads it,
so a run that breaks off has lost one stage at most.

A stage is a function of (spark, documents, input folder); all but the last return the
columns of the documents they were given. Null and empty texts pass every stage that
does not judge them by their words; rows that repeat in id and text count as copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.decontaminate import benchmark_matches
from edgewise.llm.mixing import mix_sources
from edgewise.llm.ngram_join import join_similar
from edgewise.llm.quality import fit_quality, quality_score
from edgewise.llm.queries import read, tokenizer_definition, training_rows
from edgewise.llm.token_files import read_tokens, write_tokens
from edgewise.session import fresh_path, shared_root

REJECTED_BELOW = 0.5


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely poor than good."""
    model = fit_quality(*training_rows(spark, folder, "quality"))
    return docs.where(quality_score("text", model, spark) >= REJECTED_BELOW)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that 80% of shared five-word shingles link together."""
    shared_root(spark)
    row = F.xxhash64("doc_id", F.coalesce("text", F.lit("")))
    groups = join_similar(docs.select(row.alias("row"), "text"), doc_id="row")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    columns = F.struct(*docs.columns).alias("doc")
    return docs.select(row.alias("row"), columns).join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return docs.where(F.size(benchmark_matches("text", read(spark, folder, "benchmark", "item_id", "text"))) == 0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target share of words."""
    shared_root(spark)
    return mix_sources(docs)


def write_token_file(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token file and return what it holds: doc_id, start, n_tokens and the ids of each document."""
    shared_root(spark)
    write_tokens(docs, tokenizer_definition(), path := fresh_path(spark, "tokens"))
    return read_tokens(spark, path)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-copy join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_leaked_benchmarks),
    ("source mixing", mix_to_weights),
    ("token file", write_token_file),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read(spark, folder, "documents", "*")
    for _, stage in STAGES:
        stage(spark, docs, folder).write.parquet(path := fresh_path(spark, "stage"))
        docs = spark.read.parquet(path)
    return docs
