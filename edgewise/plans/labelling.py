"""Label a delimited file of entity pairs with stored models; neither the feed nor any training data is read."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.operators import naive_bayes as nb
from edgewise.operators.reconcile import match_pairs
from edgewise.operators.specialists import Specialists
from edgewise.plans.cascade import cascade_answers
from edgewise.session import shared_root
from edgewise.sources.delimited import read_delimited, write_delimited
from edgewise.sources.store import VersionedTable
from edgewise.sources.tables import SCHEMAS

LABELLED = T.StructType([T.StructField("pair_id", T.LongType()), *(T.StructField(c, T.StringType()) for c in ("head", "relation", "tail", "label_source"))])


class DelimitedFile(NamedTuple):
    """A file, or a folder of them, of delimited text with a header."""

    path: str
    sep: str = "\t"


def stored(spark: SparkSession, path: str) -> str:
    """The current version of the model under ``path``."""
    current = VersionedTable(spark, path).current_path()
    if current is None:
        raise FileNotFoundError(f"no model is stored under {path}")
    return current


def label_file(spark: SparkSession, pairs: DelimitedFile, guesses: DelimitedFile, short_texts: DelimitedFile, long_texts: DelimitedFile,
               domain_model: str, specialists: str, out: DelimitedFile) -> DataFrame:
    """Label every pair, write the result as the current version under ``out`` and return it read back.

    A pair takes the answer of the specialist it is routed to, else its first earlier guess that is not null;
    ``label_source`` tells which: specialist, baseline or none. The models are named by the folders that
    training stores them under.
    """
    shared_root(spark)
    read = lambda file, table: read_delimited(spark, file.path, SCHEMAS[table], file.sep)
    asked = read(pairs, "holdout_pairs").select("pair_id", "head", "tail").checkpoint(eager=True)
    answers = cascade_answers(asked, nb.Model.load(spark, stored(spark, domain_model)), Specialists.load(spark, stored(spark, specialists)),
                              read(short_texts, "entity_text_short"), read(long_texts, "entity_text_long")).select("head", "tail", "new_predict")
    first = (read(guesses, "baseline_guesses").where("relation IS NOT NULL").groupBy(F.col("head").alias("_mh"), F.col("tail").alias("_mt"))
             .agg(F.min_by("relation", "line_no").alias("guess")))
    own = answers.withColumnsRenamed({"head": "_h", "tail": "_t"})
    found = match_pairs(asked.join(own, F.col("head").eqNullSafe(F.col("_h")) & F.col("tail").eqNullSafe(F.col("_t")), "left"), first)
    source = F.when(F.col("new_predict").isNotNull(), "specialist").when(F.col("guess").isNotNull(), "baseline").otherwise("none")
    labelled = found.select("pair_id", "head", F.coalesce("new_predict", "guess").alias("relation"), "tail", source.alias("label_source"))
    versions = VersionedTable(spark, out.path)
    write_delimited(labelled, version := versions.new_version_path(), out.sep)
    versions.point_to(version)
    return read_delimited(spark, version, LABELLED, out.sep)
