"""What the text classifiers share: their bounded training sample and the logistic function."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000
SAMPLE_TEXT_BYTES = 200_000
SAMPLE_BYTES = 32 << 20
FITTED_BYTES = 1 << 18  # text that a model is fitted on at a time, as its arrays take some 100 times the text's memory


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS,
                    text_bytes: int = SAMPLE_TEXT_BYTES, total_bytes: int = SAMPLE_BYTES) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels to fit on: at most ``rows`` labelled documents, drawn by a hash of their ids, of at
    most ``text_bytes`` each and ``total_bytes`` together. These bounds hold at any corpus size."""
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    drawing = F.xxhash64("doc_id"), F.col("doc_id")
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy(*drawing))  # over the drawn rows only
    table = (documents.where(F.octet_length("text") <= text_bytes)
             .join(F.broadcast(drawn), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.max("label").alias("label"))
             .withColumn("so_far", so_far).where(F.col("so_far") <= total_bytes)
             .orderBy(*drawing).select("text", "label").toArrow().combine_chunks())
    texts = table.column("text").combine_chunks()
    return texts, table.column("label").to_numpy().astype(np.int64)
