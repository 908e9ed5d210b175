"""Join documents whose sets of word n-grams are similar, by prefix filters under several token orders.

Two sets of Jaccard similarity t or more share a token among the first
``n - ceil(t * n) + 1`` tokens of each, under any order of all tokens. Three orders
are used, each rarest first with ties broken by its own hash, and a pair must pass
all three filters before its sets are compared.

1. Equal sets become one node. A bitmap of the n-grams that may occur in two
   documents drops every document in which too many occur nowhere else.
2. In each token's list, a document is first compared with the next one and with the
   one whose tokens are the most widely shared. Near copies of one original may
   differ from each other, but these links hold their group together.
3. Every other pair that passes the filters is compared if its documents are not
   yet in one group. So a group of copies costs as many comparisons as it has
   members, not pairs, and no link between two groups is lost. N-grams that only
   one document has count against a pair before it is formed, and so do the n-grams
   in which two sets differ by their parity bits, so a group of texts that are alike
   but not similar enough yields few pairs.

Defined cases: a null text or one without words has an empty set and links with
nothing; a text with fewer than ``n`` words has one token, the whole sequence; rows
that repeat an id are separate documents, and a component's id is the smallest id in
it (null only if it has no other); no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.llm.components import connected_components
from edgewise.llm.repeats import cells_for, is_repeated, repeated_cells, text_bytes
from edgewise.llm.textblocks import (FOLDED_CODES, mixed, prefix_sums, row_bounds, span_hashes, text_chunks, window_hashes,
                                     words)
from edgewise.session import fresh_path

ORDERS = 3
BYTES_PER_WORD = 8
PARITY_WORDS = 16


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of each row, sorted within it, and their rows."""
    starts, ends, rows = words(data, offsets)
    values = span_hashes(prefix_sums(FOLDED_CODES[data]), starts, ends)
    hashes, first = window_hashes(values, rows, n)
    bounds = row_bounds(rows, len(offsets) - 1)
    size = np.diff(bounds)
    short = np.flatnonzero((size > 0) & (size < n))
    hashes = np.append(hashes, span_hashes(prefix_sums(values), bounds[short], bounds[short + 1]))
    rows = np.append(rows[first], short)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[fresh], rows[fresh]


def parity_bits(hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """``PARITY_WORDS`` words of 64 bits for each row, in which every hash of its set flips one bit.

    What two sets share flips the same bits in both, so they differ in at least as many hashes as bits.
    """
    place = mixed(hashes) % np.uint64(64 * PARITY_WORDS)
    bits = np.zeros(n_rows * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(bits, rows * PARITY_WORDS + (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return bits.reshape(n_rows, PARITY_WORDS)


def document_sets(docs: DataFrame, doc_id: str, text: str, n: int, percent: int) -> DataFrame:
    """One row per document: doc_id, n_shingles, node (a hash of the set, null if empty), its parity
    bits and its shingles, unless too many of them occur nowhere else for any similar document to exist."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, data, offsets in text_chunks(batch):
            yield shingle_sets(data, offsets, n)[0]

    bitmap = docs.sparkSession.sparkContext.broadcast(
        repeated_cells(texts, features, cells_for(text_bytes(docs, text) // BYTES_PER_WORD)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, data, offsets in text_chunks(batch):
                hashes, rows = shingle_sets(data, offsets, n)
                bounds = row_bounds(rows, chunk.num_rows)
                size = np.diff(bounds)
                totals = np.append(np.uint64(0), np.cumsum(mixed(hashes), dtype=np.uint64))
                node = mixed(totals[bounds[1:]] - totals[bounds[:-1]] + size.astype(np.uint64)).astype(np.int64)
                shared = np.append(0, np.cumsum(is_repeated(bitmap.value, hashes)))
                alive = (shared[bounds[1:]] - shared[bounds[:-1]]) * 100 >= size * percent
                alive &= size > 0
                held = alive[rows]
                edges = np.append(0, np.cumsum(np.where(alive, size, 0))).astype(np.int32)
                sets = pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes[held].astype(np.int64)), mask=pa.array(~alive))
                parity = pa.FixedSizeListArray.from_arrays(
                    pa.array(parity_bits(hashes, rows, chunk.num_rows).view(np.int64).ravel()), PARITY_WORDS).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("doc_id"), pa.array(size), pa.array(node, mask=size == 0), parity, sets],
                    ["doc_id", "n_shingles", "node", "parity", "shingles"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return texts.mapInArrow(describe, f"doc_id {kind}, n_shingles long, node long, parity array<long>, shingles array<long>")


def prefix_tokens(nodes: DataFrame, percent: int) -> DataFrame:
    """The tokens in which a similar node must show up: (token, node, size, alone, orders, common).

    Bit i of ``orders`` says that the token is in the node's prefix under order i; ``alone`` counts the
    node's tokens that no other node has; ``common`` is how widely its tokens are shared on average: in a
    group of near copies, the highest for their original.

    Tokens of one node only come first in every order and match nothing, so they only use up places.
    """
    one_token, one_node = Window.partitionBy("token"), Window.partitionBy("node")
    tokens = nodes.select("node", "size", F.explode("shingles").alias("token"))
    shared = tokens.withColumn("times", F.count(F.lit(1)).over(one_token)).where("times > 1")
    places = F.col("size") - F.ceil(F.col("size") * percent / F.lit(100)) + 1 - F.col("alone")
    common = F.sum(F.log("times")).over(one_node) / F.col("size")
    alone = F.col("size") - F.count(F.lit(1)).over(one_node)
    ranked = shared.withColumn("alone", alone).withColumn("places", places).withColumn("common", common).where("places > 0")
    for i in range(ORDERS):
        order = one_node.orderBy("times", F.xxhash64(F.lit(i), "token"), "token")
        ranked = ranked.withColumn(f"place{i}", F.row_number().over(order))
    bits = sum((F.when(F.col(f"place{i}") <= F.col("places"), 1 << i).otherwise(0) for i in range(ORDERS)), F.lit(0))
    return ranked.select("token", "node", "size", "alone", bits.alias("orders"), "common").where("orders > 0")


def may_differ(alone: Column, size: Column, percent: int) -> Column:
    """Whether ``alone`` tokens on one side only still allow the similarity, for sets of ``size`` tokens in all."""
    return alone * (100 + percent) <= size * (100 - percent)


def comparable(a: str, b: str, percent: int) -> Column:
    """Whether two nodes' sizes, and the tokens that each has alone, allow the similarity."""
    return ((F.least(f"{a}size", f"{b}size") * 100 >= F.greatest(f"{a}size", f"{b}size") * percent)
            & may_differ(F.col(f"{a}alone") + F.col(f"{b}alone"), F.col(f"{a}size") + F.col(f"{b}size"), percent))


def parity_difference(a: str, b: str) -> Column:
    """In how many parity bits two nodes differ: at most the number of tokens that one of them has alone."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(PARITY_WORDS)), F.lit(0))


def similar(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least the wanted similarity."""
    sets = lambda side: nodes.select(F.col("node").alias(side), F.col("size").alias(f"{side}_size"), F.col("shingles").alias(f"{side}_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.select("a", "b").join(sets("a"), "a").join(sets("b"), "b")
            .where(common * 100 >= (F.col("a_size") + F.col("b_size") - common) * percent).select("a", "b"))


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id that links of at
    least ``percent`` per cent similarity reach from it."""
    spark = docs.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(path := fresh_path(spark, name))
        return spark.read.parquet(path)

    documents = written(document_sets(docs, doc_id, text, n, percent), "shingle-sets")
    nodes = written(documents.where("shingles IS NOT NULL").groupBy("node")
                    .agg(F.first("n_shingles").alias("size"), *(F.first(c).alias(c) for c in ("parity", "shingles"))), "shingle-nodes")
    tokens = written(prefix_tokens(nodes, percent), "shingle-prefixes")

    in_list = Window.partitionBy("token").orderBy(F.desc("common"), "node")
    partners = [F.struct(*(f(c).alias(c) for c in ("node", "size", "alone"))) for f in
                (lambda c: F.first(c).over(in_list), lambda c: F.lead(c).over(in_list))]
    neighbours = (tokens.where("orders % 2 = 1").select("node", "size", "alone", F.array(*partners).alias("others"))
                  .select("node", "size", "alone", F.explode("others").alias("other"))
                  .where((F.col("node") != F.col("other.node")) & comparable("", "other.", percent))
                  .select(F.least("node", "other.node").alias("a"), F.greatest("node", "other.node").alias("b")).distinct().checkpoint())
    links = similar(neighbours, nodes, percent).checkpoint()
    groups = connected_components(links)

    # Of two similar nodes, one at least has few enough tokens alone to allow as many on the other side.
    columns = ["node", "size", "alone", "orders", "component", "central", "parity"]
    member = (tokens.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
              .withColumn("central", may_differ(F.col("alone"), F.col("size"), percent))
              .withColumn("lowest", F.min("component").over(Window.partitionBy("token")))
              .withColumn("highest", F.max("component").over(Window.partitionBy("token")))
              .where("lowest != highest").join(nodes.select("node", "parity"), "node").select("token", *columns))
    other = member.select("token", *(F.col(c).alias(f"other_{c}") for c in columns))
    shared_orders = F.col("orders").bitwiseAND(F.col("other_orders"))
    once = (F.col("component") < F.col("other_component")) | (~F.col("other_central") & (F.col("component") != F.col("other_component")))
    few_apart = may_differ(parity_difference("parity", "other_parity"), F.col("size") + F.col("other_size"), percent)
    left_over = (member.where("central").join(other, "token")
                 .where(once & (shared_orders > 0) & comparable("", "other_", percent) & few_apart)
                 .groupBy(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
                 .agg(F.bit_or(shared_orders).alias("orders")).where(F.col("orders") == (1 << ORDERS) - 1)
                 .join(neighbours, ["a", "b"], "left_anti"))
    links = links.unionByName(similar(left_over, nodes, percent))

    component = F.coalesce("component", "node")
    smallest = (documents.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
                .join(connected_components(links), "node", "left")
                .select("node", F.min("first_id").over(Window.partitionBy(component)).alias("component_id")))
    return (documents.join(smallest, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")))
