"""Multinomial naive Bayes over entity-pair features, trained and scored with
DataFrame aggregations and joins.

An example is a pair (head, tail) with a class label inside a model group
(one group for the coarse domain model, one per domain for relation
specialists, one per fold or variant in experiments). Its features are the
head entity's tokens tagged side 'h' and the tail entity's tokens tagged
side 't', so direction is visible to the model.

With Laplace smoothing ``a``, vocabulary feature count ``V`` and ``n_cf`` the
count of feature f in class c, the log score of class c is

    ln prior_c + sum_f x_f ln(1 + n_cf / a) + L ln(a / (N_c + a V))

where L is the example's number of known tokens. Only non-zero counts enter
the sum. A pair takes the hashed tokens of its two entities along once
(``with_tokens``); after that any number of models score it where it lies, as
the weights of a model are sent to every task.

Weights too large for that stay a table. Then the sum is split into a head part
and a tail part, each entity's part is computed once, and a pair is scored by
joining its two entities' parts.

The fitted model is three tables, written as Parquet; they are all that scoring needs:
  vocabulary (token)
  classes    (group, label, log_prior, log_norm)
  features   (group, side, token, label, w)      w = ln(1 + n_cf / a)
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.functions.text import tokenize
from edgewise.session import stored

ALPHA = 1.0
BROADCAST_BYTES = 128 << 20
SCORED_ROWS = 1024


@dataclass
class Model:
    classes: DataFrame
    features: DataFrame
    vocabulary: DataFrame | None = None

    def save(self, path: str) -> None:
        """Write the model into the new folder ``path``."""
        self.vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")
        self.classes.write.mode("errorifexists").parquet(f"{path}/classes")
        self.features.write.mode("errorifexists").parquet(f"{path}/features")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Model":
        classes = spark.read.schema(
            "group string, label string, log_prior double, log_norm double, temp double").parquet(f"{path}/classes")
        features = spark.read.schema("side string, token string, label string, w double, group string").parquet(
            f"{path}/features").select("group", "side", "token", "label", "w")
        return Model(classes, features, spark.read.schema("token string").parquet(f"{path}/vocabulary"))


def entity_token_counts(texts: DataFrame, tokens_of) -> DataFrame:
    """(entity, token, tf) over the distinct non-null texts of each entity."""
    distinct = texts.where(F.col("text").isNotNull()).select("entity", "text").repartition("entity").distinct()
    return (distinct.select("entity", F.explode(tokens_of(F.col("text"))).alias("token"))
            .groupBy("entity", "token").agg(F.count("*").alias("tf")))


def restrict(features: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep only vocabulary tokens, however large the vocabulary is."""
    return features.join(vocabulary, "token", "left_semi")


def feature_counts(examples: DataFrame, entity_features: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """(group, label, *extra_keys, side, token, n) from training examples.

    ``examples``: (group, label, head, tail, *extra_keys). The examples are first
    reduced to one row per (key, entity) with a multiplicity, so an entity
    that appears in many examples is joined to its tokens once per class.
    """
    keys = ["group", "label", *extra_keys]
    parts = []
    for side, col in (("h", "head"), ("t", "tail")):
        per = examples.groupBy(*keys, F.col(col).alias("entity")).agg(F.count("*").alias("m"))
        parts.append(per.join(entity_features, "entity")
                     .select(*keys, F.lit(side).alias("side"), "token", (F.col("m") * F.col("tf")).alias("x")))
    both = parts[0].unionByName(parts[1])
    return both.groupBy(*keys, "side", "token").agg(F.sum("x").alias("n"))


def class_rows(examples: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return examples.groupBy("group", "label", *extra_keys).agg(F.count("*").alias("rows"))


def build(counts: DataFrame, rows: DataFrame, vocabulary_size: int | dict[str, int], alpha: float = ALPHA) -> Model:
    """Model tables from per-class feature counts and per-class example counts.

    ``vocabulary_size`` is the number of distinct tokens, the same for all groups or given for each; both
    sides count, so the feature space has twice as many entries.
    """
    if isinstance(vocabulary_size, dict):
        sizes = F.create_map(*[F.lit(x) for group, n in vocabulary_size.items() for x in (group, 2 * max(n, 1))])
        v = F.try_element_at(sizes, F.col("group"))
    else:
        v = 2 * max(vocabulary_size, 1)
    counts = stored(counts)  # both tables of the model come from them
    totals = counts.groupBy("group", "label").agg(F.sum("n").alias("nc"))
    per_group = rows.groupBy("group").agg(F.sum("rows").alias("rg"), F.count("*").alias("k"))
    classes = (rows.join(per_group, "group").join(totals, ["group", "label"], "left")
               .select("group", "label",
                       F.log((F.col("rows") + alpha) / (F.col("rg") + alpha * F.col("k"))).alias("log_prior"),
                       F.log(F.lit(alpha) / (F.coalesce(F.col("nc"), F.lit(0)) + alpha * v)).alias("log_norm")))
    features = counts.where(F.col("n") > 0).select(
        "group", "side", "token", "label", F.log1p(F.col("n") / alpha).alias("w"))
    return Model(classes, features)


def class_table(model: Model) -> DataFrame:
    """One row per group: sorted labels with their priors and norms, and the class count K.

    Bounded by the number of classes, so it is broadcast wherever it is joined.
    """
    classes = model.classes
    temp = F.col("temp") if "temp" in classes.columns else F.lit(None).cast("double")
    per = classes.groupBy("group").agg(
        F.sort_array(F.collect_list(F.struct("label", "log_prior", "log_norm"))).alias("_c"),
        F.coalesce(F.max(temp), F.lit(1.0)).alias("temp"))
    return per.select("group",
                      F.transform("_c", lambda c: c["label"]).alias("labels"),
                      F.transform("_c", lambda c: c["log_prior"]).alias("priors"),
                      F.transform("_c", lambda c: c["log_norm"]).alias("norms"),
                      F.size("_c").alias("k"), "temp")


def token_weights(model: Model, classes: DataFrame) -> tuple[DataFrame, int]:
    """(group, side, token, ws: weights aligned to the group's labels), and the length of the longest ``ws``.

    Broadcast while it stays under ``BROADCAST_BYTES``; a larger vocabulary meets the texts by a shuffled join.
    """
    idx = F.broadcast(classes.select("group", "k", F.posexplode("labels").alias("i", "label")))
    own = model.features.join(idx, ["group", "label"]).groupBy("group", "side", "token").agg(
        F.map_from_entries(F.collect_list(F.struct("i", "w"))).alias("m"), F.first("k").alias("k"))
    dense = own.select("group", "side", "token", F.transform(
        F.sequence(F.lit(0), F.col("k") - 1), lambda i: F.coalesce(F.try_element_at("m", i), F.lit(0.0))).alias("ws")).checkpoint(eager=True)
    size = dense.agg(F.count("*"), F.max(F.size("ws"))).first()
    longest = size[1] or 0
    return (F.broadcast(dense) if size[0] * (longest * 8 + 100) <= BROADCAST_BYTES else dense), longest


def entity_partials(model: Model, needed: DataFrame, entity_features: DataFrame, classes: DataFrame) -> DataFrame:
    """(entity, side, group, dense partial scores aligned to the group's labels, known token count L).

    ``needed``: distinct (entity, side, group). An entity's tokens stay together: their weights come to them,
    and the class scores are added up where they are. Features may name in ``unknown_to`` a group whose
    vocabulary lacks the token.
    """
    weights, k = token_weights(model, classes)
    toks = needed.join(entity_features, "entity")
    if "unknown_to" in entity_features.columns:
        toks = toks.where(~F.col("unknown_to").eqNullSafe(F.col("group")))
    sums = [F.sum(F.col("tf") * F.coalesce(F.get("ws", F.lit(i)), F.lit(0.0))) for i in range(k)]
    summed = toks.join(weights, ["group", "side", "token"], "left").groupBy("entity", "side", "group").agg(
        F.sum("tf").alias("L"), F.array(*sums).cast("array<double>").alias("v"))
    return summed.select("entity", "side", "group", "v", "L")


def score_components(model: Model, queries: DataFrame, entity_features: DataFrame) -> DataFrame:
    """Per query: the group's labels, its priors and temperature, and the likelihood part of each class score.

    The log score of class c is prior_c + temp * lik_c, where lik_c is the
    token part (head and tail partial scores plus the length term). Queries meet the
    class table last, so that it does not travel with them.
    """
    classes = class_table(model).checkpoint(eager=True)
    needed = (queries.select(F.col("head").alias("entity"), F.lit("h").alias("side"), "group")
              .unionByName(queries.select(F.col("tail").alias("entity"), F.lit("t").alias("side"), "group"))
              .where(F.col("entity").isNotNull()).distinct())
    parts = entity_partials(model, needed, entity_features, classes)
    hp = parts.where(F.col("side") == "h").select(F.col("entity").alias("head"), "group",
                                                   F.col("v").alias("hv"), F.col("L").alias("hl"))
    tp = parts.where(F.col("side") == "t").select(F.col("entity").alias("tail"), "group",
                                                   F.col("v").alias("tv"), F.col("L").alias("tl"))
    q = (queries.join(hp, ["head", "group"], "left").join(tp, ["tail", "group"], "left")
         .join(F.broadcast(classes), "group", "left"))
    length = F.coalesce(F.col("hl"), F.lit(0)) + F.coalesce(F.col("tl"), F.lit(0))
    zeros = F.array_repeat(F.lit(0.0), F.coalesce(F.col("k"), F.lit(0)))
    own = lambda v: F.coalesce(F.slice(v, F.lit(1), F.coalesce(F.col("k"), F.lit(0))), zeros)
    parts_sum = F.zip_with(own("hv"), own("tv"), lambda a, b: a + b)
    lik = F.zip_with(F.col("norms"), parts_sum, lambda n, x: x + length * n)
    return q.select(*queries.columns, "labels", "priors", "temp", lik.alias("lik"))


TOKEN_COLUMNS = ("head_tokens", "tail_tokens")


def with_tokens(pairs: DataFrame, entity_features: DataFrame) -> DataFrame:
    """Pairs with the hashed tokens of their entities, ``head_tokens`` and ``tail_tokens``, repeats included."""
    repeats = F.array_repeat(F.xxhash64("token"), F.col("tf").cast("int"))
    known = stored(entity_features.groupBy("entity").agg(F.sort_array(F.flatten(F.collect_list(repeats))).alias("tokens")))
    out = pairs
    for side in ("head", "tail"):
        out = out.join(known.withColumnsRenamed({"entity": side, "tokens": f"{side}_tokens"}), side, "left")
    return out.select(*pairs.columns, *TOKEN_COLUMNS)


@dataclass
class GroupWeights:
    """A group's classes, and for each side its token weights: a row for each token and a last one for all others.

    The last column tells whether the group knows the token.
    """

    labels: list[str | None]
    priors: np.ndarray
    norms: np.ndarray
    temp: float
    sides: tuple[np.ndarray, np.ndarray]

    def places(self, labels: pa.Array) -> np.ndarray:
        """The number of each label's class, -1 without one."""
        return pc.index_in(labels, value_set=pa.array(self.labels, pa.string()), skip_nulls=True).fill_null(-1).to_numpy(zero_copy_only=False)

    def likelihoods(self, keys: np.ndarray, tokens: list[pa.Array]) -> np.ndarray:
        """The token part of each class score, for pairs given by the tokens of their heads and of their tails."""
        total = np.zeros((len(tokens[0]), len(self.labels) + 1))
        for weights, lists in zip(self.sides, tokens, strict=True):
            sizes, own = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), lists.flatten().to_numpy()
            if len(own):
                at = np.searchsorted(keys, own)
                at[np.append(keys, 0)[at] != own] = len(keys)
                filled = sizes > 0
                total[filled] += np.add.reduceat(weights[at], (np.cumsum(sizes) - sizes)[filled], axis=0)
        return total[:, :-1] + total[:, -1:] * self.norms


def portable_weights(model: Model, entity_features: DataFrame) -> tuple[np.ndarray, dict[str, GroupWeights]] | None:
    """The hashed tokens of a model and the weights of its groups; None if they exceed ``BROADCAST_BYTES``."""
    classes = stored(class_table(model))
    groups = classes.orderBy("group").collect()
    columns = sum(len(g["labels"]) + 1 for g in groups)
    if model.features.select("token").distinct().count() * columns * 16 >= BROADCAST_BYTES:
        return None
    places = classes.select("group", F.posexplode("labels").alias("i", "label"))
    found = (model.features.join(F.broadcast(places), ["group", "label"])
             .select("group", (F.col("side") == "t").cast("int").alias("side"), F.xxhash64("token").alias("key"), "i", "w").toArrow())
    key, side, i, w = (found.column(c).to_numpy() for c in ("key", "side", "i", "w"))
    keys, at = np.unique(key, return_inverse=True)
    group = found.column("group").to_numpy()
    unknown = {}
    if "unknown_to" in entity_features.columns:
        for row in entity_features.where("unknown_to IS NOT NULL").select("unknown_to", F.xxhash64("token").alias("key")).distinct().toArrow().to_pylist():
            unknown.setdefault(row["unknown_to"], []).append(row["key"])
    out = {}
    for g in groups:
        sides = np.zeros((2, len(keys) + 1, len(g["labels"]) + 1))
        own = group == g["group"]
        sides[side[own], at[own], i[own]] = w[own]
        sides[:, :, -1] = 1
        sides[:, np.flatnonzero(np.isin(keys, unknown.get(g["group"], []))), -1] = 0
        out[g["group"]] = GroupWeights(g["labels"], np.array(g["priors"]), np.array(g["norms"]), g["temp"], (sides[0], sides[1]))
    return keys, out


def _map_groups(queries: DataFrame, weights: tuple[np.ndarray, dict[str, GroupWeights]], schema: T.StructType | str,
                judge: Callable[[pa.RecordBatch, GroupWeights | None, np.ndarray | None], pa.RecordBatch]) -> DataFrame:
    """``judge`` of a few queries of one group at a time, with the group's weights and the queries' likelihoods."""
    shared = queries.sparkSession.sparkContext.broadcast(weights)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, groups = shared.value
        for batch in batches:
            for name in batch.column("group").unique().to_pylist():
                rows = batch.filter(pc.equal(batch.column("group"), name) if name is not None else batch.column("group").is_null())
                own = groups.get(name)
                for start in range(0, rows.num_rows, SCORED_ROWS):
                    part = rows.slice(start, SCORED_ROWS)
                    yield judge(part, own, own and own.likelihoods(keys, [part.column(c) for c in TOKEN_COLUMNS]))

    return queries.mapInArrow(judged, schema)


def score_texts(model: Model, pairs: DataFrame, texts: DataFrame, label_col: str | None = None) -> DataFrame:
    """Class probabilities of pairs from the descriptions of their entities, by the model's own vocabulary."""
    asked = pairs.select(F.explode(F.array("head", "tail")).alias("entity")).where("entity IS NOT NULL").distinct()
    known = restrict(entity_token_counts(texts.join(asked, "entity", "left_semi"), tokenize), model.vocabulary)
    return score(model, pairs, known, label_col)


def _normalise(scores: Column):
    """(max, scaled sum) of a score array in one online log-sum-exp pass."""
    init = F.struct(F.lit(float("-inf")).alias("m"), F.lit(0.0).alias("z"))

    def merge(acc, x):
        m2 = F.greatest(acc["m"], x)
        return F.struct(m2.alias("m"), (acc["z"] * F.exp(acc["m"] - m2) + F.exp(x - m2)).alias("z"))

    return F.aggregate(scores, init, merge)


def _scored_in_place(queries: DataFrame, weights: tuple[np.ndarray, dict[str, GroupWeights]], label_col: str | None) -> DataFrame:
    kept = [f for f in queries.schema.fields if f.name not in TOKEN_COLUMNS]
    names = [f.name for f in kept]
    detail = "p_true double" if label_col else "probs array<struct<label: string, p: double>>"
    schema = T.StructType(kept + T.StructType.fromDDL(f"{detail}, predicted string, p_max double").fields)

    def judge(rows: pa.RecordBatch, own: GroupWeights | None, likelihoods: np.ndarray | None) -> pa.RecordBatch:
        n = rows.num_rows
        if own is None:
            found = [pa.array([0.0] * n) if label_col else pa.nulls(n, PROBS), pa.nulls(n, pa.string()), pa.nulls(n, pa.float64())]
        else:
            scores = own.priors + own.temp * likelihoods
            top = scores.max(1, keepdims=True)
            p = np.exp(scores - top)
            total = p.sum(1, keepdims=True)
            p /= total
            labels = pa.array(own.labels, pa.string())
            first = (scores >= top - 1e-12 * np.maximum(1.0, np.abs(top))).argmax(1)
            if label_col:
                at = own.places(rows.column(label_col))
                detail = pa.array(np.where(at >= 0, p[np.arange(n), at], 0.0))
            else:
                each = pa.StructArray.from_arrays([labels.take(pa.array(np.tile(np.arange(len(labels)), n))), pa.array(p.ravel())], ["label", "p"])
                detail = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(labels)), each)
            found = [detail, labels.take(pa.array(first)), pa.array(1 / total[:, 0])]
        return pa.RecordBatch.from_arrays([rows.column(c) for c in names] + found, schema.names)

    return _map_groups(queries, weights, schema, judge)


def score(model: Model, queries: DataFrame, entity_features: DataFrame, label_col: str | None = None) -> DataFrame:
    """Class probabilities for each query (group, head, tail and others), which may carry its tokens already.

    Returns the query columns plus probs (array<struct<label, p>> in label
    order), predicted (ties to the smallest label) and p_max. With ``label_col``
    only the probability of that column's class is returned, as p_true. A group
    without classes gives null predicted.
    """
    if weights := portable_weights(model, entity_features):
        return _scored_in_place(queries if TOKEN_COLUMNS[0] in queries.columns else with_tokens(queries, entity_features), weights, label_col)
    queries = queries.drop(*TOKEN_COLUMNS)
    comp = score_components(model, queries, entity_features)
    scored = comp.withColumn("_s", F.zip_with("priors", "lik", lambda p, x: p + F.col("temp") * x))
    scored = scored.withColumn("_st", _normalise(F.col("_s")))
    st = F.col("_st")
    probs = F.zip_with(F.col("labels"), F.transform("_s", lambda x: F.try_divide(F.exp(x - st["m"]), st["z"])),
                       lambda label, p: F.struct(label.alias("label"), p.alias("p")))
    tol = F.lit(1e-12) * F.greatest(F.lit(1.0), F.abs(st["m"]))
    first_top = F.array_position(F.transform("_s", lambda x: x >= st["m"] - tol), True)
    predicted = F.when(first_top > 0, F.element_at(F.col("labels"), first_top.cast("int")))
    result = scored.select(*queries.columns, probs.alias("probs"), predicted.alias("predicted"),
                           F.try_divide(F.lit(1.0), st["z"]).alias("p_max"))
    return result.withColumn("p_true", p_of(label_col)).drop("probs") if label_col else result


PROBS = pa.list_(pa.struct([("label", pa.string()), ("p", pa.float64())]))
TEMPERATURES = [1.0, 0.5, 0.25, 0.1, 0.05, 0.02]


def _joined_losses(model: Model, held_out: DataFrame, entity_features: DataFrame, label_col: str, grid: list[float]) -> DataFrame:
    comp = score_components(model, held_out.drop(*TOKEN_COLUMNS), entity_features)
    rows = comp.select("group", label_col, "labels", "priors", "lik",
                       F.explode(F.array(*[F.lit(t) for t in grid])).alias("t"))
    rows = rows.withColumn("_s", F.zip_with("priors", "lik", lambda p, x: p + F.col("t") * x))
    rows = rows.withColumn("_st", _normalise(F.col("_s")))
    pos = F.array_position("labels", F.col(label_col))
    p_true = F.when(pos > 0, F.exp(F.element_at("_s", pos.cast("int")) - F.col("_st.m")) / F.col("_st.z"))
    clipped = F.least(F.greatest(F.coalesce(p_true, F.lit(0.0)), F.lit(CLIP)), F.lit(1.0 - CLIP))
    return rows.groupBy("group", "t").agg(F.avg(-F.log(clipped)).alias("loss"))


def _losses_in_place(held_out: DataFrame, entity_features: DataFrame, weights: tuple[np.ndarray, dict[str, GroupWeights]],
                     label_col: str, grid: list[float]) -> DataFrame:
    def judge(rows: pa.RecordBatch, own: GroupWeights | None, likelihoods: np.ndarray | None) -> pa.RecordBatch:
        n, sums = rows.num_rows, [-np.log(CLIP) * rows.num_rows] * len(grid)
        if own is not None:
            at = own.places(rows.column(label_col))
            for k, t in enumerate(grid):
                scores = own.priors + t * likelihoods
                p = np.exp(scores - scores.max(1, keepdims=True))
                true = np.where(at >= 0, p[np.arange(n), at] / p.sum(1), 0.0)
                sums[k] = -np.log(np.clip(true, CLIP, 1 - CLIP)).sum()
        group = rows.column("group")[0].as_py()
        return pa.RecordBatch.from_arrays([pa.array([group] * len(grid), pa.string()), pa.array(grid), pa.array(sums), pa.array([n] * len(grid))], ["group", "t", "loss", "n"])

    queries = held_out if TOKEN_COLUMNS[0] in held_out.columns else with_tokens(held_out, entity_features)
    parts = _map_groups(queries.select("group", label_col, *TOKEN_COLUMNS), weights, "group string, t double, loss double, n long", judge)
    return parts.groupBy("group", "t").agg((F.sum("loss") / F.sum("n")).alias("loss"))


def fit_temperature(model: Model, held_out: DataFrame, entity_features: DataFrame,
                    label_col: str = "label", grid: list[float] | None = None) -> DataFrame:
    """(group, temp): per group, the grid temperature with the lowest held-out loss (largest on a tie).

    Scaling only the likelihood part leaves the prior as it is, so an
    over-confident group is pulled toward its class frequencies. Every grid
    value is evaluated in the same pass over the held-out rows.
    """
    grid = grid or TEMPERATURES
    weights = portable_weights(model, entity_features)
    losses = _losses_in_place(held_out, entity_features, weights, label_col, grid) if weights else _joined_losses(model, held_out, entity_features, label_col, grid)
    best = losses.groupBy("group").agg(F.min(F.struct("loss", (-F.col("t")).alias("nt"))).alias("_b"))
    return best.select("group", (-F.col("_b.nt")).alias("temp"))


def with_temperature(model: Model, temps: DataFrame) -> Model:
    """The model with per-group temperatures attached to its class table."""
    classes = model.classes.drop("temp") if "temp" in model.classes.columns else model.classes
    return Model(classes.join(F.broadcast(temps), "group", "left"), model.features, model.vocabulary)


def p_of(label_col: str = "label"):
    """Probability given to ``label_col`` in the ``probs`` array (0 when absent)."""
    hit = F.get(F.filter("probs", lambda x: x["label"] == F.col(label_col)), 0)
    return F.coalesce(hit["p"], F.lit(0.0))


CLIP = 1e-7


def metrics(scored: DataFrame, by: list[str] | None = None, label_col: str = "label") -> DataFrame:
    """Loss, accuracy, precision and recall, overall or per ``by``.

    loss: mean of -ln(p clipped to [1e-7, 1 - 1e-7]) where p is the true
    class probability; precision: count(p > 0.5) / count(p_max > 0.5), 0 when
    the divisor is 0; recall: count(p > 0.5) / rows.
    """
    true = F.col("p_true") if "p_true" in scored.columns else p_of(label_col)
    p = F.least(F.greatest(true, F.lit(CLIP)), F.lit(1.0 - CLIP))
    s = scored.withColumn("_p", true).withColumn("_nll", -F.log(p))
    aggs = [F.count("*").alias("n"),
            F.avg("_nll").alias("loss"),
            F.avg((F.col("predicted") == F.col(label_col)).cast("double")).alias("accuracy"),
            F.coalesce(F.try_divide(F.count_if(F.col("_p") > 0.5), F.count_if(F.col("p_max") > 0.5)).cast("double"),
                       F.lit(0.0)).alias("precision"),
            (F.count_if(F.col("_p") > 0.5) / F.count("*")).alias("recall")]
    return s.groupBy(*by).agg(*aggs) if by else s.agg(*aggs)

