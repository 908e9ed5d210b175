"""Model experiments: cross-validation, input ablation, resumable round-based
training, a persistence round trip, and a relation classifier that reads the
graph instead of text.

All of them reuse the DataFrame naive Bayes learner; folds, variants and
rounds are group keys or count tables, so each experiment is a handful of
distributed aggregations rather than a loop of single-machine fits.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.keys import SEED, TEST_BELOW, fold_of, pair_hash
from edgewise.functions.text import tokenize
from edgewise.operators import naive_bayes as nb
from edgewise.operators import triples as tr
from edgewise.operators.graph import expected_relations
from edgewise.plans import cascade as cs
from edgewise.plans.common import load
from edgewise.session import fresh_path, stored, table_path
from edgewise.sources.store import VersionedTable
from edgewise.sources.tables import location_key

FOLDS = 5
MAX_ROUNDS = 10
PATIENCE = 2


def _leave_one_out(per: DataFrame, keys: list[str], value: str, k: int) -> DataFrame:
    """For each fold f, the sum of ``value`` over all other folds, as group f."""
    total = per.groupBy(*keys).agg(F.sum(value).alias("_t"))
    expanded = total.withColumn("group", F.explode(F.array(*[F.lit(str(i)) for i in range(k)])))
    own = per.select(F.col("fold").cast("string").alias("group"), *keys, F.col(value).alias("_o"))
    out = expanded.join(own, ["group", *keys], "left")
    return out.select("group", *keys, (F.col("_t") - F.coalesce("_o", F.lit(0))).alias(value)).where(F.col(value) > 0)


def fold_features(texts: DataFrame, examples: DataFrame, k: int) -> tuple[DataFrame, dict[str, int]]:
    """Token counts of every entity of ``examples`` (head, tail, fold) and the vocabulary size of each fold's model.

    Each token carries the folds that its pairs lie in as bits; ``unknown_to`` names the fold when it is the only one.
    """
    folds = examples.select(F.explode(F.array("head", "tail")).alias("entity"), F.expr("shiftleft(1L, fold)").alias("bit"))
    tokens = nb.entity_token_counts(texts, tokenize).join(folds.groupBy("entity").agg(F.bit_or("bit").alias("bits")), "entity")
    alone = F.when(F.bit_count("bits") == 1, F.log2("bits").cast("int").cast("string"))
    tokens = stored(tokens)
    known = stored(tokens.groupBy("token").agg(F.bit_or("bits").alias("bits")).select("token", alone.alias("unknown_to")))
    counts = {row["unknown_to"]: row["count"] for row in known.groupBy("unknown_to").count().collect()}
    feats = tokens.select("entity", "token", "tf").join(known, "token")
    return feats, {str(f): sum(counts.values()) - counts.get(str(f), 0) for f in range(k)}


def scored_by_other_folds(spark: SparkSession, base: str, k: int = FOLDS) -> DataFrame:
    """Every valid triple (edge_id, label, group) scored once, by the domain model of the folds that its pair is not in.

    Counts are taken once per fold; the model of fold f is the total minus
    fold f, so all k models come from one aggregation. So do their
    vocabularies: a token whose pairs all lie in one fold is unknown to the
    model that is tested on that fold.
    """
    lab = cs.labelled(spark, base)
    ex = lab.select("edge_id", F.col("domain").alias("label"), "head", "tail",
                    fold_of(pair_hash("head", "tail"), k).alias("fold")).withColumn("group", F.lit("*"))
    ex = stored(ex)
    feats, sizes = fold_features(load(spark, base).entity_text_short, ex, k)
    per_counts = stored(nb.feature_counts(ex, feats, ("fold",)).drop("group"))
    per_rows = nb.class_rows(ex, ("fold",)).drop("group")
    counts = _leave_one_out(per_counts, ["label", "side", "token"], "n", k)
    rows = _leave_one_out(per_rows, ["label"], "rows", k)
    model = nb.build(counts, rows, sizes)
    queries = ex.select(F.col("fold").cast("string").alias("group"), "label", "head", "tail", "edge_id")
    return nb.score(model, queries, feats, "label")


def cross_validate_domain_model(spark: SparkSession, base: str, k: int = FOLDS) -> DataFrame:
    """Accuracy and loss of the domain classifier on each fold, learned from the other folds."""
    m = nb.metrics(scored_by_other_folds(spark, base, k), ["group"]).checkpoint(eager=True)
    n_all = m.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return m.select(F.col("group").cast("int").alias("fold"), (F.lit(n_all) - F.col("n")).alias("n_train"),
                    F.col("n").alias("n_test"), "accuracy", "loss")


def find_mislabelled_triples(spark: SparkSession, base: str) -> DataFrame:
    """Every valid triple with the domain that models which never saw it expect, and whether its own is suspect.

    A triple is suspect when the models expect another domain at least as surely as they do, on
    average, for triples that have that domain. Suspects are also written to the review table.
    """
    scored = stored(scored_by_other_folds(spark, base).select("edge_id", F.col("label").alias("domain"), F.col("p_true").alias("p_domain"),
                                                              F.col("predicted").alias("predicted_domain"), F.col("p_max").alias("p_predicted")))
    usual = scored.groupBy(F.col("domain").alias("_d")).agg(F.avg("p_domain").alias("usual"))
    judged = scored.join(usual, scored["predicted_domain"] == usual["_d"], "left")
    suspect = (F.col("predicted_domain") != F.col("domain")) & (F.col("p_predicted") >= F.col("usual"))
    result = judged.select(*scored.columns, F.coalesce(suspect, F.lit(False)).alias("suspect"))
    VersionedTable(spark, table_path(spark, f"suspect_triples-{location_key(base)}")).commit(result.where("suspect"))
    return result


def new_entity_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the domain classifier on test triples by whether it has seen their entities.

    About a fifth of the entities, chosen by a hash, count as new: the model learns from no triple that has one.
    """
    def is_new(entity: str) -> Column:
        return F.conv(F.substring(F.md5(F.concat(F.lit(f"{SEED}|"), F.col(entity))), 1, 8), 16, 10).cast("long") < TEST_BELOW

    lab = stored(cs.coarse_examples(spark, base).drop("edge_id", "chunk").withColumns({"head_new": is_new("head"), "tail_new": is_new("tail")}))
    train = lab.where("split = 'train' AND NOT head_new AND NOT tail_new")
    feats, size = _sized_features(load(spark, base).entity_text_short, train)
    model = nb.build(nb.feature_counts(train, feats), nb.class_rows(train), size)
    scored = nb.score(model, lab.where("split = 'test'"), feats, "label")
    right = F.count_if(F.col("predicted") == F.col("label"))
    per = scored.groupBy("head_new", "tail_new", "label").agg(F.count("*").alias("n"), right.alias("right"))
    return per.groupBy("head_new", "tail_new").agg(F.sum("n").alias("n_test"), (F.max("n") / F.sum("n")).alias("majority_share"),
                                                   (F.sum("right") / F.sum("n")).alias("accuracy"))


def _sized_features(texts: DataFrame, train_pairs: DataFrame) -> tuple[DataFrame, int]:
    feats, vocabulary = cs.text_features(texts, train_pairs)
    return feats, vocabulary.count()


def ablate_text_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Domain accuracy on the test split for head-only, tail-only, short pair and long pair text."""
    lab = cs.labelled(spark, base).where(F.col("split").isin("train", "test"))
    lab = stored(lab.select(F.lit("pair").alias("group"), F.col("domain").alias("label"), "head", "tail", "split"))
    train, test = lab.where(F.col("split") == "train"), lab.where(F.col("split") == "test").drop("group")
    tables = load(spark, base)
    results = []
    for texts, variants in ((tables.entity_text_short, {"head_short": "h", "tail_short": "t", "pair_short": "ht"}), (tables.entity_text_long, {"pair_long": "ht"})):
        feats, size = _sized_features(texts, train)
        # A variant's model has the counts of its sides.
        using = lambda side: F.array(*[F.lit(name) for name, sides in variants.items() if side in sides])
        counts = nb.feature_counts(train, feats).drop("group").withColumn("group", F.explode(F.when(F.col("side") == "h", using("h")).otherwise(using("t"))))
        rows = nb.class_rows(train).drop("group").withColumn("group", F.explode(F.array(*[F.lit(name) for name in variants])))
        known = nb.with_tokens(test, feats)
        shown = F.array(*[F.struct(F.lit(name).alias("group"), *[F.when(F.lit(c[0] in sides), F.col(c)).alias(c) for c in ("head", "tail", *nb.TOKEN_COLUMNS)])
                          for name, sides in variants.items()])
        scored = nb.score(nb.build(counts, rows, size), known.select("label", F.inline(shown)), feats, "label")
        results.append(nb.metrics(scored, ["group"]))
    out = results[0].unionByName(results[1])
    return out.select(F.col("group").alias("variant"), F.col("n").alias("n_test"), "accuracy")


# --- resumable round-based training --------------------------------------------------

def incremental_domain_training(spark: SparkSession, base: str, max_rounds: int = MAX_ROUNDS,
                                patience: int = PATIENCE, stop_after: int | None = None) -> DataFrame:
    """Train the domain classifier round by round with early stopping; resumable.

    Round r adds hash chunk r of the training pairs to the counts of round
    r - 1. Each completed round writes its counts and appends its metrics to
    the run's history table under the shared folder; a restarted job reads
    the history, reloads the last round's counts and carries on, so no round
    is lost or repeated. ``stop_after`` ends the job after that many new
    rounds, as an interruption would.
    """
    run_dir = table_path(spark, f"incremental-{location_key(base)}")
    history = VersionedTable(spark, f"{run_dir}/history")
    best_model = VersionedTable(spark, f"{run_dir}/best_model")
    lab = cs.labelled(spark, base)
    ex = lab.select(F.lit("*").alias("group"), F.col("domain").alias("label"),
                    "head", "tail", "split", F.pmod("_h7", F.lit(max_rounds)).cast("int").alias("chunk"))
    ex = stored(ex)
    feats, vocabulary = cs.text_features(load(spark, base).entity_text_short, ex.where(F.col("split") == "train"))
    size = vocabulary.count()
    evaluated = stored(nb.with_tokens(ex.where(F.col("split").isin("train", "validation")), feats))
    done = history.read()
    rows_done = [] if done is None else sorted(done.collect(), key=lambda r: r["round"])
    new_rounds = 0
    while True:
        r = len(rows_done)
        if r >= max_rounds or _stopped(rows_done, patience):
            break
        if stop_after is not None and new_rounds >= stop_after:
            break
        round_no = r + 1
        chunk = ex.where((F.col("split") == "train") & (F.col("chunk") == r))
        c_new = nb.feature_counts(chunk, feats)
        k_new = nb.class_rows(chunk)
        if r > 0:
            c_prev = spark.read.parquet(rows_done[-1]["counts_path"])
            k_prev = spark.read.parquet(rows_done[-1]["rows_path"])
            c_new = c_new.unionByName(c_prev).groupBy("group", "label", "side", "token").agg(F.sum("n").alias("n"))
            k_new = k_new.unionByName(k_prev).groupBy("group", "label").agg(F.sum("rows").alias("rows"))
        # Each attempt writes new folders; only the folders named in the history count.
        attempt = uuid.uuid4().hex
        counts_path = f"{run_dir}/round={round_no}/counts-{attempt}"
        rows_path = f"{run_dir}/round={round_no}/rows-{attempt}"
        c_new.write.mode("errorifexists").parquet(counts_path)
        k_new.write.mode("errorifexists").parquet(rows_path)
        model = nb.build(spark.read.parquet(counts_path), spark.read.parquet(rows_path), size)
        m = {row["split"]: row for row in nb.metrics(nb.score(model, evaluated, feats, "label"), ["split"]).collect()}
        val_loss = m["validation"]["loss"] if "validation" in m else None
        earlier = [x["val_loss"] for x in rows_done if x["val_loss"] is not None]
        improved = val_loss is not None and (not earlier or val_loss < min(earlier))
        if improved:
            model.vocabulary = vocabulary
            version = best_model.new_version_path()
            model.save(version)
            best_model.point_to(version)
        row = {"round": round_no, "train_loss": m["train"]["loss"] if "train" in m else None,
               "val_loss": val_loss, "val_accuracy": m["validation"]["accuracy"] if "validation" in m else None,
               "improved": improved, "logged_at": time.time(), "counts_path": counts_path, "rows_path": rows_path}
        all_rows = [r_.asDict() if hasattr(r_, "asDict") else r_ for r_ in rows_done] + [row]
        history.commit(spark.createDataFrame(
            all_rows, "round int, train_loss double, val_loss double, val_accuracy double, improved boolean, "
                      "logged_at double, counts_path string, rows_path string"))
        rows_done = [x for x in all_rows]
        new_rounds += 1
    final = history.read()
    vals = [(x["val_loss"], x["round"]) for x in rows_done if x["val_loss"] is not None]
    best_round = min(vals)[1] if vals else None
    return final.select("round", "train_loss", "val_loss", "val_accuracy", "improved",
                        (F.col("round") == F.lit(best_round)).alias("is_best"))


def _stopped(rows: list, patience: int) -> bool:
    streak = 0
    for r in rows:
        streak = 0 if r["improved"] else streak + 1
        if streak >= patience:
            return True
    return False


# --- persistence round trip ----------------------------------------------------------

def model_reload_check(spark: SparkSession, base: str) -> DataFrame:
    """Score holdout pairs with the stored domain model, save it again, reload it in a new session, score again."""
    model = cs.coarse_model(spark, base)

    def scored(session: SparkSession, own: nb.Model) -> DataFrame:
        tables = load(session, base)
        pairs = tables.holdout_pairs.select(F.col("pair_id").alias("qid"), "head", "tail", F.lit(cs.COARSE_GROUP).alias("group"))
        return nb.score_texts(own, pairs, tables.entity_text_short).select("qid", "predicted", "probs")

    before = scored(spark, model).checkpoint(eager=True)
    path = fresh_path(spark, "coarse_model")
    model.save(path)
    other = spark.newSession()
    after_path = f"{path}/scored_after_reload"
    scored(other, nb.Model.load(other, path)).write.parquet(after_path)
    after = spark.read.parquet(after_path)
    j = before.alias("b").join(after.alias("a"), "qid")
    diff = F.array_max(F.zip_with(F.col("b.probs"), F.col("a.probs"), lambda x, y: F.abs(x["p"] - y["p"])))
    return j.select(F.col("qid").alias("pair_id"), F.col("b.predicted").alias("predicted_before"),
                    F.col("a.predicted").alias("predicted_after"), F.coalesce(diff, F.lit(0.0)).alias("max_prob_diff"))


# --- graph-driven classification ----------------------------------------------------------

def classify_from_graph(spark: SparkSession, base: str) -> DataFrame:
    """Predict a test triple's relation from the training edges around its two entities; no text is used.

    The edges that leave the head decide; where it has none, those that reach the tail; without
    either, the most frequent relation. Expectations are formed once for each entity.
    """
    lab = cs.labelled(spark, base)
    edges = tr.distinct_edges(lab.where(F.col("split") == "train")).checkpoint(eager=True)
    expected = expected_relations(edges).checkpoint(eager=True)
    by = lambda side, entity: expected.where(F.col("side") == side).select(F.col("entity").alias(entity), F.col("relation").alias(f"by_{entity}"))
    default = edges.groupBy("relation").count().orderBy(F.desc("count"), "relation").select("relation").first()
    test = lab.where(F.col("split") == "test").join(by("out", "head"), "head", "left").join(by("in", "tail"), "tail", "left")
    return test.select("edge_id", "relation", F.coalesce("by_head", "by_tail", F.lit(default and default[0])).alias("predicted_relation"))
