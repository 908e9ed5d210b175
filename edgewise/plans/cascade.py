"""The two-stage cascade: a coarse domain classifier routes pairs to per-domain
relation specialists, whose answers are laid over an earlier model's guesses.

Examples are valid triples. The split is the seeded pair hash, so every copy
of a pair stays on one side. Models learn from training rows alone, in rounds
whose metrics on training and validation rows go to the training log. The
domain model is naive Bayes: round r adds the r-th hash chunk of the training
pairs to the counts of round r - 1. Specialists are softmax regressions on text
topics. Both are stored with their vocabularies and label lists, so later jobs
score pairs from descriptions alone, without the feed.

Inputs are a folder of tables or a path for each table.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.keys import pair_hash, split_of
from edgewise.functions.text import relation_domain, tokenize
from edgewise.operators import naive_bayes as nb
from edgewise.operators import triples as tr
from edgewise.operators.reconcile import known_relations
from edgewise.operators.specialists import Specialists, fit_specialists
from edgewise.plans.common import load
from edgewise.plans.feed import SPECIALIST_COUNT, specialist_table
from edgewise.session import stored, table_path
from edgewise.sources.store import VersionedTable
from edgewise.sources.tables import Location, location_key

log = logging.getLogger(__name__)

COARSE_ROUNDS = 4
CHUNK_SEED = 7
COARSE_GROUP = "*"
LOG_COLUMNS = ["run_id", "model", "domain", "round", "split", "metric", "value", "logged_at"]


def labelled(spark: SparkSession, base: Location) -> DataFrame:
    """Valid triples with their split and a training chunk id."""
    t = load(spark, base)
    v = tr.valid_triples(t.kg_assertions, t.relation_dict)
    return v.select("edge_id", "head", "relation", "tail", "domain",
                    split_of(pair_hash("head", "tail")).alias("split"),
                    pair_hash("head", "tail", CHUNK_SEED).alias("_h7"))


def described_by(pairs: DataFrame) -> DataFrame:
    """(entity): every entity of ``pairs`` once."""
    return pairs.select(F.explode(F.array("head", "tail")).alias("entity")).distinct()


def text_features(texts: DataFrame, train_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Token counts of every entity, and the vocabulary they are limited to: all tokens of ``train_pairs``."""
    counts = stored(nb.entity_token_counts(texts, tokenize))
    vocabulary = stored(counts.join(described_by(train_pairs), "entity", "left_semi").select("token").distinct())
    return nb.restrict(counts, vocabulary), vocabulary


def log_metrics(history: DataFrame, run_id: int, model: str, path: str) -> None:
    """Append (domain, round, split, metric, value) to the training log."""
    stamped = history.withColumns({"run_id": F.lit(run_id), "model": F.lit(model), "logged_at": F.timestamp_seconds(F.lit(time.time()))})
    stamped.select(*LOG_COLUMNS).coalesce(1).write.mode("append").parquet(path)


def counts_by_round(examples: DataFrame, feats: DataFrame, rounds: int) -> DataFrame:
    """(group, label, side, token, n0, n1, ...): the feature counts of every round, null before its first chunk with the token."""
    sums = [F.sum(F.when(F.col("chunk") < r, F.col("n"))).alias(f"n{r}") for r in range(rounds + 1)]
    return nb.feature_counts(examples, feats, ("chunk",)).groupBy("group", "label", "side", "token").agg(*sums)


def model_at_round(counts: DataFrame, rows: DataFrame, vocab_size: int, r: int) -> nb.Model:
    """Model of round ``r`` from the counts of every round and the rows of each chunk."""
    c = counts.select("group", "label", "side", "token", F.col(f"n{r}").alias("n")).where("n IS NOT NULL")
    k = rows.where(F.col("chunk") < r).groupBy("group", "label").agg(F.sum("rows").alias("rows"))
    return nb.build(c, k, vocab_size)


def fit_in_rounds(examples: DataFrame, feats: DataFrame, vocab_size: int, rounds: int) -> tuple[nb.Model, DataFrame]:
    """The model of all training rows and the metrics (domain, round, split, metric, value) of every round.

    ``examples``: (group, label, head, tail, split, chunk) with chunk in [0, rounds). Counts are taken
    once, side by side for all rounds; a round adds its chunk to those before it. Confidence is set inside the training rows: on
    those of the last round, scored by a model of the earlier rounds.
    """
    evaluated = stored(nb.with_tokens(examples.where(F.col("split").isin("train", "validation")), feats))
    train = evaluated.where(F.col("split") == "train")
    counts = stored(counts_by_round(train, feats, rounds))
    rows = stored(nb.class_rows(train, ("chunk",)))
    history = None
    for r in range(1, rounds + 1):
        m = nb.metrics(nb.score(model_at_round(counts, rows, vocab_size, r), evaluated, feats, "label"), ["split"]).withColumn("round", F.lit(r)).checkpoint(eager=True)
        history = m if history is None else history.unionByName(m)
    held = train.where(F.col("chunk") == rounds - 1)
    temperatures = nb.fit_temperature(model_at_round(counts, rows, vocab_size, rounds - 1), held, feats).checkpoint(eager=True)
    model = nb.with_temperature(model_at_round(counts, rows, vocab_size, rounds), temperatures)
    measures = history.unpivot(["round", "split"], ["loss", "accuracy", "precision", "recall"], "metric", "value")
    return model, measures.withColumn("domain", F.lit(None).cast("string"))


def store_model(spark: SparkSession, path: str, model: nb.Model | Specialists) -> None:
    """Make ``model`` the current one under ``path``."""
    store = VersionedTable(spark, path)
    version = store.new_version_path()
    model.save(version)
    store.point_to(version)


# --- coarse domain model --------------------------------------------------------

def coarse_examples(spark: SparkSession, base: Location) -> DataFrame:
    lab = labelled(spark, base)
    return lab.select("edge_id", F.lit(COARSE_GROUP).alias("group"), F.col("domain").alias("label"),
                      "head", "tail", "split", F.pmod("_h7", F.lit(COARSE_ROUNDS)).cast("int").alias("chunk"))


def log_path(spark: SparkSession, base: Location) -> str:
    """Where the metrics of training rounds are kept."""
    return table_path(spark, f"training_log-{location_key(base)}")


def coarse_path(spark: SparkSession, base: Location) -> str:
    return table_path(spark, f"models/domains-{location_key(base)}")


def train_coarse(spark: SparkSession, base: Location) -> nb.Model:
    """Fit the coarse domain model on all training rows, log the metrics of each round, store it."""
    ex = stored(coarse_examples(spark, base).drop("edge_id"))
    feats, vocabulary = text_features(load(spark, base).entity_text_short, ex.where(F.col("split") == "train"))
    model, history = fit_in_rounds(ex, feats, vocabulary.count(), COARSE_ROUNDS)
    model.vocabulary = vocabulary
    log_metrics(history, int(time.time() * 1000), "coarse", log_path(spark, base))
    store_model(spark, coarse_path(spark, base), model)
    return coarse_model(spark, base)


def coarse_model(spark: SparkSession, base: Location) -> nb.Model:
    """The stored coarse model, trained first when there is none."""
    current = VersionedTable(spark, coarse_path(spark, base)).current_path()
    return train_coarse(spark, base) if current is None else nb.Model.load(spark, current)


def train_domain_classifier(spark: SparkSession, base: Location) -> DataFrame:
    """Train the coarse classifier and score the test split: predicted domain and p of the true one."""
    model = train_coarse(spark, base)
    test = coarse_examples(spark, base).where(F.col("split") == "test")
    scored = nb.score_texts(model, test, load(spark, base).entity_text_short, "label")
    return scored.select("edge_id", F.col("label").alias("domain"), F.col("predicted").alias("predicted_domain"), "p_true")


def specialist_set(spark: SparkSession, base: Location, n_specialists: int = SPECIALIST_COUNT) -> DataFrame:
    """(domain): the rarest domains. Triples are counted without the names of their entities."""
    t = load(spark, base)
    named = t.kg_assertions.where("head IS NOT NULL AND tail IS NOT NULL")
    v = tr.feed_records(named, ["edge_id", "relation"]).join(t.relation_dict, "relation", "left_semi").withColumn("domain", relation_domain("relation"))
    return specialist_table(v, n_specialists).where(F.col("rarity_rank") <= n_specialists).select("domain")


def route(pairs: DataFrame, model: nb.Model, short_texts: DataFrame, specialist_domains: DataFrame) -> DataFrame:
    """``pairs`` (head, tail) with their predicted_domain, and whether a specialist answers for it (routed)."""
    scored = nb.score_texts(model, pairs.withColumn("group", F.lit(COARSE_GROUP)), short_texts)
    spec = specialist_domains.select("domain", F.lit(1).alias("_r"))
    return (scored.select("head", "tail", F.col("predicted").alias("predicted_domain")).join(spec, F.col("predicted_domain") == F.col("domain"), "left")
            .select("head", "tail", "predicted_domain", F.coalesce("_r", F.lit(0)).cast("int").alias("routed")))


def _by_pair(rows: DataFrame, answers: DataFrame, how: str = "left", null_safe: bool = False) -> DataFrame:
    """Join per-pair answers to rows by (head, tail).

    ``null_safe`` matches a null side to a null side: used to hand a pair's
    own answer back to every row that asked for that pair.
    """
    a = answers.withColumnRenamed("head", "_mh").withColumnRenamed("tail", "_mt")
    if null_safe:
        cond = rows["head"].eqNullSafe(a["_mh"]) & rows["tail"].eqNullSafe(a["_mt"])
    else:
        cond = (rows["head"] == a["_mh"]) & (rows["tail"] == a["_mt"])
    return rows.join(a, cond, how).drop("_mh", "_mt")


def predict_holdout_domains(spark: SparkSession, base: Location) -> DataFrame:
    """Domain of every holdout pair from the stored coarse model, and whether it is routed."""
    t = load(spark, base)
    h = t.holdout_pairs.select("pair_id", "head", "tail")
    routed = route(h.select("head", "tail").distinct(), coarse_model(spark, base), t.entity_text_short, specialist_set(spark, base)).checkpoint(eager=True)
    out = _by_pair(h, routed, null_safe=True).select("pair_id", "head", "tail", "predicted_domain", "routed")
    log.info("routed %d holdout pairs to specialists", out.where("routed = 1").count())
    return out


# --- relation specialists ----------------------------------------------------------

def specialist_path(spark: SparkSession, base: Location, n_specialists: int) -> str:
    return table_path(spark, f"models/specialists-{n_specialists}-{location_key(base)}")


def specialist_examples(spark: SparkSession, base: Location, domains: DataFrame) -> DataFrame:
    """Valid triples of ``domains`` with their split, as a table."""
    return stored(labelled(spark, base).join(domains.select("domain"), "domain", "left_semi").select("head", "relation", "tail", "domain", "split"))


def train_specialists(spark: SparkSession, base: Location, n_specialists: int = SPECIALIST_COUNT) -> Specialists:
    """Fit one specialist for each of the rarest domains, log the metrics of each round, store them."""
    lab = stored(labelled(spark, base).select("head", "relation", "tail", "domain", "split"))
    domains = stored(specialist_table(lab, n_specialists).where(F.col("rarity_rank") <= n_specialists).select("domain"))
    models, history = fit_specialists(lab.join(domains, "domain", "left_semi"), load(spark, base).entity_text_long,
                                      described_by(lab.where(F.col("split") == "train")), domains)
    log_metrics(history, int(time.time() * 1000), "specialist", log_path(spark, base))
    store_model(spark, specialist_path(spark, base, n_specialists), models)
    return specialist_models(spark, base, n_specialists)


def specialist_models(spark: SparkSession, base: Location, n_specialists: int = SPECIALIST_COUNT) -> Specialists:
    """The stored specialists, trained first when there are none."""
    current = VersionedTable(spark, specialist_path(spark, base, n_specialists)).current_path()
    return train_specialists(spark, base, n_specialists) if current is None else Specialists.load(spark, current)


def scored_test_triples(spark: SparkSession, base: Location, models: Specialists, examples: DataFrame) -> DataFrame:
    """The test triples of ``examples``, answered by the specialist of their true domain."""
    return models.score(examples.where(F.col("split") == "test"), load(spark, base).entity_text_long)


def train_relation_specialists(spark: SparkSession, base: Location) -> DataFrame:
    """Train one relation model per specialist domain; test metrics per domain."""
    models = train_specialists(spark, base)
    examples = specialist_examples(spark, base, models.labels)
    measures = nb.metrics(scored_test_triples(spark, base, models, examples), ["domain"], label_col="relation").drop("n")
    sizes = examples.groupBy("domain").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"))
    n_classes = F.when(F.col("relations").isNull(), 0).otherwise(F.size("relations")).cast("long")
    return (models.labels.join(sizes, "domain", "left").join(measures, "domain", "left")
            .select("domain", F.coalesce("n_train", F.lit(0)).alias("n_train"), F.coalesce("n_test", F.lit(0)).alias("n_test"),
                    n_classes.alias("n_classes"), "loss", "accuracy", "precision", "recall"))


def specialist_confusion(spark: SparkSession, base: Location) -> DataFrame:
    """How often each specialist answers each of its relations for test triples of each relation, never-combined ones included."""
    models = specialist_models(spark, base)
    counts = (scored_test_triples(spark, base, models, specialist_examples(spark, base, models.labels)).groupBy("domain", "relation", F.col("predicted").alias("predicted_relation"))
              .agg(F.count("*").alias("n")).checkpoint(eager=True))
    wanted = counts.groupBy("domain", "relation").agg(F.sum("n").alias("n_true"))
    every = wanted.join(models.labels.select("domain", F.explode("relations").alias("predicted_relation")), "domain")
    return (every.join(counts, ["domain", "relation", "predicted_relation"], "left")
            .select("domain", "relation", "predicted_relation", "n_true", F.coalesce("n", F.lit(0)).alias("n")))


def cascade_answers(pairs: DataFrame, coarse: nb.Model, specialists: Specialists, short_texts: DataFrame, long_texts: DataFrame) -> DataFrame:
    """(head, tail, upper_relation, new_predict, confidence) for every distinct pair that is routed to a specialist."""
    routed = route(pairs.select("head", "tail").distinct(), coarse, short_texts, specialists.labels).where("routed = 1")
    scored = specialists.score(routed.select("head", "tail", F.col("predicted_domain").alias("domain")).checkpoint(eager=True), long_texts)
    return scored.select("head", "tail", F.col("domain").alias("upper_relation"), F.col("predicted").alias("new_predict"), F.col("p_max").alias("confidence"))


def holdout_answers(spark: SparkSession, base: Location, n_specialists: int = SPECIALIST_COUNT) -> DataFrame:
    """The cascade's answers for the holdout pairs, by the stored models."""
    t = load(spark, base)
    return cascade_answers(t.holdout_pairs, coarse_model(spark, base), specialist_models(spark, base, n_specialists),
                           t.entity_text_short, t.entity_text_long).checkpoint(eager=True)


def predict_holdout_relations(spark: SparkSession, base: Location) -> DataFrame:
    """Specialist answer for each routed holdout pair."""
    h = load(spark, base).holdout_pairs.select("pair_id", "head", "tail")
    return _by_pair(h, holdout_answers(spark, base), "inner", null_safe=True).drop("confidence")


def refine(spark: SparkSession, base: Location, n_specialists: int = SPECIALIST_COUNT, out_path: str | None = None) -> DataFrame:
    """The whole cascade in one entry point.

    Trains and stores the coarse model and the specialists, routes holdout
    pairs, lays specialist answers over the baseline guesses, writes the
    refined table and logs how many guesses changed.
    """
    train_coarse(spark, base)
    train_specialists(spark, base, n_specialists)
    b = load(spark, base).baseline_guesses.select("line_no", "head", "relation", "tail")
    refined = _by_pair(b, holdout_answers(spark, base, n_specialists)).select(
        "line_no", "head", "relation", "tail", "upper_relation", "new_predict", F.coalesce("new_predict", "relation").alias("final_relation"))
    table = VersionedTable(spark, out_path or table_path(spark, f"refined-{location_key(base)}"))
    result = table.commit(refined)
    changed = result.where(~F.col("final_relation").eqNullSafe(F.col("relation"))).count()
    log.info("refined %s: %d guesses changed", table.current_path(), changed)
    return result


def refine_baseline(spark: SparkSession, base: Location) -> DataFrame:
    return refine(spark, base)


def routing_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How often the coarse model routes a holdout pair to the domain of the relation the graph holds for it.

    Holdout pairs already present among valid triples have a known relation
    (the one held by most of their records); its domain is the routing
    target. One row per known domain with the pairs checked, those routed to
    that domain, and the share; plus one row '(all)'. It shows where routing
    errors send pairs to the wrong specialist, or to none.
    """
    t = load(spark, base)
    known = known_relations(tr.valid_triples(t.kg_assertions, t.relation_dict))
    k = known.select(F.col("head").alias("_mh"), F.col("tail").alias("_mt"),
                     relation_domain("known_relation").alias("known_domain"))
    pred = predict_holdout_domains(spark, base)
    j = pred.join(k, (pred["head"] == k["_mh"]) & (pred["tail"] == k["_mt"]))
    hit = (F.col("predicted_domain") == F.col("known_domain")).cast("int")
    per = j.groupBy("known_domain").agg(F.count("*").alias("n_pairs"), F.sum(hit).alias("n_routed_right"))
    overall = j.agg(F.lit("(all)").alias("known_domain"), F.count("*").alias("n_pairs"),
                    F.sum(hit).alias("n_routed_right"))
    out = per.unionByName(overall)
    return out.select(F.col("known_domain").alias("domain"), "n_pairs",
                      F.coalesce("n_routed_right", F.lit(0)).cast("long").alias("n_routed_right"),
                      (F.col("n_routed_right") / F.col("n_pairs")).alias("accuracy"))
