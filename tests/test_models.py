import math
import random
from collections import Counter

from pyspark.sql import functions as F

from edgewise.functions.keys import PAIR_HASH_SQL
from edgewise.operators import naive_bayes as nb
from edgewise.plans import cascade, experiments
from edgewise.plans.common import VALID_CTE
from edgewise.session import stored
from oracle import duck


def test_naive_bayes_matches_hand_computation(spark):
    # Made-up entities and tokens for the test.
    feats = spark.createDataFrame(
        [("e1", "red", 2), ("e1", "sky", 1), ("e2", "sea", 1), ("e3", "red", 1), ("e3", "sea", 3), ("e4", "sky", 1)],
        "entity string, token string, tf long")
    train = spark.createDataFrame(
        [("*", "a", "e1", "e2"), ("*", "a", "e1", "e3"), ("*", "b", "e3", "e2"), ("*", "b", "e4", None)],
        "group string, label string, head string, tail string")
    model = nb.build(nb.feature_counts(train, feats), nb.class_rows(train), vocabulary_size=3)
    q = spark.createDataFrame([(1, "*", "e3", "e1"), (2, "*", None, None)], "qid long, group string, head string, tail string")
    got = {r["qid"]: r for r in nb.score(model, q, feats).collect()}
    tf = {("e1", "red"): 2, ("e1", "sky"): 1, ("e2", "sea"): 1, ("e3", "red"): 1, ("e3", "sea"): 3, ("e4", "sky"): 1}
    rows = [("a", "e1", "e2"), ("a", "e1", "e3"), ("b", "e3", "e2"), ("b", "e4", None)]
    vocab = ["red", "sky", "sea"]
    v = 2 * len(vocab)
    counts = Counter()
    for label, h, t in rows:
        for (e, tok), n in tf.items():
            if e == h:
                counts[(label, "h", tok)] += n
            if e == t:
                counts[(label, "t", tok)] += n
    labels = ["a", "b"]

    def brute(h, t):
        scores = []
        for c in labels:
            rows_c = sum(1 for r in rows if r[0] == c)
            prior = math.log((rows_c + 1) / (len(rows) + 2))
            total = sum(n for (lab, _, _), n in counts.items() if lab == c)
            s = prior
            for side, e in (("h", h), ("t", t)):
                for tok in vocab:
                    x = tf.get((e, tok), 0)
                    s += x * math.log((counts[(c, side, tok)] + 1) / (total + v))
            scores.append(s)
        m = max(scores)
        z = sum(math.exp(s - m) for s in scores)
        return [math.exp(s - m) / z for s in scores]

    for qid, (h, t) in {1: ("e3", "e1"), 2: (None, None)}.items():
        want = brute(h, t)
        probs = [p["p"] for p in got[qid]["probs"]]
        assert [p["label"] for p in got[qid]["probs"]] == labels
        assert all(abs(a - b) < 1e-12 for a, b in zip(probs, want))
        assert got[qid]["predicted"] == labels[max(range(2), key=lambda i: (want[i], -i))]


def test_scoring_of_a_vocabulary_too_large_to_broadcast(spark, monkeypatch):
    # Made-up entities and tokens for the test.
    feats = spark.createDataFrame([("e1", "red", 2), ("e1", "sky", 1), ("e2", "sea", 1), ("e3", "red", 1)], "entity string, token string, tf long")
    pairs = spark.createDataFrame([("*", "a", "e1", "e2"), ("*", "b", "e3", "e1"), ("*", "b", "e2", None)], "group string, label string, head string, tail string")
    model = nb.build(nb.feature_counts(pairs, feats), nb.class_rows(pairs), vocabulary_size=3)
    plan = nb.score_components(model, pairs, feats)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert "head#" not in joins[0] and "tail#" not in joins[0]  # pairs meet the class table last
    small = {(r["head"], r["tail"]): [p["p"] for p in r["probs"]] for r in nb.score(model, pairs, feats).collect()}
    monkeypatch.setattr(nb, "BROADCAST_BYTES", 0)
    large = {(r["head"], r["tail"]): [p["p"] for p in r["probs"]] for r in nb.score(model, pairs, feats).collect()}
    assert small.keys() == large.keys() and all(abs(a - b) < 1e-12 for k in small for a, b in zip(small[k], large[k]))


def test_pairs_with_tokens_are_scored_where_they_lie(spark, monkeypatch):
    # Made-up entities and tokens for the test; group 1 does not know "rare".
    feats = spark.createDataFrame([("e1", "red", 2, None), ("e1", "sky", 1, None), ("e2", "sea", 1, None), ("e3", "red", 1, None), ("e3", "rare", 3, "1")],
                                  "entity string, token string, tf long, unknown_to string")
    pairs = spark.createDataFrame([(g, label, h, t) for g in "01" for label, h, t in (("a", "e1", "e2"), ("b", "e3", "e1"), ("b", "e2", None), (None, "e9", "e3"))],
                                  "group string, label string, head string, tail string")
    learned = pairs.where("label IS NOT NULL AND (group = '0' OR head <> 'e3')")
    model = nb.build(nb.feature_counts(learned, feats), nb.class_rows(learned), {"0": 4, "1": 3})
    scored = nb.score(model, stored(nb.with_tokens(pairs, feats)), feats, "label")
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    temps = {r["group"]: r["temp"] for r in nb.fit_temperature(model, pairs, feats).collect()}
    key = lambda r: (r["group"], r["head"], r["tail"])
    got = {key(r): r for r in scored.collect()}
    monkeypatch.setattr(nb, "BROADCAST_BYTES", 0)
    joined = {key(r): r for r in nb.score(model, pairs, feats, "label").collect()}
    assert got.keys() == joined.keys() and len(got) == 8
    assert all(got[k]["predicted"] == r["predicted"] and abs(got[k]["p_true"] - r["p_true"]) < 1e-12 and abs(got[k]["p_max"] - r["p_max"]) < 1e-12 for k, r in joined.items())
    assert temps == {r["group"]: r["temp"] for r in nb.fit_temperature(model, pairs, feats).collect()}


def test_metrics_definitions(spark):
    df = spark.createDataFrame(
        [(0, [0.7, 0.2, 0.1]), (1, [0.6, 0.3, 0.1]), (2, [0.3, 0.3, 0.4]), (0, [0.5, 0.5, 0.0])], "label int, p array<double>")
    probs = F.transform("p", lambda x, i: F.struct(i.cast("string").alias("label"), x.alias("p")))
    top = F.array_position(F.col("p"), F.array_max("p")) - 1
    scored = df.select(F.col("label").cast("string").alias("label"), probs.alias("probs"),
                       top.cast("string").alias("predicted"), F.array_max("p").alias("p_max"))
    m = nb.metrics(scored).first()
    assert abs(m["loss"] - 0.792521) < 1e-6
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.75, 0.5, 0.25)


def _majority_share(values):
    return Counter(values).most_common(1)[0][1] / len(values)


def test_domain_classifier_beats_majority(spark, sf001):
    rows = cascade.train_domain_classifier(spark, sf001).collect()
    acc = sum(r["domain"] == r["predicted_domain"] for r in rows) / len(rows)
    assert acc > _majority_share([r["domain"] for r in rows])
    assert all(0.0 <= r["p_true"] <= 1.0 for r in rows)
    logged = spark.read.parquet(cascade.log_path(spark, sf001)).where("model = 'coarse'")
    assert {r["split"] for r in logged.collect()} == {"train", "validation"}


def test_holdout_domains_and_cascade(spark, sf001):
    dom = cascade.predict_holdout_domains(spark, sf001).collect()
    n_pairs = duck(sf001).execute("SELECT count(*) FROM holdout_pairs").fetchone()[0]
    assert len(dom) == n_pairs and all(r["predicted_domain"] is not None for r in dom)
    by_pair = {}
    for r in dom:
        by_pair.setdefault((r["head"], r["tail"]), set()).add(r["predicted_domain"])
    assert all(len(v) == 1 for v in by_pair.values())
    refined = cascade.refine_baseline(spark, sf001).collect()
    assert len(refined) == duck(sf001).execute("SELECT count(*) FROM baseline_guesses").fetchone()[0]
    assert all(r["final_relation"] == r["relation"] for r in refined if r["new_predict"] is None)
    assert all(r["new_predict"].split("/")[1] == r["upper_relation"] for r in refined if r["new_predict"] is not None)


def test_cross_validation_beats_majority(spark, sf001):
    folds = experiments.cross_validate_domain_model(spark, sf001).collect()
    assert sorted(r["fold"] for r in folds) == [0, 1, 2, 3, 4]
    hashed = duck(sf001).execute(f"""WITH {VALID_CTE} SELECT domain, count(*) AS n FROM valid GROUP BY domain, {PAIR_HASH_SQL.format(h='head', t='tail')} % 5
                                     ORDER BY n DESC LIMIT 1""").fetchone()[1]
    assert all(r["accuracy"] > hashed / r["n_test"] for r in folds)


def test_suspects_are_surely_elsewhere(spark, sf001):
    rows = experiments.find_mislabelled_triples(spark, sf001).collect()
    assert len({r["edge_id"] for r in rows}) == len(rows) and all(0 <= r["p_domain"] <= r["p_predicted"] <= 1 for r in rows)
    usual = {}
    for r in rows:
        usual.setdefault(r["domain"], []).append(r["p_domain"])
    usual = {d: sum(p) / len(p) for d, p in usual.items()}
    clear = [r for r in rows if abs(r["p_predicted"] - usual[r["predicted_domain"]]) > 1e-9]
    assert all(r["suspect"] == (r["predicted_domain"] != r["domain"] and r["p_predicted"] > usual[r["predicted_domain"]]) for r in clear)


def test_new_entities_are_told_apart(spark, sf001):
    rows = {(r["head_new"], r["tail_new"]): r for r in experiments.new_entity_accuracy(spark, sf001).collect()}
    assert len(rows) == 4 and all(r["accuracy"] > r["majority_share"] for r in rows.values() if r["n_test"] >= 1000)


def test_tokens_of_one_fold_are_unknown_to_its_model(spark):
    # Made-up descriptions: "rare" describes only an entity whose pairs all lie in fold 1.
    texts = spark.createDataFrame([("a", "red sky"), ("b", "red sea"), ("c", "rare sea")], "entity string, text string")
    pairs = spark.createDataFrame([("a", "b", 0), ("b", "a", 1), ("c", "b", 1)], "head string, tail string, fold int")
    feats, sizes = experiments.fold_features(texts, pairs, 3)
    assert {(r["token"], r["unknown_to"]) for r in feats.collect()} == {("red", None), ("sky", None), ("sea", None), ("rare", "1")}
    assert sizes == {"0": 4, "1": 3, "2": 4}


def test_reload_scores_identically(spark, sf0001):
    rows = experiments.model_reload_check(spark, sf0001).collect()
    assert rows and all(r["predicted_before"] == r["predicted_after"] and r["max_prob_diff"] <= 1e-12 for r in rows)


def test_graph_classifier_beats_majority(spark, sf001):
    rows = experiments.classify_from_graph(spark, sf001).collect()
    acc = sum(r["relation"] == r["predicted_relation"] for r in rows) / len(rows)
    assert acc > 2 * _majority_share([r["relation"] for r in rows])


def test_incremental_training_resumes(spark, odd):
    first = experiments.incremental_domain_training(spark, odd, stop_after=2).collect()
    assert sorted(r["round"] for r in first) == [1, 2]
    full = experiments.incremental_domain_training(spark, odd).collect()
    rounds = sorted(r["round"] for r in full)
    assert rounds == list(range(1, len(rounds) + 1)) and len(rounds) >= 2
    assert sum(r["is_best"] for r in full) == 1


def test_ablation_pair_text_beats_majority(spark, sf001):
    rows = {r["variant"]: r for r in experiments.ablate_text_inputs(spark, sf001).collect()}
    assert set(rows) == {"head_short", "tail_short", "pair_short", "pair_long"}
    assert len({r["n_test"] for r in rows.values()}) == 1
    test_domains = [r["domain"] for r in cascade.train_domain_classifier(spark, sf001).collect()]
    assert rows["pair_short"]["accuracy"] > _majority_share(test_domains)
