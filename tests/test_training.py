import pytest

from edgewise.plans import training
from oracle import assert_matches_sql

EXACT = [
    (training.latest_training_history, training.LATEST_TRAINING_HISTORY_SQL),
    (training.select_best_round, training.SELECT_BEST_ROUND_SQL),
    (training.early_stop_round, training.EARLY_STOP_ROUND_SQL),
    (training.validation_curves, training.VALIDATION_CURVES_SQL),
    (training.training_run_summary, training.TRAINING_RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_oracle_sf001(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_oracle_odd(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_early_stop_example(spark):
    from edgewise.operators.history import early_stop
    rows = [(1, "coarse", None, r, "validation", "loss", v) for r, v in enumerate([0.9, 0.7, 0.7, 0.8, 0.6], 1)]
    df = spark.createDataFrame(rows, "run_id long, model string, domain string, round int, split string, metric string, value double")
    out = early_stop(df, 2).first()
    assert (out["stop_round"], out["stopped"], out["best_round"]) == (4, True, 2)


def test_history_rerun_keeps_keys_unique(spark, odd):
    a = training.latest_training_history(spark, odd)
    b = training.latest_training_history(spark, odd)
    assert a.count() == b.count()
    assert b.groupBy("run_id", "model", "domain", "round", "split", "metric").count().where("count > 1").count() == 0
