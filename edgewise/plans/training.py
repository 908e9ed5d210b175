"""Jobs over the training log: clean it, pick rounds, pivot curves, summarise runs.

Each job takes (spark, base) and returns a DataFrame; ``*_SQL`` constants give
the same answer in DuckDB SQL.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators import history as hi
from edgewise.plans.common import load
from edgewise.session import table_path
from edgewise.sources.store import VersionedTable


def history_store(spark: SparkSession, base: str) -> VersionedTable:
    return VersionedTable(spark, table_path(spark, "train_history-" + hashlib.sha1(base.encode()).hexdigest()[:12]))


def latest_training_history(spark: SparkSession, base: str) -> DataFrame:
    """Latest value per run, model, domain, round, split and metric, merged into the history table.

    The stored history and the new log are merged by key (latest wins), so
    re-running with the same log leaves the table as it was and no key is
    ever stored twice.
    """
    store = history_store(spark, base)
    incoming = load(spark, base).train_history
    previous = store.read()
    merged = incoming if previous is None else incoming.unionByName(previous.select(*hi.COLUMNS))
    return store.commit(hi.latest(merged)).select(*hi.COLUMNS)


LATEST_CTE = """latest AS (SELECT run_id, model, domain, round, split, metric, value, logged_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, model, domain, round, split, metric
                               ORDER BY logged_at DESC, value DESC NULLS LAST) AS rn FROM train_history) WHERE rn = 1)"""
LATEST_TRAINING_HISTORY_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"


def _clean(spark: SparkSession, base: str) -> DataFrame:
    return hi.latest(load(spark, base).train_history)


def select_best_round(spark: SparkSession, base: str) -> DataFrame:
    """Per series the round with the lowest usable validation loss, earliest on a tie."""
    return hi.best_rounds(_clean(spark, base))


SELECT_BEST_ROUND_SQL = f"""WITH {LATEST_CTE},
r AS (SELECT run_id, model, domain, count(DISTINCT round) AS n_rounds FROM latest GROUP BY ALL),
b AS (SELECT run_id, model, domain, round, value, row_number() OVER (PARTITION BY run_id, model, domain ORDER BY value, round) AS rn
      FROM latest WHERE metric = 'loss' AND split = 'validation' AND value IS NOT NULL AND NOT isnan(value))
SELECT r.run_id, r.model, r.domain, r.n_rounds, b.round AS best_round, b.value AS best_val_loss
FROM r LEFT JOIN b ON r.run_id = b.run_id AND r.model = b.model AND r.domain IS NOT DISTINCT FROM b.domain AND b.rn = 1"""


def early_stop_round(spark: SparkSession, base: str) -> DataFrame:
    """Where each series would stop with patience 2, and its best round then."""
    return hi.early_stop(_clean(spark, base), patience=2)


EARLY_STOP_ROUND_SQL = f"""WITH {LATEST_CTE},
rounds AS (SELECT DISTINCT run_id, model, domain, round FROM latest),
l AS (SELECT run_id, model, domain, round, value AS loss FROM latest WHERE metric = 'loss' AND split = 'validation'),
s AS (SELECT r.*, CASE WHEN l.loss IS NOT NULL AND NOT isnan(l.loss) THEN l.loss END AS u FROM rounds r LEFT JOIN l
      ON r.run_id = l.run_id AND r.model = l.model AND r.domain IS NOT DISTINCT FROM l.domain AND r.round = l.round),
i AS (SELECT *, u IS NOT NULL AND (min(u) OVER w IS NULL OR u < min(u) OVER w) AS improved FROM s
      WINDOW w AS (PARTITION BY run_id, model, domain ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
g AS (SELECT *, sum(CAST(improved AS INTEGER)) OVER (PARTITION BY run_id, model, domain ORDER BY round ROWS UNBOUNDED PRECEDING) AS grp FROM i),
k AS (SELECT *, row_number() OVER (PARTITION BY run_id, model, domain, grp ORDER BY round) - CASE WHEN grp > 0 THEN 1 ELSE 0 END AS streak FROM g),
p AS (SELECT run_id, model, domain, min(round) FILTER (WHERE streak >= 2) AS st, max(round) AS last FROM k GROUP BY ALL)
SELECT p.run_id, p.model, p.domain, CAST(coalesce(st, last) AS INTEGER) AS stop_round, st IS NOT NULL AS stopped,
  CAST((SELECT max(k.round) FROM k WHERE k.run_id = p.run_id AND k.model = p.model AND k.domain IS NOT DISTINCT FROM p.domain
        AND k.improved AND k.round <= coalesce(st, last)) AS INTEGER) AS best_round
FROM p"""


def validation_curves(spark: SparkSession, base: str) -> DataFrame:
    """One row per series and round with train and validation metrics."""
    return hi.curves(_clean(spark, base))


def _pick(split: str, metric: str) -> str:
    return f"max(value) FILTER (WHERE split = '{split}' AND metric = '{metric}')"


VALIDATION_CURVES_SQL = f"""WITH {LATEST_CTE}
SELECT run_id, model, domain, round,
  {_pick('train', 'loss')} AS train_loss, {_pick('train', 'accuracy')} AS train_accuracy,
  {_pick('validation', 'loss')} AS val_loss, {_pick('validation', 'accuracy')} AS val_accuracy,
  {_pick('validation', 'precision')} AS val_precision, {_pick('validation', 'recall')} AS val_recall
FROM latest GROUP BY run_id, model, domain, round"""


def training_run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run and model: series trained, series restarted, rounds and log times."""
    return hi.run_summary(load(spark, base).train_history)


TRAINING_RUN_SUMMARY_SQL = """WITH k AS (SELECT run_id, model, domain, round, split, metric, count(*) AS n FROM train_history GROUP BY ALL),
s AS (SELECT run_id, model, domain, max(n) > 1 AS restarted FROM k GROUP BY ALL),
a AS (SELECT run_id, model, max(round) AS max_round, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at
      FROM train_history GROUP BY ALL)
SELECT a.run_id, a.model, count(*) AS n_series, count(*) FILTER (WHERE restarted) AS n_restarted,
       CAST(any_value(a.max_round) AS INTEGER) AS max_round, any_value(a.first_logged_at) AS first_logged_at,
       any_value(a.last_logged_at) AS last_logged_at
FROM a JOIN s ON a.run_id = s.run_id AND a.model = s.model GROUP BY a.run_id, a.model"""


