"""Jobs over the triple feed: load, validate, cleanse, profile, index labels, split.

Each job takes (spark, base), where ``base`` is the folder holding the input
tables, and returns a DataFrame. The ``*_SQL`` constants state the same result
in DuckDB SQL over the input tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.functions.keys import pair_hash, split_of
from edgewise.functions.text import path_element, relation_domain
from edgewise.operators import triples as tr
from edgewise.operators.entity_text import described
from edgewise.plans.common import FEED_CTE, PATH_ELEMENT_SQL, VALID_CTE, load, scalar, valid
from edgewise.session import table_path
from edgewise.sources.store import VersionedTable
from edgewise.sources.tables import SCHEMAS

SPECIALIST_COUNT = 22
RARE_BELOW = 3000


# --- load and validate -------------------------------------------------------

def load_triples(spark: SparkSession, base: str) -> DataFrame:
    """Load the feed, quarantine invalid records, write the clean triple table.

    Valid and invalid records come from one pass over the de-duplicated feed,
    kept in memory while both tables are written. Each table is a versioned
    table: a run adds a new current version and replaces nothing in place.
    """
    t = load(spark, base)
    checked = tr.with_reason(tr.feed_records(t.kg_assertions), t.relation_dict).persist()
    quarantine = VersionedTable(spark, table_path(spark, "quarantine_triples"))
    clean = VersionedTable(spark, table_path(spark, "triples"))
    quarantine.commit(checked.where(F.col("reason").isNotNull()).select(*tr.FEED_COLUMNS, "reason"))
    out = clean.commit(checked.where(F.col("reason").isNull())
                       .select(*tr.FEED_COLUMNS, relation_domain("relation").alias("domain")))
    checked.unpersist()
    return out


LOAD_TRIPLES_SQL = f"WITH {VALID_CTE} SELECT edge_id, head, relation, tail, source, asserted_at, received_at, domain FROM valid"


def invalid_triples(spark: SparkSession, base: str) -> DataFrame:
    """Feed records that fail validation, with the first failing check."""
    t = load(spark, base)
    return tr.invalid_records(t.kg_assertions, t.relation_dict)


INVALID_TRIPLES_SQL = f"""WITH {FEED_CTE}
SELECT edge_id, head, relation, tail, source, asserted_at, received_at,
  CASE WHEN head IS NULL THEN 'null_head' WHEN tail IS NULL THEN 'null_tail'
       WHEN relation IS NULL THEN 'null_relation' ELSE 'unknown_relation' END AS reason
FROM feed WHERE head IS NULL OR tail IS NULL OR relation IS NULL
   OR relation NOT IN (SELECT relation FROM relation_dict)"""


def cleanse_triples(spark: SparkSession, base: str) -> DataFrame:
    """Trimmed keys, bad rows dropped, one row per distinct triple."""
    t = load(spark, base)
    return tr.cleanse_triples(t.kg_assertions, t.relation_dict)


_TRIM_SQL = "regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
CLEANSE_TRIPLES_SQL = f"""WITH t AS (
  SELECT edge_id, asserted_at, {_TRIM_SQL.format(c='head')} AS head,
         {_TRIM_SQL.format(c='relation')} AS relation, {_TRIM_SQL.format(c='tail')} AS tail
  FROM kg_assertions)
SELECT head, relation, tail, min(edge_id) AS first_edge_id, count(DISTINCT edge_id) AS n_records,
       min(asserted_at) AS first_asserted_at
FROM t WHERE length(head) > 0 AND length(tail) > 0 AND relation IN (SELECT relation FROM relation_dict)
GROUP BY head, relation, tail"""


# --- feed health ---------------------------------------------------------------

_MICROS_PER_DAY = 86_400_000_000


def feed_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC assertion day and source: records, records over a day late, largest delay."""
    rec = tr.feed_records(load(spark, base).kg_assertions, ["edge_id", "source", "asserted_at", "received_at"])
    delay = F.unix_micros("received_at") - F.unix_micros("asserted_at")
    day = F.date_from_unix_date(F.floor(F.unix_micros("asserted_at") / F.lit(_MICROS_PER_DAY)).cast("int"))
    return (rec.select(day.alias("asserted_date"), "source", delay.alias("_delay"))
            .groupBy("asserted_date", "source")
            .agg(F.count("*").alias("n_records"),
                 F.count_if(F.col("_delay") > F.lit(_MICROS_PER_DAY)).alias("n_late"),
                 F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


FEED_LATE_ARRIVALS_SQL = f"""WITH {FEED_CTE}, d AS (
  SELECT CAST(to_timestamp(floor(epoch_us(asserted_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS asserted_date,
         source, epoch_us(received_at) - epoch_us(asserted_at) AS delay FROM feed)
SELECT asserted_date, source, count(*) AS n_records, count(*) FILTER (WHERE delay > 86400000000) AS n_late,
       CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY asserted_date, source"""


def feed_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source: raw rows, records, re-delivered copies and re-asserted triples.

    Copies are collapsed by a keyed aggregate that also counts them; the
    first arrival of each triple is found with a window over the triple key,
    whose groups hold only the repeats of one triple.
    """
    raw = load(spark, base).kg_assertions
    rec = (raw.groupBy("edge_id", "source", "head", "relation", "tail", "received_at")
           .agg(F.count("*").alias("_copies")))
    complete = F.col("head").isNotNull() & F.col("relation").isNotNull() & F.col("tail").isNotNull()
    w = Window.partitionBy("head", "relation", "tail").orderBy("received_at", "edge_id")
    later = F.when(complete, F.row_number().over(w) > 1).otherwise(F.lit(False))
    return (rec.withColumn("_later", later)
            .groupBy("source")
            .agg(F.sum("_copies").alias("n_rows"), F.count("*").alias("n_records"),
                 (F.sum("_copies") - F.count("*")).alias("n_redelivered"),
                 F.count_if("_later").alias("n_reasserted")))


FEED_DUPLICATE_REPORT_SQL = f"""WITH {FEED_CTE},
raw AS (SELECT source, count(*) AS n_rows, count(DISTINCT edge_id) AS n_records FROM kg_assertions GROUP BY source),
ranked AS (SELECT source, row_number() OVER (PARTITION BY head, relation, tail ORDER BY received_at, edge_id) AS rn
           FROM feed WHERE head IS NOT NULL AND relation IS NOT NULL AND tail IS NOT NULL),
re AS (SELECT source, count(*) FILTER (WHERE rn > 1) AS n_reasserted FROM ranked GROUP BY source)
SELECT raw.source, n_rows, n_records, n_rows - n_records AS n_redelivered, coalesce(n_reasserted, 0) AS n_reasserted
FROM raw LEFT JOIN re ON raw.source IS NOT DISTINCT FROM re.source"""


_PROFILED = ["kg_assertions", "entity_text_short", "entity_text_long", "holdout_pairs",
             "baseline_guesses", "train_history", "keyword_rules", "relation_dict"]


def column_fill_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count and non-null count of every column of every input table (one scan each)."""
    t = load(spark, base)
    parts = []
    for name in _PROFILED:
        df = getattr(t, name)
        cols = df.columns
        agg = df.agg(F.count("*").alias("_n"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("n_non_null")) for i, c in enumerate(cols)]))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("_n").alias("n_rows"), stacked.alias("_s"))
                     .select("table_name", "_s.column_name", "n_rows", "_s.n_non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


COLUMN_FILL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_non_null FROM {name}"
    for name in _PROFILED for c in SCHEMAS[name].fieldNames())


# --- label profiles ---------------------------------------------------------------

def relation_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per non-null relation (unvalidated), most frequent first."""
    rec = tr.feed_records(load(spark, base).kg_assertions, ["edge_id", "relation"])
    counts = rec.where(F.col("relation").isNotNull()).groupBy("relation").agg(F.count("*").alias("n"))
    return counts.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("relation"))).cast("int"))


RELATION_VALUE_COUNTS_SQL = f"""WITH {FEED_CTE}
SELECT relation, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, relation) AS INTEGER) AS rank
FROM feed WHERE relation IS NOT NULL GROUP BY relation"""


def domain_relation_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per domain (element 1 of the path, null group kept): triples, relations, distinct relations."""
    rec = tr.feed_records(load(spark, base).kg_assertions, ["edge_id", "relation"])
    return (rec.withColumn("domain", path_element("relation")).groupBy("domain")
            .agg(F.count("*").alias("n_triples"), F.count("relation").alias("n_relations"),
                 F.count_distinct("relation").alias("n_distinct_relations")))


DOMAIN_RELATION_STATS_SQL = f"""WITH {FEED_CTE}
SELECT {PATH_ELEMENT_SQL.format(c='relation')} AS domain, count(*) AS n_triples, count(relation) AS n_relations,
       count(DISTINCT relation) AS n_distinct_relations
FROM feed GROUP BY 1"""


def relations_by_domain(spark: SparkSession, base: str) -> DataFrame:
    """Sorted distinct feed relations of each declared domain; empty when none."""
    t = load(spark, base)
    listed = t.relation_dict.select(path_element("relation").alias("domain")).where(F.col("domain").isNotNull()).distinct()
    rec = tr.feed_records(t.kg_assertions, ["edge_id", "relation"]).where(F.col("relation").isNotNull())
    pairs = rec.select(path_element("relation").alias("domain"), "relation").distinct()
    grouped = pairs.groupBy("domain").agg(F.sort_array(F.collect_list("relation")).alias("relations"))
    return (listed.join(grouped, "domain", "left")
            .select("domain", F.coalesce("relations", F.array().cast("array<string>")).alias("relations")))


RELATIONS_BY_DOMAIN_SQL = f"""WITH {FEED_CTE},
listed AS (SELECT DISTINCT {PATH_ELEMENT_SQL.format(c='relation')} AS domain FROM relation_dict),
pairs AS (SELECT DISTINCT {PATH_ELEMENT_SQL.format(c='relation')} AS domain, relation FROM feed WHERE relation IS NOT NULL)
SELECT l.domain, coalesce(list_sort(list(p.relation) FILTER (WHERE p.relation IS NOT NULL)), []) AS relations
FROM listed l LEFT JOIN pairs p ON l.domain = p.domain WHERE l.domain IS NOT NULL GROUP BY l.domain"""


def top_tail_entities(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k tails of most valid records with their share; partial counts combine map-side."""
    v = valid(spark, base)
    counts = v.groupBy("tail").agg(F.count("*").alias("n_records"))
    total = scalar(counts.agg(F.sum("n_records")))
    top = counts.orderBy(F.desc("n_records"), F.asc("tail")).limit(k)
    return (top.select(
        F.row_number().over(Window.orderBy(F.desc("n_records"), F.asc("tail"))).cast("int").alias("rank"),
        F.col("tail").alias("entity"), "n_records",
        (F.col("n_records") / F.lit(float(total or 1))).alias("share")))


TOP_TAIL_ENTITIES_SQL = f"""WITH {VALID_CTE},
c AS (SELECT tail, count(*) AS n FROM valid GROUP BY tail)
SELECT CAST(row_number() OVER (ORDER BY n DESC, tail) AS INTEGER) AS rank, tail AS entity, n AS n_records,
       n / (SELECT sum(n) FROM c) AS share
FROM c ORDER BY n DESC, tail LIMIT 20"""


def approx_distinct_heads_per_relation(spark: SparkSession, base: str) -> DataFrame:
    """Records and an HyperLogLog++ estimate (1% relative error) of distinct heads per relation."""
    v = valid(spark, base)
    return v.groupBy("relation").agg(F.count("*").alias("n_records"),
                                     F.approx_count_distinct("head", 0.01).alias("approx_heads"))


# --- class labels -----------------------------------------------------------------------

def domain_counts(valid_df: DataFrame) -> DataFrame:
    return valid_df.groupBy("domain").agg(F.count("*").alias("n"))


def domain_index_table(valid_df: DataFrame) -> DataFrame:
    """(domain, n, domain_index): 0 for the most frequent domain, ties by name."""
    w = Window.orderBy(F.desc("n"), F.asc("domain"))
    return domain_counts(valid_df).withColumn("domain_index", (F.row_number().over(w) - 1).cast("int"))


def domain_index(spark: SparkSession, base: str) -> DataFrame:
    """Domains of valid triples numbered by frequency, most frequent 0."""
    return domain_index_table(valid(spark, base))


DOMAIN_INDEX_SQL = f"""WITH {VALID_CTE}
SELECT domain, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, domain) - 1 AS INTEGER) AS domain_index
FROM valid GROUP BY domain"""


def relation_index_table(valid_df: DataFrame) -> DataFrame:
    """(domain, relation, relation_index): each domain's relations numbered alphabetically from 0."""
    rels = valid_df.select("domain", "relation").distinct()
    w = Window.partitionBy("domain").orderBy("relation")
    return rels.withColumn("relation_index", (F.row_number().over(w) - 1).cast("int"))


def relation_index(spark: SparkSession, base: str) -> DataFrame:
    return relation_index_table(valid(spark, base))


RELATION_INDEX_SQL = f"""WITH {VALID_CTE}, r AS (SELECT DISTINCT domain, relation FROM valid)
SELECT domain, relation, CAST(row_number() OVER (PARTITION BY domain ORDER BY relation) - 1 AS INTEGER) AS relation_index FROM r"""


def specialist_table(valid_df: DataFrame, n_specialists: int = SPECIALIST_COUNT, below: int = RARE_BELOW) -> DataFrame:
    """Domains ranked rarest first, flagged rare and specialist."""
    w = Window.orderBy(F.asc("n"), F.asc("domain"))
    return (domain_counts(valid_df)
            .withColumn("rarity_rank", F.row_number().over(w).cast("int"))
            .select("domain", F.col("n").alias("n_triples"), "rarity_rank",
                    (F.col("n") < below).alias("is_rare"),
                    (F.col("rarity_rank") <= n_specialists).alias("is_specialist")))


def specialist_domains(spark: SparkSession, base: str) -> DataFrame:
    """Rarest domains by valid triple count; the 22 rarest get specialists."""
    return specialist_table(valid(spark, base))


SPECIALIST_DOMAINS_SQL = f"""WITH {VALID_CTE}, c AS (SELECT domain, count(*) AS n FROM valid GROUP BY domain),
r AS (SELECT domain, n, CAST(row_number() OVER (ORDER BY n, domain) AS INTEGER) AS rarity_rank FROM c)
SELECT domain, n AS n_triples, rarity_rank, n < 3000 AS is_rare, rarity_rank <= 22 AS is_specialist FROM r"""


def one_hot_domain_labels(spark: SparkSession, base: str) -> DataFrame:
    """One-hot vector of each valid triple's domain over all observed domains."""
    v = valid(spark, base)
    idx = domain_index_table(v).withColumn("_k", F.count("*").over(Window.partitionBy()))
    one_hot = F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                          lambda i: F.when(i == F.col("domain_index"), 1).otherwise(0))
    return (v.join(idx.select("domain", "domain_index", "_k"), "domain")
            .select("edge_id", "domain_index", one_hot.alias("one_hot")))


ONE_HOT_DOMAIN_LABELS_SQL = f"""WITH {VALID_CTE},
idx AS (SELECT domain, row_number() OVER (ORDER BY count(*) DESC, domain) - 1 AS di FROM valid GROUP BY domain),
k AS (SELECT count(*) AS k FROM idx)
SELECT edge_id, CAST(di AS INTEGER) AS domain_index,
       list_transform(range(0, k), lambda i: CASE WHEN i = di THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM valid JOIN idx USING (domain), k"""


def split_triples(records: DataFrame) -> DataFrame:
    return records.withColumn("split", split_of(pair_hash("head", "tail")))


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Every record's split from the seeded hash of its pair."""
    rec = tr.feed_records(load(spark, base).kg_assertions, ["edge_id", "head", "tail"])
    return split_triples(rec).select("edge_id", "head", "tail", "split")


TRAIN_TEST_SPLIT_SQL = f"""WITH {FEED_CTE},
h AS (SELECT edge_id, head, tail, CAST(('0x' || substr(md5('42|' || coalesce(head, '') || '|' || coalesce(tail, '')), 1, 8)) AS UBIGINT) AS h FROM feed)
SELECT edge_id, head, tail, CASE WHEN h < 858993459 THEN 'test' WHEN h < 1546188227 THEN 'validation' ELSE 'train' END AS split FROM h"""


# --- coverage ----------------------------------------------------------------------------

def entity_text_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per domain: valid triples whose endpoints lack a short or long description.

    Both description tables reduce to one flag row per entity before the
    two lookups, so each edge is joined twice, not four times.
    """
    t = load(spark, base)
    v = tr.valid_triples(t.kg_assertions, t.relation_dict)
    flags = (described(t.entity_text_short).select("entity", F.lit(True).alias("s"), F.lit(None).cast("boolean").alias("l"))
             .unionByName(described(t.entity_text_long).select("entity", F.lit(None).cast("boolean").alias("s"), F.lit(True).alias("l")))
             .groupBy("entity").agg(F.max("s").alias("s"), F.max("l").alias("l")))
    hf = flags.select(F.col("entity").alias("_he"), F.col("s").alias("hs"), F.col("l").alias("hl"))
    tf = flags.select(F.col("entity").alias("_te"), F.col("s").alias("ts"), F.col("l").alias("tl"))
    j = v.join(hf, v["head"] == hf["_he"], "left")
    j = j.join(tf, j["tail"] == tf["_te"], "left")
    return (j.groupBy("domain")
            .agg(F.count("*").alias("n_triples"),
                 F.count_if(F.col("hs").isNull()).alias("n_head_no_short"),
                 F.count_if(F.col("ts").isNull()).alias("n_tail_no_short"),
                 F.count_if(F.col("hl").isNull() | F.col("tl").isNull()).alias("n_any_no_long")))


ENTITY_TEXT_COVERAGE_SQL = f"""WITH {VALID_CTE},
s AS (SELECT DISTINCT entity FROM entity_text_short WHERE text IS NOT NULL),
l AS (SELECT DISTINCT entity FROM entity_text_long WHERE text IS NOT NULL)
SELECT domain, count(*) AS n_triples,
  count(*) FILTER (WHERE head NOT IN (SELECT entity FROM s)) AS n_head_no_short,
  count(*) FILTER (WHERE tail NOT IN (SELECT entity FROM s)) AS n_tail_no_short,
  count(*) FILTER (WHERE head NOT IN (SELECT entity FROM l) OR tail NOT IN (SELECT entity FROM l)) AS n_any_no_long
FROM valid GROUP BY domain"""


def keyword_rule_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Normalised keywords whose rules vote for two or more domains."""
    rules = load(spark, base).keyword_rules
    kw = F.lower(F.regexp_replace("keyword", "^\\s+|\\s+$", ""))
    return (rules.select(kw.alias("keyword"), "domain").where(F.col("keyword").isNotNull() & (F.length("keyword") > 0))
            .groupBy("keyword")
            .agg(F.count("*").alias("n_rules"), F.sort_array(F.collect_set("domain")).alias("domains"))
            .where(F.size("domains") >= 2))


KEYWORD_RULE_CONFLICTS_SQL = """WITH k AS (SELECT lower(trim(keyword)) AS keyword, domain FROM keyword_rules)
SELECT keyword, count(*) AS n_rules, list_sort(list(DISTINCT domain)) AS domains
FROM k WHERE keyword IS NOT NULL AND length(keyword) > 0 GROUP BY keyword HAVING count(DISTINCT domain) >= 2"""


def entity_graph_edges(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid triples as (src, relation, dst) with record count and first assertion."""
    e = tr.edge_table(valid(spark, base, [*tr.TRIPLE_COLUMNS, "asserted_at"]))
    return e.select(F.col("head").alias("src"), "relation", F.col("tail").alias("dst"), "n_records", "first_asserted_at")


def entity_graph(spark: SparkSession, base: str) -> DataFrame:
    """Build and write the directed multigraph edge table; return it read back."""
    return VersionedTable(spark, table_path(spark, "entity_graph")).commit(entity_graph_edges(spark, base))


ENTITY_GRAPH_SQL = f"""WITH {VALID_CTE}
SELECT head AS src, relation, tail AS dst, count(*) AS n_records, min(asserted_at) AS first_asserted_at
FROM valid GROUP BY head, relation, tail"""

