"""Jobs over entity descriptions and pair-text examples.

Each job takes (spark, base) and returns a DataFrame; ``*_SQL`` constants give
the same answer in DuckDB SQL where SQL can state it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.functions.keys import VALIDATION_BELOW, pair_hash
from edgewise.functions.text import pad_left, tokenize
from edgewise.operators import encoding as enc
from edgewise.operators import entity_text as et
from edgewise.operators import examples as ex
from edgewise.operators import triples as tr
from edgewise.plans.common import FEED_CTE, PATH_ELEMENT_SQL, load
from edgewise.session import fresh_path, table_path
from edgewise.sources import delimited
from edgewise.sources.store import VersionedTable

# DuckDB tokenizer of the same rule: lower case, 21 marks to spaces, split on space, drop empties.
TOKENS_SQL = ("list_filter(string_split(translate(lower({c}), '!\"#$%&()*+,-./:;<=>?@', '                     '), ' '), "
              "lambda x: x <> '')")


def _texts(spark: SparkSession, base: str) -> DataFrame:
    t = load(spark, base)
    return et.tag_kind(t.text("short"), t.text("long"))


TAGGED_TEXT_SQL = ("SELECT 'short' AS kind, entity, text FROM entity_text_short "
                   "UNION ALL SELECT 'long' AS kind, entity, text FROM entity_text_long")


def load_entity_text(spark: SparkSession, base: str) -> DataFrame:
    """Both description tables, tagged by kind, written partitioned by kind and read back."""
    schema = T.StructType([T.StructField("entity", T.StringType()), T.StructField("text", T.StringType()),
                           T.StructField("kind", T.StringType())])
    table = VersionedTable(spark, table_path(spark, "entity_text"))
    return table.commit(_texts(spark, base), ["kind"], schema).select("kind", "entity", "text")


LOAD_ENTITY_TEXT_SQL = TAGGED_TEXT_SQL


def entity_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every description row, repeats kept."""
    return et.entity_tokens(_texts(spark, base))


ENTITY_TOKENS_SQL = f"SELECT kind, entity, {TOKENS_SQL.format(c='text')} AS tokens FROM ({TAGGED_TEXT_SQL})"


def cleanse_entity_text(spark: SparkSession, base: str) -> DataFrame:
    """One normalised, non-blank description per kind and entity."""
    return et.cleanse_entity_text(_texts(spark, base))


_WS = "[ \\t\\r\\n" + chr(160) + "]"
CLEANSE_ENTITY_TEXT_SQL = f"""WITH n AS (
  SELECT kind, regexp_replace(entity, '^{_WS}+|{_WS}+$', '', 'g') AS entity,
         regexp_replace(regexp_replace(text, '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS text
  FROM ({TAGGED_TEXT_SQL})),
c AS (SELECT kind, entity, text, count(*) AS n FROM n WHERE text IS NOT NULL AND length(text) > 0 GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY kind, entity ORDER BY n DESC, length(text) DESC, text) AS rn,
             sum(n) OVER (PARTITION BY kind, entity) AS n_rows FROM c)
SELECT kind, entity, text, CAST(n_rows AS BIGINT) AS n_rows FROM r WHERE rn = 1"""


def entity_text_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Entities with two or more rows in one description table."""
    return et.text_conflicts(_texts(spark, base))


ENTITY_TEXT_CONFLICTS_SQL = f"""SELECT kind, entity, count(*) AS n_rows, count(DISTINCT text) AS n_distinct_texts,
  bool_or(text IS NULL) AS has_null FROM ({TAGGED_TEXT_SQL}) GROUP BY kind, entity HAVING count(*) >= 2"""


def text_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate length quantiles per kind (rank error well under 1%)."""
    return et.length_quantiles(_texts(spark, base))


def tsv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write long descriptions as tab-separated text with a header into a new folder; read them back."""
    path = fresh_path(spark, "entity_text_long_tsv")
    texts = load(spark, base).text("long").select("entity", "text")
    delimited.write_delimited(texts, path, sep="\t")
    schema = T.StructType([T.StructField("entity", T.StringType()), T.StructField("text", T.StringType())])
    return delimited.read_delimited(spark, path, schema, sep="\t")


# --- examples --------------------------------------------------------------------

def _triples(spark: SparkSession, base: str) -> DataFrame:
    return tr.feed_records(load(spark, base).kg_assertions, tr.TRIPLE_COLUMNS)


def short_examples(spark: SparkSession, base: str) -> DataFrame:
    return ex.prepare_examples(_triples(spark, base), load(spark, base).text("short"))


def long_examples(spark: SparkSession, base: str) -> DataFrame:
    return ex.prepare_examples(_triples(spark, base), load(spark, base).text("long"))


EXAMPLE_COLUMNS = ["edge_id", "head", "relation", "tail", "head_text", "tail_text", "joined_text", "domain"]


def _write_examples(spark: SparkSession, df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """Write an example table partitioned by domain as its new current version; read it back.

    Rows of one head stand together in its files, so that its text takes little room.
    """
    schema = T.StructType([T.StructField(c, df.schema[c].dataType) for c in columns if c != "domain"]
                          + [T.StructField("domain", T.StringType())])
    table = VersionedTable(spark, table_path(spark, name))
    return table.commit(df.select(*columns).sortWithinPartitions("domain", "head", "tail"), ["domain"], schema).select(*columns)


def prepare_short_examples(spark: SparkSession, base: str) -> DataFrame:
    """Short-text examples with domain index, written partitioned by domain."""
    indexes = ex.domain_indexes(_triples(spark, base), load(spark, base).text("short"))
    out = short_examples(spark, base).join(F.broadcast(indexes), "domain", "left")
    return _write_examples(spark, out, "short_examples", EXAMPLE_COLUMNS + ["domain_index"])


def _examples_sql(table: str) -> str:
    return f"""{FEED_CTE},
ex AS (SELECT f.edge_id, f.head, f.relation, f.tail, h.text AS head_text, t.text AS tail_text,
              h.text || ' ' || t.text AS joined_text, {PATH_ELEMENT_SQL.format(c='f.relation')} AS domain
       FROM feed f LEFT JOIN {table} h ON f.head = h.entity LEFT JOIN {table} t ON f.tail = t.entity)"""


PREPARE_SHORT_EXAMPLES_SQL = f"""WITH {_examples_sql('entity_text_short')},
idx AS (SELECT domain, row_number() OVER (ORDER BY count(*) DESC, domain) - 1 AS di FROM ex WHERE domain IS NOT NULL GROUP BY domain)
SELECT ex.*, CAST(idx.di AS INTEGER) AS domain_index FROM ex LEFT JOIN idx USING (domain)"""


def prepare_long_examples(spark: SparkSession, base: str) -> DataFrame:
    """Long-text examples, written partitioned by domain."""
    return _write_examples(spark, long_examples(spark, base), "long_examples", EXAMPLE_COLUMNS)


PREPARE_LONG_EXAMPLES_SQL = f"WITH {_examples_sql('entity_text_long')} SELECT * FROM ex"


def join_short_long_examples(spark: SparkSession, base: str) -> DataFrame:
    """Each short example with the long examples of the same pair, k x k on repeats."""
    t = load(spark, base)
    return ex.join_short_long(_triples(spark, base), t.text("short"), t.text("long"))


JOIN_SHORT_LONG_EXAMPLES_SQL = f"""WITH {_examples_sql('entity_text_short')},
{_examples_sql('entity_text_long').replace('ex AS', 'lx AS').replace(FEED_CTE + ',', '')}
SELECT ex.edge_id, ex.head, ex.relation, ex.tail, ex.joined_text, lx.edge_id AS long_edge_id, lx.joined_text AS long_joined_text
FROM ex LEFT JOIN lx ON ex.head = lx.head AND ex.tail = lx.tail"""


def preview_examples(spark: SparkSession, base: str) -> DataFrame:
    """The first 20 short examples in a fixed order."""
    return ex.preview(short_examples(spark, base), 20)


PREVIEW_EXAMPLES_SQL = f"""WITH {_examples_sql('entity_text_short')}
SELECT CAST(row_number() OVER (ORDER BY edge_id NULLS FIRST, head_text NULLS FIRST, tail_text NULLS FIRST) AS INTEGER) AS position,
       edge_id, head, relation, tail, joined_text
FROM ex ORDER BY edge_id NULLS FIRST, head_text NULLS FIRST, tail_text NULLS FIRST LIMIT 20"""


def domain_example_counts(spark: SparkSession, base: str) -> DataFrame:
    """Examples with both long texts per domain, rarest first (null group last among ties)."""
    usable = long_examples(spark, base).where(F.col("head_text").isNotNull() & F.col("tail_text").isNotNull())
    counts = usable.groupBy("domain").agg(F.count("*").alias("n_examples"))
    w = Window.orderBy(F.asc("n_examples"), F.asc_nulls_last("domain"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


DOMAIN_EXAMPLE_COUNTS_SQL = f"""WITH {_examples_sql('entity_text_long')}
SELECT domain, count(*) AS n_examples, CAST(row_number() OVER (ORDER BY count(*), domain NULLS LAST) AS INTEGER) AS rank
FROM ex WHERE head_text IS NOT NULL AND tail_text IS NOT NULL GROUP BY domain"""


# --- vocabulary and encoding -------------------------------------------------------

def training_triples(triples: DataFrame) -> DataFrame:
    return triples.where(pair_hash("head", "tail") >= VALIDATION_BELOW)


def vocabulary(spark: SparkSession, base: str, kind: str = "short", max_words: int = enc.MAX_WORDS) -> DataFrame:
    counts = enc.token_counts(training_triples(_triples(spark, base)), load(spark, base).text(kind))
    return enc.fit_vocabulary(counts, max_words)


def text_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Capped vocabulary of training pair text, ranked by total occurrences."""
    return vocabulary(spark, base).select("token", "n", "token_id")


_HASH_SQL = "CAST(('0x' || substr(md5('42|' || coalesce({h}, '') || '|' || coalesce({t}, '')), 1, 8)) AS UBIGINT)"
TEXT_VOCABULARY_SQL = f"""WITH {_examples_sql('entity_text_short')},
tok AS (SELECT unnest({TOKENS_SQL.format(c='joined_text')}) AS token FROM ex
        WHERE joined_text IS NOT NULL AND {_HASH_SQL.format(h='head', t='tail')} >= 1546188227),
c AS (SELECT token, count(*) AS n FROM tok GROUP BY token),
r AS (SELECT token, n, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS token_id FROM c)
SELECT * FROM r WHERE token_id < 100000"""


def encoded_examples(spark: SparkSession, base: str) -> DataFrame:
    """Short examples with the vocabulary ids of their pair text, in order.

    Each distinct description is encoded once; the ids reach every text row
    through an equi-join on (entity, text) and then every edge through the
    usual entity lookups.
    """
    texts = load(spark, base).text("short")
    encoded = enc.encode_texts(texts, vocabulary(spark, base))
    with_ids = texts.join(encoded, ["entity", "text"], "left")
    h = with_ids.select(F.col("entity").alias("_he"), F.col("text").alias("head_text"), F.col("ids").alias("_hi"))
    t = with_ids.select(F.col("entity").alias("_te"), F.col("text").alias("tail_text"), F.col("ids").alias("_ti"))
    trip = _triples(spark, base).select("edge_id", "head", "tail")
    j = trip.join(h, trip["head"] == h["_he"], "left")
    j = j.join(t, j["tail"] == t["_te"], "left")
    ids = (F.when(F.col("head_text").isNotNull() & F.col("tail_text").isNotNull(), F.concat("_hi", "_ti"))
           .otherwise(F.array().cast("array<int>")))
    return j.select("edge_id", "head_text", "tail_text", ids.alias("ids"))


def encoded_pair_text(spark: SparkSession, base: str) -> DataFrame:
    """Every short example's pair text as vocabulary ids in text order."""
    return encoded_examples(spark, base)


ENCODED_PAIR_TEXT_SQL = f"""{TEXT_VOCABULARY_SQL.replace('SELECT * FROM r WHERE token_id < 100000', '')},
voc AS (SELECT map_from_entries(list(struct_pack(k := token, v := token_id))) AS m FROM r WHERE token_id < 100000)
SELECT edge_id, head_text, tail_text,
  CASE WHEN joined_text IS NULL THEN []::INTEGER[] ELSE
    list_filter(list_transform({TOKENS_SQL.format(c='joined_text')}, lambda x: map_extract_value(voc.m, x)), lambda y: y IS NOT NULL)::INTEGER[] END AS ids
FROM ex, voc"""


def padded_token_ids(spark: SparkSession, base: str, n: int = 128) -> DataFrame:
    """Encoded examples padded on the left, or cut to their last ``n`` ids."""
    return encoded_examples(spark, base).select("edge_id", "head_text", "tail_text", pad_left("ids", n).alias("padded"))


PADDED_TOKEN_IDS_SQL = f"""WITH e AS ({ENCODED_PAIR_TEXT_SQL})
SELECT edge_id, head_text, tail_text,
  CASE WHEN len(ids) >= 128 THEN ids[len(ids) - 127:]
       ELSE list_concat(list_transform(range(128 - len(ids)), lambda x: 0)::INTEGER[], ids) END AS padded
FROM e"""


# --- weak labels ---------------------------------------------------------------------

def weak_label_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Majority vote of keyword rules over both entities' short text; null on a tie or no vote.

    Votes are counted once per entity (text rows joined to the small, fixed
    rule table) and then added per pair, so a description is tokenised once
    however many pairs name its entity.
    """
    t = load(spark, base)
    rules = (t.keyword_rules.select(F.lower(F.regexp_replace("keyword", "^\\s+|\\s+$", "")).alias("token"), "domain")
             .where(F.col("token").isNotNull() & (F.length("token") > 0)).distinct())
    toks = t.text("short").select("entity", F.explode(tokenize("text")).alias("token"))
    votes = toks.join(rules, "token").groupBy("entity", "domain").agg(F.count("*").alias("v"))
    pairs = t.holdout_pairs.select("pair_id", "head", "tail")
    hv = pairs.join(votes.withColumnRenamed("entity", "head"), "head").select("pair_id", "domain", "v")
    tv = (pairs.where(~F.col("tail").eqNullSafe(F.col("head")))
          .join(votes.withColumnRenamed("entity", "tail"), "tail").select("pair_id", "domain", "v"))
    per = hv.unionByName(tv).groupBy("pair_id", "domain").agg(F.sum("v").alias("v"))
    best = per.groupBy("pair_id").agg(F.max("v").alias("top"), F.collect_list(F.struct("v", "domain")).alias("_c"))
    winners = F.filter("_c", lambda c: c["v"] == F.col("top"))
    decided = best.select("pair_id", F.when(F.size(winners) == 1, winners[0]["domain"]).alias("weak_domain"),
                          F.col("top").alias("n_votes"))
    return (pairs.select("pair_id").join(decided, "pair_id", "left")
            .select("pair_id", "weak_domain", F.coalesce("n_votes", F.lit(0)).cast("long").alias("n_votes")))


WEAK_LABEL_PAIRS_SQL = f"""WITH rules AS (SELECT DISTINCT lower(trim(keyword)) AS token, domain FROM keyword_rules
                WHERE keyword IS NOT NULL AND length(trim(keyword)) > 0),
toks AS (SELECT entity, unnest({TOKENS_SQL.format(c='text')}) AS token FROM entity_text_short),
votes AS (SELECT entity, domain, count(*) AS v FROM toks JOIN rules USING (token) GROUP BY entity, domain),
per AS (SELECT p.pair_id, v.domain, sum(v.v) AS v FROM holdout_pairs p JOIN votes v
          ON v.entity = p.head OR (v.entity = p.tail AND p.tail IS DISTINCT FROM p.head) GROUP BY p.pair_id, v.domain),
r AS (SELECT pair_id, domain, v, max(v) OVER (PARTITION BY pair_id) AS top,
             count(*) FILTER (WHERE TRUE) OVER (PARTITION BY pair_id, v) AS k FROM per)
SELECT p.pair_id, max(CASE WHEN r.v = r.top AND r.k = 1 THEN r.domain END) AS weak_domain,
       CAST(coalesce(max(r.top), 0) AS BIGINT) AS n_votes
FROM holdout_pairs p LEFT JOIN r ON p.pair_id = r.pair_id GROUP BY p.pair_id"""


TSV_ROUND_TRIP_SQL = "SELECT entity, text FROM entity_text_long"
