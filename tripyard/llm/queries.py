"""Predefined corpus queries, each applying one operator to a full table in a data directory.

Queries that can be expressed in plain SQL are followed by the equivalent DuckDB statement.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import quality, toxicity
from tripyard.llm.decontamination import find_contamination
from tripyard.llm.mixing import mix_sources
from tripyard.llm.near_duplicates import MinHash, near_duplicate_groups
from tripyard.llm.repeats import remove_repeats
from tripyard.llm.settings import N_SHARDS, MIXTURE_CONFIG, URL_RULES, get_source_domain
from tripyard.llm.sharding import assign_shards
from tripyard.llm.url_filters import apply_url_rules
from tripyard.operators.relational import literal_table
from tripyard.sources.tables import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, pages or conversations."""
    return spark.read.parquet(get_table_path(data_dir, name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeats(docs, window=35)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s\s+|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS phrase
    FROM places
), starts AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    rules = literal_table(
        spark, URL_RULES, dict.fromkeys(("verdict", "host", "path"), "string")
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, site, prefix) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parsed AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark text, and summarize the matched items."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(*tables, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), tests AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width,
           unnest([words[s:s + 9] FOR s IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[s:s + width - 1] FOR s IN range(1, len(words) + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM tests) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + width)) AS place
    FROM windows JOIN tests USING (width, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
GROUP BY doc_id
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality with a co-trained classifier."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.co_train(docs, read_corpus_table(spark, data_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", "quality_score", "keep", "content_score", "metadata_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of each abuse subtype and of overall toxicity."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    chain = toxicity.train_chain(docs, labels, kinds=toxicity.ABUSE_SUBTYPE_KEYWORDS)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), chain).drop("text")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes, tokens and rows."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text)
    )
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    grouped = near_duplicate_groups(docs, MinHash(shingle_words=2, percent=80))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the default data mixture."""
    docs = read_corpus_table(spark, data_dir, "documents")
    mixed = mix_sources(
        docs.withColumn("domain", get_source_domain(F.col("source"))), MIXTURE_CONFIG
    )
    return mixed.select("doc_id", *MIXTURE_CONFIG.levels, "n_tokens", "epoch", "draw")
