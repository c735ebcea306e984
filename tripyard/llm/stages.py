"""Pipeline stages that turn raw documents into training shards.

Each stage takes a Spark session, the output of the previous stage and the data directory containing
`labels` and `benchmark`. All but the last preserve the input columns. Null, empty and duplicate
rows are handled by the underlying operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.decontamination import decontaminate
from tripyard.llm.frames import AliasedInput
from tripyard.llm.mixing import mix_sources
from tripyard.llm.near_duplicates import MinHash, drop_near_duplicates
from tripyard.llm.queries import read_corpus_table
from tripyard.llm.settings import N_SHARDS, MIXTURE_CONFIG, get_source_domain
from tripyard.llm.sharding import assign_shards
from tripyard.llm.toxicity import ABUSE_SUBTYPE_KEYWORDS, filter_toxic_docs, train_chain


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier chain on the labels and drop toxic documents. Texts with no words are kept."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return filter_toxic_docs(
        docs, train_chain(docs, labels, kinds=ABUSE_SUBTYPE_KEYWORDS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of documents sharing 80% of their five-word shingles.

    Texts with no words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or all of a shorter item."""
    return decontaminate(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )


def mix_to_recipe(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to `MIXTURE_CONFIG`, with one row per sampled copy. Texts with no words are dropped."""
    aliased = AliasedInput(docs)
    required_columns = {
        name: aliased[name] for name in ("doc_id", "text", "lang", "source")
    }
    with_domain = aliased.rows.withColumns(
        required_columns | {"domain": get_source_domain(aliased["source"])}
    )
    return aliased.restore(mix_sources(with_domain, MIXTURE_CONFIG))


def pack_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign a `shard` and a `slot` to every row, including duplicates."""
    return assign_shards(docs, N_SHARDS)
