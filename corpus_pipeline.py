"""Build training shards from raw documents: filter toxicity, deduplicate, decontaminate and mix."""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tripyard.files import RunScopedFolder
from tripyard.llm import stages
from tripyard.llm.queries import read_corpus_table
from tripyard.llm.sharding import write_shards
from tripyard.scratch import scratch_scope, get_checkpoint_dir
from tripyard.session import build_session

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("mixing", stages.mix_to_recipe),
    ("sharding", stages.pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return them with shard and slot assignments.

    Each stage's output is checkpointed to shared storage, so losing an executor recomputes at most
    one stage. A stage's input checkpoint and scratch data are deleted once it completes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = RunScopedFolder(
            spark, get_checkpoint_dir(spark), f"tripyard-{name}-"
        )
        checkpoint.create_until_exit()
        with scratch_scope():
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(f"{checkpoint.path}/documents")
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = spark.read.schema(output_df.schema).parquet(
            f"{checkpoint.path}/documents"
        )
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data), args.out)
