"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents."""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedlens.filesystem import Folder
from feedlens.llm import stages
from feedlens.llm.tables import read_table
from feedlens.session import build_session
from feedlens.workspace import materialize_with_cleanup

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_common_lines),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is materialized as Parquet in the cluster's shared directory and read by
    the next stage, so losing an executor only forces recomputation within the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    Folder(spark, args.output).require_absent()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
