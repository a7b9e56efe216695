"""Build a training mixture from raw documents.

    python corpus_pipeline.py /data/corpus /out/mixture

Each stage reads the previous stage's full output from a Parquet checkpoint under
``spark.checkpoint.dir``, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import tempfile
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from shelfworks.llm import stages
from shelfworks.llm.blocks import stored
from shelfworks.llm.jobs import Folder, read_table
from shelfworks.session import build_session
from shelfworks.sources.scratch import cleaned_up, set_local_checkpoint_folder

# Fallback for local sessions without spark.checkpoint.dir; clusters must set it explicitly.
set_local_checkpoint_folder(tempfile.gettempdir())

STAGES = [
    ("quality_rules", stages.keep_sound),
    ("near_duplicates", stages.keep_one_per_group),
    ("decontamination", stages.drop_contaminated),
    ("personal_data", stages.redact),
    ("mixing", stages.mix),
]


def run(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Filter, deduplicate, decontaminate, redact and mix the documents in the input folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "output", help="a new folder for the mixture, in training order"
    )
    parser.add_argument(
        "--work-dir", help="for intermediate tables; default: spark.checkpoint.dir"
    )
    args = parser.parse_args()
    spark = build_session(
        {"spark.checkpoint.dir": args.work_dir} if args.work_dir else None
    )
    with cleaned_up(spark):
        run(spark, args.folder).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
