"""Convert raw documents into packed training sequences.

spark-submit --py-files basinscope.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from basinscope.llm import stages
from basinscope.llm.tables import read_table
from basinscope.session import build_session
from basinscope.sources.scratch import materialize

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.cut_repeated_lines),
    ("near_duplicates", stages.keep_one_of_near_copies),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `input_dir`, materializing each stage's output as Parquet."""
    docs_df = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
    return docs_df


def main() -> None:
    """Run the pipeline and write the packed output as Parquet."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
