"""Run a corpus job on a directory of tables and write the result as Parquet."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from basinscope.llm import queries
from basinscope.llm.chat_format import format_chats, gather_turns, render_turns
from basinscope.llm.tables import read_table
from basinscope.session import build_session


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text with its loss mask."""
    return render_turns(
        gather_turns(read_table(spark, data_dir, "conversations"))
    ).drop("turns")


def formatted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each JSON Lines record, in any supported chat format, as a single training text with its loss mask."""
    return format_chats(spark.read.text(data_dir).toDF("record")).drop("turns")


JOBS = (
    queries.url_verdicts,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.repeated_substrings,
    queries.nearest_embeddings,
    formatted_conversations,
    formatted_records,
    queries.token_digests,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="basinscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basinscope").setLevel(logging.INFO)
    args.job(spark or build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
