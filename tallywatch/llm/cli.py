"""Apply one corpus operator to a folder of Parquet tables, and write its whole result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tallywatch.llm import queries
from tallywatch.session import build_session

COMMANDS = (
    queries.html_extraction,
    queries.language_id,
    queries.quality_scores,
    queries.exact_dedup,
    queries.near_dedup,
    queries.substring_dedup,
    queries.fingerprints,
    queries.source_mix,
    queries.chat_perspectives,
    queries.sentencepiece_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. If the output directory already exists, fail without modifying it."""
    parser = ArgumentParser(prog="tallywatch.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="folder of tables"
        )
        subparser.add_argument(
            "--output", required=True, metavar="PATH", help="new Parquet folder"
        )
        subparser.set_defaults(run=command)
    args = parser.parse_args(argv)
    spark = build_session(f"tallywatch {args.run.__name__}")
    args.run(spark, args.data).write.parquet(args.output)
