"""Run a corpus query: ``python -m tunemill.llm <query> --data <folder> [--out <folder>]``."""

from __future__ import annotations

from argparse import ArgumentParser

from tunemill.directory import get_domain_queries
from tunemill.session import get_or_create_session
from tunemill.sources.scratch import release_scratch


def main() -> None:
    """Run a query and write the result as Parquet, or preview it if ``--out`` is not set."""
    queries = get_domain_queries("llm")
    parser = ArgumentParser(
        prog="tunemill.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("query", choices=queries)
    parser.add_argument("--data", required=True, help="a folder of corpus tables")
    parser.add_argument("--out", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    spark = get_or_create_session()
    try:
        result_df = queries[args.query](spark, args.data)
        if args.out:
            result_df.write.parquet(args.out)
        else:
            result_df.show(truncate=40)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
