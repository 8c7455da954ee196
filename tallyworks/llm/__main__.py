"""Apply one corpus operator to the tables in a data folder and publish its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyworks.llm import queries
from tallyworks.session import build_session
from tallyworks.sources.results import publish

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyworks.llm", description=__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("output", help="the folder to publish the result in")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"tallyworks {args.name}")
    print(
        publish(
            args.output, {args.name: QUERIES[args.name](spark, args.data)}
        ).location(args.name)
    )


if __name__ == "__main__":
    main()
