"""Run a corpus report on a directory of input tables. Spark settings come from spark-submit."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapeloom.llm import queries
from tapeloom.sources.scratch import scratch_scope

REPORTS = {
    name.removesuffix("_query"): report
    for name, report in vars(queries).items()
    if name.endswith("_query")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tapeloom.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:20}{report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of input tables, each called TABLE.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    with scratch_scope():
        REPORTS[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
