"""Run a named corpus query over a folder of tables, and store its result under its name."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crmloom.llm import queries
from crmloom.sources.tables import TableFolder

QUERIES = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.archived_pages,
    queries.token_counts,
    queries.spelling_variants,
    queries.phrase_collocations,
    queries.piece_round_trips,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and print the path of its output table."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="python -m crmloom.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder of the output tables")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName("crmloom")
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )
    table = TableFolder(spark, args.output).table(args.query)
    table.replace(queries_by_name[args.query](spark, args.data))
    print(table.path)


if __name__ == "__main__":
    main()
