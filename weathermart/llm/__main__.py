"""Run one corpus operator over a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from weathermart.llm import queries
from weathermart.session import build_session
from weathermart.sources.sinks import sink_parquet

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.repeated_lines,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.license_labels,
        queries.pseudonymised_documents,
        queries.formatted_chats,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="weathermart.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder of the corpus's Parquet tables"
    )
    parser.add_argument("--output", required=True, help="where to write the result")
    args = parser.parse_args(argv)
    spark = build_session(f"weathermart {args.name}")
    query = QUERIES[args.name]
    if query is queries.pseudonymised_documents and not spark.conf.get(
        queries.SECRET_SETTING, ""
    ):
        parser.error(
            f"set {queries.SECRET_SETTING}: anyone can test guesses under the default key"
        )
    sink_parquet(query(spark, args.data), args.output)


if __name__ == "__main__":
    main()
