"""Run a corpus query over a data folder, and print or save its result."""

import argparse
from collections.abc import Sequence

from wordtide.llm import queries
from wordtide.session import build_session
from wordtide.sinks.console import print_records

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_main_texts,
        queries.document_languages,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.exact_copies,
        queries.near_copy_components,
        queries.sampled_pieces,
        queries.conversation_digests,
        queries.packed_documents,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m wordtide.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    arguments = parser.parse_args(argv)
    result_df = QUERIES[arguments.query](build_session(), arguments.data)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        print_records(result_df)


if __name__ == "__main__":
    main()
