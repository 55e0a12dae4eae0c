"""Command-line interface: ``python -m ranksmith COMMAND ...``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ranksmith.errors import RanksmithError
from ranksmith.jobs import classification, merges, regression, text, wiki
from ranksmith.operators.classification.evaluation import MODELS
from ranksmith.plans.catalog import discover_queries
from ranksmith.runtime.session import build_session, session_settings
from ranksmith.sources.output_folder import publish_table
from ranksmith.sources.text_files import DECOMPRESS_SETTING
from ranksmith.streaming import commands as streams


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a directory of Parquet tables."""
    result = discover_queries()[name](spark, data_dir)
    return result if output is None else publish_table(result, output)


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "word-count": text.count_words,
    "term-frequency": text.weigh_term_frequencies,
    "tfidf": text.weigh_tfidf,
    "search": text.search_folder,
    "ingest-corpus": text.ingest_corpus,
    "build-index": text.build_index,
    "search-index": text.search_index,
    "ingest-pages": wiki.ingest_pages,
    "backlinks": wiki.index_backlinks,
    "pagerank": wiki.rank_pages,
    "pagerank-resumable": wiki.rank_pages_resumably,
    "ingest-xy": regression.ingest_xy,
    "regression": regression.fit_files,
    "ingest-applications": classification.ingest_applications,
    "compare-classifiers": classification.compare_models,
    "train-classifier": classification.train_model,
    "score-applications": classification.score_table,
    "merge-documents": merges.merge_documents,
    "merge-edits": merges.merge_edits,
    "merge-updates": merges.merge_updates,
    "stream-terms": streams.follow_terms,
    "stream-answers": streams.answer_requests,
    "stream-alerts": streams.raise_alerts,
    "stream-query-words": streams.count_query_words,
    "stream-backlinks": streams.count_backlinks,
    "stream-regression": streams.fit_months,
    "stream-training": streams.learn_updates,
    "stream-scoring": streams.score_updates,
    "query": run_query,
}

# Commands that print their full result to stdout, mapped to the columns to sort it by.
_REPORT_SORT_COLUMNS = {
    "ingest-xy": ["dataset", "i"],
    "regression": ["dataset", "i"],
    "compare-classifiers": ["model"],
    "query": [],
    **{command: [] for command in COMMANDS if command.startswith("stream-")},
}

# CLI arguments come from each job's signature: required parameters are positional, the rest are options.
_ARGUMENTS = {
    "source": {"help": "the input file or folder"},
    "output": {"help": "the output folder"},
    "index": {"help": "the folder of the stored index"},
    "work": {"help": "the folder in which progress is saved"},
    "store": {"help": "the folder of the tables that are kept current"},
    "model": {"help": "the folder of the saved model"},
    "feed": {"help": "the folder in which Parquet files of events land"},
    "changes": {"help": "a Parquet table of changes"},
    "corpus": {"help": "a Parquet table as written by ingest-corpus"},
    "pages": {"help": "a Parquet table as written by ingest-pages"},
    "applications": {"help": "a Parquet table of applications"},
    "queries": {"help": "a Parquet table of query_id and query_text"},
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
    "form": {
        "choices": list(MODELS),
        "help": "the form of Naive Bayes (default: %(default)s)",
    },
    "data_dir": {"help": "the folder of Parquet tables"},
    "name": {
        "help": "the query, from the list below",
        "metavar": "name",
        "choices": discover_queries(),
    },
    "query": {"help": "the words to search for, separated by spaces"},
    "keep_case": {"action": "store_true", "help": "do not lower-case the terms"},
    "idf": {
        "choices": ["floor", "exact"],
        "help": "how N is divided by df (default: %(default)s)",
    },
    "replace": {
        "action": "store_true",
        "help": "set an earlier result aside instead of refusing to run",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on malformed input instead of quarantining it",
    },
    "steps": {
        "type": int,
        "help": "the number of PageRank steps (default: %(default)s)",
    },
    "damping": {
        "type": float,
        "help": "the share of rank that links pass on (default: %(default)s)",
    },
    "smoothing": {
        "type": float,
        "help": "what is added to every count; m / 2 gives an m-estimate (default: 1)",
    },
    "page_size": {"type": int, "help": "the most sources on one line (default: all)"},
    "stop_after": {"type": int, "help": "stop once this step is saved"},
    "sample": {
        "type": int,
        "help": "use a repeatable sample of this many records instead of all",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    spark = SparkSession.getActiveSession() or build_session(f"ranksmith {command}")
    try:
        with session_settings(
            spark, {DECOMPRESS_SETTING: True} if args.pop("decompress") else {}
        ):
            result = COMMANDS[command](spark, **args)
    except RanksmithError as error:
        print(f"ranksmith {command}: {error}", file=sys.stderr)
        return 1
    if command in _REPORT_SORT_COLUMNS:
        sort_columns = _REPORT_SORT_COLUMNS[command]
        print(*result.columns, sep="\t")
        for row in (
            result.orderBy(*sort_columns) if sort_columns else result
        ).toLocalIterator():
            print(*row, sep="\t")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ranksmith", description=_get_doc_summary(sys.modules[__package__])
    )
    parser.add_argument(
        "--decompress",
        action="store_true",
        help="unpack input files named like x.gz or x.bz2",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            command,
            help=_get_doc_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job).replace("``", ""),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **_ARGUMENTS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_ARGUMENTS[name],
                )
        if job is run_query:
            subparser.epilog = "\n".join(
                f"{name}\n    {_get_doc_summary(query)}"
                for name, query in discover_queries().items()
            )
    return parser


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
