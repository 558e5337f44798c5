"""Command-line interface with one subcommand per job. Exits with status 1 on a failed check or invalid input."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rankmill.jobs import (
    comparison,
    indexing,
    ingest,
    ranking,
    refresh,
    searching,
    serving,
    whatif,
)
from rankmill.jobs.updates import ArticleTable
from rankmill.operators.corpus.articles import parse_articles
from rankmill.operators.ranking.pagerank import RankOptions
from rankmill.operators.search.matching import HITS_PER_QUERY
from rankmill.operators.whatif.candidates import CandidateRules
from rankmill.plans.catalog import named_queries
from rankmill.runtime.scratch import release_scratch
from rankmill.runtime.session import build_session
from rankmill.sources import folders
from rankmill.sources.line_files import read_lines
from rankmill.sources.tables import SCHEMAS, write_table

Arguments = argparse.Namespace

# A command returns False if its check failed.
Command = Callable[[SparkSession, Arguments], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logger = logging.getLogger("rankmill")
    logger.addHandler(logging.StreamHandler(sys.stdout))
    logger.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        return run(spark, args)
    finally:
        release_scratch(spark)
        spark.stop()


def run(spark: SparkSession, args: Arguments) -> int:
    """Run a parsed command and return its exit status."""
    try:
        return 1 if args.command(spark, args) is False else 0
    except (ValueError, FileNotFoundError) as error:
        print(f"rankmill: {error}", file=sys.stderr)
        return 1


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="rankmill", description="Rank, index and search linked articles on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_args: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        command_parser.set_defaults(command=command)
        for path_arg in path_args:
            command_parser.add_argument(path_arg)
        return command_parser

    rank_parser, rules_parser, hits_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    rank_parser.add_argument(
        "--damping",
        type=float,
        default=RankOptions.damping,
        help="the chance of following a link",
    )
    rank_parser.add_argument(
        "--epsilon",
        type=float,
        default=RankOptions.epsilon,
        help="stop at this total change",
    )
    rank_parser.add_argument(
        "--max-iterations",
        type=int,
        default=RankOptions.max_iterations,
        help="or after these steps",
    )
    rules_parser.add_argument(
        "--budget",
        type=int,
        default=CandidateRules.budget,
        help="the most pages that may be added",
    )
    rules_parser.add_argument(
        "--first-id",
        type=int,
        default=CandidateRules.first_id,
        help="the first reserved id",
    )
    hits_parser.add_argument(
        "--hits", type=int, default=HITS_PER_QUERY, help="the most results per query"
    )

    subparser = add_command("ingest", _run_ingest)
    subparser.add_argument(
        "releases", nargs="+", help="folders with a manifest.json and their chunks"
    )
    subparser.add_argument("corpus")
    subparser.add_argument(
        "--extra",
        action="append",
        default=[],
        help="further JSON lines, published unchecked",
    )
    subparser = add_command(
        "rank", _run_rank, "articles", "output", parents=[rank_parser]
    )
    subparser.add_argument(
        "--graph-only", action="store_true", help="write graph/ and stop"
    )
    subparser.add_argument(
        "--checkpoint-dir", help="save progress here, and resume from what is saved"
    )
    subparser.add_argument(
        "--stop-after", type=int, help="pause after this step, to be resumed later"
    )
    add_command("index", _run_index, "articles", "ranks", "index")
    add_command("update-index", _run_update_index, "edits", "index")
    add_command("export-index", _run_export_index, "index", "export")
    add_command("load-index", _run_load_index, "export", "tables")
    add_command(
        "search", _run_search, "queries", "index", "results", parents=[hits_parser]
    )
    add_command("ask", _run_ask, "index", "query", parents=[hits_parser])
    add_command("run", _run_all, "articles", "queries", "output", parents=[rank_parser])
    add_command("store-articles", _run_store_articles, "articles", "table")
    add_command(
        "refresh",
        _run_refresh,
        "table",
        "index",
        "ranks",
        "edits",
        "queries",
        "output",
        parents=[rank_parser],
    )
    add_command("score", _run_score, "truth", "produced", "report")
    subparser = add_command("compare-ranks", _run_compare_ranks, "truth", "produced")
    subparser.add_argument(
        "--part", choices=["values", "order"], help="check only this; by default both"
    )
    add_command("compare-search", _run_compare_search, "truth", "produced")
    add_command("compare-graph", _run_compare_graph, "truth", "produced")
    add_command(
        "compare-counts",
        _run_compare_counts,
        "stats_truth",
        "log",
        "iterations_truth",
        "trace",
    )
    add_command("validate", _run_validate, "candidates", parents=[rules_parser])
    subparser = add_command(
        "whatif",
        _run_whatif,
        "articles",
        "candidates",
        "output",
        parents=[rank_parser, rules_parser],
    )
    subparser.add_argument(
        "--target", type=int, required=True, help="the id of the article to lift"
    )
    subparser.add_argument("--goal", type=int, help="the position hoped for")
    subparser = add_command("query", _run_query)
    subparser.add_argument(
        "name",
        choices=list(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    subparser.add_argument("data", help="a folder of Parquet tables")
    subparser.add_argument("output")
    return parser


def _run_ingest(spark: SparkSession, given: Arguments) -> bool:
    """Verify releases against their manifests and publish the valid ones as the corpus."""
    releases_df = ingest.run_ingest(
        spark, given.releases, given.extra, given.corpus
    ).releases
    statuses = dict(releases_df.select("release_id", "status").collect())
    for release_id, folder in enumerate(given.releases):
        print(f"{folder}\t{statuses.setdefault(release_id, 'no_manifest')}")
    return set(statuses.values()) == {"published"}


def _run_rank(spark: SparkSession, given: Arguments) -> None:
    """Write graph/, ranks/ and convergence/ for JSON-lines articles."""
    options = _build_rank_options(given)
    ranking.run_ranking(
        spark,
        given.articles,
        given.output,
        options,
        given.checkpoint_dir,
        given.graph_only,
        given.stop_after,
    )


def _run_index(spark: SparkSession, given: Arguments) -> None:
    """Build the search index from JSON-lines articles and their ranks."""
    indexing.run_indexing(spark, given.articles, given.ranks, given.index)


def _run_update_index(spark: SparkSession, given: Arguments) -> None:
    """Apply a Parquet table of edits to an existing index."""
    indexing.update_index(
        spark.read.schema(SCHEMAS["article_edits"]).parquet(given.edits), given.index
    )


def _run_export_index(spark: SparkSession, given: Arguments) -> None:
    """Write an index as tab-separated docs/ and postings/."""
    folders.check_no_overlap(spark, given.export, given.index)
    serving.export_index(indexing.open_index(spark, given.index), given.export)


def _run_load_index(spark: SparkSession, given: Arguments) -> None:
    """Load an exported index as the new version of the serving tables."""
    serving.load_serving_tables(spark, given.export, given.tables)


def _run_search(spark: SparkSession, given: Arguments) -> None:
    """Run the queries in a file, one per line, against an index or serving tables."""
    searching.run_search(spark, given.queries, given.index, given.results, given.hits)


def _run_ask(spark: SparkSession, given: Arguments) -> None:
    """Print the hits of one query."""
    _print_rows(searching.ask(spark, given.index, given.query, given.hits))


def _run_all(spark: SparkSession, given: Arguments) -> None:
    """Rank, index and search in one run."""
    searching.run_end_to_end(
        spark, given.articles, given.queries, given.output, _build_rank_options(given)
    )


def _run_store_articles(spark: SparkSession, given: Arguments) -> None:
    """Create the article table that edits are merged into, unless it exists."""
    folders.check_no_overlap(spark, given.table, given.articles)
    ArticleTable(spark, given.table).create(
        parse_articles(read_lines(spark, given.articles))
    )


def _run_refresh(spark: SparkSession, given: Arguments) -> None:
    """Apply edits to an article table and its index, recompute ranks, and run a file of queries."""
    paths = (
        given.table,
        given.index,
        given.ranks,
        given.edits,
        given.queries,
        given.output,
    )
    refresh.run_refresh(spark, *paths, _build_rank_options(given))


def _run_score(spark: SparkSession, given: Arguments) -> bool:
    """Run all checks on an output folder against a ground truth folder, and print the score."""
    return comparison.score_run(spark, given.truth, given.produced, given.report)


def _run_compare_ranks(spark: SparkSession, given: Arguments) -> bool:
    """Check a rank file against the ground truth."""
    return comparison.compare_ranks(
        spark,
        given.truth,
        given.produced,
        given.part != "order",
        given.part != "values",
    )


def _run_compare_search(spark: SparkSession, given: Arguments) -> bool:
    """Check search results against the ground truth."""
    return comparison.compare_search(spark, given.truth, given.produced)


def _run_compare_graph(spark: SparkSession, given: Arguments) -> bool:
    """Check a graph file against the ground truth."""
    return comparison.compare_graph(spark, given.truth, given.produced)


def _run_compare_counts(spark: SparkSession, given: Arguments) -> bool:
    """Check a ranking run's logged counts against the ground truth and its convergence trace."""
    return comparison.compare_counts(
        spark, given.stats_truth, given.log, given.iterations_truth, given.trace
    )


def _run_validate(spark: SparkSession, given: Arguments) -> bool:
    """Check a file of candidate pages against the rules."""
    return whatif.run_candidate_check(
        spark, given.candidates, CandidateRules(given.budget, given.first_id)
    )


def _run_whatif(spark: SparkSession, given: Arguments) -> bool:
    """Recompute ranks with candidate pages added, and print the target's change in position."""
    rules = CandidateRules(given.budget, given.first_id)
    options = _build_rank_options(given)
    result = whatif.run_whatif(
        spark,
        given.articles,
        given.candidates,
        given.target,
        given.output,
        given.goal,
        rules,
        options,
    ).first()
    print(
        f"TARGET {result.target_id}: position {result.position_before} -> {result.position_after} ({result.outcome})"
    )
    return result.outcome != "rejected"


def _run_query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query on a folder of Parquet tables, and write its rows as result/."""
    folders.check_no_overlap(spark, given.output, given.data)
    query = named_queries()[given.name]
    output_kwargs = (
        {"output": given.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    write_table(
        query(spark, given.data, **output_kwargs), folders.join(given.output, "result")
    ).show()


def _build_rank_options(given: Arguments) -> RankOptions:
    return RankOptions(given.damping, given.epsilon, given.max_iterations)


def _print_rows(df: DataFrame) -> None:
    for row in df.collect():
        print(*row, sep="\t")
