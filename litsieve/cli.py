"""Command-line interface for the jobs. See `python -m litsieve <command> --help`."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from litsieve.encoders import (
    DEFAULT_MODEL,
    Encoder,
    HashingEncoder,
    SentenceModelEncoder,
)
from litsieve.functions.records import PAPER_ID_DIGITS
from litsieve.jobs import corpus, embedding, fulltext, ingest, review, search
from litsieve.operators.corpus import DEFAULT_KEYWORDS
from litsieve.operators.search import TOP_HITS
from litsieve.session import build_session
from litsieve.sources.store import Store
from litsieve.sources.works import scan_works
from litsieve.streaming.corpus import read_current_corpus, stream_corpus
from litsieve.streaming.works import read_current_works, stream_works

HASHING_MODEL = "hashing"

ARGUMENTS = {
    "store": {"help": "folder that holds the review's tables"},
    "dump": {"help": "folder of *.json.gz shards"},
    "works": {"help": "folder of Parquet works"},
    "exports": {"help": "a CSV export or a folder of them"},
    "pdfs": {"help": "the full-text folder"},
    "question": {"help": "a question in plain text"},
    "name": {
        "help": "a module and function in litsieve.plans, such as corpus.corpus_funnel"
    },
    "tables": {"help": "folder of <name>.parquet input tables"},
    "--interval": {
        "help": "keep running and look for new shards this often, such as '5 minutes'"
    },
    "--table": {
        "default": "papers",
        "help": "name of the corpus or bibliography table",
    },
    "--keywords": {
        "nargs": "*",
        "default": DEFAULT_KEYWORDS,
        "help": "all of these must match",
    },
    "--id-digits": {
        "type": int,
        "default": PAPER_ID_DIGITS,
        "help": "length of paper ids",
    },
    "--model": {
        "default": DEFAULT_MODEL,
        "help": f"a sentence-transformers model, or '{HASHING_MODEL}' to match words without one",
    },
    "--further-fields": {
        "nargs": "*",
        "help": "keep these fields too, and all nested fields",
    },
    "--key": {"help": "column that identifies an entry"},
    "--abstract": {"help": "column that holds the abstract"},
    "--rows-per-file": {"type": int, "default": ingest.ROWS_PER_FILE},
    "--rows-per-group": {"type": int, "default": ingest.ROWS_PER_GROUP},
    "--flatten-authors": {
        "action": "store_true",
        "help": "give the first four authors columns",
    },
    "--top": {
        "type": int,
        "default": TOP_HITS,
        "help": "hits to print; all are stored",
    },
}

COMMANDS = {
    "check-dump": ("list what each file of a dump holds", "store dump"),
    "ingest": (
        "load a dump into Parquet works",
        "dump works --rows-per-file --rows-per-group --flatten-authors --further-fields",
    ),
    "upsert": ("merge a newer dump into a stored copy of works", "store works dump"),
    "corpus": (
        "select a corpus by keywords",
        "store works --keywords --table --id-digits",
    ),
    "embed": ("encode a table's abstracts", "store --table --model --key --abstract"),
    "embed-missing": (
        "encode the papers that lack a usable vector",
        "store --table --model",
    ),
    "bibliography": (
        "import and encode CSV exports",
        "store exports --table --model --key --abstract",
    ),
    "search": (
        "rank a corpus against a question",
        "store question --table --model --top",
    ),
    "reading-list": (
        "list a question's best hits that have a PDF",
        "store question pdfs --table --model",
    ),
    "missing-fulltext": ("list the papers that have no PDF yet", "store pdfs --table"),
    "review": (
        "go from a dump to ranked papers",
        "store dump question --keywords --table --model --top",
    ),
    "follow-works": (
        "take in new shards, keeping each DOI's latest",
        "store dump --interval",
    ),
    "follow-corpus": (
        "take in new shards, keeping a corpus and its vectors current",
        "store dump --keywords --model --interval",
    ),
    "query": ("run a ready-made query and store its result", "store name tables"),
}

DEFAULTS = {
    "embed": {"key": "uuid", "abstract": "abstract"},
    "bibliography": {
        "table": "bibliography",
        "key": "Key",
        "abstract": "Abstract Note",
    },
}


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its arguments."""
    parser = argparse.ArgumentParser(
        prog="litsieve", description="Literature reviews on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (help_text, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
        subparser.set_defaults(**DEFAULTS.get(name, {}))
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a command and return the table it wrote."""
    if args.command == "ingest":
        row_limits = args.rows_per_file, args.rows_per_group
        options = {
            "flatten_authors": args.flatten_authors,
            "further_fields": args.further_fields,
        }
        return ingest.ingest_works(spark, args.dump, args.works, *row_limits, **options)
    store = Store(spark, args.store)
    match args.command:
        case "check-dump":
            return ingest.check_dump(store, args.dump)
        case "upsert":
            return ingest.upsert_works(
                store, args.dump, initial=scan_works(spark, args.works)
            )
        case "corpus":
            output_args = store, args.table, args.id_digits
            return corpus.build_corpus(spark, args.works, args.keywords, *output_args)
        case "embed":
            columns = args.key, args.abstract
            return embedding.embed_abstracts(
                store, args.table, _create_encoder(args), *columns
            )
        case "embed-missing":
            return embedding.embed_missing(store, args.table, _create_encoder(args))
        case "bibliography":
            embedding_args = _create_encoder(args), args.key, args.abstract
            return embedding.embed_bibliography(
                store, args.exports, args.table, *embedding_args
            )
        case "reading-list":
            return search.reading_list(
                store, args.table, args.question, _create_encoder(args), args.pdfs
            )
        case "missing-fulltext":
            return fulltext.missing_fulltext(store, store.read(args.table), args.pdfs)
        case "follow-works":
            stream_works(store, args.dump, interval=args.interval).awaitTermination()
            return read_current_works(store)
        case "follow-corpus":
            corpus_args = args.keywords, _create_encoder(args)
            stream_corpus(
                store, args.dump, *corpus_args, interval=args.interval
            ).awaitTermination()
            return read_current_corpus(store)
        case "query":
            query = pkgutil.resolve_name(f"litsieve.plans.{args.name}")
            return store.replace(query.__name__, query(spark, args.tables))
        case "search":
            ranking = search.search(
                store, args.table, args.question, _create_encoder(args)
            )
        case "review":
            review_args = args.keywords, _create_encoder(args), args.question
            ranking = review.review_from_dump(
                store, args.dump, *review_args, args.table
            )
    return store.replace(f"{args.table}_ranking", ranking)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its top hits or row count."""
    args = parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("litsieve").setLevel(logging.INFO)
    result = run(build_session(), args)
    if "top" in args:
        result.orderBy("rank").show(args.top, truncate=70)
    else:
        print(f"{result.count():,} rows")


def _create_encoder(args: argparse.Namespace) -> Encoder:
    return (
        HashingEncoder()
        if args.model == HASHING_MODEL
        else SentenceModelEncoder(args.model)
    )
