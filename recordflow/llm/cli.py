"""CLI for the corpus operators. Each command reads Parquet tables or WARC files and writes a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.cli.common import add_subcommand, print_json_report
from recordflow.llm import language_model, packing, token_counts, warc
from recordflow.llm.decontamination import drop_contaminated
from recordflow.llm.document_classifier import train_classifier
from recordflow.llm.jaccard_join import similar_groups
from recordflow.llm.line_dedup import remove_repeated_lines
from recordflow.llm.neighbours import nearest_neighbours
from recordflow.llm.pii import train_detector
from recordflow.llm.prefix_blocks import Similarity
from recordflow.llm.quality import score_quality, extract_host_and_path
from recordflow.llm.queries import get_site_columns, get_defect_labels
from recordflow.llm.token_ids import tokenize_into_pieces
from recordflow.sinks.files import FileSet


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the selected command. Pass cluster settings to `spark-submit`."""
    parser = ArgumentParser(
        prog="recordflow.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    path_parser = ArgumentParser(add_help=False)
    path_parser.add_argument("input", help="location of the input")
    path_parser.add_argument("output", help="location of the new folder")

    def add_command(handler) -> ArgumentParser:
        return add_subcommand(subparsers, handler, path_parser)

    for handler in (mask, write_warc, read_warc):
        add_command(handler)
    add_command(count_tokens).add_argument(
        "--model", required=True, help="sentence-piece BPE model file"
    )
    add_command(dedup_lines).add_argument("--min-documents", type=int, default=5)
    add_command(decontaminate).add_argument(
        "--benchmark", required=True, help="table of item_id and text"
    )
    add_command(train_model).add_argument("--order", type=int, default=3)
    add_command(score).add_argument(
        "--model", required=True, help="folder that train-model wrote"
    )

    subparser = add_command(pack)
    subparser.add_argument(
        "--tokenizer", required=True, help="JSON file of the tokenizers library"
    )
    subparser.add_argument(
        "--length", type=int, default=2048, help="tokens per sequence"
    )
    subparser.add_argument(
        "--end-id", type=int, default=0, help="token that ends each document"
    )
    subparser = add_command(judge)
    subparser.add_argument(
        "--labels", required=True, help="table of doc_id, quality and toxic"
    )
    subparser.add_argument(
        "--url", help="column that gives host and path; by default source and lang do"
    )
    subparser = add_command(find_similar)
    subparser.add_argument("--shingle-words", type=int, default=5)
    subparser.add_argument(
        "--percent", type=int, default=80, help="least Jaccard similarity"
    )
    subparser.add_argument("--count-links", action="store_true")
    subparser = add_command(neighbours)
    subparser.add_argument(
        "--queries", help="table of vec_id and embedding; by default the input"
    )
    subparser.add_argument("-k", type=int, default=20)

    args = parser.parse_args(argv)
    args.command(args)


def pack(args: Namespace) -> None:
    """Pack documents into training sequences of token ids."""
    docs = _read_table(args.input)
    pieces = tokenize_into_pieces(docs, args.tokenizer, args.length, args.end_id)
    _write_and_report(
        packing.assemble_sequences(
            packing.pack_best_fit(
                pieces, packing.compute_stream_count(docs), args.length
            )
        ),
        args,
    )


def mask(args: Namespace) -> None:
    """Mask PII in documents and report the estimated reliability of each labeler."""
    docs = _read_table(args.input)
    detector = train_detector(docs)
    _write_and_report(
        detector.find(docs, with_masked_text=True),
        args,
        reliabilities=detector.reliabilities(),
    )


def neighbours(args: Namespace) -> None:
    """Find the top-k embeddings by inner product for each query."""
    _write_and_report(
        nearest_neighbours(
            _read_table(args.input), _read_table(args.queries or args.input), args.k
        ),
        args,
    )


def write_warc(args: Namespace) -> None:
    """Write a table of pages as WARC files."""
    warc.write_archive(_read_table(args.input), args.output)
    print_json_report(location=args.output)


def read_warc(args: Namespace) -> None:
    """Read a directory of WARC files into a table of reassembled records."""
    _write_and_report(
        warc.read_archive(SparkSession.builder.getOrCreate(), args.input), args
    )


def count_tokens(args: Namespace) -> None:
    """Count the tokens in each document."""
    _write_and_report(
        token_counts.count_tokens(_read_table(args.input), args.model), args
    )


def judge(args: Namespace) -> None:
    """Score each document's quality based on its text and site."""
    docs = _read_table(args.input)
    classifier = train_classifier(docs, get_defect_labels(_read_table(args.labels)))
    _write_and_report(
        score_quality(
            docs,
            classifier,
            *(
                extract_host_and_path(F.col(args.url))
                if args.url
                else get_site_columns()
            ),
        ),
        args,
    )


def dedup_lines(args: Namespace) -> None:
    """Deduplicate lines shared by many documents, keeping them only in the first document."""
    _write_and_report(
        remove_repeated_lines(_read_table(args.input), args.min_documents).drop(
            "original"
        ),
        args,
    )


def find_similar(args: Namespace) -> None:
    """Assign each document to a near-duplicate group."""
    _write_and_report(
        similar_groups(
            _read_table(args.input),
            Similarity(args.shingle_words, args.percent),
            args.count_links,
        ),
        args,
    )


def train_model(args: Namespace) -> None:
    """Train and save an n-gram language model."""
    model = language_model.train(_read_table(args.input), args.order, args.output)
    print_json_report(
        location=args.output, tokens=model.tokens, discounts=model.discounts
    )


def score(args: Namespace) -> None:
    """Compute each document's perplexity under a saved language model."""
    docs = _read_table(args.input)
    _write_and_report(
        language_model.LanguageModel.load(docs.sparkSession, args.model).score(docs),
        args,
    )


def decontaminate(args: Namespace) -> None:
    """Drop documents in which at least 5 percent of the words match benchmark text."""
    _write_and_report(
        drop_contaminated(_read_table(args.input), _read_table(args.benchmark)), args
    )


def _read_table(path: str) -> DataFrame:
    return SparkSession.builder.getOrCreate().read.parquet(path)


def _write_and_report(df: DataFrame, args: Namespace, **report_fields) -> None:
    print_json_report(
        location=args.output, records=FileSet(args.output).write(df), **report_fields
    )
