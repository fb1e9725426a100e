"""Apply one corpus operator to Parquet files, and write its result to a new folder.

The exit status is 0 on success, 1 if the request could not be carried out, and 2 for bad usage.
"""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from smeltery.errors import SmelteryError, WriteRejectedError
from smeltery.llm.decontamination import decontaminate
from smeltery.llm.language import fit_language_filters, identify_languages
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.near_duplicates import drop_near_duplicates
from smeltery.llm.packing import assemble_sequences, pack_documents
from smeltery.llm.quality import filter_by_quality
from smeltery.llm.secrets import redact_secrets
from smeltery.llm.site_style import extract_main_text
from smeltery.llm.substrings import remove_repeated_passages
from smeltery.llm.toxicity import fit_toxicity, score_toxicity
from smeltery.session import get_session
from smeltery.sources.files import FileSource
from smeltery.storage import StoragePath, tidying

Options = argparse.Namespace
Operator = Callable[[DataFrame, Options], DataFrame]


@tidying()
def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or get_session()
    try:
        if StoragePath(spark, options.output).exists():
            raise WriteRejectedError(
                f"cannot write {options.output}: it already exists"
            )
        result_df = options.apply(FileSource(options.input).read(spark), options)
        result_df.write.parquet(options.output, compression="zstd")
    except (SmelteryError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(f"wrote {options.output}")
    return 0


def _extract(pages: DataFrame, options: Options) -> DataFrame:
    """Extract the main text of each web page (input columns: page_id, url and html)."""
    return extract_main_text(pages).withColumnRenamed("page_id", "doc_id")


def _languages(docs: DataFrame, options: Options) -> DataFrame:
    """Predict each document's language, training on rows where the lang column is set."""
    return identify_languages(docs, fit_language_filters(docs))


def _toxicity(docs: DataFrame, options: Options) -> DataFrame:
    """Score each document's toxicity, training on the labelled documents."""
    labels = FileSource(options.labels).read(docs.sparkSession)
    return score_toxicity(docs, fit_toxicity(docs, labels))


def _licenses(docs: DataFrame, options: Options) -> DataFrame:
    """List the licences detected in each document."""
    return scan_licenses(docs)


def _quality(docs: DataFrame, options: Options) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return filter_by_quality(docs)


def _near_duplicates(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def _passages(docs: DataFrame, options: Options) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    return remove_repeated_passages(docs)


def _decontaminate(docs: DataFrame, options: Options) -> DataFrame:
    """Remove documents that overlap a benchmark, or only the matching spans."""
    benchmark = FileSource(options.benchmark).read(docs.sparkSession)
    return decontaminate(docs, benchmark, options.remove)


def _redact(docs: DataFrame, options: Options) -> DataFrame:
    """Mask the credentials in each document."""
    return redact_secrets(docs)


def _pack(docs: DataFrame, options: Options) -> DataFrame:
    """Tokenise the documents and pack them into padded training sequences."""
    return assemble_sequences(
        pack_documents(docs, options.tokenizer, end_id=options.end_id)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m smeltery.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, operator: Operator, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=operator.__doc__, description=operator.__doc__
        )
        subparser.add_argument("input", help="a path or pattern of Parquet files")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        subparser.set_defaults(apply=operator)
        return subparser

    add_command("extract", _extract)
    add_command("languages", _languages)
    add_command("toxicity", _toxicity, labels="Parquet files with doc_id and toxic")
    add_command("licenses", _licenses)
    add_command("quality", _quality)
    add_command("near-duplicates", _near_duplicates)
    add_command("passages", _passages)
    decontaminate_parser = add_command(
        "decontaminate", _decontaminate, benchmark="Parquet with item_id and text"
    )
    decontaminate_parser.add_argument(
        "--remove", choices=["documents", "spans"], default="documents"
    )
    add_command("redact", _redact)
    pack_parser = add_command(
        "pack", _pack, tokenizer="a JSON file of the library tokenizers"
    )
    pack_parser.add_argument(
        "--end-id", type=int, default=0, help="the id that ends each document"
    )
    return parser
