"""Convert raw documents to token files for training: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents.parquet``,
``labels.parquet`` and ``benchmark.parquet``. All stages except the last return a subset of the input rows and preserve
every column, regardless of its name. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from retailmart.llm import decontamination, jaccard, mixing, queries, toxicity
from retailmart.llm.frames import publishing, read_table, write_table
from retailmart.session import get_or_create_session
from retailmart.sources import scratch
from retailmart.sources.files import Location


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``.

    Rows are scored independently, and null text is treated as empty.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group.

    Rows with no words or a null id are never treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words. Rows with no words are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a mixture that weights each source by the square root of its size until it is exhausted.

    Null is treated as a separate source.
    """
    return mixing.mix_sources(
        docs, mixing.temperature_weights(docs), queries.MIXING_BLOCK_DOCUMENTS
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write each document's token ids to ORC shards and return a listing read back from them.

    Null text produces only the end token.
    """
    return queries.write_and_list_tokens(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token file listing.

    Each result is written to ``<output>/<stage>/documents.parquet`` and read back for the next stage. The last
    stage's directory also contains the token files. ``output`` defaults to a new directory in the shared scratch space.

    Each stage's directory is published atomically, so an interrupted run resumes after the last completed stage.
    Raises ``ValueError`` if ``output`` was created for a different input directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    root = (
        Location(spark, output)
        if output
        else scratch.create_scratch_dir(spark, "corpus").location
    )
    _check_or_record_source(root, Location(spark, sf_dir).absolute())
    for name, stage in STAGES:
        if not (root / name).exists():
            with publishing(root, name) as staging_dir:
                run_stage = (
                    partial(stage, path=staging_dir) if stage is write_tokens else stage
                )
                write_table(run_stage(spark, docs, sf_dir), staging_dir, "documents")
        docs = read_table(spark, (root / name).path, "documents")
    return docs


def _check_or_record_source(root: Location, source_path: str) -> None:
    """Record the source path in a marker file under ``root``, or raise if a different path is already recorded."""
    marker_file = root / "_SOURCE"
    if not marker_file.exists():
        marker_file.write_text(source_path)
    elif marker_file.read_text() != source_path:
        raise ValueError(f"{root.path} holds the results for {marker_file.read_text()}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print how many documents each stage kept."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the results; name it again to continue a stopped run",
    )
    args = parser.parse_args(argv)
    spark = get_or_create_session("corpus pipeline")
    run(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        print(name, read_table(spark, f"{args.output}/{name}", "documents").count())


if __name__ == "__main__":
    main()
