"""Corpus preparation pipeline: filter, deduplicate, mix sources and tokenize raw documents.

Each stage takes a SparkSession, the output of the previous stage, and the input data directory.
All stages except the last return input rows with the schema unchanged, including any extra
columns regardless of their names. Texts are never truncated, and every stage returns an empty
DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from termlens.llm import language_id, mixing, near_duplicates, pieces, quality
from termlens.llm.frames import spread, resolve_tokenizer_path
from termlens.llm.queries import (
    PIECE_MODEL,
    QUALITY_THRESHOLD,
    SOURCE_MIX,
    configure_arrow_batch_size,
    read_table,
)
from termlens.session import create_session
from termlens.sources.scratch import materialize, release


def _prepare_documents(docs: DataFrame) -> DataFrame:
    configure_arrow_batch_size(docs.sparkSession)
    return spread(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out texts that are null, contain no letters, or match no language in the corpus.

    Texts tied between languages, duplicate rows and rows with a null ``lang`` are kept. If every
    ``lang`` is null, there is no training data and only texts without letters are dropped.
    """
    docs = _prepare_documents(docs)
    return docs.filter(language_id.is_recognised(language_id.fit_language_id(docs)))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop texts scoring below the threshold.

    The threshold is inclusive. Null texts are scored as empty, and duplicate rows get the same
    score. If no document is labelled, all rows are kept.
    """
    docs = _prepare_documents(docs)
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping each group's lowest id.

    Exact duplicates collapse to one row. Rows with no words or no id are ungrouped and always kept.
    """
    return near_duplicates.drop_near_duplicates(_prepare_documents(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so per-source word counts match the mix weights.

    A null source sorts last, and a null text has no words. Rows sharing an id are sampled together.
    Remaining ties are broken by a seeded hash of the id.
    """
    return mixing.mix_documents(
        _prepare_documents(docs), SOURCE_MIX, mixing.word_count("text")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing ``text`` with ``ids``, ``n_pieces`` and ``lossless``.

    Existing columns with those names are overwritten. Null or empty texts produce no ids, and
    duplicate rows are kept.
    """
    return pieces.encode_documents(
        _prepare_documents(docs), resolve_tokenizer_path(PIECE_MODEL)
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("--data", required=True, help="folder of documents and labels")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
