"""Predefined corpus queries. Each takes a Spark session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text). Tokenizer files are loaded
from TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, md5, unhex

from termlens.llm import (
    hamming_search,
    language_id,
    language_model,
    lexical_index,
    mixing,
    near_duplicates,
    pieces,
    quality,
    ranked_search,
    sharding,
    token_counts,
)
from termlens.llm.frames import spread, resolve_tokenizer_path
from termlens.llm.odd_sketches import SimilarityConfig
from termlens.session import ARROW_BATCH_SETTING, RECOMMENDED
from termlens.sources.scratch import materialize
from termlens.sources.sizes import is_small

NUM_NEIGHBOURS = 10
QUERY_ID_STEP = 100
NUM_SHARDS = 16
NUM_HITS = 20
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
NEAR_DUPLICATE_CONFIG = SimilarityConfig(threshold=0.85)
QUALITY_THRESHOLD = 0.3
SOURCE_MIX = mixing.MixRecipe(weights=(5, 2, 1), budget=1.0, max_epochs=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the recommended Arrow batch size for the rest of the session, unless already configured.

    Sessions from ``create_session`` already have it set. Only predefined jobs call this; operators
    never modify the session config.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, RECOMMENDED[ARROW_BATCH_SETTING])


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spread(read_table(spark, data_dir, "documents"))


def _in_fold(num_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest embeddings for every hundredth id, by Hamming distance of sign codes."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    num_bits = max(embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)
    code = hamming_search.sign_code("embedding", num_bits)
    codes = materialize(embeddings.select("vec_id", code.alias("code")))
    queries = codes.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return hamming_search.find_nearest_codes(codes, queries, num_bits, NUM_NEIGHBOURS)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to sixteen shards balanced by byte size, co-locating duplicate texts."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    doc_stats = materialize(
        _read_documents(spark, sf_dir).select(
            "doc_id",
            (length(text_bytes).cast("bigint") + 1).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(md5(text_bytes)).alias("digest"),
        )
    )
    links = sharding.link_by_column(doc_stats, "digest")
    return sharding.assign_shards(doc_stats.drop("digest"), links, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and flag whether the round trip is lossless."""
    encoded = pieces.encode_documents(
        _read_documents(spark, sf_dir), resolve_tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "ids", "n_pieces", "lossless")


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six of seven folds."""
    docs = _read_documents(spark, sf_dir).select(
        "doc_id", _in_fold(7, 2).alias("held_out"), "text"
    )
    if is_small(docs):
        # Materialize a small table to avoid repartitioning it on every pass.
        docs = materialize(docs)
    model = language_model.fit_language_model(docs.filter(~col("held_out")))
    output_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    ]
    return language_model.score_documents(docs, model).select(
        "doc_id", "held_out", *output_cols
    )


# DuckDB SQL for the word-model columns of ``document_likelihoods``. DuckDB has no built-in
# ``crc32``, so it must be registered on the connection.
WORD_BASELINE_SQL = r"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out, unnest(list_append(
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x20\x09-\x0D]+'
        ),
        ' '
    )) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known,
    (SELECT sum(uses) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(uses, 0) + 1) / (SELECT sum(uses) + count(*) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% shingle similarity, and pick one to keep per group."""
    return near_duplicates.group_near_duplicates(
        _read_documents(spark, sf_dir), NEAR_DUPLICATE_CONFIG
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on four of five folds."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(5, 0)
    model = quality.fit_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scored = quality.score_quality(docs, model, QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def sentence_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count tokens per sentence, assigning tokens that span a boundary by largest overlap."""
    tokenizer = token_counts.Tokenizer(resolve_tokenizer_path(TOKEN_RANKS))
    docs = _read_documents(spark, sf_dir)
    return token_counts.count_by_section(
        docs, token_counts.SENTENCE_END, tokenizer, "largest"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled from each document when sources are weighted 5, 2, 1 in turn."""
    size = mixing.word_count("text").alias("size")
    sizes = materialize(_read_documents(spark, sf_dir).select("doc_id", "source", size))
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix = mixing.with_copy_counts(sizes, SOURCE_MIX, "size")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two of three folds."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(3, 1)
    model = language_id.fit_language_id(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, model)
    output_cols = ["lang_pred", "score", "bits_per_byte", "coverage"]
    return predictions.select("doc_id", held_out.alias("held_out"), *output_cols)


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrieve the top twenty documents per benchmark item to detect possible contamination."""
    index = lexical_index.build_index(_read_documents(spark, sf_dir))
    return ranked_search.search(index, read_table(spark, sf_dir, "benchmark"), NUM_HITS)


BEST_MATCHES_SQL = r"""
WITH uses AS (
    SELECT is_item, id, term, count(*) AS tf
    FROM (
        SELECT is_item, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
        FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
              UNION ALL SELECT DISTINCT true, item_id, text FROM benchmark))
    GROUP BY ALL
),
lengths AS (SELECT id, sum(tf) AS n FROM uses WHERE NOT is_item GROUP BY id),
corpus AS (SELECT count(*) AS documents, sum(n) AS terms FROM lengths),
gains AS (
    SELECT id AS doc_id, term,
        floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * documents // terms))) AS gain
    FROM uses JOIN lengths USING (id), corpus WHERE NOT is_item
),
scores AS (
    SELECT id AS item_id, doc_id, sum(tf * gain)::BIGINT AS score
    FROM uses JOIN gains USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
