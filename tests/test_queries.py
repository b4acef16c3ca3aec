"""Compare each SQL-expressible query with its reference SQL in DuckDB."""

import pytest

from termlens.queries import (
    corpus,
    credits,
    deliveries,
    network,
    profiles,
    rankings,
    scores,
    stored,
    streams,
    updates,
)
from tests.support import assert_matches_sql

CASES = [
    (deliveries.scan_lyrics_jsonl, deliveries.DELIVERED_LYRICS_SQL),
    (deliveries.scan_credits_jsonl, deliveries.DELIVERED_CREDITS_SQL),
    (deliveries.ingest_lyric_lines, deliveries.DELIVERED_LYRICS_SQL),
    (deliveries.ingest_credit_lines, deliveries.DELIVERED_CREDITS_SQL),
    (deliveries.validate_raw_delivery, deliveries.DELIVERY_REPORT_SQL),
    (deliveries.link_credits_job, deliveries.DELIVERED_LINKS_SQL),
    (deliveries.corpus_count_job, deliveries.DELIVERED_TOTALS_SQL),
    (deliveries.artist_count_job, deliveries.DELIVERED_COUNT_LISTS_SQL),
    (deliveries.artist_score_job, deliveries.DELIVERED_SCORE_LISTS_SQL),
    (deliveries.build_all_profiles, deliveries.DELIVERED_ENTRIES_SQL),
    (corpus.split_words, corpus.PIECES_SQL),
    (corpus.lyric_tokens, corpus.TOKENS_SQL),
    (corpus.normalize_words, corpus.TOKEN_SPELLINGS_SQL),
    (corpus.document_ngrams, corpus.OCCURRENCES_SQL),
    (corpus.lyric_term_counts, corpus.LYRIC_COUNTS_SQL),
    (corpus.corpus_term_counts, corpus.TOTALS_SQL),
    (corpus.materialize_or_reuse, corpus.TOTALS_SQL),
    (corpus.write_term_counts, corpus.FLAGGED_TOTALS_SQL),
    (corpus.corpus_top_terms, corpus.STOP_TERMS_SQL),
    (corpus.stop_terms, corpus.STOP_TERMS_SQL),
    (corpus.scan_stop_terms, corpus.STOP_KEYS_SQL),
    (corpus.repeated_lyric_ids, corpus.DUPLICATE_IDS_SQL),
    (corpus.vocabulary_coverage, corpus.COVERAGE_CURVE_SQL),
    (corpus.bigram_collocations, corpus.COLLOCATIONS_SQL),
    (corpus.next_word_table, corpus.NEXT_WORDS_SQL),
    (corpus.stock_phrases, corpus.COMMON_PHRASES_SQL),
    (credits.explode_credits, credits.MENTIONS_SQL),
    (credits.normalize_artist_names, credits.SPELLINGS_SQL),
    (credits.artist_name_collisions, credits.NAME_COLLISIONS_SQL),
    (credits.distinct_credits, credits.LINKS_SQL),
    (credits.write_bridge, credits.LINKS_SQL),
    (credits.artists_per_lyric, credits.ARTIST_SETS_SQL),
    (credits.attribute_lyrics, credits.ATTRIBUTED_RECORDS_SQL),
    (credits.attributed_lyrics, credits.ATTRIBUTED_TEXTS_SQL),
    (credits.credit_coverage, credits.CREDIT_COVERAGE_SQL),
    (credits.credit_fit, credits.CREDIT_FITS_SQL),
    (scores.artist_term_counts, scores.COUNTS_SQL),
    (scores.drop_trivial_terms, scores.NONTRIVIAL_COUNTS_SQL),
    (scores.join_corpus_totals, scores.COUNTS_AND_TOTALS_SQL),
    (scores.distinctiveness_scores, scores.COUNTS_AND_SCORES_SQL),
    (scores.unnest_term_vectors, scores.COUNTS_AND_SCORES_SQL),
    (scores.artist_term_scores, scores.SCORES_SQL),
    (scores.display_values, scores.DISPLAY_VALUES_SQL),
    (scores.artist_term_vectors, scores.TERM_VECTORS_SQL),
    (scores.score_threshold_sweep, scores.THRESHOLD_SWEEP_SQL),
    (scores.term_top_artists, scores.TOP_ARTISTS_PER_TERM_SQL),
    (scores.artist_exclusive_terms, scores.EXCLUSIVE_TERMS_SQL),
    (scores.shared_credit_top_words, scores.SHARED_CREDIT_WORDS_SQL),
    (scores.artist_classic_tfidf, scores.CLASSIC_TFIDF_SQL),
    (scores.artist_keyness, scores.KEY_TERMS_SQL),
    (scores.favourite_word_evidence, scores.WORD_EVIDENCE_SQL),
    (scores.artist_vocabulary_stats, scores.VOCABULARY_STATS_SQL),
    (scores.vocabulary_richness_fit, scores.RICHNESS_FIT_SQL),
    (rankings.top_terms_by_count, rankings.TOP_COUNTS_SQL),
    (rankings.top_terms_by_score, rankings.TOP_SCORES_SQL),
    (rankings.top_nontrivial_by_count, rankings.NONTRIVIAL_TOP_COUNTS_SQL),
    (rankings.top_nontrivial_by_score, rankings.NONTRIVIAL_TOP_SCORES_SQL),
    (rankings.long_phrase_top_terms, rankings.LONG_PHRASES_SQL),
    (rankings.monthly_top_terms, rankings.MONTHLY_TERMS_SQL),
    (rankings.source_top_terms, rankings.SOURCE_TERMS_SQL),
    (rankings.language_top_words, rankings.LANGUAGE_WORDS_SQL),
    (profiles.upsert_artist_terms, profiles.LISTS_SQL),
    (profiles.merge_artist_metrics, profiles.MERGED_LISTS_SQL),
    (profiles.artist_records, profiles.RECORDS_SQL),
    (profiles.artist_profile, profiles.PROFILES_SQL),
    (profiles.artist_profiles, profiles.PROFILES_SQL),
    (profiles.order_profile_list, profiles.ORDERED_LISTS_SQL),
    (profiles.select_profile_list, profiles.DEFAULT_LIST_SQL),
    (profiles.word_cloud_weights, profiles.FONT_SIZES_SQL),
    (profiles.profile_json, profiles.PROFILE_DOCUMENTS_SQL),
    (profiles.export_profile_json, profiles.PROFILE_DOCUMENTS_SQL),
    (profiles.lookup_artist, profiles.ARTIST_LOOKUP_SQL),
    (profiles.answer_lookups, profiles.REQUEST_LOOKUP_SQL),
    (profiles.lookup_selected_list, profiles.SELECTED_LISTS_SQL),
    (profiles.missed_lookups, profiles.MISSES_SQL),
    (profiles.lookup_suggestions, profiles.SUGGESTIONS_SQL),
    (updates.merge_lyric_updates, updates.MERGED_CATALOGUE_SQL),
    (updates.upsert_links, updates.UPSERTED_LINKS_SQL),
    (updates.incremental_corpus_counts, updates.UPDATED_TOTALS_SQL),
    (updates.incremental_artist_counts, updates.UPDATED_COUNTS_SQL),
    (updates.upsert_artist_top_terms, updates.UPSERTED_LISTS_SQL),
    (updates.apply_credit_deliveries, updates.REVISED_SCORES_SQL),
    (stored.read_stored_terms, stored.SEARCHED_VOCABULARIES_SQL),
    (stored.profile_concordance, stored.CONCORDANCE_SQL),
    (updates.stop_list_changes, updates.STOP_LIST_CHANGES_SQL),
    (updates.profile_changes, updates.CHANGED_ENTRIES_SQL),
    (streams.stream_raw_corpus_counts, streams.RUNNING_TOTALS_SQL),
    (streams.stream_new_words, streams.WORD_FIRST_SEEN_SQL),
    (streams.stream_links, streams.ALL_LINKS_SQL),
    (streams.stream_artist_counts, streams.RUNNING_COUNTS_SQL),
    (streams.stream_profile_refresh, streams.REFRESHED_ENTRIES_SQL),
    (streams.stream_lookup_answers, streams.RESPONSES_SQL),
    (streams.stream_lookup_demand, streams.MOST_REQUESTED_SQL),
    (network.collaboration_pairs, network.COLLABORATIONS_SQL),
    (network.collaboration_components, network.COMPONENTS_SQL),
    (network.collaboration_distance, network.DISTANCES_SQL),
    (network.similar_artists, network.SIMILAR_PAIRS_SQL),
]


@pytest.mark.parametrize(
    ("query", "statement"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, small_dir, small_db, query, statement):
    assert_matches_sql(query(spark, small_dir), small_db, statement)


LARGE_PLAN_QUERIES = [
    credits.credit_fit,
    profiles.upsert_artist_terms,
    rankings.source_top_terms,
    scores.artist_term_scores,
    scores.shared_credit_top_words,
    streams.stream_profile_refresh,
    updates.apply_credit_deliveries,
    updates.incremental_artist_counts,
]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", LARGE_PLAN_QUERIES)
def test_large_input_plan_matches_reference_sql(spark, small_dir, small_db, query):
    assert_matches_sql(query(spark, small_dir), small_db, dict(CASES)[query])
