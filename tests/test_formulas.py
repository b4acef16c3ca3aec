"""Check term and artist statistics against hand-calculated values."""

from math import log

from pytest import approx

from termlens.operators import lookups, phrases, vocabulary, weighting
from termlens.operators.concordance import concordance
from termlens.operators.credit_fit import compute_credit_fit
from tests.support import make_df, make_links_df, collect_rows

COUNTS_SCHEMA = "artist string, n int, term string, cnt bigint"
TOTALS_SCHEMA = "n int, term string, total bigint"


def make_word_counts(spark, **by_artist):
    rows = [
        (artist, 1, *entry)
        for artist, words in by_artist.items()
        for entry in words.items()
    ]
    return make_df(spark, COUNTS_SCHEMA, rows)


def make_totals(spark, totals):
    return make_df(
        spark,
        TOTALS_SCHEMA,
        [(len(term.split()), term, n) for term, n in totals.items()],
    )


def test_keyness(spark):
    """Ann has a quarter of all tokens, so her expected count is a quarter of each term's total."""
    counts = make_word_counts(spark, ann={"own": 20, "most": 30, "plain": 50})
    totals = make_totals(spark, {"own": 20, "most": 40, "plain": 190, "other": 150})
    assert collect_rows(
        weighting.key_terms(counts, totals), "term", "expected", "keyness"
    ) == [
        ("most", 10, approx(40 * log(3))),
        ("own", 5, approx(40 * log(4))),
    ]


def test_classic_tfidf(spark):
    counts = make_word_counts(spark, ann={"all": 9, "own": 3}, bo={"all": 1})
    assert collect_rows(
        weighting.classic_tfidf(counts, 2), "artist", "rnk", "term", "weight"
    ) == [
        ("ann", 1, "own", approx(3 * log(2))),
        ("ann", 2, "all", 0),
        ("bo", 1, "all", 0),
    ]


def test_collocations(spark):
    totals = make_totals(
        spark, {"a": 20, "b": 20, "c": 40, "a b": 40, "c c": 31, "b a": 9}
    )
    actual = collect_rows(phrases.find_collocations(totals), "term", "pmi")
    assert actual == [("a b", approx(3)), ("c c", approx(log(31 / 20, 2)))]


def test_vocabulary_stats(spark):
    counts = make_word_counts(spark, ann={"the": 2, "a": 1, "b": 1})
    stop_terms = make_totals(spark, {"the": 2})
    stats = vocabulary.vocabulary_stats(
        counts, stop_terms, make_links_df(spark, [["ann"]] * 2)
    )
    assert collect_rows(stats) == [("ann", 2, 4, 3, 2, 0.5, approx(1.5))]


def test_heaps_law_fit_and_degenerate_case(spark):
    """The fit passes through (1 token, 1 word) and (4 tokens, geometric mean of 1 and 4 words)."""
    plain, varied = {"a": 4}, dict.fromkeys("abcd", 1)
    fit = vocabulary.fit_heaps_law(
        make_word_counts(spark, brief={"a": 1}, plain=plain, varied=varied)
    )
    expected = [("brief", 0.5, 1, 1), ("plain", 0.5, 2, 0.5), ("varied", 0.5, 2, 2)]
    assert collect_rows(fit, "artist", "slope", "expected", "richness") == list(
        map(approx, expected)
    )
    degenerate_fit = vocabulary.fit_heaps_law(
        make_word_counts(spark, plain=plain, varied=varied)
    )
    assert (
        collect_rows(degenerate_fit, "slope", "expected", "richness")
        == [(None, None, None)] * 2
    )


def test_threshold_sweep(spark):
    counts = make_word_counts(
        spark, ann={"own": 5, "rare": 1, "common": 1}, bo={"rare": 1}
    )
    totals = make_totals(spark, {"own": 5, "rare": 2, "common": 5})
    assert collect_rows(weighting.threshold_sweep(counts, totals, (2, 5, 6))) == [
        (2, 1, 0, 1, 3, 0),
        (5, 1, 2, 1, 1, 1),
        (6, 1, 4, 0, 0, 2),
    ]


def test_coverage_curve(spark):
    curve = vocabulary.coverage_curve(
        make_totals(spark, {"b": 2, "a": 2, "c": 4, "a b": 1})
    )
    assert collect_rows(curve, "n", "rnk", "term", "covered", "covered_share") == [
        (1, 1, "c", 4, 0.5),
        (1, 2, "a", 6, 0.75),
        (1, 3, "b", 8, 1),
        (2, 1, "a b", 1, 1),
    ]


def test_causes_of_missed_lookups(spark):
    names = ["BB", "Bób", "BÓB", " bób ", "zed", "", None]
    requests = make_df(spark, "lookup_requests", [*enumerate(names), (1, names[1])])
    assert collect_rows(
        lookups.explain_misses(requests, make_df(spark, "artist string", [("bb",)]))
    ) == [
        (" bób ", 1, "padding", "bb"),
        ("bób", 2, "non_ascii", "bb"),
        ("zed", 1, "unknown", None),
    ]


def test_concordance_handles_overlaps_text_boundaries_and_duplicate_rows(spark):
    texts = [
        ("0", "La, la\n42 LA! one two 'Three"),
        ("0", "la la"),
        ("0", "la la"),
        ("1", "la la"),
    ]
    terms = make_df(
        spark, "artist string, term string", [("ann", "la la"), ("ann", "three")] * 2
    )
    links = make_links_df(spark, [["ann"], ["bo"]])
    matches = concordance(
        make_df(spark, "lyrics", texts), links, terms, (1, 2), context=2
    )
    assert collect_rows(matches) == [
        ("ann", 1, "three", "0", 6, "one two", "'Three", ""),
        ("ann", 2, "la la", "0", 1, "", "La, la", "LA! one"),
        ("ann", 2, "la la", "0", 1, "", "la la", ""),
        ("ann", 2, "la la", "0", 1, "", "la la", ""),
        ("ann", 2, "la la", "0", 2, "La,", "la LA!", "one two"),
    ]


def test_credit_fit_uses_leave_one_out_similarity(spark):
    """Lyric 3 is so large that subtracting it from Cy's totals in doubles would lose precision."""
    word_counts = [{"a": 3, "b": 4}, {"a": 1}, {"c": 2}, {"a": 10**12, "c": 10**12}, {}]
    rows = [
        (str(n), *entry)
        for n, counts in enumerate(word_counts)
        for entry in counts.items()
    ]
    links = make_links_df(
        spark, [["ann", "bo"], ["ann", "cy"], ["ann"], ["cy"], ["bo"]]
    )
    counts = make_df(spark, "lyricid string, term string, cnt bigint", rows)
    assert collect_rows(compute_credit_fit(counts, links)) == [
        ("ann", "0", 2, approx(3 / 5 / 5**0.5)),
        ("ann", "1", 2, approx(3 / 29**0.5)),
        ("ann", "2", 2, 0),
        ("bo", "0", 0, None),
        ("cy", "1", 1, approx(0.5**0.5)),
        ("cy", "3", 1, approx(0.5**0.5)),
    ]
