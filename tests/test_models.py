"""Evaluate the models on held-out sample data and on small inputs with a known structure."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedtally.models.language import predict_languages
from feedtally.models.recommendations import PRIOR_PAIRS, recommend_hashtags
from feedtally.models.related_words import find_blocklist_candidates, word_vectors
from feedtally.models.segments import SHARE_COLUMNS, segment_authors
from feedtally.models.topics import assign_topics, summarize_daily_topics
from feedtally.models.unwanted import score_posts
from feedtally.operators.terms import extract_distinct_hashtags
from feedtally.plans import learning
from feedtally.sources.inputs import Archive
from tests.support import DAY, at, blocklist, make_df, rows, stored_posts

THEMES = [
    "oven flour dough bake yeast crust loaf knead",
    "goal match league striker keeper penalty coach pitch",
    "comet orbit planet lunar rocket galaxy probe solar",
]


def generate_topic_posts(count, suffix_fn=lambda theme: "", seed=8):
    """Yield (seconds, author, lang, text) posts, each with five words sampled from one theme."""
    rng = random.Random(seed)
    for i in range(count):
        theme = i % len(THEMES)
        words = rng.sample(THEMES[theme].split(), 5)
        yield i, f"a{i % 30}", "en", " ".join([*words, "today", suffix_fn(theme)])


def area_under_curve(labels, scores):
    labels, scores = np.array(labels), np.array(scores)
    negatives = np.sort(scores[~labels])
    negatives_below = [
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    ]
    return np.mean(negatives_below) / len(negatives)


def test_language_accuracy_on_held_out_posts(spark, archive_dir):
    result_df = learning.predict_language(spark, archive_dir)
    labelled = rows(
        result_df.where(F.col("lang").rlike("^[a-z]{2}$")), "lang", "predicted"
    )
    assert len(labelled) > 1000
    assert np.mean([lang == predicted for lang, predicted in labelled]) > 0.85


def test_language_prediction_uses_only_text(spark):
    train_posts = [
        (0, "a", "pt", "bom dia amigos"),
        (0, "a", "en", "good morning friends"),
    ]
    test_posts = [(0, "a", lang, "good friend") for lang in ("und", None, "pt_br", "")]
    test_posts += [
        (9, "a", "pt", "good friend"),
        (9, "a", "de", "amigo"),
        (9, "a", "en", "1 :)"),
    ]
    result_df = predict_languages(
        stored_posts(spark, train_posts + test_posts), at(5)
    ).orderBy("event_id")
    assert rows(result_df, "predicted") == [("en",)] * 5 + [("pt",)]
    untrained_df = predict_languages(stored_posts(spark, test_posts[:1]), at(5))
    assert rows(untrained_df) == [(0, "und", None)]


@pytest.mark.parametrize(("sample", "least_area"), [("sf0.01", 0.62), ("sf0.1", 0.7)])
def test_unwanted_post_scores_meet_minimum_auc(spark, samples, sample, least_area):
    result_df = learning.unwanted_post_scores(spark, str(samples / sample))
    labels, scores = zip(*rows(result_df, "flagged", "score"), strict=True)
    assert 0 <= min(scores) and max(scores) <= 1
    assert area_under_curve(labels, scores) >= least_area


def test_blocklist_matches_do_not_leak_into_scores(spark):
    train_posts = list(
        generate_topic_posts(90, lambda theme: "#spam" if theme == 0 else "")
    )
    texts = [
        "oven dough",
        "oven dough spam #spam a#b",
        "dough oven http://x.bad.example",
        "goal",
        "",
    ]
    test_posts = [(100, "a", None, text) for text in [*texts, None]]
    blocklist_df = blocklist(
        spark, ("spam", "termo"), ("bad.example", "dominio"), (None, None)
    )
    result_df = score_posts(
        stored_posts(spark, train_posts + test_posts), blocklist_df, at(100)
    ).orderBy("event_id")
    labels, scores = zip(*rows(result_df, "flagged", "score"), strict=True)
    assert labels == (False, True, True, False, False)
    assert scores[0] == scores[1] == scores[2] > scores[4] > scores[3]


@pytest.mark.parametrize(("sample", "most_error"), [("sf0.01", 0.95), ("sf0.1", 0.7)])
def test_forecast_beats_hourly_mean_baseline(spark, samples, sample, most_error):
    sample_dir = str(samples / sample)
    history_df = (
        Archive(spark, sample_dir).table("stored_posts").fillna({"lang": "und"})
    )
    history_df = history_df.where(
        "event_ts >= '2025-03-01 00:00:00Z' AND event_ts < '2025-03-13 00:00:00Z'"
    )
    means = {
        lang: count / (12 * 24)
        for lang, count in rows(history_df.groupBy("lang").count())
    }
    results = rows(
        learning.activity_forecast(spark, sample_dir), "lang", "actual", "forecast"
    )
    error = sum(abs(actual - forecast) for _, actual, forecast in results)
    assert error <= most_error * sum(
        abs(actual - means[lang]) for lang, actual, _ in results
    )


def test_segments_explain_most_of_the_variance(spark, archive_dir):
    results = np.array(
        rows(learning.author_segments(spark, archive_dir), *SHARE_COLUMNS, "segment")
    )
    shares, segments = results[:, :4], results[:, 4]

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) == {0, 1, 2, 3} and np.allclose(shares.sum(axis=1), 1)
    assert sum(
        sum_of_squares(shares[segments == i]) for i in range(4)
    ) <= 0.35 * sum_of_squares(shares)
    assert len(np.unique(results, axis=0)) == len(np.unique(shares, axis=0))


@pytest.mark.parametrize("mixes", [0, 1, 2, 4])
def test_up_to_four_distinct_activity_profiles_get_separate_segments(spark, mixes):
    actions = [
        (f"{i}-{likes}", "post") for likes in range(mixes) for i in range(9 - 2 * likes)
    ]
    actions += [
        (author, "like") for author, _ in actions for _ in range(int(author[-1]))
    ]
    events_df = make_df(
        spark, "author STRING, event_type STRING", [*actions, ("odd", "unknown")]
    )
    results = set(rows(segment_authors(events_df), "like_share", "segment"))
    assert len(results) == len({segment for _, segment in results}) == mixes


@pytest.mark.parametrize(("sample", "least_gain"), [("sf0.01", 1), ("sf0.1", 1.3)])
def test_recommendations_beat_popularity_baseline(spark, samples, sample, least_gain):
    archive = Archive(spark, str(samples / sample))
    blocked = {term for term, scope in rows(archive.blocklist()) if scope == "termo"}
    tags_by_author, held_out = defaultdict(set), set()
    for author, tag, event_ts in rows(
        extract_distinct_hashtags(archive.posts()), "author", "hashtag", "event_ts"
    ):
        if event_ts >= archive.calendar().days_back(2):
            held_out.add((author, tag))
        elif tag not in blocked:
            tags_by_author[author].add(tag)
    author_counts = Counter(tag for tags in tags_by_author.values() for tag in tags)
    popular_tags = sorted(author_counts, key=lambda tag: (-author_counts[tag], tag))
    baseline = {
        (author, tag)
        for author, tags in tags_by_author.items()
        for tag in [tag for tag in popular_tags[: len(tags) + 10] if tag not in tags][
            :10
        ]
    }

    results = rows(
        learning.hashtag_recommendations(spark, archive.folder), "author", "hashtag"
    )
    assert len(set(results)) == len(results) == len(baseline)
    assert all(
        tag in author_counts and tag not in tags_by_author[author]
        for author, tag in results
    )
    assert len(held_out.intersection(results)) >= least_gain * len(held_out & baseline)


def test_recommendations_reach_limit_unless_unused_hashtags_run_out(spark, low_limits):
    posts = [(0, "collector", "en", f"#t{i}") for i in range(50)]
    posts += [(0, "other", "en", f"#t{i} #spam") for i in range(48)]
    posts += [
        (0, "new", "en", "#t49"),
        (0, "spammer", "en", "#spam"),
        (0, "quiet", "en", None),
    ]
    result_df = recommend_hashtags(
        stored_posts(spark, posts), blocklist(spark, ("spam", "termo")), 3
    )
    assert sorted(rows(result_df, "author", "place")) == [
        *(("new", rank) for rank in (1, 2, 3)),
        *(("other", rank) for rank in (1, 2)),
    ]


def test_recommendations_match_brute_force_rule_scoring(spark):
    rng = random.Random(3)
    tags = [f"t{i:02}" for i in range(40)]
    tagged_posts = [
        (f"a{n % 25}", rng.sample(tags, rng.choice([1, 2, 3, 30]))) for n in range(60)
    ]
    pair_counts = Counter(
        pair for _, used_tags in tagged_posts for pair in permutations(used_tags, 2)
    )
    totals = Counter(first for first, _ in pair_counts.elements())
    usage_by_author = defaultdict(Counter)
    for author, used_tags in tagged_posts:
        usage_by_author[author].update(used_tags)

    def score(author, tag):
        rule_scores = [
            count * (pair_counts[antecedent, tag] / (totals[antecedent] + PRIOR_PAIRS))
            for antecedent, count in usage_by_author[author].items()
        ]
        return max(rule_scores) or -1 / sum(
            tag in used_tags for used_tags in usage_by_author.values()
        )

    expected = []
    for author, used_tags in usage_by_author.items():
        top_tags = sorted(
            set(tags) - set(used_tags), key=lambda tag: (-score(author, tag), tag)
        )[:3]
        expected += [(author, rank, tag) for rank, tag in enumerate(top_tags, 1)]
    posts_df = stored_posts(
        spark,
        [
            (0, post_author, "en", "#" + " #".join(used_tags))
            for post_author, used_tags in tagged_posts
        ],
    )
    assert sorted(rows(recommend_hashtags(posts_df, blocklist(spark), 3))) == sorted(
        expected
    )


def test_topic_purity_across_300_languages_with_60_posts_each(spark):
    posts = [
        (0, author, f"l{lang}", text)
        for lang in range(300)
        for _, author, _, text in generate_topic_posts(60, seed=lang)
    ]
    themes_by_topic = defaultdict(Counter)
    assignments_df = assign_topics(stored_posts(spark, posts))
    for event_id, lang, topic in rows(assignments_df, "event_id", "lang", "topic"):
        themes_by_topic[lang, topic][event_id % len(THEMES)] += 1
    purity = Counter()
    for (lang, _), theme_counts in themes_by_topic.items():
        purity[lang] += max(theme_counts.values()) / 60
    assert len(purity) == 300 and min(purity.values()) > 0.65
    assert np.mean(list(purity.values())) > 0.97


def test_topics_recover_ground_truth_themes(spark):
    posts = [(DAY * (time % 2), *rest) for time, *rest in generate_topic_posts(600)]
    posts += [
        (0, "a", None, "the only untagged post"),
        (0, "a", "en", None),
        (0, "a", "en", "1"),
    ]
    result_df = summarize_daily_topics(stored_posts(spark, posts), leading_words=3)
    results = rows(result_df, "lang", "day", "posts", "share", "leading_words")

    shares, posts_per_theme = Counter(), Counter()
    for lang, day, count, share, top_words in results:
        shares[lang, day] += share
        for theme in THEMES:
            posts_per_theme[theme] += count * (
                set(top_words.split()) <= set(theme.split())
            )
    assert list(shares.values()) == pytest.approx([1, 1, 1])
    assert sum(row[2] for row in results) == 601
    assert all(150 <= posts_per_theme[theme] <= 250 for theme in THEMES)


def test_context_window_uses_original_token_positions(spark):
    texts = ["alpha beta beta the gamma", "once only"]
    vectors_df = word_vectors(
        stored_posts(spark, [(0, "a", "en", text) for text in texts]), span=2
    )
    pairs = {(word, context) for word, context, _ in rows(vectors_df) if word < context}
    assert pairs == {("alpha", "beta"), ("beta", "gamma"), ("once", "only")}


def test_similarity_matches_exact_cosine_of_word_vectors(spark):
    posts_df = stored_posts(spark, generate_topic_posts(120))
    vectors = defaultdict(Counter)
    for word, context, weight in rows(word_vectors(posts_df)):
        vectors[word][context] = weight

    def dot(a, b):
        return sum(
            weight * vectors[b][context] for context, weight in vectors[a].items()
        )

    expected = {
        word: dot("oven", word) / np.sqrt(dot("oven", "oven") * dot(word, word))
        for word in vectors
        if word != "oven" and dot("oven", word)
    }
    result_df = find_blocklist_candidates(
        posts_df, blocklist(spark, ("oven", "termo")), limit=len(vectors)
    )
    assert dict(rows(result_df, "word", "similarity")) == pytest.approx(
        expected, abs=1e-8
    )


def test_blocklist_candidates_share_theme_with_blocked_term(spark, low_limits):
    blocklist_df = blocklist(
        spark,
        ("oven", "termo"),
        ("flour", "termo"),
        ("unused", "termo"),
        ("goal", None),
    )
    posts_df = stored_posts(spark, [*generate_topic_posts(300), (0, "a", None, None)])
    results = rows(
        find_blocklist_candidates(posts_df, blocklist_df, limit=6),
        "blocked_term",
        "word",
        "similarity",
    )
    assert {row[:2] for row in results} == {
        (term, word) for term in ("oven", "flour") for word in THEMES[0].split()[2:]
    }
    assert all(0.5 < similarity <= 1 for *_, similarity in results)
