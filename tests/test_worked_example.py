"""Tests that compare analyses of ten tweets with manually calculated results.

All accounts, texts and files are synthetic. Sorted by hash, the tweet ids
are 3 6 9 4 5 7 8 10 1 2, so tweets 1 and 2 form the test set.
"""

from collections import Counter
from datetime import date, datetime

import pytest

from penprint.plans.catalog import ANALYSES
from tests.archives import make_delivery, write_archive
from tests.compare import assert_same_rows
from tests.shapes import collect_validated_rows

BRIX, OSSA = "BrixVantorel", "OssaKelmiro"
JUNE_30, JULY_1, JULY_2, JULY_3 = date(2016, 6, 30), *(
    date(2016, 7, day) for day in (1, 2, 3)
)
LINK = "https://t.example/a"

FIELDS = ["tweet_id", "handle", "text", "is_retweet", "original_author", "time", "lang"]
TWEETS = [
    (1, BRIX, "Thank you, families!", False, None, "2016-07-02T08:00:00", "en"),
    (2, OSSA, "care wall care", False, None, "2016-07-02T09:00:00", "en"),
    (3, BRIX, "Wall. Wall.", False, None, "2016-07-01T23:59:59", "en"),
    (4, OSSA, "care", True, "sam", "2016-07-01T09:30:00", "es"),
    (5, BRIX, f"#Jobs {LINK}", False, None, "2016-07-01T23:00:00", "en"),
    (6, OSSA, "the care", False, None, "2016-06-30T09:00:00", "en"),
    (7, BRIX, "!!", False, None, "soon", None),
    (8, OSSA, None, None, None, None, "en"),
    (9, BRIX, "thank wall", False, None, "2016-06-30T08:00:00", "en"),
    (10, OSSA, "wall", False, None, "2016-07-02T09:45:00", "en"),
]
FEED = [
    make_delivery(2, 2, 11, handle=BRIX, text="thank care", time="2016-07-03T07:00:00"),
    make_delivery(1, 1, 11, handle=BRIX, text="thank wall", time="2016-07-03T07:00:00"),
    make_delivery(3, 3, 4, handle=OSSA, text="wall"),
    make_delivery(4, 4, None, text="care"),
    make_delivery(2, 2, 11, handle=BRIX, text="thank care", time="2016-07-03T07:00:00"),
]
EXPORT = 'text,id,is_retweet,time,retweet_count\n"a, ""b""",7,True,2016-07-02T08:15:00,1.2K\nNA,8'
HIGH_FREQUENCY_TWEETS = [
    (1, BRIX, "wall " * 60 + "care " * 20 + "jobs " * 39 + "vote " * 39),
    (2, OSSA, "wall " * 10 + "care " * 30 + "the " * 50),
    (3, None, "jobs"),
]

DATES = [JULY_2, JULY_2, JULY_1, JULY_1, JULY_1, JUNE_30, None, None, JUNE_30, JULY_2]
HOURS = [8, 9, 23, 9, 23, 9, None, None, 8, 9]
CORPUS = [
    (i, i, f"text{i}", author, text, None, None, None, day, hour)
    for (i, author, text, *_), day, hour in zip(TWEETS, DATES, HOURS)
]

# Expected tokens for each tweet. Tokens are space-delimited and tweets are pipe-delimited.
TOKENS = (
    f"Thank you , families !|care wall care|Wall . Wall .|care|#Jobs {LINK}|the care|! !||"
    "thank wall|wall"
)
WORDS = (
    "thank you families|care wall care|wall wall|care|jobs https t.example a|the care|||"
    "thank wall|wall"
)
TWEET_WORDS = (
    "thank you families|care wall care|wall wall|care|#jobs|the care|||thank wall|wall"
)
CLEAN_TERMS = (
    "thank families|care wall care|wall wall|care|#jobs|care|||thank wall|wall"
)
SHARED_WORDS = "thank|care wall care|wall wall|care||care|||thank wall|wall"
BIGRAMS = (
    "Thank_you you_, ,_families families_!|care_wall wall_care|Wall_. ._Wall Wall_.||"
    f"#Jobs_{LINK}|the_care|!_!||thank_wall|"
)

RAW_TERM_COUNTS = {"wall": 5, "care": 4, "!": 3, ".": 2, "thank": 2}
RAW_TERM_COUNTS |= dict.fromkeys(["#jobs", ",", "families", LINK, "the", "you"], 1)
CLEAN_TERM_COUNTS = {"wall": 5, "care": 4, "thank": 2, "#jobs": 1, "families": 1}
WORD_COUNTS = {
    "wall": 5,
    "care": 4,
    "thank": 2,
    "a": 1,
    "families": 1,
    "https": 1,
    "jobs": 1,
}
BIGRAM_ORDER = (
    f"wall_. !_! #jobs_{LINK} ,_families ._wall care_wall families_! thank_wall thank_you "
    "the_care wall_care you_,"
).split()
TERM_COUNTS_BY_AUTHOR = {
    BRIX: {"wall": 3, "thank": 2, "#jobs": 1, "families": 1},
    OSSA: {"care": 4, "wall": 2},
}
AUTHOR_WORD_COUNTS = [
    (OSSA, "care", 4),
    (BRIX, "wall", 3),
    (BRIX, "thank", 2),
    (OSSA, "wall", 2),
]
AUTHOR_WORD_COUNTS += [
    (BRIX, word, 1) for word in ("a", "families", "https", "jobs", "t.example")
]
MISSING_EXPORT_COLUMNS = [
    "handle",
    "original_author",
    "lang",
    "favorite_count",
    "source_url",
]


def split_tokens_by_tweet(token_spec):
    return [
        (i, segment.split()) for i, segment in enumerate(token_spec.split("|"), start=1)
    ]


def build_token_position_rows(token_spec):
    return [
        (i, pos, token)
        for i, tokens in split_tokens_by_tweet(token_spec)
        for pos, token in enumerate(tokens, start=1)
    ]


def cells(token_spec):
    return [
        (i, *entry)
        for i, tokens in split_tokens_by_tweet(token_spec.lower())
        for entry in Counter(tokens).items()
    ]


def build_ranked_term_rows(counts):
    return [(rank, term, n) for rank, (term, n) in enumerate(counts.items(), start=1)]


def build_document_term_rows(matrix_name, token_spec, terms):
    return [
        (matrix_name, i, column, f"text{i}", term, tokens.count(term))
        for i, tokens in split_tokens_by_tweet(token_spec.lower())
        for column, term in enumerate(terms, start=1)
    ]


def build_column_profile_rows(table_name, column_specs):
    parsed_specs = enumerate(
        (spec.split() for spec in column_specs.split(", ")), start=1
    )
    return [
        (table_name, pos, name, dtype, 10, int(n_null))
        for pos, (name, dtype, n_null) in parsed_specs
    ]


def build_report_rows(name, *rows):
    return [(name, rank, *row) for rank, row in enumerate(rows, start=1)]


EXPECTED_ROWS = {
    "read_tweets_csv": [
        (1, 1, 7, None, 'a, "b"', True, None, "2016-07-02T08:15:00", *[None] * 4),
        (1, 2, 8, *[None] * 9),
    ],
    "csv_problems": [
        *((1, 0, "missing_column", name, None) for name in MISSING_EXPORT_COLUMNS),
        (1, 1, "bad_value", "retweet_count", "1.2K"),
        (1, 2, "field_count", "*", "2"),
    ],
    "csv_column_types": [
        ("text", 1, 1, 0, 0, 0, "string"),
        ("id", 1, 2, 0, 2, 2, "integer"),
        ("is_retweet", 1, 1, 1, 0, 0, "boolean"),
        ("time", 1, 1, 0, 0, 0, "string"),
        ("retweet_count", 1, 1, 0, 0, 0, "string"),
    ],
    "load_clean_tweets": [
        (1, None, 'a, "b"', None, None, None, JULY_2, 8),
        (2, *[None] * 7),
    ],
    "load_csv_all_columns": [
        (1, 1, "text", "string", None, None, None, 'a, "b"'),
        (1, 1, "id", "bigint", None, 7, None, None),
        (1, 1, "is_retweet", "boolean", True, None, None, None),
        (1, 1, "time", "string", None, None, None, "2016-07-02T08:15:00"),
        (1, 1, "retweet_count", "string", None, None, None, "1.2K"),
        (1, 2, "id", "bigint", None, 8, None, None),
        (1, 2, "is_retweet", "boolean", *[None] * 4),
        *(
            (1, 2, name, "string", *[None] * 4)
            for name in ("text", "time", "retweet_count")
        ),
    ],
    "csv_dates_and_times": [
        (1, 1, "time", "timestamp", None, datetime(2016, 7, 2, 8, 15)),
        (1, 2, "time", "timestamp", None, None),
    ],
    "corpus_milestones": [
        (10 * decile, i, i, TWEETS[i - 1][1], DATES[i - 1], TWEETS[i - 1][2])
        for decile, i in enumerate([1, *range(1, 11)])
    ],
    "hashtag_echoes": [("#jobs", 1, 1, 1, 1)],
    "merge_feed_into_tweets": [
        *((*tweet, None, None, None, "kept") for tweet in TWEETS if tweet[0] != 4),
        (4, OSSA, "wall", *[None] * 7, "updated"),
        (
            11,
            BRIX,
            "thank care",
            None,
            None,
            "2016-07-03T07:00:00",
            *[None] * 4,
            "inserted",
        ),
    ],
    "refresh_author_matrix": [
        (BRIX, "wall", 3, 3),
        (BRIX, "thank", 3, 2),
        (BRIX, "#jobs", 1, 1),
        (BRIX, "families", 1, 1),
        (BRIX, "care", 1, 0),
        (OSSA, "care", 3, 4),
        (OSSA, "wall", 3, 2),
    ],
    "table_profile": [
        *build_column_profile_rows(
            "raw",
            "tweet_id bigint 0, handle string 0, text string 1, is_retweet boolean 1, "
            "original_author string 9, time string 1, lang string 1, retweet_count bigint 10, "
            "favorite_count bigint 10, source_url string 10",
        ),
        *build_column_profile_rows(
            "clean",
            "tweet_id bigint 0, tweet_num bigint 0, doc_name string 0, author string 0, "
            "text string 1, retweet_count bigint 10, favorite_count bigint 10, "
            "source_url string 10, date date 2, hour int 2",
        ),
    ],
    "first_look_report": [
        *build_report_rows("original_author", ("sam", None, 1)),
        *build_report_rows("handle", (BRIX, None, 5), (OSSA, None, 5)),
        *build_report_rows("lang", ("en", None, 8), ("es", None, 1)),
        *build_report_rows(
            "handle_by_lang",
            (BRIX, "en", 4),
            (OSSA, "en", 4),
            (OSSA, "es", 1),
            (BRIX, "es", 0),
        ),
        *build_report_rows(
            "handle_by_retweet",
            *[(BRIX, "false", 5), (OSSA, "false", 3)],
            *[(OSSA, "true", 1), (BRIX, "true", 0)],
        ),
        *build_report_rows(
            "retweet_by_missing_author",
            *[("false", "true", 8), ("true", "false", 1)],
            *[("false", "false", 0), ("true", "true", 0)],
        ),
    ],
    "build_corpus": CORPUS,
    "original_tweets_corpus": [
        (i, tweet_num, *TWEETS[i - 1][1:3], DATES[i - 1], HOURS[i - 1])
        for tweet_num, i in enumerate([1, 2, 3, 5, 6, 7, 9, 10], start=1)
    ],
    "corpus_summary": [
        (row[0], row[3], *row[-2:], *map(int, lengths))
        for row, lengths in zip(
            CORPUS, "551 231 242 111 221 221 121 000 221 111".split()
        )
    ],
    "corpus_subset_summary": [
        (1, "text1", BRIX, JULY_2, 5, 5, 1),
        (2, "text2", OSSA, JULY_2, 2, 3, 1),
        (10, "text10", OSSA, JULY_2, 1, 1, 1),
    ],
    "document_lookup": [
        ("head" if i <= 6 else "ranges", i, f"text{i}", *TWEETS[i - 1][:3])
        for i in (1, 2, 3, 4, 5, 6, 9, 10)
    ],
    "tokens_full": build_token_position_rows(TOKENS),
    "tokens_words": build_token_position_rows(WORDS),
    "tokens_tweets": build_token_position_rows(TWEET_WORDS),
    "token_bigrams": build_token_position_rows(BIGRAMS),
    "split_sentences": [
        *((i, 1, text, text.lower()) for i, _, text, *_ in TWEETS if i not in (3, 8)),
        *((3, pos, "Wall.", "wall.") for pos in (1, 2)),
    ],
    "distinct_counts_per_tweet": [
        (i, 1, n)
        for i, n in {1: 3, 2: 2, 3: 1, 4: 1, 5: 4, 6: 2, 7: 0, 9: 2, 10: 1}.items()
    ],
    "activity_by_date": [
        (BRIX, JUNE_30, 1, 2.0, 1.0),
        (BRIX, JULY_1, 2, 3.0, 1.5),
        (BRIX, JULY_2, 1, 5.0, 1.0),
        (BRIX, None, 1, 2.0, 1.0),
        (OSSA, JUNE_30, 1, 2.0, 1.0),
        (OSSA, JULY_1, 1, 1.0, 1.0),
        (OSSA, JULY_2, 2, 2.0, 1.0),
        (OSSA, None, 1, 0.0, 0.0),
    ],
    "activity_by_hour": [
        (BRIX, 8, 2, 3.5, 1.0),
        (BRIX, 23, 2, 3.0, 1.5),
        (BRIX, None, 1, 2.0, 1.0),
        (OSSA, 9, 4, 1.75, 1.0),
        (OSSA, None, 1, 0.0, 0.0),
    ],
    "distinct_length_by_date": [
        (BRIX, JUNE_30, 1.0, 2.0),
        (BRIX, JULY_1, 1.0, 2.5),
        (BRIX, JULY_2, 1.0, 3.0),
        (BRIX, None, 1.0, None),
        (OSSA, JUNE_30, 1.0, 2.0),
        (OSSA, JULY_1, 1.0, 1.0),
        (OSSA, JULY_2, 1.0, 1.5),
    ],
    "kwic_exact": [
        ("thank", 1, 1, "", "Thank", "you , families !"),
        ("thank", 9, 1, "", "thank", "wall"),
    ],
    "kwic_glob": [("famil*", 1, 4, "Thank you ,", "families", "!")],
    "keyword_context_terms": [
        ("thank", 1, "families", 1, 0, 1),
        ("thank", 2, "wall", 1, 0, 1),
        ("famil*", 1, "thank", 1, 1, 0),
    ],
    "watchlist_hits_by_author": [
        (1, BRIX, 2, 2, 1),
        (2, BRIX, 3, 2, 1),
        (2, OSSA, 2, 2, 1),
    ],
    "top_features_report": [
        *build_report_rows("raw", *RAW_TERM_COUNTS.items()),
        *build_report_rows("clean", *CLEAN_TERM_COUNTS.items()),
    ],
    "content_words": [
        (i, TWEETS[i - 1][1], DATES[i - 1], HOURS[i - 1], pos, word)
        for i, pos, word in build_token_position_rows(WORDS)
        if word not in ("the", "you")
    ],
    "frequent_words": [
        (word, n, rank) for rank, word, n in build_ranked_term_rows(WORD_COUNTS)
    ],
    "word_counts_by_author": AUTHOR_WORD_COUNTS,
    "top_terms_per_author": [
        *(
            (BRIX, rank, term, n, n / 7)
            for rank, term, n in build_ranked_term_rows(TERM_COUNTS_BY_AUTHOR[BRIX])
        ),
        *(
            (OSSA, rank, term, n, n / 6)
            for rank, term, n in build_ranked_term_rows(TERM_COUNTS_BY_AUTHOR[OSSA])
        ),
    ],
    "top_bigrams_by_month": [
        (date(2016, 6, 1), 1, "thank_wall", 1, 1),
        (JULY_1, 1, "care_wall", 1, 1),
        (JULY_1, 2, "thank_families", 1, 1),
        (JULY_1, 3, "wall_care", 1, 1),
        (JULY_1, 4, "wall_wall", 1, 1),
    ],
    "cloud_top_words": [
        (word, n, n / 5, rank)
        for rank, word, n in build_ranked_term_rows(WORD_COUNTS | {"t.example": 1})
    ],
    "cloud_words_by_author": [
        (rank, *row, "blue" if row[0] == OSSA else "red")
        for rank, row in enumerate(AUTHOR_WORD_COUNTS, 1)
    ],
    "dtm_raw": cells(TOKENS),
    "dtm_bigrams": cells(BIGRAMS),
    "dtm_clean": cells(CLEAN_TERMS),
    "dtm_by_author": [
        (author, *entry)
        for author, counts in TERM_COUNTS_BY_AUTHOR.items()
        for entry in counts.items()
    ],
    "dtm_block": [
        *build_document_term_rows("raw", TOKENS, list(RAW_TERM_COUNTS)[:10]),
        *build_document_term_rows("bigrams", BIGRAMS, BIGRAM_ORDER),
        *(
            (
                "by_author",
                row,
                column,
                author,
                term,
                TERM_COUNTS_BY_AUTHOR[author].get(term, 0),
            )
            for row, author in [(1, BRIX), (2, OSSA)]
            for column, term, _ in build_ranked_term_rows(CLEAN_TERM_COUNTS)
        ),
    ],
    "dtm_shapes": [
        ("raw", 10, 9, 11, 18, 22, 18 / 110),
        ("bigrams", 10, 7, 12, 12, 13, 0.1),
        ("clean", 10, 8, 5, 11, 13, 0.22),
        ("by_author", 2, 2, 5, 6, 13, 0.6),
        ("shared_train", 5, 5, 3, 6, 7, 0.4),
        ("shared_test", 2, 2, 3, 3, 4, 0.5),
    ],
    "train_test_split": [(i, i > 2, author == BRIX) for i, author, *_ in TWEETS],
    "stratified_split": [(i, author, i > 2) for i, author, *_ in TWEETS],
    "split_vocabulary": [
        *((word, True, True, True) for word in ("wall", "care", "thank")),
        *((word, True, False, False) for word in ("#jobs", "the")),
        *((word, False, True, False) for word in ("you", "families")),
    ],
    "vocabulary_overlap": [(5, 5, 3)],
    "training_vocabulary": [
        ("wall", 0, 4, 3),
        ("care", 1, 2, 2),
        ("#jobs", 2, 1, 1),
        ("thank", 3, 1, 1),
    ],
    "dtm_aligned_test": [(1, 3, "thank", 1), (2, 0, "wall", 1), (2, 1, "care", 2)],
    "features_match": [
        ("before", 4, 4, 1, 1, 0, False),
        ("after", 4, 4, 0, 0, 4, True),
    ],
    "dtm_shared_words": [(i, word, i > 2, n) for i, word, n in cells(SHARED_WORDS)],
    "dtm_shared_block": [
        (row, column, i, word, int(counts[column - 1]))
        for row, (i, counts) in enumerate(
            zip([3, 4, 6, 9, 10], "200 010 010 101 100".split()), 1
        )
        for column, word in enumerate(["wall", "care", "thank"], start=1)
    ],
    "tweets_kept_in_matrix": [
        (i, i > 2, author == BRIX, author, text)
        for i, author, text, *_ in TWEETS
        if i not in (5, 7, 8)
    ],
    "sparse_vectors": [
        (1, False, True, 3, 1, "2:1"),
        (2, False, False, 3, 2, "0:1 1:2"),
        (3, True, True, 3, 1, "0:2"),
        (4, True, False, 3, 1, "1:1"),
        (6, True, False, 3, 1, "1:1"),
        (9, True, True, 3, 2, "0:1 2:1"),
        (10, True, False, 3, 1, "0:1"),
    ],
    "bayes_fit": [
        ("wall", 3, 1, 4 / 9, 2 / 7),
        ("#jobs", 1, 0, 2 / 9, 1 / 7),
        ("thank", 1, 0, 2 / 9, 1 / 7),
        ("care", 0, 2, 1 / 9, 3 / 7),
    ],
    "bayes_predict": [
        (1, True, True, 14 / 23, 9 / 23),
        (2, False, False, 686 / 7247, 6561 / 7247),
    ],
    "bayes_correct_tweets": [
        (1, True, 14 / 23, "Thank you, families!"),
        (2, False, 686 / 7247, "care wall care"),
    ],
    "bayes_accuracy": [(2, 1, 1, 0, 0, 1.0, 0.5)],
    "bayes_threshold_curve": [
        (1, 0.442, 1, 0, 1.0, 1.0, 0.0, 1.0),
        (2, -2.258, 1, 1, 0.5, 1.0, 1.0, 0.5),
    ],
    "bayes_telling_terms": [
        (True, 1, "#jobs", 1, 0, 14 / 9),
        (True, 2, "thank", 1, 0, 14 / 9),
        (True, 3, "wall", 3, 1, 14 / 9),
        (True, 4, "care", 0, 2, 7 / 27),
        (False, 1, "care", 0, 2, 27 / 7),
        (False, 2, "#jobs", 1, 0, 9 / 14),
        (False, 3, "thank", 1, 0, 9 / 14),
        (False, 4, "wall", 3, 1, 9 / 14),
    ],
    "score_new_texts": [(1, 1, False, 7 / 34, 27 / 34), (2, 0, False, 0.5, 0.5)],
    "bayes_cross_validation": [
        (1, 8, 5, 2, 0, 0.0),
        (2, 8, 5, 2, 2, 1.0),
        (3, 8, 5, 2, 1, 0.5),
        (4, 8, 4, 2, 2, 1.0),
        (5, 8, 4, 2, 1, 0.5),
    ],
    "bayes_accuracy_over_time": [(JULY_2, 3, 1, 2, 2, 2 / 3)],
    "bayes_leading_authors": [
        (1, 1, 0, None, (1 / 4) / (1 / 4 + 2 / 9 + 1 / 7)),
        (2, 2, 2, OSSA, (18 / 343) / (1 / 64 + 4 / 729 + 18 / 343)),
    ],
    "bayes_long_documents": [(1, BRIX, BRIX, 14 / 23), (2, OSSA, OSSA, 6561 / 7247)],
    "word_removal_effects": [
        (1, "Thank", True, 14 / 23, 0.5, True),
        (1, "you", True, 14 / 23, 14 / 23, False),
        (1, "families", True, 14 / 23, 14 / 23, False),
        (2, "care", False, 6561 / 7247, 9 / 23, True),
        (2, "wall", False, 6561 / 7247, 729 / 778, False),
    ],
    "stream_load_csv_files": [
        (1, 1, 7, None, 'a, "b"', None, None, None, JULY_2, 8),
        (1, 2, 8, *[None] * 7),
    ],
    "stream_latest_tweets": [
        (4, 3, datetime(2016, 10, 1, 0, 3), OSSA, "wall", *[None] * 5),
        (
            11,
            2,
            datetime(2016, 10, 1, 0, 2),
            BRIX,
            "thank care",
            None,
            None,
            None,
            JULY_3,
            7,
        ),
    ],
    "stream_activity_by_date": [(BRIX, JULY_3, 1, 2.0, 1.0), (OSSA, None, 1, 1.0, 1.0)],
    "stream_keyword_contexts": [
        (1, 11, 1, "", "thank", "wall"),
        (1, 11, 1, "", "thank", "care"),
        (2, 11, 2, "thank", "wall", ""),
        (2, 4, 1, "", "wall", ""),
    ],
    "stream_daily_top_terms": [
        *build_report_rows(JUNE_30, ("care", 1), ("thank", 1), ("wall", 1)),
        *build_report_rows(JULY_1, ("wall", 2), ("#jobs", 1), ("care", 1)),
        *build_report_rows(
            JULY_2, ("care", 2), ("wall", 2), ("families", 1), ("thank", 1)
        ),
    ],
    "stream_score_tweets": [
        (1, 11, True, 196 / 277, True, True),
        (2, 11, False, 98 / 341, True, False),
        (3, 4, True, 14 / 23, False, False),
        (4, None, False, 7 / 34, None, None),
    ],
    "stream_update_bayes": [
        ("wall", 3, 1, 4 / 11, 2 / 7),
        ("#jobs", 1, 0, 2 / 11, 1 / 7),
        ("thank", 2, 0, 3 / 11, 1 / 7),
        ("care", 1, 2, 2 / 11, 3 / 7),
    ],
}
# These analyses need higher term counts, or the ten tweets as a CSV export.
EXPECTED_HIGH_FREQUENCY_ROWS = {
    "cloud_terms": [
        ("wall", 70, 1.0, 1),
        ("care", 50, 5 / 7, 2),
        ("jobs", 40, 4 / 7, 3),
    ],
    "comparison_terms": [
        ("wall", BRIX, 60, 70, 0.75, 0.25),
        ("care", OSSA, 30, 50, 0.75, 0.25),
    ],
    "classify_authors_from_csv": [
        (1, True, True, 14 / 23, 1.0),
        (2, False, False, 686 / 7247, 1.0),
    ],
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    def write_example_archive(tweets, csv_content):
        return write_archive(
            tmp_path_factory.mktemp("example"),
            tweets=[dict(zip(FIELDS, tweet)) for tweet in tweets],
            tweet_feed=FEED,
            tweet_files=[{"file_id": 1, "file_name": "x.csv", "content": csv_content}],
            new_texts=[{"text_id": 1, "text": "Care, please"}, {"text_id": 2}] * 2,
            stop_words=[
                {"word": word, "lexicon": "english"} for word in ("the", "you")
            ],
            keyword_patterns=[
                {"pattern_id": 1, "keyword": "THANK"},
                {"pattern_id": 2, "keyword": "*a?l"},
            ],
            documents=[
                dict(zip(["doc_id", "lang", "text"], tweet)) for tweet in tweets
            ],
        )

    tweets_csv = "handle,text\n" + "".join(
        f'{row[1]},"{row[2] or ""}"\n' for row in TWEETS
    )
    default_dir = write_example_archive(TWEETS, EXPORT)
    high_freq_dir = write_example_archive(HIGH_FREQUENCY_TWEETS, tweets_csv)
    return dict.fromkeys(EXPECTED_ROWS, default_dir) | dict.fromkeys(
        EXPECTED_HIGH_FREQUENCY_ROWS, high_freq_dir
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", EXPECTED_ROWS | EXPECTED_HIGH_FREQUENCY_ROWS)
def test_analysis_returns_expected_rows(spark, folders, name):
    actual = collect_validated_rows(ANALYSES[name], spark, folders[name])
    assert_same_rows(actual, (EXPECTED_ROWS | EXPECTED_HIGH_FREQUENCY_ROWS)[name])
