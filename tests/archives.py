"""Builders for small test archives. All accounts, texts and files are synthetic."""

import datetime
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from penprint.plans.inputs import HIGHLIGHTED_AUTHOR, TARGET_AUTHOR
from penprint.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u00a0\u2028",
    "!!!",
    "The and of",
    "Thank you, Ohio! #Jobs https://t.example/Ab1",
    "We don't stop. WE DON'T STOP. We don’t stop.",
    '@Sam said "well-run" FAMILIES\r\nwin 3.5 times',
    "Élan für niños 🙂🙂 e\u0301 \u0301 $5 c++ ￮",
    "Mr. Lee left.)” \u00a0Then?!\tno.\u00a0yes\x0b.",
    "ΟΔΟΣ İstanbul ЩИ 東京、大阪。",
    "HTTP://T.example/X (https://t.example/y) http:// xhttp://a httpſ://b",
    "_ #_ _-_ _a a_ a_b_c b_c #! ## #a#b (@sam) @@sam a--b a..b a'_b",
    "terror thank terror #terror terror-linked thanks family's anti-immigrant Immigrants",
    "back\\slash 100% job% j_bs jobs a.m axm [a-z] ( !\x85 \x85",
    "thank",
    "a-" * 3_000 + "z " + "a." * 3_000 + "z",
    "wall " * 2_000 + "great " * 500,
    "schools " * 2_000,
]
EDGE_CASE_TIMES = [
    None,
    "",
    "2016-07-01T23:59:59",
    "2016-07-02 00:00:00Z",
    "2016-02-30T10:00:00",
    "2016-02-29T24:00:00",
    "2016-07-03T08:15",
    " 2016-07-03T08:15:00",
    "07/04/2016 09:00:60",
    "0000-01-01T01:00:00",
    "0001-01-01T01:00:00.250-05:00",
    "1582-10-10T05:00:00",
    "9999-12-31",
    "２016-07-05T1２:00:00",
    "2016-7-5  T10:00:00",
]
_HEADER = (
    "id,handle,text,is_retweet,original_author,time,lang,retweet_count,favorite_count"
)
# Synthetic CSV exports that are deliberately malformed.
EDGE_CASE_FILES = {
    -4: f'\ufeff{_HEADER},source_url\r\n1,ann,"a, ""b""\r\n\r\nc\\",TRUE,NA,,"NA",+5,-0,""\r\n',
    3: None,
    4: "",
    5: _HEADER,
    7: '\n\n"text",id,"say ""x"""\n\n \n""\nshort\nlong,2,3,4\nx,2.71E+13,1e5\n,,\ny, 7,.5',
    10: f"{_HEADER}\n9223372036854775808,bo,t,no,,2016-07-02T08:15:00,en,1.2K,٣\n" * 2,
    11: 'id,,retweet_count\n-9223372036854775808,false,007\n9223372036854775807,False,"1\n"\n',
}
EDGE_CASE_KEYWORDS = [
    None,
    "",
    " jobs",
    "thank",
    "thank",
    "FAMIL*",
    "*",
    "?",
    "*-*-*",
    "j_bs",
]
EDGE_CASE_KEYWORDS += r"job% a.m a?m ( [a-z]* \ ΟΔΟΣ *Σ 🙂 w**l *a*l? $".split()


def write_rows(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Write rows to a Parquet file using the schema of `table_name`. Missing columns are null."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_archive(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir`. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_delivery(
    delivery_id: int, minute: int, tweet_id: int | None, **fields: object
) -> dict:
    """Build a feed row received `minute` minutes after a fixed start time."""
    received_at = datetime.datetime(2016, 10, 1) + datetime.timedelta(minutes=minute)
    return fields | {
        "delivery_id": delivery_id,
        "received_at": received_at,
        "tweet_id": tweet_id,
    }


def _make_random_tweet(rng: random.Random, tweet_id: int) -> dict:
    handle = rng.choice(
        [TARGET_AUTHOR] * 4 + [HIGHLIGHTED_AUTHOR, "ann", "Ann", "ann ", "", None]
    )
    author_words = (
        ["wall", "Great", "#Jobs"] if handle == TARGET_AUTHOR else ["schools", "care"]
    )
    words = (
        author_words * 3 + "the vote thank families today wall care town ! , .".split()
    )
    return {
        "tweet_id": tweet_id,
        "handle": handle,
        "text": " ".join(rng.choices(words, k=rng.randint(1, 12))),
        "is_retweet": rng.choice([False, False, True, None]),
        "original_author": rng.choice([None, None, "sam", ""]),
        "time": rng.choice(EDGE_CASE_TIMES),
        "lang": rng.choice(["en", "en", "EN", "", None]),
        "retweet_count": rng.choice([None, 0, 2**62]),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, duplicates, boundary IDs, author skew and edge-case texts."""
    rng = random.Random(7)
    ids = [-(2**63), -1, 0, 2**63 - 2, 2**63 - 1, *rng.sample(range(1, 5_000), 345)]
    tweets = [_make_random_tweet(rng, tweet_id) for tweet_id in ids]
    for tweet, text in zip(tweets, EDGE_CASE_TEXTS * 4):
        tweet["text"] = text

    feed = []
    for delivery_id, text in enumerate(EDGE_CASE_TEXTS * 3):
        tweet_id = rng.choice(
            [None, 9_000, 9_000, rng.choice(ids), rng.randint(9_001, 9_020)]
        )
        fields = _make_random_tweet(rng, tweet_id) | {"text": text}
        feed.append(make_delivery(delivery_id, rng.randint(0, 3), **fields))
    feed += feed[5:12]

    csv_body = "".join(f'{t["handle"] or ""},"{t["text"]}"\n' for t in tweets[-60:])
    files = EDGE_CASE_FILES | {
        20: "handle,text\n" + csv_body,
        21: "handle,text\n" + csv_body,
    }
    new_texts = [{"text_id": i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)]
    new_texts += [
        {"text_id": t["tweet_id"] + 100, "text": t["text"]} for t in tweets[-12:]
    ]
    requested_ids = [*ids[:16], *ids[-4:], ids[5], ids[5], None, 123_456]
    english_stop_words = [
        "the",
        "the",
        "and",
        "of",
        "we",
        "don't",
        "you",
        "a\\",
        "${x}",
    ]
    return {
        "tweets": tweets,
        "tweet_feed": feed,
        "tweet_files": [
            {"file_id": i, "file_name": "x.csv", "content": c} for i, c in files.items()
        ],
        "new_texts": new_texts + new_texts[:8],
        "explain_requests": [
            {"request_id": i, "tweet_id": t} for i, t in enumerate(requested_ids)
        ],
        "stop_words": [
            {"word": word, "lexicon": "english"} for word in english_stop_words
        ]
        + [{"word": "today", "lexicon": "house"}],
        "keyword_patterns": [
            {"pattern_id": i, "keyword": k} for i, k in enumerate(EDGE_CASE_KEYWORDS)
        ],
        "documents": [
            {"doc_id": t["tweet_id"], "text": t["text"], "lang": t["handle"]}
            for t in tweets
        ],
    }
