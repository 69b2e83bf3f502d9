"""Edge-case tables with many ties, duplicates and malformed values, skewed towards one bank, author and review.

All data is synthetic, including the malformed payloads and files.
"""

import json
import random
from datetime import datetime, timedelta

from starsift.schemas import RAW_REVIEWS, REQUIRED_RAW_COLUMNS, SENTIMENTS, THEMES
from tests.builders import REGISTRY, csv_text, make_landed_file, line, review

EDGE_CASE_TEXTS = [
    None,
    "",
    "N/A",
    "None",
    " N/A ",
    "none",
    " \t\n",
    "\u00a0\u3000\x1c",
    "\u200b",
    "good",
    "GOOD",
    'Says "hi", then\r\ncrashes',
    "ends in \\",
    '""',
    "#1 app",
    "lone\rreturn",
    "\U0001d400\U0001d401\U0001d402 ｚｚｚ",
    "👍🏽",
    "ጥሩ\u00a0ነው",
    "long " * 700,
]
EDGE_CASE_TIMES = [
    None,
    "",
    "N/A",
    "yesterday",
    "03/05/2024",
    "2024-02-30",
    "2024-3-5",
    "2024-03-05 24:00:00",
    "2024-03-05 10:00",
    " 2024-03-05",
    "2024-03-05\n",
    "2024-03-05Z",
    "2024-03-05 10:00:00.1234567",
    "2024-02-29",
    "2023-12-31 23:59:59",
    "2024-03-10 02:30:00",
    "2024-03-05T23:30:00-05:00",
    "2024-03-05T01:00:00.25+03:00",
    "2024-06-10T08:00:00Z",
    "0001-01-01",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
]
EDGE_CASE_NUMBERS = [
    None,
    "4",
    "4.5",
    3.0,
    2.9,
    -1,
    0,
    6,
    "five",
    "4 stars",
    "",
    " 4",
    "+4",
    "04",
    "4e0",
    True,
    [4],
    2**64,
]
WORDS = "login fails slow transfer great fees never works the app is not very".split()


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_value(default, alternatives, default_prob=0.75):
        return default if rng.random() < default_prob else rng.choice(alternatives)

    def sample_timestamp(start: datetime, days: int) -> datetime:
        return start + timedelta(hours=6 * rng.randrange(4 * days))

    def make_raw_review() -> dict:
        bank = sample_value(REGISTRY[0], REGISTRY[:4], default_prob=0.3)
        review_time = sample_timestamp(datetime(2023, 12, 1), 210)
        return review(
            review_id=sample_value(
                f"r{rng.randrange(500)}", [None, "", "NA", "hot", "R1"]
            ),
            review_text=sample_value(
                " ".join(rng.choices(WORDS, k=rng.choice([1, 2, 3, 12]))),
                EDGE_CASE_TEXTS,
            ),
            rating=sample_value(
                rng.choice(
                    [1.0, 2.0] if review_time.month == 2 else [3.0, 4.0, 5.0, 5.0]
                ),
                [
                    None,
                    float("nan"),
                    0.0,
                    0.5,
                    1.0,
                    1.5,
                    2.5,
                    4.5,
                    5.5,
                    -1.0,
                    float("inf"),
                ],
            ),
            review_date=sample_value(str(review_time), EDGE_CASE_TIMES),
            user_name=sample_value(
                f"Person {rng.randrange(150)}",
                [None, "", "null", "Anonymous", "Ana", "ana"],
            ),
            thumbs_up=sample_value(rng.randrange(3), [None, -4, 2**53 + 1]),
            reply_content=sample_value(None, ["", "N/A", " ", 'Open "Help",\nplease']),
            bank_code=sample_value(
                bank["bank_code"],
                [None, "", "NULL", "a", " A", "GONE", "Ｚ", "\U0001d400"],
                default_prob=0.9,
            ),
            bank_name=sample_value(
                bank["bank_name"],
                [None, "nan", "alpha bank", "Old Name"],
                default_prob=0.9,
            ),
            app_id=sample_value(
                rng.choice(["5.1", "5.1.0", "5.9", "5.10", "05.1", "10"]),
                [None, "N/A", "5.", "5..1", "v5", "5.1\n", "1234567890"],
            ),
            source=sample_value("Google Play", [None, "n/a"]),
        )

    def make_feed_line(line_id: int, fields: dict, fetched_at: datetime) -> dict:
        included_fields = [
            (key, value) for key, value in fields.items() if rng.random() < 0.93
        ]
        text = json.dumps(
            dict(rng.sample(included_fields, len(included_fields))),
            ensure_ascii=rng.random() < 0.5,
        )
        edge_case_payloads = [
            None,
            "",
            " ",
            "{}",
            "null",
            "[]",
            "429",
            f"[{text}]",
            text[:-9],
            text + "x",
            text * 2,
            f" {text}\n",
        ]
        lang, country = sample_value(
            ("en", "et"), [("EN", "et"), ("en", "us"), ("am", "et")], default_prob=0.85
        )
        packages = [bank["package_id"] for bank in REGISTRY[:4]] + [
            "com.example.stray",
            "COM.EXAMPLE.ALPHA",
        ]
        return line(
            line_id,
            sample_value(text, edge_case_payloads, default_prob=0.9),
            package_id=sample_value(packages[0], packages, default_prob=0.6),
            lang=lang,
            country=country,
            fetched_at=fetched_at,
        )

    def make_review_line(line_id: int) -> dict:
        row = make_raw_review()
        fetched_at = sample_timestamp(datetime(2024, 2, 25, 2, 30), 20)
        fields = dict(
            reviewId=row["review_id"],
            content=row["review_text"],
            score=sample_value(rng.choice([1, 1, 2, 5]), EDGE_CASE_NUMBERS[:-1]),
            at=sample_value(
                str(
                    fetched_at
                    - timedelta(hours=rng.choice([-1, 0, 2.5, 30, 96, 97, 168, 400]))
                ),
                EDGE_CASE_TIMES,
            ),
            userName=row["user_name"],
            thumbsUpCount=sample_value(row["thumbs_up"], EDGE_CASE_NUMBERS),
            replyContent=row["reply_content"],
            reviewCreatedVersion=row["app_id"],
        )
        extra_fields = (
            {"Score": 1, "device": {"score": None, "at": "}"}}
            if fetched_at.month == 3
            else {}
        )
        return make_feed_line(
            line_id,
            fields | extra_fields,
            fetched_at + timedelta(microseconds=sample_value(0, [250])),
        )

    def make_app_line(line_id: int) -> dict:
        fields = dict(
            title=sample_value(
                "Alpha Mobile", [None, "N/A", "Alpha, Pay & Save", "Alpha Go™"]
            ),
            score=sample_value(rng.choice([4.2, 4.15, 4.1, 3.9]), EDGE_CASE_NUMBERS),
            ratings=sample_value(rng.randrange(1000), EDGE_CASE_NUMBERS),
            reviews=sample_value(rng.randrange(100), EDGE_CASE_NUMBERS),
            installs=sample_value("500,000+", [None, "", "1,000,000+"]),
        )
        return make_feed_line(
            line_id,
            fields,
            sample_timestamp(datetime(2024, 2, 28, 2, 30), sample_value(20, [120])),
        )

    def make_review_file(file_id: int) -> dict:
        columns = sample_value(
            RAW_REVIEWS.names,
            [
                REQUIRED_RAW_COLUMNS,
                ["x, y", *RAW_REVIEWS.names, "Rating"],
                RAW_REVIEWS.names[2:],
            ],
            default_prob=0.4,
        )
        rows = [
            make_raw_review() | dict(thumbs_up=sample_value(1, EDGE_CASE_NUMBERS))
            for _ in range(rng.randrange(12))
        ]
        text = csv_text(
            rows, rng.sample(columns, len(columns)), rng.choice(["\n", "\r\n", "\n\n"])
        )
        variants = [None, "", "\n", "\ufeff", "\ufeff" + text, "\r\n" + text]
        variants += [text.rstrip(), text[:-25], text + 'r,"cut']
        return make_landed_file(
            file_id,
            sample_value(text, variants, default_prob=0.4),
            sample_timestamp(datetime(2024, 4, 1), 90),
        )

    def make_app_info(bank: dict, score, reviews, installs) -> dict:
        return bank | dict(
            app_id=bank["package_id"],
            title="Saved",
            score=score,
            reviews=reviews,
            installs=installs,
        )

    return dict(
        bank_registry=REGISTRY,
        raw_reviews=[make_raw_review() for _ in range(1200)]
        + [review(review_id="hot", thumbs_up=2)] * 600
        + [review(bank_code="ONE"), review(bank_code="UNDATED", review_date=None)],
        review_payloads=[
            make_review_line(line_id) for line_id in rng.sample(range(9000), 1000)
        ],
        app_payloads=[
            make_app_line(line_id) for line_id in rng.sample(range(9000), 500)
        ],
        review_files=[make_review_file(file_id) for file_id in range(60)],
        app_info=[
            make_app_info(REGISTRY[0], 4.2, 100, "500,000+"),
            make_app_info(REGISTRY[1], 0.0, 0, "N/A"),
            make_app_info(REGISTRY[4], float("nan"), None, "1" * 19),
            make_app_info(
                dict(bank_code="GONE", bank_name="Gone", package_id="com.example.gone"),
                None,
                -1,
                "10++",
            ),
        ],
        review_labels=[
            dict(
                label_id=label_id,
                review_id=sample_value(
                    f"r{rng.randrange(600)}", ["hot", "NA"], default_prob=0.95
                ),
                sentiment=rng.choice([None, *SENTIMENTS]),
                theme=rng.choice([None, *THEMES]),
            )
            for label_id in range(300)
        ],
    )
