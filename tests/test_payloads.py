"""Check payload parsing. The malformed payloads are synthetic test data."""

import json
import random
from datetime import datetime

from starsift.operators import ingest, listings
from starsift.sources import payloads
from tests.builders import REGISTRY, make_df, line, table


def is_one_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except (TypeError, ValueError):
        return False


def test_payload_validation_matches_strict_json_parser(spark):
    valid_json = '{"a": "x\\"y", "b": [1.5, {"c": null}], "d": {"e": true}, "f": -2e3}'
    rng = random.Random(1)
    texts = [
        None,
        "",
        "null",
        "[{}]",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{},{"seal":"0"}]',
    ]
    texts += [" {} ", *(valid_json[:end] for end in range(len(valid_json) + 1))]
    for _ in range(3000):
        offset = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:offset]
            + rng.choice('{}[],:"\\ 0x\t')
            + valid_json[offset + rng.randrange(3) :]
        )
    valid_payloads = (
        payloads.readable(make_df(spark, payload=texts))
        .select("payload")
        .toArrow()["payload"]
        .to_pylist()
    )
    assert set(valid_payloads) == set(filter(is_one_object, texts))


def test_defaults_apply_only_to_missing_keys(spark):
    keys = [field.key for field in ingest.REVIEW_FIELDS.values()]
    lines = [
        line(1, {}, fetched_at=datetime(2024, 3, 10, 2, 30, 0, 5)),
        line(2, dict.fromkeys(keys)),
    ]
    parsed_df = ingest.parse_landed_reviews(
        table(spark, "review_payloads", lines), table(spark, "bank_registry", REGISTRY)
    )
    missing_keys_row, explicit_nulls_row = (
        parsed_df.orderBy("line_id").select(*ingest.REVIEW_FIELDS).collect()
    )
    assert missing_keys_row == (
        "",
        "",
        0.0,
        "2024-03-10 02:30:00",
        "Anonymous",
        0,
        None,
        "N/A",
    )
    assert explicit_nulls_row == (None,) * 8


def test_latest_listing_ignores_failed_fetches(spark):
    lines = [
        line(1, {"title": "Old", "score": 4}),
        line(2, {"title": "New", "score": "4.5", "ratings": "many", "installs": None}),
        line(3, "request timed out", fetched_at=datetime(2025, 1, 1)),
    ]
    latest_df = listings.get_latest_listings(
        table(spark, "app_payloads", lines), table(spark, "bank_registry", REGISTRY)
    )
    assert latest_df.collect() == [
        ("com.example.alpha", "New", 4.5, None, 0, None, "A", "Alpha Bank")
    ]
