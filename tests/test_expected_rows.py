"""Jobs on a few made-up articles, against rows written out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from slant.plans import audit, features, incoming
from slant.session import new_path
from slant.sources.schemas import SCHEMAS

# (article_id, source, leaning, clean_title, clean_content, content), all made up for the test.
TAX = (1, "Gazette", "left", "Tax Plan", "The tax vote", "One\r\n\ntwo")
ARTICLES = [
    TAX,
    TAX,
    (2, "Gazette", "left", None, "Budget", None),
    (3, "Herald", "right", "  ", "Vote", ""),
    (4, "Herald", None, "Storm", "", "x"),
    (5, "Herald", "right", None, None, None),
    (6, "Gazette", "center", "", " ", "y"),
]
# (article_id, published_at, ingested_at): a copy, a second delivery and one without a date.
DELIVERIES = [
    (1, datetime(2024, 5, 1, 9), datetime(2024, 5, 2, 10, 5)),
    (1, datetime(2024, 5, 1, 9), datetime(2024, 5, 2, 10, 5)),
    (1, datetime(2024, 5, 2, 9), datetime(2024, 5, 2, 10, 59)),
    (2, None, datetime(2024, 5, 2, 11)),
    (3, datetime(2024, 5, 3, 1), datetime(2024, 5, 3, 1)),
]
TAX_TEXT = "tax plan the tax vote"


@pytest.fixture(scope="module")
def folder(spark):
    path = new_path(spark, "by_hand")

    def write(table: str, rows: list[dict]) -> None:
        schema = SCHEMAS[table]
        values = [tuple(row.get(name) for name in schema.names) for row in rows]
        spark.createDataFrame(values, schema).write.parquet(f"{path}/{table}.parquet")

    named = lambda names, rows: [dict(zip(names.split(), row)) for row in rows]
    write("news_articles", named("article_id source leaning clean_title clean_content content", ARTICLES))
    write("incoming_articles", named("article_id published_at ingested_at", DELIVERIES))
    # A stop word of another language stays in English text.
    write("stop_terms", named("term lang", [("the", "en"), ("vote", "xx")]))
    return path


EXPECTED = [
    (audit.dataset_shape, [(7, 26)]),
    (audit.null_counts, [("leaning", 1), ("clean_title", 2), ("clean_content", 1)]),
    (audit.class_distribution, [("left", 3), ("right", 2), ("center", 1), (None, 1)]),
    (audit.blank_text_rows, [ARTICLES[3][:5], ARTICLES[4][:5], ARTICLES[6][:5]]),
    (
        audit.combine_text,
        [(*a[:3], text) for a, text in zip(ARTICLES, [TAX_TEXT, TAX_TEXT, "budget", "vote", "storm", "", ""])],
    ),
    (
        audit.prepare_article_text,
        [(*a[:3], text) for a, text in zip(ARTICLES, [TAX_TEXT, TAX_TEXT, "budget", "vote", "storm"])],
    ),
    (
        audit.text_preview,
        [(*a[:3], "One two" if a is TAX else a[5], a[4]) for a in ARTICLES],
    ),
    (
        audit.head_rows,
        [(1, "left", TAX_TEXT), (1, "left", TAX_TEXT), (2, "left", "budget"), (3, "right", "vote"), (4, None, "storm")],
    ),
    (audit.ranked_class_distribution, [(1, "left", 3), (2, "right", 1), (3, None, 1)]),
    (
        audit.publisher_class_distribution,
        [
            ("Gazette", "left", 3, 4, 0.75),
            ("Gazette", "center", 1, 4, 0.25),
            ("Herald", "right", 2, 3, 2 / 3),
            ("Herald", None, 1, 3, 1 / 3),
        ],
    ),
    (audit.audit_raw_articles, [(7, 26, 1, 2, 1, 3, 6, 1)]),
    (
        audit.quarantine_invalid_articles,
        [(4, "Herald", None, "null_label"), (5, "Herald", "right", "empty_text"), (6, "Gazette", "center", "empty_text")],
    ),
    (
        features.tokenize,
        [(1, TAX_TEXT.split()), (1, TAX_TEXT.split()), (2, ["budget"]), (3, ["vote"]), (4, ["storm"])],
    ),
    (
        features.remove_stop_words,
        [(1, ["tax", "plan", "tax", "vote"])] * 2 + [(2, ["budget"]), (3, ["vote"]), (4, ["storm"])],
    ),
    (
        features.token_count_profile,
        [("left", 3, 11, 9, 11 / 3, 5, 1 - 9 / 11), ("right", 1, 1, 1, 1.0, 1, 0.0), (None, 1, 1, 1, 1.0, 1, 0.0)],
    ),
    (
        incoming.incoming_arrivals_per_hour,
        [
            (datetime(2024, 5, 2, 10), datetime(2024, 5, 2, 11), 3, 2),
            (datetime(2024, 5, 2, 11), datetime(2024, 5, 2, 12), 1, 1),
            (datetime(2024, 5, 3, 1), datetime(2024, 5, 3, 2), 1, 1),
        ],
    ),
    (
        incoming.late_arrival_report,
        [(datetime(2024, 5, 2).date(), 3, 1, 1, 25 + 5 / 60), (datetime(2024, 5, 3).date(), 1, 0, 0, 0.0)],
    ),
]


@pytest.mark.parametrize("job, expected", EXPECTED, ids=[job.__name__ for job, _ in EXPECTED])
def test_expected_rows(spark, folder, job, expected):
    got = [tuple(row) for row in job(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
