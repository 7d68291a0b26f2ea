"""The worked examples of the promotion grid, subject table, title links feed and campaign
matching, on rows built here. All ids, titles and links are made up for the tests."""

from __future__ import annotations

from collections import Counter


from tests.conftest import make_df


def test_title_subjects_example(spark, schemas, tmp_tables):
    from quillspark.plans.books import title_subjects

    rows = [
        {"doc_id": "d1", "primary_isbn": "P1", "title": "T", "bisacs": ["A", "B"]},
        {"doc_id": "d2", "primary_isbn": None, "title": "None", "bisacs": ["C"]},
        {"doc_id": "d3", "primary_isbn": "P3", "title": "T3", "bisacs": []},
        {"doc_id": "d4", "primary_isbn": "P4", "title": "T4"},
    ]
    d = tmp_tables({"book_docs": make_df(spark, schemas["book_docs"], rows)})
    got = Counter(tuple(r) for r in title_subjects(spark, d).collect())
    assert got == Counter([("A", "T", "P1"), ("B", "T", "P1"), ("C", "", "")])


def _title_links_tables(spark, schemas):
    books = [
        {"doc_id": "d1", "primary_isbn": "P1", "asin": "A1", "retailer_site_links": '{"6": [{"name": "Apple", "url": "u6"}], "1": [{"name": "Kobo", "url": "u1"}]}'},
        {"doc_id": "d2", "primary_isbn": "P2", "asin": "A2", "partner_title": "false", "retailer_site_links": '{"1": [{"name": "Kobo", "url": "u2"}]}'},
        {"doc_id": "d3", "primary_isbn": "P3", "asin": "A3"},
        {"doc_id": "d4", "primary_isbn": "P4", "asin": "A4", "retailer_site_links": '{"1": [{"url": "x4"}]}'},
        {"doc_id": "d5", "primary_isbn": "P5", "asin": "A5", "retailer_site_links": '{"6": []}'},
        {"doc_id": "d6", "primary_isbn": "P6", "asin": "A6", "partner_title": "true", "retailer_site_links": '[{"name": "Kobo", "url": "u7"}]'},
    ]
    news = [
        {"doc_id": "n2", "primary_isbn": "P2", "retailer_links": '{"1": [{"name": "Apple", "url": "n2"}]}'},
        {"doc_id": "n3", "primary_isbn": "P3", "retailer_links": '{"1": [{"name": "Kobo", "url": "n3"}]}'},
        {"doc_id": "n4", "primary_isbn": "P4", "retailer_links": '{"1": [{"name": "Kobo", "url": "n4"}]}'},
    ]
    pricing = [
        {"isbn13": "I1", "primary_isbn13": "P1", "active": 1, "currency": "USD"},
        {"isbn13": "I9", "primary_isbn13": "P9", "active": 1, "currency": "USD"},
    ]
    catalog = [{"asin": "A1x", "reference_id": "I1", "activate": 1, "marketplace": "US"}]
    kep = [{"isbn": "I1", "asin": "A1k"}, {"isbn": "I9", "asin": "A9k"}]
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    return {
        "book_docs": make_df(spark, schemas["book_docs"], [{**b, "updated_at": t} for b in books]),
        "newsletter_books": make_df(spark, schemas["newsletter_books"], [{**n, "sent_at": t} for n in news]),
        "pricing": make_df(spark, schemas["pricing"], [{**p, "updated_at": t} for p in pricing]),
        "catalog_asins": make_df(spark, schemas["catalog_asins"], [{**c, "updated_at": t} for c in catalog]),
        "kep_titles": make_df(spark, schemas["kep_titles"], kep),
    }


def test_title_links_example(spark, schemas, tmp_tables):
    from quillspark.plans.title_links import FEED_COLUMNS, title_links

    d = tmp_tables(_title_links_tables(spark, schemas))
    feed = title_links(spark, d)
    assert feed.columns == FEED_COLUMNS
    got = Counter((r.primary_isbn13, r.asin, r.asin_active, r.retailer, r.product_uri) for r in feed.collect())
    assert got == Counter(
        [
            ("P1", "A1x", 1, "Apple", "u6"),
            ("P1", "A1k", 0, "Apple", "u6"),
            ("P2", "A2", 1, "Apple", "n2"),
            ("P3", "A3", 1, "Kobo", "n3"),
            ("P4", "A4", 1, "", ""),
            ("P6", "A6", 1, "", ""),
        ]
    )


def test_campaign_matching_example(spark, schemas):
    from quillspark.plans.campaign_results import campaign_results_from

    def report(no, isbns, asins, title):
        return {"report_file": "r.csv", "row_no": no, "campaign_id": str(no), "title": title, "author": "X",
                "featured_date": "1/5/2024", "deal_cost": "$10.00", "isbns": isbns, "asins": asins}

    reports = make_df(
        spark,
        schemas["campaign_reports"],
        [report(1, '="I1,I2"', "A1", "T1"), report(2, None, "A3", "T2"), report(3, '="I9"', "A9,A5", "T3"),
         report(4, None, "", "T4"), report(5, '="I1,I9"', "A9", "T5")],
    )
    pricing = make_df(
        spark,
        schemas["pricing"],
        [{"isbn13": "I1", "primary_isbn13": "P1", "active": 1, "currency": "USD"},
         {"isbn13": "I2", "primary_isbn13": "P1", "active": 1, "currency": "USD"},
         {"isbn13": "X4a", "primary_isbn13": "P4a", "title": "T4", "active": 0, "currency": "USD"},
         {"isbn13": "X4b", "primary_isbn13": "P4b", "title": "T4", "active": 0, "currency": "USD"}],
    )
    feed = spark.createDataFrame([("A3", "P3"), ("A5", "P5"), ("", "P6")], "asin string, primary_isbn13 string")
    out = campaign_results_from(reports, pricing, feed)
    assert out.columns[:3] == ["isbn13", "featured_date", "deal_price_us"]
    assert len(out.columns) == 30
    got = Counter((r.campaign_id, r.isbn13) for r in out.collect())
    assert got == Counter([(1, "P1"), (2, "P3"), (3, "P5"), (4, "P4a"), (4, "P4b"), (5, "P1"), (5, None)])
    from quillspark.plans.campaign_results import tier_counts_from

    tiers = {r.tier: (r.rows, r.campaigns) for r in tier_counts_from(reports, pricing, feed).collect()}
    assert tiers == {"isbn": (2, 2), "asin": (2, 2), "title": (2, 1), "unresolved": (1, 1)}


def test_feed_asin_pairs_match_feed(spark, sf001):
    from quillspark.plans.title_links import _inputs, build_title_links, feed_asin_pairs

    inputs = _inputs(spark, sf001)
    full = {tuple(r) for r in build_title_links(*inputs).select("asin", "primary_isbn13").distinct().collect()}
    assert {tuple(r) for r in feed_asin_pairs(inputs[0], *inputs[2:]).collect()} == full
