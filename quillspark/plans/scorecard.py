"""Traffic, prices, promotions and campaigns of each work side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.plans.campaign_results import CAMPAIGN_RESULTS_SQL, campaign_results
from quillspark.plans.campaigns import COUNTRIES
from quillspark.plans.crosswalk import PRICING_CURRENT_SQL, pricing_current
from quillspark.plans.promos import PROMO_GRID_SQL, promo_grid
from quillspark.plans.traffic import TRAFFIC_BY_WORK_SQL, traffic_by_work

#: Months before and from a campaign's month on whose traffic is compared.
LIFT_MONTHS = 3
#: The currency that promotion prices of a country are in.
CURRENCIES = {"US": "USD", "UK": "GBP", "CA": "CAD", "IN": "INR", "AU": "AUD"}


def months_of(start: Column, end: Column) -> Column:
    """First days of all months from ``start`` to ``end``, or of ``start`` alone if the end is null or earlier."""
    return F.sequence(F.trunc(start, "month"), F.trunc(F.greatest(start, end), "month"), F.expr("INTERVAL 1 MONTH"))


def title_scorecard_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each work's traffic share, running promotions and featured campaigns in every month that has any.

    A promotion counts in every month it touches, a campaign in the month it was featured. Counts are 0
    where there is nothing, the other figures null.
    """
    work = lambda name: F.col(name).alias("primary_isbn13")
    traffic = traffic_by_work(spark, data_dir).select(F.col("date").alias("month"), "primary_isbn13", "gv_pct_sum")

    grid = promo_grid(spark, data_dir).where(F.col("start_date").isNotNull())
    # Countries and retailers repeat a promotion, so they go before its months are listed.
    runs = grid.select(work("primaryisbn13"), "campaign", "start_date", "end_date", "promo_price").distinct()
    promotions = runs.withColumn("month", F.explode(months_of(F.col("start_date"), F.col("end_date")))).groupBy("month", "primary_isbn13").agg(
        F.count(F.lit(1)).alias("promotions"), F.min("promo_price").alias("lowest_price")
    )

    total = lambda kind: reduce(Column.__add__, (F.coalesce(F.col(f"{kind}_{c}"), F.lit(0)) for c in COUNTRIES))
    known = lambda kind: F.coalesce(*(F.col(f"{kind}_{c}") for c in COUNTRIES)).isNotNull()
    featured = campaign_results(spark, data_dir).where(F.col("featured_date").isNotNull())
    campaigns = featured.groupBy(F.trunc("featured_date", "month").alias("month"), work("isbn13")).agg(
        F.countDistinct("campaign_id").alias("campaigns"),
        F.sum(F.when(known("total_clicks"), total("total_clicks"))).alias("clicks"),
        F.sum(F.when(known("total_sales"), total("total_sales"))).cast("decimal(20,2)").alias("sales"),
    )

    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (traffic, promotions, campaigns))
    # Each part has at most one row for a month and work.
    return parts.where("primary_isbn13 <> ''").groupBy("month", "primary_isbn13").agg(
        F.max("gv_pct_sum").alias("gv_pct_sum"),
        F.coalesce(F.max("promotions"), F.lit(0)).alias("promotions"),
        F.max("lowest_price").alias("lowest_price"),
        F.coalesce(F.max("campaigns"), F.lit(0)).alias("campaigns"),
        F.max("clicks").alias("clicks"),
        F.max("sales").alias("sales"),
    )


def _sum_sql(kind: str) -> str:
    values = ", ".join(f"{kind}_{c}" for c in COUNTRIES)
    return f"sum(list_sum([{values}]))"


TITLE_SCORECARD_MONTHLY_SQL = f"""
WITH traffic AS ({TRAFFIC_BY_WORK_SQL}), grid AS ({PROMO_GRID_SQL}), results AS ({CAMPAIGN_RESULTS_SQL}),
runs AS (SELECT DISTINCT primaryisbn13, campaign, start_date, end_date, promo_price FROM grid WHERE start_date IS NOT NULL),
months AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('month', start_date), greatest(start_date, coalesce(end_date, start_date)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM runs
),
promotions AS (SELECT month, primaryisbn13 AS work, count(*) AS promotions, min(promo_price) AS lowest_price FROM months GROUP BY ALL),
campaigns AS (
  SELECT CAST(date_trunc('month', featured_date) AS DATE) AS month, isbn13 AS work, count(DISTINCT campaign_id) AS campaigns,
    {_sum_sql("total_clicks")} AS clicks, {_sum_sql("total_sales")} AS sales
  FROM results WHERE featured_date IS NOT NULL GROUP BY ALL
),
keys AS (
  SELECT date AS month, primary_isbn13 AS work FROM traffic UNION SELECT month, work FROM promotions UNION SELECT month, work FROM campaigns
)
SELECT k.month, k.work AS primary_isbn13, gv_pct_sum, coalesce(promotions, 0) AS promotions, lowest_price,
  coalesce(campaigns, 0) AS campaigns, clicks, sales
FROM keys k LEFT JOIN traffic t ON t.date = k.month AND t.primary_isbn13 = k.work
LEFT JOIN promotions p ON p.month = k.month AND p.work = k.work LEFT JOIN campaigns c ON c.month = k.month AND c.work = k.work
WHERE k.work <> ''
"""


def campaign_traffic_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly traffic of each featured work in the three months before its campaign and in the three from then on.

    ``lift`` is the later mean divided by the earlier one. Months without traffic figures are left out, and a
    mean without any is null. ``other_campaigns`` counts the work's other campaigns in these six months.
    """
    present = F.col("campaign_id").isNotNull() & (F.col("isbn13") != "") & F.col("featured_date").isNotNull()
    featured = campaign_results(spark, data_dir).where(present).select(
        "campaign_id", F.col("isbn13").alias("primary_isbn13"), "featured_date", "state"
    ).distinct()
    start = F.trunc("featured_date", "month").alias("start")
    shifted = lambda column, low, high: F.explode(F.transform(F.sequence(F.lit(low), F.lit(high)), lambda n: F.add_months(column, n)))

    # Counted once for each work and month, so that campaigns of one work are not paired with each other.
    near = featured.select("primary_isbn13", "campaign_id", start).distinct().withColumn("start", shifted(F.col("start"), 1 - LIFT_MONTHS, LIFT_MONTHS))
    campaigns = near.groupBy("primary_isbn13", "start").agg((F.countDistinct("campaign_id") - 1).alias("other_campaigns"))

    months = featured.select("primary_isbn13", start).distinct().withColumn("date", shifted(F.col("start"), -LIFT_MONTHS, LIFT_MONTHS - 1))
    before = F.col("date") < F.col("start")
    means = months.join(traffic_by_work(spark, data_dir), ["primary_isbn13", "date"]).groupBy("primary_isbn13", "start").agg(
        F.avg(F.when(before, F.col("gv_pct_sum"))).alias("gv_before"), F.avg(F.when(~before, F.col("gv_pct_sum"))).alias("gv_after")
    )
    rows = featured.withColumn("start", start).join(campaigns, ["primary_isbn13", "start"]).join(means, ["primary_isbn13", "start"], "left")
    return rows.select(
        "campaign_id", "primary_isbn13", "featured_date", "state", "gv_before", "gv_after",
        F.try_divide("gv_after", "gv_before").alias("lift"), "other_campaigns",
    )


CAMPAIGN_TRAFFIC_LIFT_SQL = f"""
WITH traffic AS ({TRAFFIC_BY_WORK_SQL}), results AS ({CAMPAIGN_RESULTS_SQL}),
featured AS (
  SELECT DISTINCT campaign_id, isbn13, featured_date, state, CAST(date_trunc('month', featured_date) AS DATE) AS start
  FROM results WHERE campaign_id IS NOT NULL AND isbn13 <> '' AND featured_date IS NOT NULL
),
means AS (
  SELECT f.*,
    (SELECT avg(gv_pct_sum) FROM traffic t WHERE t.primary_isbn13 = f.isbn13 AND t.date >= f.start - INTERVAL 3 MONTH AND t.date < f.start) AS gv_before,
    (SELECT avg(gv_pct_sum) FROM traffic t WHERE t.primary_isbn13 = f.isbn13 AND t.date >= f.start AND t.date < f.start + INTERVAL 3 MONTH) AS gv_after,
    (SELECT count(DISTINCT o.campaign_id) FROM featured o WHERE o.isbn13 = f.isbn13 AND o.campaign_id <> f.campaign_id
       AND o.featured_date >= f.start - INTERVAL 3 MONTH AND o.featured_date < f.start + INTERVAL 3 MONTH) AS other_campaigns
  FROM featured f
)
SELECT campaign_id, isbn13 AS primary_isbn13, featured_date, state, gv_before, gv_after,
  CASE WHEN gv_before <> 0 THEN gv_after / gv_before END AS lift, other_campaigns
FROM means
"""


def promo_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each promotion takes off the work's current list price in its country.

    The list price is the lowest of the work's active editions in the country's currency. Promotions of works
    without one keep their row, with a null price and discount.
    """
    currency = F.create_map(*(F.lit(x) for pair in CURRENCIES.items() for x in pair))[F.col("country")]
    priced = F.col("promo_price").isNotNull() & (F.col("primaryisbn13") != "") & F.col("country").isin(*CURRENCIES)
    promotions = promo_grid(spark, data_dir).where(priced).distinct().withColumn("currency", currency)
    prices = pricing_current(spark, data_dir).where("active = 1").groupBy(F.col("primary_isbn13").alias("primaryisbn13"), "currency").agg(
        F.min("list_price").alias("list_price")
    )
    joined = promotions.join(prices, ["primaryisbn13", "currency"], "left")
    return joined.select(
        "campaign", "country", "start_date", "end_date", "primaryisbn13", "promo_price", "retailer", "title_list",
        "currency", "list_price", (F.col("list_price") - F.col("promo_price")).alias("discount"),
    )


PROMO_DISCOUNTS_SQL = f"""
WITH grid AS ({PROMO_GRID_SQL}), current AS ({PRICING_CURRENT_SQL}),
currencies(country, currency) AS (VALUES {", ".join(map(str, CURRENCIES.items()))}),
prices AS (SELECT primary_isbn13, currency, min(list_price) AS list_price FROM current WHERE active = 1 GROUP BY ALL)
SELECT DISTINCT g.*, c.currency, p.list_price, p.list_price - g.promo_price AS discount
FROM grid g JOIN currencies c ON c.country = g.country
LEFT JOIN prices p ON p.primary_isbn13 = g.primaryisbn13 AND p.currency = c.currency
WHERE g.promo_price IS NOT NULL AND g.primaryisbn13 <> ''
"""
