"""Customer base, purchase habits, tenure and value segments.

Per-customer facts (invoice count, spend, first and last purchase) are
always aggregated from ``invoice`` first and joined to ``patron`` afterwards,
so the patron join moves one row per customer.  Global means come from
scalar subqueries, never from an unpartitioned window over customers, and
comparisons against a mean are done exactly (``x * n > sum``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import months_before, whole_days, whole_months
from tillroll.functions.money import as_double, percent, ratio
from tillroll.operators.common import full_name, global_position, spread
from tillroll.sources.store import Store

LONG_TERM = "Long-term Customer"
SHORT_TERM = "Short-term Customer"


def customers_by_city(store: Store) -> DataFrame:
    """Patron rows per residence (city, country), NULL being a value; sorted by country."""
    return store.patron.groupBy("city", "country").agg(F.count(F.lit(1)).alias("num_customers")).orderBy(
        F.asc_nulls_first("country")
    )


CUSTOMERS_BY_CITY_SQL = "SELECT city, country, COUNT(*) AS num_customers FROM patron GROUP BY city, country"


def customers_by_country(store: Store) -> DataFrame:
    """Patron rows per residence country, NULL being a value; sorted by country."""
    return store.patron.groupBy("country").agg(F.count(F.lit(1)).alias("num_customers")).orderBy(
        F.asc_nulls_first("country")
    )


CUSTOMERS_BY_COUNTRY_SQL = "SELECT country, COUNT(*) AS num_customers FROM patron GROUP BY country"


def country_count(store: Store) -> DataFrame:
    """Number of distinct non-NULL residence countries, compared as stored."""
    return store.patron.agg(F.count_distinct("country").alias("num_countries"))


COUNTRY_COUNT_SQL = "SELECT COUNT(DISTINCT country) AS num_countries FROM patron"


def _customer_track_quantities(store: Store) -> DataFrame:
    """(customer_id, track_id, qty) over invoices and their lines.

    An invoice with no lines contributes a row with NULL track and quantity,
    as a left join of invoices to lines would.  Lines are summed per
    (invoice, track) first: the preserved side of the outer join is the
    invoice, so a line-heavy invoice could not be split by skew handling,
    but after the pre-aggregation it carries at most one row per track.
    """
    lines = store.invoice_line.groupBy("invoice_id", "track_id").agg(F.sum("quantity").alias("quantity"))
    invoices = store.invoice.select("invoice_id", "customer_id").where(F.col("customer_id").isNotNull())
    rows = store.invoice_line.count()
    return (
        spread(invoices, rows, "invoice_id")
        .join(spread(lines, rows, "invoice_id"), "invoice_id", "left")
        .groupBy("customer_id", "track_id")
        .agg(F.sum("quantity").alias("qty"))
    )


def top_customers_per_country(store: Store, n: int = 5) -> DataFrame:
    """Top ``n`` customer names per residence country by line revenue, ties kept.

    As the classic report ranks them: namesakes in one country merge,
    non-buyers keep NULL revenue and rank last, and ranks have gaps after
    ties, so a country can return more than ``n`` rows.
    """
    per_customer = (
        _customer_track_quantities(store)
        .join(store.track.select("track_id", "unit_price"), "track_id")
        .groupBy("customer_id")
        .agg(F.sum(F.col("unit_price") * F.col("qty")).alias("revenue"))
    )
    per_name = (
        store.patron.select("customer_id", "country", "first_name", "last_name")
        .join(per_customer, "customer_id", "left")
        .groupBy("country", "first_name", "last_name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    ranked = per_name.withColumn(
        "rnk", F.rank().over(Window.partitionBy("country").orderBy(F.desc_nulls_last("revenue")))
    )
    return (
        ranked.where(F.col("rnk") <= n)
        .orderBy(F.asc_nulls_first("country"), "rnk")
        .select("country", "first_name", "last_name")
    )


TOP_CUSTOMERS_PER_COUNTRY_SQL = """
WITH r AS (
  SELECT p.country, p.first_name, p.last_name, SUM(t.unit_price * il.quantity) AS revenue
  FROM patron p LEFT JOIN invoice i ON p.customer_id = i.customer_id
  LEFT JOIN invoice_line il ON i.invoice_id = il.invoice_id
  LEFT JOIN track t ON il.track_id = t.track_id
  GROUP BY p.country, p.first_name, p.last_name),
k AS (SELECT *, RANK() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS rnk FROM r)
SELECT country, first_name, last_name FROM k WHERE rnk <= 5
"""


def customer_track_quantities(store: Store) -> DataFrame:
    """Quantity per customer name and track name, every pair, descending.

    What the classic top-track-per-customer report actually returns: names
    are the keys, so namesakes and same-named tracks merge; customers with no
    invoice or only line-less invoices give a NULL track name.  Most pairs
    have the same few quantities, so names break ties: else the sort would put
    all pairs of one quantity in one task.
    """
    tracks = store.track.select("track_id", F.col("name").alias("track_name"))
    return (
        store.patron.select("customer_id", "first_name", "last_name")
        .join(_customer_track_quantities(store), "customer_id", "left")
        .join(tracks, "track_id", "left")
        .groupBy("first_name", "last_name", "track_name")
        .agg(F.sum("qty").alias("total_quantity"))
        .orderBy(F.desc_nulls_last("total_quantity"), "first_name", "last_name", "track_name")
    )


CUSTOMER_TRACK_QUANTITIES_SQL = """
SELECT p.first_name, p.last_name, t.name AS track_name, SUM(il.quantity) AS total_quantity
FROM patron p LEFT JOIN invoice i ON p.customer_id = i.customer_id
LEFT JOIN invoice_line il ON i.invoice_id = il.invoice_id
LEFT JOIN track t ON il.track_id = t.track_id
GROUP BY p.first_name, p.last_name, t.name
"""


def multi_genre_customers(store: Store, min_genres: int = 3) -> DataFrame:
    """Full customer names that bought at least ``min_genres`` distinct genre names.

    Names are the keys (namesakes merge, a NULL part makes the name NULL).
    Genre names per customer are made distinct before the patron join.
    """
    genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    customer_genres = (
        _customer_track_quantities(store)
        .join(store.track.select("track_id", "genre_id"), "track_id")
        .join(genres, "genre_id")
        .select("customer_id", "genre_name")
        .distinct()
    )
    return (
        store.patron.select("customer_id", full_name().alias("name_of_customer"))
        .join(customer_genres, "customer_id", "left")
        .groupBy("name_of_customer")
        .agg(F.count_distinct("genre_name").alias("n"))
        .where(F.col("n") >= min_genres)
        .select("name_of_customer")
    )


MULTI_GENRE_CUSTOMERS_SQL = """
SELECT p.first_name || ' ' || p.last_name AS name_of_customer
FROM patron p LEFT JOIN invoice i ON p.customer_id = i.customer_id
LEFT JOIN invoice_line il ON i.invoice_id = il.invoice_id
LEFT JOIN track t ON il.track_id = t.track_id
LEFT JOIN genre g ON t.genre_id = g.genre_id
GROUP BY p.first_name || ' ' || p.last_name
HAVING COUNT(DISTINCT g.name) >= 3
"""


def customer_spend_by_date(store: Store) -> DataFrame:
    """Header spend and order count per customer, billing country and exact invoice time.

    Invoices are aggregated before the patron lookup that supplies the full
    name (NULL when a part is NULL or the patron is unknown).  Sorted by name.
    """
    grouped = store.invoice.groupBy("customer_id", "billing_country", "invoice_date").agg(
        F.sum("total").alias("spend"), F.count(F.lit(1)).alias("num_of_orders")
    )
    names = store.patron.select("customer_id", full_name().alias("name"))
    return (
        grouped.join(names, "customer_id", "left")
        .select(
            "customer_id", "name", "billing_country", "invoice_date",
            as_double("spend").alias("total_spending"), "num_of_orders",
        )
        .orderBy(F.asc_nulls_first("name"))
    )


CUSTOMER_SPEND_BY_DATE_SQL = """
SELECT i.customer_id, p.first_name || ' ' || p.last_name AS name, i.billing_country, i.invoice_date,
       CAST(SUM(i.total) AS DOUBLE) AS total_spending, COUNT(*) AS num_of_orders
FROM invoice i LEFT JOIN patron p ON i.customer_id = p.customer_id
GROUP BY i.customer_id, p.first_name || ' ' || p.last_name, i.billing_country, i.invoice_date
"""


def customer_distinct_tracks(store: Store) -> DataFrame:
    """Distinct tracks bought per invoice customer id (NULL id included; 0 without lines).

    (invoice, track) pairs are made distinct before the outer join, so a
    line-heavy invoice is reduced to its distinct tracks first.
    """
    pairs = store.invoice_line.select("invoice_id", "track_id").distinct()
    return (
        store.invoice.select("invoice_id", "customer_id")
        .join(pairs, "invoice_id", "left")
        .groupBy("customer_id")
        .agg(F.count_distinct("track_id").alias("num_of_tracks_per_customer"))
    )


CUSTOMER_DISTINCT_TRACKS_SQL = """
SELECT i.customer_id, COUNT(DISTINCT il.track_id) AS num_of_tracks_per_customer
FROM invoice i LEFT JOIN invoice_line il ON i.invoice_id = il.invoice_id
GROUP BY i.customer_id
"""


def top_track_per_customer(store: Store) -> DataFrame:
    """Each buying customer's highest-quantity track; ties go to the lowest track id.

    A grouped ``max`` over (quantity, -track_id) instead of a ranking window,
    so partial aggregation handles customers with very many lines.
    """
    per_pair = (
        store.invoice_line.where(F.col("quantity").isNotNull())
        .select("invoice_id", "track_id", "quantity")
        .join(store.invoice.where(F.col("customer_id").isNotNull()).select("invoice_id", "customer_id"), "invoice_id")
        .groupBy("customer_id", "track_id")
        .agg(F.sum("quantity").alias("total_quantity"))
    )
    best = per_pair.groupBy("customer_id").agg(
        F.max(F.struct("total_quantity", (-F.col("track_id")).alias("neg_track"), "track_id")).alias("best")
    )
    return best.select("customer_id", "best.track_id", "best.total_quantity")


TOP_TRACK_PER_CUSTOMER_SQL = """
WITH q AS (
  SELECT i.customer_id, il.track_id, SUM(il.quantity) AS total_quantity
  FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  WHERE il.quantity IS NOT NULL AND i.customer_id IS NOT NULL
  GROUP BY i.customer_id, il.track_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY total_quantity DESC, track_id) AS rn FROM q)
SELECT customer_id, track_id, total_quantity FROM r WHERE rn = 1
"""


def _buyer_facts(store: Store) -> DataFrame:
    """Per non-NULL invoice customer id: invoices, spend, first and last invoice date."""
    return (
        store.invoice.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("num_invoices"),
            F.sum("total").alias("spend"),
            F.min("invoice_date").alias("first_invoice"),
            F.max("invoice_date").alias("last_invoice"),
        )
    )


def frequency_value_correlation(store: Store) -> DataFrame:
    """Pearson correlation of invoice count and mean invoice total over customers.

    Rounded to 12 decimal places: beyond that the value depends on the order
    in which partitions are summed.
    """
    facts = _buyer_facts(store).select(
        F.col("num_invoices").cast("double").alias("x"), ratio("spend", "num_invoices").alias("y")
    )
    return facts.agg(
        F.when(
            (F.count(F.lit(1)) >= 2) & (F.var_pop("x") > 0) & (F.var_pop("y") > 0), F.round(F.corr("x", "y"), 12)
        ).alias("correlation")
    )


FREQUENCY_VALUE_CORRELATION_SQL = """
WITH c AS (
  SELECT CAST(COUNT(*) AS DOUBLE) AS x, CAST(SUM(total) AS DOUBLE) / COUNT(*) AS y
  FROM invoice WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN round(corr(x, y), 12) END AS correlation FROM c
"""


def tenure_segments(store: Store) -> DataFrame:
    """Long-term versus short-term customers, computed as the classic report does.

    Only invoices with lines count.  Tenure is whole months from the first to
    the last such invoice; spend sums the header total once per line (header
    fan-out kept on purpose); items sum quantities.  The NULL customer id is a
    group of its own in the mean but not in the customer count.  Lines are
    reduced to one row per invoice before the join.
    """
    per_invoice = store.invoice_line.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("items")
    )
    per_customer = (
        store.invoice.select("invoice_id", "customer_id", "invoice_date", "total")
        .join(per_invoice, "invoice_id")
        .groupBy("customer_id")
        .agg(
            whole_months(F.min("invoice_date"), F.max("invoice_date")).alias("tenure"),
            F.sum(F.col("total") * F.col("n_lines")).alias("total_sales"),
            F.sum("items").alias("items"),
        )
    )
    mean_tenure = per_customer.select(F.avg("tenure")).scalar()
    labelled = per_customer.withColumn(
        "category", F.when(F.col("tenure") > mean_tenure, LONG_TERM).otherwise(SHORT_TERM)
    )
    return labelled.groupBy("category").agg(
        as_double(F.sum("total_sales")).alias("total_spending"),
        F.sum("items").cast("long").alias("basket_size"),
        F.count("customer_id").alias("customer_count"),
    )


_TENURE_SQL = (
    "date_diff('month', {a}, {b}) - CASE WHEN strftime({b}, '%d%H%M%S%f') < strftime({a}, '%d%H%M%S%f') "
    "THEN 1 ELSE 0 END"
)

TENURE_SEGMENTS_SQL = f"""
WITH pc AS (
  SELECT i.customer_id,
         {_TENURE_SQL.format(a='MIN(i.invoice_date)', b='MAX(i.invoice_date)')} AS tenure,
         SUM(i.total) AS total_sales, SUM(il.quantity) AS items
  FROM invoice i JOIN invoice_line il ON i.invoice_id = il.invoice_id
  GROUP BY i.customer_id),
m AS (SELECT AVG(tenure) AS mt FROM pc)
SELECT CASE WHEN tenure > mt THEN 'Long-term Customer' ELSE 'Short-term Customer' END AS category,
       CAST(SUM(total_sales) AS DOUBLE) AS total_spending, CAST(SUM(items) AS BIGINT) AS basket_size,
       COUNT(customer_id) AS customer_count
FROM pc CROSS JOIN m GROUP BY 1
"""


def tenure_habits(store: Store) -> DataFrame:
    """Habits of long-term versus short-term customers, without header fan-out.

    Tenure counts all invoices of a customer; spend counts each invoice once;
    items sum line quantities (summed per invoice before the join).
    """
    units = store.invoice_line.groupBy("invoice_id").agg(F.sum("quantity").alias("items"))
    per_customer = (
        store.invoice.where(F.col("customer_id").isNotNull())
        .select("invoice_id", "customer_id", "invoice_date", "total")
        .join(units, "invoice_id", "left")
        .groupBy("customer_id")
        .agg(
            whole_months(F.min("invoice_date"), F.max("invoice_date")).alias("tenure"),
            F.count(F.lit(1)).alias("invoices"),
            F.sum("total").alias("spend"),
            F.sum("items").alias("items"),
        )
    )
    mean_tenure = per_customer.select(F.avg("tenure")).scalar()
    per_category = (
        per_customer.withColumn("category", F.when(F.col("tenure") > mean_tenure, LONG_TERM).otherwise(SHORT_TERM))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("invoices").alias("invoices"),
            F.sum("spend").alias("spend"),
            F.sum("items").alias("items"),
        )
    )
    return per_category.select(
        "category", "customers",
        ratio("invoices", "customers").alias("invoices_per_customer"),
        ratio("items", "invoices").alias("items_per_invoice"),
        ratio("spend", "customers").alias("spend_per_customer"),
    )


TENURE_HABITS_SQL = f"""
WITH u AS (SELECT invoice_id, SUM(quantity) AS items FROM invoice_line GROUP BY invoice_id),
pc AS (
  SELECT i.customer_id,
         {_TENURE_SQL.format(a='MIN(i.invoice_date)', b='MAX(i.invoice_date)')} AS tenure,
         COUNT(*) AS invoices, SUM(i.total) AS spend, SUM(u.items) AS items
  FROM invoice i LEFT JOIN u ON i.invoice_id = u.invoice_id
  WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id),
m AS (SELECT AVG(tenure) AS mt FROM pc)
SELECT CASE WHEN tenure > mt THEN 'Long-term Customer' ELSE 'Short-term Customer' END AS category,
       COUNT(*) AS customers,
       CAST(SUM(invoices) AS DOUBLE) / COUNT(*) AS invoices_per_customer,
       CAST(SUM(items) AS DOUBLE) / CAST(SUM(invoices) AS DOUBLE) AS items_per_invoice,
       CAST(SUM(spend) AS DOUBLE) / COUNT(*) AS spend_per_customer
FROM pc CROSS JOIN m GROUP BY 1
"""


def lifetime_value_segments(store: Store) -> DataFrame:
    """Per buying customer: spend, invoices, tenure and a lifetime-value quadrant.

    Above a mean means strictly greater, compared exactly as
    ``value * customers > total``.
    """
    facts = _buyer_facts(store).withColumn("tenure_months", whole_months("first_invoice", "last_invoice"))
    totals = facts.select(
        F.struct(
            F.count(F.lit(1)).alias("n"), F.sum("spend").alias("spend"), F.sum("tenure_months").alias("tenure")
        )
    ).scalar()
    n, spend_total, tenure_total = totals["n"], totals["spend"], totals["tenure"]
    high_spend = F.col("spend") * n > spend_total
    long_tenure = F.col("tenure_months") * n > tenure_total
    quadrant = (
        F.when(high_spend & long_tenure, "loyal high value")
        .when(high_spend, "high potential")
        .when(long_tenure, "at risk")
        .otherwise("low ROI")
    )
    return facts.select(
        "customer_id", as_double("spend").alias("spend"), "num_invoices",
        F.col("tenure_months").cast("long").alias("tenure_months"), quadrant.alias("quadrant"),
    )


LIFETIME_VALUE_SEGMENTS_SQL = f"""
WITH f AS (
  SELECT customer_id, SUM(total) AS spend, COUNT(*) AS num_invoices,
         {_TENURE_SQL.format(a='MIN(invoice_date)', b='MAX(invoice_date)')} AS tenure_months
  FROM invoice WHERE customer_id IS NOT NULL GROUP BY customer_id),
t AS (SELECT COUNT(*) AS n, SUM(spend) AS st, SUM(tenure_months) AS tt FROM f)
SELECT customer_id, CAST(spend AS DOUBLE) AS spend, num_invoices, CAST(tenure_months AS BIGINT) AS tenure_months,
       CASE WHEN spend * n > st AND tenure_months * n > tt THEN 'loyal high value'
            WHEN spend * n > st THEN 'high potential'
            WHEN tenure_months * n > tt THEN 'at risk'
            ELSE 'low ROI' END AS quadrant
FROM f CROSS JOIN t
"""


def repeat_customers(store: Store, min_invoices: int = 2) -> DataFrame:
    """Per residence country: buyers, repeat buyers and the repeat percentage."""
    counts = store.invoice.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    per_country = (
        store.patron.select("customer_id", "country")
        .join(counts, "customer_id")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("n") >= min_invoices).alias("repeat_buyers"))
    )
    return per_country.withColumn("repeat_pct", percent("repeat_buyers", "buyers"))


REPEAT_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n FROM invoice GROUP BY customer_id)
SELECT p.country, COUNT(*) AS buyers, COUNT(CASE WHEN n >= 2 THEN 1 END) AS repeat_buyers,
       CAST(COUNT(CASE WHEN n >= 2 THEN 1 END) AS DOUBLE) / COUNT(*) * 100 AS repeat_pct
FROM patron p JOIN c ON p.customer_id = c.customer_id
GROUP BY p.country
"""


def rfm_scores(store: Store) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, scored 1 to 5.

    Customers are placed worst to best on each measure (ties by customer id)
    and position p of n scores ``1 + floor(5 (p - 1) / n)``.  Positions come
    from a parallel range sort, not a single-partition window.
    """
    latest = store.invoice.select(F.max("invoice_date")).scalar()
    facts = _buyer_facts(store).select(
        "customer_id",
        whole_days("last_invoice", latest).alias("recency_days"),
        F.col("num_invoices").alias("frequency"),
        F.col("spend").alias("monetary"),
    )
    n = facts.select(F.count(F.lit(1))).scalar()

    def score(position: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(position) - 1) / n)).cast("int")

    scored = global_position(facts, [F.desc("recency_days"), F.asc("customer_id")], "p_r")
    scored = global_position(scored, [F.asc("frequency"), F.asc("customer_id")], "p_f")
    scored = global_position(scored, [F.asc("monetary"), F.asc("customer_id")], "p_m")
    return scored.select(
        "customer_id", "recency_days", "frequency", as_double("monetary").alias("monetary"),
        score("p_r").alias("r_score"), score("p_f").alias("f_score"), score("p_m").alias("m_score"),
    )


RFM_SCORES_SQL = """
WITH f AS (
  SELECT customer_id,
         CAST(floor(date_diff('microsecond', MAX(invoice_date), (SELECT MAX(invoice_date) FROM invoice)) / 86400000000) AS BIGINT)
           AS recency_days,
         COUNT(*) AS frequency, SUM(total) AS monetary
  FROM invoice WHERE customer_id IS NOT NULL GROUP BY customer_id),
p AS (
  SELECT *, COUNT(*) OVER () AS n,
         ROW_NUMBER() OVER (ORDER BY recency_days DESC, customer_id) AS pr,
         ROW_NUMBER() OVER (ORDER BY frequency, customer_id) AS pf,
         ROW_NUMBER() OVER (ORDER BY monetary, customer_id) AS pm
  FROM f)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
FROM p
"""


def customer_360(store: Store, months: int = 3) -> DataFrame:
    """One profile row per patron: purchases, tenure, genre breadth, favourite genre, inactivity.

    The favourite genre has the largest line revenue, ties to the lowest id.
    ``inactive`` is true when no invoice falls strictly after the newest
    invoice date minus ``months`` calendar months (non-buyers included).
    """
    facts = _buyer_facts(store)
    cutoff = months_before(store.invoice.select(F.max("invoice_date")).scalar(), months)
    per_genre = (
        _customer_track_quantities(store)
        .join(store.track.select("track_id", "unit_price", "genre_id"), "track_id")
        .where(F.col("genre_id").isNotNull())
        .groupBy("customer_id", "genre_id")
        .agg(F.sum(F.col("unit_price") * F.col("qty")).alias("revenue"))
    )
    genre_facts = per_genre.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("distinct_genres"),
        F.max(F.struct("revenue", (-F.col("genre_id")).alias("neg"), "genre_id")).alias("top"),
    )
    return (
        store.patron.select("customer_id")
        .join(facts, "customer_id", "left")
        .join(genre_facts, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("num_invoices", F.lit(0)).alias("num_invoices"),
            F.coalesce(as_double("spend"), F.lit(0.0)).alias("spend"),
            "first_invoice",
            "last_invoice",
            whole_months("first_invoice", "last_invoice").cast("long").alias("tenure_months"),
            F.coalesce("distinct_genres", F.lit(0)).alias("distinct_genres"),
            F.col("top.genre_id").alias("top_genre_id"),
            F.coalesce(F.col("last_invoice") <= cutoff, F.lit(True)).alias("inactive"),
        )
    )


CUSTOMER_360_SQL = f"""
WITH f AS (
  SELECT customer_id, COUNT(*) AS n, SUM(total) AS spend, MIN(invoice_date) AS fi, MAX(invoice_date) AS li
  FROM invoice WHERE customer_id IS NOT NULL GROUP BY customer_id),
g AS (
  SELECT i.customer_id, t.genre_id, SUM(t.unit_price * il.quantity) AS r
  FROM invoice i JOIN invoice_line il ON i.invoice_id = il.invoice_id JOIN track t ON il.track_id = t.track_id
  WHERE t.genre_id IS NOT NULL AND i.customer_id IS NOT NULL GROUP BY i.customer_id, t.genre_id),
gs AS (
  SELECT customer_id, COUNT(*) AS dg,
         arg_max(genre_id, (CASE WHEN r IS NULL THEN 0 ELSE 1 END, r, -genre_id)) AS top_genre_id
  FROM g GROUP BY customer_id),
c AS (SELECT MAX(invoice_date) - INTERVAL 3 MONTH AS cutoff FROM invoice)
SELECT p.customer_id, COALESCE(f.n, 0) AS num_invoices, COALESCE(CAST(f.spend AS DOUBLE), 0.0) AS spend,
       f.fi AS first_invoice, f.li AS last_invoice,
       CAST({_TENURE_SQL.format(a='f.fi', b='f.li')} AS BIGINT) AS tenure_months,
       COALESCE(gs.dg, 0) AS distinct_genres, gs.top_genre_id,
       COALESCE(f.li <= c.cutoff, TRUE) AS inactive
FROM patron p LEFT JOIN f ON p.customer_id = f.customer_id LEFT JOIN gs ON p.customer_id = gs.customer_id
CROSS JOIN c
"""
