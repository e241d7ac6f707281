"""Sales rankings and regional revenue.

Two money measures appear throughout: *header revenue* sums ``invoice.total``
and *line revenue* sums the current catalogue price times quantity over
invoice lines.  Line revenue is always aggregated per track first and priced
afterwards, so the lines-to-catalogue join carries one row per track instead
of one per line, and partial aggregation absorbs best-selling tracks.

Operators that reproduce a classic report keep its definitions (names
used as keys, header totals repeated once per line); each says so.  The
corrected forms group by id and never repeat a header total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, percent, ratio, rounded_percent
from tillroll.functions.text import normalize_text
from tillroll.operators.common import lines_of, priced_tracks, quantity_by_track
from tillroll.sources.store import Store


def _country_invoices(store: Store, country: str) -> DataFrame:
    return store.invoice.where(F.col("billing_country") == country)


def genre_rank(store: Store, country: str = "USA") -> DataFrame:
    """Line revenue per genre for one billing country, dense-ranked.

    Groups by the track's genre id and genre name (NULL name when the track
    has no genre or an unknown one).  ``sale_performance`` is NULL when no
    quantity was recorded; such groups rank last.
    """
    per_track = quantity_by_track(lines_of(store, _country_invoices(store, country)))
    per_genre = (
        priced_tracks(per_track, store, "genre_id")
        .join(store.genre, "genre_id", "left")
        .groupBy("genre_id", "name")
        .agg(F.sum("revenue").alias("revenue"))
    )
    order = Window.orderBy(F.desc_nulls_last("revenue"))
    return per_genre.select(
        "name",
        as_double("revenue").alias("sale_performance"),
        F.dense_rank().over(order).cast("long").alias("rank"),
    )


GENRE_RANK_SQL = """
SELECT g.name AS name,
       CAST(SUM(t.unit_price * il.quantity) AS DOUBLE) AS sale_performance,
       DENSE_RANK() OVER (ORDER BY SUM(t.unit_price * il.quantity) DESC NULLS LAST) AS rank
FROM invoice_line il
JOIN invoice i ON il.invoice_id = i.invoice_id
JOIN track t ON il.track_id = t.track_id
LEFT JOIN genre g ON t.genre_id = g.genre_id
WHERE i.billing_country = 'USA'
GROUP BY t.genre_id, g.name
"""


def _track_names(store: Store) -> DataFrame:
    """track_id with track, artist and genre names (NULL where a link is missing)."""
    albums = store.album.select("album_id", "artist_id")
    artists = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    return (
        store.track.select("track_id", F.col("name").alias("track_name"), "album_id", "genre_id")
        .join(albums, "album_id", "left")
        .join(artists, "artist_id", "left")
        .join(genres, "genre_id", "left")
    )


def top_tracks(store: Store, country: str = "USA", n: int = 10) -> DataFrame:
    """Top ``n`` (track, artist, genre) name combinations sold to ``country``.

    Ordered as the classic report orders them: the score of a combination is
    the invoice header total summed once per line row, so an invoice with many
    lines counts many times.  Same-named tracks merge.  Ties go to the names in
    ascending order, NULL first.
    """
    invoices = _country_invoices(store, country).select("invoice_id", "total")
    per_track = (
        store.invoice_line.select("invoice_id", "track_id")
        .join(invoices, "invoice_id")
        .groupBy("track_id")
        .agg(F.sum("total").alias("score"))
    )
    scored = (
        per_track.join(_track_names(store), "track_id")
        .groupBy("track_name", "artist_name", "genre_name")
        .agg(F.sum("score").alias("score"))
    )
    return scored.orderBy(
        F.desc("score"), F.asc_nulls_first("track_name"), F.asc_nulls_first("artist_name"),
        F.asc_nulls_first("genre_name"),
    ).limit(n).select(
        F.col("track_name").alias("top_selling_track"),
        F.col("artist_name").alias("top_artist"),
        F.col("genre_name").alias("top_genre"),
    )


TOP_TRACKS_SQL = """
SELECT t.name AS top_selling_track, ar.name AS top_artist, g.name AS top_genre
FROM invoice_line il
JOIN invoice i ON il.invoice_id = i.invoice_id
JOIN track t ON il.track_id = t.track_id
LEFT JOIN album al ON t.album_id = al.album_id
LEFT JOIN artist ar ON al.artist_id = ar.artist_id
LEFT JOIN genre g ON t.genre_id = g.genre_id
WHERE i.billing_country = 'USA'
GROUP BY t.name, ar.name, g.name
ORDER BY SUM(i.total) DESC, t.name NULLS FIRST, ar.name NULLS FIRST, g.name NULLS FIRST
LIMIT 10
"""


def revenue_by_location(store: Store) -> DataFrame:
    """Invoice count and header revenue per billing (city, state, country).

    One grouping level, NULL being a value; sorted by count, then revenue,
    both descending.
    """
    return (
        store.invoice.groupBy("billing_city", "billing_state", "billing_country")
        .agg(F.count(F.lit(1)).alias("num_of_invoices"), F.sum("total").alias("total_revenue"))
        .select(
            "billing_city", "billing_state", "billing_country", "num_of_invoices",
            as_double("total_revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("num_of_invoices"), F.desc("total_revenue"))
    )


REVENUE_BY_LOCATION_SQL = """
SELECT billing_city, billing_state, billing_country, COUNT(*) AS num_of_invoices,
       CAST(SUM(total) AS DOUBLE) AS total_revenue
FROM invoice
GROUP BY billing_city, billing_state, billing_country
"""


def genre_share_with_artists(store: Store, country: str = "USA") -> DataFrame:
    """Each genre's share of a country's sales, listed with its catalogue artists.

    The share divides the genre's line revenue in ``country`` by the
    country's header revenue (each invoice once), rounded half up to 2
    places; the two measures need not reconcile.  ``rk`` is the dense rank of
    the unrounded revenue.  Each genre is then repeated once per distinct
    artist name owning an album with any catalogue track of the genre, sold
    or not, as the classic report lists them.
    """
    invoices = _country_invoices(store, country)
    denominator = invoices.select(F.sum("total")).scalar()
    per_track = quantity_by_track(lines_of(store, invoices))
    genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    per_genre = (
        priced_tracks(per_track, store, "genre_id")
        .join(genres, "genre_id")
        .groupBy("genre_id", "genre_name")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("rk", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("revenue"))).cast("long"))
    )
    genre_artists = (
        store.track.select("genre_id", "album_id").where(F.col("genre_id").isNotNull()).distinct()
        .join(store.album.select("album_id", "artist_id"), "album_id")
        .select("genre_id", "artist_id").distinct()
        .join(store.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
        .select("genre_id", "artist_name").distinct()
    )
    return (
        per_genre.join(genre_artists, "genre_id")
        .select(
            "genre_id", "genre_name", "artist_name",
            rounded_percent(F.col("revenue"), denominator).alias("percentage_contribution"),
            "rk",
        )
        .orderBy("rk", "genre_name", "artist_name")
    )


GENRE_SHARE_WITH_ARTISTS_SQL = """
WITH usa AS (SELECT invoice_id, total FROM invoice WHERE billing_country = 'USA'),
den AS (SELECT CAST(SUM(total) * 100 AS HUGEINT) AS d FROM usa),
rev AS (
  SELECT g.genre_id, g.name AS genre_name, SUM(t.unit_price * il.quantity) AS r,
         DENSE_RANK() OVER (ORDER BY SUM(t.unit_price * il.quantity) DESC NULLS LAST) AS rk
  FROM invoice_line il JOIN usa ON il.invoice_id = usa.invoice_id
  JOIN track t ON il.track_id = t.track_id
  JOIN genre g ON t.genre_id = g.genre_id
  GROUP BY g.genre_id, g.name),
arts AS (
  SELECT DISTINCT t.genre_id, ar.name AS artist_name
  FROM track t JOIN album al ON t.album_id = al.album_id JOIN artist ar ON al.artist_id = ar.artist_id)
SELECT rev.genre_id, genre_name, artist_name,
       CASE WHEN d <> 0 THEN
         sign(CAST(r * 100 AS HUGEINT)) * sign(d)
         * ((abs(CAST(r * 100 AS HUGEINT)) * 20000 + abs(d)) // (2 * abs(d))) / 100.0 END
         AS percentage_contribution,
       rk
FROM rev CROSS JOIN den JOIN arts ON arts.genre_id = rev.genre_id
"""


def albums_to_promote(store: Store, country: str = "USA", n: int = 3) -> DataFrame:
    """Albums to promote in ``country``, chosen the way the classic report does.

    Top genres are the rank-1 groups of ``genre_rank``.  Every album title
    carrying a catalogue track of a top genre is a candidate; candidates are
    joined *by title* to every album of that title and ordered by that
    album's worldwide line revenue (all lines, even those without an invoice),
    then title, album id and genre id.  Same-titled albums repeat a candidate.
    """
    per_track = quantity_by_track(lines_of(store, _country_invoices(store, country)))
    genre_revenue = (
        priced_tracks(per_track, store, "genre_id")
        .join(store.genre, "genre_id", "left")
        .groupBy("genre_id", "name")
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn("rk", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("revenue"))))
    )
    top = genre_revenue.where(F.col("rk") == 1).select(
        F.col("genre_id").alias("top_genre_id"), F.col("name").alias("genre_name")
    )
    tracks = store.track.select("track_id", "genre_id", "album_id")
    candidates = (
        tracks.join(top, tracks["genre_id"].eqNullSafe(top["top_genre_id"]))
        .join(store.album.select("album_id", F.col("title").alias("album_name")), "album_id", "left")
        .select(F.col("top_genre_id").alias("genre_id"), "genre_name", "album_name")
        .distinct()
    )
    album_revenue = (
        priced_tracks(quantity_by_track(store.invoice_line), store, "album_id")
        .groupBy("album_id")
        .agg(F.sum("revenue").alias("album_revenue"))
    )
    albums = store.album.select("album_id", F.col("title").alias("album_title")).join(
        album_revenue, "album_id", "left"
    )
    paired = candidates.join(albums, candidates["album_name"] == albums["album_title"])
    return paired.orderBy(
        F.desc_nulls_last("album_revenue"), F.asc("album_name"), F.asc("album_id"), F.asc("genre_id")
    ).limit(n).select("genre_id", "genre_name", "album_name")


ALBUMS_TO_PROMOTE_SQL = """
WITH gr AS (
  SELECT t.genre_id, g.name,
         DENSE_RANK() OVER (ORDER BY SUM(t.unit_price * il.quantity) DESC NULLS LAST) AS rk
  FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN track t ON il.track_id = t.track_id LEFT JOIN genre g ON t.genre_id = g.genre_id
  WHERE i.billing_country = 'USA'
  GROUP BY t.genre_id, g.name),
cand AS (
  SELECT DISTINCT gr.genre_id, gr.name AS genre_name, al.title AS album_name
  FROM track t JOIN gr ON t.genre_id IS NOT DISTINCT FROM gr.genre_id AND gr.rk = 1
  LEFT JOIN album al ON t.album_id = al.album_id),
arev AS (
  SELECT al.album_id, al.title,
         (SELECT SUM(t.unit_price * il.quantity) FROM invoice_line il JOIN track t ON il.track_id = t.track_id
          WHERE t.album_id = al.album_id) AS rev
  FROM album al)
SELECT cand.genre_id, cand.genre_name, cand.album_name
FROM cand JOIN arev ON cand.album_name = arev.title
ORDER BY arev.rev DESC NULLS LAST, cand.album_name, arev.album_id, cand.genre_id
LIMIT 3
"""


def genre_sales_outside(store: Store, country: str = "USA") -> DataFrame:
    """Line revenue per genre over every billing country other than ``country``.

    A NULL billing country is excluded; other spellings of the country count
    as outside.  Sorted by revenue descending.
    """
    invoices = store.invoice.where(F.col("billing_country") != country)
    per_track = quantity_by_track(lines_of(store, invoices))
    return (
        priced_tracks(per_track, store, "genre_id")
        .join(store.genre, "genre_id", "left")
        .groupBy("genre_id", "name")
        .agg(F.sum("revenue").alias("revenue"))
        .select("genre_id", "name", as_double("revenue").alias("total_revenue_for_genre"))
        .orderBy(F.desc("total_revenue_for_genre"))
    )


GENRE_SALES_OUTSIDE_SQL = """
SELECT t.genre_id, g.name, CAST(SUM(t.unit_price * il.quantity) AS DOUBLE) AS total_revenue_for_genre
FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
JOIN track t ON il.track_id = t.track_id LEFT JOIN genre g ON t.genre_id = g.genre_id
WHERE i.billing_country <> 'USA'
GROUP BY t.genre_id, g.name
"""


def order_stats(store: Store, key: str) -> DataFrame:
    """Invoice count and mean invoice total per value of invoice column ``key``.

    NULL is its own group; sorted by count, then mean, both descending.
    """
    return (
        store.invoice.groupBy(key)
        .agg(F.count(F.lit(1)).alias("num_invoices"), F.sum("total").alias("spend"))
        .select(key, "num_invoices", ratio("spend", "num_invoices").alias("avg_sales"))
        .orderBy(F.desc("num_invoices"), F.desc("avg_sales"))
    )


def customer_order_stats(store: Store) -> DataFrame:
    """Invoice count and mean invoice total per invoice customer id."""
    return order_stats(store, "customer_id")


def country_order_stats(store: Store) -> DataFrame:
    """Invoice count and mean invoice total per billing country."""
    return order_stats(store, "billing_country")


CUSTOMER_ORDER_STATS_SQL = """
SELECT customer_id, COUNT(*) AS num_invoices, CAST(SUM(total) AS DOUBLE) / COUNT(*) AS avg_sales
FROM invoice GROUP BY customer_id
"""

COUNTRY_ORDER_STATS_SQL = """
SELECT billing_country, COUNT(*) AS num_invoices, CAST(SUM(total) AS DOUBLE) / COUNT(*) AS avg_sales
FROM invoice GROUP BY billing_country
"""


def country_purchase_summary(store: Store) -> DataFrame:
    """Per billing country: customers, line-weighted mean invoice total, line count.

    As the classic report computes it: each invoice is paired with each of
    its lines, so its total weighs as many times as it has lines (at least
    once).  Lines are counted per invoice first, so no line is ever joined.
    """
    lines_per_invoice = store.invoice_line.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("n_lines"))
    weighted = store.invoice.join(lines_per_invoice, "invoice_id", "left").select(
        "billing_country", "customer_id", "total",
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
    ).withColumn("weight", F.greatest(F.col("n_lines"), F.lit(1)))
    return weighted.groupBy("billing_country").agg(
        F.count_distinct("customer_id").alias("num_of_customers"),
        ratio(F.sum(F.col("total") * F.col("weight")), F.sum("weight")).alias("average_total_amount"),
        F.sum("n_lines").cast("long").alias("num_of_tracks"),
    )


COUNTRY_PURCHASE_SUMMARY_SQL = """
SELECT i.billing_country, COUNT(DISTINCT i.customer_id) AS num_of_customers,
       CAST(SUM(i.total) AS DOUBLE) / COUNT(*) AS average_total_amount,
       COUNT(il.invoice_id) AS num_of_tracks
FROM invoice i LEFT JOIN invoice_line il ON i.invoice_id = il.invoice_id
GROUP BY i.billing_country
"""


def top_sellers(
    store: Store, n: int = 10, dims: tuple[str, ...] = ("track", "album", "artist", "genre"), country: str | None = None
) -> DataFrame:
    """Top ``n`` tracks, albums, artists and genres by line revenue, ties by id.

    Covers every line whose track exists, with or without an invoice, unless
    ``country`` limits it to lines billed to that country.  Items are ids,
    never names; lines whose item is NULL or unknown are skipped for that
    dimension.
    """
    lines = store.invoice_line if country is None else lines_of(store, _country_invoices(store, country))
    per_track = (
        priced_tracks(quantity_by_track(lines), store, "album_id", "genre_id")
        .join(store.album.select("album_id", "artist_id"), "album_id", "left")
    )
    catalog = {
        "track": (store.track.select(F.col("track_id").alias("item_id"), F.col("name").alias("item_name")), "track_id"),
        "album": (store.album.select(F.col("album_id").alias("item_id"), F.col("title").alias("item_name")), "album_id"),
        "artist": (store.artist.select(F.col("artist_id").alias("item_id"), F.col("name").alias("item_name")), "artist_id"),
        "genre": (store.genre.select(F.col("genre_id").alias("item_id"), F.col("name").alias("item_name")), "genre_id"),
    }
    parts = []
    for dim, (names, key) in catalog.items():
        if dim not in dims:
            continue
        revenue = per_track.groupBy(F.col(key).alias("item_id")).agg(F.sum("revenue").alias("revenue"))
        order = (F.desc_nulls_last("revenue"), F.asc("item_id"))
        top = revenue.join(names, "item_id").orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
        parts.append(ranked.select(F.lit(dim).alias("dim"), "item_id", "item_name", as_double("revenue").alias("revenue"), "rank"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


TOP_SELLERS_SQL = """
WITH lt AS (
  SELECT t.track_id, t.album_id, t.genre_id, al.artist_id, t.unit_price * il.quantity AS v
  FROM invoice_line il JOIN track t ON il.track_id = t.track_id
  LEFT JOIN album al ON t.album_id = al.album_id),
per AS (
  SELECT 'track' AS dim, lt.track_id AS item_id, tr.name AS item_name, SUM(v) AS r
  FROM lt JOIN track tr ON lt.track_id = tr.track_id GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'album', lt.album_id, al.title, SUM(v) FROM lt JOIN album al ON lt.album_id = al.album_id GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'artist', lt.artist_id, ar.name, SUM(v) FROM lt JOIN artist ar ON lt.artist_id = ar.artist_id GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'genre', lt.genre_id, g.name, SUM(v) FROM lt JOIN genre g ON lt.genre_id = g.genre_id GROUP BY 1, 2, 3),
ranked AS (
  SELECT dim, item_id, item_name, CAST(r AS DOUBLE) AS revenue,
         ROW_NUMBER() OVER (PARTITION BY dim ORDER BY r DESC NULLS LAST, item_id) AS rank
  FROM per)
SELECT * FROM ranked WHERE rank <= 10
"""


def market_comparison(store: Store, country: str = "USA") -> DataFrame:
    """Per genre: line revenue and dense rank inside ``country`` and outside it.

    Lines need an existing invoice and track; lines billed to a NULL country
    count in neither market.  Every genre of the genre table appears, with 0
    revenue where it sold nothing; zeros take part in the ranking.
    """
    invoices = store.invoice.select(
        "invoice_id",
        (F.col("billing_country") == country).alias("inside"),
    ).where(F.col("inside").isNotNull())
    per_track = (
        store.invoice_line.select("invoice_id", "track_id", "quantity")
        .join(invoices, "invoice_id")
        .groupBy("track_id")
        .agg(
            F.sum(F.when(F.col("inside"), F.col("quantity"))).alias("qty_in"),
            F.sum(F.when(~F.col("inside"), F.col("quantity"))).alias("qty_out"),
        )
    )
    per_genre = (
        per_track.join(store.track.select("track_id", "unit_price", "genre_id"), "track_id")
        .groupBy("genre_id")
        .agg(
            F.sum(F.col("unit_price") * F.col("qty_in")).alias("rev_in"),
            F.sum(F.col("unit_price") * F.col("qty_out")).alias("rev_out"),
        )
    )
    genres = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    joined = genres.join(per_genre, "genre_id", "left").select(
        "genre_id", "genre_name",
        F.coalesce(as_double("rev_in"), F.lit(0.0)).alias("usa_revenue"),
        F.coalesce(as_double("rev_out"), F.lit(0.0)).alias("other_revenue"),
    )
    return joined.select(
        "genre_id", "genre_name", "usa_revenue",
        F.dense_rank().over(Window.orderBy(F.desc("usa_revenue"))).cast("long").alias("usa_rank"),
        "other_revenue",
        F.dense_rank().over(Window.orderBy(F.desc("other_revenue"))).cast("long").alias("other_rank"),
    ).withColumn("rank_difference", F.col("usa_rank") - F.col("other_rank"))


MARKET_COMPARISON_SQL = """
WITH l AS (
  SELECT t.genre_id, i.billing_country = 'USA' AS inside, t.unit_price * il.quantity AS v
  FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN track t ON il.track_id = t.track_id
  WHERE i.billing_country IS NOT NULL),
s AS (
  SELECT g.genre_id, g.name AS genre_name,
         COALESCE(CAST(SUM(CASE WHEN inside THEN v END) AS DOUBLE), 0.0) AS usa_revenue,
         COALESCE(CAST(SUM(CASE WHEN NOT inside THEN v END) AS DOUBLE), 0.0) AS other_revenue
  FROM genre g LEFT JOIN l ON l.genre_id = g.genre_id
  GROUP BY g.genre_id, g.name)
SELECT genre_id, genre_name, usa_revenue,
       DENSE_RANK() OVER (ORDER BY usa_revenue DESC) AS usa_rank,
       other_revenue,
       DENSE_RANK() OVER (ORDER BY other_revenue DESC) AS other_rank,
       DENSE_RANK() OVER (ORDER BY usa_revenue DESC) - DENSE_RANK() OVER (ORDER BY other_revenue DESC) AS rank_difference
FROM s
"""


def top_per_location(
    store: Store,
    dims: tuple[str, ...] = ("genre", "track"),
    location: str = "billing_country",
    n: int = 1,
    unknown_quantity: int | None = None,
) -> DataFrame:
    """Best-selling items per billing location by line revenue, ties kept.

    ``dims`` are among 'track', 'album', 'artist' and 'genre'; ``location`` is
    an invoice column (billing country, state or city), NULL being a value.
    Items ranked within the top ``n`` (with gaps after ties) are kept.  Items of
    which no quantity is known count as ``unknown_quantity`` units; by default
    they are left out.  Lines
    need an existing invoice and track and are summed per (location, track)
    first; the ranking filter lets Spark keep only the top rows of each
    location in every partition before the shuffle, so a large location
    never lands whole in one task.
    """
    per_location_track = (
        store.invoice_line.select("invoice_id", "track_id", "quantity")
        .join(store.invoice.select("invoice_id", F.col(location).alias("loc")), "invoice_id")
        .groupBy("loc", "track_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(unknown_quantity)).alias("qty"))
    )
    priced = priced_tracks(per_location_track, store, "album_id", "genre_id").join(
        store.album.select("album_id", "artist_id"), "album_id", "left"
    )
    names = {
        "track": store.track.select(F.col("track_id").alias("item_id"), F.col("name").alias("item_name")),
        "album": store.album.select(F.col("album_id").alias("item_id"), F.col("title").alias("item_name")),
        "artist": store.artist.select(F.col("artist_id").alias("item_id"), F.col("name").alias("item_name")),
        "genre": store.genre.select(F.col("genre_id").alias("item_id"), F.col("name").alias("item_name")),
    }
    keys = {"track": "track_id", "album": "album_id", "artist": "artist_id", "genre": "genre_id"}
    parts = []
    for dim in dims:
        per_item = (
            priced.where(F.col(keys[dim]).isNotNull())
            .groupBy("loc", F.col(keys[dim]).alias("item_id"))
            .agg(F.sum("revenue").alias("revenue"))
            .join(names[dim], "item_id", "left")
            .select(F.lit(dim).alias("dim"), "loc", "item_id", "item_name", "revenue")
        )
        parts.append(per_item)
    items = parts[0]
    for part in parts[1:]:
        items = items.unionByName(part)
    ranked = items.where(F.col("revenue").isNotNull()).withColumn(
        "rnk", F.rank().over(Window.partitionBy("dim", "loc").orderBy(F.desc("revenue")))
    )
    return ranked.where(F.col("rnk") <= n).select(
        "dim", F.col("loc").alias(location), "item_id", "item_name", as_double("revenue").alias("revenue")
    )


TOP_PER_LOCATION_SQL = """
WITH l AS (
  SELECT i.billing_country, t.track_id, t.name AS track_name, t.genre_id, t.unit_price * il.quantity AS v
  FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN track t ON il.track_id = t.track_id),
items AS (
  SELECT 'track' AS dim, billing_country, track_id AS item_id, track_name AS item_name, SUM(v) AS r
  FROM l GROUP BY billing_country, track_id, track_name
  UNION ALL
  SELECT 'genre', l.billing_country, l.genre_id, g.name, SUM(v)
  FROM l LEFT JOIN genre g ON l.genre_id = g.genre_id
  WHERE l.genre_id IS NOT NULL GROUP BY l.billing_country, l.genre_id, g.name),
best AS (SELECT *, MAX(r) OVER (PARTITION BY dim, billing_country) AS m FROM items)
SELECT dim, billing_country, item_id, item_name, CAST(r AS DOUBLE) AS revenue FROM best WHERE r = m
"""

TOP_ARTISTS_ALBUMS_PER_COUNTRY_SQL = """
WITH l AS (
  SELECT i.billing_country, t.album_id, al.title, al.artist_id, ar.name, t.unit_price * il.quantity AS v
  FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id
  JOIN track t ON il.track_id = t.track_id
  LEFT JOIN album al ON t.album_id = al.album_id LEFT JOIN artist ar ON al.artist_id = ar.artist_id),
items AS (
  SELECT 'album' AS dim, billing_country, album_id AS item_id, title AS item_name, SUM(v) AS r
  FROM l WHERE album_id IS NOT NULL GROUP BY billing_country, album_id, title
  UNION ALL
  SELECT 'artist', billing_country, artist_id, name, SUM(v)
  FROM l WHERE artist_id IS NOT NULL GROUP BY billing_country, artist_id, name),
best AS (SELECT *, MAX(r) OVER (PARTITION BY dim, billing_country) AS m FROM items)
SELECT dim, billing_country, item_id, item_name, CAST(r AS DOUBLE) AS revenue FROM best WHERE r = m
"""

TOP_ARTISTS_ALBUMS_BY_REGION_SQL = TOP_ARTISTS_ALBUMS_PER_COUNTRY_SQL.replace("il.quantity AS v", "COALESCE(il.quantity, 0) AS v")


def country_revenue_share(store: Store) -> DataFrame:
    """Header revenue per billing country, its share of all revenue, and its rank."""
    per_country = store.invoice.groupBy("billing_country").agg(F.sum("total").alias("revenue"))
    everything = Window.partitionBy()
    return per_country.select(
        "billing_country",
        as_double("revenue").alias("revenue"),
        percent(F.col("revenue"), F.sum("revenue").over(everything)).alias("share_pct"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).cast("long").alias("rank"),
    )


COUNTRY_REVENUE_SHARE_SQL = """
SELECT billing_country, CAST(SUM(total) AS DOUBLE) AS revenue,
       CAST(SUM(total) AS DOUBLE) / NULLIF(CAST(SUM(SUM(total)) OVER () AS DOUBLE), 0) * 100 AS share_pct,
       RANK() OVER (ORDER BY SUM(total) DESC) AS rank
FROM invoice GROUP BY billing_country
"""


def country_customer_averages(store: Store) -> DataFrame:
    """Per billing country: customers, mean spend and mean units per customer.

    Invoices with a customer id only.  Quantities are summed per invoice
    before the join, so each header total is counted exactly once.
    """
    units = store.invoice_line.groupBy("invoice_id").agg(F.sum("quantity").alias("units"))
    invoices = store.invoice.where(F.col("customer_id").isNotNull()).select(
        "invoice_id", "customer_id", "billing_country", "total"
    )
    per_country = invoices.join(units, "invoice_id", "left").groupBy("billing_country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total").alias("spend"),
        F.sum("units").alias("units"),
    )
    return per_country.select(
        "billing_country", "customers",
        ratio("spend", "customers").alias("mean_spend"),
        ratio("units", "customers").alias("mean_units"),
    )


COUNTRY_CUSTOMER_AVERAGES_SQL = """
WITH u AS (SELECT invoice_id, SUM(quantity) AS units FROM invoice_line GROUP BY invoice_id)
SELECT i.billing_country, COUNT(DISTINCT i.customer_id) AS customers,
       CAST(SUM(i.total) AS DOUBLE) / COUNT(DISTINCT i.customer_id) AS mean_spend,
       CAST(SUM(u.units) AS DOUBLE) / COUNT(DISTINCT i.customer_id) AS mean_units
FROM invoice i LEFT JOIN u ON i.invoice_id = u.invoice_id
WHERE i.customer_id IS NOT NULL
GROUP BY i.billing_country
"""


def revenue_rollup_by_location(store: Store) -> DataFrame:
    """Invoice count and header revenue with subtotals per country, state and city.

    ``level`` is 'city', 'state', 'country' or 'all', so a subtotal is never
    confused with a NULL place at a finer level.
    """
    rolled = store.invoice.rollup("billing_country", "billing_state", "billing_city").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").alias("revenue"),
    )
    level = (
        F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state")
        .when(F.col("gid") == 3, "country").otherwise("all")
    )
    return rolled.select(
        level.alias("level"), "billing_country", "billing_state", "billing_city", "invoices",
        as_double("revenue").alias("revenue"),
    )


REVENUE_ROLLUP_BY_LOCATION_SQL = """
SELECT CASE GROUPING(billing_country, billing_state, billing_city)
         WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       billing_country, billing_state, billing_city, COUNT(*) AS invoices,
       CAST(SUM(total) AS DOUBLE) AS revenue
FROM invoice
GROUP BY ROLLUP (billing_country, billing_state, billing_city)
"""


def country_scorecard(store: Store) -> DataFrame:
    """One row per billing country: revenue, share, invoices, customers, repeat rate, mean invoice.

    Aggregates per (country, customer) first, so distinct customers and
    repeat buyers come from one extra aggregation instead of distinct counts.
    """
    per_customer = store.invoice.groupBy("billing_country", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("spend")
    )
    per_country = per_customer.groupBy("billing_country").agg(
        F.sum("spend").alias("revenue"),
        F.sum("n").alias("invoices"),
        F.count("customer_id").alias("customers"),
        F.count_if(F.col("customer_id").isNotNull() & (F.col("n") >= 2)).alias("repeaters"),
    )
    return per_country.select(
        "billing_country",
        as_double("revenue").alias("revenue"),
        percent(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("share_pct"),
        F.col("invoices").cast("long").alias("invoices"),
        ratio("revenue", "invoices").alias("avg_invoice"),
        "customers",
        percent("repeaters", "customers").alias("repeat_pct"),
    )


COUNTRY_SCORECARD_SQL = """
WITH pc AS (
  SELECT billing_country, customer_id, COUNT(*) AS n, SUM(total) AS spend
  FROM invoice GROUP BY billing_country, customer_id)
SELECT billing_country, CAST(SUM(spend) AS DOUBLE) AS revenue,
       CAST(SUM(spend) AS DOUBLE) / NULLIF(CAST(SUM(SUM(spend)) OVER () AS DOUBLE), 0) * 100 AS share_pct,
       CAST(SUM(n) AS BIGINT) AS invoices,
       CAST(SUM(spend) AS DOUBLE) / CAST(SUM(n) AS DOUBLE) AS avg_invoice,
       COUNT(customer_id) AS customers,
       CAST(COUNT(CASE WHEN customer_id IS NOT NULL AND n >= 2 THEN 1 END) AS DOUBLE)
         / NULLIF(CAST(COUNT(customer_id) AS DOUBLE), 0) * 100 AS repeat_pct
FROM pc GROUP BY billing_country
"""


def composer_revenue(store: Store) -> DataFrame:
    """Line revenue and credited tracks per individual composer.

    Credits are split at '/', ',' and '&', normalised (NFC, collapsed white
    space, trimmed, lower-cased) and de-duplicated per track.  Every line of a
    track credits its full revenue to each composer of the track.  Lines are
    priced per track first, so the credit explosion only touches the
    catalogue.
    """
    per_track = (
        priced_tracks(quantity_by_track(store.invoice_line), store)
        .groupBy("track_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    credits = (
        store.track.where(F.col("composer").isNotNull())
        .select("track_id", F.explode(F.split("composer", "[/,&]")).alias("piece"))
        .select("track_id", normalize_text("piece").alias("composer"))
        .where(F.col("composer") != "")
        .distinct()
    )
    return (
        credits.join(per_track, "track_id", "left")
        .groupBy("composer")
        .agg(
            F.count(F.lit(1)).alias("tracks"),
            F.coalesce(as_double(F.sum("revenue")), F.lit(0.0)).alias("revenue"),
        )
    )


COMPOSER_REVENUE_SQL = """
WITH c AS (
  SELECT DISTINCT track_id, lower(trim(regexp_replace(nfc_normalize(piece), '\\s+', ' ', 'g'))) AS composer
  FROM (SELECT track_id, unnest(string_split_regex(composer, '[/,&]')) AS piece FROM track WHERE composer IS NOT NULL)),
r AS (SELECT t.track_id, SUM(t.unit_price * il.quantity) AS revenue
      FROM invoice_line il JOIN track t ON il.track_id = t.track_id GROUP BY t.track_id)
SELECT composer, COUNT(*) AS tracks, COALESCE(CAST(SUM(r.revenue) AS DOUBLE), 0.0) AS revenue
FROM c LEFT JOIN r ON c.track_id = r.track_id
WHERE composer <> ''
GROUP BY composer
"""


def unsold_tracks(store: Store) -> DataFrame:
    """Per track genre id: catalogue tracks and how many were never sold.

    A track is sold when some line of an existing invoice carries it; sold
    track ids are reduced to a distinct set before the catalogue join.
    """
    sold = (
        store.invoice_line.select("invoice_id", "track_id")
        .join(store.invoice.select("invoice_id"), "invoice_id", "left_semi")
        .select("track_id")
        .distinct()
        .withColumn("sold", F.lit(True))
    )
    per_genre = (
        store.track.select("track_id", "genre_id")
        .join(sold, "track_id", "left")
        .groupBy("genre_id")
        .agg(F.count(F.lit(1)).alias("tracks"), F.count_if(F.col("sold").isNull()).alias("unsold"))
    )
    return per_genre.withColumn("unsold_pct", percent("unsold", "tracks"))


UNSOLD_TRACKS_SQL = """
WITH s AS (SELECT DISTINCT il.track_id FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id)
SELECT t.genre_id, COUNT(*) AS tracks, COUNT(CASE WHEN s.track_id IS NULL THEN 1 END) AS unsold,
       CAST(COUNT(CASE WHEN s.track_id IS NULL THEN 1 END) AS DOUBLE) / COUNT(*) * 100 AS unsold_pct
FROM track t LEFT JOIN s ON t.track_id = s.track_id
GROUP BY t.genre_id
"""


VIDEO_MEDIA_TYPE = 3


def media_type_sales(store: Store) -> DataFrame:
    """Line revenue, units and lines of audio versus video tracks per billing country.

    Video is media type 3.  ``revenue_share_pct`` is the kind's share of the
    country's line revenue.  Lines need an existing invoice and track and are
    summed per (country, track) before the catalogue join.
    """
    per_track = (
        store.invoice_line.select("invoice_id", "track_id", "quantity")
        .join(store.invoice.select("invoice_id", "billing_country"), "invoice_id")
        .groupBy("billing_country", "track_id")
        .agg(F.sum("quantity").alias("qty"), F.count(F.lit(1)).alias("lines"))
    )
    kind = F.when(F.col("media_type_id") == VIDEO_MEDIA_TYPE, "video").otherwise("audio")
    per_kind = (
        priced_tracks(per_track, store, "media_type_id")
        .groupBy("billing_country", kind.alias("kind"))
        .agg(F.sum("revenue").alias("revenue"), F.sum("qty").alias("units"), F.sum("lines").alias("lines"))
    )
    country_total = F.sum("revenue").over(Window.partitionBy("billing_country"))
    return per_kind.select(
        "billing_country", "kind", as_double("revenue").alias("revenue"), "units",
        F.col("lines").cast("long").alias("lines"),
        percent(F.col("revenue"), country_total).alias("revenue_share_pct"),
    )


MEDIA_TYPE_SALES_SQL = """
WITH l AS (
  SELECT i.billing_country, CASE WHEN t.media_type_id = 3 THEN 'video' ELSE 'audio' END AS kind,
         t.unit_price * il.quantity AS v, il.quantity
  FROM invoice_line il JOIN invoice i ON il.invoice_id = i.invoice_id JOIN track t ON il.track_id = t.track_id)
SELECT billing_country, kind, CAST(SUM(v) AS DOUBLE) AS revenue, SUM(quantity) AS units, COUNT(*) AS lines,
       CAST(SUM(v) AS DOUBLE) / NULLIF(CAST(SUM(SUM(v)) OVER (PARTITION BY billing_country) AS DOUBLE), 0) * 100
         AS revenue_share_pct
FROM l GROUP BY billing_country, kind
"""
