"""Service-request jobs: conform the city's request rows and publish summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import requests as ops
from quarry.operators.forecast import monthly_forecast
from quarry.session import materialize, run_folder
from quarry.sources import files, sinks
from quarry.sources.tables import distinct_by, read_table

KEY = "request_id"


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_by(read_table(spark, folder, "service_requests"), KEY)


def _conformed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.conform_schema(_requests(spark, folder), KEY)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Standard analysis columns of every request with a parseable date."""
    return _conformed(spark, folder)


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's creation text as a wall-clock timestamp (null when bad)."""
    return ops.parse_created(_requests(spark, folder), KEY)


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month period and weekday of each request's creation time."""
    return ops.calendar_parts(_requests(spark, folder), KEY)


def require_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that can be placed on the map."""
    return ops.require_columns(_conformed(spark, folder), KEY)


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per calendar month."""
    return ops.monthly_volume(_conformed(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status value, largest first."""
    return ops.status_distribution(_conformed(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent request types."""
    return ops.top_categories(_conformed(spark, folder), 10)


def column_usability(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each standard request column can carry a summary."""
    raw = _requests(spark, folder)
    return ops.column_usability(ops.conform_schema(raw, KEY), raw.columns)


def geo_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position of the located requests."""
    return ops.geo_centroid(ops.require_columns(_conformed(spark, folder), KEY))


def geo_density(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per 0.01-degree grid cell."""
    return ops.geo_density(ops.require_columns(_conformed(spark, folder), KEY))


def standardize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised type key and standard category of each request."""
    return ops.standardize_categories(_requests(spark, folder), read_table(spark, folder, "type_categories"), KEY)


def seasonal_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Requests by season and standard category."""
    return ops.seasonal_volume(_requests(spark, folder), read_table(spark, folder, "type_categories"), KEY)


def resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours to closure per normalised request type."""
    return ops.resolution_time(_requests(spark, folder))


def request_resolution_by_ward(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours to closure per ward, to see which areas wait longest."""
    return ops.resolution_by_ward(_requests(spark, folder))


def area_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The ten wards with the most requests."""
    return ops.area_hotspots(_requests(spark, folder), 10)


def type_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts of the ten most frequent normalised types."""
    return ops.type_monthly_trend(_requests(spark, folder), 10)


def request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Each division's opened, ended and still open requests, month by month."""
    return ops.monthly_backlog(_requests(spark, folder))


def request_forecast(spark: SparkSession, folder: str, test_year: int = 2025) -> DataFrame:
    """Monthly requests per category: the test year forecast beside what came, then the year after it."""
    rows = _requests(spark, folder)
    category = ops.standardize_categories(rows, read_table(spark, folder, "type_categories"), KEY).select(KEY, "category")
    created = ops.parse_created(rows).filter(F.year("created_date") <= test_year)
    counts = materialize(
        created.join(category.filter("category is not null"), KEY)
        .groupBy("category", F.year("created_date").alias("year"), F.month("created_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    expected = monthly_forecast(counts, test_year).unionByName(monthly_forecast(counts, test_year + 1))
    known = expected.join(counts, ["category", "year", "month"], "left")
    return known.select(
        "category", F.format_string("%04d-%02d", "year", "month").alias("month"), "forecast",
        F.when(F.col("year") == test_year, F.coalesce("count", F.lit(0))).alias("actual"),
    )


def latest_resource(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen service-request archive of each stored catalogue response."""
    return ops.latest_resource(read_table(spark, folder, "portal_packages"))


def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the status mix twice under one name and read back what readers see."""
    base = run_folder(spark, "results")
    for _ in range(2):
        counts = ops.status_distribution(_conformed(spark, folder)).select("status", "count")
        sinks.write_results(counts, base, "status_distribution")
    return sinks.read_results(spark, base, "status_distribution")


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("summary", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)


def service_request_report_tables(raw: DataFrame, out_dir: str | None = None, top_n: int = 10) -> dict[str, DataFrame]:
    """Every published summary of the request rows, as named tables.

    Rows are de-duplicated by request id and conformed once; the conformed
    rows are reused by every summary. A summary whose column is unusable is
    skipped. With out_dir, each table is written under its name.
    """
    rows = distinct_by(raw, KEY)
    # Every summary reads the conformed rows: parse them once.
    conformed = ops.conform_schema(rows, KEY).persist()
    usability = {r["column"]: r["usable"] for r in ops.column_usability(conformed, rows.columns).collect()}
    tables: dict[str, DataFrame] = {}
    if usability["request_type"]:
        tables["top_types"] = ops.top_categories(conformed, top_n)
    if usability["created_date"]:
        tables["monthly_volume"] = ops.monthly_volume(conformed)
    if usability["status"]:
        tables["status_distribution"] = ops.status_distribution(conformed)
    if usability["latitude"] and usability["longitude"]:
        located = ops.require_columns(conformed, KEY)
        tables["geo_centroid"] = ops.geo_centroid(located)
        tables["geo_density"] = ops.geo_density(located)
        tables["geo_heat"] = ops.smooth_density(tables["geo_density"])
    if out_dir:
        for name, table in tables.items():
            sinks.write_results(table, out_dir, name)
    return tables


def combine_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The long (summary, item, value, rank) form of the summaries."""
    parts = []
    if "top_types" in tables:
        parts.append(
            tables["top_types"].select(
                F.lit("top_type").alias("summary"), F.col("request_type").alias("item"),
                F.col("count").cast("double").alias("value"), F.col("rank"),
            )
        )
    if "monthly_volume" in tables:
        from quarry.operators.common import ranked

        parts.append(
            ranked(tables["monthly_volume"], [F.asc("month")]).select(
                F.lit("month").alias("summary"), F.col("month").alias("item"),
                F.col("count").cast("double").alias("value"), F.col("rank"),
            )
        )
    if "status_distribution" in tables:
        parts.append(
            tables["status_distribution"].select(
                F.lit("status").alias("summary"), F.col("status").alias("item"),
                F.col("count").cast("double").alias("value"), F.col("rank"),
            )
        )
    if "geo_centroid" in tables:
        c = tables["geo_centroid"]
        parts.append(
            c.select(
                F.lit("centroid").alias("summary"),
                F.explode(
                    F.array(
                        F.struct(F.lit("latitude").alias("item"), F.col("latitude").alias("value"), F.lit(1).alias("rank")),
                        F.struct(F.lit("longitude").alias("item"), F.col("longitude").alias("value"), F.lit(2).alias("rank")),
                    )
                ).alias("p"),
            ).select("summary", "p.item", "p.value", "p.rank")
        )
    if not parts:
        return SparkSession.active().createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA.fields])


def catalogue_request_report(packages: DataFrame, landing: str, out_dir: str) -> DataFrame:
    """Top types, monthly volume, status mix and map centre of the archives that a catalogue names as latest.

    packages holds stored catalogue responses. Their archives have landed under
    `landing`, each at the path of its address; only the chosen ones are read.
    Each summary, the density grid and the choice itself are also written as
    tables under out_dir.
    """
    spark = packages.sparkSession
    chosen = ops.latest_resource(packages)
    sinks.write_results(chosen, out_dir, "chosen_archives")
    # A list of files to read is made on the driver: one path per package.
    paths = [r["path"] for r in chosen.filter("url is not null").select(ops.landed_path(F.col("url")).alias("path")).distinct().collect()]
    if not paths:
        return combine_report({})
    archives = [f"{landing.rstrip('/')}/{p}" for p in sorted(paths)]
    raw = files.read_zip_csv(spark, archives, files.zip_csv_columns(spark, archives))
    return combine_report(service_request_report_tables(raw, out_dir))


# DuckDB SQL stating what the request queries return, over the tables as views.
# White space is every character Python's str.isspace() accepts.
_WS_SQL = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def _parse_sql(expr: str) -> str:
    t = _strip_sql(expr)
    pattern = r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,6})?))?"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END"


def _decimal_sql(expr: str) -> str:
    t = _strip_sql(expr)
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END"


_CONFORMED_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM service_requests),
c AS (
  SELECT request_id, {_parse_sql('creation_date')} AS created_date, service_request_type AS request_type, status,
         {_decimal_sql('latitude')} AS latitude, {_decimal_sql('longitude')} AS longitude, ward
  FROM r
)
SELECT * FROM c WHERE created_date IS NOT NULL
"""

PARSE_TIMESTAMP_SQL = f"""
SELECT request_id, {_parse_sql('creation_date')} AS created_date
FROM (SELECT DISTINCT ON (request_id) * FROM service_requests)
"""

MONTHLY_VOLUME_SQL = f"""
WITH c AS ({_CONFORMED_SQL})
SELECT strftime(created_date, '%Y-%m') AS month, count(*) AS count FROM c GROUP BY 1
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH c AS ({_CONFORMED_SQL}), g AS (SELECT status, count(*) AS count FROM c WHERE status IS NOT NULL GROUP BY 1)
SELECT status, count, CAST(row_number() OVER (ORDER BY count DESC, status) AS INTEGER) AS rank FROM g
"""

TOP_CATEGORIES_SQL = f"""
WITH c AS ({_CONFORMED_SQL}),
g AS (SELECT request_type, count(*) AS count FROM c WHERE request_type IS NOT NULL GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY count DESC, request_type) AS rank FROM g)
SELECT request_type, count, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 10
"""

AREA_HOTSPOTS_SQL = f"""
WITH c AS ({_CONFORMED_SQL}),
g AS (SELECT ward, count(*) AS count FROM c WHERE ward IS NOT NULL AND ward <> 'Unknown' GROUP BY 1),
k AS (SELECT *, row_number() OVER (ORDER BY count DESC, ward) AS rank FROM g)
SELECT ward, count, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 10
"""

GEO_CENTROID_SQL = f"""
WITH c AS ({_CONFORMED_SQL}), l AS (SELECT * FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT count(*) AS n, avg(latitude) AS latitude, avg(longitude) AS longitude FROM l HAVING count(*) > 0
"""

GEO_DENSITY_SQL = f"""
WITH c AS ({_CONFORMED_SQL}),
l AS (SELECT CAST(floor(latitude / 0.01) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01) AS BIGINT) AS cell_lon
      FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT cell_lat, cell_lon, cell_lat * 0.01 AS lat_min, cell_lon * 0.01 AS lon_min, count(*) AS count FROM l GROUP BY 1, 2
"""

STANDARDIZE_CATEGORIES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM service_requests),
k AS (SELECT request_id, {_strip_sql(f"regexp_replace(lower(service_request_type), '{_WS_SQL}+', ' ', 'g')")} AS type_key FROM r)
SELECT k.request_id, k.type_key,
       CASE WHEN k.type_key IS NULL THEN NULL ELSE coalesce(t.category, 'Other') END AS category
FROM k LEFT JOIN type_categories t ON t.raw_type = k.type_key
"""

LATEST_RESOURCE_SQL = """
WITH p AS (SELECT package_id, result FROM portal_packages),
e AS (
  SELECT package_id, unnest(generate_series(1, len(result.resources))) AS pos, unnest(result.resources) AS r
  FROM p WHERE result IS NOT NULL AND result.resources IS NOT NULL
),
c AS (
  SELECT package_id, pos, r.name AS name, r.url AS url, coalesce(r.name, '') AS sort_name,
         (contains(lower(coalesce(r.name, '')), '311') OR contains(lower(coalesce(r.name, '')), 'service request')) AS matched
  FROM e WHERE lower(r.format) = 'zip'
),
k AS (SELECT *, row_number() OVER (PARTITION BY package_id ORDER BY matched DESC, sort_name DESC, pos) AS n FROM c)
SELECT p.package_id, k.name, k.url, k.matched FROM p LEFT JOIN k ON k.package_id = p.package_id AND k.n = 1
"""

CONFORM_SCHEMA_SQL = f"""
WITH c AS ({_CONFORMED_SQL})
SELECT request_id, created_date, CAST(year(created_date) AS INTEGER) AS year, strftime(created_date, '%Y-%m') AS month,
       strftime(created_date, '%A') AS week_day, request_type, status, latitude, longitude
FROM c
"""

CALENDAR_PARTS_SQL = f"""
WITH r AS (SELECT request_id, {_parse_sql('creation_date')} AS t FROM (SELECT DISTINCT ON (request_id) * FROM service_requests))
SELECT request_id, CAST(year(t) AS INTEGER) AS year, strftime(t, '%Y-%m') AS month, strftime(t, '%A') AS week_day FROM r
"""

REQUIRE_COLUMNS_SQL = f"""
WITH c AS ({_CONFORMED_SQL})
SELECT request_id, created_date, latitude, longitude FROM c WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""

COLUMN_USABILITY_SQL = f"""
WITH c AS ({_CONFORMED_SQL}),
s AS (
  SELECT 'request_type' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE request_type IS NULL) AS n_null,
         count(*) FILTER (WHERE request_type = 'Unknown') AS n_unknown FROM c
  UNION ALL SELECT 'status', count(*), count(*) FILTER (WHERE status IS NULL), count(*) FILTER (WHERE status = 'Unknown') FROM c
  UNION ALL SELECT 'latitude', count(*), count(*) FILTER (WHERE latitude IS NULL), 0 FROM c
  UNION ALL SELECT 'longitude', count(*), count(*) FILTER (WHERE longitude IS NULL), 0 FROM c
  UNION ALL SELECT 'created_date', count(*), count(*) FILTER (WHERE created_date IS NULL), 0 FROM c
)
SELECT "column", true AS present, n_rows, n_null, n_unknown,
       (n_rows > 0 AND n_null < n_rows AND n_unknown < n_rows) AS usable
FROM s
"""

_TYPE_KEY_SQL = _strip_sql(f"regexp_replace(lower(service_request_type), '{_WS_SQL}+', ' ', 'g')")

SEASONAL_VOLUME_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM service_requests),
p AS (SELECT {_parse_sql('creation_date')} AS created, {_TYPE_KEY_SQL} AS type_key FROM r),
k AS (
  SELECT CASE WHEN month(created) IN (12, 1, 2) THEN 'winter' WHEN month(created) IN (3, 4, 5) THEN 'spring'
              WHEN month(created) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END AS season,
         CASE WHEN p.type_key IS NULL THEN NULL ELSE coalesce(t.category, 'Other') END AS category
  FROM p LEFT JOIN type_categories t ON t.raw_type = p.type_key WHERE created IS NOT NULL
)
SELECT season, category, count(*) AS count FROM k GROUP BY 1, 2
"""

RESOLUTION_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM service_requests),
p AS (
  SELECT {_TYPE_KEY_SQL} AS type_key, {_parse_sql('creation_date')} AS created, {_parse_sql('closed_date')} AS closed,
         lower(trim(status)) AS s
  FROM r
),
q AS (SELECT * FROM p WHERE s = 'closed' AND created IS NOT NULL AND closed IS NOT NULL AND type_key IS NOT NULL)
SELECT type_key, count(*) FILTER (WHERE closed >= created) AS n,
       avg(date_diff('microsecond', created, closed) / 3.6e9) FILTER (WHERE closed >= created) AS mean_hours,
       count(*) FILTER (WHERE closed < created) AS n_invalid
FROM q GROUP BY 1
"""

REQUEST_RESOLUTION_BY_WARD_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM service_requests),
p AS (
  SELECT ward, {_parse_sql('creation_date')} AS created, {_parse_sql('closed_date')} AS closed, lower(trim(status)) AS s FROM r
),
q AS (SELECT * FROM p WHERE s = 'closed' AND created IS NOT NULL AND closed IS NOT NULL AND ward != 'Unknown')
SELECT ward, count(*) FILTER (WHERE closed >= created) AS n,
       avg(date_diff('microsecond', created, closed) / 3.6e9) FILTER (WHERE closed >= created) AS mean_hours,
       count(*) FILTER (WHERE closed < created) AS n_invalid
FROM q GROUP BY 1
"""

TYPE_MONTHLY_TREND_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM service_requests),
p AS (SELECT {_TYPE_KEY_SQL} AS type_key, strftime({_parse_sql('creation_date')}, '%Y-%m') AS month FROM r),
q AS (SELECT * FROM p WHERE month IS NOT NULL),
tot AS (SELECT month, count(*) AS total FROM q GROUP BY 1),
top AS (SELECT type_key FROM q WHERE type_key IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, type_key LIMIT 10),
c AS (SELECT type_key, month, count(*) AS count FROM q WHERE type_key IN (SELECT type_key FROM top) GROUP BY 1, 2)
SELECT c.type_key, c.month, c.count, c.count / tot.total AS share FROM c JOIN tot USING (month)
"""


def geo_heat(spark: SparkSession, folder: str) -> DataFrame:
    """The heat-map layer: request counts per 0.01-degree cell spread over neighbouring cells.

    A Gaussian kernel of one cell radius keeps the total count, so the layer
    can be drawn with any colour scale without losing the volume it shows.
    """
    cells = ops.geo_density(ops.require_columns(_conformed(spark, folder), KEY))
    return ops.smooth_density(cells).select(
        "cell_lat", "cell_lon", (F.col("cell_lat") * F.lit(0.01)).alias("lat_min"),
        (F.col("cell_lon") * F.lit(0.01)).alias("lon_min"), "density",
    )

REQUEST_BACKLOG_SQL = f"""
WITH r AS (
  SELECT division, {_parse_sql('creation_date')} AS created, {_parse_sql('closed_date')} AS closed,
         coalesce(lower({_strip_sql('status')}) IN ('closed', 'cancelled'), false) AS finished
  FROM (SELECT DISTINCT ON (request_id) * FROM service_requests)
),
k AS (SELECT * FROM r WHERE created IS NOT NULL AND (NOT finished OR closed >= created)),
e AS (
  SELECT division, strftime(created, '%Y-%m') AS month, 1 AS opened, 0 AS ended FROM k
  UNION ALL SELECT division, strftime(closed, '%Y-%m'), 0, 1 FROM k WHERE finished
),
m AS (SELECT division, month, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(ended) AS BIGINT) AS ended FROM e GROUP BY ALL)
SELECT *, CAST(sum(opened - ended) OVER (PARTITION BY division ORDER BY month) AS BIGINT) AS open_at_end FROM m
"""
