"""Service-request operators: conform raw rows, then count by type, month, status and place."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import (
    calendar_year,
    month_period,
    parse_decimal,
    parse_wall_clock,
    strip_ws,
    type_key,
    weekday_name,
)
from quarry.operators.common import broadcast_if_small, ranked, top_k

# Raw column names of the city's request archives, by standard name.
RAW_COLUMNS = {
    "created_date": "creation_date",
    "request_type": "service_request_type",
    "status": "status",
    "latitude": "latitude",
    "longitude": "longitude",
}

STANDARD_COLUMNS = ["request_type", "status", "latitude", "longitude", "created_date"]


def conform_schema(raw: DataFrame, key: str = "request_id", names: dict[str, str] | None = None) -> DataFrame:
    """Bring raw request rows to the standard analysis columns.

    Dates are parsed (rows whose date does not parse are dropped) and split
    into year, 'yyyy-MM' month and weekday name. Type and status are copied
    unchanged. Coordinates parse as decimals. The choice of expressions is made
    from the schema alone: an absent type or status column becomes 'Unknown',
    absent coordinates become null, and an absent date column keeps every row
    with null date parts.
    """
    names = {**RAW_COLUMNS, **(names or {})}
    present = set(raw.columns)
    df = raw
    if names["created_date"] in present:
        created = parse_wall_clock(F.col(names["created_date"]))
        df = df.withColumn("__created", created).filter(F.col("__created").isNotNull())
    else:
        df = df.withColumn("__created", F.lit(None).cast("timestamp_ntz"))
    ts = F.col("__created")

    def text_or_unknown(std: str):
        raw_name = names[std]
        return F.col(raw_name).cast("string") if raw_name in present else F.lit("Unknown")

    if names["latitude"] in present and names["longitude"] in present:
        lat, lon = parse_decimal(F.col(names["latitude"])), parse_decimal(F.col(names["longitude"]))
    else:
        lat = lon = F.lit(None).cast("double")
    return df.select(
        F.col(key).cast("bigint").alias(key),
        ts.alias("created_date"),
        calendar_year(ts).alias("year"),
        month_period(ts).alias("month"),
        weekday_name(ts).alias("week_day"),
        text_or_unknown("request_type").alias("request_type"),
        text_or_unknown("status").alias("status"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )


def parse_created(raw: DataFrame, key: str = "request_id", column: str = "creation_date") -> DataFrame:
    """One row per request: the parsed wall-clock creation time, null when bad."""
    return raw.select(F.col(key), parse_wall_clock(F.col(column)).alias("created_date"))


def calendar_parts(raw: DataFrame, key: str = "request_id", column: str = "creation_date") -> DataFrame:
    """Year, 'yyyy-MM' month and English weekday of each request's creation time."""
    ts = parse_wall_clock(F.col(column))
    return raw.select(
        F.col(key),
        calendar_year(ts).alias("year"),
        month_period(ts).alias("month"),
        weekday_name(ts).alias("week_day"),
    )


def require_columns(conformed: DataFrame, key: str = "request_id") -> DataFrame:
    """Requests with a creation time and both coordinates, as the map needs."""
    return conformed.filter(
        F.col("created_date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select(key, "created_date", "latitude", "longitude")


def value_counts(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Count each non-null value (partial counts are combined before the shuffle)."""
    alias = alias or column
    return df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias(alias)).agg(F.count(F.lit(1)).alias("count"))


def status_distribution(conformed: DataFrame) -> DataFrame:
    """Requests per status exactly as written, largest first, ties by status."""
    counts = value_counts(conformed, "status")
    return ranked(counts, [F.desc("count"), F.asc("status")]).orderBy("rank")


def monthly_volume(conformed: DataFrame) -> DataFrame:
    """Requests per 'yyyy-MM' month, in month order; months without requests are absent."""
    return value_counts(conformed, "month").orderBy("month")


def top_categories(conformed: DataFrame, n: int = 10, column: str = "request_type") -> DataFrame:
    """The n most frequent values of a column, by count then value."""
    counts = value_counts(conformed, column)
    return top_k(counts, n, [F.desc("count"), F.asc(column)])


def column_usability(conformed: DataFrame, raw_columns: list[str], names: dict[str, str] | None = None) -> DataFrame:
    """Per standard column: is it present, how many rows, nulls and 'Unknown's, and is it usable.

    A summary over a column is skipped when the column was absent from the
    raw input, there are no rows, or every value is null or every value is
    'Unknown'. One aggregate pass computes all the counts.
    """
    names = {**RAW_COLUMNS, **(names or {})}
    present = set(raw_columns)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in STANDARD_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c).cast("string") == "Unknown").alias(f"{c}__unknown"))
    totals = conformed.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(names[c] in present).alias("present"),
            F.col("n_rows"),
            F.col(f"{c}__null").alias("n_null"),
            F.col(f"{c}__unknown").alias("n_unknown"),
        )
        for c in STANDARD_COLUMNS
    ]
    out = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn(
        "usable",
        F.col("present")
        & (F.col("n_rows") > 0)
        & (F.col("n_null") < F.col("n_rows"))
        & (F.col("n_unknown") < F.col("n_rows")),
    )


def geo_centroid(located: DataFrame) -> DataFrame:
    """Mean position of located requests; no row when there are none."""
    return located.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    ).filter(F.col("n") > 0)


def geo_density(located: DataFrame, cell: float = 0.01) -> DataFrame:
    """Requests per grid cell of `cell` degrees, cells closed at their lower edges."""
    cells = located.select(
        F.floor(F.col("latitude") / F.lit(cell)).cast("bigint").alias("cell_lat"),
        F.floor(F.col("longitude") / F.lit(cell)).cast("bigint").alias("cell_lon"),
    )
    return (
        cells.groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(
            "cell_lat",
            "cell_lon",
            (F.col("cell_lat") * F.lit(cell)).alias("lat_min"),
            (F.col("cell_lon") * F.lit(cell)).alias("lon_min"),
            "count",
        )
    )


def smooth_density(cells: DataFrame, radius: int = 1, sigma: float = 1.0) -> DataFrame:
    """Spread each cell's count over its neighbours with Gaussian weights, for a heat map.

    Every cell sends weight exp(-(dx^2 + dy^2) / (2 sigma^2)) of its count to
    the cells within `radius` steps; the weights of one cell sum to 1, so the
    total count is kept. The grid stays sparse: only cells near a request appear.
    """
    offsets = [(dx, dy) for dx in range(-radius, radius + 1) for dy in range(-radius, radius + 1)]
    raw = [math.exp(-(dx * dx + dy * dy) / (2 * sigma * sigma)) for dx, dy in offsets]
    total = sum(raw)
    kernel = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(w / total).alias("w")) for (dx, dy), w in zip(offsets, raw)])
    spread = cells.select("cell_lat", "cell_lon", "count", F.explode(kernel).alias("k"))
    return spread.groupBy(
        (F.col("cell_lat") + F.col("k.dx")).alias("cell_lat"), (F.col("cell_lon") + F.col("k.dy")).alias("cell_lon")
    ).agg(F.sum(F.col("count") * F.col("k.w")).alias("density"))


def standardize_categories(
    raw: DataFrame, categories: DataFrame, key: str = "request_id", column: str = "service_request_type", keep: Sequence[str] = ()
) -> DataFrame:
    """Normalised type key and standard category per request, with the columns named in keep.

    The key is lower case with single spaces. Unknown keys fall in 'Other';
    a null type stays null. The category table is small and fixed, so it is
    broadcast after a size check.
    """
    lookup = broadcast_if_small(categories.select(F.col("raw_type").alias("__key"), F.col("category").alias("__category")))
    keyed = raw.select(key, *keep, type_key(F.col(column)).alias("type_key"))
    joined = keyed.join(lookup, keyed["type_key"] == lookup["__key"], "left")
    return joined.select(
        key,
        *keep,
        "type_key",
        F.when(F.col("type_key").isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("__category"), F.lit("Other")))
        .alias("category"),
    )


def season_of(month: F.Column) -> F.Column:
    """Meteorological season of a month number: winter is December to February."""
    return (
        F.when(month.isin(12, 1, 2), "winter")
        .when(month.isin(3, 4, 5), "spring")
        .when(month.isin(6, 7, 8), "summer")
        .when(month.isin(9, 10, 11), "autumn")
    )


def seasonal_volume(raw: DataFrame, categories: DataFrame, key: str = "request_id") -> DataFrame:
    """Request counts per (season, category) over requests with a parseable date."""
    created = raw.select(F.col(key), parse_wall_clock(F.col("creation_date")).alias("created_date"), F.col("service_request_type"))
    created = created.filter(F.col("created_date").isNotNull())
    with_cat = standardize_categories(created, categories, key, keep=["created_date"])
    return (
        with_cat.groupBy(season_of(F.month("created_date")).alias("season"), F.col("category"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _resolution(raw: DataFrame, group: Column, name: str) -> DataFrame:
    """Closed requests per group: n and mean hours from creation to closure, and those closed before they opened."""
    created = parse_wall_clock(F.col("creation_date"))
    closed = parse_wall_clock(F.col("closed_date"))
    rows = raw.select(
        group.alias(name), created.alias("created"), closed.alias("closed"), F.lower(strip_ws(F.col("status"))).alias("status_norm")
    ).filter(
        (F.col("status_norm") == "closed") & F.col("created").isNotNull() & F.col("closed").isNotNull() & F.col(name).isNotNull()
    )
    gap_hours = F.expr("timestampdiff(MICROSECOND, created, closed)") / F.lit(3.6e9)
    valid = F.col("closed") >= F.col("created")
    return rows.groupBy(name).agg(
        F.count_if(valid).alias("n"),
        F.avg(F.when(valid, gap_hours)).alias("mean_hours"),
        F.count_if(~valid).alias("n_invalid"),
    )


def resolution_time(raw: DataFrame) -> DataFrame:
    """Mean hours from creation to closure of closed requests, per normalised type.

    Requests that close before they open are not averaged but counted in
    n_invalid. Open, cancelled and unparsed requests are left out.
    """
    return _resolution(raw, type_key(F.col("service_request_type")), "type_key")


def resolution_by_ward(raw: DataFrame) -> DataFrame:
    """The same per ward as written; null and 'Unknown' wards are left out."""
    return _resolution(raw.filter("ward != 'Unknown'"), F.col("ward"), "ward")


def area_hotspots(raw: DataFrame, n: int = 10, column: str = "ward") -> DataFrame:
    """The n areas with the most requests that have a parseable date.

    Null areas and the placeholder 'Unknown' are left out.
    """
    rows = raw.filter(parse_wall_clock(F.col("creation_date")).isNotNull()).filter(
        F.col(column).isNotNull() & (F.col(column) != "Unknown")
    )
    counts = rows.groupBy(F.col(column).alias("ward")).agg(F.count(F.lit(1)).alias("count"))
    return top_k(counts, n, [F.desc("count"), F.asc("ward")])


def type_monthly_trend(raw: DataFrame, n: int = 10) -> DataFrame:
    """Monthly counts of the n most frequent normalised types, with their share of the month.

    Requests are grouped once by type and month; the totals and the top types
    come from those few rows.
    """
    counts = (
        raw.select(
            type_key(F.col("service_request_type")).alias("type_key"),
            month_period(parse_wall_clock(F.col("creation_date"))).alias("month"),
        )
        .filter(F.col("month").isNotNull())
        .groupBy("type_key", "month")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    totals = counts.groupBy("month").agg(F.sum("count").alias("__month_total"))
    by_type = counts.filter(F.col("type_key").isNotNull()).groupBy("type_key").agg(F.sum("count").alias("__total"))
    top = by_type.orderBy(F.desc("__total"), F.asc("type_key")).limit(n).select("type_key")
    counts = counts.join(F.broadcast(top), "type_key")
    return counts.join(totals, "month").select(
        "type_key", "month", "count", (F.col("count") / F.col("__month_total")).alias("share")
    )


def latest_resource(packages: DataFrame, key: str = "package_id") -> DataFrame:
    """Per catalogue response, the ZIP resource of the latest service-request archive.

    ZIP resources (format 'zip' in any case) are candidates; those whose name
    mentions '311' or 'service request' match. The matching candidate with
    the greatest name wins, else the greatest name among all candidates; the
    first listed wins ties. Packages with no candidate get nulls.
    """
    from pyspark.sql import Window

    res = packages.select(F.col(key), F.posexplode_outer("result.resources").alias("pos", "r"))
    cands = res.filter(F.lower(F.col("r.format")) == "zip").select(
        key,
        "pos",
        F.col("r.name").alias("name"),
        F.col("r.url").alias("url"),
        F.coalesce(F.col("r.name"), F.lit("")).alias("__sort_name"),
    )
    lowered = F.lower(F.col("__sort_name"))
    cands = cands.withColumn("matched", lowered.contains("311") | lowered.contains("service request"))
    w = Window.partitionBy(key).orderBy(F.desc("matched"), F.desc("__sort_name"), F.asc("pos"))
    chosen = cands.withColumn("__n", F.row_number().over(w)).filter(F.col("__n") == 1).select(key, "name", "url", "matched")
    ids = packages.select(key).distinct()
    return ids.join(chosen, key, "left")


def landed_path(url: Column) -> Column:
    """Where a downloaded file lies under the landing folder: its address without scheme and host."""
    return F.regexp_replace(url, "^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/+", "")


def monthly_backlog(raw: DataFrame, finished: tuple[str, ...] = ("closed", "cancelled")) -> DataFrame:
    """Requests opened, ended and still open at the end of each month, per division.

    A finished request ends at its closing time, and is left out if that does
    not parse or lies before its creation; any other request is open. Months
    in which a division had no change are absent. The running count is over one
    row per division and month.
    """
    from pyspark.sql import Window

    rows = raw.select(
        "division",
        parse_wall_clock(F.col("creation_date")).alias("created"),
        F.coalesce(F.lower(strip_ws(F.col("status"))).isin(*finished), F.lit(False)).alias("finished"),
        parse_wall_clock(F.col("closed_date")).alias("closed"),
    ).filter("created is not null and (not finished or closed >= created)")
    changes = F.array_compact(
        F.array(
            F.struct(month_period(F.col("created")).alias("month"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
            F.when(F.col("finished"), F.struct(month_period(F.col("closed")).alias("month"), F.lit(0).alias("opened"), F.lit(1).alias("ended"))),
        )
    )
    months = (
        rows.select("division", F.explode(changes).alias("c"))
        .groupBy("division", "c.month")
        .agg(F.sum("c.opened").alias("opened"), F.sum("c.ended").alias("ended"))
    )
    so_far = Window.partitionBy("division").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("open_at_end", F.sum(F.col("opened") - F.col("ended")).over(so_far))
