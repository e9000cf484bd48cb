"""Per airport-year scatter reports, built entirely from Spark expressions.

A report plots each day's mean departure delay against its date, normal
days in blue and unusual days in red, with axis labels and a title. The
document is a one-line SVG string, so a text writer stores one report per
line and no plotting library runs on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.labels import colour_of, report_key, report_title

# Drawing area of the SVG, in pixels.
WIDTH, HEIGHT = 800, 420
LEFT, RIGHT, TOP, BOTTOM = 70, 780, 40, 370


def _point() -> F.Column:
    return F.struct(
        F.col("flight_date"),
        F.col("avg_dep_delay_time"),
        F.col("outlier"),
        colour_of("outlier").alias("colour"),
    )


def series(anomalies: DataFrame, keys: tuple[str, ...] = ("flight_year", "origin_airport")) -> DataFrame:
    """Per group, every row with a mean as a point, sorted by date, mean, label.

    Identical points are first counted (combined map-side), so copies of a
    row travel through the shuffle once with their count and are expanded
    only in the final list; one airport-year holds at most a year of
    distinct days.
    """
    has_mean = F.col("avg_dep_delay_time").isNotNull()
    red = has_mean & F.coalesce(F.col("outlier") == F.lit("yes"), F.lit(False))
    per_point = anomalies.groupBy(*keys, "flight_date", "avg_dep_delay_time", "outlier").agg(
        F.count(F.lit(1)).alias("copies")
    )
    counted = F.struct(_point().alias("p"), F.col("copies").alias("n"))
    grouped = per_point.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(has_mean, counted))).alias("__pts"),
        F.sum(F.when(has_mean & ~red, F.col("copies")).otherwise(0)).cast("bigint").alias("n_blue"),
        F.sum(F.when(red, F.col("copies")).otherwise(0)).cast("bigint").alias("n_red"),
        F.min(F.when(has_mean, F.col("flight_date"))).alias("first_date"),
        F.max(F.when(has_mean, F.col("flight_date"))).alias("last_date"),
    )
    points = F.flatten(F.transform("__pts", lambda x: F.array_repeat(x["p"], x["n"].cast("int"))))
    return grouped.withColumn("points", points).drop("__pts").select(
        *keys, "points", "n_blue", "n_red", "first_date", "last_date"
    )


def _xml_escape(c: F.Column) -> F.Column:
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def documents(series_df: DataFrame, title: F.Column | None = None, key: F.Column | None = None) -> DataFrame:
    """Add ``title``, ``report_key`` and the SVG ``document`` to a series frame.

    Without ``title`` and ``key``, they are those of an airport's year.
    """
    finite = "filter(points, p -> NOT isnan(p.avg_dep_delay_time) AND abs(p.avg_dep_delay_time) < double('inf'))"
    df = (
        series_df.withColumn("title", report_title() if title is None else title)
        .withColumn("report_key", report_key() if key is None else key)
        .withColumn("__pts", F.expr(finite))
        .withColumn("__lo_d", F.expr("array_min(transform(__pts, p -> p.flight_date))"))
        .withColumn("__hi_d", F.expr("array_max(transform(__pts, p -> p.flight_date))"))
        .withColumn("__lo_v", F.expr("array_min(transform(__pts, p -> p.avg_dep_delay_time))"))
        .withColumn("__hi_v", F.expr("array_max(transform(__pts, p -> p.avg_dep_delay_time))"))
    )
    span_d = f"greatest(datediff(__hi_d, __lo_d), 1)"
    x = f"{LEFT} + {RIGHT - LEFT} * datediff(p.flight_date, __lo_d) / {span_d}"
    y = (
        f"CASE WHEN __hi_v > __lo_v THEN {BOTTOM} - {BOTTOM - TOP} * (p.avg_dep_delay_time - __lo_v) / (__hi_v - __lo_v)"
        f" ELSE {(BOTTOM + TOP) / 2} END"
    )
    circle = (
        "format_string('<circle cx=\"%.1f\" cy=\"%.1f\" r=\"3\" fill=\"%s\"><title>%s %s</title></circle>', "
        f"{x}, {y}, p.colour, CAST(p.flight_date AS STRING), CAST(round(p.avg_dep_delay_time, 2) AS STRING))"
    )
    circles = F.expr(f"array_join(transform(__pts, p -> {circle}), '')")
    title = _xml_escape(F.col("title"))
    mid_x = (LEFT + RIGHT) // 2
    mid_y = (TOP + BOTTOM) // 2
    doc = F.concat(
        F.lit(f'<svg xmlns="http://www.w3.org/2000/svg" width="{WIDTH}" height="{HEIGHT}" viewBox="0 0 {WIDTH} {HEIGHT}">'),
        F.lit("<title>"),
        title,
        F.lit("</title>"),
        F.lit(f'<text x="{WIDTH // 2}" y="24" text-anchor="middle" font-size="16">'),
        title,
        F.lit("</text>"),
        F.lit(f'<line x1="{LEFT}" y1="{BOTTOM}" x2="{RIGHT}" y2="{BOTTOM}" stroke="black"/>'),
        F.lit(f'<line x1="{LEFT}" y1="{TOP}" x2="{LEFT}" y2="{BOTTOM}" stroke="black"/>'),
        F.lit(f'<text x="{mid_x}" y="{HEIGHT - 8}" text-anchor="middle">flight date</text>'),
        F.lit(
            f'<text x="16" y="{mid_y}" text-anchor="middle" transform="rotate(-90 16 {mid_y})">'
            "avg departure delay time</text>"
        ),
        F.format_string(
            f'<text x="{LEFT}" y="{BOTTOM + 16}" font-size="10">%s</text>'
            f'<text x="{RIGHT}" y="{BOTTOM + 16}" font-size="10" text-anchor="end">%s</text>'
            f'<text x="{LEFT - 4}" y="{BOTTOM}" font-size="10" text-anchor="end">%s</text>'
            f'<text x="{LEFT - 4}" y="{TOP + 4}" font-size="10" text-anchor="end">%s</text>',
            F.coalesce(F.col("__lo_d").cast("string"), F.lit("")),
            F.coalesce(F.col("__hi_d").cast("string"), F.lit("")),
            F.coalesce(F.round("__lo_v", 2).cast("string"), F.lit("")),
            F.coalesce(F.round("__hi_v", 2).cast("string"), F.lit("")),
        ),
        F.lit('<g class="points">'),
        F.coalesce(circles, F.lit("")),
        F.lit("</g>"),
        F.lit(
            f'<g class="legend"><text x="{RIGHT - 120}" y="24">outlier</text>'
            f'<circle cx="{RIGHT - 60}" cy="20" r="4" fill="blue"/><text x="{RIGHT - 52}" y="24">no</text>'
            f'<circle cx="{RIGHT - 24}" cy="20" r="4" fill="red"/><text x="{RIGHT - 16}" y="24">yes</text></g>'
        ),
        F.lit("</svg>"),
    )
    return df.withColumn("document", doc).drop("__pts", "__lo_d", "__hi_d", "__lo_v", "__hi_v")
