"""Build the data points of each market's production trend chart and render the chart as SVG."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.operators.panel import (
    CURVES,
    market_window,
    unpivot_market_curves,
    get_curve_columns,
)
from basinscope.operators.skew import salted_join

# The edges of the plot area, in pixels. The legend lies below it, one row per curve.
LEFT, RIGHT, TOP, BOTTOM = 70, 970, 50, 500
LEGEND_Y_POSITIONS = (540, 560, 580)
# Blue, vermilion and green from the Okabe-Ito palette, which colour-blind readers can tell apart.
COLOURS = ("#0072B2", "#D55E00", "#009E73")

_CHART_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 1000 600" font-family="sans-serif" font-size="13" '
    'fill="#333"><rect width="1000" height="600" fill="#fff"/>'
    f'<text x="{LEFT}" y="{TOP - 20}" font-size="17">%s</text>'
    f'<path d="M{LEFT},{TOP}H{RIGHT}M{LEFT},{BOTTOM}H{RIGHT}" stroke="#ddd"/>'
    f'<text x="{LEFT}" y="{BOTTOM + 18}">%s</text>'
    f'<g text-anchor="end"><text x="{RIGHT}" y="{BOTTOM + 18}">%s</text>'
    f'<text x="{LEFT - 8}" y="{BOTTOM + 4}">%.4g</text><text x="{LEFT - 8}" y="{TOP + 4}">%.4g</text></g>%s</svg>'
)
_LINE_TEMPLATE = (
    '<g class="curve" stroke="%1$s" stroke-width="2" stroke-linecap="round" stroke-linejoin="round">'
    f'<title>%4$s</title><path d="%2$s" fill="none"/><path d="M{LEFT},%3$dh20"/>'
    f'<text x="{LEFT + 28}" y="%3$d" dy="4" stroke="none">%4$s</text></g>'
)


def get_curve_labels(markets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the display `label` of each market's curves: the catalog alias, falling back to the series ID."""
    aliases = catalog.select("series_id", "series_alias")
    curves = salted_join(
        unpivot_market_curves(markets), aliases, ["series_id"], "market_id", "left"
    )
    return curves.select(
        "market_id",
        "curve",
        "series_id",
        F.coalesce("series_alias", "series_id").alias("label"),
    )


def build_trend_points(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Unpivot a monthly panel into three labelled points per month; a null value leaves a gap in the line.

    `ordinal` is the zero-based index of the month within its market, oldest first.
    """
    ordinal = F.row_number().over(market_window().orderBy("period")).cast("bigint") - 1
    value = F.coalesce(
        *(F.when(F.col("curve") == curve, F.col(f"{curve}_vol")) for curve in CURVES)
    )
    return (
        panel.withColumn("ordinal", ordinal)
        .join(labels, "market_id")
        .select(
            "market_id", "curve", "period", "ordinal", "label", value.alias("value")
        )
    )


def _escape_xml(text: Column) -> Column:
    """Escape text for use inside an XML element, replacing control characters with spaces."""
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return F.regexp_replace(text, r"\p{Cntrl}", " ")


def _scale_to_axis(
    value: Column, low: Column, high: Column, start: int, end: int
) -> Column:
    """Scale a value to an integer pixel coordinate, using the axis midpoint if `low` equals `high`."""
    return F.rint(
        F.coalesce(F.try_divide(value - low, high - low), F.lit(0.5)) * (end - start)
        + start
    ).cast("int")


def _path(volume_field: str) -> Column:
    """Build the SVG path data for one field of the `months` array, using the x-coordinates in `xs`."""

    def build_segment(month: Column, index: Column) -> Column:
        value = month[volume_field]
        prev_value = F.get("months", index - 1)[volume_field]
        point = F.concat_ws(
            ",",
            F.get("xs", index),
            _scale_to_axis(value, F.col("low"), F.col("high"), BOTTOM, TOP),
        )
        # Start a new subpath after a gap; the trailing "h0" renders an isolated point as a dot.
        move_to = F.concat(F.lit("M"), point, F.lit("h0"))
        line_to = F.concat(F.lit("L"), point)
        return (
            F.when(value.isNull(), "")
            .when(prev_value.isNull(), move_to)
            .otherwise(line_to)
        )

    return F.array_join(F.transform("months", build_segment), "")


def render_trend_charts(
    panel: DataFrame, labels: DataFrame, title: str = "Crude oil production"
) -> DataFrame:
    """Render each market's monthly panel as a line chart, one SVG document per row."""
    volume_cols = get_curve_columns("vol")
    first = F.col("first")
    last = F.col("last")
    chart_data = panel.groupBy("market_id").agg(
        F.sort_array(F.collect_list(F.struct("period", *volume_cols))).alias("months"),
        F.min("period").alias("first"),
        F.max("period").alias("last"),
        F.min(F.least(*volume_cols)).alias("low"),
        F.max(F.greatest(*volume_cols)).alias("high"),
    )
    legends = (
        labels.groupBy("market_id")
        .pivot("curve", list(CURVES))
        .agg(F.max(_escape_xml(F.col("label"))))
    )
    xs = F.transform(
        "months.period",
        lambda day: _scale_to_axis(*map(F.unix_date, (day, first, last)), LEFT, RIGHT),
    )
    lines = [
        F.format_string(
            _LINE_TEMPLATE, F.lit(colour), _path(f"{curve}_vol"), F.lit(legend_y), curve
        )
        for curve, colour, legend_y in zip(CURVES, COLOURS, LEGEND_Y_POSITIONS)
    ]
    x_labels = (F.date_format(day, "yyyy-MM") for day in (first, last))
    svg = F.format_string(
        _CHART_TEMPLATE,
        _escape_xml(F.lit(title)),
        *x_labels,
        "low",
        "high",
        F.concat(*lines),
    )
    return (
        chart_data.join(legends, "market_id")
        .withColumn("xs", xs)
        .select("market_id", svg.alias("svg"))
    )
