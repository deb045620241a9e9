"""Combine the metrics and curves of all QC tools into a long-format table and a self-contained HTML page per project.

A *panel* is one (project, section, mate) combination. Pages are assembled from one line per panel and sample, so no
row holds more than one sample's curve.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from txlake.functions.common import named, recode, share_pct, sql_list, sql_text
from txlake.functions.text import escape_html
from txlake.operators.project_qc import HEADLINE_FIGURES
from txlake.operators.scaling import broadcast_if_small


class Section(NamedTuple):
    """Display config for a QC tool's table: one `value` column keyed by `point`, or several columns keyed by name."""

    title: str
    value: str | tuple[str, ...]
    point: str | None = None
    is_curve: bool = False
    as_share: bool = False


SECTIONS = {
    "project_qc_table": Section("Headline figures", HEADLINE_FIGURES),
    "per_base_quality": Section("Mean quality by position", "mean", "position", True),
    "per_read_quality": Section(
        "Reads (%) by mean quality", "share_pct", "mean_quality", True
    ),
    "base_content": Section(
        "Uncalled bases (%) by position", "n_pct", "position", True
    ),
    "gc_histogram": Section(
        "Reads (%) by GC content", "n_reads", "gc", True, as_share=True
    ),
    "read_length_histogram": Section(
        "Reads (%) by length", "n_reads", "length", True, as_share=True
    ),
    "sequence_duplication_levels": Section(
        "Reads (%) by duplication level", "reads_pct", "level"
    ),
    "adapter_content": Section(
        "Reads in the adapter (%) by position", "cumulative_pct", "position", True
    ),
    "contaminant_screen": Section(
        "Reads without a hit (%) by genome", "unmapped_pct", "genome"
    ),
    "assignment_summary": Section(
        "Fragments (%) by gene assignment", "share_pct", "status"
    ),
    "rna_base_metrics": Section(
        "Aligned bases by origin", ("mrna_pct", "intronic_pct", "intergenic_pct")
    ),
    "gene_body_coverage": Section(
        "Scaled coverage from 5' to 3'", "scaled", "percentile", True
    ),
    "inner_distance": Section(
        "Pairs (%) by inner distance", "n_pairs", "bin_start", True, as_share=True
    ),
}

_PANEL_KEYS = ("project_id", "section", "mate")
_PANEL_WINDOW = f"OVER (PARTITION BY {', '.join(_PANEL_KEYS)})"
_IS_CURVE = f"section IN ({sql_list(name for name, section in SECTIONS.items() if section.is_curve)})"
_WIDTH, _HEIGHT = 640, 200

_PAGE_HEADER = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"/><title>QC overview of %1$s</title><style>
body { font: 14px sans-serif; margin: 2em } table { border-collapse: collapse } text { font-size: 12px }
td, th { padding: 2px 10px; text-align: right; border-bottom: 1px solid #ddd }
polyline { fill: none; stroke: currentColor; stroke-width: 1.5; stroke-linecap: round }
polyline:hover { stroke-width: 5 }
</style></head><body><h1>QC overview of %1$s</h1>
<p>Point at a curve to see its sample. The project's median is black.</p>"""
_PLOT_HEADER = f"""<svg width="{_WIDTH + 80}" height="{_HEIGHT + 40}" viewBox="-60 -10 {_WIDTH + 80} {_HEIGHT + 40}">
<path d="M0 0V{_HEIGHT}H{_WIDTH}" fill="none" stroke="gray"/>
<g text-anchor="end"><text x="-5" y="5">%.2f</text><text x="-5" y="{_HEIGHT}">0</text></g>
<g text-anchor="middle"><text y="{_HEIGHT + 18}">%d</text><text x="{_WIDTH}" y="{_HEIGHT + 18}">%d</text></g>"""

_SERIES_LABEL_SQL = f"nvl({escape_html('sample_id')}, 'Median')"
_SERIES_COLOUR_SQL = "IF(sample_id IS NULL, 'black', format_string('hsl(%d 70%% 42%%)', pmod(hash(sample_id), 360)))"


def extract_section_values(section_name: str, table: DataFrame) -> DataFrame:
    """Extract a section's non-null values from its QC tool's table. `mate` is 0 if the table has no such column."""
    section = SECTIONS[section_name]
    mate_sql = "mate" if "mate" in table.columns else "0 AS mate"
    if section.point:
        value_exprs = [
            f"string({section.point}) AS point",
            f"double({section.value}) AS value",
        ]
    else:
        stack_args = ", ".join(
            f"'{column}', double({column})" for column in section.value
        )
        value_exprs = [f"stack({len(section.value)}, {stack_args}) AS (point, value)"]
    values = table.selectExpr(
        "sample_id", f"'{section_name}' AS section", mate_sql, *value_exprs
    )
    if section.as_share:
        values = values.withColumn(
            "value",
            share_pct("value", "sum(value) OVER (PARTITION BY sample_id, mate)"),
        )
    return values.filter("value IS NOT NULL")


def build_overview(libraries: DataFrame, sections: Iterable[DataFrame]) -> DataFrame:
    """Union `extract_section_values` outputs for registered samples, adding the project's count and median per point."""
    values = reduce(DataFrame.union, sections)
    registered_values = values.join(
        broadcast_if_small(libraries.select("sample_id", "project_id")), "sample_id"
    )
    point_window = f"OVER (PARTITION BY {', '.join(_PANEL_KEYS)}, point)"
    project_stats = named(
        n_samples=f"count(*) {point_window}",
        project_median=f"median(value) {point_window}",
    )
    return registered_values.select(
        "sample_id", "section", "mate", "point", "project_id", "value", *project_stats
    )


def _build_series(values: DataFrame) -> DataFrame:
    """Collect sorted `cells` per panel and sample, with the panel's axes. The median series has a null `sample_id`."""
    medians = values.selectExpr(
        *_PANEL_KEYS, "point", "project_median AS value"
    ).distinct()
    cells = values.unionByName(medians, allowMissingColumns=True).withColumn(
        "x", expr("try_cast(point AS INT)")
    )
    series = cells.groupBy(*_PANEL_KEYS, "sample_id").agg(
        *named(cells="sort_array(collect_list(struct(x, point, value)))")
    )
    return series.selectExpr(
        "*",
        f"max(IF(sample_id IS NULL, cells, NULL)) {_PANEL_WINDOW} AS axis",
        f"max(array_max(cells.value)) {_PANEL_WINDOW} AS highest",
    )


def _render_panel_lines(series: DataFrame) -> DataFrame:
    """Render each series as a curve or table row. The median sorts last and also emits the panel's header and footer."""
    x_min = "axis[0].x"
    x_max = "element_at(axis, -1).x"
    x = f"{_WIDTH} * nvl(try_divide(cell.x - {x_min}, {x_max} - {x_min}), 0.5D)"
    y = f"{_HEIGHT} * (1 - nvl(try_divide(cell.value, highest), 0))"
    # Repeat the first point so that a single-point series is still drawn.
    points = f"array_join(transform(slice(cells, 1, 1) || cells, cell -> format_string('%.1f,%.1f', {x}, {y})), ' ')"
    curve_args = f"""'<polyline color="%s" points="%s"><title>%s</title></polyline>', {_SERIES_COLOUR_SQL}, {points}, {_SERIES_LABEL_SQL}"""
    cell_text = "nvl(format_number(map_from_arrays(cells.point, cells.value)[head.point], '0.##'), '')"
    data_cells = (
        f"array_join(transform(axis, head -> '<td>' || {cell_text} || '</td>'), '')"
    )
    row_args = f"""'<tr><th style="color: %s">%s</th>%s</tr>', {_SERIES_COLOUR_SQL}, {_SERIES_LABEL_SQL}, {data_cells}"""
    header_cells = f"array_join(transform(axis, head -> '<th>' || {escape_html('head.point')} || '</th>'), '')"
    table_header = f"'<table><tr><th></th>' || {header_cells} || '</tr>'"
    plot_header = f"format_string({sql_text(_PLOT_HEADER)}, highest, {x_min}, {x_max})"
    heading = """format_string('<h2 class="%s">%s%s</h2>', section, title, IF(mate > 0, ', mate ' || mate, ''))"""
    parts = f"""stack(
        3,
        0, IF(sample_id IS NULL, {heading} || IF({_IS_CURVE}, {plot_header}, {table_header}), NULL),
        IF(sample_id IS NULL, 2, 1), IF({_IS_CURVE}, format_string({curve_args}), format_string({row_args})),
        3, IF(sample_id IS NULL, IF({_IS_CURVE}, '</svg>', '</table>'), NULL)) AS (part, line)"""
    titled_series = series.withColumn(
        "title",
        recode("section", {name: section.title for name, section in SECTIONS.items()}),
    )
    section_no = f"array_position(array({sql_list(SECTIONS)}), section) AS section_no"
    return titled_series.selectExpr(
        "project_id", section_no, "mate", "sample_id", parts
    ).filter("line IS NOT NULL")


def render_page_lines(libraries: DataFrame, values: DataFrame) -> DataFrame:
    """Render each registered project's page as `line` rows with the sort key `place`. Empty sections are omitted."""
    page_header = (
        f"format_string({sql_text(_PAGE_HEADER)}, {escape_html('project_id')})"
    )
    headers_and_footers = (
        libraries.select("project_id")
        .distinct()
        .selectExpr(
            "project_id",
            f"stack(2, -1, {page_header}, {len(SECTIONS) + 1}, '</body></html>') AS (section_no, line)",
        )
    )
    legend_entry = f"""format_string('<b style="color: %s">%s</b>', {_SERIES_COLOUR_SQL}, {_SERIES_LABEL_SQL}) AS line"""
    legends = libraries.selectExpr(
        "project_id", "0 AS section_no", "sample_id", legend_entry
    )
    parts = (headers_and_footers, legends, _render_panel_lines(_build_series(values)))
    lines = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
    return lines.selectExpr(
        "project_id", "struct(section_no, mate, part, sample_id) AS place", "line"
    )
