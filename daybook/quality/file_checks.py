"""Pre-load validation of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.feeds import FEEDS
from daybook.functions.cells import parse_date, parse_integer, parse_number
from daybook.functions.csv_text import split_cells, split_lines
from daybook.operators.deliveries import (
    HEADER_OK,
    explode_data_lines,
    filter_known_sources,
    with_header,
    with_header_status,
)

# Bit flags for cell types, so that the types seen in a column can be aggregated with bit_or.
_INTEGER, _DECIMAL, _DATE, _OTHER = 1, 2, 4, 8


def check_landing(deliveries: DataFrame) -> DataFrame:
    """Count the files delivered per run, site and source, and check that there is at least one.

    Every site is expected in every run, even if it sent nothing. The run dates, at most one per
    day, are attached to each site as an array through a scalar subquery.
    """
    counts = [
        F.count_if(F.col("file_name") == f.file_name).alias(f.source) for f in FEEDS
    ]
    run_dates = deliveries.select(F.collect_set("run_date")).scalar()
    sites = deliveries.select("site_id").distinct()
    expected_df = sites.withColumn("run_date", F.explode(run_dates))
    delivered_df = deliveries.select("site_id", "run_date", "file_name")
    return (
        expected_df.unionByName(delivered_df, allowMissingColumns=True)
        .groupBy("run_date", "site_id")
        .agg(*counts)
        .unpivot(
            ["run_date", "site_id"],
            [feed.source for feed in FEEDS],
            "source",
            "deliveries",
        )
        .withColumn("passed", F.col("deliveries") > 0)
    )


def check_headers(deliveries: DataFrame) -> DataFrame:
    """Validate the header of each file from a known source, and report any failure reason."""
    return with_header_status(filter_known_sources(deliveries)).select(
        "file_id",
        "source",
        "status",
        "missing_columns",
        (F.col("status") == HEADER_OK).alias("passed"),
    )


def malformed_lines(deliveries: DataFrame) -> DataFrame:
    """Return the data lines whose cell count differs from that of their file's header."""
    files = with_header(filter_known_sources(deliveries)).select(
        "file_id", "source", F.size("header").alias("header_cells"), "content"
    )
    return (
        explode_data_lines(files)
        .withColumn("found_cells", F.size(split_cells(F.col("line_text"))))
        .filter("found_cells != header_cells")
        .select(
            "file_id", "line_no", "source", "header_cells", "found_cells", "line_text"
        )
    )


def infer_column_types(deliveries: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file.

    One task handles all of a file's cells, so partial aggregation reduces them to a row per column
    before the shuffle. The header line is included so that columns without values still get a row.
    """
    lines = with_header(filter_known_sources(deliveries)).select(
        "file_id",
        "header",
        F.posexplode(split_lines(F.col("content"))).alias("line_no", "line"),
    )
    cells = lines.select(
        "file_id",
        "header",
        "line_no",
        F.posexplode(split_cells(F.col("line"))).alias("n", "cell"),
    ).filter("n < size(header)")
    type_flag = (
        F.when(F.expr("line_no = 0 OR trim(cell) = ''"), None)
        .when(parse_date("cell").isNotNull(), _DATE)
        .when(parse_integer("cell").isNotNull(), _INTEGER)
        .when(parse_number("cell").isNotNull(), _DECIMAL)
        .otherwise(_OTHER)
    )
    type_mask = F.bit_or("kind")
    inferred_type = (
        F.when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_DECIMAL, _DECIMAL | _INTEGER), "double")
        .when(type_mask == _DATE, "date")
        .otherwise("string")
    )
    return (
        cells.withColumn("kind", type_flag)
        .groupBy(
            "file_id",
            F.expr("n + 1 AS column_no"),
            F.expr("get(header, n) AS column_name"),
        )
        .agg(F.count("kind").alias("value_count"), inferred_type.alias("inferred_type"))
    )
