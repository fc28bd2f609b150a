"""Import and export comments as tab-separated database dump files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartferry.operators.frames import union_all
from cartferry.operators.layout import map_columns
from cartferry.plans.mappings import map_comments
from cartferry.sources.legacy import (
    COMMENT_DUMP,
    COMMENTS,
    ORDER_ITEMS,
    ORDERS,
    SCHEMAS,
    Source,
    read_table,
    read_tables,
)
from cartferry.sources.text_lines import format_lines, parse_lines
from cartferry.sources.warehouse import Warehouse

ARCHIVED_COMMENTS = "archived_comments"
REJECTED_LINES = "rejected_comment_lines"
COMMENT_LOAD_FILES = "shop_comment_load_files"


def read_comment_dump(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Parse the dump of archived comments into a typed table, rejecting malformed lines.

    Valid lines go to ``archived_comments`` without time zone conversion. Malformed lines go unchanged to
    ``rejected_comment_lines``. Returns one row per line, with its parsed values or its reject reason.
    """
    parsed_df = parse_lines(read_table(spark, source, COMMENT_DUMP), SCHEMAS[COMMENTS])
    is_accepted = F.isnull("reject_reason")
    warehouse = Warehouse(spark, target)
    with warehouse.commit() as commit:
        commit.replace(
            ARCHIVED_COMMENTS,
            parsed_df.filter(is_accepted).drop("raw_line", "reject_reason"),
        )
        commit.replace(
            REJECTED_LINES,
            parsed_df.filter(~is_accepted).drop(*SCHEMAS[COMMENTS].names),
        )
    return union_all(
        [
            warehouse.read(ARCHIVED_COMMENTS),
            warehouse.read(REJECTED_LINES).drop("raw_line"),
        ]
    )


def export_comment_load_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the migrated comments as UTF-8 text files for a bulk loader, and return the lines read back.

    The files go to the ``shop_comment_load_files`` directory under ``target``, which is overwritten on each run.
    """
    comments_df = map_comments(
        *read_tables(spark, source, COMMENTS, ORDER_ITEMS, ORDERS)
    )
    output_dir = Warehouse(spark, target).export_text(
        COMMENT_LOAD_FILES, format_lines(comments_df.drop("source_id"))
    )
    first_field = F.substring_index("value", "\t", 1)
    return map_columns(
        spark.read.text(output_dir), id=first_field.cast("bigint"), line="value"
    )
