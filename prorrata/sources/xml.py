"""XML output. A column whose name starts with an underscore becomes an attribute."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    concat_ws,
    elt,
    explode,
    format_number,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    when,
)

from prorrata.functions import ColumnOrName, as_column
from prorrata.session import get_task_count
from prorrata.sources import filesystem

log = logging.getLogger(__name__)

# Characters that are invalid in XML 1.0, even when escaped.
FORBIDDEN_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# Escape the ampersand first. Parsers normalize unescaped tabs and line breaks to spaces.
ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# Document sections, in output order.
OPENING, BODY, CLOSING = 1, 2, 3
# `monotonically_increasing_id` starts each partition at a multiple of this.
IDS_PER_PARTITION = 2**33
# Much faster than the default level on repetitive markup, with only slightly larger output.
GZIP_LEVEL = "FOUR"


def xml_text(text: ColumnOrName) -> Column:
    """Replace invalid XML characters with the Unicode replacement character."""
    return regexp_replace(text, FORBIDDEN_CHARACTERS, "\N{REPLACEMENT CHARACTER}")


def xml_decimal(amount: ColumnOrName, places: int) -> Column:
    """Format a decimal in fixed-point notation, never scientific notation."""
    return replace(format_number(amount, places), lit(","))


def xml_escape(text: ColumnOrName) -> Column:
    """Sanitize text with `xml_text` and escape it for use as an attribute value."""
    escaped = xml_text(text)
    for character, reference in ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(reference))
    return escaped


def xml_attributes(**values: ColumnOrName) -> Column:
    """Format numbers, dates and strings escaped with `xml_escape` as attributes, omitting nulls."""
    attributes = (
        concat(lit(f' {name}="'), as_column(value).cast("string"), lit('"'))
        for name, value in values.items()
    )
    return concat_ws("", *attributes)


def partition_into_documents(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort rows into one partition per document, with `section` set to `BODY`.

    One row per partition is duplicated as the header (`OPENING`) and footer (`CLOSING`).
    Downstream steps may explode body rows, but must not duplicate the header or footer.
    """
    is_first = monotonically_increasing_id() % IDS_PER_PARTITION == 0
    sections = when(is_first, lit([OPENING, BODY, CLOSING])).otherwise(lit([BODY]))
    return (
        df.repartitionByRange(get_task_count(df.sparkSession), *order_by)
        .withColumn("section", sections)
        .withColumn("section", explode("section"))
        .sortWithinPartitions("section", *order_by)
    )


def write_documents(
    documents_df: DataFrame, markup: Column, root_tag: str, folder: str, compress: bool
) -> None:
    """Write `markup` for rows from `partition_into_documents` to a new directory.

    File names preserve row order and end in ``.xml``, or ``.xml.gz`` if `compress` enables gzip.
    """
    spark = documents_df.sparkSession
    text = elt(
        "section", lit(f"{DECLARATION}\n<{root_tag}>"), markup, lit(f"</{root_tag}>")
    )
    writer = documents_df.select(text).write.option("zlib.compress.level", GZIP_LEVEL)
    writer.text(folder, compression="gzip" if compress else "none")
    for name in filesystem.list_names(spark, folder):
        filesystem.move(
            spark, f"{folder}/{name}", f"{folder}/{name.replace('.txt', '.xml')}"
        )


def write_xml(df: DataFrame, root_tag: str, row_tag: str, folder: str) -> None:
    """Write each partition as one well-formed UTF-8 document; file names preserve row order."""
    df.write.options(
        rootTag=root_tag, rowTag=row_tag, indent="", validateName=False
    ).xml(folder)


def write_empty_xml(df: DataFrame, root_tag: str, folder: str) -> None:
    """Warn that there are no rows and write a document containing only the root element."""
    log.warning("No rows for %s: writing an empty document to %s", root_tag, folder)
    document = f"{DECLARATION}\n<{root_tag}/>\n"
    filesystem.create_text(df.sparkSession, f"{folder}/part-00000.xml", document)
