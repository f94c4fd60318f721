"""Full survival curves as wide CSV files, with a row per restaurant and a column per time point.

There can be one time point per training subject, far more columns than a DataFrame or spreadsheet
can handle. Lines are therefore built as text, and the time columns are split across files. Each
file is in a ``from_column=N`` partition, has its own header and repeats the name and ID columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
)

from staycurve.functions.text import format_decimal
from staycurve.functions.times import to_days
from staycurve.operators.sheets import DAY_DECIMALS, DAY_PREFIX, parse_label_days
from staycurve.schemas import KEY
from staycurve.sources.folders import Folder

# Matches a data line: skips the optional quoted restaurant name and captures the ID and values.
_LINE_PATTERN = r'\n(?:"[^"]*+")*+,([^\n]*)'


def write_sheet(points: DataFrame, folder: Folder, columns_per_file: int) -> None:
    """Write curve points as wide CSV. Each needs a name, an ID and a 1-based time ``position``."""
    from_column = col("position") - (col("position") - 1) % columns_per_file
    label = concat(lit(DAY_PREFIX), format_decimal(to_days("time_us"), DAY_DECIMALS))
    cell = struct("position", label.alias("label"), expr("string(survival) AS text"))
    rows = points.groupBy(from_column.alias("from_column"), KEY, "fantasy_name").agg(
        sort_array(collect_list(cell)).alias("cells")
    )
    quoted = concat(lit('"'), regexp_replace("fantasy_name", '"', '""'), lit('"'))
    header = _build_csv_line(
        lit(None), lit("fantasy_name"), lit(KEY), col("cells.label")
    )
    body = _build_csv_line(
        col(KEY), coalesce(quoted, lit("")), col(KEY), col("cells.text")
    )
    lines = rows.select("from_column", inline(array(header, body))).repartition(
        "from_column"
    )
    sorted_lines = (
        lines.distinct().sortWithinPartitions("from_column", "order").drop("order")
    )
    sorted_lines.write.partitionBy("from_column").text(folder.path)


def read_sheet(folder: Folder) -> DataFrame:
    """Read a sheet in long format: ID, ``position``, ``label``, ``time_days`` and ``survival``."""
    from_column = regexp_extract("_metadata.file_path", r"from_column=(\d+)/[^/]*$", 1)
    lines = folder.spark.read.text(folder.path, wholetext=True).select(
        from_column.cast("int").alias("from_column"),
        split(substring_index("value", "\n", 1), ",").alias("label"),
        explode(regexp_extract_all("value", lit(_LINE_PATTERN))).alias("line"),
    )
    fields = lines.select("from_column", "label", split("line", ",").alias("survival"))
    labels = F.slice("label", 3, size("label")).alias("label")
    values = F.slice("survival", 2, size("survival")).alias("survival")
    cells = fields.select(
        col("survival")[0].cast("bigint").alias(KEY),
        "from_column",
        posexplode(arrays_zip(labels, values)).alias("step", "cell"),
    )
    return cells.select(
        KEY,
        (col("from_column") + col("step")).alias("position"),
        "cell.label",
        parse_label_days(col("cell.label")).alias("time_days"),
        col("cell.survival").cast("double").alias("survival"),
    )


def _build_csv_line(order: Column, *fields: Column) -> Column:
    return struct(
        order.cast("bigint").alias("order"), concat_ws(",", *fields).alias("value")
    )
