"""Parse the vendor's wide-format responses: one line per session, one cell per ticker and field.

Each cell has two labels, a ticker and a field, in either order. In a flat frame, a cell has only
the field label and belongs to the first requested ticker.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.functions import quoted
from quotelake.functions.numbers import finite_or_null
from quotelake.functions.text import snake_case
from quotelake.operators.normalize import cast_measures, to_local_timestamp
from quotelake.operators.skew import salted_join
from quotelake.operators.union import union_batches
from quotelake.runtime.scratch import materialize
from quotelake.schemas import RAW_COLUMNS, RAW_ID_TYPES, REFINED_COLUMNS, VENDOR_FIELDS

# A line's cells as (ticker, field, amount), reversed so that the last duplicate takes precedence.
_RESOLVED_CELLS = """
    transform(reverse(array_compact(cells)), cell -> CASE
        WHEN cell.level1 IS NULL
            THEN struct(get(tickers, 0) AS ticker, cell.level0 AS field, cell.amount AS amount)
        WHEN array_contains(tickers, cell.level1)
            THEN struct(cell.level1 AS ticker, cell.level0 AS field, cell.amount AS amount)
        WHEN array_contains(tickers, cell.level0)
            THEN struct(cell.level0 AS ticker, cell.level1 AS field, cell.amount AS amount)
    END)
"""

_CELLS_BY_TICKER = """
    transform(
        array_distinct(array_compact(owned.ticker)),
        name -> struct(name AS ticker, filter(owned, cell -> cell.ticker = name) AS cells)
    )
"""


def _field_value_sql(field: str) -> str:
    return f"get(amounts, int(array_position(fields, {field})) - 1)"


def wide_frame_to_lines(
    wide_df: DataFrame,
    tickers: Sequence[str] = (),
    batch_id: int = 0,
    target_date: date | None = None,
    date_column: str = "Date",
) -> DataFrame:
    """Convert one wide-format download to the line format that all load jobs accept.

    Each (ticker, field) column is a nested struct field or has a pandas MultiIndex tuple name.
    A flat frame has plain columns and requires ``tickers``; otherwise they default to those in the
    column labels. Lines with a higher ``batch_id`` are treated as newer. ``target_date`` marks a
    single-day download.
    """
    labelled_columns = list(_labelled_columns(wide_df.drop(date_column)))
    if not tickers:
        label_pairs = [
            pair
            for pair, _ in labelled_columns
            if pair[1] and VENDOR_FIELDS.keys() & pair
        ]
        tickers = list(
            dict.fromkeys(pair[pair[0] in VENDOR_FIELDS] for pair in label_pairs)
        )
    if not tickers:
        raise ValueError("the frame names no ticker, so it must be given")
    cells = (
        F.struct(*map(F.lit, pair), amount.try_cast("double"))
        for pair, amount in labelled_columns
    )
    cell_type = "struct<level0: string, level1: string, amount: double>"
    # A download has only one line per session, so a single partition can assign sequential IDs.
    return wide_df.coalesce(1).select(
        (F.monotonically_increasing_id() + (batch_id << 32)).alias("line_id"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.localtimestamp().alias("fetched_at"),
        F.lit(target_date).cast("date").alias("target_date"),
        F.lit(list(tickers)).alias("tickers"),
        to_local_timestamp(wide_df, date_column).alias("date"),
        F.array(*(cell.cast(cell_type) for cell in cells)).alias("cells"),
    )


def _labelled_columns(
    wide_df: DataFrame,
) -> Iterator[tuple[tuple[str, str | None], Column]]:
    for field in wide_df.schema:
        column = F.col(quoted(field.name))
        if isinstance(field.dataType, StructType):
            yield from (
                ((field.name, subfield), column[subfield])
                for subfield in field.dataType.names
            )
        elif label_match := re.fullmatch(r"\('(.*)', '(.*)'\)", field.name):
            yield label_match.groups(), column
        else:
            yield (field.name, None), column


def wide_to_long(lines: DataFrame) -> DataFrame:
    """Unpivot each line into one bar per ticker that has a cell, without a shuffle.

    The line's other columns are passed through. Fields other than the six measures go into the
    ``other_fields`` map.
    """
    passthrough_columns = [
        quoted(name) for name in lines.columns if name not in ("tickers", "cells")
    ]
    measure_by_label = {
        f"'{label}'": measure for label, measure in VENDOR_FIELDS.items()
    }
    extra_fields = f"array_except(fields, array(NULL, {', '.join(measure_by_label)}))"
    bars = (
        lines.selectExpr(*passthrough_columns, f"{_RESOLVED_CELLS} AS owned")
        .selectExpr(*passthrough_columns, f"inline({_CELLS_BY_TICKER})")
        .selectExpr(
            *passthrough_columns,
            "ticker",
            "cells.field AS fields",
            "cells.amount AS amounts",
        )
        .selectExpr(
            *passthrough_columns,
            "ticker",
            *(
                f"{_field_value_sql(label)} AS {measure}"
                for label, measure in measure_by_label.items()
            ),
            f"map_from_arrays({extra_fields}, transform({extra_fields}, field -> {_field_value_sql('field')}))"
            " AS other_fields",
        )
    )
    return cast_measures(bars)


def expand_other_fields(bars: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace the ``other_fields`` map with a snake_case column for each of ``fields``.

    A name that collides with an existing, raw or refined column is prefixed with ``vendor_``.
    """
    reserved_names = {"", *RAW_ID_TYPES, *RAW_COLUMNS, *REFINED_COLUMNS, *bars.columns}
    columns = {}
    for field in sorted(fields):
        name = snake_case(field)
        while name in reserved_names or name in columns:
            name = snake_case(f"vendor_{name}")
        columns[name] = F.try_element_at("other_fields", F.lit(field))
    expanded = bars.withColumns(columns).drop("other_fields")
    return expanded.withColumns(
        {name: finite_or_null(quoted(name)) for name in columns}
    )


def downloads_over_field_limit(lines: DataFrame, max_fields: int) -> DataFrame:
    """Return each ``batch_id`` to exclude so that at most ``max_fields`` extra fields remain.

    Fields from the downloads with the fewest extra fields take priority.
    """
    field_name = F.explode(F.map_keys("other_fields")).alias("name")
    batch_fields = materialize(
        wide_to_long(lines).select("batch_id", field_name).distinct(), "fields"
    )
    with_counts = salted_join(
        batch_fields, batch_fields.groupBy("batch_id").count(), ["batch_id"], ["name"]
    )
    ranked_fields = (
        with_counts.groupBy("name").agg(F.min("count").alias("n")).orderBy("n", "name")
    )
    allowed_fields = F.broadcast(ranked_fields.limit(max_fields))
    return (
        batch_fields.join(allowed_fields, "name", "left_anti")
        .select("batch_id")
        .distinct()
    )


def download_gaps(lines: DataFrame) -> DataFrame:
    """Return the requested tickers that have no finite value in a download, with the reason."""
    requested_tickers = lines.selectExpr(
        "batch_id", "explode(tickers) AS ticker", "true AS requested", "false AS named"
    )
    labels = (
        "if(cell.level1 IS NULL, array(first_ticker), array(cell.level0, cell.level1))"
    )
    received_cells = (
        lines.selectExpr(
            "batch_id", "get(tickers, 0) AS first_ticker", "explode(cells) AS cell"
        )
        .where("cell IS NOT NULL")
        .withColumn("amount", finite_or_null("cell.amount"))
        .selectExpr(
            "batch_id", f"explode({labels}) AS ticker", "true AS named", "amount"
        )
    )
    gaps = (
        union_batches([requested_tickers, received_cells])
        .where("ticker IS NOT NULL")
        .groupBy("batch_id", "ticker")
        .agg(
            F.bool_or("requested").alias("requested"),
            F.bool_or("named").alias("named"),
            F.count("amount").alias("amounts"),
        )
        .where("requested AND amounts = 0")
    )
    batches = lines.groupBy("batch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.min("target_date").alias("target_date"),
        F.expr("max(size(cells)) = 0 AS empty"),
    )
    return salted_join(
        materialize(gaps, "gaps"), batches, ["batch_id"], ["ticker"]
    ).selectExpr(
        "batch_id",
        "ticker",
        "CASE WHEN empty THEN 'empty_batch' WHEN named THEN 'no_values' ELSE 'missing_ticker' END"
        " AS problem",
        "fetched_at",
        "target_date",
    )
