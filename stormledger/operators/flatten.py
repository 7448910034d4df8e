"""Bronze to Silver: one row per forecast day, measures aligned by position.

``daily.time`` alone sets the row count.  Each measure takes the element at
the same position of its array; a short, absent or null array gives null
there, and elements beyond the length of ``time`` are ignored.  The explode
builds one small struct per day (``inline`` over ``transform``), so the
payload arrays are not copied into every output row.  No shuffle happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.numbers import is_number_text, parse_integer, parse_measure
from stormledger.schemas import DAILY_VARIABLES, SILVER_COLUMNS, SILVER_NAME


def flatten_daily_text(bronze: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rows of (kept columns, pos, day_text, one text column per variable)."""
    keep = keep if keep is not None else ["city", "extracted_at"]
    daily = F.col("raw_response.daily")

    def day(t, i):
        return F.struct(
            i.alias("pos"),
            t.alias("day_text"),
            *[F.get(daily[v], i).alias(v) for v in DAILY_VARIABLES],
        )

    return bronze.select(*keep, F.inline(F.transform(daily["time"], day)))


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Typed Silver rows: junk measures become 0, weather code an integer."""
    text = flatten_daily_text(bronze, keep=["city", "lat", "lng", "extracted_at"])
    measures = [
        parse_measure(v).alias(SILVER_NAME[v]) for v in DAILY_VARIABLES if v != "weather_code"
    ]
    return text.select(
        "city",
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longtitude"),
        F.col("day_text").try_cast("date").alias("date"),
        *measures,
        parse_integer("weather_code").alias("weather_code"),
        F.col("extracted_at").try_cast("timestamp_ntz").alias("extracted_at"),
    ).select(*SILVER_COLUMNS)


def junk_cell_report(bronze: DataFrame) -> DataFrame:
    """Per variable: cells, padded, null, junk and numeric counts.

    Each day row of ``flatten_daily_text`` carries the sizes of its arrays
    (-1 for an absent array), so a padded cell is ``pos >= size``.  All 7 x 4
    counters are native expressions in one aggregation pass, and the single
    aggregated row is unpivoted at the end.
    """
    daily = F.col("raw_response.daily")
    size_cols = [f"{v}__size" for v in DAILY_VARIABLES]
    sizes = [F.coalesce(F.size(daily[v]), F.lit(-1)).alias(f"{v}__size") for v in DAILY_VARIABLES]
    flat = flatten_daily_text(bronze.select(F.col("raw_response"), *sizes), keep=size_cols)
    aggs = [F.count(F.lit(1)).alias("cells")]
    for v in DAILY_VARIABLES:
        padded = F.col("pos") >= F.col(f"{v}__size")
        value = F.col(v)
        numeric = F.coalesce(is_number_text(value), F.lit(False))
        aggs += [
            F.count_if(padded).alias(f"{v}__padded"),
            F.count_if(~padded & value.isNull()).alias(f"{v}__nulls"),
            F.count_if(~padded & value.isNotNull() & ~numeric).alias(f"{v}__junk"),
            F.count_if(~padded & numeric).alias(f"{v}__numeric"),
        ]
    totals = flat.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(v).alias("measure"),
                F.col("cells").alias("cells"),
                F.col(f"{v}__padded").alias("padded"),
                F.col(f"{v}__nulls").alias("nulls"),
                F.col(f"{v}__junk").alias("junk"),
                F.col(f"{v}__numeric").alias("numeric"),
            )
            for v in DAILY_VARIABLES
        ]
    )
    return totals.select(F.inline(rows))
