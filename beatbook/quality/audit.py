"""Stratified sampling for crime recording audits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number, shiftright

from beatbook.operators.counting import count_by_keys, total_over_keys
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint_and_measure

_REPORTS_PER_BAND = 100_000
_MIN_BAND_BITS = 6


def audit_sample_by_area(
    incidents: DataFrame, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample exactly one in `one_in` of each area's report numbers, rounded up, and add the sampling ``weight``.

    The reports with the lowest hash of seed, area and report number are selected, so the sample is
    deterministic. To avoid sorting a whole area, hashes are bucketed into range bands. Counts per band
    identify the few bands that contain the sample, and each of those is sorted independently.
    """
    reports = incidents.where("area IS NOT NULL").select("area", "dr_no").distinct()
    reports, total_reports = checkpoint_and_measure(reports, "count(*)")
    band_bits = max(_MIN_BAND_BITS, (total_reports // _REPORTS_PER_BAND).bit_length())
    hashed_reports = reports.withColumn("lot", expr(f"xxhash64({seed}, area, dr_no)"))
    hashed_reports = hashed_reports.withColumn(
        "band", shiftright("lot", 64 - band_bits)
    )

    sampled_bands = (
        count_by_keys(hashed_reports, "area", "band")
        .withColumns(
            {
                "n_reports": total_over_keys("area"),
                "n_through": F.sum("n").over(
                    Window.partitionBy("area").orderBy("band")
                ),
            }
        )
        .withColumn("n_drawn", expr(f"(n_reports + {one_in - 1}) DIV {one_in}"))
        .selectExpr(
            "area",
            "band",
            "n_reports",
            "n_drawn",
            "n_drawn - (n_through - n) AS still_to_draw",
        )
        .where("still_to_draw > 0")
    )
    return (
        Lookup(sampled_bands, ["area", "band"])
        .join(hashed_reports, "inner")
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("area", "band").orderBy("lot", "dr_no")
            ),
        )
        .where("place <= still_to_draw")
        .selectExpr("area", "dr_no", "n_reports", "n_reports / n_drawn AS weight")
    )
