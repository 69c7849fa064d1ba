"""Streaming counts of filings. Time windows use ``changed_at`` as is, with no time zone conversion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, window

from beatbook.functions.cases import is_armed, coalesce_unknown
from beatbook.functions.codes import code_list
from beatbook.operators.skew import Lookup
from beatbook.sources.workspace import checkpoint
from beatbook.streaming.filings import FilingsTable


class DailyAreaCounts(FilingsTable):
    """Total and armed filing counts per day and area."""

    layout = "day date, area string, n bigint, n_armed bigint"
    keys = ("day", "area")

    def _relevant(self, filings: DataFrame) -> DataFrame:
        columns = (
            "update_id",
            expr("date(changed_at) AS day"),
            "area",
            is_armed().alias("armed"),
        )
        return filings.where("area IS NOT NULL").select(*columns)

    def _summary(self, filings: DataFrame) -> DataFrame:
        return filings.groupBy(*self.keys).agg(
            expr("count(*) AS n"), expr("count_if(armed) AS n_armed")
        )


class ArmedSlidingCounts(FilingsTable):
    """Armed filing counts per area over 24-hour windows that slide every six hours.

    Counts are stored per weapon, which gives the distinct weapon count without storing sets.
    """

    layout = "period_start timestamp_ntz, area string, weapon string, n bigint"
    keys = ("period_start", "area", "weapon")

    def read(self) -> DataFrame:
        """Return filing and distinct weapon counts per window and area, including windows that are still open."""
        by_area = self.table.read().groupBy("period_start", "area")
        return by_area.agg(expr("sum(n) AS n"), expr("count(*) AS n_weapons"))

    def _relevant(self, filings: DataFrame) -> DataFrame:
        armed_filings = filings.where("area IS NOT NULL").where(is_armed())
        return armed_filings.selectExpr(
            "update_id", "changed_at", "area", "weapon_desc AS weapon"
        )

    def _summary(self, filings: DataFrame) -> DataFrame:
        counts = filings.groupBy(
            window("changed_at", "24 hours", "6 hours"), "area", "weapon"
        ).count()
        return counts.selectExpr(
            "window.start AS period_start", "area", "weapon", "count AS n"
        )


class WeeklyMoGroupCounts(FilingsTable):
    """Code occurrence and distinct filing counts per modus operandi group and week, starting on Monday.

    Codes that are missing from the lookup or have no group count as ``UNKNOWN``. Each filing is
    processed in exactly one batch, so even the distinct counts are additive across batches.
    """

    layout = "week_start date, mo_group string, n_occurrences bigint, n_filings bigint"
    keys = ("week_start", "mo_group")

    def __init__(self, mo_codes: DataFrame, root: str):
        super().__init__(mo_codes.sparkSession, root)
        self.groups = Lookup(mo_codes.select("mo_code", "mo_group"), ["mo_code"])

    def _relevant(self, filings: DataFrame) -> DataFrame:
        week_start = "date_sub(date(changed_at), weekday(changed_at)) AS week_start"
        return filings.where("mocodes IS NOT NULL").selectExpr(
            "update_id", week_start, "mocodes"
        )

    def _summary(self, filings: DataFrame) -> DataFrame:
        # A large lookup scans its input more than once, so checkpoint to run the stateful operator only once.
        filings = filings if self.groups.is_small() else checkpoint(filings)
        return (
            self.groups.join(filings.withColumn("mo_code", explode(code_list())))
            .groupBy("week_start", coalesce_unknown("mo_group").alias("mo_group"))
            .agg(
                expr("count(*) AS n_occurrences"),
                expr("count(DISTINCT update_id) AS n_filings"),
            )
        )
