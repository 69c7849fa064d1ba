"""Streaming ingestion of CSV export lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from beatbook.ingest.normalize import SOURCE_COLUMNS, normalize
from beatbook.schema import LINES
from beatbook.sources.csv_export import parse_lines, cast_numeric_columns
from beatbook.sources.tables import literal_table
from beatbook.streaming.live import LiveTable


class NormalizedLoad(LiveTable):
    """The normalized incident table, loaded from a stream of export lines.

    Records and malformed lines go to separate partitions of one file sink, whose metadata log commits
    both atomically and exactly once.
    """

    def read(self) -> DataFrame:
        """Return the normalized records with their source file name and line number."""
        return self._stored().where("kind = 'record'").drop("kind", "raw_line")

    def quarantined(self) -> DataFrame:
        """Return the malformed lines with the reason each was rejected."""
        return (
            self._stored()
            .where("kind <> 'record'")
            .selectExpr("file_name", "line_no", "kind AS reason", "raw_line")
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            _parse_and_normalize(stream)
            .writeStream.format("parquet")
            .partitionBy("kind")
            .option("path", f"{self.root}/table")
        )

    def _stored(self) -> DataFrame:
        schema = _parse_and_normalize(literal_table(self.spark, [], LINES)).schema
        return self.spark.read.schema(schema).parquet(f"{self.root}/table")


def _parse_and_normalize(lines: DataFrame) -> DataFrame:
    parsed_lines = (
        parse_lines(lines, SOURCE_COLUMNS)
        .where("kind <> 'header'")
        .selectExpr(
            "file_name",
            "line_no",
            "kind",
            "IF(kind = 'record', NULL, raw_line) AS raw_line",
            *SOURCE_COLUMNS,
        )
    )
    return normalize(
        cast_numeric_columns(parsed_lines), "file_name", "line_no", "kind", "raw_line"
    )
