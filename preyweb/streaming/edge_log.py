"""Append each distinct edge from incoming export files to a table exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from preyweb.operators.interactions import feeding_edges
from preyweb.plans.inputs import read_export_lines
from preyweb.sources.export_lines import parse_by_position
from preyweb.sources.files import StorePath
from preyweb.sources.schemas import PREDATOR_COLUMNS, PREY_COLUMNS, build_schema
from preyweb.streaming.inbox import InboxJob, replay


class EdgeLog(InboxJob):
    """Parses text files by position, appends deduplicated edges, and quarantines short lines."""

    file_format = "text"

    def writers(self) -> dict[str, DataStreamWriter]:
        lines = self.arriving().text(self.inbox, lineSep="\n").toDF("line_text")
        parsed = parse_by_position(lines, skip_headers=False)
        new_edges = feeding_edges(parsed.rows).dropDuplicates()
        return {
            "edges": new_edges.writeStream.format("parquet").option(
                "path", f"{self.folder}/edges"
            ),
            "quarantine": parsed.rejected.writeStream.format("text").option(
                "path", f"{self.folder}/quarantine"
            ),
        }

    def table(self) -> DataFrame:
        edges_path = StorePath(self.spark, f"{self.folder}/edges")
        paths = [str(edges_path)] if edges_path.exists() else []
        return self.spark.read.schema(
            build_schema(*PREDATOR_COLUMNS, *PREY_COLUMNS)
        ).parquet(*paths)


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the export lines as text files and return the distinct predator-to-prey edges."""
    return replay(EdgeLog, read_export_lines(spark, data_dir).select("line_text"))
