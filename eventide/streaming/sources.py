"""Stream sources.

* ``log_stream`` -- a landing folder of Parquet files holding raw log rows, read
  as a stream; each new file is picked up once (the file source records what it
  has read in the checkpoint).
* ``text_file_stream`` -- text files landing in a folder, read back to one row
  per line exactly as ``eventide.sources.text.text_files`` reads them in batch
  (which, with ``text_lines``, is re-exported here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.sources.text import BINARY_FILE_SCHEMA, lines_of, numbered_lines, text_files, text_lines

LOG_SCHEMA = "seq bigint, arrival_ts timestamp, file_name string, line string"
WORD_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, arrival_ts timestamp, line string"
__all__ = ["LOG_SCHEMA", "WORD_LINES_SCHEMA", "log_stream", "numbered_lines", "text_file_stream", "text_files", "text_lines"]


def log_stream(spark: SparkSession, folder: str, schema: str = LOG_SCHEMA, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files landing in ``folder`` (and its sub-folders), as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def text_file_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lines of text files as they land in ``folder``, as a stream: ``file_name, line_no, line``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return lines_of(reader.load(folder), folder)
