"""CSV exports for reporting tools. All values round-trip losslessly."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchflow.functions.json_text import ISO_TIMESTAMP_FORMAT
from matchflow.storage.folders import Folder, Snapshot

# Quotes are doubled as in RFC 4180. A null is an empty field, and the empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # This defaults to the NUL character, which the reader would then drop when it precedes a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": ISO_TIMESTAMP_FORMAT,
}
# Cap the file size: values may contain line breaks, so the files are not splittable on read.
_ROWS_PER_FILE = 500_000


class CsvExport:
    """A CSV export at ``<folder>/current`` with a header in every file."""

    def __init__(self, folder: Folder):
        self._snapshot = Snapshot(folder)

    def write(self, df: DataFrame, single_file: bool = False) -> Folder:
        """Overwrite the export. ``single_file`` writes all rows in one task, so use it only for small tables."""
        writer = (
            df.repartition(1).write
            if single_file
            else df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        )
        return self._snapshot.replace(
            lambda folder: writer.options(**_CSV_OPTIONS).csv(folder.path)
        )

    def read(self, schema: StructType) -> DataFrame:
        # By default the reader also parses quoted empty strings as null. Setting nullValue to a sentinel that never
        # occurs in the data ensures that only empty fields are read as null.
        options = {**_CSV_OPTIONS, "multiLine": "true", "nullValue": uuid.uuid4().hex}
        current_dir = self._snapshot.current
        return (
            current_dir.spark.read.schema(schema)
            .options(**options)
            .csv(current_dir.path)
        )
