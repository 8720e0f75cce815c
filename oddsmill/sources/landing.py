"""Landing zone that stores captured documents as immutable JSON Lines files.

Each write is a numbered batch with three outputs under the root::

    Streams/ or MatchInfos/   the documents
    Quarantine/<source>/      bodies that are not a single complete JSON object
    Receipts/<source>/        the IDs of all processed rows

Uncommitted batches are ignored and their rows are ingested again, so an interrupted or repeated run
neither loses nor duplicates documents. Each body is written only once.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsmill import schemas
from oddsmill.functions.documents import with_parsed_json
from oddsmill.sources.receipts import BatchKeyIndex
from oddsmill.sources.tables import NO_HIGH_WATER_MARK, read_dirs

QUARANTINE_SCHEMA = "source string, record_id bigint, body string"

_READ_OPTIONS = {"pathGlobFilter": "*.{json,json.gz}", "mode": "FAILFAST"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Gzip files are not splittable, so cap the number of records per file.
_GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "maxRecordsPerFile": 100_000,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}

# Unlike the text writer, the CSV writer can use a .json extension. JSON text cannot contain these
# control characters, so nothing is quoted or escaped and each body is written verbatim.
_RAW_WRITE_OPTIONS = {
    "extension": "json",
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x03",
    "comment": "\x04",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclasses.dataclass(frozen=True)
class Source:
    """A captured document type. If set, ``payload`` names an array field required for ingestion."""

    name: str
    folder: str
    schema: str
    id_column: str
    ids_per_block: int
    payload: str | None = None

    def with_verdict(self, df: DataFrame) -> DataFrame:
        """Classify each ``body`` by adding boolean ``wanted`` and ``malformed`` columns."""
        parsed_df = with_parsed_json(df, f"{self.payload or 'result'} array<struct<>>")
        required_col = F.col("doc")[self.payload] if self.payload else F.col("doc")
        flag_cols = {
            "wanted": required_col.isNotNull(),
            "malformed": F.col("doc").isNull(),
        }
        return parsed_df.withColumns(flag_cols).drop("doc")


FEED = Source("feed", "Streams", schemas.FEED_LINES, "line_id", 10**7, payload="mc")
CATALOGUE = Source("catalogue", "MatchInfos", schemas.REPLIES, "response_id", 10**5)


@dataclasses.dataclass(frozen=True)
class LandingZone:
    """Reads and writes the landed documents of one source.

    By default, files are gzipped and each line is the full captured row as JSON, because downstream
    stages need its ID and timestamp. With ``bare``, files are uncompressed and each line is only
    the verbatim body, for loaders that expect raw documents.
    """

    spark: SparkSession
    root: str
    source: Source
    bare: bool = False

    @property
    def mark(self) -> int:
        """The ID of the latest committed batch."""
        return self._receipts.batches.latest()[0]

    def land(self, df: DataFrame) -> None:
        """Ingest the unprocessed rows of ``df`` as one batch, quarantining malformed bodies."""
        source = self.source
        new_df = self._receipts.unreceipted(df)
        if new_df is None:
            return
        classified_df = source.with_verdict(new_df)
        valid_df = classified_df.filter("wanted").select(*df.columns)
        malformed_df = classified_df.filter("malformed").select(
            F.lit(source.name).alias("source"),
            F.col(source.id_column).alias("record_id"),
            "body",
        )
        quarantine_df = malformed_df.hint("rebalance")
        self._receipts.take(
            new_df,
            lambda batch_id: self._write_documents(
                valid_df, f"{self._documents}/{batch_id:08d}"
            ),
            lambda batch_id: quarantine_df.write.parquet(
                f"{self._quarantine}/{batch_id:08d}"
            ),
        )

    def read(self, after: int = NO_HIGH_WATER_MARK) -> DataFrame:
        """Read committed batches with an ID greater than ``after`` (all by default)."""
        schema, file_format = (
            ("body string", "text") if self.bare else (self.source.schema, "json")
        )
        paths = self._paths(self._documents, after)
        return read_dirs(self.spark, paths, schema, file_format, **_READ_OPTIONS)

    def quarantined(self) -> DataFrame:
        """Read the malformed bodies with their source and record ID."""
        return read_dirs(self.spark, self._paths(self._quarantine), QUARANTINE_SCHEMA)

    @property
    def _documents(self) -> str:
        return f"{self.root}/{self.source.folder}"

    @property
    def _quarantine(self) -> str:
        return f"{self.root}/Quarantine/{self.source.name}"

    @property
    def _receipts(self) -> BatchKeyIndex:
        source = self.source
        path = f"{self.root}/Receipts/{source.name}"
        return BatchKeyIndex(self.spark, path, source.id_column, source.ids_per_block)

    def _paths(self, parent: str, after: int = NO_HIGH_WATER_MARK) -> list[str]:
        return [
            f"{parent}/{batch_id:08d}"
            for batch_id, _ in self._receipts.batches.finished(after)
        ]

    def _write_documents(self, df: DataFrame, path: str) -> None:
        if self.bare:
            df.select("body").write.options(**_RAW_WRITE_OPTIONS).csv(
                path, compression="none"
            )
        else:
            df.write.options(**_GZIP_WRITE_OPTIONS).json(path)
