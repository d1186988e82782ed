"""Message stores chosen by connector format and options.

A store is whatever a Spark connector reads and writes: folders of Parquet,
ORC, JSON or CSV files, or a broker. Brokers and text files hold one value per
message; a ``packed`` store keeps the whole message as JSON text in it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

MESSAGE_SCHEMA = (
    "message_id string, topic string, publish_time timestamp_ntz, delivery_attempt int, "
    "ordering_key string, payload string"
)
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
#: What keeps values unchanged in text formats: microseconds, outer spaces, line breaks, and NULL apart from an empty text.
EXACT = {
    "json": _MICROSECONDS,
    "csv": _MICROSECONDS | {
        "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "multiLine": "true", "nullValue": "\x01",
    },
}


@dataclass(frozen=True)
class MessageStore:
    """Where messages lie: a connector ``format`` and its ``options`` (``path`` for files, servers and topic for a broker)."""

    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    packed: bool = False

    def _options(self) -> dict[str, str]:
        return EXACT.get(self.format, {}) | self.options

    def _reader(self, reader):
        known = reader.format(self.format).options(**self._options())
        return known if self.packed else known.schema(MESSAGE_SCHEMA)

    def _unpacked(self, stored: DataFrame) -> DataFrame:
        if not self.packed:
            return stored
        fields = DataType.fromDDL(MESSAGE_SCHEMA)
        kinds = ", ".join(f"{f.name} {'string' if f.name == 'publish_time' else f.dataType.simpleString()}" for f in fields)
        message = stored.select(F.from_json(F.col("value").cast("string"), kinds).alias("m"))
        return message.select(*(F.col(f"m.{f.name}").cast(f.dataType).alias(f.name) for f in fields))

    def _packed(self, messages: DataFrame) -> DataFrame:
        messages = messages.select([f.name for f in DataType.fromDDL(MESSAGE_SCHEMA)])  # some formats go by position
        if not self.packed:
            return messages
        text = [F.col(c).cast("string").alias(c) if c == "publish_time" else F.col(c) for c in messages.columns]
        return messages.select(F.to_json(F.struct(*text)).alias("value"))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._unpacked(self._reader(spark.read).load())

    def write(self, messages: DataFrame) -> None:
        """Add messages to the store."""
        self._packed(messages).write.format(self.format).options(**self._options()).mode("append").save()

    def read_stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = self._reader(spark.readStream)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return self._unpacked(reader.load())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return self._packed(messages).writeStream.format(self.format).options(**self._options()).outputMode("append")


def as_store(store: str | MessageStore) -> MessageStore:
    """A folder's name as a store of Parquet files; a store as it is."""
    return MessageStore(options={"path": store}) if isinstance(store, str) else store
