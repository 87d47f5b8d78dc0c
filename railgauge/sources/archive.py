"""The input archive: reference data, history and raw feeds, each stored as a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge import schemas
from railgauge.session import configure
from railgauge.sources.files import StoragePath, create_file_stream_reader

STATIONS = "stazioni_api"
POLLING_LIST = "stazioni_lombardia"
SENSORS = "sensori"
OBSERVATIONS = "treni_stazioni"
POSTS = "tweets"
READINGS = "rilevazioni_sensori"
RESPONSES = "api_responses"
REQUESTS = "train_requests"
STATUS_LINES = "status_feed"
SENSOR_FEED = "sensor_feed"

REFERENCE_TABLES = (SENSORS, STATIONS, POLLING_LIST)
HISTORY_TABLES = (OBSERVATIONS, POSTS, READINGS)

SCHEMAS = {
    STATIONS: schemas.STATIONS,
    POLLING_LIST: schemas.POLLING_LIST,
    SENSORS: schemas.SENSORS,
    OBSERVATIONS: schemas.OBSERVATIONS,
    POSTS: schemas.POSTS,
    READINGS: schemas.READINGS,
    RESPONSES: schemas.RESPONSES,
    REQUESTS: schemas.REQUESTS,
    STATUS_LINES: schemas.STATUS_LINES,
    SENSOR_FEED: schemas.SENSOR_FEED,
}


class Archive:
    """Read-only access to a folder of tables, each a file or subfolder named ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = create_file_stream_reader(self.spark, files_per_batch).schema(
            SCHEMAS[table]
        )
        if StoragePath.of(self.spark, self.path(table)).is_file():
            # The streaming file source accepts a folder or a glob, but not a single file path.
            return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
        return reader.parquet(self.path(table))

    @property
    def stations(self) -> DataFrame:
        """All known stations."""
        return self.read(STATIONS)

    @property
    def polling_list(self) -> DataFrame:
        """The manually maintained list of stations whose boards are polled."""
        return self.read(POLLING_LIST)

    @property
    def sensors(self) -> DataFrame:
        """The registered rain gauges."""
        return self.read(SENSORS)

    @property
    def observations(self) -> DataFrame:
        """Stored train delays, one row per train and poll."""
        return self.read(OBSERVATIONS)

    @property
    def posts(self) -> DataFrame:
        """Stored posts about the train operator."""
        return self.read(POSTS)

    @property
    def readings(self) -> DataFrame:
        """Stored rain readings."""
        return self.read(READINGS)

    @property
    def responses(self) -> DataFrame:
        """Raw responses from the rail API."""
        return self.read(RESPONSES)

    @property
    def requests(self) -> DataFrame:
        """Train lookup requests."""
        return self.read(REQUESTS)

    @property
    def status_lines(self) -> DataFrame:
        """Raw lines from the post stream."""
        return self.read(STATUS_LINES)

    @property
    def sensor_feed(self) -> DataFrame:
        """Rows from the downloaded weather files."""
        return self.read(SENSOR_FEED)
