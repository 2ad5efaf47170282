"""Helpers built on the Hadoop FileSystem API, so they work on any storage that Spark can read and write."""

from uuid import uuid4

from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession, key: str) -> str:
    return spark._jsc.hadoopConfiguration().get(key)


class Location:
    """A path on any file system known to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """List the names of the files and folders directly under this path."""
        return (
            [
                status.getPath().getName()
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file if it does not already exist."""
        self._system.createNewFile(self._path)

    def new_folder(self, label: str) -> "OwnFolder":
        return OwnFolder(self._spark, self.path, label)


class OwnFolder(Location):
    """A uniquely named folder created by this run. This is the only location type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
