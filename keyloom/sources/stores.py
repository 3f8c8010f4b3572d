"""Access file storage from Spark tasks using the same settings and credentials as Spark's own readers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from typing import Self

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps Hadoop S3 config keys (without their prefix) to Arrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def _parts(path: str) -> tuple[str, str, str]:
    """Split a qualified, unescaped path into its scheme, host and relative path."""
    scheme, _, remainder = path.partition(":")
    host, _, relative_path = remainder.removeprefix("//").partition("/")
    return scheme, host, relative_path


def _hadoop_to_arrow_options(scheme: str, host: str) -> dict[str, str]:
    """Map a store's Hadoop config keys to Arrow option names. Later entries take precedence."""
    if scheme in ("s3", "s3a"):
        prefixes = "fs.s3a.", f"fs.s3a.bucket.{host}."
        return {
            prefix + name: option
            for prefix in prefixes
            for name, option in _S3_OPTIONS.items()
        }
    if scheme in ("abfs", "abfss"):
        return {f"fs.azure.account.key.{host.partition('@')[2]}": "account_key"}
    return {}


@lru_cache(maxsize=16)
def _connect(
    scheme: str, host: str, settings: frozenset[tuple[str, str]]
) -> tuple[fs.FileSystem, str]:
    conf = dict(settings)
    options = {
        option: conf[name]
        for name, option in _hadoop_to_arrow_options(scheme, host).items()
        if name in conf
    }
    if scheme in ("s3", "s3a"):
        return fs.S3FileSystem(**options), host
    if scheme in ("abfs", "abfss"):
        container, _, account = host.partition("@")
        return fs.AzureFileSystem(account.partition(".")[0], **options), container
    if scheme in ("hdfs", "viewfs"):
        return fs.HadoopFileSystem(f"{scheme}://{host}", 0, extra_conf=conf), ""
    return fs.FileSystem.from_uri(f"{scheme}://{host}/")


@dataclass(frozen=True)
class StorageConfig:
    """Hadoop settings for a store, such as ``fs.s3a.endpoint`` and ``fs.s3a.access.key``. They are never shown."""

    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, settings: Mapping[str, str] | None = None
    ) -> Self:
        """Build the config for a qualified path from the session's Hadoop config, with ``settings`` as overrides."""
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        defaults = {
            name: value
            for name in _hadoop_to_arrow_options(*_parts(path)[:2])
            if (value := hadoop_conf.get(name))
        }
        return cls(defaults | dict(settings or {}))

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a qualified path to an Arrow file system and the corresponding path within it."""
        scheme, host, relative_path = _parts(path)
        file_system, root = _connect(scheme, host, frozenset(self.settings.items()))
        return file_system, f"{root.rstrip('/')}/{relative_path}"
