"""Bucket configuration for S3-compatible object stores."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Bucket:
    """Connection settings for a bucket. Unset values fall back to the cluster configuration."""

    name: str
    endpoint: str | None = None
    signing_algorithm: str | None = None
    credentials_provider: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def uri(self, path: str = "") -> str:
        """Return the S3A URI of `path`, for use as a source, directory or landing zone."""
        return f"s3a://{self.name}/{path.lstrip('/')}"

    def settings(self) -> dict[str, str]:
        """Return per-bucket Hadoop S3A settings, so that multiple buckets can be used at once."""
        config = {
            "endpoint": self.endpoint,
            "signing-algorithm": self.signing_algorithm,
            "aws.credentials.provider": self.credentials_provider,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        return {
            f"fs.s3a.bucket.{self.name}.{key}": value
            for key, value in config.items()
            if value
        }

    def connect(self, spark: SparkSession) -> None:
        """Configure the Spark session to read from and write to this bucket."""
        for key, value in self.settings().items():
            spark.conf.set(key, value)
