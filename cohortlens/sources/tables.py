"""Declared schemas of the raw marketplace tables and their readers.

Every table is read with its declared schema, so a file whose columns drift
fails at read time instead of silently changing a report. Extra columns in the
files are ignored, and only the columns a report selects reach the scan
(Catalyst prunes the rest and pushes filters into the Parquet reader).
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "users": (
        "id BIGINT, role_id BIGINT, is_test BOOLEAN, created_at TIMESTAMP, deleted_at TIMESTAMP, "
        "gender STRING, birthday DATE, instagram_user_insights_id BIGINT, "
        "tiktok_user_insights_id BIGINT"
    ),
    "profile_insights": "id BIGINT, followers BIGINT",
    "locations": "id BIGINT, city STRING, country STRING",
    "user_locations": "user_id BIGINT, location_id BIGINT, user_location_type_id BIGINT",
    "app_events": (
        "event_id BIGINT, user_id STRING, event_name STRING, created_at_timestamp TIMESTAMP, "
        "event_prop_lwt_id STRING, event_prop_creator_id STRING, event_prop_session_length STRING"
    ),
    "payments": (
        "transaction_id STRING, from_user_id BIGINT, to_user_id BIGINT, "
        "service_fee DECIMAL(18,2), creator_service_fee DECIMAL(18,2), created_at TIMESTAMP"
    ),
    "deals": "id BIGINT, parent_job_id BIGINT, created_at TIMESTAMP, deleted_at TIMESTAMP",
    "deal_media": "lwt_id BIGINT, media_id STRING, platform STRING",
    "campaign_flavours": "campaign_id BIGINT, flavour_id BIGINT",
    "post_snapshots": (
        "media_id STRING, user_id BIGINT, date_posted TIMESTAMP, created_at TIMESTAMP, "
        "like_count BIGINT, comment_count BIGINT, play_count BIGINT, share_count BIGINT, save BIGINT"
    ),
    "account_snapshots": (
        "id BIGINT, user_id BIGINT, handle STRING, followers BIGINT, engagement_rate DOUBLE, "
        "created_at TIMESTAMP"
    ),
    "payment_amounts": (
        "transaction_id STRING, gross_amount DECIMAL(18,2), refunded_transaction_id STRING"
    ),
    "app_installs": "install_id BIGINT, device_id BIGINT, user_id BIGINT, installed_at TIMESTAMP",
}

TABLE_NAMES = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    """The declared schema of a table as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    """Location of a table under a base folder: ``<base>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base_dir, name))


@dataclass
class Tables:
    """Lazy access to the raw tables under one base folder.

    Each attribute reads its table on first use; nothing is scanned until a
    report triggers an action.
    """

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)
