"""Track the input files registered with a store, so that incremental runs process only new files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from acclaim.sources.growing_tables import AppendTable
from acclaim.sources.versions import VersionedFolder


@dataclass(frozen=True)
class Deliveries:
    """A store's `folder` and its input file manifest, `listings`, which has one batch per run that added files."""

    folder: str
    listings: AppendTable

    @classmethod
    def register(cls, root: str, listing_df: DataFrame) -> "Deliveries":
        """Append the new files in `listing_df` to the manifest of the latest store version under `root`.

        If a registered file has been modified or deleted, the store is stale and a new version is created.
        """
        spark = listing_df.sparkSession
        versions = VersionedFolder(listing_df.sparkSession, root)

        def get_manifest(store_path: str) -> AppendTable:
            return AppendTable(spark, f"{store_path}/files")

        latest_version = versions.latest()
        if (
            latest_version is None
            or not get_manifest(latest_version.path)
            .read()
            .exceptAll(listing_df)
            .isEmpty()
        ):
            with versions.next_version() as store_path:
                get_manifest(store_path).append(listing_df, "files.0")
        else:
            store_path = latest_version.path
            if not (
                new_files_df := listing_df.exceptAll(get_manifest(store_path).read())
            ).isEmpty():
                get_manifest(store_path).append(
                    new_files_df, f"files.{len(get_manifest(store_path).batches())}"
                )
        return cls(store_path, get_manifest(store_path))
