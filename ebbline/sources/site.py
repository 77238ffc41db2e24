"""A static HTML site that is versioned and overwritten in full, like a result table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.sources.files import write_files
from ebbline.sources.folders import Folder
from ebbline.sources.saved import SavedTable, TableVersion

START_PAGE = "index.html"


class StaticSite(SavedTable):
    """Stores rows of `path` and `html` as files. The root `index.html` redirects to the latest version's index page."""

    def _write(self, rows: DataFrame, target: Folder) -> None:
        write_files(rows.withColumnRenamed("html", "content"), target)
        target.mark("_SUCCESS")
        url = f"{target.name}/{START_PAGE}"
        redirect = f'<!DOCTYPE html><meta http-equiv="refresh" content="0; url={url}"><a href="{url}">Reports</a>'
        index_df = self.folder.spark.range(1).select(
            F.lit(START_PAGE).alias("path"), F.lit(redirect).alias("content")
        )
        write_files(index_df, self.folder)

    def _load(self, version: TableVersion) -> DataFrame:
        """Read a version's files, with paths that start at the version's folder name."""
        folder_name = version.folder.name
        files = self.folder.spark.read.load(
            str(version.folder), "binaryFile", recursiveFileLookup=True
        )
        relative_path = F.concat(
            F.lit(folder_name), F.substring_index("path", folder_name, -1)
        )
        return files.select(
            relative_path.alias("path"), F.col("content").cast("string").alias("html")
        )
