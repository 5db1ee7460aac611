"""Stream metadata for files that arrive in a folder, including empty and hidden files."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.sources.files import list_files
from tunemill.sources.folders import list_child_names, make_folder, write_text
from tunemill.sources.tables import stream_reader

_FILE_COLUMNS = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class FolderWatcher:
    """Watch ``folder`` for files with the suffix ``ending``.

    Spark's file source skips empty files and names that start with ``_`` or ``.``. Each skipped
    file gets a JSON marker in the ``notes`` folder, which is unioned with the file stream.
    """

    spark: SparkSession
    folder: str
    notes: str
    ending: str

    def stream(self) -> DataFrame:
        """Stream ``file_name``, ``uri`` and ``size`` once per file, without reading its content."""
        files = stream_reader(self.spark).load(
            self.folder,
            "binaryFile",
            _FILE_COLUMNS,
            pathGlobFilter=f"[!._]*{self.ending}",
        )
        uri = F.col("_metadata.file_path")
        file_name = F.url_decode(
            F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
        )
        markers = stream_reader(self.spark).json(
            make_folder(self.spark, self.notes),
            "file_name string, uri string, size long",
        )
        return markers.union(
            files.filter("length > 0").select(file_name, uri, "length")
        )

    def note_overlooked(self) -> None:
        """Write markers for new empty or hidden files so that the next batch includes them."""
        existing_markers = set(list_child_names(self.spark, self.notes))
        for file in list_files(self.spark, self.folder):
            is_skipped = not file.size or file.file_name[0] in "._"
            if is_skipped and file.file_name.endswith(self.ending):
                marker = hashlib.sha256(file.file_name.encode()).hexdigest()
                if marker not in existing_markers:
                    write_text(
                        self.spark, f"{self.notes}/{marker}", json.dumps(file._asdict())
                    )
