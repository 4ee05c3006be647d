"""Class labels of capture files from their paths or from metadata files beside them.

Tools that record captures often leave the class in a metadata file of the same folder: a
JSON object per capture, or one CSV table for all captures of the folder.  Metadata is written
by hand as often as not, so anything that can't be read is passed over, never an error.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.operators.labels import with_label
from trafficprep.sources.captures import capture_listing, extension

METADATA_EXTENSIONS = ("csv", "json")
_FIELDS = ("file", "class")
_BATCH_ROWS = 10_000


def _json_entries(text: str) -> Iterator[tuple[str, str]]:
    try:
        found = json.loads(text)
    except (ValueError, RecursionError):
        return
    if isinstance(found, dict) and all(isinstance(found.get(name), str) for name in _FIELDS):
        yield found["file"], found["class"]


def _csv_entries(text: str) -> Iterator[tuple[str, str]]:
    rows = csv.reader(io.StringIO(text, newline=""))
    header = next(rows, [])
    if not all(name in header for name in _FIELDS):
        return
    places = [header.index(name) for name in _FIELDS]
    for row in rows:
        if len(row) > max(places):
            yield row[places[0]], row[places[1]]


def _entries(batches):
    """The (folder, file, class) entries of metadata files."""
    import pyarrow as pa

    csv.field_size_limit(1 << 30)
    rows: list[tuple[str, str, str]] = []

    def take():
        columns = list(zip(*rows)) or [(), (), ()]
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["folder", "file", "class"])

    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            text = (content.as_py() or b"").decode("utf-8-sig", "replace")
            folder = path[: path.rfind("/") + 1]
            read = _json_entries if path.endswith(".json") else _csv_entries
            for entry in read(text):
                rows.append((folder, *(value.encode("utf-8", "replace").decode() for value in entry)))
                if len(rows) >= _BATCH_ROWS:
                    yield take()
    yield take()


def metadata_entries(files: DataFrame) -> DataFrame:
    """(folder, file, class): what the metadata files of a listing say about captures.

    A ``.json`` file holds one object with the members ``file`` and ``class``.  A ``.csv``
    file has a header line with these columns among others, in any order.
    """
    metadata = files.where(extension(F.col("path")).isin(*METADATA_EXTENSIONS))
    return metadata.select("path", "content").mapInArrow(_entries, "folder string, file string, class string")


def label_captures(files: DataFrame, classes: DataFrame) -> DataFrame:
    """(path, label, source) of every capture in a listing.

    A class name in the path decides (``source`` is ``path``).  Otherwise an entry of a
    metadata file in the same folder does (``metadata``) that has exactly the capture's name
    and a class of the vocabulary; of several such classes the largest ``label_id`` wins.
    Without either, both columns are null.
    """
    known = classes.select(F.col("label_id").cast("int"), F.col("name").alias("class"))
    told = metadata_entries(files).join(known, "class").groupBy("folder", "file").agg(F.max("label_id").alias("told"))
    captures = with_label(capture_listing(files).select("path"), classes).withColumns(
        {"file": F.regexp_extract("path", r"[^/]*\z", 0), "folder": F.regexp_extract("path", r"(?s)\A.*/", 0)}
    )
    return captures.join(told, ["folder", "file"], "left").select(
        "path",
        F.coalesce("label", "told").alias("label"),
        F.when(F.col("label").isNotNull(), "path").when(F.col("told").isNotNull(), "metadata").alias("source"),
    )
