"""Files in an object folder: listing, reading and moving them from Spark tasks.

Spark's own file sources skip names starting with ``_`` or ``.``, leave out empty files and can't hold
a file above 2 GB in one value. Here tasks list folders, read files in ranges and move them, with the
Arrow file systems (local or mounted folders, S3, Google Cloud Storage, HDFS). Paths are relative to
the root; nothing but one folder's listing or one range is ever held in a task.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.session import materialize

#: Bytes of a file that one task reads, and that it asks for at a time.
RANGE, CHUNK = 64 << 20, 1 << 20
#: An array element beyond this many characters fails its file: no Spark value could hold it.
LONGEST = 1 << 30
#: Rows handed to Spark at a time.
ROWS = 1_000
BLANKS = b" \t\n\v\f\r"

FILES = "path string, size long, modified_at timestamp"
ITEMS = "path string, pos long, item string, doc_ok boolean"


def open_root(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a path or URI, and the folder's path in it."""
    if "://" not in root.replace("file:///", "/"):
        return fs.LocalFileSystem(), "/" + root.removeprefix("file:").strip("/")
    system, path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return system, path.rstrip("/")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[2]) if isinstance(row[2], str) else 0
        if len(held) == ROWS or size > CHUNK:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held), schema.types)), schema=schema)


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``path``, ``size`` and ``modified_at`` of every file under ``root/prefix``, at any depth.

    Folders are listed level by level, each by one task. A missing folder has no files.
    """
    schema = pa.schema([("path", pa.string()), ("size", pa.int64()), ("modified_at", pa.timestamp("us", "UTC"))])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/"), allow_not_found=True))
                yield from _batches(((x.path[len(base) + 1:], x.size if x.is_file else None, x.mtime)
                                     for x in found if x.path.rstrip("/") != f"{base}/{folder}".rstrip("/")), schema)

    files = spark.createDataFrame([], FILES)
    folders = spark.createDataFrame([(prefix.strip("/"),)], "path string")
    while not folders.isEmpty():
        level = materialize(folders.repartition("path").mapInArrow(entries, FILES), "file-listing")
        files = files.union(level.where("size IS NOT NULL"))
        folders = level.where("size IS NULL").select("path")
    return files


def first_characters(files: DataFrame, root: str) -> DataFrame:
    """``files`` with ``first``, the first byte of each that is not white space; NULL if none is."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                with system.open_input_stream(f"{base}/{path}") as stream:
                    text = b""
                    while not text and (more := stream.read(CHUNK)):
                        text = more.lstrip(BLANKS)
                found.append(text[:1] or None)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())],
                                             [*batch.schema.names, "first"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in files.schema)
    return files.repartition("path").mapInArrow(look, f"{schema}, first binary")


def lines_from(stream, begin: int, end: int) -> Iterator[tuple[int, bytes]]:
    """Place and text of each line that starts in ``[begin, end)``; ranges share no line and miss none."""
    place = max(0, begin - 1)  # a line starts at ``begin`` if the byte before it ends one
    stream.seek(place)
    held, mine = [], begin == 0
    while place < end:
        more = stream.read(CHUNK)
        if more and b"\n" not in more:
            held.append(more)
            continue
        *lines, rest = b"".join([*held, more]).split(b"\n")
        for line in lines if more else [*lines, rest]:
            if mine and place < end:
                yield place, line
            mine, place = True, place + len(line) + 1
        if not more:
            return
        held = [rest]


#: Finds where a value ends. What it holds is judged later, so numbers need not be exact here.
_VALUES = json.JSONDecoder(strict=False, parse_int=float, parse_float=float)
_BETWEEN = re.compile("[ \\t\\n\\r]*")
#: A value cut off at the end of what was read fails this close to that end, or in an open text.
_CUT = 16


def elements_of(stream) -> Iterator[tuple[int, str]]:
    """Place (in characters) and text of each element of a file that is exactly one JSON array.

    Raises ValueError where the file departs from that. Holds one element and one chunk at a time.
    """
    decode = codecs.getincrementaldecoder("utf-8")().decode
    text, at, before, ended = "", 0, 0, False

    def read_on() -> None:
        nonlocal text, at, before, ended
        more = stream.read(max(CHUNK, len(text) - at))
        ended = not more
        text, at, before = text[at:] + decode(more, final=ended), 0, before + at

    def next_character() -> str:
        nonlocal at
        while True:
            at = _BETWEEN.match(text, at).end()
            if at < len(text) or ended:
                return text[at:at + 1]
            read_on()

    def value_end() -> int:
        while True:
            try:
                return _VALUES.raw_decode(text, at)[1]
            except RecursionError as error:
                raise ValueError("nested too deeply") from error
            except json.JSONDecodeError as error:
                cut_off = error.pos > len(text) - _CUT or error.msg.startswith("Unterminated")
                if ended or not cut_off or len(text) - at > LONGEST:
                    raise
            read_on()

    if next_character() != "[":
        raise ValueError("not an array")
    at += 1
    more = next_character() != "]"
    while more:
        next_character()
        end = value_end()
        yield before + at, text[at:end]
        at = end
        if (mark := next_character()) not in (",", "]"):
            raise ValueError("no end of the array")
        more = mark == ","
        at += more
    at += 1
    if next_character():
        raise ValueError("more than one value")


def read_items(files: DataFrame, root: str) -> DataFrame:
    """Texts of the records in ``files`` (``path``, ``size``, ``first``): ``path``, ``pos`` and ``item``.

    A file that starts with ``{`` has a record on each line that isn't blank, and many tasks share it.
    Any other must be one array; where it isn't, a row with ``doc_ok`` false says so. A line that isn't
    valid UTF-8 has a NULL ``item``.
    """
    schema = pa.schema([("path", pa.string()), ("pos", pa.int64()), ("item", pa.string()), ("doc_ok", pa.bool_())])

    def items(system, base: str, path: str, begin: int, end: int, lines: bool) -> Iterator[tuple]:
        with system.open_input_file(f"{base}/{path}") as stream:
            if lines:
                for place, line in lines_from(stream, begin, end):
                    if line.strip(BLANKS):
                        try:
                            yield path, place, line.decode(), True
                        except UnicodeDecodeError:
                            yield path, place, None, True
                return
            place = 0
            try:
                for place, text in elements_of(stream):
                    yield path, place, text, True
            except ValueError:
                yield path, place + 1, None, False

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        yield from _batches((item for batch in batches for row in batch.to_pylist()
                             for item in items(system, base, *row.values())), schema)

    lines = F.col("first") == F.lit(b"{")
    begins = F.when(lines, F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(RANGE).cast("long"))
                    ).otherwise(F.array(F.lit(0).cast("long")))
    ranges = files.select("path", F.explode(begins).alias("begin"), "size", lines.alias("lines")).select(
        "path", "begin", F.least(F.col("begin") + RANGE, "size").alias("end"), "lines")
    # the records of one large array are dealt out again, to be judged by many tasks
    return ranges.repartition("path", "begin").mapInArrow(read, ITEMS).repartition("path", "pos")


def move_files(moves: DataFrame, root: str) -> None:
    """Move each file (``path``, ``size``, ``modified_at``) to its ``destination``, by many tasks.

    A file that is gone was moved before, and one that has changed since is a new upload and stays.
    So moves can be repeated, by Spark or by a later run.
    """
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = open_root(root)
        for batch in batches:
            for row in batch.to_pylist():
                source, destination = f"{base}/{row['path']}", f"{base}/{row['destination']}"
                now = system.get_file_info(source)
                if now.is_file and (now.size, now.mtime) == (row["size"], row["modified_at"]):
                    system.create_dir(destination.rsplit("/", 1)[0], recursive=True)
                    try:
                        system.move(source, destination)
                    except FileNotFoundError:  # another attempt of this task was faster
                        pass
            yield batch.select(["path"])

    (moves.select("path", "size", "modified_at", "destination").repartition("path")
     .mapInArrow(move, "path string").write.format("noop").mode("overwrite").save())
