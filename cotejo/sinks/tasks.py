"""The few tasks that run in Python workers: file operations that Spark's readers and writers don't support.

Spark generates its own output file names, but documents and reports need specific ones. Each file is written
under a hidden temporary name and then moved into place, so task retries and speculative execution are safe.
"""

from __future__ import annotations

import errno
import json
import os
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import csv, fs
from pyspark import cloudpickle

# Serialize this module with the tasks, so the package doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ESCAPED_NAMES_MARKER = "_escaped_names"
_BATCH_FILES = 10_000
_BATCH_BYTES = 16 << 20
_COPY_BUFFER_BYTES = 8 << 20
_WRITE_BUFFER_BYTES = 64 << 10


def stored_name(name: str) -> str:
    """Percent-encode a name from the data into an ASCII file name that isn't hidden and is safe from path traversal."""
    encoded = quote(name, safe="&")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith(("_", "."))
        else encoded
    )


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


@contextmanager
def new_file(system: fs.FileSystem, folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file, and move it to its final name once the write succeeds."""
    temp_path = f"{folder}/_{uuid.uuid4().hex}"
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as output:
        yield output
    system.move(temp_path, f"{folder}/{stored_name(name)}")


def write_texts(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each (name, text) row to its own file, and yield the file count per batch."""
    system, folder = resolve_uri(folder_uri)
    for batch in batches:
        for name, text in zip(*batch.columns):
            with new_file(system, folder, name.as_py()) as output:
                output.write(text.as_buffer())
        yield pa.record_batch({"n_files": [batch.num_rows]})


def list_names(folder_uri: str, _trigger: Iterator) -> Iterator[pa.RecordBatch]:
    """Yield the entry names in a mounted folder, holding only one batch in memory at a time."""
    with os.scandir(resolve_uri(folder_uri)[1]) as entries:
        for names in batched((entry.name for entry in entries), _BATCH_FILES):
            yield pa.record_batch({"name": list(names)})


def list_files(
    folder_uri: str, ending: str, is_escaped: bool, _trigger: Iterator
) -> Iterator[pa.RecordBatch]:
    """List the name, modification time, size and URI of each file in the folder with the suffix ``ending``."""
    system, folder = resolve_uri(folder_uri)
    return _iter_file_metadata(
        folder_uri, ending, is_escaped, system.get_file_info(fs.FileSelector(folder))
    )


def escape_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each name's candidate file names in an escaped folder, where other writers may add unescaped names."""
    for batch in batches:
        names = batch["name"].to_pylist()
        candidates = {
            *map(stored_name, names),
            *(name for name in names if unquote(name) == name),
        }
        yield pa.record_batch({"name": pa.array(sorted(candidates), pa.string())})


def describe_files(
    folder_uri: str, ending: str, is_escaped: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Return the same metadata as :func:`list_files` for each stored ``name``, skipping names with no matching file."""
    system, folder = resolve_uri(folder_uri)

    def iter_file_infos() -> Iterator[fs.FileInfo]:
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            try:
                if "/" not in name and "\0" not in name:
                    yield system.get_file_info(f"{folder}/{name}")
            except OSError as error:
                if error.errno != errno.ENAMETOOLONG:
                    raise

    return _iter_file_metadata(folder_uri, ending, is_escaped, iter_file_infos())


def _iter_file_metadata(
    folder_uri: str, ending: str, is_escaped: bool, file_infos: Iterable[fs.FileInfo]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for entry in file_infos if entry.is_file)
    # When names are escaped, a leading underscore can only mean a temporary file left by a failed task.
    matches = (
        e
        for e in entries
        if e.base_name.endswith(ending)
        and not (is_escaped and e.base_name.startswith("_"))
    )
    for files in batched(matches, _BATCH_FILES):
        yield pa.record_batch(
            {
                "archivo_json": [
                    unquote(file.base_name) if is_escaped else file.base_name
                    for file in files
                ],
                "modified_at": pa.array(
                    [file.mtime for file in files], pa.timestamp("us", "UTC")
                ),
                "size_bytes": [file.size for file in files],
                "uri": [f"{folder_uri}/{file.base_name}" for file in files],
            }
        )


def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``uri`` with the binary ``content`` of that file."""
    folder_cache: dict[str, tuple[fs.FileSystem, str]] = {}
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, uri in enumerate(batch["uri"].to_pylist(), 1):
            folder_uri, _, name = uri.rpartition("/")
            system, folder = folder_cache.get(folder_uri) or folder_cache.setdefault(
                folder_uri, resolve_uri(folder_uri)
            )
            with system.open_input_stream(f"{folder}/{name}", compression=None) as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                metadata = batch[end - len(contents) : end].drop_columns("uri")
                yield metadata.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _part_sort_key(part: fs.FileInfo) -> tuple[int, ...]:
    """Parse (task, file) from ``part-<task>-...-c<file>.csv.gz``. Spark's tasks hold consecutive ranges of a sort."""
    return tuple(
        map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\.csv\.gz", part.base_name).groups())
    )


def concat_parts(
    folder_uri: str, header: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each (execution ID, name, parts URI) row, stream the header and the part files into a single file.

    Yields the byte range of each part in that file. The first range includes the header.
    """
    for batch in batches:
        for execution_id, name, parts_uri in zip(*batch.to_pydict().values()):
            system, parts_folder = resolve_uri(parts_uri)
            parts = (
                part
                for part in system.get_file_info(fs.FileSelector(parts_folder))
                if part.extension == "gz"
            )
            ranges, start = [], 0
            with new_file(*resolve_uri(folder_uri), name) as output:
                output.write(header)
                for part in sorted(parts, key=_part_sort_key):
                    with system.open_input_stream(
                        part.path, compression="gzip"
                    ) as content:
                        shutil.copyfileobj(content, output, _COPY_BUFFER_BYTES)
                    ranges.append({"start": start, "length": output.tell() - start})
                    start = output.tell()
            report = {
                "id_ejecucion": execution_id,
                "report_name": name,
                "uri": f"{folder_uri}/{stored_name(name)}",
            }
            yield pa.RecordBatch.from_pylist(
                [report | byte_range for byte_range in ranges]
            )


def read_ranges(
    columns: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each CSV byte range from :func:`concat_parts` as strings, prepending the execution ID and report name."""
    convert_options = csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()), include_columns=columns
    )
    for batch in batches:
        for execution_id, name, uri, start, length in zip(*batch.to_pydict().values()):
            system, path = resolve_uri(uri)
            read_options = csv.ReadOptions(
                column_names=columns if start else None,
                block_size=length + 1,
                use_threads=False,
            )
            with system.open_input_file(path) as file:
                content = file.get_stream(start, length)
                table = csv.read_csv(
                    content,
                    read_options,
                    csv.ParseOptions(newlines_in_values=True),
                    convert_options,
                )
            table = table.add_column(0, "report_name", pa.repeat(name, len(table)))
            yield from table.add_column(
                0, "id_ejecucion", pa.repeat(execution_id, len(table))
            ).to_batches()


def patch_json(json_strings: pa.Array, patches: pa.Array) -> pa.Array:
    """Apply each JSON string's patches, setting every patch's ``value`` at its ``path`` of keys and indices.

    A non-array root is treated as a single-element array. Numbers are round-tripped as marker-prefixed strings
    to preserve their precision and formatting.
    """
    marker = uuid.uuid4().hex
    patched = []
    for json_string, row_patches in zip(json_strings.to_pylist(), patches.to_pylist()):
        root = json.loads(
            json_string, parse_int=marker.__add__, parse_float=marker.__add__
        )
        for patch in row_patches:
            *parent_path, member = patch["path"]
            node = root if isinstance(root, list) else [root]
            for segment in parent_path:
                node = node[int(segment) if isinstance(node, list) else segment]
            node[member] = patch["value"]
        serialized = re.sub(
            f'"{marker}([^"]*)"',
            r"\1",
            json.dumps(root, ensure_ascii=False, separators=(",", ":")),
        )
        patched.append(serialized.encode(errors="backslashreplace"))
    return pa.array(patched, pa.string())
