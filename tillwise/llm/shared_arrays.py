"""Large read-only arrays, memory-mapped so that tasks on the same machine can share them without copying."""

from __future__ import annotations

import mmap
import shutil
from collections.abc import Mapping
from dataclasses import dataclass
from tempfile import TemporaryFile
from urllib.parse import quote

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem

from tillwise.sources.files import Location


@dataclass(frozen=True)
class SharedArrays:
    """Named arrays concatenated in a file that every executor can read. `layout` holds each shape, dtype and offset.

    A broadcast variable is fully deserialized by each Python worker. This file is memory-mapped
    instead, so workers share its pages and only the pages in use are loaded.
    """

    uri: str
    layout: dict[str, tuple[tuple[int, ...], np.dtype, int]]

    @classmethod
    def write(cls, folder: Location, arrays: Mapping[str, np.ndarray]) -> SharedArrays:
        """Write non-empty arrays to a new directory that all executors can access."""
        uri = quote(f"{folder.qualified()}/arrays.bin", safe=":/@")
        layout = {}
        filesystem, path = FileSystem.from_uri(uri)
        with filesystem.open_output_stream(path) as file:
            for name, array in arrays.items():
                layout[name] = array.shape, array.dtype, file.tell()
                file.write(np.ascontiguousarray(array).data.cast("B"))
        return cls(uri, layout)

    def open(self) -> dict[str, np.ndarray]:
        """Return the memory-mapped arrays by name. A file on remote storage is first downloaded to local disk."""
        filesystem, path = FileSystem.from_uri(self.uri)
        is_local = isinstance(filesystem, LocalFileSystem)
        with open(path, "rb") if is_local else TemporaryFile() as file:
            if not is_local:
                with filesystem.open_input_stream(path) as remote_file:
                    shutil.copyfileobj(remote_file, file)
                file.flush()
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        return {
            name: np.ndarray(shape, dtype, buffer, offset)
            for name, (shape, dtype, offset) in self.layout.items()
        }
