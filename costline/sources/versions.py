"""Atomic table commits using versioned manifests.

Overwriting a directory deletes the old files before the new ones exist, so a job that
fails midway leaves nothing to read. Instead, Spark writes to new subdirectories, and a
small manifest, written last, lists the ones that make up the table. Readers see
either the previous version or the new one.
"""

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from costline.sources import files

# Manifests alternate between two files, so the latest stays intact while the other is overwritten.
_MANIFEST_SLOTS = 2
_PART_NAME_PATTERN = re.compile(r"v\d{6,}-.+-[0-9a-f]{8}")


@dataclass(frozen=True)
class Version:
    """A snapshot of an output: the path of each part, plus commit metadata in ``notes``."""

    number: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def uses(self, directory: str) -> bool:
        """Return whether any part is located at or under the given directory."""
        return any(
            f"{path}/".startswith(f"{directory}/") for path in self.parts.values()
        )


class VersionedFolder:
    """A versioned directory that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._made_here: set[str] = set()

    def latest(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been committed."""
        paths = map(self._manifest_path, range(_MANIFEST_SLOTS))
        contents = [
            files.read_text(self.spark, p) for p in paths if files.exists(self.spark, p)
        ]
        if not contents:
            return Version()
        manifest = max(map(json.loads, contents), key=lambda m: m["number"])
        parts = {
            name: f"{self.root}/{path}" for name, path in manifest["parts"].items()
        }
        return Version(manifest["number"], parts, manifest["notes"])

    def new_path(self, base_version: Version, label: str) -> str:
        """Allocate a unique path for a part of the next version, unreferenced until committed."""
        path = (
            f"{self.root}/v{base_version.number + 1:06d}-{label}-{uuid.uuid4().hex[:8]}"
        )
        self._made_here.add(path)
        return path

    def commit(
        self, base_version: Version, parts: Mapping[str, str], **notes: Any
    ) -> Version:
        """Commit the version after ``base_version``. Fails if another writer committed first."""
        number = base_version.number + 1
        if self.latest().number != base_version.number:
            raise FileExistsError(
                f"another writer committed version {number} of {self.root}"
            )
        rel_paths = {
            name: path.removeprefix(f"{self.root}/") for name, path in parts.items()
        }
        manifest = json.dumps(
            {"number": number, "parts": rel_paths, "notes": notes}, indent=2
        )
        files.write_text(self.spark, self._manifest_path(number), manifest)
        return Version(number, dict(parts), notes)

    def discard_own_parts(self, *retained_versions: Version) -> None:
        """Delete the paths allocated by this instance that no retained version references.

        Parts written by earlier runs are never deleted; see :meth:`superseded_paths`.
        """
        for path in list(self._made_here):
            if not any(version.uses(path) for version in retained_versions):
                fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)
                self._made_here.remove(path)

    def superseded_paths(self) -> list[str]:
        """List the parts the latest version does not reference, for a retention policy to expire.

        The result includes in-progress writes, so call this only while no job is running.
        """
        latest = self.latest()
        names = files.list_names(self.spark, self.root)
        paths = [
            f"{self.root}/{name}"
            for name in names
            if _PART_NAME_PATTERN.fullmatch(name)
        ]
        return [path for path in paths if not latest.uses(path)]

    def _manifest_path(self, number: int) -> str:
        return f"{self.root}/_versions/{number % _MANIFEST_SLOTS}.json"
