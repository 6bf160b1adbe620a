"""Commit markers that atomically record which completed output is current.

Markers are small, immutable, versioned JSON files. The highest version is the current one.
"""

import json
import uuid

from tourlake.sources.files import Folder


def latest_marker(root: Folder) -> dict | None:
    name = root.last_name("markers/*.json")
    return name and json.loads(root.read_text(f"markers/{name}"))


def add_marker(root: Folder, version: int, **content) -> None:
    """Commit a marker with an atomic rename. If two runs commit the same ``version``, the second fails."""
    temp_path = f"markers/{uuid.uuid4().hex}.draft"
    root.write_text(temp_path, json.dumps({"version": version, **content}, indent=1))
    if not root.move(temp_path, f"markers/{version:010d}.json"):
        raise FileExistsError(f"Another run has refreshed {root.path} meanwhile.")
