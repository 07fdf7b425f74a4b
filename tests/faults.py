"""Helpers for injecting commit failures into a job and capturing the rows it spools."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from costline.sources.versions import VersionedFolder
from costline.workspace import spool


@contextmanager
def stopped_at_commit(folder_name, committed=False):
    """Inject a failure just before or after the next commit to a folder and expect it to raise."""
    original_commit = VersionedFolder.commit

    def failing_commit(folder, *args, **kwargs):
        if not folder.root.endswith(folder_name):
            return original_commit(folder, *args, **kwargs)
        if committed:
            original_commit(folder, *args, **kwargs)
        raise OSError("simulated stop")

    with patch.object(VersionedFolder, "commit", failing_commit):
        with pytest.raises(Exception, match="simulated stop"):
            yield


@contextmanager
def watching_copies():
    """Capture the DataFrames of oversized groups that panels spool within this context."""
    spooled_dfs = []

    def recording_spool(df):
        spooled_dfs.append(df)
        return spool(df)

    with patch("costline.skew.panel.spool", recording_spool):
        yield spooled_dfs
