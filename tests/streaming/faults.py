"""Fault injection helpers for streaming jobs."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from topicworks.sources.folder import Folder


def crash_after_every_write(run_job):
    """Inject a crash after every committed write and restart the job until it completes."""
    original_commit = Folder.commit

    def commit_and_crash(*args):
        if original_commit(*args):
            raise OSError("staged crash")
        return False

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "commit", commit_and_crash)
        while True:
            try:
                return run_job()
            except (StreamingQueryException, OSError) as exc:
                if "staged crash" not in str(exc):
                    raise


def remove_last_commits(checkpoint_root):
    """Delete each checkpoint's latest commit to simulate a crash just before it was written."""
    for commits_dir in Path(checkpoint_root).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
