"""Tests that loads into a database or a restored store neither lose nor duplicate rows."""

from __future__ import annotations

import pytest

from railgauge.cli import main
from railgauge.jobs import recovery
from railgauge.sources.files import StoragePath
from railgauge.sources.warehouse import Warehouse
from tests.support import stopped_at


def test_restore_rejects_backup_interrupted_before_copying_load_progress(
    spark, awkward, tmp_path
):
    with stopped_at(StoragePath, "copy_to"):
        recovery.back_up_store(
            awkward, Warehouse.scratch(spark), str(tmp_path / "backups")
        )
    (incomplete_backup,) = (tmp_path / "backups").iterdir()
    with pytest.raises(FileNotFoundError):
        recovery.restore_store(
            spark, str(incomplete_backup), str(tmp_path / "restored")
        )
