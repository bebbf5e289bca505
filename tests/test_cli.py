"""Command-line job lookup."""

from __future__ import annotations

import pytest

from slant.__main__ import resolve
from slant.plans import incoming, models


def test_resolve_job_names():
    assert resolve("accuracy") is models.accuracy
    assert resolve("incoming.stream_score_incoming") is incoming.stream_score_incoming
    with pytest.raises(SystemExit):
        resolve("no_such_job")
    with pytest.raises(SystemExit):
        resolve("models._nb_confusion")
