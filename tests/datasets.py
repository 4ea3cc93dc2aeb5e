"""Where the test tables are: the folder TEST_DATA_DIR holds sf0.001, sf0.01, sf0.1 and odd."""

from __future__ import annotations

import os

import pytest


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is not available")
    return path
