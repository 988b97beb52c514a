"""Shared fixtures for testing jobs against the sample corpus."""

import os

import pytest

from tests.llm.support import Corpus
from transitloom.llm.signature_forest import SignatureForest


@pytest.fixture(scope="session")
def corpus():
    return Corpus(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def scattered(settings):
    """Make small inputs run like large ones, with many tasks, multiple Arrow batches and shuffle joins."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
        }
    )


@pytest.fixture
def tree_blocks(monkeypatch):
    """Record the number of sets in each block shuffled to a signature tree during a test."""
    block_sizes = []
    original_traverse = SignatureForest._traverse

    def traverse_spy(forest, blocks, spanning):
        block_sizes.extend(
            row["count"] for row in blocks.groupBy("room", "block").count().collect()
        )
        return original_traverse(forest, blocks, spanning)

    monkeypatch.setattr(SignatureForest, "_traverse", traverse_spy)
    return block_sizes
