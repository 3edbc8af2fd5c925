"""Small document tables, made up for the tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session", autouse=True)
def package_on_workers(spark):
    from stockpulse.llm.workers import send_package
    send_package(spark)


@pytest.fixture()
def documents(spark):
    """Builds a documents table from (doc_id, text), with columns named like results."""
    def build(rows):
        return spark.createDataFrame(
            [(i, text, "en", None, len(text or ""), "x", "y") for i, text in rows],
            "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row string")
    return build
