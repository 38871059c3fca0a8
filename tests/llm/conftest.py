"""Fixture that provides the test corpus as a dict of texts keyed by document ID."""

import pytest


@pytest.fixture(scope="session")
def texts(medium):
    return {row.doc_id: row.text for row in medium["documents"]}
