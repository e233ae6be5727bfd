import os

from ledgerflow import catalog
from ledgerflow.__main__ import main


def test_catalog_names_every_query_once():
    names = [n for ns in catalog.NAMES.values() for n in ns]
    assert len(names) == len(set(names)) == len(catalog.queries()) == 75
