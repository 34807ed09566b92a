"""Label corrections, CSV text and versioned outputs on small tables made up for the test."""

import csv
import glob
import os

from folio.operators.quality import ledger_corrections
from tests.conftest import D, M, make_tables


def test_only_case_and_outer_white_space_are_corrected(spark):
    entry = lambda name, cls, unit, kind: (1, D("2020-01-01"), name, cls, unit, kind, M(1))
    ledger = [
        entry("Éa Fund ", "index", "shares", "buy"), entry(" CASH", "Index", "Dollars", "Buy "), entry("ea fund", "index", None, None),
        entry("TWIN", "index", "units", "sell"), entry("Éa Fund", None, "dollars", "buy"), entry("Éa Fund", "super", "dollars ", "note"),
    ]
    assets = [(n, None, None, None) for n in ("Éa Fund", "Éa Fund", "Twin", "twin")]
    t = make_tables(spark, ledger=ledger, asset_info=assets)
    got = {tuple(r)[2:6]: tuple(r)[7:] for r in ledger_corrections(t.ledger, t.asset_info).collect()}
    assert got == {
        ("Éa Fund ", "index", "shares", "buy"): ("Éa Fund", "index", "shares", "buy"),
        (" CASH", "Index", "Dollars", "Buy "): ("cash", "index", "dollars", "buy"),
        ("Éa Fund", "super", "dollars ", "note"): ("Éa Fund", "super", "dollars", "note"),
    }
