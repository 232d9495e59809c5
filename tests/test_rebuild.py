"""Tests for running, interrupting and restarting rebuilds from Python and the CLI."""

from __future__ import annotations
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import build_csv_records, make_rows, records
from tradehouse import cli
from tradehouse.model.feed import ITEM, SUBITEM
from tradehouse.model.star import SUBITEM_FACT
from tradehouse.operators import keys

COLUMNS = "operacion oficializacion aduana imponible_usd"
FILES = {
    "2025_ENERO_Nivel_Item.csv": build_csv_records(
        ITEM,
        make_rows(
            COLUMNS,
            ("IMPORTACION", "02/01/2025", "NORTE", "1.500.000,0"),
            ("IMPORTACION", "03/01/2025", "SUR\nDOS", "2,25"),
        ),
    ),
    "2025_ENERO.csv": build_csv_records(SUBITEM, [{"cantidad_subitem": "3"}] * 2),
    "2025_MAYO_Nivel_Item.csv": build_csv_records(
        ITEM, make_rows(COLUMNS, ("EXPORTACION", None, "ESTE", "4"))
    ),
}
FULL_LOAD_TOTALS = {
    "stg_item": (3, Decimal("1500006.25")),
    "fact_item": (3, Decimal("1500006.25")),
    "fact_subitem": (2, Decimal(6)),
    "dim_aduana": (4, None),
}


def test_cli_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, *args):
        cli.main([command, "--warehouse", str(tmp_path / "warehouse"), *map(str, args)])
        return capsys.readouterr().out

    bronze = tmp_path / "bronze"
    gold = tmp_path / "gold"
    script = tmp_path / "own.sql"
    bronze.mkdir()
    for name, content in FILES.items():
        (bronze / name).write_bytes(b"".join(content))
    script.write_text(
        """CREATE OR REPLACE TEMPORARY VIEW offices AS SELECT * FROM dw.vw_aduana_volumen;
        SELECT max_by(aduana, cif_usd), (SELECT count(*) FROM dw.fact_aduana_subitem)
        FROM offices"""
    )

    with pytest.raises(SystemExit, match="has no table"):
        run_cli("validate")
    output = run_cli("year", "--bronze", bronze, "--gold", gold).replace(" ", "")
    assert "|2025-01|1.50|" in output and "|2025_ENERO.csv|loaded|2|0|" in output
    assert len(list(gold.iterdir())) == 16
    with pytest.raises(SystemExit, match="holds none of"):
        run_cli("rebuild", "--bronze", bronze, "--months", "junio", "--no-silver")
    assert "|NORTE|2|" in run_cli("sql", script).replace(" ", "")
    run_cli("append", "--bronze", bronze, "mayo")
    assert run_cli("validate") == "All keys hold.\n"
    assert (
        run_cli("gold", "--gold", gold, "--tables", "dim_aduana")
        == "dim_aduana: 4 row(s)\n"
    )
