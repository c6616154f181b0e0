"""End-to-end CLI tests, from loading a text file to printing a report."""

import pytest

from casemart.cli import main
from casemart.model import AGE_TEXT, REGION
from tests.support import (
    EXAMPLE_ROWS,
    format_text_lines,
    collect_sorted_rows,
    write_parquet_extract,
    write_text,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def paths(spark, tmp_path_factory) -> dict[str, str]:
    root = tmp_path_factory.mktemp("cli")
    extract_path = write_text(
        root / "in" / "extract.csv", format_text_lines(EXAMPLE_ROWS)
    )
    assert main(["load", extract_path, str(root / "warehouse"), "--batch", "june"]) == 0
    assert main(["build", "mart", str(root / "warehouse")]) == 0
    return {
        "EXTRACT": extract_path,
        "FOLDER": str(root / "in"),
        "WAREHOUSE": str(root / "warehouse"),
    }


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["audit", "WAREHOUSE"], "reconciled:rows8of8"),
        (["load-files", "FOLDER", "WAREHOUSE", "--batch", "june"], "alreadyloaded"),
        (["history", "WAREHOUSE"], "|append|{june,0}|8|5|4|1|2|"),
        (
            ["report", "kpis", "WAREHOUSE", "--municipality", "serra"],
            "|SERRA|2|2|1|1|50.0|",
        ),
        (
            ["report", "months", "WAREHOUSE"],
            "||2020-06|2|1|\n||2020-12|1|2|\n||2021-01|2|3|",
        ),
        (["report", "dashboard", "WAREHOUSE"], "|kpi|fatality_pct||80.0|"),
        (
            ["report", "standard", "EXTRACT", "--raw", "--municipality", "serra"],
            "|SERRA|shape|columns||41.0|",
        ),
        (["report", "race", "EXTRACT", "--raw"], "|raca_cor|F|I|M|NãoInformado|m|"),
        (["mart", "WAREHOUSE", "anchieta"], "|ANCHIETA|kpi|total||3.0|"),
        (["analyse", "rollup", "WAREHOUSE"], "|0|*|*|*|5|5|3|2|60.0|"),
        (["check", "foreign-keys", "WAREHOUSE"], "|fk_tempo_notificacao|2|5|1|1|"),
        (["check", "dates", "EXTRACT"], "|7|unreadable_date|"),
        (["check", "headers", "FOLDER"], "|41|||true|"),
        (
            [
                "sql",
                "WAREHOUSE",
                "SELECT count(*) AS n FROM dim_localidade WHERE municipio = ?",
                "ANCHIETA",
            ],
            "|3|",
        ),
    ],
)
def test_commands(paths, capsys, command, expected):
    assert main([paths.get(arg, arg) for arg in command]) == 0
    assert expected in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["report", "standard", "NOWHERE"], "No warehouse found"),
        (["report", "standard", "NOWHERE", "--raw"], "No extract found"),
        (["run", "kpi_summary", "NOWHERE"], "No table stored_localidade found"),
    ],
)
def test_missing_input_exits_with_error_message(tmp_path, capsys, command, message):
    assert (
        main(
            [str(tmp_path / "nowhere") if arg == "NOWHERE" else arg for arg in command]
        )
        == 1
    )
    assert message in capsys.readouterr().err


def test_run_writes_result_to_parquet(spark, folders, tmp_path):
    assert (
        main(
            [
                "run",
                "table_shape",
                folders["awkward"],
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))[0] == (
        "",
        306,
        41,
    )


def test_watch_processes_landing_folder(warehouse, tmp_path):
    write_parquet_extract(tmp_path / "landing" / "1.parquet", EXAMPLE_ROWS)
    assert main(["watch", "kpis", str(tmp_path / "landing"), warehouse.root]) == 0
    assert collect_sorted_rows(
        warehouse.sql("SELECT sum(total) FROM municipality_kpis")
    ) == [(8,)]


def test_risk_score_uses_saved_model(paths, warehouse, capsys):
    assert main(["risk", "score", paths["EXTRACT"], warehouse.root]) == 1
    assert main(["risk", "train", paths["EXTRACT"], warehouse.root]) == 0
    assert main(["risk", "score", paths["EXTRACT"], warehouse.root]) == 0
    assert "|2|1|train|0." in capsys.readouterr().out.replace(" ", "")


def test_merge_summary_is_idempotent(paths, capsys):
    assert main(["build", "summary", paths["WAREHOUSE"]]) == 0
    for _ in range(2):
        assert (
            main(["merge-summary", paths["EXTRACT"], paths["WAREHOUSE"], "july"]) == 0
        )
        assert "|SERRA|2020-06|4|4|2|updated|" in capsys.readouterr().out.replace(
            " ", ""
        )


def test_load_applies_custom_rules_and_supports_corrections(
    warehouse, tmp_path, capsys
):
    case = {
        **EXAMPLE_ROWS[0],
        "data_notificacao": "4.3.2023",
        AGE_TEXT: "25 anos, 3 dias",
        "evolucao": None,
    }
    initial_path = write_text(tmp_path / "first.csv", format_text_lines([case]))
    correction_path = write_text(
        tmp_path / "later.csv", format_text_lines([{**case, "evolucao": "Cura"}])
    )
    date_format_args = ["--date-layout", "d.M.yyyy"]
    transfer_args = ["--transfer", "Serra,Central,2023-01-01"]

    assert (
        main(
            [
                "load",
                initial_path,
                warehouse.root,
                *date_format_args,
                *transfer_args,
                "--keep-identities",
            ]
        )
        == 0
    )
    assert (
        main(["correct", correction_path, warehouse.root, "tuesday", *date_format_args])
        == 0
    )
    assert (
        main(["backfill", warehouse.root])
        == main(["refresh-derived", warehouse.root])
        == 0
    )

    facts_df = warehouse.star().facts_with(REGION)
    assert collect_sorted_rows(
        facts_df, "fk_tempo_notificacao", REGION, "qtd_curados"
    ) == [(20230304, "CENTRAL", 1)]
    assert capsys.readouterr().out.endswith("no orphans\nrefreshed: nothing\n")
