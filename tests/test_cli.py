"""End-to-end tests for the CLI commands."""

import inspect
import uuid
from datetime import datetime

import pytest

from cartledger.cli import VIEWS, main
from cartledger.jobs import ANALYSES, MERGES, run_job
from tests.support import (
    DAY_1,
    DAY_2,
    csv_text,
    json_text,
    write_landing_files,
    listing,
    sale,
    get_data_file_mtimes,
    write_data_folder,
)


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Return a helper that runs a CLI command as if in a new session and returns its stdout."""

    def run(*args) -> str:
        common_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--database",
            f"d{uuid.uuid4().hex}",
        ]
        main([str(arg) for arg in (*common_args, *args)])
        return capsys.readouterr().out

    return run


@pytest.fixture
def folders(tmp_path) -> tuple[str, str]:
    sales_files = {
        f"{DAY_1}/a.json": json_text(sale("first", price=12), sale("first", price=12)),
        f"{DAY_2}/b.json": json_text(sale("second", price=5)),
    }
    catalog_files = {f"{DAY_1}/a.csv": csv_text(listing())}
    return write_landing_files(tmp_path / "sales", sales_files), write_landing_files(
        tmp_path / "catalog", catalog_files
    )


def test_validate_writes_no_data(command, folders, tmp_path):
    assert command("validate", "transactions", folders[0]).count("accepted") == 2
    assert get_data_file_mtimes(str(tmp_path / "warehouse")) == {}


def test_follow_updates_views_incrementally(command, folders, tmp_path):
    follow_args = "follow", tmp_path / "checkpoint", "--views", *VIEWS
    command(*follow_args)
    command("ingest", "transactions", folders[0])
    assert "|C          |2          |17.0   |" in command(*follow_args)

    # The second line is intentionally malformed.
    texts = [json_text(sale("third"), lines=True), "{"]
    lines = [
        (line_id, datetime(2024, 7, 5), text) for line_id, text in enumerate(texts)
    ]
    output = command(
        "ingest-lines", write_data_folder(tmp_path, transaction_lines=lines)
    )
    assert output == "Accepted 1 lines, refused 1 and skipped 0.\n"
    command("ingest", "catalog", folders[1])

    output = command(*follow_args)
    assert "|C          |3          |27.0   |" in output
    assert f"|{DAY_1}|K       |22.0   |" in output


def test_load_export_prints_reports(command, folders):
    paths = f"{folders[0]}/{DAY_1}/a.json", f"{folders[1]}/{DAY_1}/a.csv"
    assert "|K       |12.0   |" in command("load-export", *paths, DAY_2)


def test_load_due_exits_on_missing_delivery(command, folders):
    assert "|K       |12.0   |" in command("load-due", *folders, DAY_1)
    with pytest.raises(
        SystemExit, match=f"No delivery has come for catalog on {DAY_2}"
    ):
        command("load-due", *folders, DAY_2)


def test_missing_folder_exits_with_clear_error(command, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        command("ingest", "catalog", tmp_path / "nowhere")


def test_run_job_resolves_required_params_from_warehouse(warehouse):
    def get_required_params(job) -> tuple[str, ...]:
        parameters = inspect.signature(job).parameters.values()
        return tuple(p.name for p in parameters if p.default is p.empty)

    job_by_signature = {
        get_required_params(job): job
        for job in reversed([*(ANALYSES | MERGES).values()])
    }
    for job in job_by_signature.values():
        assert run_job(job, warehouse).isEmpty()
