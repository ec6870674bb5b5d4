import pytest

from scorebook import cli
from scorebook.catalog import JOBS
from tests.support import ball, match, read_stored_rows

pytestmark = pytest.mark.usefixtures("shared_session")


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_help_lists_every_job_with_description():
    help_text = " ".join(cli.build_parser().format_help().split())
    assert all(f" {name} " in help_text for name in JOBS)
    assert "The batters with the most runs in ODIs." in help_text


def test_passes_options_to_job(tables, capsys):
    balls = [ball(batter="Ann", runs=4), ball(batter="Flo", runs=1)]
    input_dir = tables(odi_matches=[match("1")], deliveries=balls)
    assert cli.main(["top_odi_batsmen", input_dir, "--k", "1"]) == 0
    stdout = capsys.readouterr().out
    assert "Ann" in stdout and "Flo" not in stdout


def test_saves_result_of_parameterized_sql(empty_dir, tmp_path):
    arguments = ["--statement", "SELECT :n + 1 AS n", "--parameters", '{"n": 2}']
    cli.main(["sql_over_tables", empty_dir, *arguments, "--save", str(tmp_path)])
    assert read_stored_rows(tmp_path, "sql_over_tables_result") == [{"n": 3}]


def test_read_settings_flattens_nested_toml_tables(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        '[spark]\nspeculation = false\n[spark.scorebook.jdbc]\nurl = "jdbc:x"\n'
    )
    assert cli.read_settings(path) == {
        "spark.speculation": "false",
        "spark.scorebook.jdbc.url": "jdbc:x",
    }
