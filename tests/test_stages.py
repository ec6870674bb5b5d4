from pathlib import Path

from scorebook.plans import refresh
from scorebook.plans.stages import run_all_stages
from scorebook.plans.transform import transform_match_files
from scorebook.schemas import WAREHOUSE_TABLES
from scorebook.sources.database import Database
from tests.support import (
    make_document,
    make_download,
    make_page,
    read_stored_rows,
    to_tuples,
)


def read_csv_lines(csv_dir):
    files = Path(csv_dir).glob("*.csv")
    return sorted(line for file in files for line in file.read_text().splitlines()[1:])


def test_pipeline_incrementally_loads_pending_archives_into_reports(
    spark, tables, out_dir, monkeypatch
):
    pages = [
        make_page(
            1, "<a href=a.zip>JSON</a> <a href=b.zip>JSON</a> <a href=c.zip>JSON</a>"
        )
    ]
    wanted_archives = [{"file_name": "a.zip"}, {"file_name": "b.zip"}]
    # The malformed JSON document is synthetic test data.
    first_batch = {
        "1.json": make_document(4, 2),
        "m/2.json": make_document(1, batter='O"Dea, Jr'),
        "3.json": b"{",
    }
    downloads = [
        make_download(1, "a.zip", first_batch),
        make_download(2, "c.zip", {"9.json": make_document(6)}),
    ]
    original_flatten = refresh.flatten_members
    parsed_archive_ids = []

    def spy_flatten_members(members):
        parsed_archive_ids.append(set(to_tuples(members, "archive_id")))
        return original_flatten(members)

    def run_pipeline(**options):
        input_dir = tables(
            index_pages=pages, wanted_archives=wanted_archives, match_archives=downloads
        )
        run_log = {
            r[:2]: r[2]
            for r in to_tuples(run_all_stages(spark, input_dir, out_dir, **options))
        }
        assert None not in run_log.values()
        return run_log, to_tuples(
            read_stored_rows(f"{out_dir}/reports", "top_odi_batsmen")
        )

    monkeypatch.setattr(refresh, "flatten_members", spy_flatten_members)
    run_log, top_batters = run_pipeline()
    assert top_batters == [("Ann", 6), ('O"Dea, Jr', 1)]
    assert (run_log["acquire", "missing"], run_log["transform", "odi"]) == (1, 2)

    second_batch = {"4.json": make_document(3), "5.json": make_document(3, season=None)}
    downloads.append(make_download(3, "b.zip", second_batch))
    run_log, top_batters = run_pipeline(export_csv=True)
    assert top_batters == [("Ann", 9), ('O"Dea, Jr', 1)]
    assert (run_log["acquire", "unpacked"], run_log["load", "deliveries"]) == (2, 5)
    assert parsed_archive_ids == [{(1,)}, {(3,)}]

    transform_match_files(spark, f"{out_dir}/acquired", f"{out_dir}/rebuilt")
    for name in WAREHOUSE_TABLES:
        assert read_csv_lines(f"{out_dir}/csv/{name}.csv") == read_csv_lines(
            f"{out_dir}/rebuilt/{name}.csv"
        )


def test_pipeline_publishes_when_database_is_configured(
    spark, tables, tmp_path, configure
):
    database = Database.embedded(str(tmp_path / "database"))
    configure(
        {
            "spark.scorebook.jdbc.url": database.url,
            "spark.scorebook.jdbc.connections": "1",
        }
    )
    input_dir = tables(
        index_pages=[make_page(1, "<a href=a.zip>JSON</a>")],
        wanted_archives=[{"file_name": "a.zip"}],
        match_archives=[make_download(1, "a.zip", {"1.json": make_document(4, 2)})],
    )
    assert ("publish", "deliveries", 2) in to_tuples(run_all_stages(spark, input_dir))
    assert [database.count(spark, name) for name in WAREHOUSE_TABLES] == [0, 1, 0, 2]
