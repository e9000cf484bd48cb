import os

from tarmac.__main__ import main


def test_run_year_from_the_command_line(spark, sf0001, tmp_root, capsys):
    lake = os.path.join(tmp_root, "lake")
    code = main(["run-year", "--root", sf0001, "--lake", lake, "--year", "2014", "--run-time", "2020-01-01T00:00:00"])
    assert code == 0
    assert "run-year:" in capsys.readouterr().out
    for zone in ("stage", "analytics", "warehouse", "reports"):
        assert os.path.isdir(os.path.join(lake, zone))


def test_stage_to_analytics_from_the_command_line(spark, sf0001, tmp_root, capsys):
    lake = os.path.join(tmp_root, "lake")
    assert main(["stage-to-analytics", "--root", sf0001, "--lake", lake, "--run-date", "2015-01-01"]) == 0
    assert os.path.isdir(os.path.join(lake, "analytics", "flight_year=2015"))
