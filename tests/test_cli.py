"""Tests for the command-line interface. The schemes and the profile are synthetic."""

from aidmatch.cli import main
from tests.odd_tables import HEADER

CATALOG = f"""{HEADER}
Widow Pension,Support for a widow,"12,000 a year",Aged 40 or more.,Pensions,widow,Central
Seed Grant,Seed for a farmer,Free seed,Income limit: 30000 a year.,Farming,farmer,Central
Tablet Scheme,Computers in schools,One tablet,Pupils only.,Schools,pupil,Central
"""


def test_csv_to_reports_end_to_end(spark, odd_dir, tmp_path, capsys):
    (tmp_path / "catalog.csv").write_text(CATALOG)
    storage_args = ["--storage", str(tmp_path / "storage")]
    main(["ingest", "--input", str(tmp_path / "catalog.csv"), *storage_args])
    main(["index", *storage_args])
    main(
        [
            "match",
            "--text",
            "I am a 45-year-old widow and farmer earning 50,000.",
            *storage_args,
        ]
    )
    report = capsys.readouterr().out
    assert "### Widow Pension\n**Analysis:** Eligible" in report
    assert (
        "### Seed Grant\n**Analysis:** Not eligible. The profile does not meet: income"
        in report
    )
    main(["match", "--profiles", f"{odd_dir}/profiles.parquet", *storage_args])
    assert spark.read.parquet(str(tmp_path / "storage" / "reports")).count() == 9
