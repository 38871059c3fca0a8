"""Test that the README example runs as written."""

from decimal import Decimal
from pathlib import Path

from tests.support import assert_same_rows


def test_readme_example(spark, tmp_path):
    rents_path = tmp_path / "rents.csv"
    rents_path.write_text("Post code;Rent\n01067;8,5\n123;n/a\n")
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    example = readme.split("```python\n")[1].split("```")[0]
    exec(example.replace('"rents.csv"', repr(str(rents_path))), {})
    assert_same_rows(
        spark.table("market.rents").select("postcode", "rent"),
        [("01067", Decimal("8.5")), ("123", None)],
    )
    assert_same_rows(
        spark.table("import_tmp.error_reports").select("bad_value"), [("123",)]
    )
