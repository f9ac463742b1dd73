"""Test that `.dta` exports limit both memory per Python worker and the number of workers."""

from tests.helpers import get_query_plan, rows
from wattpanel.sources import dta


def test_wide_export_limits_value_count_per_file(spark, tmp_path):
    string_exprs = [f"string(id % 7) AS c{i}" for i in range(59)]
    wide_df = spark.range(0, 9000, 1, 1).selectExpr("int(id) AS id", *string_exprs)
    dta.write_dta(wide_df, export_dir := f"{tmp_path}/wide.dta")
    assert max(n for _, n in rows(dta.read_manifest(spark, export_dir))) * 60 <= 500_000
    reloaded_df = dta.read_dta_export(spark, export_dir, {"id": "int", "c58": "string"})
    assert rows(reloaded_df) == [(n, str(n % 7)) for n in range(9000)]


def test_read_fetches_and_decodes_in_single_map_in_arrow(spark, tmp_path):
    dta.write_dta(
        spark.range(3).selectExpr("int(id) AS id"), export_dir := f"{tmp_path}/ids.dta"
    )
    reloaded_df = dta.read_dta_export(spark, export_dir, {"id": "int"})
    assert get_query_plan(reloaded_df).count(") MapInArrow") == 1
    assert rows(reloaded_df) == [(0,), (1,), (2,)]
