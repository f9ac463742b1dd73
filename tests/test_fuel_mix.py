"""Tests for capacity totals by area and fuel source, using synthetic plant data."""

from tests.helpers import (
    make_capacity_filing,
    make_county_row,
    get_query_plan,
    rows,
    make_sheet,
    write_tables,
)
from wattpanel.plans.descriptives import fuel_mix_totals


def test_counts_each_plant_once_per_area_without_count_distinct(spark, tmp_path):
    counties = {"01001": "Ash", "01003": "Elm", "02001": "Oak"}
    locations = [
        ("North", "Ash"),
        ("North", "Ash"),
        ("North", "Elm"),
        ("South", "Oak"),
        ("x", "y"),
    ]
    plant_rows = [("1", *location) for location in locations] + [("2", "North", "Ash")]
    data_dir = write_tables(
        tmp_path,
        state_sheet=make_sheet(("01", "North", "01"), ("02", "South", "02")),
        county_sheet=make_sheet(
            *[make_county_row(*county) for county in counties.items()]
        ),
        plant_locations=[
            dict(zip(("plant_code", "state", "county"), row)) for row in plant_rows
        ],
        plant_capacity=[
            make_capacity_filing("1", 2010, coal="4"),
            make_capacity_filing("1.0", 2010, coal="6"),
            make_capacity_filing("2", 2010, coal="1"),
        ],
    )
    totals = fuel_mix_totals(spark, data_dir)
    assert "count(distinct" not in get_query_plan(totals)
    assert rows(totals.select("area", "total_mw", "n_plants")) == [
        ("01", 31.0, 2),
        ("01001", 21.0, 2),
        ("01003", 10.0, 1),
        ("02", 10.0, 1),
        ("02001", 10.0, 1),
        ("all", 41.0, 2),
    ]
