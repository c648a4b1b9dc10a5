from __future__ import annotations

from flightfold.sources.lookups import read_airports_csv


def test_a_name_may_hold_a_line_break(spark, scratch_dir):
    with open(f"{scratch_dir}/airports.csv", "w") as f:
        f.write('iata_code,name,country_code\nJER,"Jersey\nAirport",JE\nWDH," Hosea ""Kutako""",NA\n')
    rows = read_airports_csv(spark, f"{scratch_dir}/airports.csv").orderBy("dim_pos").collect()
    assert [tuple(r) for r in rows] == [(0, "JER", "Jersey\nAirport", "JE"), (1, "WDH", ' Hosea "Kutako"', "NA")]
