"""Hand-worked cases, one per rule boundary. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from basinstar.operators import costs, emissions, filings, measures, prices, star, wells
from basinstar.sources.register_file import split_register_lines

CLEAN_SCHEMA = (
    "operator_id string, uwi string, date date, date_key int, product_type string, activity_type string, "
    "volume_brut double, volume_boe double"
)


def _register_line(display: str, mode: str = "FLOW", spud: str = "20100101", op: str = "A001", field: str = "1") -> bytes:
    fields = [""] * 24
    fields[0], fields[4], fields[11], fields[13], fields[14], fields[19], fields[20] = display, field, op, op, spud, mode, "PRODUCTION"
    return "\t".join(fields).encode("latin-1")


@pytest.mark.parametrize(
    "display,key,region,lat,lon,lon_corr",
    [
        ("00/01-01-001-01W4/0", "100010100101W400", "Sud", 49.001809, -110.129464, -110.002755),
        ("00/01-23-045-06W4/0", "100012304506W400", "Central", 52.866574, -110.835184, -110.745379),
        ("00/16-36-078-10W5/2", "100163607810W502", "Peace River", 55.772386, -115.538887, -115.391102),
        ("00/05-07-070-05W6/0", "100050707005W600", "Peace River", 55.012460, -118.608248, -118.753219),
    ],
)
def test_well_position(spark, display, key, region, lat, lon, lon_corr):
    lines = spark.createDataFrame([(0, _register_line(display))], "line_no long, line binary")
    row = wells.well_positions(split_register_lines(lines)).first()
    assert row["uwi"] == key and row["region"] == region
    assert math.isclose(row["latitude"], lat, abs_tol=1e-6)
    assert math.isclose(row["longitude"], lon, abs_tol=1e-6)
    assert math.isclose(row["longitude_corrected"], lon_corr, abs_tol=1e-6)


def test_bad_display_ids_are_dropped(spark):
    ids = ["AA/01-01-001-01W4/0", "00/01-01-001-01W4/123", "00/01-01-001-01W7/0", "00/01-01-001-01W2/0", "00/01-01-001-01W4/0"]
    lines = spark.createDataFrame([(i, _register_line(d)) for i, d in enumerate(ids)], "line_no long, line binary")
    ops = spark.createDataFrame([(1, "A001", "Op A")], "row_no long, ba_code string, ba_name string")
    flds = spark.createDataFrame([(1, "1", "Field one")], "row_no long, field_code string, field_name string")
    reg = wells.well_register(lines, ops, flds).collect()
    assert [r["uwi"] for r in reg] == ["100010100101W400"]
    assert reg[0]["operator_name"] == "Op A" and reg[0]["field"] == "Field one"


def test_region_boundaries(spark):
    cases = [("W4", 30, "Sud"), ("W4", 31, "Central"), ("W4", 55, "Central"), ("W4", 56, "Nord"), ("W5", 77, "Nord"), ("W5", 78, "Peace River")]
    df = spark.createDataFrame([(m, t) for m, t, _ in cases], "meridian string, township int")
    got = [r[0] for r in df.select(wells.classify_region(F.col("meridian"), F.col("township"))).collect()]
    assert got == [r for _, _, r in cases]


def test_status_and_spud_rules(spark):
    df = spark.createDataFrame([("PUMP", "00000000"), ("J&A", "20230230"), ("N/A", "18830101"), ("TEST", "19000101"), ("", "")], "m string, s string")
    rows = df.select(wells.normalise_status(F.col("m")).alias("st"), wells.clean_spud_date(F.col("s")).alias("sp")).collect()
    assert [r["st"] for r in rows] == ["ACTIVE", "ABANDONED", None, "TEST", ""]
    assert [r["sp"] for r in rows] == [None, None, None, dt.date(1900, 1, 1), None]


def test_register_line_shapes(spark):
    short = "\t".join(["00/01-01-001-01W4/0"] + [""] * 18).encode("latin-1")
    long_ = "\t".join(["00/02-01-001-01W4/0"] + [""] * 24).encode("latin-1")
    fields = [""] * 24
    fields[0], fields[3] = " 00/03-01-001-01W4/0 ", 'ÉVARIC "ARBRE  é '
    accented = "\t".join(fields).encode("latin-1")
    lines = spark.createDataFrame([(0, short), (1, long_), (2, accented)], "line_no long, line binary")
    split = split_register_lines(lines).orderBy("line_no").collect()
    assert [r["n_fields"] for r in split] == [19, 25, 24]
    assert split[0]["scheme_sub_type"] == ""
    assert split[2]["well_name"] == 'ÉVARIC "ARBRE  é' and split[2]["uwi_display"] == "00/03-01-001-01W4/0"


def test_later_register_line_wins(spark):
    lines = spark.createDataFrame(
        [(0, _register_line("00/01-01-001-01W4/0", mode="FLOW")), (1, _register_line("00/01-01-001-01W4/0", mode="SUSP"))],
        "line_no long, line binary",
    )
    ops = spark.createDataFrame([(1, "A001", "Op A")], "row_no long, ba_code string, ba_name string")
    flds = spark.createDataFrame([(1, "1", "F")], "row_no long, field_code string, field_name string")
    assert wells.well_register(lines, ops, flds).first()["status"] == "SUSPENDED"


def test_volume_parsing_keeps_only_valid(spark):
    raw = spark.createDataFrame(
        [("2025-01", "2025-01", "A001", "100010100101W400", "PROD", "OIL", v, None) for v in ("***", "-5", "NaN", "0", "1.05E+3")],
        "file_month string, production_month string, operator_baid string, from_to_id_identifier string, "
        "activity_id string, product_id string, volume string, received_at timestamp_ntz",
    )
    clean = filings.clean_filings(raw, dt.date(2025, 3, 15)).collect()
    assert sorted(r["volume_brut"] for r in clean) == [0.0, 1050.0]


def test_window_months():
    months = filings.window_months(dt.date(2026, 8, 15))
    assert len(months) == 24 and months[0] == "2024-07" and months[-1] == "2026-06"


def test_interpolation_and_carry(spark):
    vals = [None, 10.0, None, None, 16.0, None]
    carry_vals = [None, 2.0, None, 3.0, None, None]
    grid = spark.createDataFrame([(i, v, c) for i, (v, c) in enumerate(zip(vals, carry_vals))], "_idx int, v double, c double")
    rows = grid.select("_idx", prices.interpolate_linear("v").alias("i"), prices.carry("c").alias("k")).orderBy("_idx").collect()
    assert [r["i"] for r in rows] == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]
    assert [r["k"] for r in rows] == [2.0, 2.0, 2.0, 3.0, 3.0, 3.0]


def _one_month(spark):
    """The worked January 2025 example: two wells, two facilities, WCS 60 USD, FX 1.40, gas 2.00 CAD/GJ."""
    rows = [
        ("A001", "100010100101W400", "OIL", "PROD", 100.0),
        ("A001", "100010100101W400", "GAS", "PROD", 200.0),
        ("A001", "100012304506W400", "OIL", "PROD", 100.0),
        ("A001", "100010100101W400", "WATER", "PROD", 50.0),
        ("A001", "100010100101W400", "GAS", "VENT", 1.0),
        ("A001", "0012345", "GAS", "FUEL", 10.0),
        ("M001", "0099999", "GAS", "FLARE", 5.0),
    ]
    d = dt.date(2025, 1, 1)
    typed = spark.createDataFrame(
        [(o, u, d, 202501, p, a, v, None) for o, u, p, a, v in rows], CLEAN_SCHEMA
    )
    clean = filings.with_boe(typed.drop("volume_boe")).select(*filings.CLEAN_COLUMNS)
    register = spark.createDataFrame(
        [("100010100101W400", "Sud", dt.date(2010, 1, 1)), ("100012304506W400", "Central", dt.date(2010, 1, 1))],
        "uwi string, region string, spud_date date",
    )
    for c in ("operator_name", "area", "field", "well_type", "status"):
        register = register.withColumn(c, F.lit(None).cast("string"))
    register = register.withColumn("latitude", F.lit(50.0)).withColumn("longitude", F.lit(-112.0))
    price = spark.createDataFrame([(202501, d, 75.0, 60.0, 1.40, 84.0, 2.00, False)],
                                  "date_key int, date date, wti_usd double, wcs_usd double, taux_usdcad double, wcs_cad double, gaz_cad_gj double, gaz_prix_reporte boolean")
    incidents = spark.createDataFrame([], "uwi string, production_month string, product_type string")
    vols = filings.monthly_volumes(clean)
    cost = costs.well_costs(vols, register, incidents)
    lines = emissions.emitting_lines(clean)
    emis = emissions.well_emissions(lines, filings.operator_well_volumes(clean))
    fact = star.fact_production(clean, price, cost, emis)
    dim = star.dim_well(register, clean)
    return clean, cost, emis, fact, dim, lines


def test_worked_month_production_fact(spark):
    _, _, _, fact, _, _ = _one_month(spark)
    got = {(r["uwi"], r["product_type"]): r for r in fact.collect()}
    assert len(got) == 3
    expect = {
        ("100010100101W400", "OIL"): (629.0, 52836.00, 14467.00, 4.955745, 1806.0),
        ("100010100101W400", "GAS"): (1177.0, 14924.36, 8121.30, 9.273309, 1806.0),
        ("100012304506W400", "OIL"): (629.0, 52836.00, 14467.00, 4.949339, 629.0),
    }
    for k, (boe, rev, opex, co2, cum) in expect.items():
        r = got[k]
        assert math.isclose(r["volume_boe"], boe, rel_tol=1e-9)
        assert math.isclose(r["revenu_estime_cad"], rev, abs_tol=0.005)
        assert math.isclose(r["opex_cad"], opex, abs_tol=0.005)
        assert math.isclose(r["co2_tonnes"], co2, abs_tol=1e-6)
        assert math.isclose(r["production_cumulative_boe"], cum, rel_tol=1e-9)


def test_worked_month_emission_totals(spark):
    clean, cost, emis, fact, dim, lines = _one_month(spark)
    un = {r["uwi"]: r for r in emis.where(F.length("uwi") != 16).collect()}
    assert math.isclose(un["0099999"]["co2_tonnes"], 9.3884, abs_tol=1e-6)
    assert math.isclose(un["0099999"]["ch4_tonnes"], 0.054272, abs_tol=1e-6)
    scope = star.fact_emissions_scope(emis, dim).agg(F.sum("co2_tonnes")).first()[0]
    kpis = star.fact_monthly_kpis(fact, cost, emis, dim).agg(F.sum("co2_tonnes")).first()[0]
    prod = fact.agg(F.sum("co2_tonnes")).first()[0]
    assert math.isclose(scope, 28.566793, abs_tol=1e-6)
    assert math.isclose(kpis, 19.178393, abs_tol=1e-6)
    assert math.isclose(prod, 19.178393, abs_tol=1e-6)
    declared = lines.agg(F.sum(emissions.co2e(F.col("co2_tonnes"), F.col("ch4_tonnes")))).first()[0]
    assert math.isclose(emis.agg(F.sum("co2eq_total")).first()[0], declared, rel_tol=1e-12)


def test_allocation_conserves_mass_per_operator(spark):
    clean, _, _, _, _, lines = _one_month(spark)
    alloc = emissions.allocate_facility_emissions(lines, filings.operator_well_volumes(clean))
    fac = emissions.facility_totals(lines)
    joined = alloc.groupBy("operator_id", "date_key").agg(F.sum("co2_tonnes").alias("a")).join(fac, ["operator_id", "date_key"])
    for r in joined.collect():
        assert math.isclose(r["a"], r["fac_co2"], rel_tol=1e-12)


def test_fact_keeps_row_count(spark):
    clean, _, _, fact, _, _ = _one_month(spark)
    assert fact.count() == filings.marketed(clean).count()


def test_moving_average_skips_empty_months(spark):
    monthly = spark.createDataFrame([(202501, 10.0), (202503, 20.0)], "date_key int, production_boe double")
    cal = spark.createDataFrame([(202501,), (202502,), (202503,)], "date_key int")
    rows = {r["date_key"]: r for r in measures.moving_average_3(monthly, cal, []).collect()}
    assert rows[202503]["ma3"] == 15.0 and rows[202502]["production_boe"] is None and rows[202502]["ma3"] == 10.0


def test_variability_is_population(spark):
    rows = spark.createDataFrame([(202501, 1.0), (202502, 2.0), (202503, 4.0)], "date_key int, volume_boe double")
    r = measures.production_variability(rows, []).first()
    assert math.isclose(r["monthly_stddev"], 1.247219, abs_tol=1e-6) and math.isclose(r["cv"], 0.534522, abs_tol=1e-6)


def test_dense_revenue_rank(spark):
    fact = spark.createDataFrame([("a", 9.0), ("b", 9.0), ("c", 5.0), ("d", None)], "uwi string, revenu_estime_cad double")
    dim = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "uwi string")
    got = {r["uwi"]: r["rank"] for r in measures.well_revenue_rank(fact, dim).collect()}
    assert got == {"a": 1, "b": 1, "c": 2, "d": 0, "e": 0}


def test_gas_factor_mutation_fires(spark):
    clean, *_ = _one_month(spark)
    from basinstar.operators.quality import check_boe_factor

    assert check_boe_factor(clean).count() == 0
    broken = clean.withColumn("volume_boe", F.when(F.col("product_type") == "GAS", F.col("volume_boe") / 1000).otherwise(F.col("volume_boe")))
    assert [r["product_type"] for r in check_boe_factor(broken).collect()] == ["GAS"]


def test_zero_gas_price_mutation_fires(spark):
    _, _, _, fact, _, _ = _one_month(spark)
    from basinstar.operators.quality import check_revenue_coverage

    assert check_revenue_coverage(fact).count() == 0
    broken = fact.withColumn("revenu_estime_cad", F.when(F.col("product_type") == "GAS", F.lit(0.0)).otherwise(F.col("revenu_estime_cad")))
    assert [r["product_type"] for r in check_revenue_coverage(broken).collect()] == ["GAS"]


def test_corrected_longitude_option(spark):
    lines = spark.createDataFrame([(0, _register_line("00/01-01-001-01W4/0"))], "line_no long, line binary")
    ops = spark.createDataFrame([(1, "A001", "Op A")], "row_no long, ba_code string, ba_name string")
    flds = spark.createDataFrame([(1, "1", "F")], "row_no long, field_code string, field_name string")
    assert math.isclose(wells.well_register(lines, ops, flds).first()["longitude"], -110.129464, abs_tol=1e-6)
    assert math.isclose(wells.well_register(lines, ops, flds, corrected=True).first()["longitude"], -110.002755, abs_tol=1e-6)


def test_positive_only_fact_matches_cost_universe(spark):
    clean, cost, emis, _, _, _ = _one_month(spark)
    zero = clean.limit(1).withColumn("volume_brut", F.lit(0.0)).withColumn("volume_boe", F.lit(0.0)).withColumn("uwi", F.lit("100099999999W400"))
    with_zero = clean.unionByName(zero)
    price = spark.createDataFrame([(202501, 84.0, 2.0)], "date_key int, wcs_cad double, gaz_cad_gj double")
    from basinstar.operators.quality import check_shared_universe

    strict = star.fact_production(with_zero, price, cost, emis)
    assert [r["side"] for r in check_shared_universe(cost, strict).collect()] == ["production_only"]
    relaxed = star.fact_production(with_zero, price, cost, emis, positive_only=True)
    assert check_shared_universe(cost, relaxed).count() == 0


def test_price_grid_without_dated_lines_is_the_window(spark):
    empty = spark.createDataFrame([], CLEAN_SCHEMA)
    grid = filings.reporting_grid(empty, dt.date(2026, 8, 15)).orderBy("date").collect()
    assert len(grid) == 24 and grid[0]["date_key"] == 202407 and grid[-1]["date_key"] == 202606
    assert all(r["in_file_window"] for r in grid)


def test_price_grid_extends_to_prior_period_adjustments(spark):
    rows = spark.createDataFrame(
        [("A001", "100010100101W400", dt.date(2024, 3, 1), 202403, "OIL", "PROD", 1.0, 6.29),
         ("A001", "100010100101W400", dt.date(2024, 8, 1), 202408, "OIL", "PROD", 1.0, 6.29)],
        CLEAN_SCHEMA,
    )
    grid = filings.reporting_grid(rows, dt.date(2026, 8, 15)).orderBy("date").collect()
    assert [r["date_key"] for r in grid] == [202403, 202404, 202405, 202406, 202407, 202408]
    assert [r["in_file_window"] for r in grid] == [False, False, False, False, True, True]


def test_profile_counts_distinct_values_of_stored_clean_lines(spark):
    rows = [("A", "w1", dt.date(2026, 1, 1), 202601, "GAS", "PROD", 1.0), ("B", "w1", None, None, "GAS", "PROD", 2.0), (None, "w2", None, None, "GAS", "PROD", -1.0)]
    typed = spark.createDataFrame(rows, "operator_id string, uwi string, date date, date_key int, product_type string, activity_type string, volume_brut double")
    profile = dict(tuple(r) for r in filings.profile_filings(typed).collect())
    assert profile["raw_rows"] == 3 and profile["clean_distinct_ids"] == 1 and profile["clean_distinct_operators"] == 2
    assert dict(tuple(r) for r in filings.profile_filings(typed, filings.filter_filings(typed)).collect()) == profile
