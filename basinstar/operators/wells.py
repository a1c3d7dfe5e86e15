"""Well register: land-grid parsing, geocoding, naming and deduplication.

A register line's display id ``EE/LL-SS-TTT-RRMD/E`` gives the 16-character
well key used by the filings and the well's position on the land grid:
sections fill a 6x6 grid and legal subdivisions (LSDs) a 4x4 grid, both
numbered in a serpentine from the south-east corner. The position is the
centre of the LSD; everything is column arithmetic, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinstar import config as C
from basinstar.functions.scalars import scalar_columns
from basinstar.functions.text import zero_fill
from basinstar.sources.code_lists import field_lookup, operator_lookup
from basinstar.sources.register_file import readable_lines, split_register_lines

REGISTER_COLUMNS = (
    "uwi", "operator_name", "area", "region", "field", "well_type", "status", "spud_date", "latitude", "longitude",
)


def _map_lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(m, key)


def parse_display_id(lines: DataFrame) -> DataFrame:
    """Keep lines whose display id parses; add its parts and the 16-character ``uwi``.

    The event number is zero-filled to two characters without truncation, so
    a three-digit event yields a 17-character key that validation rejects.
    """
    pat = C.WELL_DISPLAY_PATTERN
    d = F.col("uwi_display")
    g = {name: F.regexp_extract(d, pat, i) for i, name in enumerate(
        ("exc", "lsd_s", "sec_s", "twp_s", "rge_s", "meridian", "event"), start=1)}
    uwi = F.concat(F.lit("1"), g["exc"], g["lsd_s"], g["sec_s"], g["twp_s"], g["rge_s"], g["meridian"], zero_fill(g["event"], 2))
    return lines.where(d.rlike(pat)).select(
        "*",
        uwi.alias("uwi"),
        g["meridian"].alias("meridian"),
        g["twp_s"].try_cast("int").alias("township"),
        g["rge_s"].try_cast("int").alias("range"),
        g["sec_s"].try_cast("int").alias("section"),
        g["lsd_s"].try_cast("int").alias("lsd"),
    )


def _grid_row(i: Column, n: int) -> Column:
    return F.floor(i / F.lit(n))


def _grid_col(i: Column, n: int) -> Column:
    r = _grid_row(i, n)
    m = F.pmod(i, F.lit(n))
    return F.when(F.pmod(r, F.lit(2)) == 0, F.lit(n - 1) - m).otherwise(m)


def geocode(df: DataFrame) -> DataFrame:
    """Add ``latitude``, ``longitude`` and ``longitude_corrected`` at the LSD centre.

    ``longitude`` measures the in-township column as a distance from the east
    edge although it is counted from the west, which mirrors a well inside
    its township; it is kept for compatibility with published coordinates.
    ``longitude_corrected`` uses the mirrored column. Unknown meridians give
    null longitudes.
    """
    s = F.col("section") - 1
    lsd = F.col("lsd") - 1
    north = (_grid_row(s, 6) + (_grid_row(lsd, 4) + 0.5) / 4) / 6
    west = (_grid_col(s, 6) + (_grid_col(lsd, 4) + 0.5) / 4) / 6
    lat = F.lit(C.BASE_LATITUDE) + (F.col("township") - 1 + north) * F.lit(C.TOWNSHIP_MILES) / F.lit(C.MILES_PER_DEGREE_LATITUDE)
    base = _map_lookup(C.MERIDIAN_BASE_LONGITUDE, F.col("meridian"))
    scale = F.lit(C.TOWNSHIP_MILES) / (F.lit(C.MILES_PER_DEGREE_LONGITUDE_AT_EQUATOR) * F.cos(F.radians(lat)))
    return df.select(
        "*",
        lat.alias("latitude"),
        (base - (F.col("range") - 1 + west) * scale).alias("longitude"),
        (base - (F.col("range") - 1 + (F.lit(1.0) - west)) * scale).alias("longitude_corrected"),
    )


def classify_region(meridian: Column, township: Column) -> Column:
    """Peace River (W6, or W5 from township 78), then Nord, Central, Sud by township."""
    return (
        F.when((meridian == "W6") | ((meridian == "W5") & (township >= C.PEACE_RIVER_W5_MIN_TOWNSHIP)), C.REGION_PEACE_RIVER)
        .when(township >= C.NORD_MIN_TOWNSHIP, C.REGION_NORD)
        .when(township >= C.CENTRAL_MIN_TOWNSHIP, C.REGION_CENTRAL)
        .otherwise(C.REGION_SUD)
    )


def classify_area(meridian: Column) -> Column:
    return F.coalesce(_map_lookup(C.AREA_BY_MERIDIAN, meridian), F.lit(C.UNKNOWN_AREA))


def normalise_status(mode: Column) -> Column:
    """ACTIVE, SUSPENDED or ABANDONED; ``N/A`` is null; other codes pass through, empty included."""
    return F.coalesce(_map_lookup(C.STATUS_BY_MODE, mode), F.nullif(mode, F.lit(C.MISSING_TEXT)))


def clean_spud_date(text: Column) -> Column:
    """``yyyyMMdd`` to a date; invalid dates and dates before 1900 are null."""
    d = F.try_to_date(text, "yyyyMMdd")
    return F.when(d >= F.lit(C.MIN_SPUD_DATE), d)


def well_positions(split: DataFrame) -> DataFrame:
    """One row per parsed well key with its grid parts, coordinates, region and area."""
    parsed = geocode(parse_display_id(readable_lines(split)))
    cols = ("uwi", "meridian", "township", "range", "section", "lsd", "latitude", "longitude", "longitude_corrected")
    return (
        parsed.select(*cols)
        .dropDuplicates(["uwi"])
        .select(
            *cols,
            classify_region(F.col("meridian"), F.col("township")).alias("region"),
            classify_area(F.col("meridian")).alias("area"),
        )
    )


def resolve_names(lines: DataFrame, operators: DataFrame, fields: DataFrame) -> DataFrame:
    """Add ``operator_name`` and ``field`` from the code lists.

    The operator is named by the first four characters of the operator code
    when it has at least four, otherwise by the first four of the licensee
    code.
    """
    ops = operator_lookup(operators)
    flds = field_lookup(fields)
    op4 = F.when(F.length("operator_code") >= C.OPERATOR_CODE_LENGTH, F.substring("operator_code", 1, C.OPERATOR_CODE_LENGTH))
    lic4 = F.substring("licensee_code", 1, C.OPERATOR_CODE_LENGTH)
    fcode = zero_fill(F.col("field_code"), C.FIELD_CODE_WIDTH)
    return (
        lines.withColumn("_op4", op4)
        .withColumn("_lic4", lic4)
        .withColumn("_fcode", fcode)
        .join(ops.select(F.col("code").alias("_op4"), F.col("name").alias("_op_name")), "_op4", "left")
        .join(ops.select(F.col("code").alias("_lic4"), F.col("name").alias("_lic_name")), "_lic4", "left")
        .join(flds.select(F.col("code").alias("_fcode"), F.col("name").alias("field")), "_fcode", "left")
        .withColumn("operator_name", F.coalesce("_op_name", "_lic_name"))
        .drop("_op4", "_lic4", "_fcode", "_op_name", "_lic_name")
    )


def register_rows(split: DataFrame, operators: DataFrame, fields: DataFrame, corrected: bool = False) -> DataFrame:
    """Parsed, named, geocoded and validated register lines, before deduplication.

    ``corrected=True`` places wells with the mirrored in-township column
    (``longitude_corrected`` of :func:`geocode`); the default keeps the
    published coordinates.
    """
    parsed = geocode(parse_display_id(readable_lines(split)))
    named = resolve_names(parsed, operators, fields)
    lat_lo, lat_hi = C.LATITUDE_BOUNDS
    lon_lo, lon_hi = C.LONGITUDE_BOUNDS
    return named.select(
        "line_no",
        "uwi",
        "operator_name",
        classify_area(F.col("meridian")).alias("area"),
        classify_region(F.col("meridian"), F.col("township")).alias("region"),
        "field",
        F.nullif(F.col("type_short_desc"), F.lit(C.MISSING_TEXT)).alias("well_type"),
        normalise_status(F.col("mode_short_desc")).alias("status"),
        clean_spud_date(F.col("fin_drl_date")).alias("spud_date"),
        "latitude",
        F.col("longitude_corrected" if corrected else "longitude").alias("longitude"),
    ).where(
        F.col("uwi").rlike(C.WELL_KEY_PATTERN)
        & F.col("latitude").between(lat_lo, lat_hi)
        & F.col("longitude").between(lon_lo, lon_hi)
    )


def latest_per_well(rows: DataFrame) -> DataFrame:
    """One row per ``uwi``: the latest line in file order.

    ``max_by`` is an ordinary aggregate with a partial (map-side) step, so a
    well repeated on many lines never gathers in a single task.
    """
    attrs = [c for c in REGISTER_COLUMNS if c != "uwi"]
    return (
        rows.groupBy("uwi")
        .agg(F.max_by(F.struct(*attrs), F.col("line_no")).alias("w"))
        .select("uwi", *[F.col(f"w.{c}").alias(c) for c in attrs])
    )


def well_register(register_lines: DataFrame, operators: DataFrame, fields: DataFrame, corrected: bool = False) -> DataFrame:
    """The geocoded, named, deduplicated register keyed by the 16-character well key."""
    return latest_per_well(register_rows(split_register_lines(register_lines), operators, fields, corrected))


def key_coverage(clean: DataFrame, register: DataFrame) -> DataFrame:
    """Distinct filed ids, register ids, ids in common and coverage percentage.

    Every filed id counts, facility codes included, compared exactly.
    """
    sides = clean.select("uwi", F.lit(True).alias("_filed"), F.lit(False).alias("_known")).unionByName(
        register.select("uwi", F.lit(False).alias("_filed"), F.lit(True).alias("_known"))
    )
    # Joining the two sides would compare every filing line; an aggregate keeps one row per id in each task.
    ids = sides.groupBy("uwi").agg(F.max("_filed").alias("_filed"), F.max("_known").alias("_known"))
    filed = F.col("_filed") & F.col("uwi").isNotNull()
    counts = ids.agg(
        F.count_if(filed).alias("filed_ids"),
        F.count_if("_known").alias("register_ids"),
        F.count_if(filed & F.col("_known")).alias("common_ids"),
    )
    pct = F.when(F.col("filed_ids") > 0, F.lit(100.0) * F.col("common_ids") / F.col("filed_ids")).otherwise(F.lit(0.0))
    return counts.select(
        "filed_ids", "register_ids", "common_ids",
        pct.alias("coverage_pct"),
        (pct < C.KEY_COVERAGE_WARN_PCT).alias("warning"),
    )


def profile_register(split: DataFrame, register: DataFrame) -> DataFrame:
    """Lines read and rejected, fill rates and ranges of the register, as ``metric, value`` rows."""
    readable = readable_lines(split)
    lines = readable.agg(
        F.count(F.lit(1)).cast("double").alias("lines_read"),
        F.count_if(~F.coalesce(F.col("uwi_display").rlike(C.WELL_DISPLAY_PATTERN), F.lit(False))).cast("double").alias("ids_rejected"),
    )
    spud_num = (F.year("spud_date") * 10000 + F.month("spud_date") * 100 + F.dayofmonth("spud_date")).cast("double")
    n = F.count(F.lit(1))

    def fill(c: str) -> Column:
        return F.when(n > 0, F.count(c) / n)

    wells = register.agg(
        n.cast("double").alias("wells"),
        fill("operator_name").alias("fill_operator_name"),
        fill("field").alias("fill_field"),
        fill("status").alias("fill_status"),
        fill("spud_date").alias("fill_spud_date"),
        F.min(spud_num).alias("spud_min"),
        F.max(spud_num).alias("spud_max"),
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
    )
    names = ["lines_read", "ids_rejected", "wells", "fill_operator_name", "fill_field", "fill_status",
             "fill_spud_date", "spud_min", "spud_max", "lat_min", "lat_max", "lon_min", "lon_max"]
    both = lines.select("*", *scalar_columns(wells))
    return both.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names])).alias("m")
    ).select("m.metric", "m.value")


def wells_by_region(register: DataFrame) -> DataFrame:
    return register.groupBy("region").agg(F.count(F.lit(1)).alias("wells")).orderBy(
        F.desc("wells"), F.asc_nulls_last("region")
    )


def upsert_wells(stored: DataFrame, delivery_rows: DataFrame) -> DataFrame:
    """Merge a delivery's register rows into a stored register by ``uwi``.

    A well in the delivery replaces the stored row with the delivery's latest
    line for it; other stored rows stay. Merging the same delivery twice
    gives the same table.
    """
    latest = latest_per_well(delivery_rows)
    kept = stored.join(latest.select("uwi"), "uwi", "left_anti")
    return kept.unionByName(latest.select(*REGISTER_COLUMNS))
