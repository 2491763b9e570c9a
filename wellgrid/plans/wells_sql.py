"""The well sample queries in DuckDB SQL."""

from wellgrid.plans.shared_sql import (
    CLASSES,
    VALID_PIXELS,
    dominant,
    from_degrees_sql,
    with_geoid,
)

_SAMPLES = """(
    SELECT DISTINCT sample_id, well_id, well_type, longitude, latitude, lithium_ug_l,
           CASE WHEN isnan(lithium_ug_l) THEN NULL WHEN lithium_ug_l <= 4 THEN 1
                WHEN lithium_ug_l <= 10 THEN 2 WHEN lithium_ug_l <= 30 THEN 3
                WHEN lithium_ug_l > 30 THEN 4 END AS measured_category
    FROM well_samples)"""
_CLASS_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER (measured_category = {k}) AS samples_cat_{k}" for k in CLASSES
)
_PROJECTED_SAMPLES = from_degrees_sql("""(
    SELECT sample_id, raster_id, affine, crs, longitude AS x, latitude AS y
    FROM measured JOIN rasters USING (well_type))""")

CLASSIFY_CONCENTRATIONS = (
    f"SELECT sample_id, measured_category AS lithium_category FROM {_SAMPLES}"
)

MEASURED_COUNTY_PROFILE = f"""
    SELECT geoid, count(*) AS sample_count, count(DISTINCT well_id) AS well_count, {_CLASS_COUNT_EXPRS},
           {dominant("samples")} AS dominant_category, median(lithium_ug_l) AS median_ug_l
    FROM {with_geoid(_SAMPLES)} WHERE geoid IS NOT NULL AND isfinite(lithium_ug_l) GROUP BY geoid"""

SAMPLE_MAP_CONFUSION = f"""
    WITH measured AS MATERIALIZED (
        SELECT * FROM {_SAMPLES}
        WHERE isfinite(longitude) AND isfinite(latitude) AND measured_category IS NOT NULL),
    under AS (
        SELECT sample_id, raster_id, affine.a * affine.e - affine.b * affine.d AS det,
               floor((affine.a * (y - affine.f) - affine.d * (x - affine.c)) / det) AS pixel_row,
               floor((affine.e * (x - affine.c) - affine.b * (y - affine.f)) / det) AS pixel_col
        FROM {_PROJECTED_SAMPLES}),
    found AS (
        SELECT sample_id, lithium_category AS mapped_category
        FROM under JOIN {VALID_PIXELS} USING (raster_id, pixel_row, pixel_col))
    SELECT well_type, measured_category, mapped_category, count(*) AS pair_count
    FROM measured LEFT JOIN found USING (sample_id) GROUP BY ALL"""
