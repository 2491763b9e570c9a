"""The raster and cell queries in DuckDB SQL."""

from wellgrid.plans.shared_sql import PIXEL_CELLS, VALID_PIXELS, from_degrees_sql

PIXELS_TO_CELLS = f"SELECT * FROM {PIXEL_CELLS}"

LAYER_CELL_COUNTS = f"""
    SELECT well_type, count(*) AS raster_count, coalesce(sum(stored), 0)::BIGINT AS pixel_count,
           coalesce(sum(usable), 0)::BIGINT AS valid_cells,
           pixel_count - valid_cells AS masked_pixels
    FROM rasters
    LEFT JOIN (SELECT raster_id, count(*) AS stored FROM pixels GROUP BY 1) USING (raster_id)
    LEFT JOIN (SELECT raster_id, count(*) AS usable FROM {VALID_PIXELS} GROUP BY 1)
        USING (raster_id)
    GROUP BY ROLLUP (well_type)"""

CLASS_FREQUENCY = """
    SELECT lithium_category, count(*) AS cells FROM grid_cells
    WHERE lithium_category IS NOT NULL GROUP BY 1"""

WELL_TYPE_AGREEMENT = """
    SELECT domestic_category, public_category, count(*) AS locations,
           count(*) / sum(count(*)) OVER () AS share
    FROM (SELECT max(lithium_category) FILTER (well_type = 'domestic') AS domestic_category,
                 max(lithium_category) FILTER (well_type = 'public') AS public_category
          FROM grid_cells WHERE isfinite(longitude) AND isfinite(latitude)
          GROUP BY longitude, latitude)
    WHERE coalesce(domestic_category, public_category) IS NOT NULL GROUP BY 1, 2"""

SORTED_CELL_EXPORT = """
    SELECT row_number() OVER (ORDER BY latitude, longitude, well_type, lithium_category) AS row_no,
           *
    FROM (SELECT if(isnan(longitude), NULL, longitude) AS longitude,
                 if(isnan(latitude), NULL, latitude) AS latitude,
                 nullif(well_type, '') AS well_type, lithium_category FROM grid_cells)"""

_OTHER_RASTER_PROBES = from_degrees_sql(f"""(
    SELECT own.*, longitude AS x, latitude AS y, other.raster_id AS other_raster_id, crs,
           affine AS t
    FROM {PIXEL_CELLS} own JOIN rasters other USING (well_type)
    WHERE other.raster_id != own.raster_id)""")
OVERLAPPING_SHEET_CONFLICTS = f"""
    SELECT own.raster_id, own.pixel_row, own.pixel_col, own.well_type, longitude, latitude,
           own.lithium_category, other_raster_id, other.pixel_row AS other_row,
           other.pixel_col AS other_col, other.lithium_category AS other_category
    FROM {_OTHER_RASTER_PROBES} own JOIN {VALID_PIXELS} other ON other.raster_id = other_raster_id
     AND other.pixel_row = floor((t.a * (y - t.f) - t.d * (x - t.c)) / (t.a * t.e - t.b * t.d))
     AND other.pixel_col = floor((t.e * (x - t.c) - t.b * (y - t.f)) / (t.a * t.e - t.b * t.d))
    WHERE other.lithium_category != own.lithium_category"""
