"""Readers and writers: GeoTIFF, shapefiles, text exports, CSV and stored tables."""
