"""Writers for Parquet tables with merge support, CSV directories and individually named files."""
