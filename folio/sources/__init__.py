"""Input readers: parquet tables, landed price-service responses and workbook exports."""
