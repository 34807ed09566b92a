"""Report writers: headed CSV for BI tools."""
