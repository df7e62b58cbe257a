"""Sources of raw catalogue records: landed record tables and landed CSV files."""
