"""Reading the raw extracts, the table store, and CSV import and export."""
