"""Jobs over ``case_reports``: case counts from CSV files, with all columns stored as unparsed strings."""
