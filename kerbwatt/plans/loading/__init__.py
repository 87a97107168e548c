"""Load spreadsheets and CSV files into tidy, typed tables."""
