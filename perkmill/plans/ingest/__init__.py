"""Loading the CSV files that subsidiaries deliver, and exporting the activity log."""
