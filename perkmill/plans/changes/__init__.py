"""Jobs that merge change logs and late uploads into tables and compute the payroll impact."""
