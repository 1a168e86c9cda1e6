"""Employee sport participation, frequency and consistency metrics."""
