"""Reading and writing the stored tables and the intake batches."""
