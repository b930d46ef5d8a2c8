"""Reading inputs and writing tables: batch, streaming and file exports."""
