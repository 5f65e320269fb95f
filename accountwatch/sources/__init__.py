"""Reading and writing tables, files and job progress."""
